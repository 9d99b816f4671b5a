"""SentencePiece encoding and decoding for byte-pair encoding (BPE) models with byte fallback.

Each task processes text in 1 MB batches and applies merges to all uncached words in vectorized rounds over flat
arrays. No shuffle is required. The sentencepiece package is only used to load the model file, so executors need
neither the package nor the file.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from mailroster.llm.batches import (
    to_binary_array,
    get_bytes_and_offsets,
    clean_text,
    to_list_array,
    map_values,
    lengths_to_offsets,
    get_offsets,
    concat_ranges,
    memoize_by_word,
)

_SPACE_MARK = "▁"
_NO_PAIR = np.iinfo(np.int32).max
_DELETED_SYMBOL = -1
_BYTES_PER_BATCH = 1 << 20
# Each round applies one merge per word, so cost is quadratic in word length. Longer words use a priority queue.
_MAX_VECTORIZED_WORD_LENGTH = 256
# Encodes differently if the model normalizes text, handles spaces differently or uses the unigram algorithm.
_PROBE_TEXT = (
    "  The ﬁrst  Ａuthorisations\twere unquestionably misunderstood \U0001fae0 "
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE model as arrays. ``pairs`` is sorted and ends in a sentinel; ``ranks`` and ``merged`` are parallel to it.

    ``adjoining`` uses the same format as ``pairs`` and holds the character pairs that are adjacent in any piece.
    """

    surfaces: pa.Array
    is_control: np.ndarray
    opens_word: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    adjoining: np.ndarray
    begin_id: int
    end_id: int

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each id pair in ``pairs``, or the sentinel index if it is not found."""
        keys = np.int64(len(self.surfaces)) * left + right
        indices = self.pairs.searchsorted(keys)
        return np.where(self.pairs[indices] == keys, indices, len(self.pairs) - 1)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a model. Raises ``ValueError`` unless it uses BPE with byte fallback and no normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    ids = range(model.get_piece_size())
    byte_ids = [i for i in ids if model.is_byte(i)]
    special_ids = {
        *byte_ids,
        *(i for i in ids if model.is_control(i) or model.is_unknown(i)),
    }
    pieces = {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): i
        for i in ids
        if i not in special_ids
    }
    if len(byte_ids) != 256 or any(
        " " in piece.lstrip(" ") or set(piece).difference(pieces) for piece in pieces
    ):
        raise ValueError(
            f"{model_file} needs byte fallback, and pieces of its own characters within single words"
        )

    surfaces = {i: piece.encode() for piece, i in pieces.items()} | {
        i: bytes([b]) for b, i in enumerate(byte_ids)
    }
    code_point_to_id = {ord(piece): i for piece, i in pieces.items() if len(piece) == 1}
    character_ids = np.full(max(code_point_to_id) + 2, _DELETED_SYMBOL, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    merges = sorted(
        (pieces[piece[:split]] * len(ids) + pieces[piece[split:]], i)
        for piece, i in pieces.items()
        for split in range(1, len(piece))
        if piece[:split] in pieces and piece[split:] in pieces
    )
    pairs, merged = np.array(merges, np.int64).T
    adjacent_pairs = {
        pieces[left] * len(ids) + pieces[right]
        for piece in pieces
        for left, right in pairwise(piece)
    }
    _, piece_ranks = np.unique([-model.get_score(i) for i in ids], return_inverse=True)
    vocabulary = Vocabulary(
        surfaces=pa.array(
            [surfaces.get(i) or model.decode([i]).encode() for i in ids], pa.binary()
        ),
        is_control=np.array([model.is_control(i) for i in ids]),
        opens_word=np.array(
            [i not in special_ids and surfaces[i].startswith(b" ") for i in ids]
        ),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        pairs=np.append(pairs, np.iinfo(np.int64).max),
        ranks=np.append(piece_ranks[merged], _NO_PAIR),
        merged=np.append(merged, _DELETED_SYMBOL).astype(np.int32),
        adjoining=np.array([*sorted(adjacent_pairs), np.iinfo(np.int64).max]),
        begin_id=model.bos_id(),
        end_id=model.eos_id(),
    )
    if _make_encoder(vocabulary, False, False)(pa.array([_PROBE_TEXT]))[
        0
    ].as_py() != model.encode(_PROBE_TEXT):
        raise ValueError(
            f"{model_file} is not a byte-pair model that leaves its input as it is"
        )
    return vocabulary


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_begin: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode each ``text`` into token ``ids`` without truncation, matching the sentencepiece package exactly.

    ``with_decoded`` adds a ``decoded`` column by decoding the ids in the same pass. Returns one row per input
    row, including duplicates and rows with a null id. Null text is treated as empty, and empty text produces
    only the requested BOS and EOS ids.
    """
    encoder = _make_encoder(vocabulary, add_begin, add_end)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encoder(texts)
        return [ids, _decode(vocabulary, ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_values(docs, clean_text(), encode_batch, schema, keep, _BYTES_PER_BATCH)


def decode(
    encoded: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``, matching the sentencepiece package exactly.

    A null array is treated as empty and null ids are skipped. An out-of-vocabulary id fails the job.
    """
    ids = coalesce(
        array_compact(col("ids").cast("array<int>")), array().cast("array<int>")
    )
    return map_values(
        encoded,
        ids,
        lambda id_lists: [_decode(vocabulary, id_lists)],
        "decoded string",
        keep,
    )


def _make_encoder(
    vocabulary: Vocabulary, add_begin: bool, add_end: bool
) -> Callable[[pa.Array], pa.Array]:
    encode_words = memoize_by_word(lambda words: _encode_words(vocabulary, words))

    def encode_texts(texts: pa.Array) -> pa.Array:
        words, first_word_idx = _split_words(texts)
        data, offsets = get_bytes_and_offsets(encode_words(words))
        ids = data.view(np.int32)
        bounds = offsets[first_word_idx] // 4
        if add_begin:
            ids = np.insert(ids, bounds[:-1], vocabulary.begin_id)
            bounds = bounds + np.arange(len(bounds))
        if add_end:
            ids = np.insert(ids, bounds[1:], vocabulary.end_id)
            bounds = bounds + np.arange(len(bounds))
        return to_list_array(ids, bounds)

    return encode_texts


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping their leading spaces.

    No piece contains a space after a non-space character, so each word can be encoded independently.
    """
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    data, offsets = get_bytes_and_offsets(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    )
    is_word_start = np.append(data == ord(" "), True)
    is_word_start[1:] &= data != ord(" ")
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return to_binary_array(data, word_offsets), word_offsets.searchsorted(offsets)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.Array:
    """Return each word's token ids, packed as 32-bit integers."""
    symbols, offsets = _drop_deleted_symbols(*_initial_symbols(vocabulary, words))
    bounds = np.union1d(offsets, _find_long_word_splits(vocabulary, symbols, offsets))
    starts, lengths = bounds[:-1], np.diff(bounds)
    is_short = lengths <= _MAX_VECTORIZED_WORD_LENGTH
    _merge_vectorized(vocabulary, symbols, starts[is_short], lengths[is_short])
    for start, length in zip(starts[~is_short], lengths[~is_short], strict=True):
        _merge_by_queue(vocabulary, symbols[start : start + length])
    ids, offsets = _drop_deleted_symbols(symbols, offsets)
    return to_binary_array(ids.view(np.uint8), 4 * offsets)


def _find_long_word_splits(
    vocabulary: Vocabulary, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Find positions in long words that no piece can span, to split scripts without spaces into short segments."""
    is_long = np.diff(offsets) > _MAX_VECTORIZED_WORD_LENGTH
    positions = concat_ranges(offsets[:-1][is_long] + 1, np.diff(offsets)[is_long] - 1)
    keys = (
        np.int64(len(vocabulary.surfaces)) * symbols[positions - 1] + symbols[positions]
    )
    return positions[
        vocabulary.adjoining[vocabulary.adjoining.searchsorted(keys)] != keys
    ]


def _initial_symbols(
    vocabulary: Vocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Build one symbol per byte. Known characters store their id at the lead byte; others fall back to byte ids."""
    data, offsets = get_bytes_and_offsets(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    is_lead_byte = (data & 0xC0) != 0x80
    char_ids = vocabulary.character_ids.take(code_points, mode="clip")[
        np.cumsum(is_lead_byte) - 1
    ]
    return (
        np.where(
            char_ids == _DELETED_SYMBOL,
            vocabulary.byte_ids[data],
            np.where(is_lead_byte, char_ids, _DELETED_SYMBOL),
        ),
        offsets,
    )


def _drop_deleted_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keep_mask = symbols != _DELETED_SYMBOL
    return symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _merge_vectorized(
    vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Merge the leftmost best-ranked pair of every word in place, repeating until no merges remain.

    ``active`` holds the symbol positions of unfinished words. ``pair_idx`` holds the index in
    ``vocabulary.pairs`` of the pair that each symbol forms with the next.
    """
    sentinel = len(vocabulary.pairs) - 1
    active = concat_ranges(starts, lengths)
    pair_idx = vocabulary.find(symbols[active], symbols[np.roll(active, -1)])
    pair_idx[np.cumsum(lengths) - 1] = sentinel
    while len(active):
        bounds = lengths_to_offsets(lengths)
        best = np.minimum.reduceat(
            (vocabulary.ranks[pair_idx] << 32) | np.arange(len(active)), bounds[:-1]
        )
        has_merge = (best >> 32) != _NO_PAIR
        pos = best[has_merge] & 0xFFFFFFFF
        symbols[active[pos]], symbols[active[pos + 1]] = (
            vocabulary.merged[pair_idx[pos]],
            _DELETED_SYMBOL,
        )

        pair_idx[pos] = sentinel
        with_left = pos[pos > bounds[:-1][has_merge]]
        with_right = pos[pos + 2 < bounds[1:][has_merge]]
        pair_idx[with_left - 1] = vocabulary.find(
            symbols[active[with_left - 1]], symbols[active[with_left]]
        )
        pair_idx[with_right] = vocabulary.find(
            symbols[active[with_right]], symbols[active[with_right + 2]]
        )

        keep_mask = np.repeat(has_merge, lengths)
        keep_mask[pos + 1] = False
        active = active[keep_mask]
        pair_idx = pair_idx[keep_mask]
        lengths = lengths[has_merge] - 1


def _merge_by_queue(vocabulary: Vocabulary, word: np.ndarray) -> None:
    """Apply the same merges as ``_merge_vectorized`` to one long word in place, using a priority queue."""
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 1))
    pair_idx = [*vocabulary.find(word[:-1], word[1:]).tolist(), None]
    queue = sorted(
        (int(vocabulary.ranks[candidate]), pos, candidate)
        for pos, candidate in enumerate(pair_idx[:-1])
    )
    while queue and queue[0][0] != _NO_PAIR:
        _, pos, candidate = heapq.heappop(queue)
        if pair_idx[pos] != candidate:
            continue
        deleted_pos = next_pos[pos]
        word[pos], word[deleted_pos] = vocabulary.merged[candidate], _DELETED_SYMBOL
        pair_idx[pos] = pair_idx[deleted_pos] = None
        next_pos[pos], prev_pos[next_pos[deleted_pos]] = next_pos[deleted_pos], pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < len(word):
                pair_idx[left] = int(vocabulary.find(word[left], word[next_pos[left]]))
                heapq.heappush(
                    queue, (int(vocabulary.ranks[pair_idx[left]]), left, pair_idx[left])
                )


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    bounds = get_offsets(id_lists)
    bounds -= bounds[0]
    data, piece_offsets = get_bytes_and_offsets(vocabulary.surfaces.take(ids))
    non_control_idx = np.append(np.flatnonzero(~vocabulary.is_control[ids]), len(ids))
    non_control_bounds = non_control_idx.searchsorted(bounds)
    texts = []
    for first, stop in pairwise(non_control_bounds):
        if first == stop:
            texts.append("")
            continue
        start, end = non_control_idx[first], non_control_idx[stop - 1] + 1
        if end - start == stop - first:
            text = _decode_utf8(
                data[piece_offsets[start] : piece_offsets[end]].tobytes()
            )
        else:
            # Decode each run separately, since a multi-byte character cannot span a control token.
            runs = (
                list(run)
                for _, run in groupby(ids[start:end], vocabulary.is_control.__getitem__)
            )
            text = "".join(
                _decode_utf8(b"".join(vocabulary.surfaces.take(run).to_pylist()))
                for run in runs
            )
        texts.append(text[1:] if vocabulary.opens_word[ids[start]] else text)
    return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))

"""Passage-level deduplication based on runs of content-defined chunks with matching digests.

A rolling gear hash is computed over each text, and a chunk starts wherever the hash is the minimum of a sliding
byte window. Boundaries depend only on nearby bytes, so an insertion changes only the surrounding chunks. Unlike
splitting on a fixed bit pattern, this places a boundary in every window, so long duplicates cannot be missed.

Passages rarely align with chunk boundaries, so the final step extends each run byte by byte while it matches
the text around the first occurrence of its outermost chunks.

Two kinds of passage may not contain a whole chunk: periodic text, where the minimum hash ties in every period,
and text with many words in few bytes. For these, every excerpt of the minimum passage length is also hashed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    endswith,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from mailroster.llm.batches import (
    get_bytes_and_offsets,
    clean_text,
    to_list_array,
    map_values,
    concat_ranges,
    mix64,
)
from mailroster.llm.corpus import (
    evaluate_once,
    pack_columns,
    row_key,
    sparse_join,
    unpack_columns,
)
from mailroster.operators.joins import lookup
from mailroster.session import materialize

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
_GEAR_BYTES = 16
_MAX_ID = 2**63 - 1
# Shorter chunks would mostly match by chance.
_MIN_CHUNK_BYTES = 20
# At or above this length, a chunk's first occurrence is almost certainly within the same passage.
_ANCHOR_BYTES = 32
# A span with this many words counts as a passage regardless of its byte length.
_PASSAGE_WORDS = 51


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 220, window: int = 64
) -> DataFrame:
    """Remove duplicate passages of at least ``min_bytes``, or more than 50 words, from ``text``.

    A passage is a duplicate if it occurs earlier in the same text or in a document with a lower id. Adds
    ``removed_spans`` (``start`` and ``stop`` as UTF-8 offsets in the original text) and ``removed_bytes``.
    Chunk alignment can cause a missed passage only if it has at most 50 words and exceeds ``min_bytes`` by
    fewer than 40 bytes. A passage may overlap its earlier occurrence, so a continuously repeated phrase is
    reduced to its first occurrence.

    Returns one row per input row. Null and empty texts are unchanged, and long texts are chunked without
    truncation. Null ids sort last. Rows with the same id, such as duplicate rows, are not deduplicated
    against each other.
    """
    edge_bytes = 2 * window + _GEAR_BYTES
    if window < 2 * _MIN_CHUNK_BYTES or min_bytes <= edge_bytes:
        raise ValueError(
            "the window must hold two chunks, and a passage more than two windows and a hash"
        )
    hashed = materialize(chunk_texts(docs, window, min_bytes)).withColumn(
        "turn", coalesce("key.id", lit(_MAX_ID))
    )
    chunks, excerpts = (
        hashed.select("key", "turn", inline(column))
        for column in ("chunks", "excerpts")
    )
    runs = materialize(
        _find_duplicate_runs(_find_duplicate_chunks(chunks), min_bytes - edge_bytes)
    )
    contexts = materialize(
        _get_first_occurrence_contexts(docs, chunks, runs, min_bytes)
    )
    for anchor, side in (("head", "before"), ("tail", "after")):
        runs = lookup(
            runs, contexts.select(col("digest").alias(anchor), side), anchor, "inner"
        )
    duplicates = (
        runs.selectExpr("key", "struct(start, stop, before, after) AS run")
        .unionByName(
            _find_duplicate_chunks(excerpts).selectExpr(
                "key", "struct(start, stop) AS excerpt"
            ),
            allowMissingColumns=True,
        )
        .groupBy("key")
        .agg(
            collect_list("run").alias("runs"), collect_set("excerpt").alias("excerpts")
        )
    )

    with_spans = (
        sparse_join(
            pack_columns(docs, key=row_key()), materialize(duplicates), "key", "left"
        )
        .withColumn(
            "data",
            evaluate_once(
                make_valid_utf8(col("doc.text").cast("string")).cast("binary")
            ),
        )
        .withColumn(
            "passages",
            evaluate_once(_extend_runs(sort_array("runs"), col("data"), min_bytes)),
        )
        .withColumn("apart", evaluate_once(_trim_overlaps(col("passages"))))
        .withColumn(
            "spans", evaluate_once(_merge_excerpts(col("apart"), col("excerpts")))
        )
    )
    removed_spans = coalesce("spans", array().cast("array<struct<start:int,stop:int>>"))
    output_columns = {
        "text": when(isnull("spans"), col("doc.text")).otherwise(
            _remove_spans(col("data"), col("spans"))
        ),
        "removed_spans": removed_spans,
        "removed_bytes": aggregate(
            removed_spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span.stop - span.start,
        ),
    }
    return unpack_columns(with_spans, output_columns)


def chunk_texts(
    docs: DataFrame, window: int, min_bytes: int | None = None
) -> DataFrame:
    """Return each row's ``key`` and ``chunks``, each with a byte range, digest and within-text duplicate flag.

    If the minimum passage length ``min_bytes`` is set, also return the ``excerpts`` that chunking could miss,
    with the same schema.
    """
    spans_type = "array<struct<start:int,stop:int,digest:bigint,again:boolean>>"
    schema = (
        f"chunks {spans_type}"
        if min_bytes is None
        else f"chunks {spans_type}, excerpts {spans_type}"
    )
    keyed = docs.select(row_key().alias("key"), "text")
    return map_values(
        keyed,
        clean_text(),
        lambda texts: _chunk_batch(texts, window, min_bytes),
        schema,
        ["key"],
    )


def _chunk_batch(texts: pa.Array, window: int, min_bytes: int | None) -> list[pa.Array]:
    # Left-pad each text so that hashes and windows do not cross into the adjacent text.
    padding = max(window, _GEAR_BYTES)
    data, offsets = get_bytes_and_offsets(
        pc.binary_replace_slice(texts, 0, 0, " " * padding)
    )
    text_starts = offsets[:-1] + padding
    text_ends = offsets[1:]
    boundaries, ties = _find_chunk_boundaries(data, text_starts, padding, window)
    starts = np.union1d(boundaries, text_starts[text_starts < text_ends])
    text_idx = text_ends.searchsorted(starts, "right")
    stops = np.minimum(np.append(starts[1:], len(data)), text_ends[text_idx])
    span_groups = (
        [(starts, stops)]
        if min_bytes is None
        else [(starts, stops), _find_excerpts(data, text_ends, ties, min_bytes)]
    )
    return [_hash_spans(data, text_starts, text_ends, *spans) for spans in span_groups]


def _find_excerpts(
    data: np.ndarray, text_ends: np.ndarray, ties: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of minimal passages that contain a hash tie or are word-dense, sorted by start."""
    word_starts, word_ends = (
        np.flatnonzero(np.diff(data > ord(" "), prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    stops = word_ends[_PASSAGE_WORDS - 1 :]
    dense_idx = np.flatnonzero(
        stops - word_starts[: len(stops)] < min_bytes + 2 * _MIN_CHUNK_BYTES
    )
    spans = [(word_starts[dense_idx], stops[dense_idx])]
    if len(ties) and len(word_starts):
        # Scripts without spaces and passage-length words can be split at any character boundary.
        is_long = word_ends - word_starts >= min_bytes
        is_splittable = data >= 0xE0
        is_splittable[
            concat_ranges(word_starts[is_long], (word_ends - word_starts)[is_long])
        ] = True
        is_splittable[word_starts] = False
        breaks = np.flatnonzero(is_splittable & ((data & 0xC0) != 0x80))
        word_starts, word_ends = (
            np.sort(np.append(offsets, breaks)) for offsets in (word_starts, word_ends)
        )
        forward_spans = word_starts, word_ends.take(
            word_ends.searchsorted(word_starts + min_bytes), mode="clip"
        )
        backward_spans = (
            word_starts.take(
                word_starts.searchsorted(word_ends - min_bytes, "right") - 1,
                mode="clip",
            ),
            word_ends,
        )
        for starts, stops in (forward_spans, backward_spans):
            has_tie = (stops - starts >= min_bytes) & (
                ties.searchsorted(starts) < ties.searchsorted(stops)
            )
            spans.append((starts[has_tie], stops[has_tie]))
    starts, stops = np.concatenate(spans, axis=1)
    starts, stops = np.divmod(np.unique((starts << 32) | stops), 1 << 32)
    in_text = stops <= text_ends[text_ends.searchsorted(starts, "right")]
    return starts[in_text], stops[in_text]


def _hash_spans(
    data: np.ndarray,
    text_starts: np.ndarray,
    text_ends: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> pa.Array:
    """Return each text's spans and digests, merging consecutive overlapping spans already seen in that text."""
    raw, text_idx = data.tobytes(), text_ends.searchsorted(starts, "right")
    spans = zip(starts, stops, strict=True)
    digests = np.fromiter(
        (xxhash.xxh3_64_intdigest(raw[start:stop]) for start, stop in spans), np.uint64
    )
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.unique(digests ^ mix64(text_idx), return_index=True)[1]] = False
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = ~(
        is_duplicate[1:] & is_duplicate[:-1] & (starts[1:] < stops[:-1])
    )
    stops = np.maximum.reduceat(stops, np.flatnonzero(is_group_start))
    starts, text_idx, digests, is_duplicate = (
        values[is_group_start] for values in (starts, text_idx, digests, is_duplicate)
    )
    starts, stops = (
        (offsets - text_starts[text_idx]).astype(np.int32)
        for offsets in (starts, stops)
    )
    chunks = pa.StructArray.from_arrays(
        [starts, stops, digests.view(np.int64), is_duplicate],
        ["start", "stop", "digest", "again"],
    )
    return to_list_array(chunks, text_idx.searchsorted(np.arange(len(text_starts) + 1)))


def _find_chunk_boundaries(
    data: np.ndarray, text_starts: np.ndarray, padding: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimum-cost offsets in each window, preferring word starts and then the lowest hash.

    Returns the chunk start offsets and the offsets that tie with an adjacent minimum.
    """
    cost = (np.roll(_gear_hashes(data), 1) >> 2) + np.uint16(1)
    cost |= np.roll(data > ord(" "), 1) * np.uint16(0x8000)
    cost |= ((data & 0xC0) == 0x80) * np.uint16(0xFFFF)
    cost[(text_starts[:, None] - np.arange(1, padding + 1)).ravel()] = 0
    window_min = _sliding_extreme(np.minimum, np.pad(cost, window - 1), window)
    boundaries = np.flatnonzero(
        cost == _sliding_extreme(np.maximum, window_min, window)
    )
    # Text with a short period ties on every repetition. It becomes one chunk and is matched by its excerpts.
    boundary_costs = cost[boundaries]
    in_text = boundary_costs != 0
    is_tied = boundary_costs == np.roll(boundary_costs, 1)
    return (
        _merge_short_chunks(boundaries[in_text & ~is_tied], window),
        boundaries[in_text & (is_tied | np.roll(is_tied, -1))],
    )


def _merge_short_chunks(boundaries: np.ndarray, window: int) -> np.ndarray:
    """Merge a short chunk into the next if both fit in one window and the previous chunk is not short."""
    lengths = np.diff(boundaries, prepend=0)
    is_short = lengths < _MIN_CHUNK_BYTES
    return boundaries[
        ~is_short | np.roll(is_short, 1) | (lengths + np.roll(lengths, -1) > window)
    ]


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the bytes covered in each pass."""
    hashes, covered = _GEAR_TABLE.take(data), 1
    while covered < _GEAR_BYTES:
        hashes[covered:] += hashes[:-covered] << covered
        covered *= 2
    return hashes


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks with an earlier occurrence. For the many without one, only the digest is shuffled."""
    first_in_doc = chunks.filter("NOT again")
    digest_stats = first_in_doc.groupBy("digest").agg(
        F.min("turn").alias("first"), count("*").alias("holders")
    )
    shared_digests = materialize(digest_stats.filter("holders > 1").drop("holders"))
    cross_doc_duplicates = (
        sparse_join(first_in_doc, shared_digests, "digest")
        .filter("turn > first")
        .drop("first")
    )
    return cross_doc_duplicates.unionByName(chunks.filter("again"))


def _find_duplicate_runs(duplicates: DataFrame, min_bytes: int) -> DataFrame:
    """Find runs of contiguous duplicate chunks spanning at least ``min_bytes``.

    ``head`` and ``tail`` are the digests of the run's outermost anchors, or of its longest chunk if it has no
    anchor. The returned range goes from the head's ``start`` to the tail's ``stop``.
    """
    run_starts_expr = "filter(sequence(0, size(chunks)), n -> NOT get(chunks, n - 1).stop <=> get(chunks, n).start)"
    runs_expr = "transform(slice(opens, 2, size(opens)), (next, n) -> slice(chunks, opens[n] + 1, next - opens[n]))"
    anchor_bytes_expr = f"least({_ANCHOR_BYTES}, array_max(transform(run, chunk -> chunk.stop - chunk.start)))"
    return (
        duplicates.groupBy("key")
        .agg(expr("sort_array(collect_set(struct(start, stop, digest))) AS chunks"))
        .withColumn("opens", evaluate_once(expr(run_starts_expr)))
        .selectExpr("key", f"explode({runs_expr}) AS run")
        .filter(f"element_at(run, -1).stop - run[0].start >= {min_bytes:d}")
        .withColumn("needed", evaluate_once(expr(anchor_bytes_expr)))
        .withColumn(
            "anchors",
            evaluate_once(
                expr("filter(run, chunk -> chunk.stop - chunk.start >= needed)")
            ),
        )
        .selectExpr("key", "anchors[0] AS first", "element_at(anchors, -1) AS last")
        .selectExpr(
            "key",
            "first.start",
            "last.stop",
            "first.digest AS head",
            "last.digest AS tail",
        )
    )


def _get_first_occurrence_contexts(
    docs: DataFrame, chunks: DataFrame, runs: DataFrame, context_bytes: int
) -> DataFrame:
    """Return the bytes ``before`` and ``after`` the first occurrence of each head and tail ``digest``."""
    anchors = materialize(
        runs.select(explode(array("head", "tail")).alias("digest")).distinct()
    )
    first_expr = expr("min(struct(turn, key, start, stop)) AS first")
    first_occurrences = materialize(
        sparse_join(chunks, anchors, "digest")
        .groupBy("digest")
        .agg(first_expr)
        .select("digest", "first.*")
    )
    texts = docs.select(
        row_key().alias("key"), clean_text().cast("binary").alias("data")
    )
    contexts = sparse_join(texts, first_occurrences, "key").selectExpr(
        "digest",
        f"substring(data, greatest(start - {context_bytes:d}, 0) + 1, least(start, {context_bytes:d})) AS before",
        f"substring(data, stop + 1, {context_bytes:d}) AS after",
    )
    return contexts.distinct()


def _extend_runs(runs: Column, data: Column, min_bytes: int) -> Column:
    """Extend runs over matching context and keep those of at least ``min_bytes``.

    Words are never split, except in scripts without spaces.
    """

    def add_local_context(run: Column) -> Column:
        # Each use of ``data`` copies it, so extract a run's context once. Spaces act as sentinels at both ends.
        space = lit(b" ")
        left_length = least(run.start, lit(min_bytes + 1))
        run = run.withField(
            "left",
            concat(space, substring(data, run.start - left_length + 1, left_length)),
        )
        return run.withField(
            "right", concat(substring(data, run.stop + 1, min_bytes + 1), space)
        )

    def is_word_boundary(context: Column, pos: Column) -> Column:
        return (substring(context, pos - 1, 1) <= lit(b" ")) | (
            substring(context, pos, 1) >= lit(b"\xe0")
        )

    def find_longest_match(
        max_length: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return array_max(
            array_append(F.filter(sequence(lit(0), max_length), predicate), 0)
        )

    def extend_run(run: Column) -> Column:
        def matches_left(n: Column) -> Column:
            return is_word_boundary(run.left, -n) & endswith(
                run.before, substring(run.left, -n, n)
            )

        def matches_right(n: Column) -> Column:
            is_word_end = is_word_boundary(run.right, n + 1) | (
                substring(run.right, n + 1, 1) <= lit(b" ")
            )
            return startswith(run.after, substring(run.right, 1, n)) & is_word_end

        start = run.start - find_longest_match(length(run.left) - 1, matches_left)
        stop = run.stop + find_longest_match(length(run.right) - 1, matches_right)
        return struct(start.alias("start"), stop.alias("stop"), run.start.alias("head"))

    passages = transform(transform(runs, add_local_context), extend_run)
    return F.filter(passages, lambda passage: passage.stop - passage.start >= min_bytes)


def _trim_overlaps(passages: Column) -> Column:
    def trim_passage(passage: Column, i: Column) -> Column:
        start = least(greatest(passage.start, get(passages, i - 1).stop), passage.head)
        return struct(
            start.alias("start"),
            least(passage.stop, get(passages, i + 1).head).alias("stop"),
        )

    return transform(passages, trim_passage)


def _merge_excerpts(spans: Column, excerpts: Column) -> Column:
    """Merge spans and excerpts into non-overlapping intervals."""

    def merge_intervals(endpoints: Column) -> Column:
        starts = F.filter(
            endpoints.starts,
            lambda start, i: (i == 0) | (start > get(endpoints.stops, i - 1)),
        )
        stops = F.filter(
            endpoints.stops,
            lambda stop, i: coalesce(stop < get(endpoints.starts, i + 1), lit(True)),
        )
        return zip_with(
            starts,
            stops,
            lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
        )

    intervals = concat(spans, excerpts)
    endpoints = struct(
        sort_array(intervals.start).alias("starts"),
        sort_array(intervals.stop).alias("stops"),
    )
    return when(
        size(excerpts) > 0, transform(array(endpoints), merge_intervals)[0]
    ).otherwise(spans)


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans.stop, 0)
    stops = array_append(spans.start, length(data))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return concat_ws("", parts)

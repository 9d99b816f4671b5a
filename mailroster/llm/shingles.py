"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, 2012). MinHash LSH banding generates candidate pairs. Each
pair's signatures are compared incrementally, and the pair is pruned as soon as the posterior probability that it
meets the threshold falls below the tolerance. All remaining pairs are verified against their shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    lit,
    octet_length,
    to_json,
    xxhash64,
)

from mailroster.llm.batches import (
    clean_text,
    map_values,
    lengths_to_offsets,
    get_offsets,
    concat_ranges,
    matrix_to_binary_array,
    mix64,
)
from mailroster.llm.corpus import (
    digest,
    pack_columns,
    split_by_bloom_filter,
    text_or_empty,
    unpack_columns,
)
from mailroster.llm.neighbours import (
    SimilaritySearch,
    find_duplicate_clusters,
    compute_load_units,
    assign_clusters,
)
from mailroster.operators.ordering import first_per_key
from mailroster.session import materialize

_HASHES_PER_PRUNING_STEP = 32
# MinHash values are truncated to one byte, so distinct values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_SHINGLES_PER_MATMUL = 1024


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose lowercased ``words``-word shingles have Jaccard similarity >= ``threshold``.

    ``tolerance`` bounds both the LSH false negative rate for a pair at the threshold and the posterior at which
    a pair is pruned. A text with fewer than ``words`` words forms a single shingle.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    hashes: int = 160

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.tolerance < 1
            or not self.band_width
        ):
            raise ValueError(
                "needs a word or more, a threshold in (0, 1], and enough hashes to meet the tolerance"
            )

    @property
    def band_width(self) -> int:
        """The maximum hashes per band that keep the false negative rate at the threshold within ``tolerance``."""
        miss_rates = {
            width: (1 - self.threshold**width) ** (self.hashes // width)
            for width in range(1, 9)
        }
        return max(
            (width for width, rate in miss_rates.items() if rate <= self.tolerance),
            default=0,
        )

    def least_agreements(self, n_compared: int) -> int:
        """Return how many of ``n_compared`` hashes must match for a pair to pass pruning, under a uniform prior."""
        similarity = np.linspace(0, 1, 2001)
        match_prob = np.minimum(
            similarity + (1 - similarity) * _COLLISION_PROBABILITY, 1 - 1e-12
        )
        n_matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = n_matches * np.log(match_prob) + (
            n_compared - n_matches
        ) * np.log1p(-match_prob)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = likelihood[:, similarity >= self.threshold].sum(
            axis=1
        ) / likelihood.sum(axis=1)
        return int(np.argmax(posterior >= self.tolerance))


def link_texts(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Cluster near-duplicates; return ``doc_id``, ``class_id`` (the cluster's minimum id), ``n_links`` and ``kept``.

    Each input row counts as a document and yields one output row, so duplicate rows link to each other. Null and blank
    texts are duplicates of each other. Long texts are not truncated. ``class_id`` is null only if all member ids are null.
    """
    # Jaccard distance is a metric, so two texts within half the allowed distance of a third are linked.
    clustered_df = assign_clusters(
        _prepare_search_items(docs),
        _cluster_texts(docs, join, core_threshold=(1 + join.threshold) / 2),
    )
    return clustered_df.selectExpr(
        "id AS doc_id", "class_id", "n_links", "leads AND id <=> class_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return only the row with the minimum id in each ``link_texts`` cluster, unchanged. Ties are broken by hash."""
    clusters_df = materialize(
        _cluster_texts(docs, join, core_threshold=join.threshold).select(
            "digest", "leads"
        )
    )
    candidates_df, unmatched_df = split_by_bloom_filter(
        pack_columns(docs, digest=digest(text_or_empty())), clusters_df, "digest"
    )
    # Use top-level key columns so the join can reuse the window's shuffle.
    join_keys = ["high", "low"]
    order_by = [
        asc_nulls_last("doc.doc_id"),
        xxhash64(to_json(col("doc").dropFields("text"))),
    ]
    deduplicated_df = first_per_key(
        candidates_df.select("doc", "digest.*"), join_keys, order_by
    )
    representatives_df = deduplicated_df.join(
        clusters_df.filter("NOT leads").select("digest.*"), join_keys, "left_anti"
    )
    return unpack_columns(
        representatives_df.select("doc").union(unmatched_df.select("doc")), {}
    )


def _prepare_search_items(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    columns = (
        col("doc_id").cast("bigint"),
        digest(text),
        compute_load_units(octet_length(text)),
        lit(0),
        text,
    )
    return docs.select(*columns).toDF("id", "digest", "load", "scope", "text")


def _cluster_texts(
    docs: DataFrame, join: JaccardJoin, core_threshold: float
) -> DataFrame:
    items_df = _prepare_search_items(docs)
    signatures_df = map_values(
        items_df,
        clean_text(),
        partial(_minhash_signatures, join),
        "code binary",
        items_df.columns[:-1],
        1 << 19,
    )
    prefix_lengths = [
        *range(_HASHES_PER_PRUNING_STEP, join.hashes, _HASHES_PER_PRUNING_STEP),
        join.hashes,
    ]
    candidate_filter = partial(
        _passes_pruning,
        {length: join.least_agreements(length) for length in prefix_lengths},
    )
    n_bands = join.hashes // join.band_width
    search = SimilaritySearch(
        n_bands,
        join.band_width,
        candidate_filter,
        partial(_jaccard, join.words),
        join.threshold,
        core_threshold,
    )
    return find_duplicate_clusters(
        signatures_df, items_df.select("digest", clean_text().alias("content")), search
    )


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles and each text's offset. Every text has at least one shingle."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = words.flatten().dictionary_encode()
    offsets = get_offsets(words)
    vocabulary = (
        pc.utf8_lower(encoded.dictionary)
        .cast(pa.binary())
        .to_numpy(zero_copy_only=False)
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * np.uint64(0x9E3779B97F4A7C15)
            + padded[i : i + len(rolling_hashes)]
        )
    counts = np.maximum(np.diff(offsets) - shingle_size + 1, 1)
    return rolling_hashes[
        concat_ranges(offsets[:-1] + (shingle_size - 1) * np.arange(len(texts)), counts)
    ], lengths_to_offsets(counts)


def _minhash_signatures(join: JaccardJoin, texts: pa.Array) -> list[pa.Array]:
    shingles, offsets = _hash_shingles(texts, join.words)
    values = (shingles >> 32).astype(np.uint32)
    permuted = np.empty_like(values)
    factors = mix64(np.arange(join.hashes)).astype(np.uint32) | 1
    minhashes = [
        np.minimum.reduceat(np.multiply(values, factor, out=permuted), offsets[:-1])
        for factor in factors
    ]
    return [matrix_to_binary_array(mix64(np.array(minhashes).T).astype(np.uint8))]


def _passes_pruning(
    needed: dict[int, int], codes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_candidate = np.ones(len(left), bool)
    n_matches = np.zeros(len(left), np.int64)
    for start, stop in pairwise([0, *needed]):
        values = codes[:, start:stop]
        n_matches[is_candidate] += (
            values[left[is_candidate]] == values[right[is_candidate]]
        ).sum(axis=1, dtype=np.uint8)
        is_candidate &= n_matches >= needed[stop]
    return is_candidate


def _jaccard(
    words: int, texts: pa.Array, tiles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    shingles, offsets = _hash_shingles(texts, words)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in pairwise(offsets)
    )
    sets = [
        hashes[np.append(True, hashes[1:] != hashes[:-1])] for hashes in sorted_shingles
    ]
    n_shared = np.zeros(len(left))
    for tile_start, stop in pairwise([*tiles, len(texts)]):
        pairs = slice(*left.searchsorted([tile_start, stop]))
        n_shared[pairs] = _intersection_sizes(
            sets[tile_start:stop], left[pairs] - tile_start, right[pairs] - tile_start
        )
    sizes = np.array([len(hashes) for hashes in sets])
    return n_shared / (sizes[left] + sizes[right] - n_shared)


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size: directly for a few pairs, or by matrix multiplication for many."""
    if len(left) <= 2 * len(sets):
        return np.array(
            [
                len(np.intersect1d(sets[a], sets[b], True))
                for a, b in zip(left, right, strict=True)
            ]
        )
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    set_ids = np.repeat(np.arange(len(sets)), [len(hashes) for hashes in sets])[order]
    shingles = shingles[order]
    is_repeat = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    (left_ids, left), (right_ids, right) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    counts = np.zeros((len(left_ids), len(right_ids)))
    bounds = np.flatnonzero(
        np.diff(columns // _SHINGLES_PER_MATMUL, prepend=-1, append=-1)
    )
    for start, stop in pairwise(bounds):
        incidence = np.zeros((len(sets), _SHINGLES_PER_MATMUL), np.float32)
        incidence[set_ids[start:stop], columns[start:stop] % _SHINGLES_PER_MATMUL] = 1
        counts += incidence[left_ids] @ incidence[right_ids].T
    return counts[left, right]

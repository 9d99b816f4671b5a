"""Near-duplicate detection for embeddings, using learned binary codes and cosine similarity verification.

Iterative quantisation (Gong and Lazebnik, 2011) rotates centred vectors towards the vertices of a hypercube,
so that their signs give balanced, stable bits. Each rotation produces one substring of the code, and each
substring is the key of one hash table, as in multi-index hashing (Norouzi et al., 2012). Pairs that collide
in a table and whose full codes are close in Hamming distance are reranked using the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, forall, lit, xxhash64

from mailroster.llm.batches import map_values, get_offsets, matrix_to_binary_array
from mailroster.llm.corpus import digest, hash_to_uniform
from mailroster.llm.neighbours import (
    SimilaritySearch,
    find_duplicate_clusters,
    compute_load_units,
    assign_clusters,
)

_ROTATION_STEPS = 20
_TRIAL_PAIRS = 4000
_MIN_KEY_BITS = 12
_BUCKET_ROWS = 4
_MAX_TABLES = 2000
# Centring widens the angles between vectors near the centre. Capping the centre's norm limits this distortion.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder with one projection matrix per hash table and a Hamming ``radius`` for reranking candidates."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of bytes, with each table's key byte-aligned."""
        bits = np.tensordot(unit_vectors - self.centre, self.rotations, (1, 1)) > 0
        return np.packbits(bits, axis=2).reshape(len(unit_vectors), -1)

    def close(
        self, codes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the code pairs within the Hamming radius."""
        return np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1) <= self.radius


def link_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected component) and ``kept``.
    The quantiser is trained on at most ``sample_size`` vectors, but every row is indexed. Pairs below the
    threshold are never linked. Recall is about ``recall`` at the threshold, and higher for more similar pairs.

    Each input row produces one output row and counts as a separate vector, so duplicate rows link to each other.
    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are never linked. ``component_id`` is null only if all ids in the component are.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    embedding = col("embedding")
    label = col("label")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        label.isNotNull() & is_finite & exists(embedding, lambda value: value != 0)
    )
    columns = {
        "id": col("vec_id").cast("bigint"),
        "digest": digest(is_valid, label, embedding),
    }
    columns |= {
        "load": compute_load_units(4 * F.size(embedding)),
        "scope": xxhash64(label, F.size(embedding)),
        "content": embedding,
    }
    all_rows, valid_rows = (
        df.select(*(expr.alias(name) for name, expr in columns.items()))
        for df in (vectors, vectors.filter(is_valid))
    )

    scope_stats = valid_rows.groupBy("scope").agg(
        count("*").alias("rows"), F.max(F.size("content")).alias("dimensions")
    )
    stats = scope_stats.agg(F.sum("rows"), F.max("rows"), F.max("dimensions")).first()
    total_rows, max_scope_rows, dimensions = (stat or 1 for stat in stats)
    sampling_key = hash_to_uniform(lit(seed), "id", "digest")
    sample = (
        valid_rows.filter(sampling_key * total_rows < 2 * sample_size)
        .orderBy(sampling_key)
        .limit(sample_size)
        .select("content")
        .toArrow()
    )
    key_bits = max(_MIN_KEY_BITS, math.ceil(math.log2(max_scope_rows / _BUCKET_ROWS)))
    quantiser = fit_quantiser(
        _to_unit_vectors(sample["content"].combine_chunks(), dimensions),
        key_bits,
        threshold,
        recall,
        seed,
    )

    def encode(lists: pa.Array) -> list[pa.Array]:
        return [
            matrix_to_binary_array(quantiser.codes(_to_unit_vectors(lists, dimensions)))
        ]

    encoded = map_values(
        valid_rows, col("content"), encode, "code binary", valid_rows.columns[:-1]
    )
    # By the triangle inequality, two vectors within half the threshold angle of a third are linked.
    rerank = partial(_cosine_similarities, dimensions)
    half_angle_cosine = math.cos(math.acos(threshold) / 2)
    search = SimilaritySearch(
        len(quantiser.rotations),
        math.ceil(key_bits / 8),
        quantiser.close,
        rerank,
        threshold,
        half_angle_cosine,
    )
    clustered = assign_clusters(
        all_rows,
        find_duplicate_clusters(
            encoded, valid_rows.select("digest", "content"), search
        ),
    )
    return clustered.selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "id <=> class_id AS kept"
    )


def fit_quantiser(
    sample: np.ndarray, key_bits: int, threshold: float, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser on unit vectors, adding tables until it reaches ``recall`` on synthetic pairs at ``threshold``."""
    rng = np.random.default_rng(seed)
    if not len(sample):
        sample = _normalize_rows(rng.normal(size=(1, sample.shape[1])))
    centre = sample.mean(axis=0)
    centre /= max(1, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
    trial_pairs = np.array(_make_trial_pairs(threshold, sample, rng)) - centre
    rotations = []
    collided = np.zeros(_TRIAL_PAIRS, bool)
    distances = np.zeros(_TRIAL_PAIRS, int)
    while collided.mean() < recall:
        if len(rotations) == _MAX_TABLES:
            raise ValueError(
                f"binary codes cannot find {recall:.0%} of the pairs at a cosine as low as {threshold}"
            )
        rotations.append(learn_rotation(sample - centre, key_bits, rng))
        key_distances = np.not_equal(*(trial_pairs @ rotations[-1] > 0)).sum(axis=1)
        collided = collided | (key_distances == 0)
        distances = distances + key_distances
    return Quantiser(
        centre, np.array(rotations), int(distances.max() + distances.std()) + 1
    )


def learn_rotation(
    centred: np.ndarray, n_bits: int, rng: np.random.Generator
) -> np.ndarray:
    """Run iterative quantisation on a random subspace, alternating between binarising and updating the rotation."""
    size = max(centred.shape[1], n_bits)
    projection = np.linalg.qr(rng.normal(size=(size, n_bits)))[0][: centred.shape[1]]
    projected = centred @ projection
    rotation = np.eye(n_bits)
    for _ in range(_ROTATION_STEPS):
        left, _, right = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = left @ right
    return projection @ rotation


def _make_trial_pairs(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build pairs with the given cosine, rotating each sampled vector towards another to mimic real neighbours."""
    anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    targets = targets + 1e-3 * rng.normal(size=targets.shape)
    orthogonal = _normalize_rows(
        targets - anchors * np.vecdot(anchors, targets)[:, None]
    )
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _to_unit_vectors(lists: pa.Array, dimensions: int) -> np.ndarray:
    """Convert Arrow lists to L2-normalised float64 vectors, zero-padded to ``dimensions``."""
    matrix = np.zeros((len(lists), dimensions))
    if len(lists):
        matrix[np.arange(dimensions) < np.diff(get_offsets(lists))[:, None]] = (
            lists.flatten().to_numpy()
        )
    return _normalize_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _cosine_similarities(
    dimensions: int,
    lists: pa.Array,
    tiles: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    unit_vectors = _to_unit_vectors(lists, dimensions)
    cosines = np.zeros(len(left))
    for start, stop in pairwise([*tiles, len(unit_vectors)]):
        tile_pairs = slice(*left.searchsorted([start, stop]))
        cosines[tile_pairs] = (unit_vectors[start:stop] @ unit_vectors[start:stop].T)[
            left[tile_pairs] - start, right[tile_pairs] - start
        ]
    return cosines

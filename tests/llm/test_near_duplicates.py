"""Tests for the text and embedding near-duplicate joins against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations

import numpy as np
import pytest

from mailroster.llm import neighbours
from mailroster.llm.embeddings import learn_rotation, link_embeddings
from mailroster.llm.shingles import JaccardJoin, drop_near_duplicates, link_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    generate_text,
)
from tests.support import create_df, sort_rows, collect_sorted

VECTOR_SCHEMA = (
    "vec_id bigint, embedding array<float>, label int, digest string, kept string"
)


@pytest.fixture(params=["tiles alone", "with cores"])
def small_blocks(monkeypatch, request):
    monkeypatch.setattr(neighbours, "_BLOCK_LOAD", 16)
    if request.param == "with cores":
        monkeypatch.setattr(neighbours, "_CROWD_SIZE", 2)


def make_edited_text(seed, length, num_edits, rng):
    words = generate_text(seed, length).split()
    for index in rng.sample(range(length), num_edits):
        words[index] = generate_text(rng.random(), 1)
    return " ".join(words)


def get_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def test_text_links_match_brute_force_jaccard(spark, small_blocks):
    rng = random.Random(1)
    texts = [make_edited_text("crowd", 150, rng.randrange(5), rng) for _ in range(90)]
    texts += [make_edited_text(n // 3, 60, n % 3, rng) for n in range(150)]
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    at_threshold = [
        generate_text("edge", 9),
        generate_text("edge", 8),
        generate_text("edge", 7),
    ]
    texts += [*at_threshold, "Two  words", "two\nWORDS ", "two other"]
    rows = [*zip(rng.sample(range(999), len(texts)), texts), *EDGE_CASE_ROWS]
    shingles = [get_shingles(row[1]) for row in rows]
    intersection_sizes = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(range(len(rows)), 2)
    }
    links = [
        (a, b)
        for (a, b), n in intersection_sizes.items()
        if 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    linked_df = link_texts(documents(spark, rows)).select(
        "doc_id", "n_links", "class_id"
    )
    expected = find_connected_components([row[0] for row in rows], links)
    assert collect_sorted(linked_df) == sort_rows(expected)
    deduplicated_df = drop_near_duplicates(documents(spark, rows[: len(texts)])).select(
        "doc_id"
    )
    assert collect_sorted(deduplicated_df) == sort_rows(
        {(min_id,) for _, _, min_id in expected[: len(texts)]}
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tiled_dfs = []
    place_in_tiles = neighbours._place_in_tiles

    def spy_place_in_tiles(*args):
        tiled_dfs.append(place_in_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(neighbours, "_place_in_tiles", spy_place_in_tiles)
    text = generate_text("crowd", 100)
    linked_df = link_texts(
        documents(spark, [(n, f"{text} copy{n}") for n in range(3000)])
    )
    assert collect_sorted(linked_df) == sort_rows(
        (n, 0, 2999, n == 0) for n in range(3000)
    )
    assert tiled_dfs[0].isEmpty()


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 100)
    docs_df = documents(
        spark,
        [
            (None, text),
            (7, text),
            (5, text + " more"),
            (5, text + " less"),
            *EDGE_CASE_ROWS,
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df.select("doc_id")) == [
        (None,),
        (5,),
        (9001,),
        (9004,),
        (9005,),
        (9005,),
    ]


def test_pruning_tightens_with_more_hashes_and_retains_pairs_at_threshold():
    min_matches_by_hash_count = {
        num_hashes: JaccardJoin().least_agreements(num_hashes)
        for num_hashes in (32, 96, 160)
    }
    assert (
        0.4
        < min_matches_by_hash_count[32] / 32
        < min_matches_by_hash_count[96] / 96
        < min_matches_by_hash_count[160] / 160
        < 0.8
    )
    for n, min_matches in min_matches_by_hash_count.items():
        assert (
            sum(math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(min_matches))
            < 1e-4
        )
    with pytest.raises(ValueError, match="enough hashes"):
        JaccardJoin(hashes=4)


def create_vectors_df(spark, rows):
    return create_df(spark, VECTOR_SCHEMA, [(*row, "extra", "extra") for row in rows])


def rotate_vectors(vectors, cosine, rng):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * np.vecdot(vectors, orthogonal)[:, None]
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


@pytest.mark.parametrize("offset", [0, 0.8])
def test_embedding_links_have_high_recall_and_no_false_positives_near_threshold(
    spark, offset
):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1000, 64)) + offset
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:500], 0.931, rng),
            rotate_vectors(base_vectors[500:], 0.929, rng),
        ]
    )
    rows = [(n, vector, n % 2) for n, vector in enumerate(vectors)]
    actual = collect_sorted(
        link_embeddings(create_vectors_df(spark, rows), sample_size=300)
    )
    linked = {
        vec_id: component for vec_id, num_links, component, _ in actual if num_links
    }
    assert len(linked) >= 0.95 * 1000 and all(
        component == vec_id % 1000 < 500 for vec_id, component in linked.items()
    )


def test_embedding_links_handle_dense_clusters_chains_duplicates_and_invalid_vectors(
    spark, small_blocks
):
    dense_cluster = rotate_vectors(np.ones((70, 8)), 0.999, np.random.default_rng(2))
    chain = [[math.cos(step / 4), math.sin(step / 4), 0] for step in range(6)]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2
    rows = [
        (n, vector, 1)
        for n, vector in enumerate([*dense_cluster, *chain, *invalid_vectors])
    ]
    rows += [(100, [1, 2], 1), (100, [1, 2], 1), (None, [2e30, 4e30], 1)]
    rows += [
        (101, [1, 2], 2),
        (102, [1, 2], None),
        (103, [1, 2], None),
        (104, [1, 2, 0, 0], 1),
    ]
    links = [
        *combinations(range(70), 2),
        *((n, n + 1) for n in range(70, 75)),
        *combinations(range(88, 91), 2),
    ]
    expected = [
        (*row, row[0] == row[2])
        for row in find_connected_components([row[0] for row in rows], links)
    ]
    assert collect_sorted(link_embeddings(create_vectors_df(spark, rows))) == sort_rows(
        expected
    )


def test_learned_rotation_is_balanced_and_quantises_better_than_random_rotation():
    rng = np.random.default_rng(3)
    random_rotation = np.linalg.qr(rng.normal(size=(4, 4)))[0]
    vectors = (
        rng.choice([-1, 1], (2000, 4)) + rng.normal(0, 0.1, (2000, 4))
    ) @ random_rotation
    rotation = learn_rotation(vectors, 4, rng)
    assert rotation.T @ rotation == pytest.approx(np.eye(4))
    assert (vectors @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)
    assert np.abs(vectors @ rotation).mean() > np.abs(vectors).mean()


def test_handles_empty_input(spark):
    assert (
        link_texts(documents(spark, [])).collect()
        == link_embeddings(create_vectors_df(spark, [])).collect()
        == []
    )

"""Tests that compare the generic operators with pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby, permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, zeroifnull

from mailroster.operators import graph
from mailroster.operators.cooccurrence import top_cooccurring_products
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.packing import assign_bins
from mailroster.operators.paging import assign_batches, export_page
from mailroster.operators.similarity import find_similar_pairs
from tests.support import (
    create_df,
    get_physical_plan,
    settings,
    sort_rows,
    collect_sorted,
)


def test_window_functions_are_correct_across_hot_key_slices(spark, either_limits):
    rng = random.Random(1)
    keys = ["hot"] * 120 + [None] * 40 + [f"cold{i // 2}" for i in range(30)]
    rows = [
        (key, index, rng.choice([None, None, *range(99)]))
        for index, key in enumerate(rng.sample(keys, 190))
    ]
    expected = []
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        group = list(group)
        values = [value for *_, value in group]
        running_sums = accumulate(value or 0 for value in values)
        running_mins = accumulate(
            values,
            lambda a, b: min(
                (value for value in (a, b) if value is not None), default=None
            ),
        )
        window_rows = zip(
            group,
            running_sums,
            running_mins,
            [None, *values[:-1]],
            [*values[1:], None],
            strict=True,
        )
        expected += [
            (*row, position, *rest)
            for position, (row, *rest) in enumerate(window_rows, 1)
        ]

    value = col("value")
    ordered = build_ordered_rows(
        create_df(spark, "key string, place int, value int", rows), ["key"], ["place"]
    )
    ordered = ordered.with_position("position").with_running_sum(
        "sum", zeroifnull(value)
    )
    ordered = (
        ordered.with_running_min("least", value)
        .with_previous("previous", value)
        .with_next("next", value)
    )
    assert collect_sorted(ordered.rows()) == expected


def test_duplicate_rows_are_sliced_and_numbered_without_gaps(spark, tiny_limits):
    duplicates_df = spark.range(4000, numPartitions=1).selectExpr(
        "1 AS key", "7 AS value"
    )
    ordered = build_ordered_rows(duplicates_df, ["key"], ["value"])
    assert (
        max(
            size for _, size in collect_sorted(ordered.sliced.groupBy("_slice").count())
        )
        <= 1000
    )
    assert collect_sorted(
        ordered.with_position("position").rows().select("position")
    ) == [(n,) for n in range(1, 4001)]


def test_slices_any_number_of_hot_keys(spark, tiny_limits):
    ordered = build_ordered_rows(
        spark.range(4802).selectExpr("id DIV 4 AS key", "id"), ["key"], ["id"]
    )
    assert (ordered.sliced.count(), ordered.plain.count()) == (4800, 2)
    assert collect_sorted(ordered.with_position("position").rows()) == [
        (n // 4, n, n % 4 + 1) for n in range(4802)
    ]


def test_each_hot_key_slice_gets_its_own_partition(spark, tiny_limits):
    ordered = build_ordered_rows(
        spark.range(4000).selectExpr("1 AS key", "id"), ["key"], ["id"]
    )
    windowed = ordered.with_previous("previous", col("id")).with_running_min(
        "least", col("previous")
    )
    for result in (ordered.with_position("position"), windowed):
        partition_sizes = Counter(
            row[-1] for row in result.rows().select("*", spark_partition_id()).collect()
        )
        assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("partitions", [40, 2500])
def test_lookup_allows_aqe_skew_join_between_aggregations(spark, partitions):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": partitions,
    }
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    lookup_df = spark.range(180_000).groupBy(expr("id DIV 2 AS key")).count()

    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(F.max("load"), F.sum("count"))
        assert len(result_df.collect()) == 60_001
        return "skew=true" in get_physical_plan(result_df)

    with settings(spark, conf):
        assert uses_skew_join(lookup(skewed_df, lookup_df, "key"))
        assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


def test_lookup_spreads_null_keys_across_partitions(spark):
    df = spark.range(4000).selectExpr("IF(id < 10, id, NULL) AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "true AS found")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows = (
            lookup(df, lookup_df, "key", scatter_by="id")
            .select("id", "found", spark_partition_id())
            .collect()
        )
    assert (
        sorted(row.id for row in rows if row.found) == list(range(5))
        and len(rows) == 4000
    )
    assert max(Counter(row[2] for row in rows).values()) < 700


@pytest.mark.parametrize("count", [0, 99, 100, 101, 200])
def test_no_rows_are_lost_at_page_boundaries(spark, count):
    df = spark.range(count).selectExpr("-id AS value")
    expected = [
        (rank - count, rank, (rank + 99) // 100) for rank in range(1, count + 1)
    ]
    assert collect_sorted(assign_batches(df, ["value"], 100)) == expected
    for page in (1, 2):
        assert collect_sorted(export_page(df, ["value"], page, 100)) == [
            row[:2] for row in expected if row[2] == page
        ]


def test_bin_packing_matches_sequential_next_fit(spark, either_limits):
    rng, rows, expected = random.Random(2), [], []
    for key, count in enumerate([1, 2, 3, 9, 600]):
        used_capacity, bin_id = 10, 0
        for index in range(count):
            size = rng.choice([1, 1, 2, 3, 5, 9, 10, 11, 40])
            used_capacity, bin_id = (
                (used_capacity + size, bin_id)
                if used_capacity + size <= 10
                else (size, bin_id + 1)
            )
            rows.append((key, index, size))
            expected.append((key, index, size, bin_id))
    packed_df = assign_bins(
        create_df(spark, "key int, place int, size bigint", rows),
        "key",
        ["place"],
        "size",
        10,
        "bin",
    )
    assert collect_sorted(packed_df) == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(900, 960)),
        (7000, 7000),
        (7001, None),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(130)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        if b is not None:
            merged = {a, b} | component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_sorted(
            graph.connected_components(create_df(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_paths_resolve_to_terminal_nodes(spark):
    edges = [(node, node + 1) for node in range(37)] + [(100, 20), (200, 201)]
    expected = [(node, node + 1, 37, 37 - node) for node in range(37)] + [
        (100, 20, 37, 18),
        (200, 201, 201, 1),
    ]
    assert (
        collect_sorted(
            graph.find_terminal_nodes(
                create_df(spark, "node int, successor int", edges)
            )
        )
        == expected
    )


def test_find_terminal_nodes_raises_on_cycle(spark, monkeypatch):
    monkeypatch.setattr(graph, "_MOST_DOUBLINGS", 2)
    with pytest.raises(ValueError, match="cycle"):
        graph.find_terminal_nodes(
            create_df(spark, "node int, successor int", [(1, 2), (2, 1)])
        )


def test_top_cooccurring_products_are_exact_with_best_seller_and_large_baskets(spark):
    rng = random.Random(4)
    baskets = [{0, *rng.sample(range(60), rng.randrange(4))} for _ in range(300)]
    baskets += [set(rng.sample(range(400), 250)) for _ in range(3)] + [{998, 999}]
    support = Counter(product for basket in baskets for product in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranked = sorted(
        (a, -count, b) for (a, b), count in pair_counts.items() if count >= 2
    )
    expected = [
        (a, rank, b, -negated_count, support[a], support[b])
        for _, product_pairs in groupby(ranked, key=lambda row: row[0])
        for rank, (a, negated_count, b) in zip(range(1, 4), product_pairs)
    ]
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    assert (
        collect_sorted(
            top_cooccurring_products(
                create_df(spark, "basket int, product int", rows), limit=3
            )
        )
        == expected
    )


def test_finds_similar_pairs_despite_long_common_suffix(spark, either_limits):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäö🌿", k=12)) for _ in range(400)
    ]
    names += [name[:5] + "#" + name[6:] for name in names[:100]] + names[:1] * 7
    texts = [f"{name} parcel depot 17 01067" for name in names]
    trigrams = [{text[i : i + 3] for i in range(len(text) - 2)} for text in texts]
    pairs = combinations(range(len(texts)), 2)
    jaccard_by_pair = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    expected = {
        (*pair, similarity)
        for pair, similarity in jaccard_by_pair.items()
        if similarity >= 0.7
    }
    actual = collect_sorted(
        find_similar_pairs(
            create_df(spark, "id bigint, text string", enumerate(texts)), 0.7
        )
    )
    assert (
        len(set(actual)) == len(actual) >= 0.98 * len(expected)
        and set(actual) <= expected
    )
    assert {pair for pair in expected if pair[2] == 1} <= set(actual)

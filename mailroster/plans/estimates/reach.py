"""Approximate distinct counts, group overlap and membership checks for audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg, least, theta_sketch_agg

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.text import normalize_or_empty, is_not_blank
from mailroster.functions.times import month_start
from mailroster.operators.bloom import (
    BloomFilter,
    build_bloom_filter,
    probe_bloom_filter,
)
from mailroster.operators.merge import filter_by_group
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.orders import exclude_marketplace_orders, non_canceled_orders
from mailroster.operators.subscriptions import (
    confirmed_subscribers,
    with_normalized_address,
)
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import checkpoint
from mailroster.sources.receivers import read_current_groups
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

# Log2 sketch sizes: 0.8% standard error in 16 KB for HLL, and 0.4% in at most 1 MB for Theta.
HLL_BITS = 14
THETA_BITS = 16

_GROUPS_PER_BLOCK = 16


def approx_audience_reach(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate distinct buyer email addresses by country and month, by country, by month, and overall.

    Writes one HyperLogLog sketch per country and month to the ``reach_sketches`` table and derives
    all estimates from that table alone.
    """
    orders = non_canceled_orders(
        read_shop(spark, data_dir).orders, config.canceled_status
    )
    direct_orders = with_normalized_address(
        exclude_marketplace_orders(orders, config.marketplace_domain)
    )
    sketches = (
        direct_orders.filter("date_purchased IS NOT NULL")
        .groupBy(
            normalize_or_empty("customers_country").alias("country"),
            month_start("date_purchased").alias("month"),
        )
        .agg(
            expr("count(*) AS order_count"),
            hll_sketch_agg("address", HLL_BITS).alias("sketch"),
        )
    )
    return merge_reach_sketches(
        OutputFolder(spark, out_dir).table("reach_sketches").replace(sketches)
    )


def merge_reach_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored reach sketches into estimates at all four grains."""
    totals = sketches.cube("country", "month").agg(
        expr(
            "array('country_month', 'country', 'month', 'all')[grouping_id()] AS grain"
        ),
        expr("sum(order_count) AS order_count"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS addresses"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def approx_group_overlap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the overlap between each pair of mailing groups, using one Theta sketch per group."""
    receivers = with_normalized_address(
        read_current_groups(spark, data_dir, out_dir), "email"
    )
    sketches = receivers.groupBy("group_id").agg(
        theta_sketch_agg("address", THETA_BITS).alias("sketch")
    )
    numbered_sketches = (
        build_ordered_rows(sketches, [], ["group_id"]).with_position("number").rows()
    )
    by_block = numbered_sketches.groupBy(
        expr(f"(number - 1) DIV {_GROUPS_PER_BLOCK} AS block")
    )
    blocks = checkpoint(
        by_block.agg(expr("collect_list(struct(group_id, sketch)) AS groups"))
    )
    # Each sketch is shuffled once per block it is compared with, and only the estimates are exploded into rows.
    block_pairs = blocks.selectExpr("explode(sequence(0, block)) AS a", "block AS b")
    for side in "ab":
        block_pairs = block_pairs.join(blocks.toDF(side, f"groups_{side}"), side)
    overlap_expr = f"""struct(
        x.group_id AS group_a,
        y.group_id AS group_b,
        theta_sketch_estimate(theta_union(x.sketch, y.sketch, {THETA_BITS})) AS union_size,
        theta_sketch_estimate(theta_intersection(x.sketch, y.sketch)) AS shared)"""
    higher_groups_expr = "filter(groups_b, y -> x.group_id < y.group_id)"
    overlaps = block_pairs.selectExpr(
        f"inline(flatten(transform(groups_a, x -> transform({higher_groups_expr}, y -> {overlap_expr}))))"
    )
    return overlaps.withColumn("shared", least("shared", "union_size"))


def approx_known_receivers(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Check subscribers against a Bloom filter of the group, so those that are definitely new need no lookup call.

    Writes the filter to the ``known_receivers`` table; use ``load_bloom_filter`` to read it back.
    """
    out = OutputFolder(spark, out_dir)
    bloom_filter = build_bloom_filter(
        filter_by_group(read_current_groups(spark, data_dir, out_dir), config.group_id),
        "email",
    )
    out.table("known_receivers").replace(
        bloom_filter.words, word_count=bloom_filter.word_count, group_id=config.group_id
    )
    subscribers = confirmed_subscribers(
        read_shop(spark, data_dir).subscriptions
    ).filter(is_not_blank(SHOP_EMAIL))
    emails = subscribers.selectExpr(f"{SHOP_EMAIL} AS email").distinct()
    return probe_bloom_filter(emails, "email", load_bloom_filter(out), "maybe_stored")


def load_bloom_filter(out: OutputFolder) -> BloomFilter:
    """Load the Bloom filter that ``approx_known_receivers`` last wrote to ``out``."""
    table = out.table("known_receivers")
    return BloomFilter(table.read(), table.note["word_count"])

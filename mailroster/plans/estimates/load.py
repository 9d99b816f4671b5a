"""Estimates of export load and service latency."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, to_date

from mailroster.operators.calls import deduplicate_calls, finite_elapsed_ms
from mailroster.operators.orders import aggregate_history_sizes
from mailroster.operators.subscriptions import get_subscribed_customers
from mailroster.schemas import SHOP_EMAIL
from mailroster.sources.call_log import read_call_log
from mailroster.sources.tables import read_shop

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2000


def approx_call_latency(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the service's median and tail latency per day and call kind."""
    timed_calls = read_call_log(spark, data_dir, out_dir).filter(
        finite_elapsed_ms().isNotNull()
    )
    calls = deduplicate_calls(
        timed_calls, to_date("sent_at").alias("day"), "call_kind", "elapsed_ms"
    )
    quantile_exprs = _build_quantile_exprs("elapsed_ms", (50, 95, 99), "ms")
    return calls.groupBy("day", "call_kind").agg(
        *map(expr, ["count(*) AS calls", *quantile_exprs])
    )


def approx_history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate subscribers' item list lengths per sign-up year, to size requests before an export."""
    shop = read_shop(spark, data_dir)
    customers = get_subscribed_customers(shop.subscriptions)
    sizes = customers.join(
        aggregate_history_sizes(shop.orders, shop.lines), "customers_id", "left"
    )
    sizes = sizes.selectExpr(
        "coalesce(year(signed_up), 0) AS signup_year",
        "coalesce(item_count, 0) AS items",
    )
    exact_aggs = [
        "count(*) AS customers",
        "sum(items) AS item_total",
        "max(items) AS max_items",
    ]
    return sizes.groupBy("signup_year").agg(
        *map(expr, exact_aggs + _build_quantile_exprs("items", (50, 90, 99), "items"))
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the customer ids, emails and products that account for at least ``min_share`` of their table's rows.

    The first pass builds a bounded Misra-Gries summary of candidates, and the second counts only those.
    The long tail is never shuffled, and the reported counts are exact.
    """
    shop = read_shop(spark, data_dir)
    keys_by_kind = {
        "customer": shop.orders.select("customers_id"),
        "email": shop.orders.select(SHOP_EMAIL),
        "product": shop.lines.select("products_id"),
    }
    return reduce(
        DataFrame.union,
        (
            _find_heavy_hitters(kind, keys, min_share)
            for kind, keys in keys_by_kind.items()
        ),
    )


def _find_heavy_hitters(kind: str, keys: DataFrame, min_share: float) -> DataFrame:
    keys = keys.toDF("value").dropna()
    # The summary has at most 2 / min_share entries, so it is safe to broadcast.
    candidates = keys.freqItems(["value"], min_share / 2).selectExpr(
        "explode(value_freqItems) AS value"
    )
    key_counts = keys.join(broadcast(candidates), "value").groupBy("value").count()
    key_counts = key_counts.withColumn("total", keys.selectExpr("count(*)").scalar())
    return key_counts.filter(col("count") >= col("total") * min_share).selectExpr(
        f"'{kind}' AS key_kind",
        "string(value) AS key_value",
        "total",
        "count AS est_rows",
    )


def _build_quantile_exprs(
    column: str, percentiles: tuple[int, ...], unit: str
) -> list[str]:
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = (
        f"approx_percentile({column}, array({probabilities}), {QUANTILE_ACCURACY})"
    )
    return [
        f"{quantiles_expr}[{index}] AS p{percentile}_{unit}"
        for index, percentile in enumerate(percentiles)
    ]

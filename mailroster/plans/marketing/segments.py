"""Subscriber segments for targeted campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.times import local_time, add_months
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import first_per_key, build_ordered_rows
from mailroster.operators.orders import filter_account_purchases, order_lines
from mailroster.operators.profiles import exclude_marketplace_accounts
from mailroster.operators.rfm import purchase_metrics
from mailroster.operators.subscriptions import (
    confirmed_subscribers,
    get_subscribed_contacts,
    get_subscribed_customers,
    with_normalized_address,
)
from mailroster.session import materialize
from mailroster.sources.tables import read_shop

SCORE_LEVELS = 5

# Sort expression for each score; higher values are better.
_RFM_SORT_EXPRS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "spend",
}


def holdout_split(
    spark: SparkSession, data_dir: str, one_in_n: int = 10, seed: int = 42
) -> DataFrame:
    """Assign one in ``one_in_n`` subscribers (rounded up) to a holdout group, stratified by signup year.

    Sampling uses a seeded hash of the address, so it is reproducible, and adding subscribers reassigns only
    the few addresses near the holdout cutoff.
    """
    subscribers = with_normalized_address(
        confirmed_subscribers(read_shop(spark, data_dir).subscriptions)
    )
    addresses = subscribers.groupBy("address").agg(
        expr("struct(year(min(date_added)) AS signup_year) AS stratum")
    )
    addresses = materialize(
        addresses.withColumn("draw", expr(f"xxhash64({seed:d}L, address)"))
    )
    ranked = (
        build_ordered_rows(addresses, ["stratum"], ["draw", "address"])
        .with_position("position")
        .rows()
    )
    return lookup(
        ranked, addresses.groupBy("stratum").count(), "stratum", "inner"
    ).selectExpr(
        "address",
        "stratum.signup_year",
        f"IF((position - 1) * {one_in_n:d} < count, 'holdout', 'send') AS arm",
    )


def rfm_segments(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Score subscribed customers from 1 to 5 by recency, frequency and spend; ties get the same score.

    A score is the customer's quintile, based on the share of customers who rank strictly lower. Only the
    distinct values are ranked, to find the lower threshold of each score.
    """
    shop = read_shop(spark, data_dir)
    metrics = purchase_metrics(
        shop.orders, shop.lines, config.canceled_status, config.run_date
    )
    metrics = materialize(
        metrics.join(
            get_subscribed_customers(shop.subscriptions), "customers_id", "left_semi"
        )
    )
    stack_args = ", ".join(
        f"'{score}', CAST({sort_expr} AS decimal(38,4))"
        for score, sort_expr in _RFM_SORT_EXPRS.items()
    )
    histogram = (
        metrics.selectExpr(f"stack(3, {stack_args}) AS (score, merit)")
        .groupBy("score", "merit")
        .count()
    )
    ranked = (
        build_ordered_rows(histogram, ["score"], ["merit"])
        .with_running_sum("reached", col("count"))
        .rows()
    )
    level = expr(
        f"1 + {SCORE_LEVELS} * (reached - count) DIV {max(metrics.count(), 1)}"
    )
    # Safe to collect: one row per score and level, so at most 15 rows.
    thresholds = ranked.groupBy("score", level).agg(F.min("merit")).collect()

    def build_score_expr(name: str) -> str:
        level_exprs = (
            f"IF({_RFM_SORT_EXPRS[name]} >= {threshold:f}, {level}, 1)"
            for score, level, threshold in thresholds
            if score == name
        )
        return f"array_max(array({', '.join(['1', *level_exprs])})) AS {name}"

    return metrics.selectExpr("*", *map(build_score_expr, _RFM_SORT_EXPRS))


def winback_audience(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    inactive_months: int = 12,
) -> DataFrame:
    """Select subscribed repeat buyers with no purchase in ``inactive_months``, with their most-ordered product."""
    shop = read_shop(spark, data_dir)
    purchases = filter_account_purchases(shop.orders, config.canceled_status)
    cutoff_date = add_months(config.run_date + timedelta(days=1), -inactive_months)
    lapsed = (
        purchases.groupBy("customers_id")
        .agg(
            expr("count(*) AS order_count"),
            expr("max(date_purchased) AS last_purchase"),
        )
        .filter(
            (col("order_count") > 1) & (col("last_purchase") < local_time(cutoff_date))
        )
    )
    audience = materialize(
        lookup(
            get_subscribed_contacts(shop.subscriptions), lapsed, "customers_id", "inner"
        )
    )

    audience_orders = lookup(
        purchases,
        audience.select("customers_id").distinct(),
        "customers_id",
        "left_semi",
    )
    order_products = order_lines(
        audience_orders,
        shop.lines.select("orders_id", "products_id").dropna().distinct(),
    )
    product_counts = order_products.groupBy("customers_id", "products_id").count()
    top_products = first_per_key(
        product_counts, ["customers_id"], [desc("count"), "products_id"]
    )
    top_products = top_products.selectExpr(
        "customers_id", "products_id AS favourite_product_id"
    )
    return lookup(audience, top_products, "customers_id")


def birthday_audience(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO, days: int = 30
) -> DataFrame:
    """Select subscribers with a birthday in the ``days`` after the run date; Feb 29 is Feb 28 in non-leap years."""
    shop = read_shop(spark, data_dir)
    start = config.run_date + timedelta(days=1)
    upcoming_birthdays = (
        exclude_marketplace_accounts(shop.accounts, config.marketplace_domain)
        .filter(f"customers_dob < DATE '{start}'")
        .selectExpr(
            "customers_id",
            "customers_dob AS born",
            f"{start.year} - year(customers_dob) AS years",
        )
        .withColumn(
            "age",
            expr(
                f"IF(add_months(born, 12 * years) < DATE '{start}', years + 1, years)"
            ),
        )
        .selectExpr("customers_id", "add_months(born, 12 * age) AS birthday", "age")
        .filter(f"birthday < DATE '{start + timedelta(days=days)}'")
    )
    return lookup(
        get_subscribed_contacts(shop.subscriptions),
        upcoming_birthdays,
        "customers_id",
        "inner",
    )

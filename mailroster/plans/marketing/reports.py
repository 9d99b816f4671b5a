"""Reports on audience growth and purchase behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lag

from mailroster.config import CONFIRMED, DEMO, SyncConfig
from mailroster.functions.customers import account_id, is_guest
from mailroster.functions.text import first_matching_label, normalize_or_empty
from mailroster.functions.times import month_start
from mailroster.operators.cooccurrence import top_cooccurring_products
from mailroster.operators.joins import lookup
from mailroster.operators.orders import (
    filter_account_purchases,
    non_canceled_orders,
    aggregate_order_totals,
    total_spend,
)
from mailroster.operators.subscriptions import (
    get_subscribed_customers,
    with_normalized_address,
)
from mailroster.session import materialize
from mailroster.sources.tables import read_shop


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of confirmed addresses at each month end, with monthly gains and losses."""
    subscriptions = with_normalized_address(
        read_shop(spark, data_dir).subscriptions
    ).filter("date_added IS NOT NULL")
    # Aggregating to at most one row per address and month bounds the window partition size below.
    monthly_status = subscriptions.groupBy(
        "address", month_start("date_added").alias("month")
    ).agg(
        expr(
            f"max(struct(date_added, mail_status)).mail_status <=> {CONFIRMED} AS member"
        )
    )
    was_member = lag("member", default=False).over(
        Window.partitionBy("address").orderBy("month")
    )
    transitions = monthly_status.withColumn("earlier", was_member).groupBy("month")
    transitions = transitions.agg(
        expr("count_if(member > earlier) AS gained"),
        expr("count_if(member < earlier) AS lost"),
    )

    # Only one row per calendar month remains, so it is safe to collect them into a single array.
    calendar = transitions.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH) AS months",
        "collect_list(struct(month, gained, lost)) AS moves",
    )

    def build_sum_expr(value_expr: str, comparison_op: str) -> str:
        return f"aggregate(moves, 0L, (total, move) -> total + IF(move.month {comparison_op} month, {value_expr}, 0))"

    return calendar.selectExpr("explode(months) AS month", "moves").selectExpr(
        "month",
        f"{build_sum_expr('move.gained - move.lost', '<=')} AS confirmed",
        f"{build_sum_expr('move.gained', '=')} AS gained",
        f"{build_sum_expr('move.lost', '=')} AS lost",
    )


def signup_cohort_purchases(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Count the buyers in each monthly signup cohort by months since signup."""
    shop = read_shop(spark, data_dir)
    subscribers = get_subscribed_customers(shop.subscriptions).withColumn(
        "cohort", month_start("signed_up")
    )
    purchases = lookup(
        filter_account_purchases(shop.orders, config.canceled_status),
        subscribers,
        "customers_id",
        "inner",
    )
    months_since = "12 * (year(date_purchased) - year(cohort)) + month(date_purchased) - month(cohort) AS months_since"
    purchases_since_signup = purchases.filter("date_purchased >= signed_up")
    # Deduplicating to one row per customer and month bounds the window partition size below.
    active_months = purchases_since_signup.selectExpr(
        "customers_id", "cohort", months_since
    ).distinct()
    buyer_counts = (
        active_months.withColumn(
            "first_month",
            F.min("months_since").over(Window.partitionBy("customers_id")),
        )
        .groupBy("cohort", "months_since")
        .agg(
            expr("count(*) AS buyers"),
            expr("count_if(months_since = first_month) AS first_time_buyers"),
        )
    )
    cohort_sizes = subscribers.groupBy("cohort").agg(expr("count(*) AS cohort_size"))
    return buyer_counts.join(cohort_sizes, "cohort").selectExpr(
        "cohort",
        "months_since",
        "cohort_size",
        "buyers",
        "first_time_buyers",
        "buyers / cohort_size AS buyer_share",
    )


def audience_revenue_rollup(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Roll up revenue from subscribers, other account holders and guests by country and year, with subtotals.

    An order is attributed to a subscriber if the customer had signed up by the time of purchase. ``depth``
    is the number of dimensions that a row is grouped by.
    """
    shop = read_shop(spark, data_dir)
    orders = non_canceled_orders(shop.orders, config.canceled_status).withColumn(
        "customers_id", account_id()
    )
    orders = orders.join(aggregate_order_totals(shop.lines), "orders_id", "left")
    orders = lookup(
        orders,
        get_subscribed_customers(shop.subscriptions),
        "customers_id",
        scatter_by="orders_id",
    )
    audience = first_matching_label(
        {"guest": is_guest(), "subscriber": expr("signed_up <= date_purchased")},
        "customer",
    )
    customer_totals = orders.groupBy(
        audience.alias("audience"),
        normalize_or_empty("customers_country").alias("country"),
        expr("coalesce(year(date_purchased), 0) AS year"),
        "customers_id",
    ).agg(expr("count(*) AS order_count"), total_spend().alias("spend"))
    totals = customer_totals.rollup("audience", "country", "year").agg(
        expr("3 - bit_count(grouping_id()) AS depth"),
        expr("sum(order_count) AS order_count"),
        expr("count(DISTINCT customers_id) AS customers"),
        total_spend().alias("revenue"),
    )
    return totals.select("depth", *totals.drop("depth").columns)


def find_co_purchased_products(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO, limit: int = 5
) -> DataFrame:
    """Return each product's top ``limit`` co-purchased products (at least two shared orders) with their lift."""
    shop = read_shop(spark, data_dir)
    order_products = shop.lines.select("orders_id", "products_id").dropna().distinct()
    purchases = non_canceled_orders(shop.orders, config.canceled_status)
    basket_items = materialize(
        lookup(order_products, purchases, "orders_id", "left_semi").toDF(
            "basket", "product"
        )
    )
    basket_count = basket_items.select(count_distinct("basket")).scalar()
    pairs = top_cooccurring_products(basket_items, limit).withColumn(
        "confidence", expr("together / product_baskets")
    )
    return pairs.withColumn(
        "lift", col("confidence") / (col("other_baskets") / basket_count)
    ).selectExpr(
        "product AS products_id",
        "rank AS pair_rank",
        "other AS other_id",
        "together",
        "confidence",
        "lift",
    )

"""Recency, frequency and monetary value (RFM) metrics per customer."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from mailroster.functions.times import local_time
from mailroster.operators.orders import (
    filter_account_purchases,
    aggregate_order_totals,
    total_spend,
)


def purchase_metrics(
    orders: DataFrame, lines: DataFrame, canceled_status: int, as_of: date
) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``spend`` per account from purchases on or before ``as_of``."""
    purchases = filter_account_purchases(orders, canceled_status)
    purchases = purchases.filter(
        col("date_purchased") < local_time(as_of + timedelta(days=1))
    )
    return (
        purchases.join(aggregate_order_totals(lines), "orders_id", "left")
        .groupBy("customers_id")
        .agg(
            expr(
                f"datediff(DATE '{as_of}', date(max(date_purchased))) AS recency_days"
            ),
            expr("count(*) AS frequency"),
            total_spend().alias("spend"),
        )
    )

"""Filters, joins and aggregations for orders and order lines.

Where possible, lines are pre-aggregated to one row per order before being joined to the orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    isnotnull,
    struct,
    when,
    zeroifnull,
)

from mailroster.functions.customers import has_account
from mailroster.functions.text import is_marketplace
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import first_per_key
from mailroster.schemas import MONEY_TOTAL, SHOP_EMAIL

# Sort oldest first; ids and line values are only tiebreakers.
ORDER_SORT_COLUMNS = ("date_purchased", "orders_id")
LINE_VALUE_COLUMNS = (
    "products_id",
    "products_name",
    "products_price",
    "products_quantity",
)
LINE_SORT_COLUMNS = (*ORDER_SORT_COLUMNS, *LINE_VALUE_COLUMNS)


def exclude_marketplace_orders(orders: DataFrame, domain: str) -> DataFrame:
    """Drop orders with a marketplace relay address or no email."""
    return orders.filter(~is_marketplace(SHOP_EMAIL, domain))


def is_purchase(canceled_status: int, status: Column | None = None) -> Column:
    """Return whether ``status`` (default: ``orders_status``) is not cancelled, or null if the status is null."""
    return (col("orders_status") if status is None else status) != canceled_status


def non_canceled_orders(orders: DataFrame, canceled_status: int) -> DataFrame:
    """Keep orders whose status is neither cancelled nor null."""
    return orders.filter(is_purchase(canceled_status))


def filter_account_purchases(orders: DataFrame, canceled_status: int) -> DataFrame:
    """Keep purchases that have a date and were made by account holders."""
    return (
        non_canceled_orders(orders, canceled_status)
        .filter(has_account())
        .filter("date_purchased IS NOT NULL")
    )


def order_counts(orders: DataFrame, canceled_status: int) -> DataFrame:
    """Count purchases per customer as ``order_count``, including orders without lines."""
    purchases = non_canceled_orders(orders, canceled_status)
    return purchases.groupBy("customers_id").agg(expr("count(*) AS order_count"))


def order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner-join lines to their orders, dropping orphaned lines and orders without lines."""
    return lookup(lines, orders, "orders_id", "inner")


def join_item_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's line count as ``item_count``, dropping orders without lines."""
    return orders.join(
        lines.groupBy("orders_id").agg(expr("count(*) AS item_count")), "orders_id"
    )


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Compute ``item_count`` and ``spend`` per order. Spend sums price times quantity where both are non-null."""
    return lines.groupBy("orders_id").agg(
        expr("count(*) AS item_count"),
        expr("sum(products_price * products_quantity) AS spend"),
    )


def total_spend() -> Column:
    """Sum ``spend`` across orders, defaulting to 0 if there are no non-null values."""
    return zeroifnull(F.sum("spend")).cast(MONEY_TOTAL)


def first_and_last_order() -> list[Column]:
    """Return ``first_order_id`` and ``last_order_id`` aggregates over orders with a positive ``item_count``."""
    sort_key = f"IF(item_count > 0, struct({', '.join(ORDER_SORT_COLUMNS)}), NULL)"
    return [
        expr(f"min({sort_key}).orders_id AS first_order_id"),
        expr(f"max({sort_key}).orders_id AS last_order_id"),
    ]


def aggregate_history_sizes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute ``item_count`` and the first and last order ids per customer, ignoring orders without lines."""
    per_customer = join_item_counts(orders, lines).groupBy("customers_id")
    return per_customer.agg(
        expr("sum(item_count) AS item_count"), *first_and_last_order()
    )


def build_customer_summaries(
    orders: DataFrame, lines: DataFrame, canceled_status: int, eligible: Column
) -> DataFrame:
    """Compute the per-customer order summary used by both audiences, scanning each table once.

    Returns the columns of ``order_counts`` and ``aggregate_history_sizes``, plus ``first_order``, the earliest
    ``eligible`` order with lines. Customers without lines are dropped. Only the order id is read from ``lines``.
    """
    with_counts = orders.join(
        lines.groupBy("orders_id").agg(expr("count(*) AS item_count")),
        "orders_id",
        "left",
    )
    order = struct(
        *ORDER_SORT_COLUMNS,
        *orders.drop(*ORDER_SORT_COLUMNS, "customers_id", "customers_gender").columns,
    )
    summaries = with_counts.groupBy("customers_id").agg(
        count_if(is_purchase(canceled_status)).alias("order_count"),
        expr("sum(item_count) AS item_count"),
        *first_and_last_order(),
        F.min(when(isnotnull("item_count") & eligible, order)).alias("first_order"),
    )
    return summaries.filter("item_count > 0")


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each order when sorted by ``LINE_VALUE_COLUMNS``."""
    return (
        lines.groupBy("orders_id")
        .agg(F.min(struct(*LINE_VALUE_COLUMNS)).alias("line"))
        .select("orders_id", "line.*")
    )


def representative_line(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the earliest order with lines per ``customers_id``, joined to its first line."""
    return first_per_key(
        orders.join(get_first_lines(lines), "orders_id"),
        ["customers_id"],
        ORDER_SORT_COLUMNS,
    )


def get_latest_orders(orders: DataFrame) -> DataFrame:
    """Return each account holder's latest order, regardless of status. Undated orders sort as the oldest."""
    return first_per_key(
        orders.filter(has_account()),
        ["customers_id"],
        [desc(name) for name in ORDER_SORT_COLUMNS],
    )

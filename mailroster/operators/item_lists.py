"""Build purchase histories as nested item lists.

While receivers are filtered and merged, each history is represented by a small ``list_stub`` holding
the customer id, item count, and first and last order ids. Items are collected once, at the end, for
the remaining receivers and replace the stub in ``orders``. Each item is shuffled twice: once to join
its order and once to group it by receiver.

A receiver always holds its complete list. Histories above the hot key threshold are sorted in parallel
slices and then concatenated. Stubs are never stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from mailroster.config import SyncConfig
from mailroster.functions.customers import account_id
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.orders import (
    LINE_SORT_COLUMNS,
    ORDER_SORT_COLUMNS,
    order_lines,
)
from mailroster.schemas import ITEMS, SHOP_EMAIL
from mailroster.session import (
    materialize_bucketed,
    materialize,
    checkpoint,
    get_hot_key_threshold,
)
from mailroster.sources.tables import Shop

# Spark limits a single value to 2 GB, and an item takes at least 80 bytes.
LONGEST_LIST = 2**31 // 80


class ListTooLong(RuntimeError):
    """Raised when a history exceeds Spark's size limit for a single value. Histories are never truncated."""


def item(get_field: Callable[[str], Column], config: SyncConfig) -> Column:
    """Build the item struct for an order line, using ``get_field`` to resolve its columns by name."""
    return struct(
        get_field("orders_id").alias("order_id"),
        get_field("products_id").alias("product_id"),
        get_field("products_name").alias("product"),
        get_field("products_price").alias("price"),
        lit(config.currency).alias("currency"),
        get_field("products_quantity").alias("amount"),
        lit(config.store_name).cast("string").alias("source"),
    )


def order_items(lines: DataFrame, config: SyncConfig) -> DataFrame:
    """Add the ``item`` payload to each order line."""
    return lines.withColumn("item", item(col, config))


def list_stub(
    customers_id: str, item_count: str, first_order_id: str, last_order_id: str
) -> Column:
    """Build a stub from four SQL expressions. A null customer id denotes the first line of a single order."""
    fields = {
        "customers_id": customers_id,
        "item_count": item_count,
        "first_order_id": first_order_id,
        "last_order_id": last_order_id,
    }
    return expr(
        f"struct({', '.join(f'bigint({value}) AS {name}' for name, value in fields.items())})"
    )


def subscriber_orders(
    subscribers: DataFrame, history_sizes: DataFrame, match_guests: bool = False
) -> DataFrame:
    """Add the customer's history to each subscription as a ``list_stub``, or empty ``orders`` if there is none.

    ``history_sizes`` comes from ``aggregate_history_sizes``. Guests share one id, so they are only
    matched if ``match_guests`` is set.
    """
    stub = list_stub("customers_id", "item_count", "first_order_id", "last_order_id")
    stubs = history_sizes.select("customers_id", stub).toDF("owner", "list_stub")
    keyed = subscribers.withColumn(
        "owner", col("customers_id") if match_guests else account_id()
    )
    stubbed = lookup(keyed, stubs, "owner", scatter_by=SHOP_EMAIL).drop("owner")
    return stubbed.withColumn("orders", when(isnull("list_stub"), array().cast(ITEMS)))


def get_order_lines(shop: Shop, customers: DataFrame) -> DataFrame:
    """Join each row of ``customers`` to that customer's order lines, including ``date_purchased``."""
    return order_lines(_get_customer_orders(shop, customers), shop.lines)


def number_lines(lines: DataFrame, history_sizes: DataFrame) -> DataFrame:
    """Add each line's 1-based ``position`` per customer, using the ``item_count`` in ``history_sizes``."""
    counts = history_sizes.selectExpr("customers_id", "item_count AS count")
    return (
        build_ordered_rows(lines, ["customers_id"], LINE_SORT_COLUMNS, counts)
        .with_position("position")
        .rows()
    )


def collect_sorted_lines() -> Column:
    """Collect order lines into an array, oldest first."""
    return sort_array(collect_list(struct(*LINE_SORT_COLUMNS))).alias("lines")


def lines_to_items(lines: Column | str, config: SyncConfig) -> Column:
    """Convert an array from ``collect_sorted_lines`` to an item list."""
    return transform(lines, lambda line: item(line.getField, config))


def order_history(shop: Shop, stubbed: DataFrame, key: str) -> DataFrame:
    """Resolve each stub to its order ``lines``, oldest first, returning one row per ``key``.

    ``stubbed`` must be a checkpoint or table, and ``key`` must be unique and non-null. Histories include
    cancelled orders and duplicate lines. Raises ``ListTooLong`` if a history cannot fit into a single value.
    """
    stubs = stubbed.filter("list_stub IS NOT NULL").select(key, "list_stub.*")
    max_items, customer = stubs.selectExpr(
        "max(struct(item_count, customers_id))"
    ).first()[0] or (0, None)
    if max_items > LONGEST_LIST:
        raise ListTooLong(
            f"customer {customer} has {max_items} items, and a receiver can hold {LONGEST_LIST} at most"
        )

    threshold = get_hot_key_threshold(stubbed.sparkSession)
    regular_orders = _get_customer_orders(
        shop, stubs.filter(f"item_count <= {threshold}").select(key, "customers_id")
    )
    single_orders = stubs.filter("customers_id IS NULL").selectExpr(
        key, "first_order_id AS orders_id"
    )
    lines = order_lines(
        regular_orders.unionByName(single_orders, allowMissingColumns=True), shop.lines
    )
    line_struct = f"struct({', '.join(LINE_SORT_COLUMNS)})"
    all_lines = f"sort_array(collect_list({line_struct}) FILTER (WHERE customers_id IS NOT NULL))"
    first_line = f"min({line_struct}) FILTER (WHERE customers_id IS NULL)"
    histories = lines.groupBy(key).agg(
        expr(f"nvl2({first_line}, array({first_line}), {all_lines}) AS lines")
    )
    if max_items <= threshold:
        return histories
    hot_stubs = stubs.filter(f"item_count > {threshold}")
    hot_lines = _sort_in_slices(
        shop,
        materialize(hot_stubs.select("customers_id", "item_count").distinct()),
        threshold,
    )
    return histories.union(
        lookup(hot_stubs, hot_lines.hint("merge"), "customers_id", "inner").select(
            key, "lines"
        )
    )


def replace_list_stubs(
    stubbed: DataFrame, histories: DataFrame, key: str, config: SyncConfig
) -> DataFrame:
    """Replace the stubs with the items from ``order_history``.

    The result is partitioned by ``key``, so a later join on it does not shuffle the lists again.
    """
    joined = stubbed.join(histories, key, "left").withColumn(
        "orders", coalesce(lines_to_items("lines", config), "orders")
    )
    return joined.select(stubbed.drop("list_stub").columns)


def with_item_lists(
    stubbed: DataFrame,
    shop: Shop,
    config: SyncConfig,
    key: str | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Resolve the receivers' stubs to full item lists from the shop.

    ``key`` names a column that uniquely identifies receivers, if there is one. With ``bucketed``, receivers
    are materialized in buckets by that key, which avoids a shuffle if they are already partitioned by it.
    """
    keyed = (
        stubbed
        if key
        else stubbed.withColumn("_receiver", monotonically_increasing_id())
    )
    key = key or "_receiver"
    keyed = materialize_bucketed(keyed, key) if bucketed else checkpoint(keyed)
    return replace_list_stubs(keyed, order_history(shop, keyed, key), key, config).drop(
        "_receiver"
    )


def list_summary_columns(receivers: DataFrame) -> list[Column]:
    """Return ``item_count``, ``first_order_id`` and ``last_order_id`` from each receiver's item list or stub."""
    summary_exprs = {
        "item_count": "bigint(coalesce(array_size(orders), 0))",
        "first_order_id": "try_element_at(orders.order_id, 1)",
        "last_order_id": "try_element_at(orders.order_id, -1)",
    }
    if "list_stub" in receivers.columns:
        summary_exprs = {
            name: f"coalesce(list_stub.{name}, {value})"
            for name, value in summary_exprs.items()
        }
    return [expr(f"{value} AS {name}") for name, value in summary_exprs.items()]


def _get_customer_orders(shop: Shop, customers: DataFrame) -> DataFrame:
    return lookup(
        shop.orders.select("customers_id", *ORDER_SORT_COLUMNS),
        customers,
        "customers_id",
        "inner",
    )


def _sort_in_slices(shop: Shop, history_sizes: DataFrame, slice_size: int) -> DataFrame:
    # Materialize the orders so Spark knows their size. If they are small, the lines avoid a second shuffle.
    orders = materialize(
        _get_customer_orders(shop, history_sizes.select("customers_id"))
    )
    numbered = number_lines(order_lines(orders, shop.lines), history_sizes)
    slices = numbered.groupBy(
        "customers_id", expr(f"position DIV {slice_size} AS slice")
    ).agg(collect_sorted_lines())
    concat_sql = (
        "flatten(sort_array(collect_list(struct(slice, lines))).lines) AS lines"
    )
    return slices.groupBy("customers_id").agg(expr(concat_sql))

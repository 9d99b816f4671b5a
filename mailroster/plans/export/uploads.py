"""Split purchase histories into uploads that each fit in a single request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mailroster.config import DEMO, SyncConfig
from mailroster.operators.item_lists import lines_to_items, collect_sorted_lines
from mailroster.operators.joins import lookup
from mailroster.operators.orders import (
    ORDER_SORT_COLUMNS,
    first_and_last_order,
    order_lines,
    join_item_counts,
)
from mailroster.operators.packing import assign_bins
from mailroster.operators.subscriptions import get_subscribed_customers
from mailroster.session import materialize
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

_UPLOAD_KEY = ("customers_id", "upload_no")


def split_long_histories(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
    max_items: int = 100,
) -> DataFrame:
    """Split each subscribed customer's history into uploads of at most ``max_items``, keeping orders intact.

    An order that exceeds the limit gets its own upload. Writes the uploads with their nested items to the
    ``uploads`` table and returns one summary row per upload.
    """
    shop = read_shop(spark, data_dir)
    orders = lookup(
        shop.orders,
        get_subscribed_customers(shop.subscriptions),
        "customers_id",
        "left_semi",
    )
    order_sizes = materialize(
        join_item_counts(orders.select("customers_id", *ORDER_SORT_COLUMNS), shop.lines)
    )
    binned_orders = materialize(
        assign_bins(
            order_sizes,
            "customers_id",
            ORDER_SORT_COLUMNS,
            "item_count",
            max_items,
            "upload_no",
        )
    )
    uploads = (
        order_lines(binned_orders, shop.lines)
        .groupBy(*_UPLOAD_KEY)
        .agg(lines_to_items(collect_sorted_lines(), config).alias("orders"))
    )
    OutputFolder(spark, out_dir).table("uploads").replace(uploads)
    return binned_orders.groupBy(*_UPLOAD_KEY).agg(
        expr("count(*) AS order_count"),
        expr("sum(item_count) AS item_count"),
        *first_and_last_order(),
    )

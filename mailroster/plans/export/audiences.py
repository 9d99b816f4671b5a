"""Jobs that build audiences without accessing any mailing group."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.text import is_marketplace
from mailroster.operators import merge
from mailroster.operators.audiences import (
    build_audience_receivers,
    build_buyer_receivers,
    build_subscriber_receivers,
)
from mailroster.operators.item_lists import (
    get_order_lines,
    number_lines,
    order_items,
    with_item_lists,
)
from mailroster.operators.orders import aggregate_history_sizes
from mailroster.operators.subscriptions import get_subscribed_customers
from mailroster.schemas import SCALAR_FIELDS, SHOP_EMAIL
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder

# Each audience's attributes, in report column order.
SUBSCRIBER_VIEW_ATTRIBUTES = (
    "firstname",
    "lastname",
    "geschlecht",
    "company",
    "street",
    "zip",
    "city",
    "country",
)
BUYER_VIEW_ATTRIBUTES = (
    "vorname",
    "nachname",
    "m__nnlich_weiblich",
    "geburtsdatum",
    "street",
    "zip",
    "ort",
    "country",
)


def subscriber_export(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a receiver, with profile and full purchase history, for every confirmed subscription.

    Writes the nested ``subscribers`` table and returns a flattened view of it.
    """
    shop = read_shop(spark, data_dir)
    receivers = with_item_lists(build_subscriber_receivers(shop, config), shop, config)
    stored = (
        OutputFolder(spark, out_dir)
        .table("subscribers")
        .replace(_select_attributes(receivers, SUBSCRIBER_VIEW_ATTRIBUTES))
    )
    return merge.flatten(
        stored,
        ["customers_id", "email", "registered", "activated", "source"],
        SUBSCRIBER_VIEW_ATTRIBUTES,
    )


def buyer_export(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Build a receiver for every account holder with an order, marked active unless all their orders are canceled.

    Writes the nested ``buyers`` table and returns a flattened view of it, including each buyer's single order item.
    """
    buyers = _select_attributes(
        build_buyer_receivers(read_shop(spark, data_dir), config), BUYER_VIEW_ATTRIBUTES
    )
    stored = (
        OutputFolder(spark, out_dir).table("buyers").replace(buyers.drop("list_stub"))
    )
    item_exprs = _build_first_item_exprs(
        "order_id", "product_id", "product", "price", "currency", "amount"
    )
    return stored.selectExpr(
        "customers_id",
        "email",
        *SCALAR_FIELDS,
        "attributes.*",
        "order_count",
        *item_exprs,
    )


def buyers_without_marketplace_orders(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Build buyers from direct orders only, so that no marketplace relay address is exported.

    ``filtered_orders`` counts the excluded orders, which still count toward activation.
    """
    shop = read_shop(spark, data_dir)
    excluded_orders = shop.orders.filter(
        isnull(SHOP_EMAIL) | is_marketplace(SHOP_EMAIL, config.marketplace_domain)
    )
    buyers = build_buyer_receivers(shop, replace(config, filter_order_email=True))
    return buyers.join(
        excluded_orders.groupBy("customers_id").count(), "customers_id", "left"
    ).selectExpr(
        "customers_id",
        "email",
        *_build_first_item_exprs(
            "order_id", "product_id", "product", "price", "amount"
        ),
        "order_count",
        "active",
        "coalesce(count, 0) AS filtered_orders",
    )


def subscriber_order_history(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each subscribed customer's purchase history, one row per item, numbered in send order."""
    shop = read_shop(spark, data_dir)
    customers = get_subscribed_customers(shop.subscriptions).select("customers_id")
    history_sizes = aggregate_history_sizes(shop.orders, shop.lines).join(
        customers, "customers_id"
    )
    numbered_lines = number_lines(get_order_lines(shop, customers), history_sizes)
    return order_items(numbered_lines, config).select(
        "customers_id", "position", "item.*"
    )


def collapse_receivers(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Merge buyers and subscribers into one receiver record per email, as sent by a sync."""
    merged = merge.collapse_receivers(
        build_audience_receivers(read_shop(spark, data_dir), config)
    )
    return merge.flatten(
        merged, ["email", "buyer_rows", "subscriber_rows", *SCALAR_FIELDS]
    )


def _select_attributes(
    receivers: DataFrame, attribute_names: tuple[str, ...]
) -> DataFrame:
    return receivers.withColumn(
        "attributes", struct(*(f"attributes.{name}" for name in attribute_names))
    )


def _build_first_item_exprs(*fields: str) -> list[str]:
    return [f"get(orders, 0).{name} AS {name}" for name in fields]

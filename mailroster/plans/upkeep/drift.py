"""Drift detection between a stored mailing group and the shop."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.customers import has_account
from mailroster.functions.text import folded, is_not_blank
from mailroster.operators.audiences import BUYER, SUBSCRIBER, audience_emails
from mailroster.operators.comparison import find_new_or_changed
from mailroster.operators.joins import lookup
from mailroster.operators.merge import Export, filter_by_group
from mailroster.operators.orders import order_lines
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.schemas import SHOP_EMAIL
from mailroster.sources.exports import build_full_export
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import read_current_groups
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder


def find_changed_receivers(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
    export: Export | None = None,
) -> DataFrame:
    """Find the receivers that a sync would change, so that unchanged ones can be skipped.

    Adds new and changed receivers to the ``outbox`` table as nested records. Pass ``export`` to reuse an
    existing ``build_shared_export`` result for the same shop and configuration.
    """
    shop = read_shop(spark, data_dir)
    stored = read_current_groups(spark, data_dir, out_dir)
    incoming = (export or build_full_export(shop, config)).receivers
    queued = Outbox(OutputFolder(spark, out_dir)).add(
        find_new_or_changed(incoming, stored, config.group_id), bucketed=True
    )
    changes = queued.selectExpr(
        "email",
        "IF(changed_fields IS NULL, 'new', 'changed') AS change",
        "changed_fields",
    )
    change_status = incoming.select("email").join(changes, "email", "left")
    return change_status.selectExpr(
        "email",
        "coalesce(change, 'same') AS change",
        "IF(change IS NULL, '', changed_fields) AS changed_fields",
    )


def detect_order_item_drift(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Return count mismatches between stored items and shop order lines, per stored subscriber, order and product."""
    shop = read_shop(spark, data_dir)
    stored = read_current_groups(spark, data_dir, out_dir)
    group = filter_by_group(stored, config.group_id)
    subscribers = confirmed_subscribers(shop.subscriptions).filter(has_account())
    customer_emails = subscribers.selectExpr(
        "customers_id", f"{SHOP_EMAIL} AS email"
    ).distinct()
    customer_emails = lookup(customer_emails, group, "email", "left_semi")

    orders = lookup(
        shop.orders.select("customers_id", "orders_id"),
        customer_emails,
        "customers_id",
        "inner",
    )
    shop_items = order_lines(orders, shop.lines).selectExpr(
        "email", "orders_id", "products_id", "true"
    )
    matched_receivers = group.join(customer_emails.select("email").distinct(), "email")
    stored_items = matched_receivers.selectExpr(
        "email", "explode(orders) AS item"
    ).filter("item IS NOT NULL")
    stored_items = stored_items.selectExpr(
        "email", "item.order_id", "item.product_id", "false AS from_shop"
    )
    return (
        stored_items.union(shop_items)
        .groupBy("email", "order_id", "product_id")
        .agg(
            expr("count_if(from_shop) AS shop_count"),
            expr("count_if(NOT from_shop) AS stored_count"),
        )
        .filter("shop_count != stored_count")
    )


def stale_receivers(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """List the group's receivers that the export no longer refreshes, with the most likely reason.

    The address is exported under another variant ('respelled'), has only unconfirmed
    subscriptions ('not_confirmed'), appears on an account or order ('shop_contact'), or is 'unknown'.
    """
    shop = read_shop(spark, data_dir)
    group = filter_by_group(
        read_current_groups(spark, data_dir, out_dir), config.group_id
    )
    exported = audience_emails(shop, config).select("email").distinct()
    candidate_reasons = (
        exported.selectExpr("email", "1 AS rank", "'respelled' AS reason")
        .union(shop.subscriptions.selectExpr(SHOP_EMAIL, "2", "'not_confirmed'"))
        .union(shop.accounts.selectExpr(SHOP_EMAIL, "3", "'shop_contact'"))
        .union(shop.orders.selectExpr(SHOP_EMAIL, "3", "'shop_contact'"))
    )
    reasons = candidate_reasons.groupBy(folded("email").alias("address")).agg(
        expr("min_by(reason, rank) AS reason")
    )
    stale = group.join(exported, "email", "left_anti").withColumn(
        "address", folded("email")
    )
    return lookup(stale, reasons, "address").selectExpr(
        "email", "coalesce(reason, 'unknown') AS reason", "active", "source"
    )


def audience_overlap(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Count the overlap between buyers, subscribers and the stored group, to show what the buyer audience adds."""
    group = filter_by_group(
        read_current_groups(spark, data_dir, out_dir), config.group_id
    )
    stored_emails = group.filter(is_not_blank("email")).selectExpr(
        "'stored' AS audience", "email"
    )
    all_audiences_config = replace(
        config, include_buyers=True, include_subscribers=True
    )
    members = (
        audience_emails(read_shop(spark, data_dir), all_audiences_config)
        .select(stored_emails.columns)
        .union(stored_emails)
    )
    flags = (
        expr(f"bool_or(audience = '{name}') AS is_{name}")
        for name in (BUYER, SUBSCRIBER, "stored")
    )
    flagged = members.groupBy("email").agg(*flags).drop("email")
    return flagged.groupBy(flagged.columns).agg(expr("count(*) AS emails"))

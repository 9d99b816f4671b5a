"""Intermediate steps that derive buyers from orders, in the order the export applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroster.config import DEMO, SyncConfig
from mailroster.operators import audiences, orders, profiles
from mailroster.plans.export.paged import BUYER_SORT_COLUMNS
from mailroster.sources.tables import read_shop


def exclude_marketplace_orders(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the orders that pass the optional marketplace filter."""
    return orders.exclude_marketplace_orders(
        read_shop(spark, data_dir).orders, config.marketplace_domain
    )


def exclude_marketplace_accounts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the accounts eligible to become buyers or supply a subscriber profile."""
    return profiles.exclude_marketplace_accounts(
        read_shop(spark, data_dir).accounts, config.marketplace_domain
    )


def representative_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative order line per customer id, joined to its order."""
    shop = read_shop(spark, data_dir)
    return orders.representative_line(shop.orders, shop.lines)


def order_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ids that have an order line, in pagination order (by first purchase)."""
    return (
        representative_line(spark, data_dir)
        .select(*BUYER_SORT_COLUMNS, "orders_id")
        .orderBy(*BUYER_SORT_COLUMNS)
    )


def buyer_accounts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the customers who pass the account check, with their account fields."""
    facts = audiences.buyer_facts(read_shop(spark, data_dir), config)
    return facts.select(
        "customers_id",
        "orders_id",
        "customers_date_added",
        "customers_gender",
        "customers_dob",
    )


def non_canceled_orders(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the non-canceled orders, which count as purchases."""
    return orders.non_canceled_orders(
        read_shop(spark, data_dir).orders, config.canceled_status
    )


def order_counts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the purchase count for each customer id with at least one purchase."""
    return orders.order_counts(
        read_shop(spark, data_dir).orders, config.canceled_status
    )


def buyer_order_counts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each buyer's purchase count, which is 0 if all their orders were canceled."""
    buyers = buyer_accounts(spark, data_dir, config).select("customers_id")
    return audiences.buyer_order_counts(buyers, order_counts(spark, data_dir, config))


def buyer_activation(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return whether the run activates or deactivates each buyer."""
    return audiences.buyer_activation(
        buyer_order_counts(spark, data_dir, config), config.run_ts
    )


def buyer_attributes(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each buyer's attributes, including those that are always null for buyers."""
    facts = audiences.buyer_facts(read_shop(spark, data_dir), config)
    return audiences.buyer_attributes(facts, config).select(
        "customers_id", "attributes.*"
    )

"""Pipeline steps that transform subscriptions into subscribers, in the order the export runs them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroster.config import DEMO, SyncConfig
from mailroster.operators import audiences, item_lists, orders, profiles, subscriptions
from mailroster.schemas import SHOP_EMAIL
from mailroster.sources.tables import read_shop


def confirmed_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confirmed subscriptions included in the export."""
    return subscriptions.confirmed_subscribers(read_shop(spark, data_dir).subscriptions)


def default_addresses(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the exportable accounts whose default address exists and belongs to that account."""
    shop = read_shop(spark, data_dir)
    accounts = profiles.exclude_marketplace_accounts(
        shop.accounts, config.marketplace_domain
    )
    return profiles.default_addresses(accounts, shop.addresses)


def country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every postal address with its country name, if known."""
    shop = read_shop(spark, data_dir)
    return profiles.country_names(shop.addresses, shop.countries)


def subscriber_profiles(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return confirmed subscriptions enriched with gender, company and postal address."""
    account_profiles = audiences.account_profiles(read_shop(spark, data_dir), config)
    return profiles.subscriber_profiles(
        confirmed_subscribers(spark, data_dir), account_profiles
    )


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line that has a matching order, with that order's customer and timestamp."""
    shop = read_shop(spark, data_dir)
    return orders.order_lines(shop.orders, shop.lines).select(
        "customers_id", *orders.LINE_SORT_COLUMNS
    )


def order_items(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the item built from each row of ``order_lines``."""
    return item_lists.order_items(order_lines(spark, data_dir), config).select(
        "customers_id", "item.*"
    )


def subscriber_orders(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Summarize each confirmed subscription's purchase history by its length and its first and last items."""
    facts = audiences.subscriber_facts(read_shop(spark, data_dir), config)
    return facts.select(
        "customers_id", SHOP_EMAIL, *item_lists.list_summary_columns(facts)
    )


def subscriber_activation(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each confirmed subscription's timestamp as the epoch seconds sent to the mailing service."""
    activated = audiences.subscriber_activation(
        confirmed_subscribers(spark, data_dir), config.timezone
    )
    return activated.select(
        "customers_id", SHOP_EMAIL, "date_added", "registered", "activated"
    )


def subscriber_attributes(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each subscriber's attributes, including those that are always null for subscribers."""
    facts = audiences.subscriber_facts(read_shop(spark, data_dir), config)
    return audiences.subscriber_attributes(facts, config).select(
        "customers_id", SHOP_EMAIL, "attributes.*"
    )

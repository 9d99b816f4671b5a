"""Build receiver records for the buyer and subscriber audiences.

    buyers      = first order line per customer + account + number of purchases
    subscribers = confirmed subscription + profile + purchase history

Both outputs have the columns in ``RECEIVER_COLUMNS`` and are built in two steps. The *facts* step does the
joins and is independent of the group, store name and cancelled status; converting facts to receivers is
cheap. Item lists that have not been loaded yet are represented by stubs; see ``item_lists``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, when

from mailroster.config import SyncConfig
from mailroster.functions.customers import has_account
from mailroster.functions.text import is_not_blank, is_marketplace
from mailroster.operators.bloom import bloom_prefilter
from mailroster.operators.item_lists import list_stub, order_items, subscriber_orders
from mailroster.operators.normalize import epoch_columns, transcode_columns
from mailroster.operators.orders import (
    build_customer_summaries,
    exclude_marketplace_orders,
    aggregate_history_sizes,
    order_counts,
    representative_line,
)
from mailroster.operators.profiles import (
    buyer_accounts,
    country_names,
    default_addresses,
    exclude_marketplace_accounts,
    subscriber_profiles,
)
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.schemas import ATTRIBUTES, ITEMS, SCALAR_FIELDS, SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.tables import Shop

BUYER = "buyer"
SUBSCRIBER = "subscriber"

RECEIVER_COLUMNS = (
    "audience",
    "customers_id",
    "email",
    *SCALAR_FIELDS,
    "attributes",
    "orders",
    "list_stub",
)

# Buyer text columns that a Latin-1 database returns as raw bytes.
BUYER_TEXT_COLUMNS = (
    "customers_firstname",
    "customers_lastname",
    "customers_street_address",
    "customers_city",
    "customers_country",
    "products_name",
)


def buyer_facts(shop: Shop, config: SyncConfig, sifted: bool = False) -> DataFrame:
    """Return each account holder's first order line, joined with its order and account details.

    With ``sifted``, the first order ids are computed eagerly from the key columns and used as a Bloom prefilter.
    This costs an extra scan but avoids shuffling the addresses and product names of almost all other orders.
    """
    if sifted:
        first_order_ids = materialize(buyer_facts(shop, config).select("orders_id"))
        shop = shop.with_tables(
            shop_orders=bloom_prefilter(shop.orders, first_order_ids),
            shop_orders_products=bloom_prefilter(shop.lines, first_order_ids),
        )
    orders = shop.orders.filter(has_account())
    if config.filter_order_email:
        orders = exclude_marketplace_orders(orders, config.marketplace_domain)
    accounts = exclude_marketplace_accounts(shop.accounts, config.marketplace_domain)
    return buyer_accounts(representative_line(orders, shop.lines), accounts)


def buyer_order_counts(buyers: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``order_count``, defaulting to 0 for buyers missing from ``counts``."""
    return buyers.join(counts, "customers_id", "left").fillna(0, "order_count")


def buyer_activation(buyers: DataFrame, run_ts: int) -> DataFrame:
    """Activate the buyers whose ``order_count`` is positive, and deactivate the rest, as of ``run_ts``."""
    return buyers.selectExpr(
        "*",
        "order_count > 0 AS active",
        f"IF(order_count > 0, {run_ts:d}L, 0L) AS activated",
        f"IF(order_count > 0, 0L, {run_ts:d}L) AS deactivated",
    )


def buyer_attributes(buyers: DataFrame, config: SyncConfig) -> DataFrame:
    """Add ``attributes``: name and postal address from the order, gender and birth date from the account."""
    column_mapping = {
        "vorname": "customers_firstname",
        "nachname": "customers_lastname",
        "street": "customers_street_address",
        "zip": "customers_postcode",
        "ort": "customers_city",
        "country": "customers_country",
        "m__nnlich_weiblich": "customers_gender",
        "geburtsdatum": "customers_dob",
    }
    if config.literal:
        column_mapping.update(
            vorname=column_mapping["nachname"], nachname=column_mapping["vorname"]
        )
    return buyers.withColumn("attributes", _attributes_struct(column_mapping))


def buyer_facts_to_receivers(
    facts: DataFrame, counts: DataFrame, config: SyncConfig
) -> DataFrame:
    """Convert ``buyer_facts`` and ``order_counts`` to receivers, retaining the ``order_count`` column."""
    if config.literal:
        facts = transcode_columns(facts, BUYER_TEXT_COLUMNS)
    return _to_buyer_receivers(
        order_items(buyer_order_counts(facts, counts), config), array("item"), config
    )


def build_buyer_receivers(
    shop: Shop, config: SyncConfig, sifted: bool = False
) -> DataFrame:
    """Build one receiver per account holder with an order line, using the email on that order."""
    return buyer_facts_to_receivers(
        buyer_facts(shop, config, sifted),
        order_counts(shop.orders, config.canceled_status),
        config,
    )


def account_profiles(shop: Shop, config: SyncConfig) -> DataFrame:
    """Return exportable accounts that have a default address, joined with that address and its country name."""
    accounts = exclude_marketplace_accounts(shop.accounts, config.marketplace_domain)
    return country_names(default_addresses(accounts, shop.addresses), shop.countries)


def subscriber_facts(
    shop: Shop, config: SyncConfig, history_sizes: DataFrame | None = None
) -> DataFrame:
    """Return confirmed subscriptions with the customer's profile and a purchase history stub.

    Pass ``history_sizes`` to reuse precomputed sizes instead of calling ``aggregate_history_sizes``.
    """
    if history_sizes is None:
        history_sizes = aggregate_history_sizes(
            shop.orders if config.literal else shop.orders.filter(has_account()),
            shop.lines,
        )
    subscribers = subscriber_profiles(
        confirmed_subscribers(shop.subscriptions), account_profiles(shop, config)
    )
    return subscriber_orders(subscribers, history_sizes, match_guests=config.literal)


def subscriber_activation(subscribers: DataFrame, timezone: str) -> DataFrame:
    """Add ``registered`` and ``activated``, both set to the subscription timestamp."""
    registered = epoch_columns(
        subscribers.selectExpr("*", "date_added AS registered"),
        ["registered"],
        timezone,
    )
    return registered.selectExpr("*", "registered AS activated")


def subscriber_attributes(subscribers: DataFrame, config: SyncConfig) -> DataFrame:
    """Add ``attributes``: the name from the subscription, everything else from the profile."""
    column_mapping = {
        "firstname": "customers_firstname",
        "lastname": "customers_lastname",
        "geschlecht": "customers_gender",
        "company": "entry_company",
        "country": "countries_name",
    }
    if not config.literal:
        column_mapping.update(
            street="entry_street_address", zip="entry_postcode", city="entry_city"
        )
    return subscribers.withColumn("attributes", _attributes_struct(column_mapping))


def subscriber_facts_to_receivers(
    facts: DataFrame, config: SyncConfig, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert ``subscriber_facts`` to receivers, passing through the columns in ``keep``."""
    subscribers = subscriber_attributes(
        subscriber_activation(facts, config.timezone), config
    )
    extra_columns = {
        "deactivated": expr("bigint(NULL)"),
        "active": expr("boolean(NULL)"),
        **_origin_columns(SUBSCRIBER, config),
    }
    return (
        subscribers.withColumnRenamed(SHOP_EMAIL, "email")
        .withColumns(extra_columns)
        .selectExpr(*RECEIVER_COLUMNS, *keep)
    )


def build_subscriber_receivers(shop: Shop, config: SyncConfig) -> DataFrame:
    """Build one receiver per confirmed subscription."""
    return subscriber_facts_to_receivers(subscriber_facts(shop, config), config)


def union_audiences(
    buyers: DataFrame, subscribers: DataFrame, config: SyncConfig
) -> DataFrame:
    """Union the audiences enabled in ``config`` without deduplicating. A disabled audience is never read."""
    buyers = buyers.selectExpr(*subscribers.columns).filter(lit(config.include_buyers))
    return buyers.unionByName(subscribers.filter(lit(config.include_subscribers)))


def build_audience_receivers(
    shop: Shop, config: SyncConfig, sifted: bool = False
) -> DataFrame:
    """Build receivers for the audiences enabled in ``config``, without merging them by email.

    Both audiences share one summary per customer. Buyer items are also stubs, since the merge discards most of them.
    With ``sifted``, the audiences are built separately, trading more scans for a smaller shuffle; see ``buyer_facts``.
    """
    if sifted or config.literal or not config.include_buyers:
        buyers = build_buyer_receivers(shop, config, sifted and config.include_buyers)
        return union_audiences(buyers, build_subscriber_receivers(shop, config), config)
    is_eligible = (
        ~is_marketplace(SHOP_EMAIL, config.marketplace_domain)
        if config.filter_order_email
        else lit(True)
    )
    summaries = build_customer_summaries(
        shop.orders.filter(has_account()),
        shop.lines,
        config.canceled_status,
        is_eligible,
    )
    summaries = materialize(summaries) if config.include_subscribers else summaries
    first_orders = summaries.filter("first_order IS NOT NULL").select(
        "customers_id", "order_count", "first_order.*"
    )
    facts = buyer_accounts(
        first_orders,
        exclude_marketplace_accounts(shop.accounts, config.marketplace_domain),
    )
    subscribers = subscriber_facts_to_receivers(
        subscriber_facts(shop, config, summaries), config
    )
    return union_audiences(
        _to_buyer_receivers(facts, lit(None).cast(ITEMS), config), subscribers, config
    )


def audience_emails(shop: Shop, config: SyncConfig) -> DataFrame:
    """Return each receiver's ``audience``, ``customers_id`` and non-blank ``email`` without building full records."""
    buyers, subscribers = (
        df.selectExpr(
            f"'{audience}' AS audience", "customers_id", f"{SHOP_EMAIL} AS email"
        )
        for audience, df in (
            (BUYER, buyer_facts(shop, config)),
            (SUBSCRIBER, confirmed_subscribers(shop.subscriptions)),
        )
    )
    return union_audiences(buyers, subscribers, config).filter(is_not_blank("email"))


def _to_buyer_receivers(
    buyers_with_counts: DataFrame, items: Column, config: SyncConfig
) -> DataFrame:
    """Convert buyers to receivers. Where ``items`` is null, add a stub for the first line of the buyer's order."""
    buyers = (
        buyers_with_counts.transform(buyer_activation, config.run_ts)
        .transform(buyer_attributes, config)
        .withColumnsRenamed({SHOP_EMAIL: "email", "customers_date_added": "registered"})
        .transform(epoch_columns, ["registered"], config.timezone)
    )
    stub = when(items.isNull(), list_stub("NULL", "1", "orders_id", "orders_id"))
    extra_columns = {
        "orders": items,
        "list_stub": stub,
        **_origin_columns(BUYER, config),
    }
    return buyers.withColumns(extra_columns).selectExpr(
        *RECEIVER_COLUMNS, "order_count"
    )


def _origin_columns(audience: str, config: SyncConfig) -> dict[str, Column]:
    return {"audience": lit(audience), "source": lit(config.store_name).cast("string")}


def _attributes_struct(column_mapping: dict[str, str]) -> Column:
    """Build a struct with one string field per attribute. Unmapped attributes are null."""
    fields = (
        f"string({column_mapping.get(key, 'NULL')}) AS {key}" for key in ATTRIBUTES
    )
    return expr(f"struct({', '.join(fields)})")

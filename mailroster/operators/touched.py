"""Incremental rebuild of the receivers affected by a change.

A receiver merges all rows with the same email, so a small change is first expanded to include those rows.
The shop tables are then filtered to the matching customers and exported as usual. Each key set is
materialized: as long as it is small, the large tables are only scanned, never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit

from mailroster.config import SyncConfig
from mailroster.functions.customers import account_id, has_account
from mailroster.functions.text import is_not_blank
from mailroster.operators.audiences import build_audience_receivers
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.operators.merge import Export, collapse_receivers, receivers_to_send
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.tables import Shop

# Above this ratio of changed rows to total accounts, pre-filtering costs more than it saves.
_SMALL_CHANGE = 0.2


def get_distinct_emails(df: DataFrame) -> DataFrame:
    """Materialize and return the distinct non-blank ``email`` values."""
    return materialize(df.select("email").filter(is_not_blank("email")).distinct())


def rebuild_receivers(shop: Shop, emails: DataFrame, config: SyncConfig) -> DataFrame:
    """Rebuild merged, nested receivers for ``emails`` (from ``get_distinct_emails``), exactly as a full export would."""
    if _is_small_change(emails, shop):
        shop = _filter_shop_by_emails(
            shop, emails, _get_exportable_contacts(shop, config)
        )
    merged = collapse_receivers(build_audience_receivers(shop, config))
    return receivers_to_send(merged.join(emails, "email"), shop, config)


def rebuild_affected_receivers(
    shop: Shop,
    changes: DataFrame,
    config: SyncConfig,
    contacts: DataFrame | None = None,
    export: Callable[[Shop, SyncConfig], Export] | None = None,
) -> DataFrame:
    """Rebuild receivers for the emails in ``changes`` and for the exported emails of the changed customers.

    ``changes`` is a table of ``customers_id`` and ``email``, either of which may be null. Pass ``contacts``,
    a table of all such pairs in orders and subscriptions, to avoid scanning those tables twice. A large
    change requires a full export, which is taken from ``export`` if provided.
    """
    customers = _get_customer_ids(changes)
    emails = changes.select("email")
    if _is_small_change(changes, shop):
        contacts = (
            _get_exportable_contacts(shop, config) if contacts is None else contacts
        )
        historical_emails = filter_by_keys(contacts, customers).select("email")
        shop = _filter_shop_by_emails(
            shop, get_distinct_emails(emails.union(historical_emails)), contacts
        )
    elif export:
        audience_rows, receivers = export(shop, config)
        exported_emails = filter_by_keys(
            audience_rows.filter(has_account()), customers
        ).select("email")
        return receivers.join(
            get_distinct_emails(emails.union(exported_emails)), "email", "left_semi"
        )

    audience_rows = build_audience_receivers(shop, config).withColumn(
        "account_id", account_id()
    )
    changed_accounts = customers.selectExpr(
        "customers_id AS account_id", "true AS by_customer"
    )
    flagged_rows = lookup(
        audience_rows, changed_accounts, "account_id", scatter_by="email"
    )
    affected_receivers = (
        collapse_receivers(
            flagged_rows, extra=[bool_or("by_customer").alias("by_customer")]
        )
        .join(emails.distinct().withColumn("by_email", lit(True)), "email", "left")
        .filter("by_customer OR by_email")
        .drop("by_customer", "by_email")
    )
    return receivers_to_send(affected_receivers, shop, config)


def _get_customer_ids(df: DataFrame) -> DataFrame:
    return df.select("customers_id").filter(has_account()).distinct()


def _is_small_change(changes: DataFrame, shop: Shop) -> bool:
    return changes.count() <= _SMALL_CHANGE * shop.accounts.count()


def _get_exportable_contacts(shop: Shop, config: SyncConfig) -> DataFrame:
    """Return every ``(customers_id, email)`` pair that may appear in an export."""
    contact_exprs = ("customers_id", f"{SHOP_EMAIL} AS email")
    subscribers = confirmed_subscribers(shop.subscriptions).selectExpr(*contact_exprs)
    return (
        subscribers.union(shop.orders.selectExpr(*contact_exprs))
        if config.include_buyers
        else subscribers
    )


def _filter_shop_by_emails(shop: Shop, emails: DataFrame, contacts: DataFrame) -> Shop:
    """Filter the shop tables to the rows needed to build receivers for ``emails`` (from ``get_distinct_emails``)."""
    customers = materialize(_get_customer_ids(filter_by_keys(contacts, emails)))
    orders = materialize(filter_by_keys(shop.orders, customers))
    return shop.with_tables(
        shop_newsletter_recipients=filter_by_keys(
            shop.subscriptions, emails.toDF(SHOP_EMAIL)
        ),
        shop_orders=orders,
        shop_orders_products=materialize(
            filter_by_keys(shop.lines, orders.select("orders_id"))
        ),
        shop_customers=filter_by_keys(shop.accounts, customers),
        shop_address_book=filter_by_keys(shop.addresses, customers),
    )

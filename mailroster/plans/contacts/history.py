"""Change history of customer emails and postal addresses, derived from orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, struct

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.customers import has_account
from mailroster.functions.text import normalize_or_empty, is_marketplace
from mailroster.operators.audiences import buyer_facts
from mailroster.operators.graph import find_terminal_nodes
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.orders import (
    ORDER_SORT_COLUMNS,
    exclude_marketplace_orders,
    get_latest_orders,
)
from mailroster.operators.subscriptions import with_normalized_address
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.tables import read_shop

CONTACT_COLUMNS = {
    "email": SHOP_EMAIL,
    "street": "customers_street_address",
    "zip": "customers_postcode",
    "city": "customers_city",
}


def outdated_buyer_contacts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Find buyers whose exported contact details, taken from their first order, differ from their latest order.

    Empty values and marketplace relay addresses on the latest order do not count as changes.
    """
    shop = read_shop(spark, data_dir)
    exported = buyer_facts(shop, config).select(
        "customers_id",
        col(SHOP_EMAIL).alias("exported_email"),
        _build_contact_struct().alias("exported"),
    )
    latest = get_latest_orders(shop.orders).select(
        "customers_id",
        col("orders_id").alias("latest_order_id"),
        col(SHOP_EMAIL).alias("latest_email"),
        _build_contact_struct().alias("latest"),
    )

    def has_changed(*fields: str) -> Column:
        return expr(
            " OR ".join(
                f"latest.{field} NOT IN ('', exported.{field})" for field in fields
            )
        )

    flags = {
        "email_outdated": has_changed("email")
        & ~is_marketplace("latest.email", config.marketplace_domain),
        "postal_outdated": has_changed("street", "zip", "city"),
    }
    flagged_buyers = exported.join(latest, "customers_id").withColumns(flags)
    return flagged_buyers.filter("email_outdated OR postal_outdated").drop(
        "exported", "latest"
    )


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history per customer; consecutive orders with the same contact details form one version."""
    orders = _filter_dated_account_orders(read_shop(spark, data_dir).orders)
    contacts = orders.select(
        "customers_id", *ORDER_SORT_COLUMNS, _build_contact_struct().alias("contact")
    )
    versioned = (
        build_ordered_rows(materialize(contacts), ["customers_id"], ORDER_SORT_COLUMNS)
        .with_previous("earlier_contact", col("contact"))
        .with_next("next_date", col("date_purchased"))
        .with_running_sum("version", expr("IF(contact <=> earlier_contact, 0, 1)"))
        .rows()
    )
    by_version = versioned.groupBy(
        "customers_id",
        "version",
        *(col("contact")[name].alias(name) for name in CONTACT_COLUMNS),
    )
    return by_version.agg(
        expr("min(date_purchased) AS valid_from"),
        expr("IF(count(next_date) = count(*), max(next_date), NULL) AS valid_to"),
        expr("count(*) AS order_count"),
    )


def resolve_email_successors(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Resolve each superseded email address to the current one by following successors across accounts.

    An address's successor is the address on the next order of the customer who used it last.
    """
    orders = _filter_dated_account_orders(read_shop(spark, data_dir).orders)
    direct_orders = with_normalized_address(
        exclude_marketplace_orders(orders, config.marketplace_domain)
    )
    address_history = build_ordered_rows(
        materialize(
            direct_orders.select("customers_id", *ORDER_SORT_COLUMNS, "address")
        ),
        ["customers_id"],
        ORDER_SORT_COLUMNS,
    )
    edges = (
        address_history.with_next("next_address", col("address"))
        .rows()
        .groupBy(col("address").alias("node"))
        .agg(max_by("next_address", struct(*ORDER_SORT_COLUMNS)).alias("successor"))
        .filter("successor IS NOT NULL")
    )
    paths = find_terminal_nodes(edges)
    return paths.selectExpr(
        "node AS address", "successor", "end AS current_address", "int(hops) AS hops"
    )


def _filter_dated_account_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(has_account()).filter("date_purchased IS NOT NULL")


def _build_contact_struct() -> Column:
    return struct(
        *(
            normalize_or_empty(column).alias(name)
            for name, column in CONTACT_COLUMNS.items()
        )
    )

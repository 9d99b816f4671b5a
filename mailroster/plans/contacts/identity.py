"""Identity resolution for customers with multiple ids and for guests without an account."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr

from mailroster.functions.customers import has_account, is_guest
from mailroster.functions.text import folded, normalize_or_null
from mailroster.operators.graph import connected_components
from mailroster.operators.joins import lookup
from mailroster.operators.orders import (
    first_and_last_order,
    get_latest_orders,
    aggregate_order_totals,
    total_spend,
)
from mailroster.operators.similarity import find_similar_pairs
from mailroster.operators.subscriptions import (
    confirmed_subscribers,
    with_normalized_address,
)
from mailroster.session import materialize
from mailroster.sources.tables import read_shop

MATCH_COLUMNS = (
    "customers_firstname",
    "customers_lastname",
    "customers_street_address",
    "customers_postcode",
)


def cluster_contact_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids linked by shared email addresses, directly or transitively."""
    contacts = read_shop(spark, data_dir).contacts.filter(has_account())
    customer_emails = materialize(
        contacts.select(
            "customers_id", normalize_or_null("email").alias("address")
        ).distinct()
    )
    # Link each customer only to the lowest customer id per address, so a placeholder address cannot create a clique.
    anchors = (
        customer_emails.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("customers_id").alias("anchor"))
    )
    edges = lookup(customer_emails, anchors, "address", scatter_by="customers_id")
    components = connected_components(edges.select("customers_id", "anchor")).toDF(
        "customers_id", "component"
    )

    customers = edges.groupBy("customers_id").agg(
        expr("count_if(anchor = customers_id) AS anchored")
    )
    customers = customers.join(components, "customers_id", "left")
    customers = customers.selectExpr(
        "customers_id", "coalesce(component, customers_id) AS cluster_id", "anchored"
    )
    customers = materialize(customers)
    cluster_sizes = customers.groupBy("cluster_id").agg(
        expr("count(*) AS cluster_customers"),
        expr("sum(anchored) AS cluster_addresses"),
    )
    return lookup(customers, cluster_sizes, "cluster_id", "inner").select(
        "customers_id", *cluster_sizes.columns
    )


def find_near_duplicate_customers(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Find pairs of customers whose latest orders have nearly the same name, street and postcode."""
    latest_orders = get_latest_orders(read_shop(spark, data_dir).orders)
    valid_orders = latest_orders.filter(
        " AND ".join(f"trim({column}) != ''" for column in MATCH_COLUMNS)
    )
    match_texts = valid_orders.select(
        "customers_id", concat_ws(" ", *map(folded, MATCH_COLUMNS))
    ).toDF("id", "text")
    return find_similar_pairs(match_texts, threshold).toDF(
        "customer_a", "customer_b", "similarity"
    )


def guest_history_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase history per guest subscriber, joining on email address instead of the shared guest id."""
    shop = read_shop(spark, data_dir)
    guests = (
        with_normalized_address(
            confirmed_subscribers(shop.subscriptions).filter(is_guest())
        )
        .select("address")
        .distinct()
    )
    orders = with_normalized_address(shop.orders.filter(is_guest())).join(
        aggregate_order_totals(shop.lines), "orders_id"
    )
    histories = orders.groupBy("address").agg(
        expr("count(*) AS order_count"),
        expr("sum(item_count) AS item_count"),
        total_spend().alias("spend"),
        *first_and_last_order(),
    )
    return guests.join(histories, "address", "left").fillna(
        0, ["order_count", "item_count", "spend"]
    )

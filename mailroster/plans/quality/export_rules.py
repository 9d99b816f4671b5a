"""Reports on which records the export rules drop and which values they overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, expr, isnull, lit

from mailroster.config import CONFIRMED, DEMO, SyncConfig
from mailroster.functions.customers import account_id, is_guest
from mailroster.functions.text import (
    first_matching_label,
    folded,
    is_not_blank,
    is_marketplace,
)
from mailroster.operators.audiences import BUYER, SUBSCRIBER, build_audience_receivers
from mailroster.operators.joins import lookup
from mailroster.operators.orders import is_purchase
from mailroster.operators.profiles import country_names, default_addresses
from mailroster.schemas import SHOP_EMAIL
from mailroster.sources.tables import Shop, read_shop

# Fields common to both audiences, mapped to their (buyer, subscriber) attribute names.
SHARED_FIELDS = {
    "firstname": ("vorname", "firstname"),
    "lastname": ("nachname", "lastname"),
    "gender": ("m__nnlich_weiblich", "geschlecht"),
    "city": ("ort", "city"),
    "street": ("street", "street"),
    "zip": ("zip", "zip"),
    "country": ("country", "country"),
}


def audience_funnel(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Count how many customers and subscriptions each rule drops, deactivates or leaves without a profile."""
    shop = read_shop(spark, data_dir)
    exclusion_rules = {
        "null_account_email": isnull(SHOP_EMAIL),
        "marketplace_account": is_marketplace(SHOP_EMAIL, config.marketplace_domain),
    }
    accounts = shop.accounts.withColumn("fault", first_matching_label(exclusion_rules))
    outcomes = _classify_buyer_outcomes(shop, accounts, config).union(
        _classify_subscriber_outcomes(shop, accounts)
    )
    outcome_counts = outcomes.groupBy("audience", "outcome").agg(
        expr("count(*) AS cases")
    )
    return outcome_counts.withColumn(
        "share", col("cases") / F.sum("cases").over(Window.partitionBy("audience"))
    )


def audience_conflicts(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Find fields where the merge loses a value because rows with the same email conflict, ignoring case and padding."""
    receivers = build_audience_receivers(read_shop(spark, data_dir), config).filter(
        is_not_blank("email")
    )
    stack_args = ", ".join(
        f"'{field}', coalesce(attributes.{buyer_attr}, attributes.{subscriber_attr})"
        for field, (buyer_attr, subscriber_attr) in SHARED_FIELDS.items()
    )
    values = (
        receivers.selectExpr(
            "email",
            "audience",
            f"stack({len(SHARED_FIELDS)}, {stack_args}) AS (field, value)",
        )
        .filter(is_not_blank("value"))
        .groupBy("email", "field", folded("value").alias("value"))
        .agg(
            *(
                expr(f"bool_or(audience = '{audience}') AS {audience}")
                for audience in (BUYER, SUBSCRIBER)
            )
        )
    )
    field_stats = values.groupBy("email", "field").agg(
        expr("count(*) AS distinct_values"),
        expr(f"count_if({BUYER}) AS buyer_values"),
        expr(f"count_if({SUBSCRIBER}) AS subscriber_values"),
        expr("min(value) AS least_value"),
        expr("max(value) AS greatest_value"),
    )
    return field_stats.filter("distinct_values > 1")


def _classify_buyer_outcomes(
    shop: Shop, accounts: DataFrame, config: SyncConfig
) -> DataFrame:
    orders_with_lines = shop.lines.selectExpr("orders_id", "true AS filled").distinct()
    customers = (
        shop.orders.filter("customers_id IS NOT NULL")
        .join(orders_with_lines, "orders_id", "left")
        .groupBy("customers_id")
        .agg(
            expr("bool_or(filled) AS filled"),
            bool_or(is_purchase(config.canceled_status)).alias("buys"),
        )
        .join(
            accounts.selectExpr("customers_id", "fault", "true AS known"),
            "customers_id",
            "left",
        )
    )
    drop_reason = first_matching_label(
        {
            "guest": is_guest(),
            "no_lines": isnull("filled"),
            "no_account": isnull("known"),
        }
    )
    outcome = coalesce(drop_reason, "fault", expr("IF(buys, 'active', 'inactive')"))
    return customers.select(lit(BUYER).alias("audience"), outcome.alias("outcome"))


def _classify_subscriber_outcomes(shop: Shop, accounts: DataFrame) -> DataFrame:
    account_addresses = default_addresses(
        accounts, shop.addresses.withColumn("housed", lit(True)), "left"
    )
    profile_checks = {
        "no_default_address": isnull("housed"),
        "unknown_country": isnull("countries_id"),
    }
    profiles = country_names(account_addresses, shop.countries).select(
        col("customers_id").alias("account_id"),
        coalesce("fault", first_matching_label(profile_checks, "full_profile")).alias(
            "profile"
        ),
    )
    with_account_id = shop.subscriptions.withColumn("account_id", account_id())
    subscriptions = lookup(
        with_account_id, profiles, "account_id", scatter_by=SHOP_EMAIL
    )
    no_profile_reason = first_matching_label(
        {"not_confirmed": expr(f"NOT mail_status <=> {CONFIRMED}"), "guest": is_guest()}
    )
    outcome = coalesce(no_profile_reason, "profile", lit("no_account"))
    return subscriptions.select(
        lit(SUBSCRIBER).alias("audience"), outcome.alias("outcome")
    )

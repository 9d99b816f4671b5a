"""Consent checks and suppression jobs. The export itself never unsubscribes anyone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from mailroster.config import CONFIRMED, DEMO, UNSUBSCRIBED, SyncConfig
from mailroster.functions.text import folded, is_not_blank, is_marketplace
from mailroster.functions.times import epoch_seconds
from mailroster.operators.audiences import buyer_facts, build_buyer_receivers
from mailroster.operators.joins import lookup
from mailroster.operators.merge import filter_by_group, lookup_receivers
from mailroster.operators.orders import non_canceled_orders
from mailroster.operators.profiles import exclude_marketplace_accounts
from mailroster.operators.subscriptions import (
    confirmed_subscribers,
    get_latest_consent,
    get_unsubscribes,
    deactivate_receivers,
    with_normalized_address,
    with_unsubscribe_time,
)
from mailroster.schemas import RECEIVER_KEY, SCALAR_FIELDS, SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import (
    read_current_groups,
    open_groups,
    open_service_flags,
)
from mailroster.sources.tables import read_group_receivers, read_shop
from mailroster.sources.versioned import OutputFolder

_MIN_TIMESTAMP = -(2**63)


def propagate_unsubscribes(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Deactivate unsubscribed receivers across all groups and email variants.

    Writes their addresses to ``suppression_list`` and a new snapshot of ``group_receivers``, and
    returns the receivers that changed. The mailing service is notified through ``unsubscribe_outbox``.
    """
    out = OutputFolder(spark, out_dir)
    groups = open_groups(out, read_group_receivers(spark, data_dir))
    suppressed = out.table("suppression_list").replace(
        get_unsubscribes(read_shop(spark, data_dir).subscriptions, config)
    )

    flagged = with_unsubscribe_time(groups.read(), suppressed)
    should_deactivate = "left_at IS NOT NULL AND active IS NOT FALSE"
    deactivations = materialize(
        flagged.filter(should_deactivate).selectExpr(
            *RECEIVER_KEY, "active AS was_active", "left_at AS deactivated"
        )
    )
    open_service_flags(out).upsert(
        deactivations.selectExpr(*RECEIVER_KEY, "true AS mailable"), RECEIVER_KEY
    )
    groups.replace(deactivate_receivers(flagged, should_deactivate))
    return deactivations


def unsubscribe_outbox(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Queue a deactivation request to the mailing service for each unsubscribed receiver in the group.

    The records in the ``outbox`` table reuse the stored values and omit the item list. Every run requeues a
    deactivation until the service accepts it, even if the stored receiver is already inactive.
    """
    out = OutputFolder(spark, out_dir)
    stored = filter_by_group(
        read_current_groups(spark, data_dir, out_dir), config.group_id
    ).drop("orders")
    flags = filter_by_group(open_service_flags(out).read(), config.group_id).select(
        "email", "mailable"
    )
    mailable = stored.join(flags, "email", "full").filter(
        "mailable OR group_id IS NOT NULL AND active IS NOT FALSE"
    )
    flagged = with_unsubscribe_time(
        mailable, get_unsubscribes(read_shop(spark, data_dir).subscriptions, config)
    )
    return (
        Outbox(out)
        .add(deactivate_receivers(flagged.filter("left_at IS NOT NULL")))
        .select("email", *SCALAR_FIELDS)
    )


def import_service_optouts(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Sync opt-outs from the mailing service back to the shop, so that these contacts are no longer exported.

    A deactivated receiver counts as an opt-out, unless it is a buyer who had no purchase at that time, since
    the export itself deactivates those. A later confirmation overrides the opt-out. Writes all subscriptions to
    the ``subscriptions`` table, marking withdrawn ones as unsubscribed, and returns one row per opted-out address.
    """
    shop = read_shop(spark, data_dir)

    def to_epoch_or_min(column: str) -> Column:
        return coalesce(
            epoch_seconds(col(column), config.timezone), lit(_MIN_TIMESTAMP)
        )

    purchases = non_canceled_orders(shop.orders, config.canceled_status)
    first_purchases = purchases.groupBy("customers_id").agg(
        F.min(to_epoch_or_min("date_purchased")).alias("bought")
    )
    buyers = buyer_facts(shop, config).selectExpr(
        "customers_id", f"{SHOP_EMAIL} AS email"
    )
    buyers = materialize(buyers.join(first_purchases, "customers_id", "left"))
    buyer_inactivity = buyers.groupBy("email").agg(
        expr("max(bought) AS idle_until"), expr("any(bought IS NULL) AS still_idle")
    )

    deactivated = filter_by_group(
        read_current_groups(spark, data_dir, out_dir), config.group_id
    ).filter("NOT active AND deactivated > 0")
    optouts = deactivated.join(buyer_inactivity, "email", "left").filter(
        "(still_idle OR deactivated < idle_until) IS NOT TRUE"
    )
    latest_optouts = (
        with_normalized_address(optouts, "email")
        .groupBy("address")
        .agg(F.max("deactivated").alias("opted_out"))
    )
    confirmed = with_normalized_address(
        confirmed_subscribers(shop.subscriptions)
    ).groupBy("address")
    confirmed = confirmed.agg(
        F.max(to_epoch_or_min("date_added")).alias("confirmed"),
        expr("count(*) AS withdrawn_rows"),
    )
    active_buyers = (
        with_normalized_address(buyers.dropna(), "email")
        .selectExpr("address", "true AS exported_as_buyer")
        .distinct()
    )
    effective_optouts = materialize(
        latest_optouts.join(confirmed, "address", "left")
        .filter("(confirmed > opted_out) IS NOT TRUE")
        .join(active_buyers, "address", "left")
        .drop("confirmed")
        .fillna({"withdrawn_rows": 0, "exported_as_buyer": False})
    )

    flagged = lookup(
        shop.subscriptions.withColumn("address", folded(SHOP_EMAIL)),
        effective_optouts,
        "address",
    )
    status = expr(
        f"IF(opted_out IS NOT NULL AND mail_status = {CONFIRMED}, {UNSUBSCRIBED}, mail_status)"
    )
    updated_subscriptions = flagged.withColumn("mail_status", status).select(
        shop.subscriptions.columns
    )
    OutputFolder(spark, out_dir).table("subscriptions").replace(updated_subscriptions)
    return effective_optouts


def buyers_without_consent(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """List the buyers that the export would activate even though they have no current consent."""
    shop = read_shop(spark, data_dir)
    buyers = with_normalized_address(
        build_buyer_receivers(shop, config).filter("active"), "email"
    )
    without_consent = lookup(
        buyers, get_latest_consent(shop.subscriptions), "address"
    ).filter("NOT state <=> 'confirmed'")
    return lookup_receivers(
        without_consent, read_current_groups(spark, data_dir, out_dir), config.group_id
    ).selectExpr(
        "customers_id",
        "email",
        "coalesce(state, 'never') AS consent",
        "since",
        "found AS stored",
    )


def marketplace_leaks(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Find marketplace relay addresses in the mailing groups, with the customer's direct email if known.

    The direct email comes from the account of the relay address's latest order whose account has one.
    """
    shop = read_shop(spark, data_dir)
    domain = config.marketplace_domain
    direct_accounts = exclude_marketplace_accounts(shop.accounts, domain).filter(
        is_not_blank(SHOP_EMAIL)
    )
    owners = direct_accounts.selectExpr(
        "customers_id",
        f"struct(customers_id, {SHOP_EMAIL} AS replacement_email) AS owner",
    )
    relay_summary = (
        lookup(
            with_normalized_address(
                shop.orders.filter(is_marketplace(SHOP_EMAIL, domain))
            ),
            owners,
            "customers_id",
        )
        .groupBy("address")
        .agg(
            expr("count(*) AS order_count"),
            expr(
                "max_by(owner, struct(date_purchased, orders_id)) FILTER (WHERE owner IS NOT NULL) AS owner"
            ),
        )
    )
    relay_receivers = read_current_groups(spark, data_dir, out_dir).filter(
        is_marketplace("email", domain)
    )
    return lookup(
        with_normalized_address(relay_receivers, "email"), relay_summary, "address"
    ).selectExpr(*RECEIVER_KEY, "coalesce(order_count, 0) AS order_count", "owner.*")

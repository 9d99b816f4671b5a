"""A stricter export, limited to valid email addresses with newsletter consent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.emails import VALID, classify_email
from mailroster.functions.times import epoch_seconds
from mailroster.operators.audiences import build_audience_receivers
from mailroster.operators.comparison import find_new_or_changed
from mailroster.operators.joins import lookup
from mailroster.operators.merge import (
    collapse_receivers,
    filter_by_group,
    receivers_to_send,
)
from mailroster.operators.subscriptions import (
    get_latest_consent,
    with_normalized_address,
)
from mailroster.session import checkpoint
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import read_current_groups
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder


def screen_receivers(
    merged: DataFrame, subscriptions: DataFrame, config: SyncConfig
) -> DataFrame:
    """Add ``held_for`` (the suppression reason, or null) and ``consented_at``.

    Email validation errors take precedence over missing consent. Consent is based on the address's latest
    subscription, so a receiver who confirmed and later opted out is suppressed as 'unsubscribed'.
    The other consent reasons are 'unconfirmed' and 'never_subscribed'.
    """
    consent = get_latest_consent(subscriptions).select("address", "state", "since")
    email_reason = nullif(
        classify_email("email", config.marketplace_domain), lit(VALID)
    )
    consent_reason = expr("nullif(coalesce(state, 'never_subscribed'), 'confirmed')")
    joined = lookup(with_normalized_address(merged, "email"), consent, "address")
    consented_at = epoch_seconds(col("since"), config.timezone).alias("consented_at")
    return joined.select(
        *merged.columns,
        coalesce(email_reason, consent_reason).alias("held_for"),
        consented_at,
    )


def reactivate_resubscribers(
    receivers: DataFrame, stored_group: DataFrame
) -> DataFrame:
    """Reactivate subscribers who have consented since they were deactivated in the group.

    Subscriber records do not set ``active``, so the stored false value would otherwise never be overwritten.
    """
    inactive = stored_group.filter("active IS FALSE").selectExpr(
        "email", "coalesce(deactivated, 0) AS off_since"
    )
    is_resubscribed = "active IS NULL AND consented_at >= off_since"
    updates = {
        "active": expr(f"IF({is_resubscribed}, true, active)"),
        "deactivated": expr(f"IF({is_resubscribed}, 0, deactivated)"),
    }
    return (
        receivers.join(inactive, "email", "left").withColumns(updates).drop("off_since")
    )


def screened_outbox(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Queue new and changed receivers with a valid email and current consent for nightly delivery.

    They are appended to the ``outbox`` table. Suppressed receivers are written to ``held_back`` with
    the reason. Returns every receiver with its suppression reason and a ``queued`` flag.
    """
    shop = read_shop(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    merged = collapse_receivers(build_audience_receivers(shop, config))
    screened = checkpoint(screen_receivers(merged, shop.subscriptions, config))
    results = screened.select("email", "buyer_rows", "subscriber_rows", "held_for")
    out.table("held_back").replace(results.filter("held_for IS NOT NULL"))
    stored = read_current_groups(spark, data_dir, out_dir)
    eligible = reactivate_resubscribers(
        screened.filter("held_for IS NULL"), filter_by_group(stored, config.group_id)
    )
    queued = Outbox(out).add(
        find_new_or_changed(
            receivers_to_send(eligible, shop, config), stored, config.group_id
        )
    )
    return results.join(
        queued.selectExpr("email", "true AS queued"), "email", "left"
    ).fillna(False, "queued")

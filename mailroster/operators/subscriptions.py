"""Operators for newsletter subscriptions and consent status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from mailroster.config import CONFIRMED, UNSUBSCRIBED, SyncConfig
from mailroster.functions.customers import has_account
from mailroster.functions.text import first_matching_label, folded, is_not_blank
from mailroster.functions.times import epoch_seconds
from mailroster.operators.joins import lookup
from mailroster.schemas import SHOP_EMAIL


def confirmed_subscribers(subscriptions: DataFrame) -> DataFrame:
    """Filter to confirmed subscriptions without deduplicating."""
    return subscriptions.filter(f"mail_status = {CONFIRMED}")


def get_subscribed_customers(subscriptions: DataFrame) -> DataFrame:
    """Return account holders with a confirmed subscription, with the earliest one's timestamp as ``signed_up``."""
    confirmed = confirmed_subscribers(subscriptions).filter(has_account())
    return confirmed.groupBy("customers_id").agg(F.min("date_added").alias("signed_up"))


def get_subscribed_contacts(subscriptions: DataFrame) -> DataFrame:
    """Return distinct ``(customers_id, email)`` for confirmed subscribers with an account and a non-blank email."""
    subscribers = confirmed_subscribers(subscriptions).filter(
        has_account() & is_not_blank(SHOP_EMAIL)
    )
    return subscribers.select("customers_id", col(SHOP_EMAIL).alias("email")).distinct()


def with_normalized_address(df: DataFrame, email_column: str = SHOP_EMAIL) -> DataFrame:
    """Add the trimmed, lowercased email as ``address`` and drop rows with a null or blank email."""
    return df.filter(is_not_blank(email_column)).withColumn(
        "address", folded(email_column)
    )


def get_latest_consent(subscriptions: DataFrame) -> DataFrame:
    """Return the current consent status per address. Supports batch and streaming DataFrames.

    Uses the latest subscription, breaking ties by highest status so that an unsubscribe takes precedence
    over a confirmation. Returns ``state``, ``since``, ``first_confirmed`` and ``ever_unsubscribed``.
    """
    per_address = with_normalized_address(subscriptions).groupBy("address")
    history = per_address.agg(
        expr("max(struct(date_added, mail_status)) AS latest"),
        expr(
            f"min(date_added) FILTER (WHERE mail_status = {CONFIRMED}) AS first_confirmed"
        ),
        expr(f"bool_or(mail_status <=> {UNSUBSCRIBED}) AS ever_unsubscribed"),
    )
    status = col("latest.mail_status")
    state = first_matching_label(
        {"confirmed": status == CONFIRMED, "unsubscribed": status == UNSUBSCRIBED},
        "unconfirmed",
    )
    return history.select(
        "address",
        state.alias("state"),
        col("latest.date_added").alias("since"),
        "first_confirmed",
        "ever_unsubscribed",
    )


def get_unsubscribes(subscriptions: DataFrame, config: SyncConfig) -> DataFrame:
    """Return each unsubscribed ``address`` with ``left_at`` in epoch seconds, using the run timestamp if undated."""
    left_at = coalesce(epoch_seconds(col("since"), config.timezone), lit(config.run_ts))
    return (
        get_latest_consent(subscriptions)
        .filter("state = 'unsubscribed'")
        .select("address", left_at.alias("left_at"))
    )


def with_unsubscribe_time(receivers: DataFrame, unsubscribes: DataFrame) -> DataFrame:
    """Add ``left_at`` from the output of ``get_unsubscribes``, joining on the normalized ``email``."""
    normalized = receivers.withColumn("address", folded("email"))
    return lookup(normalized, unsubscribes, "address").select(
        *receivers.columns, "left_at"
    )


def deactivate_receivers(
    receivers: DataFrame, condition: str = "left_at IS NOT NULL"
) -> DataFrame:
    """Deactivate receivers matching the SQL ``condition``, using ``left_at`` as the deactivation time."""
    inactive_values = {"active": "false", "activated": "0L", "deactivated": "left_at"}
    updates = {
        name: expr(f"IF({condition}, {value}, {name})")
        for name, value in inactive_values.items()
    }
    return receivers.withColumns(updates).drop("left_at")

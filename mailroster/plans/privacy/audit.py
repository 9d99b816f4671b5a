"""Audit of consent status at the time each record was sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull

from mailroster.config import CONFIRMED, UNSUBSCRIBED
from mailroster.functions.text import first_matching_label, normalize_or_null
from mailroster.operators.calls import deduplicate_calls, is_successful_write
from mailroster.operators.joins import lookup
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.subscriptions import with_normalized_address
from mailroster.schemas import RECEIVER_KEY
from mailroster.session import materialize
from mailroster.sources.call_log import read_call_log
from mailroster.sources.tables import read_shop, read_table


def delivery_consent_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the consent status as of each successful write, and whether erasure had already been requested.

    Subscriptions and calls are unioned into one timeline per address to avoid join fan-out on frequent addresses.
    Subscriptions and erasure requests with a null timestamp are treated as the earliest.
    """
    writes = read_call_log(spark, data_dir, out_dir).filter(is_successful_write())
    calls = deduplicate_calls(
        writes, *RECEIVER_KEY, "sent_at", normalize_or_null("email").alias("address")
    )
    consent_events = with_normalized_address(
        read_shop(spark, data_dir).subscriptions
    ).groupBy("address", expr("date_added AS sent_at"))
    consent_events = consent_events.agg(
        expr("max(struct(date_added, mail_status)) AS entry")
    )
    timeline = materialize(calls.unionByName(consent_events, allowMissingColumns=True))
    with_consent = (
        build_ordered_rows(timeline, ["address"], ["sent_at", "call_id"])
        .with_running_max("in_force", col("entry"))
        .rows()
    )

    requests = with_normalized_address(
        read_table(spark, data_dir, "erasure_requests"), "email"
    )
    first_requests = requests.groupBy("address").agg(
        expr("min(struct(requested_at)) AS request")
    )
    status = col("in_force.mail_status")
    consent_conditions = {
        "never": isnull("in_force"),
        "confirmed": status == CONFIRMED,
        "unsubscribed": status == UNSUBSCRIBED,
    }
    return lookup(
        with_consent.filter("call_id IS NOT NULL"), first_requests, "address"
    ).select(
        "call_id",
        *RECEIVER_KEY,
        "sent_at",
        first_matching_label(consent_conditions, "unconfirmed").alias("consent"),
        col("in_force.date_added").alias("since"),
        expr(
            "request IS NOT NULL AND (request.requested_at > sent_at) IS NOT TRUE AS after_erasure"
        ),
    )

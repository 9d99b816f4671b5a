"""Sync run summaries, delivery audits and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, max_by, struct, when

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.replies import is_transient_error, classify_lookup
from mailroster.functions.text import first_matching_label
from mailroster.operators import payloads
from mailroster.operators.calls import (
    CALL_SORT_KEY,
    DELIVERY_KEY,
    deduplicate_calls,
    is_receiver_call,
    is_successful_write,
    is_write,
)
from mailroster.operators.joins import lookup
from mailroster.operators.merge import flatten, filter_by_group
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.subscriptions import (
    get_unsubscribes,
    deactivate_receivers,
    with_unsubscribe_time,
)
from mailroster.operators.touched import get_distinct_emails, rebuild_receivers
from mailroster.schemas import RECEIVER_KEY, SCALAR_FIELDS
from mailroster.session import materialize
from mailroster.sources.call_log import read_call_log
from mailroster.sources.outbox import Outbox
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder


def classify_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each logged response as a success or failure, and extract its error message."""
    classified = payloads.classify_responses(read_call_log(spark, data_dir, out_dir))
    return deduplicate_calls(classified, "call_kind", "http_status", "ok", "error")


def summarize_sync_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count inserted, updated and failed receivers per logged run, based on each receiver's last call."""
    calls = read_call_log(spark, data_dir, out_dir)
    # Group logins under a null email: they have no outcome, but count toward the run's start and end times.
    calls = calls.withColumn("email", when(is_receiver_call(), col("email")))
    outcome = struct(
        col("call_kind").alias("action"), is_successful_write().alias("ok")
    )
    receivers = calls.groupBy(*DELIVERY_KEY).agg(
        max_by(when(isnotnull("email"), outcome), struct(*CALL_SORT_KEY)).alias(
            "outcome"
        ),
        expr("min(sent_at) AS started"),
        expr("max(sent_at) AS ended"),
    )
    time_range_aggs = [expr("min(started) AS started"), expr("max(ended) AS ended")]
    return payloads.sync_summary(
        receivers.select("*", "outcome.*"), ["run_id", "group_id"], time_range_aggs
    )


def find_undelivered_receivers(calls: DataFrame) -> DataFrame:
    """Return the receivers whose latest call was not a successful write, with a ``retryable`` flag."""
    sort_key = struct(*CALL_SORT_KEY).alias("moment")
    calls = calls.filter(is_receiver_call()).select(
        "call_id", *RECEIVER_KEY, "call_kind", "http_status", sort_key
    )
    last_successes = (
        calls.filter(is_successful_write())
        .groupBy(*RECEIVER_KEY)
        .agg(F.max("moment").alias("success"))
    )
    last_call = "struct(call_id AS last_call_id, call_kind AS last_kind, http_status AS last_status)"
    return (
        lookup(calls, last_successes, RECEIVER_KEY)
        .filter("success IS NULL OR moment > success")
        .distinct()
        .groupBy(*RECEIVER_KEY)
        .agg(
            expr(f"max_by({last_call}, moment) AS last"),
            expr("max(success.sent_at) AS last_success_at"),
            count_if(is_write()).alias("failed_writes"),
        )
        .select(*RECEIVER_KEY, "last.*", "last_success_at", "failed_writes")
        .withColumn(
            "retryable",
            (col("last_kind") == "lookup") | is_transient_error(col("last_status")),
        )
    )


def retry_queue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the receivers whose latest call was not a successful write.

    Retryable receivers are written to the ``retry_queue`` table, and permanent failures to ``dead_letters``.
    """
    out = OutputFolder(spark, out_dir)
    undelivered = materialize(
        find_undelivered_receivers(read_call_log(spark, data_dir, out_dir))
    )
    out.table("retry_queue").replace(undelivered.filter("retryable"))
    out.table("dead_letters").replace(undelivered.filter("NOT retryable"))
    return undelivered


def retry_outbox(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild the group's retryable receivers and add them to the ``outbox`` table.

    Receivers are rebuilt from current shop data, so those no longer in an audience are not resent.
    Unsubscribed receivers are retried as deactivations, regardless of audience membership.
    """
    shop = read_shop(spark, data_dir)
    undelivered = find_undelivered_receivers(
        filter_by_group(read_call_log(spark, data_dir, out_dir), config.group_id)
    )
    emails = get_distinct_emails(undelivered.filter("retryable"))
    unsubscribed = with_unsubscribe_time(
        emails, get_unsubscribes(shop.subscriptions, config)
    ).filter("left_at IS NOT NULL")
    retries = deactivate_receivers(
        rebuild_receivers(shop, emails, config).join(unsubscribed, "email", "full")
    )
    return flatten(
        Outbox(OutputFolder(spark, out_dir)).add(retries), ["email", *SCALAR_FIELDS]
    )


def audit_delivery_protocol(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find calls that violated the lookup-then-write protocol, such as an insert after a failed lookup."""
    calls = read_call_log(spark, data_dir, out_dir).filter(is_receiver_call())
    step = when(is_write(), "write").otherwise(
        classify_lookup(col("http_status"), col("body"))
    )
    steps = deduplicate_calls(
        calls, *DELIVERY_KEY, "call_kind", "http_status", "sent_at", step.alias("step")
    )
    sequence = build_ordered_rows(materialize(steps), DELIVERY_KEY, CALL_SORT_KEY)
    sequence = (
        sequence.with_previous("before", col("step"))
        .with_next("after", col("step"))
        .rows()
    )
    violation_conditions = {
        "write_without_lookup": "step = 'write' AND coalesce(before, 'write') = 'write'",
        "write_after_failed_lookup": "step = 'write' AND before = 'failed'",
        "wrong_write": "call_kind = 'insert' AND before = 'found' OR call_kind = 'update' AND before = 'absent'",
        "lookup_without_write": "step IN ('found', 'absent') AND NOT after <=> 'write'",
    }
    finding = first_matching_label(
        {name: expr(condition) for name, condition in violation_conditions.items()}
    )
    audited = sequence.select(
        "call_id", *DELIVERY_KEY, "call_kind", "http_status", finding.alias("finding")
    )
    return audited.filter("finding IS NOT NULL")

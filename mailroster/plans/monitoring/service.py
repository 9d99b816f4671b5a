"""Mailing service availability and sync latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr, window

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.replies import is_service_error
from mailroster.functions.times import epoch_seconds, seconds_between
from mailroster.operators.calls import deduplicate_calls, is_successful_write
from mailroster.operators.joins import lookup
from mailroster.operators.merge import filter_by_group
from mailroster.operators.ordering import build_ordered_rows
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.schemas import RECEIVER_KEY, SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.call_log import read_call_log
from mailroster.sources.tables import read_shop


def service_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slot_seconds: int = 300,
) -> DataFrame:
    """Find outages: consecutive time windows in which at least half of the calls failed with a service error."""
    windowed_calls = read_call_log(spark, data_dir, out_dir).withColumns(
        {
            "slot": window("sent_at", f"{slot_seconds:d} seconds"),
            "fault": is_service_error(col("http_status")),
        }
    )
    by_window = deduplicate_calls(
        windowed_calls, "slot.start", "slot.end", "fault"
    ).groupBy("start", "end")
    outage_windows = by_window.agg(
        expr("count(*) AS calls"), expr("count_if(fault) AS faults")
    ).filter("2 * faults >= calls")
    # Gaps and islands: start - position * slot_seconds is constant across adjacent windows, so it is the outage id.
    numbered = (
        build_ordered_rows(outage_windows, [], ["start"])
        .with_position("position")
        .rows()
    )
    outage_windows = numbered.withColumn(
        "outage", epoch_seconds(col("start")) - col("position") * slot_seconds
    )
    outages = outage_windows.groupBy("outage").agg(
        expr("min(start) AS outage_start"),
        expr("max(end) AS outage_end"),
        expr("sum(calls) AS calls"),
        expr("sum(faults) AS faults"),
    )
    failed_calls = windowed_calls.filter("fault AND email IS NOT NULL").select(
        "slot.start", *RECEIVER_KEY
    )
    affected_receivers = lookup(failed_calls, outage_windows, "start", "inner").groupBy(
        "outage"
    )
    affected_receivers = affected_receivers.agg(
        count_distinct(*RECEIVER_KEY).alias("receivers_hit")
    )
    return (
        outages.join(affected_receivers, "outage", "left")
        .fillna(0, "receivers_hit")
        .drop("outage")
    )


def subscription_sync_lag(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Measure the lag to the next successful write for each subscription created since the call log began.

    Subscriptions and writes are unioned into one timeline per email and scanned in reverse to avoid a range join.
    """
    calls = read_call_log(spark, data_dir, out_dir)
    subscriptions = confirmed_subscribers(read_shop(spark, data_dir).subscriptions)
    recent_subscriptions = subscriptions.filter(
        col("date_added") >= calls.select(F.min("sent_at")).scalar()
    )
    writes = filter_by_group(calls, config.group_id).filter(is_successful_write())
    timeline = (
        writes.selectExpr("email", "sent_at AS time", "true AS written")
        .union(recent_subscriptions.selectExpr(SHOP_EMAIL, "date_added", "false"))
        .filter("email IS NOT NULL")
        .distinct()
    )
    reversed_timeline = build_ordered_rows(
        materialize(timeline), ["email"], [desc("time"), desc("written")]
    )
    sync_times = (
        reversed_timeline.with_running_min("synced_at", expr("IF(written, time, NULL)"))
        .rows()
        .filter("NOT written")
    )
    lag = seconds_between(col("time"), col("synced_at"))
    return sync_times.select(
        "email", col("time").alias("date_added"), "synced_at", lag.alias("lag_seconds")
    )

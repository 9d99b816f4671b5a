"""Streaming jobs that monitor running exports using the call log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from mailroster.functions.replies import NOT_FOUND, is_success
from mailroster.functions.times import as_instant, as_local_time, epoch_seconds
from mailroster.operators.calls import (
    DELIVERY_KEY,
    finite_elapsed_ms,
    is_receiver_call,
    is_successful_write,
)
from mailroster.operators.joins import lookup
from mailroster.session import materialize, scratch_scope
from mailroster.sources.versioned import OutputFolder
from mailroster.streaming.feeds import create_checkpointed_writer

_SLOT_KEY = (*DELIVERY_KEY, "slot")


def monitor_calls(
    calls: DataFrame,
    out: OutputFolder,
    window: str = "5 minutes",
    late_limit: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate calls, failures, timeouts and latency by window and call kind into the ``call_health`` table.

    Each call is counted once in its event-time window, even if it arrives late or is duplicated. The
    deduplication state retains every call ID unless ``late_limit``, such as '7 days', sets a watermark.
    """
    not_found = F.expr(f"call_kind = 'lookup' AND http_status <=> {NOT_FOUND}")
    events = calls.select(
        "call_id",
        "call_kind",
        as_instant(col("sent_at")).alias("sent"),
        (~is_success(col("http_status")) & ~not_found).alias("failed"),
        isnull("http_status").alias("timed_out"),
        finite_elapsed_ms().alias("ms"),
    )
    events = events.withWatermark("sent", late_limit) if late_limit else events
    aggregations = {
        "calls": "count(*)",
        "failures": "count_if(failed)",
        "timeouts": "count_if(timed_out)",
        "mean_ms": "avg(ms)",
        "max_ms": "max(ms)",
    }
    metrics = (
        events.dropDuplicates(["call_id", "sent"])
        .groupBy(F.window("sent", window), "call_kind")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregations.items()))
        .select(
            as_local_time(col("window.start")).alias("window_start"),
            "call_kind",
            *aggregations,
        )
    )
    health_table = out.table("call_health")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        health_table.upsert(batch_df, ["window_start", "call_kind"])

    return (
        create_checkpointed_writer(metrics, out, "call_health", every)
        .outputMode("update")
        .foreachBatch(process_batch)
        .start()
    )


def watch_lookups(
    calls: DataFrame, out: OutputFolder, seconds: int = 60, every: str | None = None
) -> StreamingQuery:
    """Report lookups not followed within ``seconds`` by a successful write for the same receiver and run.

    An unmatched lookup is reported immediately, and the report is retracted if a matching write arrives,
    however late. Only the first and last write of each time slot are stored, in ``write_slots``.
    Each batch scans both tables only for its own time range. Read unresolved reports with ``stalled_lookups``.
    """
    slots_table = out.table("write_slots")
    reports_table = out.table("lookup_reports")
    slot = floor(epoch_seconds(col("sent_at")) / seconds)

    def flag_settled(lookups: DataFrame, slots: DataFrame) -> DataFrame:
        is_settled = f"last_write >= sent_at OR next_write <= sent_at + INTERVAL {seconds:d} SECONDS"
        return lookup(lookups, slots, _SLOT_KEY).selectExpr(
            "call_id",
            *_SLOT_KEY,
            "sent_at",
            "http_status",
            f"({is_settled}) IS TRUE AS settled",
        )

    @scratch_scope(out.spark)
    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_calls = materialize(batch_df, out.spark)
        stack_expr = "stack(2, slot, sent_at, NULL, slot - 1, NULL, sent_at) AS (slot, last_write, next_write)"
        new_slots = new_calls.filter(is_successful_write()).selectExpr(
            *DELIVERY_KEY, stack_expr
        )
        new_slots = slots_table.append(_merge_slots(new_slots))
        slots_table.compact()

        min_slot, max_slot = new_calls.agg(F.min("slot"), F.max("slot")).first()
        stored_slots = _merge_slots(
            slots_table.read().filter(col("slot").between(min_slot, max_slot))
        )
        updates = flag_settled(
            new_calls.filter("call_kind = 'lookup'").distinct(), stored_slots
        ).filter("NOT settled")
        if reports_table.last_commit:
            reports_in_range = reports_table.read().filter(
                col("slot").between(lit(min_slot) - 1, max_slot)
            )
            updates = updates.union(
                flag_settled(reports_in_range.filter("NOT settled"), new_slots).filter(
                    "settled"
                )
            )
        # call_id determines the slot. Including slot in the key lets slot filters run before versions are merged.
        reports_table.upsert(updates, ["call_id", "slot"])

    receiver_calls = (
        calls.filter(is_receiver_call())
        .drop("body", "elapsed_ms")
        .withColumn("slot", slot)
    )
    return (
        create_checkpointed_writer(receiver_calls, out, "lookup_reports", every)
        .foreachBatch(process_batch)
        .start()
    )


def stalled_lookups(out: OutputFolder) -> DataFrame:
    """Return the lookups reported by ``watch_lookups`` that are still unresolved."""
    unresolved_df = out.table("lookup_reports").read().filter("NOT settled")
    return unresolved_df.select("call_id", *DELIVERY_KEY, "sent_at", "http_status")


def _merge_slots(slots: DataFrame) -> DataFrame:
    """Aggregate each slot to its last write and the next slot's first write, which is enough to match its lookups."""
    return slots.groupBy(*_SLOT_KEY).agg(
        F.expr("max(last_write) AS last_write"), F.expr("min(next_write) AS next_write")
    )

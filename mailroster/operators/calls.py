"""Filters and column expressions for the mailing service's API call log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from mailroster.functions.replies import is_success

CALL_SORT_KEY = ("sent_at", "call_id")

# Identifies the calls for one receiver within one run.
DELIVERY_KEY = ("run_id", "group_id", "email")


def deduplicate_calls(calls: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``call_id`` and ``columns``, one row per call. Assumes rows with the same id are exact duplicates."""
    return calls.select("call_id", *columns).distinct()


def is_receiver_call() -> Column:
    """Return whether the call looks up or writes a receiver."""
    return expr("call_kind IN ('lookup', 'insert', 'update') AND email IS NOT NULL")


def is_write() -> Column:
    """Return whether the call is an insert or update."""
    return expr("call_kind IN ('insert', 'update')")


def is_successful_write() -> Column:
    """Return whether the call successfully inserted or updated a receiver in its group."""
    return is_write() & is_success(col("http_status"))


def finite_elapsed_ms() -> Column:
    """Return the call duration, or null if it is missing, NaN or infinite."""
    return expr("IF(abs(elapsed_ms) < double('infinity'), elapsed_ms, NULL)")

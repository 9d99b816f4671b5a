"""Stored mailing groups and the related tables that track receiver state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroster.functions.text import folded
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.operators.merge import merge_into_group, upsert_receivers
from mailroster.schemas import GROUP_RECEIVER, RECEIVER_KEY
from mailroster.session import repartition_by_key
from mailroster.sources.tables import read_group_receivers
from mailroster.sources.versioned import REWRITE_THRESHOLD, OutputFolder, VersionedTable

ERASED_ADDRESSES_TABLE = "erased_addresses"

# Updates up to this size are cheap to merge on read, whatever fraction of the table they affect.
_FEW_RECEIVERS = 10_000


def open_groups(out: OutputFolder, initial: DataFrame | None = None) -> VersionedTable:
    """Open the mailing groups table in ``out``, which starts from ``initial`` or empty.

    Each row holds a receiver and the ``action`` applied by the last sync that wrote it.
    """
    initial = out.spark.range(0) if initial is None else initial
    return out.table(
        "group_receivers",
        initial.to(GROUP_RECEIVER).selectExpr("*", "'keep' AS action"),
    )


def update_group(
    groups: VersionedTable, incoming: DataFrame, emails: DataFrame, group_id: str
) -> None:
    """Upsert receivers into one stored group, reading and writing only the affected rows.

    ``emails`` must contain at least the incoming emails. If the update is large, both in row count and relative
    to the table, a new snapshot bucketed by email is written instead, so later merges need not shuffle it.
    """
    affected_count = emails.count()
    if (
        affected_count > _FEW_RECEIVERS
        and affected_count >= REWRITE_THRESHOLD * groups.read().count()
    ):
        existing_df = repartition_by_key(groups.read(), "email")
        groups.replace(
            upsert_receivers(incoming, existing_df, group_id, kept="action"),
            bucket_by="email",
        )
    else:
        groups.upsert(
            merge_into_group(incoming, groups.read(only=emails), group_id), RECEIVER_KEY
        )


def read_current_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Read the latest mailing groups from ``out_dir``, falling back to those in ``data_dir``."""
    initial = read_group_receivers(spark, data_dir)
    return (
        open_groups(OutputFolder(spark, out_dir), initial).read()
        if out_dir
        else initial
    )


def open_service_flags(out: OutputFolder) -> VersionedTable:
    """Open the table of ``mailable`` flags: whether the service may still send mail, per ``group_id`` and ``email``.

    A receiver's ``active`` flag cannot be used for this, because jobs clear it before the service is notified.
    """
    empty_df = out.spark.range(0).selectExpr(
        "'' AS group_id", "'' AS email", "true AS mailable"
    )
    return out.table("service_flags", empty_df)


def drop_erased_receivers(
    receivers: DataFrame, out: OutputFolder, by_email: bool = False
) -> DataFrame:
    """Drop rows whose normalized ``email`` matches an address that was erased from ``out``.

    ``by_email`` scans the emails a second time to find the matching raw values and anti-joins on those.
    This avoids shuffling rows that are already partitioned by email.
    """
    erased_table = out.table(ERASED_ADDRESSES_TABLE)
    if not erased_table.last_commit:
        return receivers
    normalized_df = receivers.withColumn("address", folded("email"))
    if by_email:
        erased_emails = filter_by_keys(normalized_df, erased_table.read()).select(
            "email"
        )
        return receivers.join(erased_emails, "email", "left_anti").select(
            receivers.columns
        )
    return lookup(normalized_df, erased_table.read(), "address", "left_anti").select(
        receivers.columns
    )

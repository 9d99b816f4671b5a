"""Helpers for file stream sources and checkpointed, resumable stream writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from mailroster.schemas import TABLES
from mailroster.sources.versioned import OutputFolder, VersionedTable


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(str(folder))
    )


def create_checkpointed_writer(
    df: DataFrame, out: OutputFolder, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that checkpoints to ``out`` and runs once, or at a trigger ``interval`` such as '5 minutes'."""
    writer = df.writeStream.option("checkpointLocation", f"{out.path}/_progress/{name}")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def is_new_batch(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is not yet committed to ``table``, which must record ``batch_id`` on every write.

    After a restart, Spark replays the unfinished batch, even though some tables may have committed it already.
    """
    return table.note.get("batch_id", -1) < batch_id

"""The log of calls to the mailing service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroster.sources.tables import read_table
from mailroster.sources.versioned import OutputFolder

_TABLE = "service_calls"


def log_calls(out: OutputFolder, calls: DataFrame) -> None:
    """Append a delivery's calls to the call log in ``out``."""
    out.table(_TABLE).append(calls)


def read_call_log(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Read the calls in ``data_dir``, plus any that deliveries have since logged in ``out_dir``."""
    historical_calls = read_table(spark, data_dir, _TABLE)
    return (
        OutputFolder(spark, out_dir).table(_TABLE, historical_calls).read()
        if out_dir
        else historical_calls
    )

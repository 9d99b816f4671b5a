"""Normalize columns to the encoding and time format used by receivers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailroster.functions.charsets import LATIN_1, decode_bytes
from mailroster.functions.times import epoch_seconds
from mailroster.schemas import LOCAL_TIME


def transcode_columns(
    rows: DataFrame, columns: Iterable[str], charset: str = LATIN_1
) -> DataFrame:
    """Decode the bytes of each given column using ``charset``."""
    return rows.withColumns(
        {name: decode_bytes(col(name), charset) for name in columns}
    )


def epoch_columns(rows: DataFrame, columns: Iterable[str], zone: str) -> DataFrame:
    """Convert the given columns from local time in ``zone`` to epoch seconds. Invalid times become null."""
    return rows.withColumns(
        {name: epoch_seconds(col(name).try_cast(LOCAL_TIME), zone) for name in columns}
    )

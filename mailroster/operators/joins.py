"""Skew-tolerant many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    scatter_by: str | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one or a few rows per key.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a
    shuffle and the next operator does not reuse the join's partitioning. An aggregation on the join key,
    before or after the join, would violate one of these conditions. Adding a hash of the key to the join
    keys gives the join its own partitioning, so a hot key can always be split. Spark still
    broadcasts the lookup table if its runtime size allows.

    Null join keys never match. If many are expected, set ``scatter_by`` to a column used to salt
    those rows, so the initial shuffle distributes them across all tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_sql = f"hash({', '.join(join_keys)})"
    lookup_df = lookup_df.withColumn("_route", expr(hash_sql))
    if scatter_by:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
        hash_sql = f"IF({has_null_key}, hash({scatter_by}), {hash_sql})"
    return (
        df.withColumn("_route", expr(hash_sql))
        .join(lookup_df, [*join_keys, "_route"], how)
        .drop("_route")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the distinct keys in ``keys_df``, matching on all columns of ``keys_df``."""
    return lookup(df, keys_df, keys_df.columns, "left_semi")

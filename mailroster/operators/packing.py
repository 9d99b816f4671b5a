"""Parallel next-fit bin packing of ordered rows.

Bins are treated as contiguous ranges, so the packing state is a single offset: the total space
used so far, including unused space in closed bins.

Although greedy packing appears sequential, a block of rows depends on earlier rows only through the
fill level of the open bin. Each block is therefore summarised by the space it uses for every possible
initial fill level. A recursive prefix scan over these summaries gives each block its actual starting
offset. A task processes at most one block of a key at a time, and keys with fewer rows than a
block need no summary.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    inline,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from mailroster.operators.ordering import build_ordered_rows
from mailroster.session import (
    materialize,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

_BLOCK_ROWS = 512

StepFunction = Callable[[Column, Column], Column]


def assign_bins(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    size_col: str,
    capacity: int,
    bin_col: str,
) -> DataFrame:
    """Add a 1-based bin number per key as ``bin_col``.

    Values in ``size_col`` must be positive. A row is added to the open bin if the total stays within
    ``capacity``; otherwise it starts a new bin. A row that exceeds the capacity gets its own bin.
    """

    def add_row(used: Column, row: Column) -> Column:
        free = pmod(-used, lit(capacity))
        return used + when(row[size_col] <= free, row[size_col]).otherwise(
            free + least(row[size_col], lit(capacity))
        )

    numbered = build_ordered_rows(df, [key], order).with_position("_place").rows()
    bin_number = expr(f"(_used - 1) DIV {capacity:d} + 1")
    return _prefix_scan(numbered, key, add_row, capacity).select(
        *df.columns, bin_number.alias(bin_col)
    )


def _prefix_scan(
    df: DataFrame, key: str, step_fn: StepFunction, capacity: int
) -> DataFrame:
    """Add ``_used``, the cumulative space used after each row. ``_place`` must be a 1-based row number per key."""
    spark = df.sparkSession
    block_size = max(2, min(_BLOCK_ROWS, get_hot_key_threshold(spark)))
    row_struct = struct("_place", *df.drop(key, "_place").columns)
    by_block = df.groupBy(key, expr(f"(_place - 1) DIV {block_size} + 1 AS _block"))
    blocks = materialize(
        by_block.agg(sort_array(collect_list(row_struct)).alias("_members"))
    )

    start_offset = expr("0L")
    if not blocks.filter("_block > 1").isEmpty():
        fill_levels = expr(f"sequence(0L, {capacity - 1:d}L)")
        deltas = transform(
            fill_levels, lambda level: aggregate("_members", level, step_fn) - level
        )
        # Blocks are small but expensive to summarise, so repartition across all tasks regardless of data size.
        full_blocks = blocks.filter(size("_members") == block_size).repartition(
            get_shuffle_partitions(spark), key, "_block"
        )
        summaries = full_blocks.select(
            key, col("_block").alias("_place"), deltas.alias("_growth")
        )
        offsets = _prefix_scan(
            summaries,
            key,
            lambda used, block: used + block["_growth"][used % capacity],
            capacity,
        )
        blocks = blocks.join(
            offsets.selectExpr(key, "_place + 1 AS _block", "_used"),
            [key, "_block"],
            "left",
        )
        start_offset = coalesce("_used", start_offset)

    def append_state(states: Column, element: Column) -> Column:
        return array_append(states, step_fn(element_at(states, -1), element))

    states = F.slice(
        aggregate("_members", array(start_offset), append_state), 2, block_size
    ).alias("_used")
    scanned = blocks.select(key, "_members", states).select(
        key, inline(arrays_zip("_members", "_used"))
    )
    return scanned.select(key, "_members.*", "_used")

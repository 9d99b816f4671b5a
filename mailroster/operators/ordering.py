"""Skew-tolerant ranking and window operations that never require all rows of a key in one task.

Unless a sort column specifies otherwise, sorting is ascending with nulls first and strings compare by code point.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from mailroster.operators.joins import lookup
from mailroster.session import (
    materialize,
    checkpoint,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

SortOrder = Sequence[Column | str]

_SLICE_KEY = ("_key", "_slice")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``limit`` rows for a hot key.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key, applying the limit before the shuffle as in ``top_n_per_key``."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def build_ordered_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    counts: DataFrame | None = None,
) -> OrderedRows:
    """Prepare window calculations partitioned by ``keys``, or over the whole table if ``keys`` is empty.

    Rows are counted per key unless ``counts`` already provides the keys and their ``count``. Keys above
    the hot key threshold are range-partitioned into consecutive slices; all others use a regular
    window. The order of rows that tie on ``order`` is nondeterministic.
    """
    if not keys:
        return OrderedRows(keys, order, None, _slice(df, lit(0), order))
    key_hash = xxhash64(*keys).alias("_fingerprint")
    counts = (
        df.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    hot_keys = materialize(
        counts.filter(f"count > {get_hot_key_threshold(df.sparkSession)}").drop("count")
    )
    if hot_keys.isEmpty():
        return OrderedRows(keys, order, df, None)
    regular_df, skewed_df = (
        lookup(df.select("*", key_hash), hot_keys, "_fingerprint", how).select(
            df.columns
        )
        for how in ("left_anti", "left_semi")
    )
    return OrderedRows(keys, order, regular_df, _slice(skewed_df, struct(*keys), order))


def _slice(df: DataFrame, key: Column, order: SortOrder) -> DataFrame:
    """Range-partition and sort rows, adding ``_key``, ``_slice`` (partition id) and ``_turn`` (sequence within it)."""
    # A row id breaks ties so that many identical rows can still be split across partitions. The ids and
    # the sampled range boundaries are both nondeterministic, so each step is checkpointed.
    with_ids = checkpoint(
        df.withColumns({"_key": key, "_row": monotonically_increasing_id()})
    )
    sorted_df = (
        with_ids.repartitionByRange("_key", *order, "_row")
        .drop("_row")
        .sortWithinPartitions("_key", *order)
    )
    return checkpoint(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_turn": monotonically_increasing_id()}
        )
    )


@dataclass(frozen=True)
class OrderedRows:
    """Builder for per-key window calculations. Add columns with the ``with_`` methods, then call ``rows()``.

    Each slice of a hot key is computed independently, then adjusted by a carry value from the key's
    other slices. There is at most one carry value per shuffle partition and hot key, so Spark
    can usually broadcast them.
    """

    keys: Sequence[str]
    order: SortOrder
    plain: DataFrame | None
    sliced: DataFrame | None
    task_per_slice: bool = False

    def with_position(self, name: str) -> OrderedRows:
        """Add a consecutive 1-based row number. Slices are already sorted, so they are not repartitioned."""

        def add_row_numbers(sliced: DataFrame) -> DataFrame:
            stats = sliced.groupBy(*_SLICE_KEY).agg(
                expr("count(*) AS size"), expr("min(_turn) AS first_turn")
            )
            offset = (
                zeroifnull(F.sum("size").over(_preceding_slices_window()))
                + 1
                - col("first_turn")
            )
            return _join_carry_values(sliced, stats, offset).withColumn(
                name, col("_turn") + col("_carried")
            )

        return self._add(
            name,
            lambda window: row_number().over(window).cast("bigint"),
            add_row_numbers,
        )

    def with_running_sum(self, name: str, value: Column) -> OrderedRows:
        """Add the running sum of ``value``, which must be non-null, including the current row."""
        return self._running(
            name, value, F.sum, lambda slice_sum, carry: slice_sum + zeroifnull(carry)
        )

    def with_running_min(self, name: str, value: Column) -> OrderedRows:
        """Add the running minimum of ``value``, including the current row and ignoring nulls."""
        return self._running(name, value, F.min, least)

    def with_running_max(self, name: str, value: Column) -> OrderedRows:
        """Add the running maximum of ``value``, including the current row and ignoring nulls."""
        return self._running(name, value, F.max, greatest)

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add ``value`` from the previous row (lag)."""
        return self._neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> OrderedRows:
        """Add ``value`` from the next row (lead)."""
        return self._neighbour(name, value, lead, min_by)

    def rows(self) -> DataFrame:
        """Return all rows with the added columns."""
        if self.sliced is None:
            return self.plain
        sliced = self.sliced.drop(*_SLICE_KEY, "_turn")
        return sliced if self.plain is None else self.plain.unionByName(sliced)

    def _running(
        self, name: str, value: Column, agg_fn: Callable, combine_fn: Callable
    ) -> OrderedRows:
        def running_agg(window: WindowSpec) -> Column:
            return agg_fn(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        def aggregate_across_slices(sliced: DataFrame) -> DataFrame:
            totals = sliced.groupBy(*_SLICE_KEY).agg(agg_fn(value).alias("total"))
            with_carry = _join_carry_values(
                sliced, totals, agg_fn("total").over(_preceding_slices_window())
            )
            return with_carry.withColumn(
                name, combine_fn(running_agg(_slice_window()), col("_carried"))
            )

        return self._spread()._add(name, running_agg, aggregate_across_slices)

    def _neighbour(
        self, name: str, value: Column, shift_fn: Callable, boundary_fn: Callable
    ) -> OrderedRows:
        def shift_across_slices(sliced: DataFrame) -> DataFrame:
            boundaries = sliced.groupBy(*_SLICE_KEY).agg(
                boundary_fn(value, "_turn").alias("end")
            )
            with_carry = _join_carry_values(
                sliced, boundaries, shift_fn("end").over(_key_window())
            )
            at_edge = shift_fn("_turn").over(_slice_window()).isNull()
            shifted = shift_fn(value).over(_slice_window())
            return with_carry.withColumn(
                name, when(at_edge, col("_carried")).otherwise(shifted)
            )

        return self._spread()._add(
            name, lambda window: shift_fn(value).over(window), shift_across_slices
        )

    def _spread(self) -> OrderedRows:
        """Repartition to one slice per task. A window's hash partitioning would distribute the slices unevenly."""
        if self.sliced is None or self.task_per_slice:
            return self
        repartitioned = self.sliced.repartitionById(
            get_shuffle_partitions(self.sliced.sparkSession), "_slice"
        )
        return replace(self, sliced=repartitioned, task_per_slice=True)

    def _add(
        self,
        name: str,
        window_fn: Callable[[WindowSpec], Column],
        transform_slices: Callable[[DataFrame], DataFrame],
    ) -> OrderedRows:
        plain, sliced = self.plain, self.sliced
        if plain is not None:
            plain = plain.withColumn(
                name, window_fn(Window.partitionBy(*self.keys).orderBy(*self.order))
            )
        if sliced is not None:
            sliced = transform_slices(sliced).drop("_carried")
        return replace(self, plain=plain, sliced=sliced)


def _join_carry_values(
    sliced: DataFrame, summaries: DataFrame, carry_expr: Column
) -> DataFrame:
    """Evaluate ``carry_expr`` on the one-row-per-slice ``summaries`` and join it to each row as ``_carried``."""
    return sliced.join(
        materialize(summaries.select(*_SLICE_KEY, carry_expr.alias("_carried"))),
        list(_SLICE_KEY),
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy("_turn")


def _key_window() -> WindowSpec:
    return Window.partitionBy("_key").orderBy("_slice")


def _preceding_slices_window() -> WindowSpec:
    return _key_window().rowsBetween(Window.unboundedPreceding, -1)

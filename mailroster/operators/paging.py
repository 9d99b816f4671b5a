"""Paginate an ordered audience."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, sort_array, struct

from mailroster.operators.ordering import build_ordered_rows
from mailroster.session import get_hot_key_threshold


def assign_batches(df: DataFrame, order: Sequence[str], batch_size: int) -> DataFrame:
    """Add a global ``row_rank`` and a ``batch_id`` for every ``batch_size`` rows, both 1-based."""
    ranked = build_ordered_rows(df, [], order).with_position("row_rank").rows()
    return ranked.withColumn("batch_id", expr(f"(row_rank - 1) DIV {batch_size:d} + 1"))


def export_page(
    df: DataFrame, order: Sequence[str], page: int, page_size: int
) -> DataFrame:
    """Return the rows of the given 1-based page with their global ``row_rank``.

    Early pages only need the top rows from each task. Deep pages require ranking the whole table.
    """
    if page < 1:
        raise ValueError("pages are counted from 1")
    if page * page_size > get_hot_key_threshold(df.sparkSession):
        return (
            assign_batches(df, order, page_size)
            .filter(f"batch_id = {page:d}")
            .select(*df.columns, "row_rank")
        )
    row_struct = struct(*order, *df.drop(*order).columns)
    top_rows = (
        df.orderBy(*order)
        .limit(page * page_size)
        .agg(sort_array(collect_list(row_struct)).alias("rows"))
    )
    ranked = top_rows.selectExpr("posexplode(rows) AS (index, row)").selectExpr(
        "row.*", "index + 1L AS row_rank"
    )
    return ranked.filter(f"row_rank > {(page - 1) * page_size}").select(
        *df.columns, "row_rank"
    )

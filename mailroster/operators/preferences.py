"""Exact top-k recommendations from a latent factor model, excluding items the user already owns.

Users and items are split into blocks, and each pair of blocks (a tile) is scored in one task. A tile emits only
the top k items per user, however many the user owns, so only candidate user-item pairs are materialized as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr

from mailroster.operators.ordering import top_n_per_key

_BLOCK_SIZE = 2**16
_MAX_SCORES_PER_CHUNK = 2**20


def recommend_top_items(
    users: DataFrame,
    items: DataFrame,
    owned_items: DataFrame,
    top_k: int,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return the ``top_k`` items by ``rating`` per ``user``, excluding the pairs in ``owned_items``.

    ``users`` and ``items`` are tables with a ``user`` or ``item`` id and ``features``. The rating is the dot
    product of the two feature vectors. ``slot`` is the 1-based rank, with ties broken by the lower item id.
    """
    n_rows = max(
        users.sparkSession.sparkContext.defaultParallelism,
        math.ceil(users.count() / block_size),
    )
    n_cols = max(1, math.ceil(items.count() / block_size))

    def to_matrix(block: pa.Table) -> np.ndarray:
        return (
            block["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(block.num_rows, -1)
        )

    def score_tile(user_block: pa.Table, item_block: pa.Table) -> pa.Table:
        item_block = item_block.sort_by("item")
        item_ids = item_block["item"].to_numpy()
        top_indices = np.zeros((user_block.num_rows, top_k), np.intp)
        ratings = np.full(top_indices.shape, -np.inf, np.float32)
        if user_block.num_rows and item_block.num_rows:
            user_factors = to_matrix(user_block)
            item_factors = np.ascontiguousarray(to_matrix(item_block).T)
            owned = user_block["owned"].combine_chunks()
            chunk_size = max(1, _MAX_SCORES_PER_CHUNK // len(item_ids))
            for start in range(0, user_block.num_rows, chunk_size):
                scores = user_factors[start : start + chunk_size] @ item_factors
                excluded = owned.slice(start, chunk_size)
                row_idx = np.arange(len(scores))
                owner_idx = row_idx.repeat(
                    excluded.value_lengths().fill_null(0).to_numpy()
                )
                scores[
                    owner_idx, item_ids.searchsorted(excluded.flatten().to_numpy())
                ] = -np.inf
                for rank in range(top_k):
                    top_idx = scores.argmax(axis=1)
                    (
                        top_indices[start + row_idx, rank],
                        ratings[start + row_idx, rank],
                    ) = (top_idx, scores[row_idx, top_idx])
                    scores[row_idx, top_idx] = -np.inf
        valid_mask = ratings > -np.inf
        user_ids = user_block["user"].to_numpy().repeat(valid_mask.sum(axis=1))
        return pa.table(
            {
                "user": user_ids,
                "item": item_ids[top_indices[valid_mask]],
                "rating": ratings[valid_mask],
            }
        )

    row_sql = f"pmod(user, {n_rows}) AS row"
    column_sql = f"pmod(item, {n_cols}) AS column"
    owned_lists = owned_items.groupBy("user", expr(column_sql)).agg(
        collect_list("item").alias("owned")
    )
    tiled_users = users.selectExpr(
        "user", "features", row_sql, f"explode(sequence(0, {n_cols - 1})) AS column"
    )
    tiled_items = items.selectExpr(
        "item", "features", column_sql, f"explode(sequence(0, {n_rows - 1})) AS row"
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce these partitions based on their size.
    left, right = (
        df.withColumn("tile", expr(f"row * {n_cols} + column"))
        .repartition(n_rows * n_cols, "tile")
        .groupBy("tile")
        for df in (
            tiled_users.join(owned_lists, ["user", "column"], "left"),
            tiled_items,
        )
    )
    candidates = left.cogroup(right).applyInArrow(
        score_tile, "user int, item int, rating float"
    )
    return top_n_per_key(candidates, ["user"], [desc("rating"), "item"], top_k, "slot")

"""Near-duplicate clustering using locality-sensitive hashing (LSH).

Each hash code is split into one key per hash table, and items with the same key share a bucket. Large buckets
are split into blocks, and each pair of blocks forms a tile, so a task holds at most a few thousand items at a
time. Each pair is evaluated exactly once, in the first table where it collides.

Tiles are processed in two passes. The first uses only the codes to find items with a candidate match. The second
joins content for those items and computes exact similarity. Pairs are never materialized as rows: for each item,
a tile returns its link count and one edge that preserves connectivity.

A hot bucket of near duplicates would still have quadratic cost, so its items are first compared with the most
central item, the pivot. Items close to the pivot form a *core*. By the triangle inequality, all members of a
core are linked to each other, so their pairs are counted without being compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from mailroster.llm.batches import get_bytes_and_offsets, concat_ranges, split_by_size
from mailroster.llm.corpus import sparse_join
from mailroster.operators.graph import connected_components
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.session import materialize

_BLOCK_LOAD = 1024
_BYTES_PER_LOAD_UNIT = 4096
_CROWD_SIZE = 256
_ROUNDING_MARGIN = 1e-9
_PAIRS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimilaritySearch:
    """LSH banding parameters and pair comparison functions. Pairs are passed as two arrays of row indices.

    ``plausible(codes, left, right)`` prefilters pairs using a matrix of code bytes.
    ``similarity(contents, tiles, left, right)`` computes exact similarity. Its pairs are sorted by ``left``,
    and ``tiles`` holds the start index of each tile.

    Pairs at or above ``threshold`` are linked. ``core_threshold`` must guarantee that two items exceeding it
    against the same third item are linked. If only cluster membership matters, ``threshold`` can be used for
    both, which produces larger cores but overestimates link counts.
    """

    tables: int
    key_bytes: int
    plausible: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    similarity: Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    threshold: float
    core_threshold: float


def compute_load_units(content_bytes: Column) -> Column:
    """Return the units of block capacity an item uses, so blocks are bounded in both rows and bytes."""
    return (content_bytes / _BYTES_PER_LOAD_UNIT + 1).cast("int")


def find_duplicate_clusters(
    hashed: DataFrame, contents: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Return one row per linked ``digest``, with ``n_links``, ``class_id`` and the ``leads`` flag.

    ``hashed`` has columns ``id``, ``digest``, ``code``, ``load`` and ``scope``; ``contents`` has ``digest`` and
    ``content``. Rows with the same digest are exact duplicates: they are linked to each other and compared as
    one node. All other links require matching scopes. ``class_id`` is the cluster's minimum id, and ``leads``
    marks the digest with that id as the cluster representative.
    """
    deduplicated = hashed.groupBy("digest", "code", "load", "scope").agg(
        count("*").alias("copies"), F.min("id").alias("id")
    )
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    bucket_sizes = (
        _assign_buckets(nodes, search)
        .groupBy("bucket")
        .agg(count("*").alias("size"), F.sum("load").alias("load"))
    )
    buckets = materialize(bucket_sizes.filter("size > 1"))
    nodes = _assign_cores(nodes, contents, buckets, search)

    tiled = _place_in_tiles(nodes, buckets, search)
    with_codes = lookup(
        tiled, nodes.select("node", "core", "load", "code"), "node", "inner"
    )
    candidates = materialize(
        _map_tiles(
            with_codes,
            _filter_candidate_rows,
            search,
            "tile bigint, side int, table int, node bigint",
        )
    )
    with_contents = _join_contents(candidates, nodes, contents)
    matches = materialize(
        _map_tiles(
            with_contents,
            _verify_candidates,
            search,
            "node bigint, core bigint, root bigint, links bigint",
        )
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(matches.select("core", "root")).toDF(
        "core", "component"
    )
    core_sizes = (
        nodes.groupBy("core")
        .agg(F.sum("copies").alias("core_size"))
        .filter("core_size > 1")
    )
    linked = lookup(nodes.join(link_counts, "node", "left"), core_sizes, "core").filter(
        "core_size > 1 OR links > 0"
    )
    members = materialize(
        lookup(linked, components, "core").selectExpr(
            "digest",
            "id",
            "nvl(component, core) AS component",
            "nvl(core_size, 1) - 1 + nvl(links, 0) AS n_links",
        )
    )
    representatives = members.groupBy("component").agg(
        F.min(struct(isnull("id"), "id", "digest")).alias("leader")
    )
    clusters = lookup(members, representatives, "component", "inner")
    return clusters.selectExpr(
        "digest", "n_links", "leader.id AS class_id", "digest = leader.digest AS leads"
    )


def assign_clusters(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join rows to clusters on ``digest`` and return ``id``, ``n_links``, ``class_id`` and ``leads``."""
    joined = lookup(rows.select("id", "digest"), clusters, "digest")
    return joined.selectExpr(
        "id",
        "nvl(n_links, 0) AS n_links",
        "nvl2(leads, class_id, id) AS class_id",
        "nvl(leads, true) AS leads",
    )


def _assign_buckets(nodes: DataFrame, search: SimilaritySearch) -> DataFrame:
    """Explode each node into one row per hash ``table`` and compute its ``bucket``."""
    key = substring("code", col("table") * search.key_bytes + 1, search.key_bytes)
    entries = nodes.withColumn("table", explode(lit(list(range(search.tables)))))
    return entries.withColumn("bucket", xxhash64("scope", "table", key))


def _assign_cores(
    nodes: DataFrame, contents: DataFrame, buckets: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Add a ``near_pivot`` flag and a ``core`` column: the pivot if the node is near it, else the node itself."""
    hot_buckets = buckets.filter(col("size") > _CROWD_SIZE).select("bucket", "size")
    if hot_buckets.isEmpty():
        return nodes.selectExpr("*", "false AS near_pivot", "node AS core")
    node_pivots = materialize(
        _choose_pivots(
            sparse_join(_assign_buckets(nodes, search), hot_buckets, "bucket")
        )
    )
    blocks = node_pivots.groupBy("pivot").agg(
        ceil(F.sum("load") / _BLOCK_LOAD).alias("blocks")
    )
    pivots = blocks.selectExpr(
        "`pivot`",
        "explode(sequence(0, blocks - 1)) AS block",
        "-1 AS side",
        "`pivot` AS node",
    )
    candidates = lookup(node_pivots, blocks, "pivot", "inner").selectExpr(
        "`pivot`", "pmod(xxhash64(node), blocks)", "1", "node"
    )
    tiled = materialize(
        pivots.union(candidates).select(
            xxhash64("pivot", "block").alias("tile"), "side", "node"
        )
    )
    core_members = _map_tiles(
        _join_contents(tiled, nodes, contents),
        _compare_to_pivot,
        search,
        "node bigint, core bigint",
    )
    core_columns = {"near_pivot": isnotnull("core"), "core": coalesce("core", "node")}
    return materialize(
        nodes.join(core_members, "node", "left").withColumns(core_columns)
    )


def _choose_pivots(members: DataFrame) -> DataFrame:
    """Choose each node's ``pivot``: the member of its hot buckets with the largest total hot bucket size."""
    rank = struct(F.sum("size").alias("met"), col("digest"), col("node")).alias("rank")
    members = materialize(members.select("bucket", "size", "node", "digest", "load"))
    ranks = members.groupBy("node", "digest").agg(rank).drop("digest")
    bucket_pivots = (
        lookup(members, ranks, "node", "inner")
        .groupBy("bucket")
        .agg(F.max("rank").alias("rank"))
    )
    return (
        lookup(members, bucket_pivots, "bucket", "inner")
        .groupBy("node", "load")
        .agg(F.max("rank").node.alias("pivot"))
    )


def _place_in_tiles(
    nodes: DataFrame, buckets: DataFrame, search: SimilaritySearch
) -> DataFrame:
    """Replicate each node to all tiles of its block. ``side`` is 0 for a block paired with itself, else -1 or 1.

    A bucket's largest core gets dedicated *closed* blocks, paired only with the other nodes' *open* blocks.
    """
    core_loads = (
        _assign_buckets(nodes.filter("near_pivot"), search)
        .groupBy("bucket", "core")
        .agg(F.sum("load").alias("load"))
    )
    largest_cores = core_loads.groupBy("bucket").agg(
        F.max(struct("load", "core")).alias("largest")
    )
    layouts = buckets.join(largest_cores, "bucket", "left").selectExpr(
        "bucket",
        "largest.core AS closed_core",
        f"ceil(nvl(largest.load, 0) / {_BLOCK_LOAD}) AS closed",
        f"ceil((load - nvl(largest.load, 0)) / {_BLOCK_LOAD}) AS open",
    )
    members = sparse_join(
        _assign_buckets(nodes, search),
        materialize(layouts.filter("open > 0")),
        "bucket",
    ).selectExpr(
        "*",
        "IF(core = closed_core, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open)) AS block",
        "explode(sequence(0, IF(core = closed_core, open, open + closed) - 1)) AS other",
    )
    tile_expr = "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile"
    return members.selectExpr(
        tile_expr, "int(sign(block - other)) AS side", "table", "node"
    )


def _join_contents(
    tiled: DataFrame, nodes: DataFrame, contents: DataFrame
) -> DataFrame:
    """Join content to the nodes in ``tiled``. Content for all other nodes is only scanned."""
    required_nodes = materialize(
        filter_by_keys(nodes.drop("scope", "id"), tiled.select("node").distinct())
    )
    node_contents = sparse_join(contents, required_nodes, "digest").dropDuplicates(
        ["node"]
    )
    return lookup(tiled, node_contents.drop("digest"), "node", "inner")


def _map_tiles(
    rows: DataFrame,
    func: Callable[[pa.Table, SimilaritySearch], pa.Table],
    search: SimilaritySearch,
    schema: str,
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            bounds = np.append(_tile_starts(tiles), len(tiles))
            for start, stop in split_by_size(
                np.add.reduceat(tiles["load"].to_numpy(), bounds[:-1]), _BLOCK_LOAD
            ):
                yield from func(
                    tiles[bounds[start] : bounds[stop]], search
                ).to_batches()

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        if last_tile_start := _tile_starts(rows)[-1]:
            yield rows[:last_tile_start]
        pending = rows[last_tile_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _tile_starts(rows: pa.Table) -> np.ndarray:
    tile_ids = rows["tile"].to_numpy()
    return np.flatnonzero(np.append(True, tile_ids[1:] != tile_ids[:-1]))


def _filter_candidate_rows(rows: pa.Table, search: SimilaritySearch) -> pa.Table:
    is_candidate = np.zeros(len(rows), bool)
    is_candidate[np.concatenate(_find_candidate_pairs(rows, search))] = True
    return rows.select(["tile", "side", "table", "node"]).filter(is_candidate)


def _compare_to_pivot(rows: pa.Table, search: SimilaritySearch) -> pa.Table:
    """Compare each tile's pivot (its first row) with the other rows and return the core members."""
    starts = _tile_starts(rows)
    nodes = rows["node"].to_numpy()
    candidates = np.flatnonzero(rows["side"].to_numpy() > 0)
    pivots = starts[starts.searchsorted(candidates, "right") - 1]
    similarity = search.similarity(
        rows["content"].combine_chunks(), starts, pivots, candidates
    )
    in_core = similarity >= search.core_threshold + _ROUNDING_MARGIN
    return pa.table(
        {"node": nodes[candidates[in_core]], "core": nodes[pivots[in_core]]}
    )


def _verify_candidates(rows: pa.Table, search: SimilaritySearch) -> pa.Table:
    """Return each node's count of verified ``links`` outside its core, and its minimum connected core as ``root``."""
    left, right = _find_candidate_pairs(rows, search)
    is_match = (
        search.similarity(
            rows["content"].combine_chunks(), _tile_starts(rows), left, right
        )
        >= search.threshold
    )
    nodes, first_row, node_idx = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    left = node_idx[left[is_match]]
    right = node_idx[right[is_match]]
    copies = rows["copies"].to_numpy()[first_row]
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    cores, core_idx = np.unique(rows["core"].to_numpy()[first_row], return_inverse=True)
    roots = cores[_label_components(len(cores), core_idx[left], core_idx[right])]
    columns = {
        "node": nodes,
        "core": cores[core_idx],
        "root": roots[core_idx],
        "links": link_counts.astype(np.int64),
    }
    return pa.table(columns).filter(link_counts > 0)


def _find_candidate_pairs(
    rows: pa.Table, search: SimilaritySearch
) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs that pass the prefilter, share a tile but not a core, and collide in no earlier table."""
    side, table, core = (rows[name].to_numpy() for name in ("side", "table", "core"))
    codes = get_bytes_and_offsets(rows["code"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    keys = np.zeros((len(rows), search.tables, 8), np.uint8)
    keys[:, :, : search.key_bytes] = codes[
        :, : search.tables * search.key_bytes
    ].reshape(len(rows), search.tables, -1)
    keys = keys.view(np.uint64)[:, :, 0].T.copy()

    row_idx = np.arange(len(rows))
    tile = _tile_starts(rows).searchsorted(row_idx, "right")
    tile_ends = tile.searchsorted(tile, "right")
    right_starts = np.select(
        [side == 0, side < 0],
        [row_idx + 1, (3 * tile + side).searchsorted(3 * tile + 1)],
        tile_ends,
    )
    pair_batches = []
    for start, stop in split_by_size(tile_ends - right_starts, _PAIRS_PER_BATCH):
        pair_counts = (tile_ends - right_starts)[start:stop]
        left = np.repeat(row_idx[start:stop], pair_counts)
        right = concat_ranges(right_starts[start:stop], pair_counts)
        for prev_table in range(table[start:stop].max()):
            is_new = (table[left] <= prev_table) | (
                keys[prev_table][left] != keys[prev_table][right]
            )
            left, right = left[is_new], right[is_new]
        is_candidate = (core[left] != core[right]) & search.plausible(
            codes, left, right
        )
        pair_batches.append((left[is_candidate], right[is_candidate]))
    return tuple(map(np.concatenate, zip(*pair_batches, strict=True)))


def _label_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex with the minimum index in its connected component."""
    root = np.arange(num_vertices)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root

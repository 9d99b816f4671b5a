"""Corpus mixing to target weights over a tree of domains, languages and sources, using the DataFrame API.

A node's capacity is its token count times ``max_epochs``. Each node's budget is split among its children by
weight. Budget beyond a child's capacity is redistributed to its siblings, and reaches the parent's siblings
only once all children are at capacity. Each source is then sampled epoch by epoch, in a seeded order, until
its budget is met.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    posexplode,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from mailroster.llm.corpus import (
    pack_columns,
    text_or_empty,
    unpack_columns,
    split_words,
)
from mailroster.operators.joins import lookup
from mailroster.session import materialize

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a corpus mixture.

    Weights are relative to the siblings present in the corpus. Unlisted and null names get ``other_weight``,
    and a weight of 0 excludes a node. Sources missing from ``domains`` have a null domain.
    The budget is ``total_tokens`` if set, otherwise ``share`` times the corpus token count.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    other_weight: float = 1.0
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level_weights in self.weights
            for weight in level_weights.values()
        ]
        values = (
            *weights,
            self.other_weight,
            self.total_tokens or 0,
            self.share,
            self.max_epochs,
        )
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in ``LEVELS`` order."""
        return self.domain_weights, self.lang_weights, self.source_weights


def mix_corpus(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per document and epoch in which it is sampled, adding ``domain``, ``epoch`` and ``n_tokens``.

    ``token_count`` defaults to the word count. Documents are never truncated, however long, so a source's last
    one may exceed the budget. Texts with no tokens, including nulls, are dropped. A null id, language or source
    is treated as a regular value. Duplicate rows all count towards the budget and are kept or dropped together.

    The texts are only joined to a table with one row per source, and are never sorted.
    """
    token_count = (
        size(split_words(text_or_empty())) if token_count is None else token_count
    )
    doc_hash = xxhash64(lit(config.seed), "doc_id", text_or_empty())
    packed = pack_columns(
        docs,
        leaf=_leaf_key(config),
        identity=doc_hash,
        tokens=token_count.cast("bigint"),
    )
    doc_sizes = materialize(packed.drop("doc")).filter("tokens > 0")
    cutoffs = materialize(
        _compute_epoch_cutoffs(
            doc_sizes, materialize(_allocate_leaf_budgets(doc_sizes, config))
        )
    )

    in_partial_epoch = coalesce(_sampling_key() <= col("last_draw"), lit(False))
    n_epochs = when(
        col("tokens") > 0, col("full_epochs") + in_partial_epoch.cast("int")
    )
    epochs = posexplode(array_repeat(lit(True), n_epochs.cast("int"))).alias(
        "epoch", "read"
    )
    sampled = lookup(packed, cutoffs, "leaf", "inner").select(
        "doc", "leaf", "tokens", epochs
    )
    return unpack_columns(
        sampled,
        {
            "domain": col("leaf.domain"),
            "epoch": col("epoch"),
            "n_tokens": col("tokens"),
        },
    )


def plan_budgets(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the ``mix_corpus`` plan: ``documents``, ``supply`` and ``budget`` per domain, language and source."""
    token_count = (
        size(split_words(text_or_empty())) if token_count is None else token_count
    )
    doc_sizes = docs.select(
        _leaf_key(config).alias("leaf"), token_count.cast("bigint").alias("tokens")
    ).filter("tokens > 0")
    return _allocate_leaf_budgets(doc_sizes, config).select(
        "leaf.*", "documents", "supply", "budget"
    )


def _leaf_key(config: MixtureConfig) -> Column:
    lang, source = (col(name).cast("string").alias(name) for name in LEVELS[1:])
    return struct(
        _map_lookup(config.domains, source).cast("string").alias("domain"), lang, source
    )


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    if not mapping:
        return lit(None)
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def _allocate_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget top-down, capping each node at the total capacity of its leaves."""
    weights = [
        coalesce(
            _map_lookup(level_weights, col("leaf")[level]).cast("double"),
            lit(float(config.other_weight)),
        )
        for level, level_weights in zip(LEVELS, config.weights, strict=True)
    ]
    leaves = materialize(
        doc_sizes.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("tokens").alias("supply")
        )
    )
    leaves = leaves.withColumn(
        "capacity", when(least(*weights) > 0, col("supply") * float(config.max_epochs))
    )
    total_budget = (
        F.sum("supply") * config.share
        if config.total_tokens is None
        else lit(config.total_tokens)
    )
    budgets = leaves.groupBy(_node_path(0).alias("node")).agg(
        total_budget.cast("double").alias("budget")
    )
    active_leaves = leaves.filter("capacity > 0")
    for depth, weight in enumerate(weights):
        children = active_leaves.groupBy(
            _node_path(depth).alias("node"),
            _node_path(depth + 1).alias("child"),
            weight.alias("weight"),
        )
        budgets = _allocate_sibling_budgets(
            lookup(
                children.agg(F.sum("capacity").alias("capacity")),
                budgets,
                "node",
                "inner",
            )
        )
    leaf_budgets = lookup(
        active_leaves.withColumn("node", _node_path(len(LEVELS))),
        budgets,
        "node",
        "inner",
    )
    return leaf_budgets.select(
        "leaf", "documents", "supply", F.round("budget").cast("bigint").alias("budget")
    )


def _node_path(depth: int) -> Column:
    return F.slice(array(*(col("leaf")[level] for level in LEVELS)), 1, depth)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weighted water-filling, capping each at its capacity."""
    sibling_window = Window.partitionBy("node")
    asc_window = sibling_window.orderBy(col("capacity") / col("weight"), "child")
    desc_window = sibling_window.orderBy(
        desc(col("capacity") / col("weight")), desc("child")
    )
    rate = (col("budget") - _exclusive_running_sum("capacity", asc_window)) / F.sum(
        "weight"
    ).over(desc_window)
    allocation = least("capacity", col("weight") * F.max("rate").over(sibling_window))
    return (
        children.withColumn("rate", rate)
        .select(col("child"), allocation)
        .toDF("node", "budget")
    )


def _compute_epoch_cutoffs(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute each leaf's ``full_epochs`` and ``last_draw``, the largest sampling key in its final partial epoch.

    A leaf's n sampling keys are bucketed into about sqrt(n) ranges. Cumulative token counts identify the range
    where the budget is exhausted, so only that range needs sorting.
    """
    budgets = budgets.withColumns(
        {"full_epochs": expr("budget div supply"), "rest": expr("budget % supply")}
    )
    keyed_docs = lookup(
        doc_sizes, budgets.filter("rest > 0"), "leaf", "inner"
    ).withColumn("draw", _sampling_key())
    keyed_docs = keyed_docs.withColumn(
        "range", floor(col("draw") / 2.0**64 * sqrt("documents"))
    )
    range_totals = keyed_docs.groupBy("leaf", "range", "rest").agg(
        F.sum("tokens").alias("tokens")
    )
    remaining = col("rest") - _exclusive_running_sum(
        "tokens", Window.partitionBy("leaf").orderBy("range")
    )
    cutoff_ranges = (
        range_totals.withColumn("left", remaining)
        .filter("left BETWEEN 1 AND tokens")
        .select("leaf", "range", "left")
    )

    boundary_docs = lookup(
        keyed_docs, materialize(cutoff_ranges), ["leaf", "range"], "inner"
    )
    key_totals = boundary_docs.groupBy("leaf", "left", "draw").agg(
        F.sum("tokens").alias("tokens")
    )
    running_totals = key_totals.withColumn(
        "before",
        _exclusive_running_sum("tokens", Window.partitionBy("leaf").orderBy("draw")),
    )
    cutoff_keys = (
        running_totals.filter("before < left")
        .groupBy("leaf")
        .agg(F.max("draw").alias("last_draw"))
    )
    return budgets.select("leaf", "full_epochs").join(cutoff_keys, "leaf", "left")


def _sampling_key() -> Column:
    """Return the hash that orders a document within its leaf's final partial epoch."""
    return xxhash64("identity", "full_epochs")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )

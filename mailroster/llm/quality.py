"""Quality filtering: two fixed thresholds, then outlier detection within each language and source.

Uses only DataFrame functions. The texts are scanned once; the estimates are fitted on a small table of
per-document statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    get,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mailroster.llm.corpus import (
    WORD_CHARACTER,
    evaluate_once,
    pack_columns,
    quoted,
    row_key,
    sparse_join,
    text_or_empty,
    unpack_columns,
    split_words,
)
from mailroster.llm.robust import chi_square_quantile, fit_mcd, squared_distance
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.session import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 8
# Maps each statistic, transformed to be roughly normal, to its minimum standard deviation in any group.
_STATISTICS = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.09,
    "ln(n_different_words + 1) / ln(n_words + 1)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.08,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    ``support`` is the fraction of a group assumed to be inliers. ``false_alarms`` is the false positive rate
    under a normal distribution. A (language, source) pair with fewer than ``min_group`` documents is compared
    against its whole language, or against the whole corpus if the language is also too small.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    false_alarms: float = 1e-6
    min_group: int = 50

    def __post_init__(self) -> None:
        if (
            self.min_words < 1
            or not 0.5 <= self.support < 1
            or not 0 < self.false_alarms < 1
        ):
            raise ValueError(
                "min_words must be positive, support in [0.5, 1) and false_alarms in (0, 1)"
            )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and the robust Mahalanobis ``distance`` per document.

    Documents that fail the fixed thresholds, including null and empty texts, get a null distance and are excluded
    from the fit. Long texts are not truncated. A null language or source is treated as a regular value. Each input
    row is counted once and yields one output row, even if duplicated or missing an id; equal rows get equal results.
    """
    passthrough = struct(*map(quoted, keep)).alias("doc")
    strata = (col(name).cast("string") for name in ("lang", "source"))
    counts_df = materialize(
        _with_counts(docs.select(passthrough, *strata, text_or_empty().alias("text")))
    )
    base_failed = expr(
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    )
    features_df = counts_df.withColumns(
        {
            "base_failed": base_failed,
            "x": when(~base_failed, array(*map(expr, _STATISTICS))),
        }
    )
    passed_df = features_df.filter(~base_failed)

    peer_groups_df = materialize(_select_peer_groups(passed_df, rules.min_group))
    points_df = filter_by_keys(
        passed_df.select(explode(_candidate_groups()).alias("group"), "x"),
        peer_groups_df.select("group"),
    )
    estimates_df = fit_mcd(
        materialize(points_df), list(_STATISTICS.values()), rules.support
    )
    stratum_estimates_df = materialize(
        lookup(peer_groups_df, estimates_df, "group", "inner")
    )
    joined_df = lookup(
        features_df.withColumn("stratum", _candidate_groups()[0]),
        stratum_estimates_df,
        "stratum",
    )
    scored_df = joined_df.withColumn(
        "distance", sqrt(F.abs(squared_distance(len(_STATISTICS))))
    )

    max_distance = chi_square_quantile(1 - rules.false_alarms, len(_STATISTICS)) ** 0.5
    is_kept = ~col("base_failed") & (col("distance") <= max_distance)
    output_columns = {name: col(name) for name in (*COUNT_COLUMNS, "base_failed")}
    return unpack_columns(
        scored_df, output_columns | {"kept": is_kept, "distance": col("distance")}
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, unchanged."""
    join_key = row_key(to_json(struct("lang", "source")))
    quality_df = evaluate_quality(
        docs.select(join_key.alias("key"), "text", "lang", "source"),
        rules,
        keep=["key"],
    )
    rejected_keys_df = materialize(
        quality_df.filter("NOT kept").select("key").distinct()
    )
    return unpack_columns(
        sparse_join(
            pack_columns(docs, key=join_key), rejected_keys_df, "key", "left_anti"
        ),
        {},
    )


def _with_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with its word, character and line counts."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = (
        df.withColumn("words", evaluate_once(split_words(text)))
        .withColumn(
            "hashes", evaluate_once(transform(words, lambda word: xxhash64(word)))
        )
        .withColumn(
            "windows", evaluate_once(_sorted_windows_if_repeated(words, col("hashes")))
        )
        .withColumn("repeats", evaluate_once(_repeated_window_starts(col("windows"))))
        .withColumn(
            "lines",
            evaluate_once(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
            ),
        )
    )
    counts = {
        "n_words": size(words),
        "n_different_words": size(array_distinct("hashes")),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": zeroifnull(_count_covered_words(col("repeats"))),
    }
    other_columns = (name for name in df.columns if name != "text")
    return tokenized_df.select(
        *other_columns,
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )


def _sorted_windows_if_repeated(words: Column, hashes: Column) -> Column:
    """Return the sliding windows as sorted (words, start) structs, or null if their hashes are all distinct."""
    starts = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)
    n_distinct = size(
        array_distinct(
            transform(starts, lambda i: xxhash64(F.slice(hashes, i, _WINDOW_WORDS)))
        )
    )
    windows = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", F.slice(words, i, _WINDOW_WORDS)).alias("words"),
            i.alias("start"),
        ),
    )
    return when(
        size(words) > _WINDOW_WORDS,
        when(n_distinct <= size(words) - _WINDOW_WORDS, sort_array(windows)),
    )


def _repeated_window_starts(windows: Column) -> Column:
    def is_duplicate(window: Column, i: Column) -> Column:
        return (get(windows, i - 1).words == window.words) | (
            get(windows, i + 1).words == window.words
        )

    return sort_array(F.filter(windows, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, without double-counting overlaps."""
    increments = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(_WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _candidate_groups() -> Column:
    """Return a document's group keys, most specific first: language and source, language, whole corpus."""
    keys = (to_json(array(*columns)) for columns in (("lang", "source"), ("lang",)))
    return array(*map(xxhash64, keys), lit(0))


def _select_peer_groups(passed_df: DataFrame, min_group_size: int) -> DataFrame:
    """Map each ``stratum`` (language and source) to its most specific ``group`` with enough documents."""
    strata_df = materialize(passed_df.groupBy("lang", "source").count())
    candidates_df = strata_df.select(
        _candidate_groups()[0].alias("stratum"),
        "count",
        posexplode(_candidate_groups()).alias("width", "group"),
    )
    eligible_df = (
        candidates_df.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(f"size >= {min_group_size} OR `group` = 0")
    )
    return (
        filter_by_keys(candidates_df, eligible_df.select("group"))
        .groupBy("stratum")
        .agg(min_by("group", "width").alias("group"))
    )

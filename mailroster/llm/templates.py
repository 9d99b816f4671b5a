"""Remove lines whose template recurs across documents, using only DataFrame functions.

Lines are parsed with a fixed-depth tree, as in Drain (He et al., 2017): the token count and the leading
tokens determine the leaf. Drain then compares the lines in a leaf in arrival order. This implementation
counts tokens by position within each leaf instead, which needs only aggregations and is order-independent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    get,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from mailroster.llm.corpus import (
    evaluate_once,
    pack_columns,
    row_key,
    sparse_join,
    text_or_empty,
    unpack_columns,
    split_words,
)
from mailroster.operators.joins import lookup
from mailroster.session import materialize

WILDCARD = "<*>"

_VARIABLE_TOKEN = r"(?<![^ ])(?=[^ ]*?(?:[0-9@]|://))[^ ]+"


@dataclass(frozen=True)
class TemplateRules:
    """Settings for extracting line templates and detecting recurring ones.

    Tokens containing a digit, ``@`` or ``://`` are always variable. The first ``depth`` tokens select the leaf.
    A line's remaining tokens are ranked by frequency within the leaf: the top ``similarity`` fraction, including
    ties, is constant and the rest is variable. A template is recurring if it appears in at least ``min_docs``
    documents. A line with no constant token is its own template, so it only matches lines with identical tokens.
    Blank lines have no template.
    """

    depth: int = 3
    similarity: float = 0.5
    min_docs: int = 5

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_docs < 2 or not 0 < self.similarity <= 1:
            raise ValueError(
                "depth must be positive, min_docs at least 2, and similarity in (0, 1]"
            )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), keep_first: bool = False
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    With ``keep_first``, each template's lines are kept in the document with the lowest id, so one copy of
    heavily duplicated text remains. Null ids sort last, and ties are broken by a hash of the text.

    Returns one row per input row. Null texts, empty texts and blank lines are unchanged, and long lines and texts
    are not truncated. Rows with the same id and text count as one document and get the same result.
    """
    recurring_lines = find_recurring_lines(docs, rules)
    lines_to_drop = (
        recurring_lines.filter("key != first_key") if keep_first else recurring_lines
    )
    drops_by_doc = lines_to_drop.groupBy("key").agg(
        collect_set("line_no").alias("dropped")
    )
    joined = lookup(pack_columns(docs, key=row_key()), drops_by_doc, "key")
    joined = joined.withColumn(
        "lines", evaluate_once(split(col("doc.text").cast("string"), "\n"))
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    filtered_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    output_columns = {
        "text": when(isnull("dropped"), col("doc.text")).otherwise(filtered_text),
        "n_lines": zeroifnull(array_size("lines")).cast("bigint"),
        "n_dropped_lines": zeroifnull(array_size("dropped")).cast("bigint"),
    }
    return unpack_columns(joined, output_columns)


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return lines with a recurring ``template``, with document ``key``, ``line_no``, ``n_docs`` and ``first_key``."""
    lines = _explode_lines(docs, rules)
    # A leaf with fewer than ``min_docs`` lines has no recurring template. This prunes most prose by leaf hash alone.
    frequent_leaves = materialize(
        lines.groupBy("leaf")
        .count()
        .filter(col("count") >= rules.min_docs)
        .select("leaf")
    )
    candidates = sparse_join(lines, frequent_leaves, "leaf").withColumn(
        "masked", evaluate_once(_mask_variable_tokens(split_words(col("line"))))
    )
    # Only a line that starts with a variable token can end up with no constant token and need a fallback.
    fallback_template = when(
        col("masked").startswith(WILDCARD), concat_ws(" ", split_words(col("line")))
    ).alias("wording")
    candidates = materialize(
        candidates.select(
            "key", "line_no", "leaf", col("masked").alias("line"), fallback_template
        )
    )
    candidates = candidates.withColumn("form", xxhash64("line"))

    line_counts = materialize(
        candidates.groupBy("leaf", "form", "line").agg(count("*").alias("copies"))
    )
    parsed = lookup(
        candidates.drop("line"),
        _extract_templates(line_counts, rules),
        ["leaf", "form"],
        "inner",
    )
    parsed = materialize(
        parsed.select(
            "key", "line_no", coalesce("template", "wording").alias("template")
        )
    )
    template_docs = parsed.select("template", "key").distinct()
    first_key = F.min(struct(isnull("key.id"), "key")).key.alias("first_key")
    doc_counts = template_docs.groupBy("template").agg(
        count("*").alias("n_docs"), first_key
    )
    recurring_lines = lookup(
        parsed, doc_counts.filter(col("n_docs") >= rules.min_docs), "template", "inner"
    )
    return recurring_lines.select("key", "line_no", "template", "n_docs", "first_key")


def _explode_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return one row per non-blank line, with its ``leaf`` hash."""
    lines = docs.select(row_key().alias("key"), "text").select(
        "key", posexplode(split(text_or_empty(), "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("tokens", evaluate_once(split_words(col("line")))).filter(
        size("tokens") > 0
    )
    leaf = xxhash64(
        size("tokens"), _mask_variable_tokens(F.slice("tokens", 1, rules.depth))
    )
    return lines.select("key", "line_no", "line", evaluate_once(leaf).alias("leaf"))


def _mask_variable_tokens(tokens: Column) -> Column:
    return regexp_replace(concat_ws(" ", tokens), _VARIABLE_TOKEN, WILDCARD)


def _extract_templates(line_counts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the ``template`` of each distinct masked line, or null if it has no constant token."""
    line_tokens = line_counts.select(
        "leaf", "form", "copies", posexplode(split("line", " ")).alias("place", "token")
    )
    token_counts = line_tokens.groupBy("leaf", "place", "token").agg(
        F.sum("copies").alias("support")
    )
    tokens_with_support = lookup(
        line_tokens, token_counts, ["leaf", "place", "token"], "inner"
    )
    lines = tokens_with_support.groupBy("leaf", "form").agg(
        sort_array(collect_list(struct("place", "token", "support"))).alias("fields")
    )
    supports = sort_array(
        F.slice(col("fields.support"), rules.depth + 1, size("fields")), asc=False
    )
    min_support = get(supports, ceil(size(supports) * rules.similarity).cast("int") - 1)
    tokens = transform(
        "fields", lambda f: when(f.support < col("needed"), WILDCARD).otherwise(f.token)
    )
    templated = lines.withColumn("needed", evaluate_once(min_support)).withColumn(
        "tokens", evaluate_once(tokens)
    )
    has_constant = exists("tokens", lambda token: token != WILDCARD)
    return templated.select(
        "leaf", "form", when(has_constant, concat_ws(" ", "tokens")).alias("template")
    )

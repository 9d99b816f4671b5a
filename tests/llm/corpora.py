"""Small test corpora. All texts are generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc key id digest words lines tokens x group leaf spans edits code score kept n_tokens epoch label "
    "weight template count _route _rank c0 a.b"
).split()


def generate_text(
    seed: object, num_words: int, syllables: list[str] = SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Nulls in every column, blank and very long texts, a duplicate row, and an ID shared by two different texts.
EDGE_CASE_ROWS = [
    (9001, None, "en", "src1"),
    (9002, "", None, "src1"),
    (9003, " \t\n", "en", None),
    (9004, generate_text("long", 30_000), "en", "src1"),
    (None, generate_text("no id", 60), "en", "src1"),
    (None, None, None, None),
    (9005, generate_text("twice", 60), "en", "src1"),
    (9005, generate_text("twice", 60), "en", "src1"),
    (9005, generate_text("same id", 60), None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows of ID, text and optional language and source, adding ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (*row, "en", "src1")[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    return create_df(spark, SCHEMA, full_rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def find_connected_components(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each row's ID, its degree and the minimum ID in its component. Edges are pairs of row indices."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    min_ids = (
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    )
    return list(zip(ids, degrees, min_ids, strict=True))

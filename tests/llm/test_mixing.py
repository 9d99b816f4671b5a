"""Tests for token budget allocation and document sampling, using hand-computed budgets."""

from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from mailroster.llm.mixing import MixtureConfig, mix_corpus, plan_budgets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_sorted

CORPUS_SIZES = {
    ("en", "crawl"): 3000,
    ("en", "blog"): 100,
    ("de", "crawl"): 3000,
    ("en", "novels"): 200,
}
MIXTURE = MixtureConfig(
    domains={"crawl": "web", "blog": "web", "novels": "books"},
    domain_weights={"web": 3, "books": 1},
    lang_weights={"en": 2, "de": 1},
    max_epochs=2,
)


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [
        leaf for leaf, tokens in CORPUS_SIZES.items() for _ in range(tokens // 10)
    ]
    return documents(
        spark,
        [(n, generate_text(n, 5 + n % 2 * 10), *leaf) for n, leaf in enumerate(leaves)],
    )


@pytest.mark.parametrize(
    "changes, novels, german, blog, crawl",
    [
        ({"total_tokens": 400}, 100, 100, 100, 100),
        ({"total_tokens": 1200}, 300, 300, 200, 400),
        ({"total_tokens": 4000}, 400, 1200, 200, 2200),
        ({"total_tokens": 11_000}, 400, 4400, 200, 6000),
        ({"share": 9}, 400, 6000, 200, 6000),
        ({"total_tokens": 1200, "source_weights": {"novels": 0}}, None, 400, 200, 600),
    ],
)
def test_budget_shortfall_is_reallocated_to_siblings_before_ancestors(
    docs, changes, novels, german, blog, crawl
):
    budgets = [
        row[-1]
        for row in collect_sorted(plan_budgets(docs, replace(MIXTURE, **changes)))
    ]
    assert budgets == [budget for budget in (novels, german, blog, crawl) if budget]


@pytest.mark.parametrize("seed", [0, 1])
def test_each_leaf_samples_full_epochs_then_shortest_prefix_meeting_budget(docs, seed):
    expected = []
    for leaf, budget in zip(CORPUS_SIZES, (400, 200, 300, 300), strict=True):
        full_epochs, remainder = divmod(budget, CORPUS_SIZES[leaf])
        sort_key = xxhash64(
            xxhash64(lit(seed), "doc_id", "text"), lit(full_epochs).cast("bigint")
        )
        leaf_rows = collect_sorted(
            docs.filter(array("lang", "source") == lit(list(leaf))).select(
                sort_key, "doc_id", "text"
            )
        )
        token_offsets = accumulate(
            (len(text.split()) for *_, text in leaf_rows), initial=0
        )
        expected += [
            (row[1], epoch)
            for row, offset in zip(leaf_rows, token_offsets)
            for epoch in range(full_epochs + (offset < remainder))
        ]
    mixed_df = mix_corpus(
        docs.repartition(3), replace(MIXTURE, total_tokens=1200, seed=seed)
    )
    assert collect_sorted(mixed_df.select("doc_id", "epoch")) == sorted(expected)


def test_single_epoch_keeps_all_non_blank_edge_case_rows(spark):
    mixed_df = mix_corpus(documents(spark, EDGE_CASE_ROWS), MixtureConfig()).select(
        "doc_id", "text", "lang", "source", "epoch", "leaf"
    )
    assert collect_sorted(mixed_df) == sort_rows(
        (*row, 0, "extra") for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )


def test_handles_empty_input(spark):
    assert mix_corpus(documents(spark, []), MIXTURE).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig(lang_weights={"en": -1})

"""Tests for detecting and removing template lines injected into synthetic documents."""

import pytest

from mailroster.llm.templates import drop_template_lines, find_recurring_lines
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_sorted


def page(n):
    """Return a document's lines, each paired with whether it comes from a recurring template."""
    return [
        (
            f"Posted by user {generate_text(n, 1)} in the {('news', 'sport')[n % 2]} section",
            True,
        ),
        (generate_text((n, "body"), 8), False),
        ("", False),
        (f"Posted by user {generate_text((n, 'same leaf'), 5)}", False),
        (f" Page {n}  of\t{n + 7}\r", True),
        (f"{n} 2 3", False),
        ("Read more", True),
        ("In only four documents" if n < 4 else generate_text((n, "end"), 4), False),
    ]


PAGES = [(n, "\n".join(line for line, _ in page(n))) for n in range(8)]
UNCHANGED_DOCS = [
    (50, "A line within one document\n" * 9),
    *[(51, "A row that is repeated")] * 6,
    *EDGE_CASE_ROWS,
]


def test_replaces_variable_fields_with_wildcards(spark):
    assert collect_sorted(
        find_recurring_lines(documents(spark, PAGES))
        .select("template", "n_docs")
        .distinct()
    ) == [
        ("Page <*> of <*>", 8),
        ("Posted by user <*> in the <*> section", 8),
        ("Read more", 8),
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_only_templates_that_recur_across_documents(spark, keep_first):
    expected = [
        (n, "\n".join(line for line, is_template in page(n) if not is_template), 3)
        for n in range(8)
    ]
    if keep_first:
        expected[0] = (*PAGES[0], 0)
    expected += [(None, "", 1), *((*row[:2], 0) for row in UNCHANGED_DOCS)]
    cleaned_df = drop_template_lines(
        documents(spark, [*PAGES, *UNCHANGED_DOCS, (None, "Page 1 of 2")]),
        keep_first=keep_first,
    )
    assert collect_sorted(
        cleaned_df.select("doc_id", "text", "n_dropped_lines", "lines")
    ) == sort_rows((*row, "extra") for row in expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_recurring_short_lines_and_variable_token_lines(spark, keep_first):
    # The URL is synthetic test data.
    shared_lines = [
        "Advertisement",
        "版权所有",
        "©2024版权所有",
        "https://shop.example/terms",
        "1 2 3",
    ]
    body_texts = [
        f"{generate_text(n, 1)}\n \n{n}\n{n} 5 6" + "\nSeldom\n404" * (n < 4)
        for n in range(5)
    ]
    rows = [
        (n, "\n".join([text, *shared_lines, f"Page {n}"]))
        for n, text in enumerate(body_texts)
    ]
    expected = [(n, text, 6) for n, text in enumerate(body_texts)]
    if keep_first:
        expected[0] = (*rows[0], 0)
    cleaned_df = drop_template_lines(documents(spark, rows), keep_first=keep_first)
    assert (
        collect_sorted(cleaned_df.select("doc_id", "text", "n_dropped_lines"))
        == expected
    )


def test_handles_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []

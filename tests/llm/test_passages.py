"""Tests for content-defined chunking and removal of duplicate passages injected into synthetic texts."""

import pytest

from mailroster.llm.passages import chunk_texts, remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import sort_rows, collect_sorted

PASSAGES = [generate_text(("passage", n), 60)[:280] for n in range(150)] + [
    generate_text("no spaces", 60, list("語本日学生水火山川"))
]
PASSAGES[-1] = PASSAGES[-1].replace(" ", "")


def wrap_in_random_text(seed, passage):
    return f"{generate_text((seed, 'before'), seed % 40)} {passage} {generate_text((seed, 'after'), seed % 7)}"


@pytest.fixture(scope="module")
def rows():
    long_passage_rows = [
        (n + id_offset, wrap_in_random_text(n + id_offset, passage))
        for n, passage in enumerate(PASSAGES)
        for id_offset in (0, 1003)
    ]
    short_passage_rows = [
        (2000 + n, wrap_in_random_text(2000 + n, generate_text("phrase", 60)[:210]))
        for n in range(20)
    ]
    duplicate_rows = [
        long_passage_rows[0],
        (3000, long_passage_rows[0][1]),
        (3001, "spam " * 9 + generate_text("own", 60) * 2),
    ]
    return [*long_passage_rows, *short_passage_rows, *duplicate_rows, *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def result(spark, rows):
    return remove_repeated_passages(documents(spark, rows)).collect()


def test_removes_only_later_occurrences_of_long_passages(rows, result):
    modified_ids = {row.doc_id for row in result if row.removed_bytes}
    assert modified_ids == {*range(1003, 1003 + len(PASSAGES)), 3000, 3001}
    unchanged_rows = sort_rows(
        (row.doc_id, row.text) for row in result if row.doc_id not in modified_ids
    )
    assert unchanged_rows == sort_rows(
        row[:2] for row in rows if row[0] not in modified_ids
    )
    assert {(row["key"], row["spans"], row["a.b"]) for row in result} == {
        ("extra",) * 3
    }


def test_removed_spans_occur_earlier_in_corpus_and_reconstruct_original_text(
    rows, result
):
    original_texts = {
        row[0]: row[1].encode() for row in rows if row[0] is not None and row[1]
    }
    for row in (row for row in result if row.removed_spans):
        text, restored = original_texts[row.doc_id], row.text.encode()
        for start, stop in row.removed_spans:
            earlier_texts = [
                text[:start],
                *(
                    other
                    for doc_id, other in original_texts.items()
                    if doc_id < row.doc_id
                ),
            ]
            assert stop - start >= 220 and any(
                text[start:stop] in other for other in earlier_texts
            )
            restored = restored[:start] + text[start:stop] + restored[start:]
        assert restored == text and row.removed_bytes == len(text) - len(
            row.text.encode()
        )
    assert [row.text for row in result if row.doc_id == 3000] == [""]


def test_removes_entire_duplicate_passage(result):
    for row in (row for row in result if row.doc_id in range(1003, 2000)):
        assert row.text.split() == wrap_in_random_text(row.doc_id, "").split()


def test_chunks_cover_text_contiguously_and_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 2000)
    texts = [text, text[:5000] + "new" + text[5000:], "ab" * 50_000]
    actual = collect_sorted(chunk_texts(documents(spark, enumerate(texts)), window=72))
    for (_, chunks), text in zip(actual, texts, strict=True):
        assert [chunk.start for chunk in chunks] + [len(text)] == [0] + [
            chunk.stop for chunk in chunks
        ]
    original_chunks, edited_chunks, periodic_chunks = (chunks for _, chunks in actual)
    assert (
        1
        <= len(
            {chunk.digest for chunk in original_chunks}
            - {chunk.digest for chunk in edited_chunks}
        )
        <= 5
    )
    assert (
        max(chunk.stop - chunk.start for chunk in original_chunks) <= 72
        and len(periodic_chunks) < 10
    )


def test_removes_periodic_passages_regardless_of_length_and_context(spark):
    # The spam is synthetic test data.
    patterns = [
        "spam ",
        "buy it now ",
        "one more short line of text\n",
        generate_text("turn", 7) + " ",
        "日本語",
        "=",
    ]
    rows, expected = [], {}
    for n, pattern in enumerate(patterns):
        for copy_index, length in enumerate((600, 300, 5000)):
            doc_id = 10 * n + copy_index
            rows.append(
                (
                    doc_id,
                    wrap_in_random_text(
                        doc_id, pattern * (length // len(pattern.encode()))
                    ),
                )
            )
            expected[doc_id] = wrap_in_random_text(
                doc_id, "" if copy_index else pattern
            ).split()
    rows.append((99, wrap_in_random_text(99, "ha " * 50)))
    expected[99] = rows[-1][1].split()
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id: row.text.split() for row in actual} == expected


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(spark):
    at_limit, over_limit = (
        " ".join(word[0] for word in generate_text(count, count).split())
        for count in (50, 51)
    )
    rows = [
        (n, wrap_in_random_text(n, passage))
        for n, passage in enumerate([at_limit, at_limit, over_limit, over_limit])
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted((row.doc_id, row.text) for row in actual) == [
        *rows[:3],
        (3, wrap_in_random_text(3, "")),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

"""Tests for language identification on held-out texts, generated from per-language syllables."""

import pytest

from mailroster.llm import queries
from mailroster.llm.corpus import read_corpus
from mailroster.llm.languages import identify_languages, train_language_model
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_sorted

NORTHERN = "sk en ter ing hu vi lan det og".split()
SOUTHERN = "ra do que la mi es ta co".split()
LANGUAGES = {
    "da": [*NORTHERN, "øj"],
    "nb": [*NORTHERN, "øy"],
    "sv": [*NORTHERN, "ck"],
    "es": [*SOUTHERN, "ción"],
    "pt": [*SOUTHERN, "ção"],
    "xx": "жи ло ка".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang, "src1")
        for lang, syllables in LANGUAGES.items()
        for n in range(70)
    ]
    invalid_rows = [
        (1, None, "fi", None),
        (2, "12 34", "et", None),
        (None, "unlabelled", None, None),
    ]
    return train_language_model(
        documents(spark, rows + rows[:1] * 500 + invalid_rows), texts_per_class=50
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    assert {
        family: classifier.names for family, classifier in model.within.items()
    } == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt"],
        "only xx": ["xx"],
    }
    rows = [
        (n, generate_text(-n, 40, syllables).upper(), lang, None)
        for lang, syllables in LANGUAGES.items()
        for n in range(1, 60)
    ]
    predictions = identify_languages(
        documents(spark, rows), model, keep=["lang", "score"]
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(rows)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in model.within[row.family].names
        for row in predictions
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_sorted(
        identify_languages(
            documents(spark, [*EDGE_CASE_ROWS, (1, "1 + 1 = ² 🫠"), (2, "語")]), model
        )
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    assert [row for row in predictions if row[1] == "und"] == [
        (n, "und", 0, None) for n in (None, 1, 9001, 9002, 9003)
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([(1, "one text")], ("en", 1))]
)
def test_trains_on_empty_or_single_language_corpus(spark, rows, expected):
    model = train_language_model(documents(spark, rows))
    assert collect_sorted(
        identify_languages(documents(spark, [(1, "any")]), model).select(
            "lang_pred", "score"
        )
    ) == [expected]
    assert identify_languages(documents(spark, []), model).collect() == []


def test_document_languages_is_accurate_on_held_out_split(spark, sample):
    held_out_df = (
        queries.document_languages(spark, sample)
        .filter("held_out")
        .join(read_corpus(spark, sample), "doc_id")
    )
    total_count, correct_count = held_out_df.selectExpr(
        "count(*)", "count_if(lang = lang_pred)"
    ).first()
    assert correct_count >= 0.98 * total_count > 0

"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from mailroster.llm.corpus import DOCUMENT_COLUMNS
from mailroster.session import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import get_physical_plan

FOOTER = "\nAll rights reserved by us"
CLEAN_DOCS = [
    (n, generate_text(n, 100) + FOOTER * (n < 10), "en", f"src{n % 2 * 10}")
    for n in range(120)
]
LOW_QUALITY_DOCS = [(200, generate_text(200, 100).replace(" ", "### "), "en", "src0")]
DUPLICATE_DOCS = [
    (201, generate_text(20, 99), "en", "src0"),
    *((n, generate_text(21, 100), "en", "src0") for n in range(202, 210)),
]


@pytest.fixture(scope="module")
def stages(spark):
    docs_df = documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + EDGE_CASE_ROWS
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_df = stage(
            spark,
            docs_df.selectExpr(*DOCUMENT_COLUMNS, "1 AS key", "1 AS doc", "1 AS ids"),
            "unused",
        )
        docs_df = materialize(stage_df)
        results[name] = (docs_df.collect(), get_physical_plan(stage_df))
    return results


def ids(stage_result):
    return Counter(row.doc_id for row in stage_result[0] if row.doc_id != 9004)


def test_each_stage_takes_effect_and_filters_keep_clean_documents(stages):
    clean_id_counts = Counter([*range(120), None, 9005, 9005])
    assert ids(stages["quality_rules"]) == clean_id_counts + Counter(
        [9005, *range(201, 210)]
    )
    assert ids(stages["line_dedup"]) == clean_id_counts + Counter([9005, 201])
    assert [row.doc_id for row in stages["line_dedup"][0] if FOOTER in row.text] == [0]
    assert ids(stages["near_duplicates"]) == clean_id_counts
    assert (
        ids(stages["source_mixing"]) != clean_id_counts
        and ids(stages["source_mixing"]).keys() <= clean_id_counts.keys()
    )
    assert ids(stages["sentencepiece"]) == ids(stages["source_mixing"])


def test_stages_before_encoding_return_document_schema(stages):
    *document_stages, (encoded_rows, _) = stages.values()
    for rows, _ in document_stages:
        assert all(
            tuple(row.asDict()) == DOCUMENT_COLUMNS and row.n_chars == len(row.text)
            for row in rows
        )
    assert all(row.n_tokens == len(row.ids) > 1 for row in encoded_rows)


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup", "source_mixing"])
def test_native_stages_avoid_python_udfs_and_cross_joins(stages, name):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", stages[name][1])


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Convert raw documents to token ids: filter by quality, deduplicate lines and documents, mix sources, and tokenise.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All but the last
return the five columns of ``documents``; other input columns are ignored. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from mailroster.llm import mixing, quality, queries, shingles, templates
from mailroster.llm.corpus import DOCUMENT_COLUMNS, WORD_CHARACTER, read_corpus
from mailroster.session import materialize, build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive, or an outlier for its language and source.

    A null language or source is treated as a regular value. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop documents left with no words, and recompute ``n_chars``.

    Each line is kept in the first document that contains it, so heavily duplicated text is not lost entirely.
    Texts that were already null or empty pass through, and duplicate rows are treated identically.
    """
    cleaned = templates.drop_template_lines(
        docs.select(*DOCUMENT_COLUMNS), keep_first=True
    )
    filtered = cleaned.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(WORD_CHARACTER)
    )
    return filtered.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate cluster. Duplicate rows and blank texts are also deduplicated."""
    return shingles.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target weights. A document appears once per epoch that samples it, or never if it has no words.

    Null and unknown languages and sources get a small weight. Duplicate rows are sampled together.
    """
    return mixing.mix_corpus(docs.select(*DOCUMENT_COLUMNS), queries.MIXTURE).select(
        *DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, the token count and round-trip digests for each row. Null text is treated as empty."""
    return queries.round_trip_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_template_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="a folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)

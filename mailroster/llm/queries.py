"""Predefined jobs, each applying one operator to a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size

from mailroster.llm import (
    embeddings,
    languages,
    mixing,
    passages,
    pieces,
    quality,
    shingles,
    surrogates,
    templates,
    toxicity,
)
from mailroster.llm.corpus import read_corpus

PIECE_MODEL = "piece_bpe_32k.model"
# Anyone who knows the key can test guesses against the surrogates. Pass a secret key for real data.
DEMO_KEY = "demo"

_SOURCE_NUMBERS = {
    "web": range(10),
    "news": range(10, 14),
    "books": range(14, 18),
    "forums": range(18, 20),
}
MIXTURE = mixing.MixtureConfig(
    domains={
        f"src{number}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for number in numbers
    },
    domain_weights={"web": 45, "news": 20, "books": 25, "forums": 10},
    lang_weights={"en": 50, "de": 18, "fr": 17, "es": 15},
    source_weights={"src0": 3},
    share=0.8,
    max_epochs=2,
)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report the token count and digests of both results."""
    return round_trip_digests(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear earlier in the corpus from each document."""
    return passages.remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with the same label and high cosine similarity, and find the connected components."""
    return embeddings.link_embeddings(
        read_corpus(spark, data_dir, "embeddings"), threshold=0.93
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return shingles.link_texts(read_corpus(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", _in_fold(1, of=3))
    model = languages.train_language_model(docs.filter("NOT held_out"))
    return languages.identify_languages(docs, model, keep=["doc_id", "held_out"])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's statistics and whether it passes the quality filter for its language and source."""
    return quality.evaluate_quality(read_corpus(spark, data_dir))


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Replace PII and secrets in each document with format-preserving surrogates."""
    return surrogates.replace_personal_data(
        read_corpus(spark, data_dir).select("doc_id", "text"), key
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. A quarter of the documents are held out from training."""
    is_held_out = _in_fold(2, of=4)
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out)
    training_df = toxicity.sample_labelled_texts(
        docs, read_corpus(spark, data_dir, "labels").filter(~is_held_out)
    )
    model = toxicity.train_toxicity_model(training_df)
    return toxicity.score_toxicity(
        docs, model, threshold=0.3, keep=["doc_id", "held_out"]
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus according to ``MIXTURE``, returning one row per selected document and epoch."""
    mixture_df = mixing.mix_corpus(read_corpus(spark, data_dir), MIXTURE)
    return mixture_df.select("doc_id", *mixing.LEVELS, "epoch", "n_tokens")


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    return templates.drop_template_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )


def round_trip_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    vocabulary = pieces.load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
    return pieces.encode(docs, vocabulary, with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` falls in ``fold`` out of ``of`` folds; null if the id is null."""
    return crc32(col("doc_id").cast("string")) % of == fold

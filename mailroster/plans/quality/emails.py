"""Validation and typo detection for the shop's email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index, when

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.emails import VALID, classify_email
from mailroster.functions.text import folded, is_full_match
from mailroster.operators.joins import lookup
from mailroster.session import materialize
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder


def validate_emails(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate every email address in accounts, orders and subscriptions before anything is sent to it.

    Emails not classified as 'valid' are also written to the ``email_quarantine`` table.
    """
    emails = read_shop(spark, data_dir).contacts.filter("email IS NOT NULL")
    results = emails.groupBy("email").agg(expr("count(*) AS uses"))
    results = materialize(
        results.withColumn(
            "verdict", classify_email("email", config.marketplace_domain)
        )
    )
    OutputFolder(spark, out_dir).table("email_quarantine").replace(
        results.filter(col("verdict") != VALID)
    )
    return results.withColumn(
        "address", when(col("verdict").isin(VALID, "marketplace"), folded("email"))
    )


def domain_typo_suggestions(
    spark: SparkSession, data_dir: str, min_ratio: int = 10
) -> DataFrame:
    """For each rare email domain, suggest the most common domain one edit away, if at least ``min_ratio`` times as common.

    Each domain is split into (head, tail) blocking keys at every position, both with and without dropping a
    character. Two distinct domains share a key if and only if their edit distance is 1. Only the most common
    domain per key can be suggested, so an aggregation replaces pairwise comparison.
    """
    addresses = (
        read_shop(spark, data_dir)
        .contacts.select(folded("email").alias("address"))
        .distinct()
    )
    by_domain = addresses.filter(is_full_match("address", "[^@]*@[^@]+")).groupBy(
        substring_index("address", "@", -1)
    )
    domain_counts = materialize(by_domain.count().toDF("domain", "addresses"))
    blocking_keys = (
        domain_counts.selectExpr(
            "*", "explode(sequence(0, 2 * length(domain))) AS place"
        )
        .selectExpr(
            "*",
            "left(domain, int(place DIV 2)) AS head",
            "substring(domain, int((place + 3) DIV 2)) AS tail",
        )
        .drop("place")
    )
    top_domains = (
        blocking_keys.filter(f"addresses >= {min_ratio:d}")
        .groupBy("head", "tail")
        .agg(
            expr(
                "min(struct(-addresses, domain AS suggestion, addresses AS suggestion_addresses)) AS best"
            )
        )
    )
    candidates = lookup(blocking_keys, top_domains, ["head", "tail"], "inner").filter(
        f"best.suggestion != domain AND best.suggestion_addresses >= {min_ratio:d} * addresses"
    )
    suggestions = candidates.groupBy("domain", "addresses").agg(
        F.min("best").alias("best")
    )
    return suggestions.select(
        "domain", "addresses", "best.suggestion", "best.suggestion_addresses"
    )

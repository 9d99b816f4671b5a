"""Data quality reports on the contents of the mailing groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from mailroster.functions.text import folded, is_not_blank
from mailroster.operators.joins import lookup
from mailroster.schemas import ATTRIBUTES, RECEIVER_KEY
from mailroster.sources.receivers import read_current_groups


def survivor_email() -> Column:
    """Return an aggregate that selects the email of the earliest registered duplicate, with null dates last."""
    return expr("min(struct(registered IS NULL, registered, email)).email")


def email_variant_duplicates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find receivers that share a normalized email within a group, and flag the oldest as the survivor."""
    stored = read_current_groups(spark, data_dir, out_dir).withColumn(
        "address", folded("email")
    )
    variant_sets = stored.groupBy("group_id", "address").agg(
        expr("count(*) AS set_size"),
        survivor_email().alias("survivor_email"),
        expr("bool_or(active IS FALSE) AS any_inactive"),
    )
    return lookup(
        stored, variant_sets.filter("set_size > 1"), ["group_id", "address"], "inner"
    ).selectExpr(
        *RECEIVER_KEY,
        "address",
        "set_size",
        "survivor_email",
        "email = survivor_email AS is_survivor",
        "any_inactive",
    )


def attribute_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each attribute's fill rate per group, to show which attributes are usable in a mailing."""
    stored = read_current_groups(spark, data_dir, out_dir)
    values = stored.select("group_id", "attributes.*").unpivot(
        "group_id", list(ATTRIBUTES), "attribute", "value"
    )
    values = values.withColumn("value", when(is_not_blank("value"), col("value")))
    frequencies = values.groupBy("group_id", "attribute", "value").agg(
        expr("count(*) AS uses")
    )
    totals = frequencies.groupBy("group_id", "attribute").agg(
        expr("sum(uses) AS receivers"),
        expr("sum(IF(value IS NULL, 0, uses)) AS filled"),
        expr("count(value) AS distinct_values"),
        expr("min(struct(-uses, value, uses)) FILTER (WHERE value IS NOT NULL) AS top"),
    )
    return totals.selectExpr(
        "group_id",
        "attribute",
        "receivers",
        "filled",
        "filled / receivers AS fill_rate",
        "distinct_values",
        "top.value AS top_value",
        "coalesce(top.uses, 0) AS top_count",
    )

"""Compare this export with the shop's legacy export before cutover."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null

from mailroster.config import DEMO, SyncConfig
from mailroster.operators.audiences import build_audience_receivers
from mailroster.operators.merge import collapse_receivers, flatten
from mailroster.schemas import ATTRIBUTES
from mailroster.sources.tables import read_shop

# Attributes affected by bugs in the legacy export, plus the related name fields.
_AFFECTED_ATTRIBUTES = (
    "nachname",
    "vorname",
    "ort",
    "firstname",
    "lastname",
    "city",
    "street",
    "zip",
    "country",
)


def literal_mode_export(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Reproduce the legacy export's values, including its bugs, as a baseline for validating a migration.

    Item lists are reduced to counts because every guest would otherwise carry the order lines of all guests.
    """
    receivers = build_audience_receivers(
        read_shop(spark, data_dir), replace(config, literal=True)
    )
    columns = ["audience", "customers_id", "email", "registered"]
    flattened = flatten(
        receivers, [*columns, "get(orders, 0).product AS product"], _AFFECTED_ATTRIBUTES
    )
    return flattened.selectExpr(
        *columns, *_AFFECTED_ATTRIBUTES, "product", "item_count"
    )


def migration_differences(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each attribute and item count that differs from the legacy export, per receiver."""
    shop = read_shop(spark, data_dir)
    fields = (*ATTRIBUTES, "item_count")

    def build_export(literal: bool) -> DataFrame:
        return flatten(
            collapse_receivers(
                build_audience_receivers(shop, replace(config, literal=literal))
            ),
            ["email"],
        )

    joined = (
        build_export(literal=True)
        .alias("former")
        .join(build_export(literal=False).alias("corrected"), "email")
    )
    stack_args = ", ".join(
        f"'{name}', string(former.{name}), string(corrected.{name})" for name in fields
    )
    unpivoted = joined.selectExpr(
        "email",
        f"stack({len(fields)}, {stack_args}) AS (field, former_value, corrected_value)",
    )
    return unpivoted.filter(~equal_null("former_value", "corrected_value"))

"""Ingest raw order lines from a legacy storefront, which has binary text columns and untyped values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from mailroster.config import DEMO, SyncConfig
from mailroster.functions.charsets import decoded, detect_charset
from mailroster.functions.text import first_matching_label, is_full_match
from mailroster.operators.normalize import epoch_columns, transcode_columns
from mailroster.schemas import INT, MONEY
from mailroster.sources.tables import read_table
from mailroster.sources.versioned import OutputFolder

# Maps each binary text column to its name after decoding.
TEXT_COLUMNS = {
    "customers_firstname": "firstname",
    "customers_lastname": "lastname",
    "customers_street_address": "street",
    "customers_city": "city",
    "customers_country": "country",
    "products_name": "product",
}

# Accepted formats. Anything else, such as a decimal comma, becomes null.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
PRICE_PATTERN = r"-?\d{1,11}(\.\d{1,4})?"
QUANTITY_PATTERN = r"-?\d{1,9}"


def parse_legacy_lines(raw: DataFrame, timezone: str) -> DataFrame:
    """Decode and cast legacy lines, keeping the ``raw`` values and adding ``problem`` (null for valid rows)."""
    parsed = raw.withColumns(
        {
            "raw": struct(*raw.columns),
            "purchased": _null_unless_matches("date_purchased", TIME_PATTERN),
            "price": _null_unless_matches("products_price", PRICE_PATTERN).cast(MONEY),
            "amount": _null_unless_matches("products_quantity", QUANTITY_PATTERN).cast(
                INT
            ),
        }
    )
    lines = epoch_columns(
        transcode_columns(parsed, TEXT_COLUMNS), ["purchased"], timezone
    ).withColumnsRenamed(TEXT_COLUMNS)
    error_conditions = {
        "no_order_id": isnull("orders_id"),
        "no_product": expr("coalesce(product, '') = ''"),
    }
    return lines.drop(
        "date_purchased", "products_price", "products_quantity"
    ).withColumn("problem", first_matching_label(error_conditions))


def load_legacy_lines(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the legacy lines as Latin-1 and parse dates and numbers. Malformed values do not fail the job.

    Lines missing a required item field are written to ``legacy_quarantine`` with their raw values, and
    valid lines to ``legacy_lines``. Returns the union of both.
    """
    out = OutputFolder(spark, out_dir)
    lines = parse_legacy_lines(
        read_table(spark, data_dir, "shop_legacy_lines"), config.timezone
    )
    valid_lines = out.table("legacy_lines").replace(
        lines.filter("problem IS NULL").drop("raw", "problem")
    )
    invalid_lines = out.table("legacy_quarantine").replace(
        lines.filter("problem IS NOT NULL")
    )
    return valid_lines.unionByName(invalid_lines, allowMissingColumns=True).selectExpr(
        "orders_id",
        "customers_id",
        "products_id",
        *TEXT_COLUMNS.values(),
        "purchased",
        "price",
        "amount",
        "problem",
    )


def decode_mixed_charsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the legacy text, detecting the charset per value to avoid corrupting text that is already UTF-8.

    Writes the ``decoded_lines`` table and returns each column's distinct values with their charset
    and row count.
    """
    raw = read_table(spark, data_dir, "shop_legacy_lines")
    decoded_lines = raw.withColumns({name: decoded(col(name)) for name in TEXT_COLUMNS})
    OutputFolder(spark, out_dir).table("decoded_lines").replace(decoded_lines)

    unpivoted = raw.unpivot([], list(TEXT_COLUMNS), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        expr("count(*) AS row_count")
    )
    value = col("value")
    return value_counts.select(
        "column_name",
        detect_charset(value).alias("charset"),
        decoded(value).alias("decoded"),
        "row_count",
    )


def _null_unless_matches(column: str, pattern: str) -> Column:
    return when(is_full_match(column, pattern), col(column))

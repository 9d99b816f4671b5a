"""Reporting and deletion of personal data for erasure (right to be forgotten) requests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from mailroster.functions.customers import has_account
from mailroster.functions.text import normalize_or_null
from mailroster.operators.joins import lookup, filter_by_keys
from mailroster.operators.subscriptions import with_normalized_address
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import materialize, run_concurrently, repartition_by_key
from mailroster.sources.exports import open_export_tables
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import (
    ERASED_ADDRESSES_TABLE,
    open_service_flags,
    drop_erased_receivers,
)
from mailroster.sources.tables import read_table
from mailroster.sources.versioned import OutputFolder, VersionedTable

# Tables that directly identify a person, mapped to their email column (None if there is none).
_PII_TABLES = {
    "shop_customers": SHOP_EMAIL,
    "shop_address_book": None,
    "shop_orders": SHOP_EMAIL,
    "shop_newsletter_recipients": SHOP_EMAIL,
    "shop_legacy_lines": SHOP_EMAIL,
    "group_receivers": "email",
    "service_calls": "email",
}


def erase_addresses(
    requests: DataFrame, groups: VersionedTable, out: OutputFolder
) -> list[str]:
    """Permanently remove the requested emails, matched by normalized address, from all groups, the outbox and any saved export.

    The addresses are first added to the ``erased_addresses`` table, the suppression list for all later syncs,
    outbox writes and deliveries in ``out``. Returns the folders of the superseded table versions. These still
    contain the personal data and must be deleted by their owner: the library never deletes an earlier run's files.
    """
    requested = _get_requested_addresses(requests)
    erased_table = out.table(ERASED_ADDRESSES_TABLE, initial=requested)
    erased_table.replace(erased_table.read().union(requested).distinct())
    optional_tables = (
        Outbox(out).table,
        open_service_flags(out),
        *open_export_tables(out),
    )
    tables = [groups, *(table for table in optional_tables if table.last_commit)]
    for table in tables:
        if table is groups or table.last_commit.bucket_by:
            remaining = repartition_by_key(
                drop_erased_receivers(table.read(), out, by_email=True), "email"
            )
            table.replace(remaining, bucket_by="email", **table.note)
        else:
            table.replace(drop_erased_receivers(table.read(), out), **table.note)
    return [folder for table in tables for folder in table.superseded_folders()]


def personal_data_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all shop, group and call log data for each person who requested erasure.

    A row matches an address if it contains that address or the id of an account with that address. Order lines
    match through their order. Matches are written to ``personal_data/<table>``. Returns, per address and table,
    the row count and the number of other addresses on those rows, which may also need to be erased.
    """
    out = OutputFolder(spark, out_dir).subfolder("personal_data")
    requested = materialize(
        _get_requested_addresses(read_table(spark, data_dir, "erasure_requests"))
    )
    accounts = with_normalized_address(
        read_table(spark, data_dir, "shop_customers").filter(has_account())
    )
    matched_accounts = materialize(
        filter_by_keys(accounts, requested).select("customers_id", "address")
    )

    def extract_personal_data(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        row_address = normalize_or_null(_PII_TABLES[table] or lit(""))
        matches = filter_by_keys(df.withColumn("address", row_address), requested)
        if "customers_id" in df.columns:
            id_matches = lookup(df, matched_accounts, "customers_id", "inner")
            matches = matches.unionByName(
                id_matches.filter(~row_address.eqNullSafe(col("address")))
            )
        return out.table(table).replace(matches.select("address", *df.columns))

    extracts = dict(
        zip(
            _PII_TABLES,
            run_concurrently(spark, extract_personal_data, _PII_TABLES),
            strict=True,
        )
    )
    lines_table = "shop_orders_products"
    orders = extracts["shop_orders"].select("orders_id", "address")
    extracts[lines_table] = out.table(lines_table).replace(
        lookup(read_table(spark, data_dir, lines_table), orders, "orders_id", "inner")
    )
    occurrences = (
        df.select(
            "address", lit(table), normalize_or_null(_PII_TABLES.get(table) or lit(""))
        )
        for table, df in extracts.items()
    )
    grouped = (
        reduce(DataFrame.union, occurrences)
        .toDF("address", "table_name", "own")
        .groupBy("address", "table_name")
    )
    other_addresses_expr = "count(DISTINCT nullif(own, address)) AS other_addresses"
    return grouped.agg(expr("count(*) AS row_count"), expr(other_addresses_expr))


def _get_requested_addresses(requests: DataFrame) -> DataFrame:
    return with_normalized_address(requests, "email").select("address").distinct()

"""Schema and data integrity checks for a shop snapshot."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, xxhash64

from mailroster.functions.customers import account_id, has_account
from mailroster.operators.bloom import mark_candidates
from mailroster.operators.joins import lookup
from mailroster.schemas import SHOP_EMAIL, SHOP_TABLES
from mailroster.session import materialize
from mailroster.sources.tables import Shop, check_table, read_shop
from mailroster.sources.versioned import OutputFolder


class _TableChecks(NamedTuple):
    """A table's rows with the helper columns its rules need, and a SQL expression per rule for a row's violation count."""

    table: str
    rows: DataFrame
    rules: dict[str, str]


def audit_shop_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count violations per rule: dangling references, order lines without a product name and duplicate rows.

    Raises ``SchemaMismatch`` if a table does not match its declared schema. Violating rows are written to the
    ``integrity_quarantine`` table as JSON, each with its rule and the number of ``copies`` that violate it.
    """
    for table in SHOP_TABLES:
        check_table(spark, data_dir, table)
    shop = read_shop(spark, data_dir)
    checks = _build_checks(shop)
    violations = reduce(DataFrame.union, map(_find_violations, checks))
    quarantine = (
        OutputFolder(spark, out_dir).table("integrity_quarantine").replace(violations)
    )

    rule_counts = quarantine.selectExpr("rule", "0L AS checked", "copies AS violations")
    for table, _, rules in checks:
        row_count = shop.table(table).groupBy().count()
        rule_counts = rule_counts.union(
            row_count.select(explode(lit(list(rules))), "count", lit(0))
        )
    return rule_counts.groupBy("rule").agg(
        expr("sum(checked) AS checked"), expr("sum(violations) AS violations")
    )


def _build_checks(shop: Shop) -> list[_TableChecks]:
    def flag_keys(df: DataFrame, flag_col: str, *keys: str) -> DataFrame:
        return df.selectExpr(*keys, f"true AS {flag_col}")

    def with_account_flag(df: DataFrame) -> DataFrame:
        accounts = flag_keys(shop.accounts, "account", "customers_id AS account_id")
        return lookup(
            df.withColumn("account_id", account_id()),
            accounts,
            "account_id",
            scatter_by=SHOP_EMAIL,
        )

    def deduplicate_with_count(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).agg(expr("count(*) AS copies"))

    orders, lines = _find_candidate_violations(shop)
    address_join_keys = ["customers_id", "customers_default_address_id"]
    addresses = flag_keys(
        shop.addresses,
        "address",
        "customers_id",
        "address_book_id AS customers_default_address_id",
    )
    countries = flag_keys(shop.countries, "country", "countries_id AS entry_country_id")
    is_account_missing = "account_id IS NOT NULL AND account IS NULL"
    return [
        _TableChecks(
            "shop_orders",
            with_account_flag(orders).join(
                flag_keys(shop.lines, "line", "orders_id").distinct(),
                "orders_id",
                "left",
            ),
            {
                "order_without_lines": "IF(line IS NULL, 1, 0)",
                "order_without_account": f"IF({is_account_missing}, 1, 0)",
            },
        ),
        _TableChecks(
            "shop_orders_products",
            lookup(
                deduplicate_with_count(lines),
                flag_keys(shop.orders, "header", "orders_id"),
                "orders_id",
            ),
            {
                "line_without_order": "IF(header IS NULL, copies, 0)",
                "line_without_product": "IF(trim(products_name) != '', 0, copies)",
                "line_repeated": "copies - 1",
            },
        ),
        _TableChecks(
            "shop_customers",
            shop.accounts.join(addresses, address_join_keys, "left"),
            {"bad_default_address": "IF(address IS NULL, 1, 0)"},
        ),
        _TableChecks(
            "shop_address_book",
            lookup(shop.addresses, countries, "entry_country_id"),
            {"unknown_country": "IF(country IS NULL, 1, 0)"},
        ),
        _TableChecks(
            "shop_newsletter_recipients",
            with_account_flag(deduplicate_with_count(shop.subscriptions)),
            {
                "subscription_without_account": f"IF({is_account_missing}, copies, 0)",
                "subscription_repeated": "copies - 1",
            },
        ),
    ]


def _find_candidate_violations(shop: Shop) -> tuple[DataFrame, DataFrame]:
    """Return the orders and order lines that may violate a rule, including all their duplicates.

    Only ids and row hashes are shuffled to find them. False positives are dropped when the rules are evaluated.
    """
    order_ids = shop.orders.selectExpr("orders_id", "true AS header")
    line_order_ids = shop.lines.selectExpr("orders_id", "true AS line").distinct()
    joined_ids = order_ids.join(line_order_ids, "orders_id", "full")
    unmatched_order_ids = materialize(
        joined_ids.filter("header IS NULL OR line IS NULL").select("orders_id")
    )
    customer_ids = shop.orders.filter(has_account()).select("customers_id")
    orphaned_customer_ids = materialize(
        customer_ids.join(shop.accounts, "customers_id", "left_anti").distinct()
    )
    lines = shop.lines.withColumn("fingerprint", xxhash64(*shop.lines.columns))
    duplicate_hashes = materialize(
        lines.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )

    orders = mark_candidates(
        mark_candidates(shop.orders, unmatched_order_ids, "unmatched"),
        orphaned_customer_ids,
        "lost",
    )
    lines = mark_candidates(
        mark_candidates(lines, unmatched_order_ids, "unmatched"),
        duplicate_hashes,
        "repeated",
    )
    return (
        orders.filter("unmatched OR lost").select(shop.orders.columns),
        lines.filter(
            "unmatched OR repeated OR (trim(products_name) != '') IS NOT TRUE"
        ).select(shop.lines.columns),
    )


def _find_violations(checks: _TableChecks) -> DataFrame:
    stack_args = ", ".join(
        f"'{rule}', bigint({count_expr})" for rule, count_expr in checks.rules.items()
    )
    row_expr = f"struct({', '.join(SHOP_TABLES[checks.table].names)}) AS row"
    return (
        checks.rows.selectExpr(
            row_expr, f"stack({len(checks.rules)}, {stack_args}) AS (rule, copies)"
        )
        .filter("copies > 0")
        .selectExpr(
            "rule", f"'{checks.table}' AS table_name", "to_json(row) AS row", "copies"
        )
    )

"""Tests that the integrity audit prefilters rows without missing any violations."""

from mailroster import read_shop
from mailroster.plans.quality import integrity
from tests.support import collect_sorted, write_tables


def test_valid_orders_and_lines_are_filtered_out_before_rule_joins(spark, tmp_path):
    orders = [{"orders_id": n, "customers_id": 2 if n == 7 else 1} for n in range(1001)]
    lines = [
        {"orders_id": n, "products_name": "Tea"}
        for n in (*range(1000), 5, 5, 2000, None, None)
    ]
    lines += [{"orders_id": 8, "products_name": " "}, {"orders_id": 9}]
    # These two rows differ only in which column is null, so their hashes collide.
    lines += [
        {"orders_id": 10, "products_name": "Cup"},
        {"products_id": 10, "products_name": "Cup"},
    ]
    data_dir = write_tables(
        tmp_path,
        shop_orders=orders,
        shop_orders_products=lines,
        shop_customers=[{"customers_id": 1}],
    )

    assert [
        row
        for row in collect_sorted(integrity.audit_shop_integrity(spark, data_dir))
        if row[1] > 1
    ] == [
        ("line_repeated", 1009, 3),
        ("line_without_order", 1009, 4),
        ("line_without_product", 1009, 2),
        ("order_without_account", 1001, 1),
        ("order_without_lines", 1001, 1),
    ]
    assert all(
        checks.rows.count() < 100
        for checks in integrity._build_checks(read_shop(spark, data_dir))[:2]
    )

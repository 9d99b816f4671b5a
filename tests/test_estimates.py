"""Validate approximate algorithms and random sampling against exact results."""

import math
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest

from mailroster.plans.contacts.identity import find_near_duplicate_customers
from mailroster.plans.estimates import load, reach
from mailroster.plans.marketing.segments import holdout_split
from mailroster.sqltext import load_sql
from tests.support import (
    get_sample_data_dir,
    fetch_sql_rows,
    collect_sorted,
    write_tables,
)


@pytest.fixture(params=["sf0.1", "messy"])
def data(request, messy):
    return messy if request.param == "messy" else get_sample_data_dir(request.param)


def assert_quantiles(estimates, sorted_values, probabilities):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = max(1, math.floor((probability - 0.005) * len(sorted_values)))
        max_rank = min(
            len(sorted_values), math.ceil((probability + 0.005) * len(sorted_values))
        )
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_reach_is_within_five_percent_with_bounded_sketch_size(spark, data, out):
    expected = fetch_sql_rows(
        data,
        """SELECT lower(trim(coalesce(customers_country, ''), ' ')) AS country,
                  date_trunc('month', date_purchased)::DATE AS month, count(*), count(DISTINCT address)
           FROM (SELECT *, lower(trim(customers_email_address, ' ')) AS address FROM shop_orders)
           WHERE date_purchased IS NOT NULL AND orders_status <> 8 AND address <> ''
             AND address NOT LIKE '%@marketplace.amazon.de%'
           GROUP BY CUBE (country, month)""",
    )
    estimates_df = reach.approx_audience_reach(spark, data, out_dir=out.path)
    actual = {(row.country, row.month): row for row in estimates_df.collect()}
    assert len(actual) == len(expected)
    for country, month, order_count, address_count in expected:
        row = actual[country, month]
        dimensions = [
            name
            for name, value in (("country", country), ("month", month))
            if value is not None
        ]
        assert (row.grain, row.order_count) == (
            "_".join(dimensions) or "all",
            order_count,
        )
        assert abs(row.addresses - address_count) <= max(2, 0.05 * address_count)
    assert (
        out.table("reach_sketches").read().selectExpr("max(length(sketch))").first()[0]
        < 20_000
    )


def test_group_overlap_covers_every_pair_of_groups(spark, messy):
    group_rows = fetch_sql_rows(
        messy,
        "SELECT group_id, list(lower(trim(email, ' '))) FROM group_receivers GROUP BY 1",
    )
    groups = {name: set(addresses) - {""} for name, addresses in group_rows}
    expected = [
        (a, b, len(groups[a] | groups[b]), len(groups[a] & groups[b]))
        for a, b in combinations(groups, 2)
    ]
    assert collect_sorted(reach.approx_group_overlap(spark, messy)) == expected


def test_group_overlap_is_accurate_beyond_sketch_capacity(spark, tmp_path):
    groups = {"a": range(200_000), "b": range(150_000, 300_000), "c": range(-10, 0)}
    receivers = [
        {"group_id": name, "email": f"{number}@post.test"}
        for name in groups
        for number in groups[name]
    ]
    estimates = collect_sorted(
        reach.approx_group_overlap(
            spark, write_tables(tmp_path, group_receivers=receivers)
        )
    )
    assert len(estimates) == 3
    for a, b, approx_union, approx_overlap in estimates:
        exact_union = len({*groups[a], *groups[b]})
        exact_overlap = len({*groups[a]} & {*groups[b]})
        assert (
            abs(approx_union - exact_union) <= 0.03 * exact_union
            and abs(approx_overlap - exact_overlap) <= 0.03 * exact_union
        )


def test_known_receivers_has_no_false_negatives_and_few_false_positives(
    spark, data, out
):
    stored_emails = {
        email
        for (email,) in fetch_sql_rows(
            data, "SELECT email FROM group_receivers WHERE group_id = 'g1'"
        )
    }
    subscriber_emails = {
        row[1]
        for row in fetch_sql_rows(data, load_sql("confirmed_subscribers"))
        if (row[1] or "").strip(" ")
    }
    rows = collect_sorted(reach.approx_known_receivers(spark, data, out_dir=out.path))
    assert [email for email, _ in rows] == sorted(subscriber_emails)
    assert all(might_exist for email, might_exist in rows if email in stored_emails)
    assert (
        sum(might_exist for email, might_exist in rows if email not in stored_emails)
        <= 0.02 * len(subscriber_emails - stored_emails) + 5
    )
    stored_bytes = sum(
        path.stat().st_size
        for path in Path(out.path, "known_receivers").rglob("*.parquet")
    )
    assert stored_bytes <= 4 * len(stored_emails) + 4096


def test_call_latency_quantiles(spark, data):
    expected = fetch_sql_rows(
        data,
        """SELECT sent_at::DATE, call_kind, list(elapsed_ms ORDER BY elapsed_ms)
           FROM (SELECT DISTINCT * FROM service_calls) WHERE isfinite(elapsed_ms) GROUP BY ALL""",
    )
    for actual, (day, kind, latencies) in zip(
        collect_sorted(load.approx_call_latency(spark, data)), expected, strict=True
    ):
        assert actual[:3] == (day, kind, len(latencies))
        assert_quantiles(actual[3:], latencies, (0.5, 0.95, 0.99))


def test_history_size_quantiles(spark, data):
    expected = fetch_sql_rows(
        data,
        """SELECT year, list(items ORDER BY items)
           FROM (SELECT coalesce(year(min(date_added)), 0) AS year,
                        (SELECT count(*) FROM shop_orders o JOIN shop_orders_products USING (orders_id)
                         WHERE o.customers_id = s.customers_id) AS items
                 FROM shop_newsletter_recipients s WHERE mail_status = 1 AND customers_id <> 0 GROUP BY customers_id)
           GROUP BY year""",
    )
    for actual, (year, sizes) in zip(
        collect_sorted(load.approx_history_sizes(spark, data)), expected, strict=True
    ):
        assert actual[:4] == (year, len(sizes), sum(sizes), max(sizes))
        assert_quantiles(actual[4:], sizes, (0.5, 0.9, 0.99))


def test_hot_keys_are_all_found_with_exact_counts(spark, data):
    expected = fetch_sql_rows(
        data,
        """SELECT kind, key, sum(count(*)) OVER (PARTITION BY kind)::BIGINT AS total, count(*)
           FROM (SELECT 'customer' AS kind, customers_id::TEXT AS key FROM shop_orders
                 UNION ALL SELECT 'email', customers_email_address FROM shop_orders
                 UNION ALL SELECT 'product', products_id::TEXT FROM shop_orders_products)
           WHERE key IS NOT NULL GROUP BY kind, key QUALIFY count(*) >= 0.0015 * total""",
    )
    assert collect_sorted(load.approx_hot_keys(spark, data)) == expected


def find_exact_near_duplicates(data_dir):
    latest_contacts = fetch_sql_rows(
        data_dir,
        """SELECT customers_id, customers_firstname, customers_lastname, customers_street_address, customers_postcode
           FROM shop_orders WHERE customers_id <> 0
           QUALIFY row_number() OVER (
               PARTITION BY customers_id ORDER BY date_purchased DESC NULLS LAST, orders_id DESC
           ) = 1""",
    )
    normalized = {
        customer_id: [(field or "").strip(" ").lower() for field in fields]
        for customer_id, *fields in latest_contacts
    }
    match_keys = {
        customer_id: " ".join(fields)
        for customer_id, fields in normalized.items()
        if all(fields)
    }
    trigrams = {
        customer_id: {key[i : i + 3] for i in range(len(key) - 2)}
        for customer_id, key in match_keys.items()
    }
    similarities = {}
    for (a, left), (b, right) in combinations(trigrams.items(), 2):
        intersection_size = len(left & right)
        if 10 * intersection_size >= 7 * (len(left) + len(right) - intersection_size):
            similarities[a, b] = intersection_size / len(left | right)
    return match_keys, similarities


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_near_duplicates_match_brute_force_within_tolerance(
    spark, request, source, either_limits
):
    data_dir = request.getfixturevalue(source)
    match_keys, expected = find_exact_near_duplicates(data_dir)
    rows = collect_sorted(find_near_duplicate_customers(spark, data_dir))
    actual = {(a, b): similarity for a, b, similarity in rows}
    false_negatives = expected.keys() - actual.keys()
    assert expected and len(actual) == len(rows) and actual.items() <= expected.items()
    assert len(false_negatives) <= 0.02 * len(expected) + 1
    assert all(match_keys[a] != match_keys[b] for a, b in false_negatives)


def test_holdout_samples_ten_percent_per_year_rounded_up(spark, data, either_limits):
    rows = collect_sorted(holdout_split(spark, data))
    assert [row[:2] for row in rows] == fetch_sql_rows(
        data,
        """SELECT lower(trim(customers_email_address, ' ')) AS address, year(min(date_added))
           FROM shop_newsletter_recipients WHERE mail_status = 1 AND address <> '' GROUP BY address""",
    )
    cohort_sizes = Counter(year for _, year, _ in rows)
    assert Counter(year for _, year, arm in rows if arm == "holdout") == {
        year: math.ceil(size / 10) for year, size in cohort_sizes.items()
    }


def test_holdout_depends_on_seed_but_not_spelling_row_order_or_duplicates(
    spark, tmp_path
):
    subscriptions = [
        {"customers_email_address": f"{number:04d}@post.test", "mail_status": 1}
        for number in range(2000)
    ]
    baseline_dir = write_tables(
        tmp_path / "tidy", shop_newsletter_recipients=subscriptions
    )
    reordered_dir = write_tables(
        tmp_path / "jumbled",
        shop_newsletter_recipients=subscriptions[::-1] + subscriptions[::3],
    )
    assignments = collect_sorted(holdout_split(spark, baseline_dir))
    assert (
        collect_sorted(holdout_split(spark, reordered_dir))
        == assignments
        != collect_sorted(holdout_split(spark, baseline_dir, seed=7))
    )
    assert 70 < sum(arm == "holdout" for *_, arm in assignments[:1000]) < 130

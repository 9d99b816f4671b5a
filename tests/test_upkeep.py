"""Tests for the output tables and return values of the maintenance, ingestion and monitoring jobs."""

from collections import defaultdict
from dataclasses import replace
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from mailroster.config import DEMO
from mailroster.plans.export.screening import screened_outbox
from mailroster.plans.ingest import legacy
from mailroster.plans.ingest.local_times import local_times_to_epoch
from mailroster.plans.marketing.segments import birthday_audience
from mailroster.plans.monitoring.deliveries import retry_queue
from mailroster.plans.quality.emails import validate_emails
from mailroster.plans.quality.integrity import audit_shop_integrity
from mailroster.plans.upkeep import consent, repairs
from mailroster.schemas import ATTRIBUTES, GROUP_RECEIVER, SchemaMismatch
from mailroster.sources.receivers import open_groups
from mailroster.sources.tables import read_table, table_path
from mailroster.sqltext import load_sql
from tests.small_shop import (
    ANNA,
    BEN,
    GUEST,
    POT,
    RELAY_ACCOUNT,
    RELAY_ORDER,
    SMALL_SHOP,
    item,
)
from tests.support import (
    records,
    settings,
    fetch_sql_rows,
    collect_sorted,
    write_tables,
)


def index_by_receiver_key(receivers_df):
    return {
        (row["group_id"], row["email"]): row
        for row in records(receivers_df.select(GROUP_RECEIVER.names))
    }


@pytest.fixture
def stored(spark, messy):
    return index_by_receiver_key(read_table(spark, messy, "group_receivers"))


def run_and_assert_idempotent(job, spark, data_dir, out):
    """Run the job, assert that a rerun has no findings, and return the first run's findings and snapshot."""
    findings = job(spark, data_dir, out_dir=out.path).collect()
    snapshot = index_by_receiver_key(open_groups(out).read())
    assert findings and job(spark, data_dir, out_dir=out.path).isEmpty()
    return findings, snapshot


def test_unsubscribes_change_only_activation_fields(spark, messy, out, stored):
    findings, snapshot = run_and_assert_idempotent(
        consent.propagate_unsubscribes, spark, messy, out
    )
    for row in findings:
        stored[row.group_id, row.email].update(
            active=False, activated=0, deactivated=row.deactivated
        )
    assert snapshot == stored
    unsubscribed = [
        (address,)
        for address, _, status in fetch_sql_rows(
            messy, load_sql("latest_subscriptions")
        )
        if status == 2
    ]
    assert (
        collect_sorted(out.table("suppression_list").read().select("address"))
        == unsubscribed
    )


def test_text_repair_changes_only_double_encoded_attributes(spark, messy, out, stored):
    findings, snapshot = run_and_assert_idempotent(
        repairs.repair_double_encoded_text, spark, messy, out
    )
    for row in findings:
        stored[row.group_id, row.email]["attributes"][
            row.attribute
        ] = row.repaired_value
    assert snapshot == stored


def test_text_repair_reverses_multiple_encoding_rounds(spark, tmp_path):
    # Synthetic mojibake, corrupted on purpose for this test.
    texts = ["ü"]
    for _ in range(9):
        texts.append(texts[-1].encode().decode("latin-1"))
    rows = [
        {"group_id": "g", "email": str(rounds), "attributes": {"ort": text}}
        for rounds, text in enumerate(texts)
    ]
    findings_df = repairs.repair_double_encoded_text(
        spark, write_tables(tmp_path, group_receivers=rows)
    )
    assert collect_sorted(findings_df.select("email", "repaired_value", "rounds")) == [
        (str(n), "ü", n) for n in range(1, 10)
    ]


def test_name_repair_changes_only_first_and_last_name(spark, messy, out, stored):
    findings, snapshot = run_and_assert_idempotent(
        repairs.repair_swapped_names, spark, messy, out
    )
    for row in findings:
        stored[row.group_id, row.email]["attributes"].update(
            vorname=row.vorname, nachname=row.nachname
        )
    assert snapshot == stored


def test_address_is_restored_in_every_group_unless_customer_is_ambiguous(
    spark, tmp_path, out
):
    ambiguous_subscriptions = [
        (customer_id, "desk@post.test", None, None, None, 1) for customer_id in (1, 2)
    ]
    ambiguous_subscriptions += [
        (customer_id, "one-has-no-address@post.test", None, None, None, 1)
        for customer_id in (1, 4)
    ]
    tables = {
        "shop_address_book": [
            *SMALL_SHOP["shop_address_book"],
            (99, 2, None, "Weg 2", "20095", "Hamburg", 81),
        ],
        "shop_newsletter_recipients": SMALL_SHOP["shop_newsletter_recipients"] * 2
        + ambiguous_subscriptions,
        "group_receivers": [
            {"group_id": "g1", "email": "desk@post.test"},
            {"group_id": "g1", "email": "one-has-no-address@post.test"},
            {"group_id": "g1", "email": ANNA, "attributes": {"zip": "50667"}},
            {"group_id": "g2", "email": ANNA},
        ],
    }
    data_dir = write_tables(tmp_path / "data", **(SMALL_SHOP | tables))
    expected = index_by_receiver_key(read_table(spark, data_dir, "group_receivers"))
    postal_address = {"street": "Ring 1", "zip": "01067", "city": "Dresden"}
    expected["g2", ANNA]["attributes"] = dict.fromkeys(ATTRIBUTES) | postal_address
    assert (
        run_and_assert_idempotent(
            repairs.restore_missing_addresses, spark, data_dir, out
        )[1]
        == expected
    )


def test_email_variants_merge_into_oldest_record_and_stay_deactivated(
    spark, tmp_path, out
):
    def make_receiver(email, registered, group_id="g1", **fields):
        return {
            "group_id": group_id,
            "email": email,
            "registered": registered,
            **fields,
        }

    receivers = [
        make_receiver(
            ANNA.upper(),
            1,
            attributes={"ort": "Köln", "zip": "50667"},
            orders=[item(101, POT)],
        ),
        make_receiver(f" {ANNA}", 2, active=False, activated=0, deactivated=9),
        make_receiver(
            ANNA,
            3,
            active=True,
            activated=3,
            deactivated=0,
            attributes={"ort": "Bonn"},
            orders=[],
        ),
        make_receiver(ANNA, 4, "g2"),
        make_receiver("", 5),
        make_receiver(" ", 6),
    ]
    data_dir = write_tables(tmp_path / "data", group_receivers=receivers)
    expected = index_by_receiver_key(read_table(spark, data_dir, "group_receivers"))
    del expected["g1", ANNA], expected["g1", f" {ANNA}"]
    expected["g1", ANNA.upper()].update(active=False, activated=0, deactivated=9)
    expected["g1", ANNA.upper()]["attributes"]["ort"] = "Bonn"
    assert (
        run_and_assert_idempotent(repairs.merge_email_variants, spark, data_dir, out)[1]
        == expected
    )


def test_screening_queues_only_valid_emails_with_consent(spark, tmp_path, out):
    unsubscribe_row = (2, BEN, "Ben", "Roth", datetime(2023, 1, 1), 2)
    subscriptions = [*SMALL_SHOP["shop_newsletter_recipients"], unsubscribe_row]
    data_dir = write_tables(
        tmp_path / "data",
        **(SMALL_SHOP | {"shop_newsletter_recipients": subscriptions}),
    )
    screened_outbox(spark, data_dir, out_dir=out.path)
    assert collect_sorted(
        out.table("outbox").read().selectExpr("email", "size(orders)")
    ) == [(ANNA, 3), (GUEST, 0)]
    assert collect_sorted(
        out.table("held_back").read().select("email", "held_for")
    ) == [
        (BEN, "unsubscribed"),
        (RELAY_ORDER, "marketplace"),
        (RELAY_ACCOUNT, "marketplace"),
    ]


def test_purge_preserves_ordering_of_remaining_items(spark, messy, out, stored):
    _, snapshot = run_and_assert_idempotent(
        repairs.purge_foreign_guest_items, spark, messy, out
    )
    guest_orders_sql = "SELECT orders_id, lower(trim(customers_email_address, ' ')) FROM shop_orders WHERE customers_id = 0"
    guest_email_by_order = dict(fetch_sql_rows(messy, guest_orders_sql))
    for (_, raw_email), row in stored.items():
        email = raw_email.strip(" ").lower()
        if row["orders"]:
            row["orders"] = [
                item
                for item in row["orders"]
                if not item
                or guest_email_by_order.get(item["order_id"], email) == email
            ]
    assert snapshot == stored


def test_integrity_quarantine_accounts_for_every_violation(spark, messy, out):
    violation_counts = {
        row.rule: row.violations
        for row in audit_shop_integrity(spark, messy, out.path).collect()
    }
    quarantine_counts = defaultdict(int)
    for row in out.table("integrity_quarantine").read().collect():
        quarantine_counts[row.rule] += row.copies
    assert quarantine_counts == violation_counts


def test_integrity_audit_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    data_dir = write_tables(tmp_path, **SMALL_SHOP)
    countries_path = table_path(data_dir, "shop_countries")
    pq.write_table(
        pq.read_table(countries_path).rename_columns(["code", "countries_id"]),
        countries_path,
    )
    with pytest.raises(
        SchemaMismatch,
        match="countries_id is string, expected bigint; countries_name is missing",
    ):
        audit_shop_integrity(spark, data_dir)


def test_invalid_emails_are_quarantined(spark, messy, out):
    validation_df = validate_emails(spark, messy, out_dir=out.path)
    assert len(validation_df.select("verdict").distinct().collect()) == 6
    assert collect_sorted(out.table("email_quarantine").read()) == collect_sorted(
        validation_df.filter("verdict != 'valid'").drop("address")
    )


def test_retries_and_dead_letters_are_written_to_separate_tables(spark, messy, out):
    pending = collect_sorted(retry_queue(spark, messy, out.path))
    assert (
        collect_sorted(out.table("retry_queue").read())
        == [row for row in pending if row[-1]]
        != []
    )
    assert (
        collect_sorted(out.table("dead_letters").read())
        == [row for row in pending if not row[-1]]
        != []
    )


def test_quarantined_legacy_lines_keep_their_raw_values(spark, messy, out):
    loaded_count = legacy.load_legacy_lines(spark, messy, out_dir=out.path).count()
    invalid_rows = fetch_sql_rows(
        messy,
        "FROM shop_legacy_lines WHERE orders_id IS NULL OR coalesce(products_name, '') = ''",
    )
    assert (
        collect_sorted(out.table("legacy_quarantine").read().select("raw.*"))
        == invalid_rows
    )
    assert out.table("legacy_lines").read().count() == loaded_count - len(invalid_rows)


def test_decoded_text_round_trips_to_raw_bytes(spark, messy, out):
    product_names = (
        legacy.decode_mixed_charsets(spark, messy, out.path)
        .filter("column_name = 'products_name'")
        .collect()
    )
    raw_counts = fetch_sql_rows(
        messy, "SELECT products_name, count(*) FROM shop_legacy_lines GROUP BY 1"
    )
    encoded_counts = sorted(
        (row.decoded.encode(row.charset), row.row_count) for row in product_names
    )
    assert encoded_counts == [
        (value, count) for value, count in raw_counts if value is not None
    ]
    written_rows = collect_sorted(
        out.table("decoded_lines").read().select("products_name").dropna()
    )
    assert written_rows == sorted(
        (row.decoded,) for row in product_names for _ in range(row.row_count)
    )


@pytest.mark.parametrize(
    "zone, time, seconds, clock",
    [
        ("Europe/Berlin", datetime(2021, 3, 28, 2, 30), 1616895000, "skipped"),
        ("Europe/Berlin", datetime(2021, 10, 31, 2, 30), 1635640200, "repeated"),
        ("Australia/Lord_Howe", datetime(2021, 4, 4, 1, 45), 1617461100, "repeated"),
        ("Australia/Lord_Howe", datetime(2021, 4, 4, 1, 15), 1617459300, "normal"),
        ("UTC", datetime(1969, 12, 31, 23, 59, 58, 500_000), -2, "normal"),
    ],
)
def test_epoch_conversion_around_dst_transitions(
    spark, tmp_path, zone, time, seconds, clock
):
    data_dir = write_tables(
        tmp_path, shop_orders=[{"orders_id": 1, "date_purchased": time}]
    )
    assert collect_sorted(local_times_to_epoch(spark, data_dir, zone)) == [
        ("order", 1, time, seconds, clock)
    ]


def test_birthday_audience_handles_year_boundary_and_leap_day(spark, tmp_path):
    birth_dates = [
        date(2000, 2, 29),
        date(1990, 12, 20),
        date(1990, 12, 21),
        date(1990, 3, 1),
    ]
    customers = [
        {"customers_id": customer_id, "customers_email_address": "a@post.test"}
        for customer_id in range(1, 5)
    ]
    data_dir = write_tables(
        tmp_path,
        shop_customers=[
            customer | {"customers_dob": dob}
            for customer, dob in zip(customers, birth_dates, strict=True)
        ],
        shop_newsletter_recipients=[
            customer | {"mail_status": 1} for customer in customers
        ],
    )
    config = replace(DEMO, run_ts=int(datetime(2022, 12, 20, tzinfo=UTC).timestamp()))
    assert collect_sorted(
        birthday_audience(spark, data_dir, config, days=70).drop("email")
    ) == [
        (1, date(2023, 2, 28), 23),
        (3, date(2022, 12, 21), 32),
    ]

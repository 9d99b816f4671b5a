"""Tests for export results and output tables, mostly using a small, hand-verifiable dataset."""

import json
from collections import defaultdict
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailroster import SyncConfig, read_shop
from mailroster.config import DEMO, InvalidSettings
from mailroster.operators import item_lists
from mailroster.operators.audiences import build_audience_receivers
from mailroster.plans.export import (
    audiences,
    incremental,
    migration,
    paged,
    requests,
    uploads,
)
from mailroster.schemas import (
    ATTRIBUTES,
    BUYER_ATTRIBUTES,
    ITEM,
    SCALAR_FIELDS,
    SUBSCRIBER_ATTRIBUTES,
)
from mailroster.sources.outbox import Outbox
from mailroster.sqltext import load_sql
from tests.small_shop import (
    ANNA,
    BEN,
    CUP,
    GUEST,
    POT,
    RELAY_ACCOUNT,
    RELAY_ORDER,
    SMALL_SHOP,
    TEA,
    item,
)
from tests.support import (
    records,
    run_sql,
    settings,
    fetch_sql_rows,
    collect_sorted,
    write_tables,
)

ANNAS_ITEMS = [item(100, TEA), item(100, CUP, 2), item(101, POT)]


def by_email(df):
    return {row["email"]: row for row in records(df)}


def filled(record):
    return {key: value for key, value in record.items() if value is not None}


def test_buyer_export(spark, small, out):
    buyers_df = audiences.buyer_export(spark, small, out_dir=out.path)
    assert collect_sorted(
        buyers_df.select("email", "registered", "activated", "deactivated", "active")
    ) == [
        (ANNA, 1577836800, 1700000000, 0, True),
        (BEN, 1577923200, 0, 1700000000, False),
        (RELAY_ORDER, None, 1700000000, 0, True),
    ]
    anna = by_email(out.table("buyers").read())[ANNA]
    assert anna["orders"] == [item(100, TEA)]
    assert filled(anna["attributes"]) == {
        "nachname": "Müller",
        "vorname": "Anna",
        "m__nnlich_weiblich": "f",
        "geburtsdatum": "1990-05-01",
        "ort": "Köln",
        "street": "Alt 1",
        "zip": "50667",
        "country": "Germany",
    }


def test_config_is_applied_to_receivers(spark, small):
    config = SyncConfig(
        "news",
        "Tom's",
        canceled_status=3,
        currency="CHF",
        run_ts=5,
        timezone="Europe/Berlin",
    )
    ben = by_email(audiences.buyer_export(spark, small, config))[BEN]
    assert [ben[name] for name in (*SCALAR_FIELDS, "currency")] == [
        1577923200 - 3600,
        5,
        0,
        True,
        "Tom's",
        "CHF",
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"group_id": "  "},
        {"group_id": None},
        {"batch_size": 0},
        {"timezone": "Mars"},
        {"marketplace_domain": ""},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(InvalidSettings):
        replace(DEMO, **wrong)


def test_subscriber_export(spark, small, out):
    subscribers_df = audiences.subscriber_export(spark, small, out_dir=out.path)
    assert collect_sorted(
        subscribers_df.select(
            "email", "registered", "geschlecht", "city", "country", "company"
        )
    ) == [
        (ANNA, 1640995200, "f", "Dresden", "Germany", "Acme"),
        (BEN, 1641081600, None, None, None, None),
        (GUEST, 1641340800, None, None, None, None),
        (RELAY_ACCOUNT, 1641168000, None, None, None, None),
    ]
    items_by_email = {
        email: row["orders"]
        for email, row in by_email(out.table("subscribers").read()).items()
    }
    assert items_by_email == {
        ANNA: ANNAS_ITEMS,
        BEN: [item(200, TEA, 3)],
        RELAY_ACCOUNT: [item(300, TEA)],
        GUEST: [],
    }


def test_only_subscribers_are_exported_by_default(spark, small):
    receivers_df = build_audience_receivers(read_shop(spark, small), SyncConfig("news"))
    assert collect_sorted(receivers_df.groupBy("audience").count()) == [
        ("subscriber", 4)
    ]


def test_literal_mode_reproduces_legacy_bugs(spark, small):
    rows = {
        (row.audience, row.email): row
        for row in migration.literal_mode_export(spark, small).collect()
    }
    buyer = rows["buyer", ANNA]
    assert (buyer.nachname, buyer.vorname, buyer.ort) == ("Anna", "MÃ¼ller", "KÃ¶ln")
    assert (
        rows["subscriber", ANNA].city is None
        and rows["subscriber", GUEST].item_count == 1
    )


def test_written_item_lists_are_complete_and_ordered(spark, messy, out, either_limits):
    audiences.subscriber_export(spark, messy, out_dir=out.path)
    items_df = (
        out.table("subscribers")
        .read()
        .selectExpr("customers_id", "posexplode(orders) AS (place, item)")
    )
    actual = collect_sorted(
        items_df.selectExpr("customers_id", "place + 1", "item.*").distinct()
    )
    assert actual == fetch_sql_rows(messy, load_sql("subscriber_order_history"))


def test_oversized_item_list_aborts_export(spark, small, out, monkeypatch):
    monkeypatch.setattr(item_lists, "LONGEST_LIST", 2)
    with pytest.raises(item_lists.ListTooLong, match="customer 1 has 3 items"):
        audiences.subscriber_export(spark, small, out_dir=out.path)
    assert not Path(out.path).exists()


def test_receivers_of_same_customer_each_get_full_item_list(
    spark, tmp_path, out, tiny_limits
):
    subscriptions = [
        (1, ANNA, "Anna", "Müller", None, 1),
        (2, BEN, "Ben", "Roth", None, 1),
    ] * 200
    data_dir = write_tables(
        tmp_path / "data",
        **(SMALL_SHOP | {"shop_newsletter_recipients": subscriptions})
    )
    audiences.subscriber_export(spark, data_dir, out_dir=out.path)
    written_rows = records(out.table("subscribers").read().orderBy("email"))
    assert [row["orders"] for row in written_rows] == [ANNAS_ITEMS] * 200 + [
        [item(200, TEA, 3)]
    ] * 200


def test_payloads_deserialize_to_exported_values(spark, messy, out, either_limits):
    items_by_key = defaultdict(list)
    for row in run_sql(
        messy, load_sql("subscriber_order_history") + " ORDER BY position"
    ).to_pylist():
        items_by_key["subscriber", row["customers_id"]].append(
            filled({name: row[name] for name in ITEM.names})
        )
    for row in run_sql(messy, load_sql("buyer_export")).to_pylist():
        items_by_key["buyer", row["customers_id"]].append(
            filled({name: row[name] for name in ITEM.names})
        )
    expected = []
    for row in run_sql(messy, load_sql("union_audiences")).to_pylist():
        attribute_keys = (
            BUYER_ATTRIBUTES if row["audience"] == "buyer" else SUBSCRIBER_ATTRIBUTES
        )
        items = items_by_key[row["audience"], row["customers_id"]]
        record = filled({name: row[name] for name in ("email", *SCALAR_FIELDS)})
        record |= {
            "attributes": {key: row[key] for key in attribute_keys},
            "orders": items,
        }
        expected_total = sum(entry.get("amount", 0) for entry in items)
        expected.append(
            (
                row["audience"],
                row["customers_id"],
                row["email"],
                record,
                len(items),
                expected_total,
            )
        )

    payload_rows = requests.render_payloads(spark, messy, out_dir=out.path).collect()
    for *receiver, payload, item_count, amount_total in payload_rows:
        expected.remove(
            (
                *receiver,
                json.loads(payload, parse_float=Decimal),
                item_count,
                amount_total,
            )
        )
    assert not expected
    files = Path(out.table("payload_files").read().first().folder).glob("part-*")
    lines = [line.decode() for file in files for line in file.read_bytes().splitlines()]
    assert sorted(lines) == sorted(row.payload for row in payload_rows)


def test_json_lines_are_not_committed_when_validation_fails(
    spark, small, out, monkeypatch
):
    monkeypatch.setattr(requests, "check_json_lines", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        requests.render_payloads(spark, small, out_dir=out.path)
    assert not list(Path(out.path).rglob("_commits"))


@pytest.mark.parametrize(
    "lines",
    ['{"email":"a"}\n{"email":', '{"email":"a"}\n{"orders":[{"amount":"x"}]}', "{}"],
)
def test_detects_malformed_or_missing_json_lines(spark, tmp_path, lines):
    (tmp_path / "part-0.txt").write_text(lines)
    with pytest.raises(Exception, match="MALFORMED|instead of 2"):
        requests.check_json_lines(spark, str(tmp_path), expected=2)


def test_uploads_contain_each_line_item_once_in_order(spark, messy, out, either_limits):
    summaries = uploads.split_long_histories(
        spark, messy, out_dir=out.path, max_items=7
    ).collect()
    assert all(row.item_count <= 7 or row.order_count == 1 for row in summaries)
    item_counts, items = defaultdict(int), []
    for customer_id, upload_no, orders in collect_sorted(out.table("uploads").read()):
        item_counts[customer_id, upload_no] += len(orders)
        items += [(customer_id, *entry) for entry in orders]
    assert item_counts == {
        (row.customers_id, row.upload_no): row.item_count for row in summaries
    }
    history = fetch_sql_rows(messy, load_sql("subscriber_order_history"))
    assert items == [(customer_id, *entry) for customer_id, _, *entry in history]


def test_paged_export_resumes_despite_source_changes(spark, small, empty, out):
    config = replace(DEMO, batch_size=1)
    partial_run = paged.export_pages(read_shop(spark, small), config, out, max_pages=1)
    assert (partial_run.pages_done, partial_run.page_count, partial_run.complete) == (
        1,
        4,
        False,
    )
    first_page_files = set(partial_run.written.inputFiles())

    resumed_run = paged.export_pages(
        read_shop(spark, empty), config, out, pages_per_commit=2
    )
    assert resumed_run.complete and first_page_files < set(
        resumed_run.written.inputFiles()
    )
    assert collect_sorted(resumed_run.written.select("page", "email")) == [
        (1, ANNA),
        (2, BEN),
        (3, GUEST),
        (4, RELAY_ACCOUNT),
    ]
    assert by_email(resumed_run.written)[ANNA]["orders"] == ANNAS_ITEMS

    next_run = paged.export_pages(read_shop(spark, small), config, out, max_pages=2)
    assert collect_sorted(next_run.written.select("page")) == [(1,), (2,)]


def test_incremental_export_advances_watermark_only_after_outbox_write(
    spark, small, tmp_path, out, monkeypatch
):
    assert (
        incremental.export_since_watermark(read_shop(spark, small), DEMO, out).count()
        == 5
    )
    assert incremental.load_watermark(out) == datetime(2022, 1, 5)

    dst_gap_time = datetime(2022, 3, 27, 2, 30)
    updated_tables = {name: list(rows) for name, rows in SMALL_SHOP.items()}
    updated_tables["shop_orders"].append(
        {"orders_id": 102, "customers_id": 1, "date_purchased": dst_gap_time}
    )
    updated_tables["shop_orders_products"].append((102, *TEA, 1))
    shop = read_shop(spark, write_tables(tmp_path / "grown", **updated_tables))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Outbox, "add", lambda *_, **__: 1 / 0)
        incremental.export_since_watermark(shop, DEMO, out)
    assert incremental.load_watermark(out) == datetime(2022, 1, 5)

    exported = by_email(incremental.export_since_watermark(shop, DEMO, out))
    assert exported.keys() == {ANNA, GUEST} and exported[ANNA]["orders"] == [
        *ANNAS_ITEMS,
        item(102, TEA),
    ]
    assert filled(exported[ANNA]["attributes"]).keys() == set(ATTRIBUTES)
    assert incremental.load_watermark(out) == dst_gap_time

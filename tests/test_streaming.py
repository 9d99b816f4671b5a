"""Streaming results must match a full batch run, across restarts and replayed micro-batches."""

import math
from collections import defaultdict
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mailroster import OutputFolder, read_shop
from mailroster.config import DEMO
from mailroster.operators import touched
from mailroster.operators.audiences import build_buyer_receivers
from mailroster.operators.merge import flatten
from mailroster.plans.privacy.erasure import erase_addresses
from mailroster.schemas import SCALAR_FIELDS, SHOP_EMAIL, TABLES
from mailroster.session import get_shared_dir
from mailroster.sources import receivers, versioned
from mailroster.sources.exports import open_export_tables
from mailroster.sources.receivers import open_groups
from mailroster.sources.tables import table_path
from mailroster.sources.versioned import VersionedTable
from mailroster.sqltext import load_sql
from mailroster.streaming import calls, signups, sync
from mailroster.streaming.feeds import read_file_stream
from tests.small_shop import ANNA, BEN, SMALL_SHOP
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    create_df,
    sort_rows,
    fetch_sql_rows,
    collect_sorted,
    write_tables,
)

ORDERS = "shop_orders"
SUBSCRIPTIONS = "shop_newsletter_recipients"
CALLS = "service_calls"


class StreamSources:
    """Source directories for file streams, to which tests append Parquet files."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def send(self, table, rows):
        self.files += 1
        (self.folder / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(TABLES[table], rows),
            self.folder / table / f"{self.files}.parquet",
        )
        return read_file_stream(self.spark, self.folder / table, table)


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamSources(spark, tmp_path / "feeds")


@pytest.fixture
def replay(messy, feeds, out, monkeypatch):
    """Stream full tables in two runs. For upserting jobs, fail the second run right after the upsert and retry it."""

    def list_temp_tables():
        return set(Path(get_shared_dir(out.spark)).glob("mailroster/table-*"))

    def run(start_query, *tables, upserts=True):
        initial_temp_tables = list_temp_tables()
        start_query(
            *(feeds.send(table, read_rows(messy, table)[::2]) for table in tables)
        ).awaitTermination()
        streams = [feeds.send(table, read_rows(messy, table)[1::2]) for table in tables]
        if upserts:
            upsert = VersionedTable.upsert
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="ZeroDivisionError"
            ):
                patch.setattr(
                    VersionedTable,
                    "upsert",
                    lambda *args, **kwargs: (upsert(*args, **kwargs), 1 / 0),
                )
                start_query(*streams).awaitTermination()
        start_query(*streams).awaitTermination()
        output_files = set(Path(out.path).rglob("*.parquet"))
        start_query(*streams).awaitTermination()
        assert set(Path(out.path).rglob("*.parquet")) == output_files
        assert list_temp_tables() == initial_temp_tables

    return run


@pytest.fixture(params=["changes apart", "changes combined"])
def either_compaction(request, monkeypatch):
    if request.param == "changes combined":
        monkeypatch.setattr(versioned, "COMPACT_AFTER", 2)


def read_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def address(row):
    return (row[SHOP_EMAIL] or "").strip(" ").lower()


def is_successful_call(call):
    return 200 <= (call["http_status"] or 0) <= 299


def test_change_event_writes_only_affected_receivers(spark, small, out, feeds):
    streams = feeds.send(ORDERS, [{"orders_id": 201, "customers_id": 2}]), feeds.send(
        SUBSCRIPTIONS, []
    )
    sync.sync_stream(
        *streams, partial(read_shop, spark, small), open_groups(out), DEMO, out
    ).awaitTermination()
    assert collect_sorted(
        open_groups(out).read().select("email", "attributes.ort")
    ) == [(BEN, "Hamburg")]


def test_large_batches_avoid_reshuffling_arrays_until_shop_changes(
    spark, tmp_path, feeds, shuffles, monkeypatch
):
    monkeypatch.setattr(receivers, "_FEW_RECEIVERS", 0)
    data_dir = write_tables(tmp_path / "the shop", **SMALL_SHOP)
    out = OutputFolder(spark, tmp_path / "owner's out")

    def run_batch():
        streams = (
            feeds.send(table, SMALL_SHOP[table]) for table in (ORDERS, SUBSCRIPTIONS)
        )
        shuffles.clear()
        sync.sync_stream(
            *streams, partial(read_shop, spark, data_dir), open_groups(out), DEMO, out
        ).awaitTermination()
        return {
            row.email: row for row in open_groups(out).read().drop("action").collect()
        }

    first_result = run_batch()
    assert run_batch() == first_result
    assert shuffles and not set().union(*shuffles) & {
        "orders",
        "products_name",
        "customers_city",
    }

    order_lines = SMALL_SHOP["shop_orders_products"] * 2
    write_tables(
        tmp_path / "the shop", **(SMALL_SHOP | {"shop_orders_products": order_lines})
    )
    assert len(run_batch()[ANNA].orders) == 2 * len(first_result[ANNA].orders) == 6

    erase_addresses(create_df(spark, "email string", [(ANNA,)]), open_groups(out), out)
    for table in open_export_tables(out):
        assert {row.email for row in table.read().collect()} == first_result.keys() - {
            ANNA
        }


@pytest.mark.parametrize("share", [0, 2])
def test_rebuild_matches_full_export_with_and_without_prefiltering(
    spark, messy, monkeypatch, share
):
    monkeypatch.setattr(touched, "_SMALL_CHANGE", share)
    shop = read_shop(spark, messy)
    changes = [(7, None), (0, "p3@post.test"), (None, " "), (20, "unknown@post.test")]
    columns = ["email", "buyer_rows", "subscriber_rows", *SCALAR_FIELDS]
    affected_emails_sql = "SELECT email FROM union_audiences WHERE customers_id IN (7, 20) OR email = 'p3@post.test'"
    expected_sql = (
        f"{load_sql('collapse_receivers')} WHERE email IN ({affected_emails_sql})"
    )
    rebuilt_df = touched.rebuild_affected_receivers(
        shop, create_df(spark, "customers_id bigint, email string", changes), DEMO
    )
    assert assert_matches_sql(flatten(rebuilt_df, columns), messy, expected_sql) > 0
    rebuilt_by_email_df = touched.rebuild_receivers(
        shop, touched.get_distinct_emails(rebuilt_df), DEMO
    )
    assert_matches_sql(flatten(rebuilt_by_email_df, columns), messy, expected_sql)


def test_buyer_stream_does_not_double_count_orders(
    spark, messy, out, replay, either_compaction
):
    replay(
        lambda orders_df: sync.sync_buyers(
            orders_df, partial(read_shop, spark, messy), DEMO, out
        ),
        ORDERS,
    )
    expected_df = build_buyer_receivers(read_shop(spark, messy), DEMO).drop("list_stub")
    assert collect_sorted(out.table("current_buyers").read()) == collect_sorted(
        expected_df
    )


def test_consent_uses_latest_subscription_regardless_of_arrival_order(
    spark, messy, out, replay
):
    replay(partial(signups.track_consent, out=out), SUBSCRIPTIONS)
    expected = []
    for email, since, latest_status in fetch_sql_rows(
        messy, load_sql("latest_subscriptions")
    ):
        history = [
            (row["mail_status"], row["date_added"])
            for row in read_rows(messy, SUBSCRIPTIONS)
            if address(row) == email
        ]
        first_confirmed = min(
            (added_at for status, added_at in history if status == 1 and added_at),
            default=None,
        )
        state = {1: "confirmed", 2: "unsubscribed"}.get(latest_status, "unconfirmed")
        expected.append(
            (
                email,
                state,
                since,
                first_confirmed,
                any(status == 2 for status, _ in history),
            )
        )
    assert collect_sorted(out.table("consent").read()) == expected


def test_every_welcome_order_is_matched_exactly_once(spark, messy, out, replay):
    replay(
        partial(signups.match_welcome_orders, config=DEMO, out=out),
        SUBSCRIPTIONS,
        ORDERS,
        upserts=False,
    )
    expected, orders = set(), read_rows(messy, ORDERS)
    for signup in read_rows(messy, SUBSCRIPTIONS):
        for order in orders:
            is_eligible = signup["mail_status"] == 1 and order["orders_status"] not in (
                None,
                8,
            )
            if (
                is_eligible
                and address(signup) == address(order) != ""
                and signup["date_added"]
                and order["date_purchased"]
            ):
                delay = order["date_purchased"] - signup["date_added"]
                if timedelta(0) <= delay < timedelta(days=30):
                    expected.add(
                        (
                            address(order),
                            signup["date_added"],
                            order["orders_id"],
                            int(delay.total_seconds()),
                        )
                    )
    assert collect_sorted(signups.welcome_orders(out)) == sorted(expected) != []


def test_watermark_bounds_state_size(out, feeds):
    def run_and_count_state_rows(event_time):
        customer = {SHOP_EMAIL: f"{event_time.year}@post.test"}
        subscriptions_df = feeds.send(
            SUBSCRIPTIONS, [customer | {"date_added": event_time, "mail_status": 1}]
        )
        orders_df = feeds.send(
            ORDERS,
            [
                customer
                | {
                    "orders_id": event_time.year,
                    "date_purchased": event_time,
                    "orders_status": 1,
                }
            ],
        )
        query = signups.match_welcome_orders(
            subscriptions_df, orders_df, DEMO, out, late_limit="10 days"
        )
        query.awaitTermination()
        return sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )

    assert run_and_count_state_rows(datetime(2021, 1, 1)) == run_and_count_state_rows(
        datetime(2022, 1, 1)
    )
    assert collect_sorted(signups.welcome_orders(out).select("orders_id")) == [
        (2021,),
        (2022,),
    ]


@pytest.mark.parametrize("late_limit", [None, "1000 days"])
def test_call_health_counts_each_call_once_in_its_event_time_window(
    spark, messy, out, replay, late_limit
):
    replay(partial(calls.monitor_calls, out=out, late_limit=late_limit), CALLS)
    calls_by_window = defaultdict(dict)
    for call in read_rows(messy, CALLS):
        window_start = call["sent_at"] - (call["sent_at"] - datetime.min) % timedelta(
            minutes=5
        )
        calls_by_window[window_start, call["call_kind"]][call["call_id"]] = call
    actual = collect_sorted(out.table("call_health").read())
    for row, (key, window_calls) in zip(
        actual, sorted(calls_by_window.items()), strict=True
    ):
        non_2xx = [
            call for call in window_calls.values() if not is_successful_call(call)
        ]
        failed = [
            call
            for call in non_2xx
            if (call["call_kind"], call["http_status"]) != ("lookup", 404)
        ]
        latencies = [
            call["elapsed_ms"]
            for call in window_calls.values()
            if call["elapsed_ms"] is not None
        ]
        latencies = list(filter(math.isfinite, latencies))
        assert row[:5] == (
            *key,
            len(window_calls),
            len(failed),
            sum(call["http_status"] is None for call in failed),
        )
        assert row[5:] == (
            pytest.approx((fmean(latencies), max(latencies)))
            if latencies
            else (None, None)
        )


def test_lookup_is_reported_as_stalled_until_its_write_arrives(
    spark, messy, out, replay, either_compaction
):
    replay(partial(calls.watch_lookups, out=out), CALLS)
    unique_calls = {
        call["call_id"]: call
        for call in read_rows(messy, CALLS)
        if call["email"] is not None
    }.values()
    writes = [
        call
        for call in unique_calls
        if call["call_kind"] in ("insert", "update") and is_successful_call(call)
    ]

    def matches_lookup(write, lookup):
        same_receiver = all(
            write[key] == lookup[key] for key in ("run_id", "group_id", "email")
        )
        return same_receiver and timedelta(0) <= write["sent_at"] - lookup[
            "sent_at"
        ] <= timedelta(seconds=60)

    lookups = [call for call in unique_calls if call["call_kind"] == "lookup"]
    stalled = [
        call
        for call in lookups
        if not any(matches_lookup(write, call) for write in writes)
    ]
    actual_df = calls.stalled_lookups(out)
    assert collect_sorted(actual_df) == sort_rows(
        tuple(call[column] for column in actual_df.columns) for call in stalled
    )
    assert 0 < len(stalled) < len(lookups)


def test_late_write_retracts_stalled_lookup_in_previous_time_bucket(out, feeds):
    def run_batch(*events):
        receiver = {"run_id": 1, "group_id": "g1", "email": BEN, "http_status": 200}
        rows = [
            receiver | {"call_id": call_id, "call_kind": kind, "sent_at": sent_at}
            for call_id, kind, sent_at in events
        ]
        calls.watch_lookups(feeds.send(CALLS, rows), out).awaitTermination()
        return collect_sorted(calls.stalled_lookups(out).select("call_id"))

    assert run_batch(
        (1, "lookup", datetime(2023, 1, 1, 0, 0, 50)),
        (2, "lookup", datetime(2023, 1, 2)),
    ) == [(1,), (2,)]
    assert run_batch() == [(1,), (2,)]
    assert run_batch((3, "update", datetime(2023, 1, 1, 0, 1, 10))) == [(2,)]

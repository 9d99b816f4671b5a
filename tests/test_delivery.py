"""Tests for delivery to the mailing service. Credentials, tokens and responses are fake, and no socket is opened."""

import http.client
import io
import json
import time
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from urllib.parse import quote

import pytest

from mailroster import read_shop
from mailroster.config import DEMO, InvalidSettings
from mailroster.delivery import Credentials, Endpoint, HttpTransport, LoginFailed, Reply
from mailroster.delivery.client import ServiceClient
from mailroster.plans.export.endpoint_sync import (
    look_up_at_service,
    send_outbox,
    sync_to_endpoint,
)
from mailroster.plans.export.incremental import export_since_watermark
from mailroster.plans.export.screening import screened_outbox
from mailroster.plans.monitoring.deliveries import (
    audit_delivery_protocol,
    retry_outbox,
    summarize_sync_runs,
)
from mailroster.plans.upkeep.consent import propagate_unsubscribes, unsubscribe_outbox
from mailroster.plans.upkeep.drift import find_changed_receivers
from mailroster.schemas import ATTRIBUTES, BUYER_ATTRIBUTES, SUBSCRIBER_ATTRIBUTES
from mailroster.sources.call_log import log_calls
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import open_groups
from mailroster.sources.tables import read_group_receivers
from tests.folder_service import (
    ABSENT,
    CREDENTIALS,
    DONE,
    FOUND,
    TOKEN,
    FileBackedService,
)
from tests.small_shop import (
    ANNA,
    BEN,
    GUEST,
    RELAY_ACCOUNT,
    RELAY_ORDER,
    SMALL_SHOP,
    TEA,
    item,
    make_shop_with_purchases,
)
from tests.support import create_df, records, collect_sorted, write_tables

REQUEST = {"group_path": "/g", "receiver_path": "/g/a", "payload": "{}"}


class ScriptedResponder:
    """Stub transport that returns the given replies in order, raising any that are exceptions."""

    def __init__(self, *replies):
        self.replies, self.calls = list(replies), []

    def request(self, method, path, body, headers):
        self.calls.append("login" if path == "/login" else method)
        self.last_headers = headers
        reply = self.replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    def close(self):
        pass

    def client(self, **endpoint_options):
        return ServiceClient(Endpoint(lambda: self, CREDENTIALS, **endpoint_options))


@pytest.fixture
def pauses(monkeypatch):
    """Record sleep durations and mock the monotonic clock so that only sleep calls advance it."""
    durations = []
    monkeypatch.setattr(time, "sleep", durations.append)
    monkeypatch.setattr(time, "monotonic", lambda: sum(durations))
    return durations


@pytest.fixture
def group(tmp_path):
    group_dir = tmp_path / "group"
    group_dir.mkdir()
    (group_dir / quote(ANNA)).touch()
    return group_dir


def make_endpoint(group_dir, **service_options):
    return Endpoint(
        partial(FileBackedService, group_dir, **service_options),
        CREDENTIALS,
        connections=2,
    )


def read_received_payloads(group_dir, email):
    return [
        json.loads(line)
        for line in (group_dir / quote(email)).read_text(encoding="utf-8").splitlines()
    ]


def deliver_outbox(spark, data_dir, out, endpoint):
    groups = open_groups(out, read_group_receivers(spark, data_dir))
    log_calls(
        out, send_outbox(read_shop(spark, data_dir), endpoint, DEMO, out, groups).calls
    )
    return groups


def write_shop_with_subscriptions(data_dir, email, *statuses):
    """Write the small shop plus one subscription row per status (1 = confirmed, 2 = unsubscribed), a month apart."""
    entries = [
        (None, email, None, None, datetime(2023, month, 1), status)
        for month, status in enumerate(statuses, 1)
    ]
    subscriptions = SMALL_SHOP["shop_newsletter_recipients"] + entries
    return write_tables(
        data_dir, **(SMALL_SHOP | {"shop_newsletter_recipients": subscriptions})
    )


@pytest.mark.parametrize(
    "lookup, action, write",
    [
        (ABSENT, "insert", ["POST"]),
        (Reply(204, ""), "insert", ["POST"]),
        (Reply(299, "x"), "update", ["PUT"]),
        (Reply(199), "none", []),
        (Reply(300), "none", []),
        (Reply(500), "none", []),
        (TimeoutError(), "none", []),
    ],
)
def test_lookup_response_determines_upsert_action(lookup, action, write):
    responder = ScriptedResponder(TOKEN, lookup, DONE)
    assert responder.client(attempts=1).upsert(REQUEST).action == action
    assert responder.calls == ["login", "GET", *write]


def test_insert_is_not_repeated_after_response_timeout(pauses):
    responder = ScriptedResponder(TOKEN, ABSENT, TimeoutError(), FOUND, DONE)
    assert responder.client().upsert(REQUEST) == ("update", DONE)
    assert responder.calls == ["login", "GET", "POST", "GET", "PUT"]


def test_retries_back_off_respect_retry_after_and_stop_at_max_attempts(pauses):
    responder = ScriptedResponder(
        TOKEN, Reply(503), Reply(429, retry_after=3600), Reply(502), Reply(500)
    )
    assert responder.client(attempts=4).upsert(REQUEST) == ("none", Reply(500))
    assert pauses == [1, 3600, 4]


def test_bad_request_is_not_retried(pauses):
    assert ScriptedResponder(TOKEN, ABSENT, Reply(400)).client().upsert(REQUEST) == (
        "insert",
        Reply(400),
    )


def test_expired_token_is_refreshed():
    responder = ScriptedResponder(
        TOKEN, ABSENT, Reply(401), Reply(200, '"made-up-renewal"'), DONE
    )
    assert responder.client(attempts=1).upsert(REQUEST) == ("insert", DONE)
    assert responder.last_headers == {"Authorization": "Bearer made-up-renewal"}


@pytest.mark.parametrize(
    "refusal",
    [Reply(401, "made-up-password is wrong"), Reply(403), Reply(200, "<html>")],
)
def test_rejected_credentials_are_not_retried(refusal):
    responder = ScriptedResponder(refusal)
    client = responder.client()
    outcomes = [client.upsert(REQUEST) for _ in range(3)]
    assert all(
        action == "none" and not reply.ok for action, reply in outcomes
    ) and responder.calls == ["login"]
    assert "made-up" not in repr([outcomes, client.take_calls()])


def test_login_retries_transient_failures(pauses):
    ScriptedResponder(Reply(503), TimeoutError(), TOKEN).client().check_login()


def test_rate_limit_is_split_across_connections(pauses):
    client = ScriptedResponder(TOKEN, *[FOUND, DONE] * 10).client(
        connections=4, requests_per_second=20
    )
    for _ in range(10):
        client.upsert(REQUEST)
    assert sum(pauses) == pytest.approx(20 * 4 / 20)


def test_credentials_reject_blank_fields_and_are_hidden_from_repr():
    with pytest.raises(InvalidSettings, match="client_id, password"):
        Credentials(" ", "made-up-login", "")
    assert "made-up" not in repr(
        [CREDENTIALS, Endpoint(ScriptedResponder, CREDENTIALS)]
    )


class FakeSocket:
    """In-memory socket that records sent bytes and returns a fixed response."""

    def __init__(self, response):
        self.answer, self.sent = response, b""

    def sendall(self, data):
        self.sent += data

    def makefile(self, _):
        return io.BytesIO(self.answer)

    def close(self):
        pass


def test_http_transport_sends_request_parses_response_and_reconnects(monkeypatch):
    sock = FakeSocket(
        b"HTTP/1.1 429 Slow\r\nRetry-After: 7\r\nContent-Length: 3\r\n\r\n\xc3\xbc\xff"
    )
    sockets = iter([FakeSocket(b"not http\r\n"), sock])
    monkeypatch.setattr(
        http.client.HTTPSConnection,
        "connect",
        lambda self: setattr(self, "sock", next(sockets)),
    )
    transport = HttpTransport("https://mail.example.test/v2/")
    with pytest.raises(OSError):
        transport.request("GET", "/g", None, {})
    assert transport.request(
        "PUT", "/g/a%40b", '"ü"', {"Authorization": "Bearer t"}
    ) == Reply(429, "ü�", 7)
    head, body = sock.sent.split(b"\r\n\r\n")
    assert {
        b"PUT /v2/g/a%40b HTTP/1.1",
        b"Host: mail.example.test",
        b"Authorization: Bearer t",
    } < {*head.splitlines()}
    assert body == '"ü"'.encode()


def test_delivery_sends_complete_records_and_reports_all_failures(
    spark, tmp_path, out, group
):
    subscriptions = [
        *SMALL_SHOP["shop_newsletter_recipients"],
        {"customers_email_address": " ", "mail_status": 1},
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **(SMALL_SHOP | {"shop_newsletter_recipients": subscriptions}),
    )
    report = sync_to_endpoint(
        read_shop(spark, data_dir), make_endpoint(group, refuses=BEN), DEMO, out
    )

    assert collect_sorted(report.outcomes.select("email", "action", "ok", "error")) == [
        (ANNA, "update", True, None),
        (BEN, "insert", False, "refused for Bearer [token]"),
        (GUEST, "insert", True, None),
        (RELAY_ORDER, "insert", True, None),
        (RELAY_ACCOUNT, "insert", True, None),
    ]
    assert collect_sorted(report.summary) == [(6, 3, 1, 2, "failed", DEMO.run_ts)]
    assert collect_sorted(report.rejected.select("email")) == [(" ",)]
    expected = [
        (ANNA, ATTRIBUTES, 3),
        (GUEST, SUBSCRIBER_ATTRIBUTES, 0),
        (RELAY_ORDER, BUYER_ATTRIBUTES, 1),
    ]
    for email, attribute_names, item_count in expected:
        (payload,) = read_received_payloads(group, email)
        assert (tuple(payload["attributes"]), len(payload["orders"])) == (
            attribute_names,
            item_count,
        )
    assert "made-up" not in repr([records(df) for df in report])

    log_dir = write_tables(tmp_path / "log", service_calls=records(report.calls))
    assert collect_sorted(
        summarize_sync_runs(spark, log_dir).drop("started", "ended")
    ) == [(DEMO.run_ts, "g1", 5, 3, 1, 1, "failed")]
    assert audit_delivery_protocol(spark, log_dir).isEmpty()


def test_interrupted_delivery_resumes_without_repeating_completed_batches_or_inserts(
    spark, small, out, group
):
    shop = read_shop(spark, small)
    with pytest.raises(Exception, match="the task dies"):
        sync_to_endpoint(
            shop,
            replace(
                make_endpoint(group, crashes_after=GUEST), connections=1, wave_size=1
            ),
            DEMO,
            out,
        )
    delivered_emails = [
        row.email for row in out.table("deliveries-000001/outcomes").read().collect()
    ]
    with pytest.raises(InvalidSettings, match="another group"):
        sync_to_endpoint(shop, make_endpoint(group), replace(DEMO, group_id="g2"), out)

    next_day_config = replace(DEMO, run_ts=DEMO.run_ts + 86_400)
    report = sync_to_endpoint(shop, make_endpoint(group), next_day_config, out)
    assert collect_sorted(report.summary.select("total", "status", "run_id")) == [
        (5, "ok", DEMO.run_ts)
    ]
    assert delivered_emails and all(
        len(read_received_payloads(group, email)) == 1 for email in delivered_emails
    )
    assert (
        dict(collect_sorted(report.outcomes.select("email", "action")))[GUEST]
        == "update"
    )
    rerun_report = sync_to_endpoint(shop, make_endpoint(group), next_day_config, out)
    assert collect_sorted(rerun_report.summary) == [
        (5, 0, 5, 0, "ok", next_day_config.run_ts)
    ]


def test_outbox_sends_latest_version_once_per_receiver(spark, small, out, group):
    shop = read_shop(spark, small)
    with pytest.raises(InvalidSettings, match="no outbox"):
        send_outbox(shop, make_endpoint(group), DEMO, out)
    export_since_watermark(shop, DEMO, out)
    export_since_watermark(shop, replace(DEMO, store_name="Renamed"), out)
    assert send_outbox(shop, make_endpoint(group), DEMO, out).summary.first().total == 5
    assert [
        payload["source"]
        for email in (BEN, GUEST)
        for payload in read_received_payloads(group, email)
    ] == ["Demo", "Renamed"]
    assert (
        send_outbox(shop, make_endpoint(group), DEMO, out).summary.first().status
        == "no_data"
    )


def test_only_successful_deliveries_update_stored_group(
    spark, small, out, group, tiny_limits
):
    def get_pending_emails():
        return {
            row.email
            for row in find_changed_receivers(spark, small, DEMO, out.path).collect()
            if row.change != "same"
        }

    assert get_pending_emails() == {ANNA, BEN, GUEST, RELAY_ACCOUNT, RELAY_ORDER}
    deliver_outbox(spark, small, out, make_endpoint(group, refuses=BEN))
    assert get_pending_emails() == {BEN}


def test_unsubscribe_is_sent_once_and_preserves_stored_values(
    spark, tmp_path, out, group
):
    stored = {
        "group_id": "g1",
        "email": ANNA,
        "attributes": {"firstname": "Anni"},
        "orders": [item(100, TEA)],
    }
    unsubscribe_row = (1, ANNA.upper(), None, None, datetime(2023, 1, 1), 2)
    data_dir = write_tables(
        tmp_path / "data",
        group_receivers=[stored],
        shop_newsletter_recipients=[unsubscribe_row],
    )
    assert unsubscribe_outbox(spark, data_dir, DEMO, out.path).count() == 1
    groups = deliver_outbox(spark, data_dir, out, make_endpoint(group))

    (payload,), (updated,) = read_received_payloads(group, ANNA), records(groups.read())
    assert (
        payload["active"],
        payload["deactivated"],
        payload["attributes"]["firstname"],
    ) == (False, 1672531200, "Anni")
    assert "orders" not in payload and (updated["active"], updated["orders"]) == (
        False,
        stored["orders"],
    )
    assert unsubscribe_outbox(spark, data_dir, DEMO, out.path).isEmpty()


def test_retry_after_outage_preserves_deactivation(spark, tmp_path, out, group):
    data_dir = write_shop_with_subscriptions(tmp_path / "data", ANNA, 2)
    unsubscribe_outbox(spark, data_dir, DEMO, out.path)
    deliver_outbox(
        spark,
        data_dir,
        out,
        replace(make_endpoint(group, refuses=ANNA, refusal=503), attempts=1),
    )
    assert collect_sorted(
        retry_outbox(spark, data_dir, DEMO, out.path).select("email", "active")
    ) == [(ANNA, False)]
    find_changed_receivers(spark, data_dir, DEMO, out.path)
    groups = deliver_outbox(spark, data_dir, out, make_endpoint(group))
    assert [
        (payload["active"], payload["deactivated"])
        for payload in read_received_payloads(group, ANNA)
    ] == [(False, 1672531200)]
    assert groups.read().filter(f"email = '{ANNA}'").first().active is False


def test_every_unsubscribe_and_resubscribe_is_delivered(spark, tmp_path, out, group):
    for run_index, statuses in enumerate([(), (2,), (2, 1), (2, 1, 2)]):
        data_dir = write_shop_with_subscriptions(
            tmp_path / f"night-{run_index}", GUEST, *statuses
        )
        screened_outbox(spark, data_dir, DEMO, out.path)
        unsubscribe_outbox(spark, data_dir, DEMO, out.path)
        deliver_outbox(spark, data_dir, out, make_endpoint(group))
    sent_states = [
        (payload.get("active"), payload.get("deactivated"))
        for payload in read_received_payloads(group, GUEST)
    ]
    assert sent_states == [
        (None, None),
        (False, 1672531200),
        (True, 0),
        (False, 1677628800),
    ]


def test_unsubscribe_is_sent_even_if_already_applied_to_stored_group(
    spark, tmp_path, out, group
):
    data_dir = write_shop_with_subscriptions(tmp_path / "data", ANNA, 2)
    propagate_unsubscribes(spark, data_dir, DEMO, out.path)
    assert collect_sorted(
        unsubscribe_outbox(spark, data_dir, DEMO, out.path).select("email")
    ) == [(ANNA,)]
    deliver_outbox(spark, data_dir, out, make_endpoint(group))
    assert [payload["active"] for payload in read_received_payloads(group, ANNA)] == [
        False
    ]
    assert unsubscribe_outbox(spark, data_dir, DEMO, out.path).isEmpty()

    sync_to_endpoint(read_shop(spark, data_dir), make_endpoint(group), DEMO, out)
    assert (
        read_received_payloads(group, ANNA)[-1]["active"]
        and unsubscribe_outbox(spark, data_dir, DEMO, out.path).count() == 1
    )


def test_large_order_history_is_sent_in_single_request(spark, tmp_path, out, group):
    data_dir = write_tables(tmp_path / "data", **make_shop_with_purchases(20_000))
    sync_to_endpoint(read_shop(spark, data_dir), make_endpoint(group), DEMO, out)
    (payload,) = read_received_payloads(group, ANNA)
    assert [order_item["product_id"] for order_item in payload["orders"]] == list(
        range(20_000)
    )


def test_failed_login_writes_no_output(spark, small, out, group):
    invalid_endpoint = replace(
        make_endpoint(group),
        credentials=replace(CREDENTIALS, password="made-up-mistake"),
    )
    with pytest.raises(LoginFailed, match="^login failed with status 401$"):
        sync_to_endpoint(read_shop(spark, small), invalid_endpoint, DEMO, out)
    assert not Path(out.path).exists()


def test_empty_shop_reports_no_data(spark, empty, out, group):
    report = sync_to_endpoint(read_shop(spark, empty), make_endpoint(group), DEMO, out)
    assert collect_sorted(report.summary) == [(0, 0, 0, 0, "no_data", DEMO.run_ts)]


def test_lookup_deduplicates_keys_and_does_not_write_to_service(spark, group, out):
    keys_df = create_df(
        spark,
        "group_id string, email string",
        [("g1", ANNA), ("g1", BEN), ("g1", BEN), (" ", BEN)],
    )
    lookups_df = look_up_at_service(keys_df, make_endpoint(group), out)
    assert collect_sorted(lookups_df) == [
        ("g1", ANNA, 200, True, None),
        ("g1", BEN, 404, False, None),
    ]
    assert len(list(group.iterdir())) == 1


def test_payloads_are_batched_and_sent_without_shuffle(
    spark, small, out, group, shuffles
):
    report = sync_to_endpoint(
        read_shop(spark, small),
        replace(make_endpoint(group), connections=1, wave_size=3),
        DEMO,
        out,
    )
    assert shuffles and not any("payload" in columns for columns in shuffles)
    summary_columns = ("email", "source", "active", "item_count")
    assert collect_sorted(report.outcomes.select(*summary_columns)) == collect_sorted(
        report.requests.select(*summary_columns)
    )
    assert [
        len(read_received_payloads(group, email))
        for email in (ANNA, BEN, GUEST, RELAY_ACCOUNT, RELAY_ORDER)
    ] == [1] * 5


def test_outbox_orders_are_shuffled_only_to_merge_into_stored_group(
    spark, small, out, group, shuffles
):
    find_changed_receivers(spark, small, DEMO, out.path)
    shuffles.clear()
    groups = open_groups(out, read_group_receivers(spark, small).limit(0))
    assert (
        send_outbox(read_shop(spark, small), make_endpoint(group), DEMO, out, groups)
        .summary.first()
        .total
        == 5
    )
    assert [columns for columns in shuffles if columns & {"orders", "payload"}] == [
        {"email", "payload"}
    ]
    assert collect_sorted(groups.read().select("email", "orders")) == collect_sorted(
        Outbox(out).table.read().select("email", "orders")
    )

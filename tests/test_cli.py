"""Tests for the command-line interface. The service credentials in the settings are fake."""

import json
from datetime import datetime
from functools import partial
from pathlib import Path
from urllib.parse import quote

import pyarrow.parquet as pq
import pytest

from mailroster import SyncConfig, cli
from mailroster.plans.export.screening import screened_outbox
from mailroster.plans.upkeep.consent import unsubscribe_outbox
from mailroster.sources.tables import table_path
from tests.folder_service import FileBackedService
from tests.small_shop import ANNA, BEN, SMALL_SHOP
from tests.support import collect_sorted, write_tables

CONFIG_TOML = """
[sync]
group_id = "g1"
store_name = "Tea House"

[service]
base_url = "https://mail.example.test/v2"
client_id = "made-up-client"
login = "made-up-login"
password = "made-up-password"
connections = 2
"""


@pytest.fixture
def run(spark, small, out, tmp_path):
    def run_cli(*args, settings=CONFIG_TOML, data=small):
        (tmp_path / "settings.toml").write_text(settings)
        return cli.main(
            [
                *args,
                "--data",
                data,
                "--out",
                out.path,
                "--settings",
                str(tmp_path / "settings.toml"),
            ]
        )

    return run_cli


def test_list_prints_job_descriptions(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["plan_upsert_requests"].startswith("Do a dry run")


def test_run_applies_settings_and_writes_result(run, out):
    assert run("run", "subscriber_export") == 0
    assert collect_sorted(
        out.table("results/subscriber_export").read().groupBy("source").count()
    ) == [("Tea House", 4)]


def test_run_accepts_job_parameters(run, out):
    assert run("run", "export_page", "--set", "page=1") == 0
    assert out.table("results/export_page").read().count() == 11


@pytest.mark.parametrize(
    "words, settings, complaint",
    [
        (["run", "export_page", "--set", "leaf=1"], CONFIG_TOML, "takes ['page']"),
        (
            ["run", "buyer_export"],
            "[sync]\ngroup_id = ' '",
            "group_id must not be blank",
        ),
        (["incremental"], "[sync]\ngroup_id = 'g1'\ncolour = 'red'", "colour"),
        (["incremental"], "[sync", "cannot read"),
        (["deliver", "--update-group"], CONFIG_TOML, "needs --outbox"),
        (["deliver"], "[sync]\ngroup_id = 'g1'", "[service]"),
        (["deliver"], CONFIG_TOML.replace("https://", ""), "https://"),
        (["deliver"], CONFIG_TOML.replace("made-up-password", ""), "blank: password"),
    ],
)
def test_invalid_input_reports_error_and_writes_nothing(
    run, out, capsys, words, settings, complaint
):
    assert run(*words, settings=settings) == 2
    assert complaint in capsys.readouterr().err and not Path(out.path).exists()


def test_delivery_with_failures_exits_nonzero_and_logs_calls(
    run, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli, "HttpTransport", partial(FileBackedService, tmp_path, refuses=BEN)
    )
    assert run("deliver") == 1
    inserts_df = out.table("service_calls").read().filter("call_kind = 'insert'")
    assert collect_sorted(inserts_df.groupBy("http_status").count()) == [
        (200, 3),
        (400, 1),
    ]
    assert run("run", "retry_queue") == 0
    assert collect_sorted(
        out.table("dead_letters").read().select("email", "last_status")
    ) == [(BEN, 400)]


def test_deliver_uses_saved_configs_and_lookup_finds_receivers(
    run, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "HttpTransport", partial(FileBackedService, tmp_path))
    saved_configs = [
        (1, "g1", "true", "false", "true", "3", "Outlet"),
        (2, " ", "true", None, None, None, None),
    ]
    data_dir = write_tables(
        tmp_path / "data", **SMALL_SHOP, sync_settings=saved_configs
    )
    assert run("deliver", "--saved", data=data_dir) == run("lookup", data=data_dir) == 0
    assert collect_sorted(
        out.table("delivery_log").read().select("status", "inserted")
    ) == [("invalid", 0), ("ok", 3)]
    payload = json.loads((tmp_path / quote(BEN)).read_text())
    assert (payload["source"], payload["active"], len(payload["orders"])) == (
        "Outlet",
        True,
        1,
    )
    assert collect_sorted(
        out.table("service_lookups").read().groupBy("found").count()
    ) == [(False, 4), (True, 2)]


def test_reads_password_from_environment(run, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "HttpTransport", partial(FileBackedService, tmp_path))
    env_config = CONFIG_TOML.replace(
        '"made-up-password"', '{ env = "MADE_UP_PASSWORD" }'
    )
    assert run("deliver", settings=env_config) == 2
    assert "MADE_UP_PASSWORD is not set" in capsys.readouterr().err
    monkeypatch.setenv("MADE_UP_PASSWORD", "made-up-password")
    assert run("deliver", settings=env_config) == 0


def test_nightly_outbox_delivery_converges_without_reactivating_receivers(
    spark, run, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "HttpTransport", partial(FileBackedService, tmp_path))
    subscriptions = [
        *SMALL_SHOP["shop_newsletter_recipients"],
        (1, ANNA, None, None, datetime(2023, 1, 1), 2),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **(SMALL_SHOP | {"shop_newsletter_recipients": subscriptions})
    )
    for args in (
        ["run", "screened_outbox"],
        ["run", "unsubscribe_outbox"],
        ["deliver", "--outbox", "--update-group"],
    ):
        assert (
            run(
                *args,
                data=data_dir,
                settings=CONFIG_TOML.replace("[sync]", "[sync]\ninclude_buyers = true")
            )
            == 0
        )
    assert collect_sorted(
        out.table("outbox_deliveries").read().select("total", "failed")
    ) == [(3, 0)]
    assert json.loads((tmp_path / quote(ANNA)).read_text())["active"] is False

    next_run_config = SyncConfig("g1", "Tea House", include_buyers=True)
    assert (
        screened_outbox(spark, data_dir, next_run_config, out.path)
        .filter("queued")
        .isEmpty()
    )
    assert unsubscribe_outbox(spark, data_dir, next_run_config, out.path).isEmpty()


def test_stream_processes_available_feed_files(run, small, out, tmp_path):
    feed_dir = tmp_path / "feeds" / "shop_newsletter_recipients"
    feed_dir.mkdir(parents=True)
    pq.write_table(
        pq.read_table(table_path(small, feed_dir.name)), feed_dir / "1.parquet"
    )
    assert run("stream", "consent", "--feeds", str(feed_dir.parent)) == 0
    assert collect_sorted(out.table("consent").read().groupBy("state").count()) == [
        ("confirmed", 4),
        ("unconfirmed", 1),
    ]

"""Command-line interface for scheduled and manual runs.

The exit status is 0 on success, 1 if a sync or delivery had failures, and 2 if the run could not start.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
import tomllib
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from mailroster.config import DEMO, InvalidSettings, SyncConfig
from mailroster.delivery import Credentials, Endpoint, HttpTransport, LoginFailed
from mailroster.jobs import discover_jobs
from mailroster.plans.export.configured import deliver_configured
from mailroster.plans.export.endpoint_sync import (
    compare_with_service,
    send_outbox,
    sync_to_endpoint,
)
from mailroster.plans.export.incremental import export_since_watermark
from mailroster.plans.export.table_sync import sync_from_database
from mailroster.plans.ingest.extract import extract_shop
from mailroster.plans.privacy.erasure import erase_addresses
from mailroster.schemas import SchemaMismatch
from mailroster.session import build_session
from mailroster.sources.call_log import log_calls
from mailroster.sources.database import ShopDatabase
from mailroster.sources.receivers import read_current_groups, open_groups
from mailroster.sources.tables import read_group_receivers, read_shop, read_table
from mailroster.sources.versioned import OutputFolder, VersionedTable
from mailroster.streaming import calls, signups, sync
from mailroster.streaming.feeds import read_file_stream

STREAMS = (
    "audience",
    "subscribers",
    "buyers",
    "consent",
    "welcome-orders",
    "call-health",
    "stalled-lookups",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mailroster").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (InvalidSettings, LoginFailed, SchemaMismatch) as error:
        print(f"mailroster: {error}", file=sys.stderr)
        return 2


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="mailroster", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add(
        name: str, command: Callable, needs_out: bool | None, needs_data: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--data", required=needs_data, help="folder of the input tables"
        )
        subparser.add_argument(
            "--settings",
            type=Path,
            help="TOML file with [sync], [service] and [database]",
        )
        if needs_out is not None:
            subparser.add_argument(
                "--out",
                required=needs_out,
                help="folder for written tables and saved progress",
            )
        return subparser

    run_cmd = add("run", _run_job, needs_out=False)
    run_cmd.add_argument("job", choices=sorted(discover_jobs()), metavar="JOB")
    run_cmd.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one of the job's parameters",
    )
    add("extract", _extract, needs_out=None)
    deliver_cmd = add("deliver", _deliver, needs_out=True)
    mode = deliver_cmd.add_mutually_exclusive_group()
    mode.add_argument(
        "--saved",
        action="store_true",
        help="send what each configuration in sync_settings asks for",
    )
    mode.add_argument(
        "--outbox", action="store_true", help="send only what waits in the outbox"
    )
    deliver_cmd.add_argument(
        "--update-group",
        action="store_true",
        help="with --outbox: also store what was accepted",
    )
    add("sync-database", _sync_database, needs_out=True, needs_data=False)
    add("lookup", _lookup, needs_out=True)
    add("erase", _erase, needs_out=True)
    add("incremental", _incremental, needs_out=True)
    stream_cmd = add("stream", _stream, needs_out=True)
    stream_cmd.add_argument("name", choices=STREAMS)
    stream_cmd.add_argument(
        "--feeds",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the 'run' command."""
    for name, job in discover_jobs().items():
        print(f"{name:34} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    """Run a job and show its result; with --out, also write it to the table results/JOB."""
    job = discover_jobs()[args.job]
    params = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in [("config", _config(args)), ("out_dir", args.out)]
        if name in params
    }
    param_types = {
        name: type(p.default)
        for name, p in params.items()
        if isinstance(p.default, (int, float, str))
    }
    for name, _, text in (pair.partition("=") for pair in args.set):
        try:
            kwargs[name] = param_types[name](text)
        except (KeyError, ValueError):
            raise InvalidSettings(
                f"cannot set {name} to {text!r}; {args.job} takes {sorted(param_types)}"
            ) from None
    spark = build_session()
    result = job(spark, args.data, **kwargs)
    if args.out:
        result = (
            OutputFolder(spark, args.out).table(f"results/{args.job}").replace(result)
        )
    result.show()


def _extract(args: argparse.Namespace) -> None:
    """Extract the shop's tables from the [database] into a data directory. Resumes an interrupted run."""
    database = _build_config(ShopDatabase, _load_config_section(args, "database"))
    extract_shop(build_session(), database, args.data).show(100, truncate=False)


def _sync_database(args: argparse.Namespace) -> int:
    """Sync from the [database] into the stored groups, seeded from --data if given. Resumes an interrupted run."""
    database = _build_config(ShopDatabase, _load_config_section(args, "database"))
    config = _build_config(SyncConfig, _load_config_section(args, "sync"))
    out = OutputFolder(build_session(), args.out)
    groups = open_groups(
        out, read_group_receivers(out.spark, args.data) if args.data else None
    )
    return _report_summaries(sync_from_database(database, groups, config, out))


def _deliver(args: argparse.Namespace) -> int:
    """Send the audiences to the mailing [service]. Resumes an interrupted run."""
    if args.update_group and not args.outbox:
        raise InvalidSettings("--update-group needs --outbox")
    config = _build_config(SyncConfig, _load_config_section(args, "sync"))
    endpoint = _endpoint(args)
    spark = build_session()
    shop = read_shop(spark, args.data)
    out = OutputFolder(spark, args.out)
    if args.saved:
        summaries, _ = deliver_configured(
            read_table(spark, args.data, "sync_settings"), shop, endpoint, config, out
        )
        return _report_summaries(summaries)
    if args.outbox:
        groups = (
            open_groups(out, read_group_receivers(spark, args.data))
            if args.update_group
            else None
        )
        report = send_outbox(shop, endpoint, config, out, groups)
    else:
        report = sync_to_endpoint(shop, endpoint, config, out)
    log_calls(out, report.calls)
    return _report_summaries(report.summary)


def _lookup(args: argparse.Namespace) -> None:
    """Look up receivers in the mailing [service] and show mismatches with the stored groups."""
    config = _build_config(SyncConfig, _load_config_section(args, "sync"))
    endpoint = _endpoint(args)
    spark = build_session()
    shop = read_shop(spark, args.data)
    groups = read_current_groups(spark, args.data, args.out)
    compare_with_service(
        shop, groups, endpoint, config, OutputFolder(spark, args.out)
    ).filter("disagrees").show()


def _erase(args: argparse.Namespace) -> None:
    """Apply erasure_requests to the groups and the outbox, and list the directories that still need deleting."""
    spark = build_session()
    out = OutputFolder(spark, args.out)
    groups = open_groups(out, read_group_receivers(spark, args.data))
    print(
        *erase_addresses(read_table(spark, args.data, "erasure_requests"), groups, out),
        sep="\n",
    )


def _incremental(args: argparse.Namespace) -> None:
    """Add receivers changed since the last incremental run to the outbox."""
    config, spark = _config(args), build_session()
    exported = export_since_watermark(
        read_shop(spark, args.data), config, OutputFolder(spark, args.out)
    )
    print(f"{exported.count()} receivers added to the outbox")


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming query over new files in the feed directories."""
    config, spark = _config(args), build_session()
    out = OutputFolder(spark, args.out)
    load_shop = partial(read_shop, spark, args.data)
    kwargs = {"out": out, "every": args.every}

    def read_feed(table: str) -> DataFrame:
        return read_file_stream(spark, f"{args.feeds}/{table}", table)

    def load_groups() -> VersionedTable:
        return open_groups(out, read_group_receivers(spark, args.data))

    orders = partial(read_feed, "shop_orders")
    subscriptions = partial(read_feed, "shop_newsletter_recipients")
    query_factories = {
        "audience": lambda: sync.sync_stream(
            orders(), subscriptions(), load_shop, load_groups(), config, **kwargs
        ),
        "subscribers": lambda: sync.sync_subscribers(
            subscriptions(), load_shop, load_groups(), config, **kwargs
        ),
        "buyers": lambda: sync.sync_buyers(orders(), load_shop, config, **kwargs),
        "consent": lambda: signups.track_consent(subscriptions(), **kwargs),
        "welcome-orders": lambda: signups.match_welcome_orders(
            subscriptions(), orders(), config, **kwargs
        ),
        "call-health": lambda: calls.monitor_calls(
            read_feed("service_calls"), **kwargs
        ),
        "stalled-lookups": lambda: calls.watch_lookups(
            read_feed("service_calls"), **kwargs
        ),
    }
    query_factories[args.name]().awaitTermination()


def _report_summaries(summaries: DataFrame) -> int:
    summaries.show()
    return int(not summaries.filter("status = 'failed'").isEmpty())


def _endpoint(args: argparse.Namespace) -> Endpoint:
    service = _load_config_section(args, "service")
    http_options = {
        name: service.pop(name)
        for name in ("base_url", "timeout_seconds")
        if name in service
    }
    _build_config(HttpTransport, http_options).close()
    credentials = Credentials(
        *(str(service.pop(name, "")) for name in ("client_id", "login", "password"))
    )
    return _build_config(
        Endpoint,
        {
            **service,
            "connect": partial(HttpTransport, **http_options),
            "credentials": credentials,
        },
    )


def _config(args: argparse.Namespace) -> SyncConfig:
    return (
        _build_config(SyncConfig, _load_config_section(args, "sync"))
        if args.settings
        else DEMO
    )


def _load_config_section(args: argparse.Namespace, name: str) -> dict[str, Any]:
    try:
        sections = (
            tomllib.loads(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else {}
        )
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise InvalidSettings(f"cannot read {args.settings}: {error}") from error
    if name not in sections:
        raise InvalidSettings(f"this command needs --settings with a [{name}] section")
    return _resolve_secrets(sections[name])


def _resolve_secrets(value: Any) -> Any:
    """Resolve each ``{ env = "NAME" }`` from the environment, so secrets can stay out of the config file."""
    if not isinstance(value, dict):
        return value
    if value.keys() != {"env"}:
        return {name: _resolve_secrets(nested) for name, nested in value.items()}
    if value["env"] not in os.environ:
        raise InvalidSettings(f"the environment variable {value['env']} is not set")
    return os.environ[value["env"]]


def _build_config[Built](kind: Callable[..., Built], kwargs: dict[str, Any]) -> Built:
    try:
        return kind(**kwargs)
    except TypeError as error:
        raise InvalidSettings(str(error)) from error

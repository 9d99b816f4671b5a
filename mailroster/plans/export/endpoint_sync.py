"""Sync the full audience or an outbox to the mailing service.

A delivery stages its requests first and then sends them in batches (waves). Each wave's outcomes are
committed atomically, so an interrupted run resumes from the first incomplete wave. Once the summary is
committed to the delivery log, the next invocation starts a new run.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, from_json, inline, lit
from pyspark.sql.types import StructType

from mailroster.config import InvalidSettings, SyncConfig
from mailroster.delivery.client import Endpoint, ServiceClient
from mailroster.delivery.sender import (
    build_call_log,
    deliver_receivers,
    look_up_receivers,
)
from mailroster.functions.text import is_not_blank
from mailroster.operators.audiences import (
    BUYER,
    SUBSCRIBER,
    audience_emails,
    build_audience_receivers,
)
from mailroster.operators.merge import (
    collapse_receivers,
    filter_by_group,
    receivers_to_send,
    rejected_receivers,
)
from mailroster.operators.payloads import render_payloads, sync_summary
from mailroster.operators.subscriptions import (
    get_unsubscribes,
    deactivate_receivers,
    with_unsubscribe_time,
)
from mailroster.schemas import PAYLOAD, RECEIVER_KEY
from mailroster.session import (
    checkpoint,
    get_shuffle_partitions,
    repartition_by_key,
    write_parquet,
)
from mailroster.sources.commit_log import CommitLog
from mailroster.sources.outbox import Outbox
from mailroster.sources.receivers import (
    open_service_flags,
    update_group,
    drop_erased_receivers,
)
from mailroster.sources.tables import Shop
from mailroster.sources.versioned import OutputFolder, VersionedTable

# Number of hash slots per partition. Each wave covers a contiguous range of slots, so a task that processes
# one partition writes to only a few waves.
_NUM_SLOTS = 2**20

# Minimum number of files per connection in a wave, so that the load is balanced across connections.
_FILES_PER_CONNECTION = 4

# Request columns that are copied to the outcome.
_SUMMARY_COLUMNS = ("source", "active", "item_count")


class DeliveryReport(NamedTuple):
    """Persisted results of a completed run. ``calls`` has the same schema as ``service_calls``."""

    summary: DataFrame
    requests: DataFrame
    outcomes: DataFrame
    calls: DataFrame
    rejected: DataFrame | None


def sync_to_endpoint(
    shop: Shop,
    endpoint: Endpoint,
    config: SyncConfig,
    out: OutputFolder,
    headers: DataFrame | None = None,
) -> DeliveryReport:
    """Build the audiences, upsert them to the service, and record each outcome exactly once.

    Rows with a blank email are ``rejected`` and count as failed. The summary is appended to the ``deliveries``
    log. ``headers`` optionally provides extra HTTP headers per ``group_id`` and ``email`` in a ``headers`` map column.
    """

    def build_receivers() -> tuple[DataFrame, DataFrame]:
        receivers = checkpoint(build_audience_receivers(shop, config))
        return receivers, receivers_to_send(collapse_receivers(receivers), shop, config)

    return deliver_audience(build_receivers, endpoint, config, out, headers)


def deliver_audience(
    build_receivers: Callable[[], tuple[DataFrame, DataFrame]],
    endpoint: Endpoint,
    config: SyncConfig,
    out: OutputFolder,
    headers: DataFrame | None = None,
) -> DeliveryReport:
    """Deliver a caller-supplied audience in the same way as ``sync_to_endpoint``.

    ``build_receivers`` returns the unmerged and merged receivers. It is not called when resuming a run.
    """
    delivery = _DeliveryRun(endpoint, config, out, "deliveries")
    if not delivery.note:
        unmerged, merged = build_receivers()
        delivery.folder.table("quarantine").replace(
            rejected_receivers(unmerged, config.group_id)
        )
        delivery.prepare(merged, headers)
    return delivery.finish(delivery.send(), delivery.folder.table("quarantine").read())


def send_outbox(
    shop: Shop,
    endpoint: Endpoint,
    config: SyncConfig,
    out: OutputFolder,
    groups: VersionedTable | None = None,
    headers: DataFrame | None = None,
) -> DeliveryReport:
    """Upsert to the service the receivers added to the outbox in ``out`` since the last completed run.

    Receivers who are currently unsubscribed are sent as deactivated, regardless of which job last queued them.

    Receivers accepted by the service are also merged into ``groups``, if given. This keeps the stored
    group in sync with the service, so that ``find_changed_receivers`` returns only unsent changes. The
    summary is appended to the ``outbox_deliveries`` log. See ``sync_to_endpoint`` for ``headers``.
    """
    outbox = Outbox(out)
    if not outbox.last_entry:
        raise InvalidSettings(f"{out.path} has no outbox")
    delivery = _DeliveryRun(endpoint, config, out, "outbox_deliveries")
    if not delivery.note:
        pending = outbox.between(delivery.log.note.get("entry", 0), outbox.last_entry)
        unsubscribe_times = with_unsubscribe_time(
            pending.select("email"), get_unsubscribes(shop.subscriptions, config)
        )
        receivers = deactivate_receivers(
            pending.join(
                unsubscribe_times.filter("left_at IS NOT NULL"), "email", "left"
            )
        )
        delivery.prepare(receivers, headers, entry=outbox.last_entry)
    outcomes = delivery.send()
    if groups is not None:
        accepted = outcomes.filter("ok").select("email")
        # Use the request's email column, not the payload's, to preserve partitioning from this join to the merge.
        parsed_payload = from_json(
            "payload", StructType([field for field in PAYLOAD if field.name != "email"])
        )
        sent = (
            delivery.requests()
            .join(accepted, "email")
            .select("email", inline(array(parsed_payload)))
        )
        update_group(groups, sent, accepted, config.group_id)
    return delivery.finish(outcomes)


def look_up_at_service(
    keys: DataFrame,
    endpoint: Endpoint,
    out: OutputFolder,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Run a read-only service lookup for each distinct, non-blank ``group_id`` and ``email`` pair.

    The results are written to the ``service_lookups`` table and returned.
    """
    _check_login(endpoint)
    requests = (
        keys.select(*RECEIVER_KEY)
        .filter(is_not_blank("group_id") & is_not_blank("email"))
        .distinct()
    )
    requests = (
        requests
        if headers is None
        else requests.join(headers, list(RECEIVER_KEY), "left")
    )
    return out.table("service_lookups").replace(look_up_receivers(requests, endpoint))


def compare_with_service(
    shop: Shop,
    stored: DataFrame,
    endpoint: Endpoint,
    config: SyncConfig,
    out: OutputFolder,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Look up all stored and exported receivers, flagging mismatches with the stored copy in ``disagrees``."""
    exported = audience_emails(shop, config).select(lit(config.group_id), "email")
    responses = look_up_at_service(
        stored.select(*RECEIVER_KEY).union(exported), endpoint, out, headers
    )
    joined = responses.join(
        stored.selectExpr(*RECEIVER_KEY, "true AS stored"), list(RECEIVER_KEY), "left"
    )
    return joined.fillna(False, "stored").withColumn(
        "disagrees", expr("(found != stored) IS TRUE")
    )


def _check_login(endpoint: Endpoint) -> None:
    with closing(ServiceClient(endpoint)) as client:
        client.check_login()


class _DeliveryRun:
    """A new or resumed delivery run, following the last completed run in a log.

    ``note`` holds the metadata saved with the run's requests and is empty until they are staged.
    """

    def __init__(
        self, endpoint: Endpoint, config: SyncConfig, out: OutputFolder, log_name: str
    ) -> None:
        _check_login(endpoint)
        self._endpoint = endpoint
        self._config = config
        self._out = out
        self.log = out.table(log_name)
        self._number = self.log.note.get("number", 0) + 1
        self.folder = out.subfolder(f"{log_name}-{self._number:06d}")
        self._prepared = CommitLog(out.spark, self.folder.path)
        self.note = self._prepared.read(1) if self._prepared.last_number() else {}
        if self.note and self.note["group_id"] != config.group_id:
            raise InvalidSettings(
                f"{self.folder.path} holds an unfinished delivery to another group"
            )

    def prepare(
        self, merged: DataFrame, headers: DataFrame | None = None, **metadata: Any
    ) -> None:
        """Stage the requests, partitioned by wave. ``metadata`` is committed to the log when the run completes."""
        num_receivers = merged.count()
        num_partitions = get_shuffle_partitions(self._out.spark)
        num_waves = max(1, math.ceil(num_receivers / self._endpoint.wave_size))
        slot_expr = f"({num_partitions - 1} - pmod(hash(email), {num_partitions})) * {_NUM_SLOTS}L + pmod(xxhash64(email), {_NUM_SLOTS})"
        audience = expr(
            f"CASE 0 WHEN subscriber_rows THEN '{BUYER}' WHEN buyer_rows THEN '{SUBSCRIBER}' END"
        )
        requests = render_payloads(
            drop_erased_receivers(merged, self._out).withColumn("audience", audience)
        ).selectExpr(
            "email",
            "source",
            "active",
            "bigint(coalesce(array_size(orders), 0)) AS item_count",
            "payload",
            f"({slot_expr}) * {num_waves} DIV {num_partitions * _NUM_SLOTS} AS wave",
        )
        if headers is not None:
            requests = requests.join(
                filter_by_group(headers, self._config.group_id).drop("group_id"),
                "email",
                "left",
            )
        dir_name = f"requests-{uuid.uuid4().hex[:8]}"
        partitioned = (
            repartition_by_key(requests, "email") if num_waves > 1 else requests
        )
        rows_per_file = math.ceil(
            num_receivers
            / (num_waves * self._endpoint.connections * _FILES_PER_CONNECTION)
        )
        write_parquet(
            partitioned, f"{self.folder.path}/{dir_name}", "wave", rows_per_file
        )
        metadata |= {"group_id": self._config.group_id, "run_ts": self._config.run_ts}
        self.note = metadata | {
            "requests": dir_name,
            "waves": num_waves,
            "schema": requests.schema.jsonValue(),
        }
        self._prepared.add(1, self.note)

    def requests(self) -> DataFrame:
        """Return the staged requests, excluding receivers erased since staging."""
        return drop_erased_receivers(self._written(), self._out)

    def send(self) -> DataFrame:
        """Send the remaining waves and return the stored outcomes of all waves."""
        staged = self._written()
        outcomes = self.folder.table("outcomes")
        for wave in range(outcomes.note.get("waves_done", 0), self.note["waves"]):
            wave_requests = staged.filter(f"wave = {wave}")
            is_balanced = (
                2 * wave_requests.rdd.getNumPartitions() > self._endpoint.connections
            )
            requests = drop_erased_receivers(wave_requests, self._out)
            wave_outcomes = deliver_receivers(
                requests,
                self._endpoint,
                self._config.group_id,
                _SUMMARY_COLUMNS,
                is_balanced,
            )
            outcomes.append(wave_outcomes, waves_done=wave + 1)
        return outcomes.read()

    def finish(
        self, outcomes: DataFrame, rejected: DataFrame | None = None
    ) -> DeliveryReport:
        """Upsert the flags sent to the service and log the run, using its start time as ``run_id``."""
        requests = self.requests()
        run_id = self.note["run_ts"]
        # A write may have succeeded even if its response was lost, so only an accepted deactivation clears mailable.
        attempted_writes = drop_erased_receivers(
            outcomes.filter("action != 'none'"), self._out
        )
        service_flags = attempted_writes.selectExpr(
            *RECEIVER_KEY, "NOT (ok AND active IS FALSE) AS mailable"
        )
        open_service_flags(self._out).upsert(service_flags, RECEIVER_KEY)

        all_outcomes = (
            outcomes
            if rejected is None
            else outcomes.unionByName(rejected, allowMissingColumns=True)
        )
        summary = sync_summary(all_outcomes).selectExpr("*", f"{run_id}L AS run_id")
        summary = self.log.append(summary, number=self._number, **self.note)
        return DeliveryReport(
            summary,
            requests,
            outcomes,
            build_call_log(outcomes, run_id, self._config),
            rejected,
        )

    def _written(self) -> DataFrame:
        reader = self._out.spark.read.schema(StructType.fromJson(self.note["schema"]))
        return reader.parquet(f"{self.folder.path}/{self.note['requests']}")

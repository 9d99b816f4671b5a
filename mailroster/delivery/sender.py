"""Distribute requests across a bounded number of tasks, each with its own connection and login.

These DataFrames call the service every time they are evaluated, so write them to a table once and read
from that. If Spark retries a lost task, its receivers are looked up again, which prevents duplicate inserts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, expr, lit, posexplode, xxhash64
from pyspark.sql.types import ArrayType, DoubleType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from mailroster.config import SyncConfig
from mailroster.delivery.client import Endpoint, UpsertResult, ServiceClient
from mailroster.operators.payloads import classify_responses, group_path, receiver_path
from mailroster.schemas import INT, LOCAL_TIME, RECEIVER_KEY, TABLES, TEXT, struct

_CALL_SCHEMA = struct(
    call_kind=TEXT,
    sent_at=LOCAL_TIME,
    http_status=INT,
    body=TEXT,
    elapsed_ms=DoubleType(),
)
_OUTCOME_SCHEMA = struct(
    group_id=TEXT,
    email=TEXT,
    action=TEXT,
    http_status=INT,
    body=TEXT,
    calls=ArrayType(_CALL_SCHEMA),
)
_OUTCOMES_PER_BATCH = 1000

Record = dict[str, Any]


def deliver_receivers(
    requests: DataFrame,
    endpoint: Endpoint,
    group_id: str,
    keep: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    """Upsert receivers into the mailing service. A failure for one receiver does not stop the others.

    ``requests`` has one row per ``email``, with a ``payload`` as produced by ``render_payloads`` and optional
    ``headers``, a map of extra HTTP headers. The result has ``action``, ``http_status``, ``body``, ``ok``,
    ``error`` and ``calls`` for each email, plus the passthrough columns listed in ``keep``.
    Set ``balanced`` to skip the shuffle if the input is evenly spread over at least one partition per connection.
    """
    return _send_requests(
        requests.withColumn("group_id", lit(group_id)),
        endpoint,
        ServiceClient.upsert,
        keep,
        balanced,
    )


def look_up_receivers(keys: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Look up each ``group_id`` and ``email``, returning ``http_status`` and either ``found`` or ``error``."""
    return _send_requests(keys, endpoint, ServiceClient.look_up).selectExpr(
        *RECEIVER_KEY,
        "http_status",
        "nullif(action, 'none') = 'update' AS found",
        "IF(action = 'none', error, NULL) AS error",
    )


def build_call_log(outcomes: DataFrame, run_id: int, config: SyncConfig) -> DataFrame:
    """Explode the calls in stored outcomes into ``service_calls`` rows, with times in the shop's time zone."""
    calls = outcomes.select(
        lit(run_id).cast("bigint").alias("run_id"),
        "group_id",
        col("email").alias("receiver"),
        posexplode("calls").alias("number", "call"),
    )
    derived_columns = {
        "call_id": xxhash64("run_id", "group_id", "receiver", "number"),
        "email": expr("IF(call_kind = 'login', NULL, receiver)"),
        "sent_at": convert_timezone(lit("UTC"), lit(config.timezone), "sent_at"),
    }
    return (
        calls.select("*", "call.*")
        .withColumns(derived_columns)
        .select(TABLES["service_calls"].names)
    )


def _send_requests(
    requests: DataFrame,
    endpoint: Endpoint,
    handler: Callable[[ServiceClient, Record], UpsertResult],
    keep: Sequence[str] = (),
    balanced: bool = False,
) -> DataFrame:
    output_schema = StructType(
        [*_OUTCOME_SCHEMA, *(requests.schema[name] for name in keep)]
    )
    arrow_schema = to_arrow_schema(output_schema)

    def iter_outcomes(
        client: ServiceClient, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Record]:
        for request in (record for batch in batches for record in batch.to_pylist()):
            action, reply = handler(client, request)
            receiver = {name: request[name] for name in (*RECEIVER_KEY, *keep)}
            yield dict(
                receiver,
                action=action,
                http_status=reply.status,
                body=reply.body,
                calls=client.take_calls(),
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with closing(ServiceClient(endpoint)) as client:
            for rows in batched(iter_outcomes(client, batches), _OUTCOMES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    group_id = col("group_id")
    routed = requests.withColumns(
        {"group_path": group_path(group_id), "receiver_path": receiver_path(group_id)}
    )
    num_partitions = endpoint.connections
    routed = (
        routed.coalesce(num_partitions)
        if balanced
        else routed.repartition(num_partitions, *RECEIVER_KEY)
    )
    return classify_responses(routed.mapInArrow(process_partition, output_schema))

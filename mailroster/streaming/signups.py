"""Streaming jobs that process newsletter sign-ups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from mailroster.config import SyncConfig
from mailroster.functions.times import as_instant, seconds_between
from mailroster.operators.orders import non_canceled_orders
from mailroster.operators.subscriptions import (
    confirmed_subscribers,
    get_latest_consent,
    with_normalized_address,
)
from mailroster.schemas import LOCAL_TIME, LONG, TEXT, struct
from mailroster.session import get_shuffle_partitions
from mailroster.sources.commit_log import CommitLog
from mailroster.sources.versioned import OutputFolder
from mailroster.streaming.feeds import create_checkpointed_writer

_WELCOME_ORDER_SCHEMA = struct(
    address=TEXT, date_added=LOCAL_TIME, orders_id=LONG, delay_seconds=LONG
)


def track_consent(
    subscriptions: DataFrame, out: OutputFolder, every: str | None = None
) -> StreamingQuery:
    """Upsert each address's current state, as defined by ``get_latest_consent``, into the ``consent`` table."""
    consent_table = out.table("consent")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        consent_table.upsert(batch_df, ["address"])

    writer = create_checkpointed_writer(
        get_latest_consent(subscriptions), out, "consent", every
    )
    return writer.outputMode("update").foreachBatch(process_batch).start()


def match_welcome_orders(
    subscriptions: DataFrame,
    orders: DataFrame,
    config: SyncConfig,
    out: OutputFolder,
    days: int = 30,
    lanes: int | None = None,
    late_limit: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append, exactly once, each purchase made within ``days`` of a confirmed sign-up for the same address.

    Either side of the stream-stream join may arrive first. Join state is retained indefinitely unless
    ``late_limit``, such as '60 days', sets a watermark that lets Spark evict older rows. Read the matches
    with ``welcome_orders``.

    The join is salted: an address's purchases are spread over ``lanes`` salt values, and its sign-ups are replicated
    to each. The default, the square root of the shuffle partition count, balances skew against replication. The
    value is saved on the first run and reused; ``days`` must not change either. Each order must arrive only once.
    """
    salt_log = CommitLog(out.spark, f"{out.path}/_progress/welcome_lanes")
    if not salt_log.last_number():
        salt_log.add(
            1,
            {"lanes": lanes or math.ceil(math.sqrt(get_shuffle_partitions(out.spark)))},
        )
    lanes = salt_log.read(1)["lanes"]

    def prepare_join_input(
        df: DataFrame, id_cols: list[str], time_col: str, event_time_col: str
    ) -> DataFrame:
        df = (
            with_normalized_address(df)
            .select("address", time_col, *id_cols)
            .dropna()
            .withColumn(event_time_col, as_instant(col(time_col)))
        )
        df = df.withWatermark(event_time_col, late_limit) if late_limit else df
        return df.withColumn(
            "period", floor(unix_seconds(event_time_col) / (days * 86_400))
        )

    # A matching purchase falls in the sign-up's period or the next, so only those two periods are joined.
    signups = prepare_join_input(
        confirmed_subscribers(subscriptions), [], "date_added", "signed"
    ).dropDuplicates()
    signups = signups.withColumn("period", expr("explode(array(period, period + 1))"))
    signups = signups.withColumn("lane", expr(f"explode(sequence(0, {lanes - 1:d}))"))
    purchases = prepare_join_input(
        non_canceled_orders(orders, config.canceled_status),
        ["orders_id"],
        "date_purchased",
        "bought",
    )
    purchases = purchases.withColumn("lane", expr(f"pmod(hash(orders_id), {lanes:d})"))
    # The event-time range lets Spark evict join state; the local timestamps determine the actual match.
    in_time_range = (
        f"bought >= signed AND bought <= signed + INTERVAL {days + 1:d} DAYS"
    )
    delay = seconds_between(col("date_added"), col("date_purchased"))
    matches = (
        signups.join(purchases, ["address", "period", "lane"])
        .filter(in_time_range)
        .withColumn("delay_seconds", delay)
    )
    matches = matches.filter(col("delay_seconds") < days * 86_400).select(
        _WELCOME_ORDER_SCHEMA.names
    )
    return (
        create_checkpointed_writer(matches, out, "welcome_orders", every)
        .format("parquet")
        .start(f"{out.path}/welcome_orders")
    )


def welcome_orders(out: OutputFolder) -> DataFrame:
    """Read the matches that ``match_welcome_orders`` has committed so far."""
    return out.spark.read.schema(_WELCOME_ORDER_SCHEMA).parquet(
        f"{out.path}/welcome_orders"
    )

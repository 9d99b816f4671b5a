"""Streaming versions of the recurring sync. Each micro-batch upserts only the affected receivers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from mailroster.config import SyncConfig
from mailroster.functions.customers import has_account
from mailroster.operators.audiences import SUBSCRIBER, buyer_facts_to_receivers
from mailroster.operators.joins import filter_by_keys
from mailroster.operators.merge import rejected_receivers
from mailroster.operators.orders import ORDER_SORT_COLUMNS, get_first_lines, is_purchase
from mailroster.operators.profiles import buyer_accounts, exclude_marketplace_accounts
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.operators.touched import (
    get_distinct_emails,
    rebuild_receivers,
    rebuild_affected_receivers,
)
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import materialize, scratch_scope
from mailroster.sources.exports import kept_export
from mailroster.sources.receivers import update_group, drop_erased_receivers
from mailroster.sources.tables import Shop
from mailroster.sources.versioned import OutputFolder, VersionedTable
from mailroster.streaming.feeds import is_new_batch, create_checkpointed_writer


def sync_stream(
    orders: DataFrame,
    subscriptions: DataFrame,
    load_shop: Callable[[], Shop],
    groups: VersionedTable,
    config: SyncConfig,
    out: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Rebuild and upsert the receivers affected by incoming orders and subscriptions.

    Incoming rows serve only as change events. Receivers are rebuilt from the full tables, which
    ``load_shop`` reloads for each batch, so late or duplicate events do not affect the result.
    Large batches, such as those from a backlog, reuse one ``kept_export`` until a shop file changes.
    """

    @scratch_scope(out.spark)
    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events = materialize(batch_df, out.spark)
        receivers = rebuild_affected_receivers(
            load_shop(), new_events, config, export=partial(kept_export, out=out)
        )
        update_group(
            groups,
            drop_erased_receivers(receivers, out, by_email=True),
            get_distinct_emails(receivers),
            config.group_id,
        )

    event_cols = ["customers_id", f"{SHOP_EMAIL} AS email"]
    change_events = orders.selectExpr(*event_cols).union(
        subscriptions.selectExpr(*event_cols)
    )
    return (
        create_checkpointed_writer(change_events, out, "audience_sync", every)
        .foreachBatch(process_batch)
        .start()
    )


def sync_subscribers(
    subscriptions: DataFrame,
    load_shop: Callable[[], Shop],
    groups: VersionedTable,
    config: SyncConfig,
    out: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert subscribers into the group as their subscriptions arrive.

    Confirmed subscriptions are stored in ``subscriptions_seen``, and each receiver is rebuilt from its email's
    full history, so a late-arriving older record cannot overwrite a newer one. Records with a blank email go to
    ``subscription_quarantine``.
    """
    config = replace(config, include_subscribers=True, include_buyers=False)
    history_table = out.table("subscriptions_seen")
    quarantine_table = out.table("subscription_quarantine")

    @scratch_scope(out.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = (
            history_table.append(batch_df, batch_id=batch_id)
            if is_new_batch(history_table, batch_id)
            else materialize(batch_df, out.spark)
        )
        incoming_df = incoming_df.selectExpr(
            f"'{SUBSCRIBER}' AS audience", "customers_id", f"{SHOP_EMAIL} AS email"
        )
        if is_new_batch(quarantine_table, batch_id):
            quarantine_table.append(
                rejected_receivers(incoming_df, config.group_id), batch_id=batch_id
            )
        history_table.compact()
        quarantine_table.compact()
        shop = load_shop().with_tables(shop_newsletter_recipients=history_table.read())
        emails = get_distinct_emails(incoming_df)
        update_group(
            groups,
            drop_erased_receivers(rebuild_receivers(shop, emails, config), out),
            emails,
            config.group_id,
        )

    return (
        create_checkpointed_writer(
            confirmed_subscribers(subscriptions), out, "subscriber_sync", every
        )
        .foreachBatch(process_batch)
        .start()
    )


def sync_buyers(
    orders: DataFrame,
    load_shop: Callable[[], Shop],
    config: SyncConfig,
    out: OutputFolder,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the ``current_buyers`` table. Each order must arrive once, after its order lines.

    ``buyer_progress`` stores fixed-size state per customer: the earliest order with lines seen
    so far, and the purchase count.
    """
    state_table = out.table("buyer_progress")
    buyers_table = out.table("current_buyers")

    @scratch_scope(out.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        shop = load_shop()
        new_orders = materialize(batch_df, out.spark)
        affected_customers = new_orders.select("customers_id").distinct()
        state_df = (
            state_table.read(only=affected_customers)
            if state_table.last_commit
            else None
        )
        if is_new_batch(state_table, batch_id):
            state_df = _update_buyer_state(
                state_df, new_orders, shop.lines, config.canceled_status
            )
            state_df = state_table.upsert(state_df, ["customers_id"], batch_id=batch_id)
        first_orders = state_df.filter("first IS NOT NULL").select("first.*")
        buyer_facts = buyer_accounts(
            first_orders,
            exclude_marketplace_accounts(shop.accounts, config.marketplace_domain),
        )
        buyers_table.upsert(
            buyer_facts_to_receivers(buyer_facts, state_df.drop("first"), config).drop(
                "list_stub"
            ),
            ["customers_id"],
        )

    return (
        create_checkpointed_writer(
            orders.filter(has_account()), out, "buyer_sync", every
        )
        .foreachBatch(process_batch)
        .start()
    )


def _update_buyer_state(
    state_df: DataFrame | None,
    orders: DataFrame,
    lines: DataFrame,
    canceled_status: int,
) -> DataFrame:
    """Merge new orders into each customer's ``first`` order and ``order_count``."""
    first_lines = get_first_lines(
        filter_by_keys(lines, orders.select("orders_id"))
    ).withColumn("has_line", lit(True))
    orders = orders.join(first_lines, "orders_id", "left")
    order_struct = struct(
        *ORDER_SORT_COLUMNS, *orders.drop(*ORDER_SORT_COLUMNS).columns
    )
    partial_states = orders.select(
        "customers_id",
        when(col("has_line"), order_struct).alias("first"),
        when(is_purchase(canceled_status), 1).otherwise(0).alias("order_count"),
    )
    partial_states = (
        partial_states if state_df is None else partial_states.unionByName(state_df)
    )
    return partial_states.groupBy("customers_id").agg(
        expr("min(first) AS first"), expr("sum(order_count) AS order_count")
    )

"""Paginated exports with a fixed page size."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from mailroster.config import DEMO, SyncConfig
from mailroster.operators import paging
from mailroster.operators.audiences import (
    BUYER,
    SUBSCRIBER,
    subscriber_facts_to_receivers,
    subscriber_facts,
)
from mailroster.operators.item_lists import list_summary_columns, with_item_lists
from mailroster.operators.orders import representative_line
from mailroster.operators.subscriptions import confirmed_subscribers
from mailroster.schemas import SHOP_EMAIL
from mailroster.sources.tables import Shop, read_shop
from mailroster.sources.versioned import OutputFolder

BUYER_SORT_COLUMNS = ("date_purchased", "customers_id")
SUBSCRIBER_SORT_COLUMNS = (SHOP_EMAIL, "customers_id", "date_added")


class ExportProgress(NamedTuple):
    """Progress of a paginated export, including the receivers written so far and their ``page``."""

    pages_done: int
    page_count: int
    written: DataFrame

    @property
    def complete(self) -> bool:
        return self.pages_done == self.page_count


def export_pages(
    shop: Shop,
    config: SyncConfig,
    out: OutputFolder,
    max_pages: int | None = None,
    pages_per_commit: int = 100_000,
) -> ExportProgress:
    """Export subscribers page by page, resuming an incomplete run in ``out`` if there is one.

    A run first snapshots the ranked audience, so that source changes cannot shift page boundaries
    while it is paused. Pages and progress are then committed atomically. Each call writes at most
    ``max_pages`` additional pages. A completed run is logged in ``paged_runs``, and the next call starts
    a new run at page 1.
    """
    run_log = out.table("paged_runs")
    run_id = run_log.note.get("run_id", 0) + 1
    run_folder = out.subfolder(f"paged-{run_id:06d}")
    snapshot = run_folder.table("audience")
    pages = run_folder.table("pages")
    if not snapshot.last_commit:
        snapshot.replace(_rank_subscribers(shop, config), page_size=config.batch_size)
    audience = snapshot.read()
    page_count = math.ceil(audience.count() / snapshot.note["page_size"])

    pages_done = pages.note.get("pages_done", 0)
    end_page = (
        page_count if max_pages is None else min(page_count, pages_done + max_pages)
    )
    while pages_done < end_page or not pages.last_commit:
        commit_end = min(end_page, pages_done + pages_per_commit)
        pages.append(
            audience.filter(f"page > {pages_done} AND page <= {commit_end}"),
            pages_done=commit_end,
        )
        pages_done = commit_end
    if pages_done == page_count:
        entry = out.spark.range(1, numPartitions=1).selectExpr(
            f"{run_id}L AS run_id", f"{page_count}L AS pages"
        )
        run_log.append(entry, run_id=run_id)
    return ExportProgress(pages_done, page_count, pages.read())


def resumable_paged_export(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one trial page of subscribers, then resume from the saved progress to export the rest.

    Returns one row per written page, with its size and its first and last email.
    """
    shop = read_shop(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    progress = export_pages(shop, config, out, max_pages=1)
    if not progress.complete:
        progress = export_pages(shop, config, out)
    return (
        progress.written.select(
            "page", "row_rank", "email", *list_summary_columns(progress.written)
        )
        .groupBy("page")
        .agg(
            expr("count(*) AS receivers"),
            expr("sum(item_count) AS item_total"),
            expr("min_by(email, row_rank) AS first_email"),
            expr("max_by(email, row_rank) AS last_email"),
        )
    )


def export_page(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO, page: int = 2
) -> DataFrame:
    """Fetch one page of each audience. Buyers are paginated before their accounts are checked."""
    shop = read_shop(spark, data_dir)

    def fetch_page(
        audience: str, df: DataFrame, date_column: str, sort_columns: tuple[str, ...]
    ) -> DataFrame:
        projected = df.select("customers_id", SHOP_EMAIL, date_column)
        return paging.export_page(
            projected, sort_columns, page, config.batch_size
        ).selectExpr(
            f"'{audience}' AS audience",
            "row_rank",
            "customers_id",
            f"{SHOP_EMAIL} AS email",
            f"{date_column} AS dated",
        )

    buyers = fetch_page(
        BUYER,
        representative_line(shop.orders, shop.lines),
        "date_purchased",
        BUYER_SORT_COLUMNS,
    )
    subscribers = fetch_page(
        SUBSCRIBER,
        confirmed_subscribers(shop.subscriptions),
        "date_added",
        SUBSCRIBER_SORT_COLUMNS,
    )
    return buyers.union(subscribers)


def assign_batches(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Rank all buyers by first purchase and assign them to batches in a single job."""
    shop = read_shop(spark, data_dir)
    buyers = representative_line(shop.orders, shop.lines).select(
        "customers_id", "orders_id", "date_purchased"
    )
    return paging.assign_batches(
        buyers, BUYER_SORT_COLUMNS, config.batch_size
    ).selectExpr(
        "row_rank",
        "batch_id",
        "customers_id",
        "orders_id AS order_id",
        "date_purchased",
    )


def _rank_subscribers(shop: Shop, config: SyncConfig) -> DataFrame:
    ranked = paging.assign_batches(
        confirmed_subscribers(shop.subscriptions),
        SUBSCRIBER_SORT_COLUMNS,
        config.batch_size,
    )
    shop = shop.with_tables(
        shop_newsletter_recipients=ranked.withColumnRenamed("batch_id", "page")
    )
    subscribers = subscriber_facts_to_receivers(
        subscriber_facts(shop, config), config, keep=["page", "row_rank"]
    )
    subscribers_with_items = with_item_lists(subscribers, shop, config, key="row_rank")
    # Sorted files let each commit skip the row groups of other pages.
    return subscribers_with_items.sortWithinPartitions("row_rank")

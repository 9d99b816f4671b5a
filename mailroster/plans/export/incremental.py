"""Scheduled incremental export that rebuilds only the receivers affected by changes since the last run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from mailroster.config import SyncConfig
from mailroster.functions.times import local_time
from mailroster.operators.audiences import build_audience_receivers
from mailroster.operators.merge import collapse_receivers, receivers_to_send
from mailroster.operators.touched import rebuild_affected_receivers
from mailroster.schemas import SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.commit_log import CommitLog
from mailroster.sources.outbox import Outbox
from mailroster.sources.tables import Shop
from mailroster.sources.versioned import OutputFolder


def load_watermark(out: OutputFolder) -> datetime | None:
    """Return the shop-local time from which the next run reads changes, or ``None`` before the first run."""
    watermark_log = _open_watermark_log(out)
    last_commit = watermark_log.last_number()
    return (
        datetime.fromisoformat(watermark_log.read(last_commit)["mark"])
        if last_commit
        else None
    )


def save_watermark(out: OutputFolder, watermark: datetime) -> None:
    """Save the watermark. Rewinding it makes the next run pick up late-arriving rows."""
    watermark_log = _open_watermark_log(out)
    watermark_log.add(watermark_log.last_number() + 1, {"mark": watermark.isoformat()})


def export_since_watermark(
    shop: Shop, config: SyncConfig, out: OutputFolder
) -> DataFrame:
    """Rebuild the receivers affected by changes at or after the watermark, or all receivers if none is saved.

    An order or registration affects its customer's receivers, and a subscription of any status affects
    its email. The receivers are appended to the ``outbox`` table and returned. The watermark advances to
    the latest timestamp seen only after that write, so an interrupted run loses no data.
    """
    watermark = load_watermark(out)
    changes = (
        shop.orders.selectExpr(
            "customers_id",
            f"{SHOP_EMAIL} AS email",
            "true AS own",
            "date_purchased AS changed",
        )
        .union(
            shop.accounts.selectExpr(
                "customers_id", "NULL", "true", "customers_date_added"
            )
        )
        .union(
            shop.subscriptions.selectExpr(
                "customers_id", SHOP_EMAIL, "false", "date_added"
            )
        )
    )
    if watermark is None:
        receivers = receivers_to_send(
            collapse_receivers(build_audience_receivers(shop, config)), shop, config
        )
    else:
        # A single scan of the shop tables yields both the changes and the customers who share an email.
        changes = materialize(
            changes.groupBy("customers_id", "email", "own").agg(
                F.max("changed").alias("changed")
            )
        )
        recent_changes = changes.filter(col("changed") >= local_time(watermark))
        changed_keys = recent_changes.selectExpr(
            "IF(own, customers_id, NULL) AS customers_id",
            "IF(own, NULL, email) AS email",
        )
        receivers = rebuild_affected_receivers(
            shop, changed_keys, config, contacts=changes
        )

    queued = Outbox(out).add(receivers)
    new_watermark = changes.agg(F.max("changed")).first()[0]
    if new_watermark is not None:
        save_watermark(out, new_watermark)
    return queued


def _open_watermark_log(out: OutputFolder) -> CommitLog:
    return CommitLog(out.spark, f"{out.path}/_progress/mark")

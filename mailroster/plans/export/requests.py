"""Dry runs that build a sync's requests and payloads without sending them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailroster.config import DEMO, SyncConfig
from mailroster.operators import payloads
from mailroster.operators.audiences import audience_emails, build_audience_receivers
from mailroster.operators.item_lists import with_item_lists
from mailroster.operators.merge import plan_upserts
from mailroster.schemas import PAYLOAD
from mailroster.session import materialize
from mailroster.sources.receivers import read_current_groups
from mailroster.sources.tables import read_shop
from mailroster.sources.versioned import OutputFolder


def plan_upsert_requests(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the planned action (insert or update) and request for each email, without sending anything."""
    emails = (
        audience_emails(read_shop(spark, data_dir), config).select("email").distinct()
    )
    plan = plan_upserts(
        emails, read_current_groups(spark, data_dir, out_dir), config.group_id
    )
    return payloads.route_requests(plan, config.group_id)


def render_payloads(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Serialize every buyer and subscriber, unmerged, as a JSON payload for the mailing service.

    Writes the payloads as JSON Lines and reads them back to validate that they all parse. Only then are
    their ``folder`` and the number of ``records`` written to the ``payload_files`` table.
    """
    shop = read_shop(spark, data_dir)
    out = OutputFolder(spark, out_dir)
    rendered = payloads.render_payloads(
        with_item_lists(build_audience_receivers(shop, config), shop, config)
    ).selectExpr(
        "audience",
        "customers_id",
        "email",
        "payload",
        "bigint(array_size(orders)) AS item_count",
        "aggregate(orders.amount, 0L, (total, amount) -> total + coalesce(amount, 0)) AS amount_total",
    )
    folder = f"{out.path}/json_lines/{config.run_ts}-{uuid.uuid4().hex[:8]}"
    rendered = materialize(rendered)
    rendered.select("payload").write.text(folder)
    record_count = rendered.count()
    check_json_lines(spark, folder, record_count)
    manifest_columns = {
        "folder": lit(folder),
        "records": lit(record_count).cast("bigint"),
    }
    out.table("payload_files").replace(
        spark.range(1, numPartitions=1).withColumns(manifest_columns).drop("id")
    )
    return rendered


def check_json_lines(spark: SparkSession, folder: str, expected: int) -> None:
    """Raise unless the folder contains exactly ``expected`` records, all matching the receiver schema."""
    records = spark.read.schema(PAYLOAD).option("mode", "FAILFAST").json(folder)
    # Hashing forces Spark to parse every field; a plain count would prune them.
    actual = (
        records.selectExpr("count(*) AS records", "bit_xor(hash(*))").first().records
    )
    if actual != expected:
        raise RuntimeError(f"{folder} holds {actual} records instead of {expected}")

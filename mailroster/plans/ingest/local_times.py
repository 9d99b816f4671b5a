"""Convert the shop's local timestamps to epoch seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mailroster.functions.times import classify_local_time, epoch_seconds
from mailroster.sources.tables import read_shop


def local_times_to_epoch(
    spark: SparkSession, data_dir: str, timezone: str = "Europe/Berlin"
) -> DataFrame:
    """Convert all registration, subscription and purchase timestamps from ``timezone`` to epoch seconds.

    ``clock`` flags local times that are nonexistent or ambiguous due to a clock change, such as a DST transition.
    """
    shop = read_shop(spark, data_dir)
    timestamps = (
        shop.accounts.selectExpr("'account'", "customers_id", "customers_date_added")
        .union(
            shop.subscriptions.selectExpr(
                "'subscription'", "customers_id", "date_added"
            )
        )
        .union(shop.orders.selectExpr("'order'", "orders_id", "date_purchased"))
        .toDF("origin", "source_id", "local_time")
    )
    local_ts = col("local_time")
    return timestamps.withColumns(
        {
            "epoch_seconds": epoch_seconds(local_ts, timezone),
            "clock": classify_local_time(local_ts, timezone),
        }
    )

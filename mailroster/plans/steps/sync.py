"""Pipeline steps for syncing the buyer and subscriber audiences to the mailing group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailroster.config import DEMO, SyncConfig
from mailroster.operators import audiences, merge
from mailroster.schemas import SCALAR_FIELDS
from mailroster.sources.tables import read_group_receivers, read_shop


def union_audiences(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return the receivers of all enabled audiences, before they are merged by email."""
    receivers = audiences.build_audience_receivers(read_shop(spark, data_dir), config)
    return merge.flatten(
        receivers, ["audience", "customers_id", "email", *SCALAR_FIELDS]
    )


def lookup_receivers(
    spark: SparkSession, data_dir: str, config: SyncConfig = DEMO
) -> DataFrame:
    """Return each exported email with a flag for whether it already exists in the group."""
    emails = (
        audiences.audience_emails(read_shop(spark, data_dir), config)
        .select("email")
        .distinct()
    )
    return merge.lookup_receivers(
        emails, read_group_receivers(spark, data_dir), config.group_id
    )

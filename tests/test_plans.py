"""Tests for the query plan properties required to run at scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from mailroster import SyncConfig, read_shop
from mailroster.config import DEMO
from mailroster.operators.audiences import (
    build_audience_receivers,
    build_buyer_receivers,
    build_subscriber_receivers,
)
from mailroster.operators.merge import (
    collapse_receivers,
    receivers_to_send,
    upsert_receivers,
)
from mailroster.plans.export.incremental import export_since_watermark, save_watermark
from mailroster.plans.export.paged import assign_batches, export_page
from mailroster.plans.export.requests import plan_upsert_requests
from mailroster.plans.marketing.reports import find_co_purchased_products
from mailroster.sources.tables import read_group_receivers
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that is written to Parquet or checkpointed."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def spy_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def spy_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    return plans


def test_small_incremental_export_scans_orders_twice_and_lines_once(
    spark, small, out, written_plans
):
    save_watermark(out, datetime(2022, 1, 5))
    assert export_since_watermark(read_shop(spark, small), DEMO, out).count() == 1
    assert [
        len(find_file_scans("\n".join(written_plans), table))
        for table in ("shop_orders", "shop_orders_products")
    ] == [2, 1]


def test_co_purchase_plan_has_no_python_udfs_or_cartesian_products(
    spark, small, written_plans
):
    plan = get_physical_plan(find_co_purchased_products(spark, small))
    assert not re.search("Python|Arrow|Cartesian", "\n".join([plan, *written_plans]))


def test_orders_are_limited_per_customer_before_shuffle(spark, small):
    plan = get_physical_plan(build_buyer_receivers(read_shop(spark, small), DEMO))
    assert re.search(
        r"Exchange hashpartitioning\(customers_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_upsert_does_not_reshuffle_aggregated_item_lists(spark, small):
    shop = read_shop(spark, small)
    incoming_df = receivers_to_send(
        collapse_receivers(build_audience_receivers(shop, DEMO)), shop, DEMO
    )
    plan = get_physical_plan(
        upsert_receivers(incoming_df, read_group_receivers(spark, small), "g1")
    )
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    assert shuffle_keys == ["customers_id"] * 2 + ["email"] * 3 + ["orders_id"] * 2


def test_filters_are_pushed_down_to_file_scans(spark, small):
    plan = get_physical_plan(build_subscriber_receivers(read_shop(spark, small), DEMO))
    assert all(
        "EqualTo(mail_status,1)" in scan
        for scan in find_file_scans(plan, "shop_newsletter_recipients")
    )
    assert [
        "Not(EqualTo(customers_id,0))" in scan
        for scan in find_file_scans(plan, "shop_orders")
    ] == [True]


def test_dry_run_reads_only_key_columns(spark, small):
    plan = get_physical_plan(plan_upsert_requests(spark, small))
    (lines_scan,), (receivers_scan,) = find_file_scans(
        plan, "shop_orders_products"
    ), find_file_scans(plan, "group_receivers")
    assert lines_scan.endswith("struct<orders_id:bigint>")
    assert (
        receivers_scan.endswith("struct<group_id:string,email:string>")
        and "EqualTo(group_id,g1)" in receivers_scan
    )


def test_disabled_audience_is_not_scanned(spark, small):
    config = SyncConfig("g1", include_subscribers=False, include_buyers=True)
    plan = get_physical_plan(build_audience_receivers(read_shop(spark, small), config))
    assert find_file_scans(plan, "shop_orders")
    assert not find_file_scans(
        plan, "shop_newsletter_recipients"
    ) and not find_file_scans(plan, "shop_address_book")


def test_batching_and_pagination_avoid_single_partition_sort(spark, small):
    assert "SinglePartition" not in get_physical_plan(assign_batches(spark, small))
    assert (
        get_physical_plan(export_page(spark, small)).count(
            "TakeOrderedAndProject(limit=200"
        )
        == 2
    )

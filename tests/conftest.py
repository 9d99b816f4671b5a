from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from mailroster import OutputFolder, build_session
from tests.messy_shop import generate_messy_tables
from tests.small_shop import SMALL_SHOP
from tests.support import (
    LOW_THRESHOLD_CONF,
    get_sample_data_dir,
    settings,
    get_shuffled_columns,
    write_tables,
)

# The test tables are too small to benefit from the optimizing JIT compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with distinct non-UTC session and JVM time zones, since results must not depend on either."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin "
        + TEST_JVM_OPTIONS,
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **SMALL_SHOP)


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def selected(request: pytest.FixtureRequest) -> set[str]:
    """Return the job names in the selected tests' parameters, so that only those jobs are run."""
    return {
        item.callspec.params.get("name")
        for item in request.session.items
        if hasattr(item, "callspec")
    }


@pytest.fixture
def out(spark: SparkSession, tmp_path) -> OutputFolder:
    return OutputFolder(spark, tmp_path / "out")


@pytest.fixture
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LOW_THRESHOLD_CONF):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def either_limits(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[None]:
    with settings(spark, LOW_THRESHOLD_CONF if request.param == "split keys" else {}):
        yield


@pytest.fixture
def shuffles(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[set[str]]]:
    """Record the columns of every shuffle in each write's query plan, with automatic broadcast joins disabled."""
    shuffled_columns = []

    def record_shuffles(write_method):
        def wrapper(writer, *args, **kwargs):
            shuffled_columns.extend(get_shuffled_columns(writer._df))
            write_method(writer, *args, **kwargs)

        return wrapper

    for method in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, method, record_shuffles(getattr(DataFrameWriter, method))
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shuffled_columns

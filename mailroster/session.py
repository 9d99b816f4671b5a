"""Spark session setup, the hot key threshold, and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured in compressed bytes, and rows that share a key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Without this, Spark records only average block sizes above 2,000 shuffle partitions and misses skew.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every address and call ID, which is too large for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A speculative copy of a delivery task would send every request twice.
    "spark.speculation": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the full plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # One sync generates more classes than the default codegen cache holds, and a stream needs them for every
    # micro-batch. Without these two settings, each run and each new streaming query recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Config key for the row threshold that triggers splitting a hot key. It affects query plans, never results.
HOT_KEY_ROWS_CONF = "spark.mailroster.hotKeyRows"

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 4
_tables_in_scope: ContextVar[list[str]] = ContextVar("tables_in_scope")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("mailroster").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task may sort."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a bounded thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    shared_dir = (
        spark.conf.get(_CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mailroster-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/mailroster/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as Parquet to a directory that must not exist yet, optionally limiting the records per file."""
    options = (
        {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
    )
    _create_writer(df).options(**options).parquet(path, partitionBy=partition_by)


def repartition_by_key(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key``. Spark skips the shuffle if it is already partitioned that way."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), key)


def write_bucketed(df: DataFrame, path: str, key: str) -> int:
    """Write ``df`` like ``write_parquet``, but bucketed by ``key``, and return the number of buckets.

    Each task writes one file per bucket it has rows for, so call ``repartition_by_key`` with the same key first.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    with _temp_table_name(df.sparkSession) as table_name:
        _create_writer(df).bucketBy(num_buckets, key).saveAsTable(
            table_name, "parquet", path=_qualify_path(df.sparkSession, path)
        )
    return num_buckets


def read_bucketed(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed``. Joining or grouping it by ``key`` does not shuffle it."""
    table_ddl = f"({schema.toNullable().toDDL()}) USING parquet CLUSTERED BY ({key}) INTO {num_buckets:d} BUCKETS"
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(f"CREATE TABLE {table_name} {table_ddl} LOCATION '{location}'")
        return spark.table(table_name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back with ``reader_session`` or its own session.

    Unlike with ``checkpoint``, Spark knows the actual size when it plans a join, and can broadcast a small
    result instead of shuffling the large side. The table is deleted when the application ends or when
    the enclosing ``scratch_scope`` exits.
    """
    with _scratch_dir(df.sparkSession) as path:
        write_parquet(df, path)
    return (reader_session or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, *other_dfs: DataFrame) -> DataFrame:
    """Materialize data with few rows per ``key`` in buckets, so that joining or grouping by it needs no shuffle.

    ``other_dfs`` are stored in the same table. Pass them separately, as an earlier union would lose their partitioning.
    """
    df = reduce(
        DataFrame.unionByName,
        (repartition_by_key(input_df, key) for input_df in (df, *other_dfs)),
    )
    with _scratch_dir(df.sparkSession) as path:
        num_buckets = write_bucketed(df, path, key)
    return read_bucketed(df.sparkSession, path, df.schema, key, num_buckets)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this scope on the current thread.

    A long-running application, such as a stream, would otherwise fill the shared directory. Nothing read
    after the scope exits may depend on those tables. As a decorator, this gives each call its own scope.
    """
    created_paths: list[str] = []
    token = _tables_in_scope.set(created_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            if fs.delete(hadoop_path, True):
                fs.cancelDeleteOnExit(hadoop_path)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    # By default the Parquet writer buffers 100 rows before checking the page size, which is too late
    # when each row holds a long purchase history.
    return df.write.option("parquet.page.size.row.check.min", 1).option(
        "compression", "zstd"
    )


@contextmanager
def _scratch_dir(spark: SparkSession) -> Iterator[str]:
    path = new_temp_path(spark, "table")
    _tables_in_scope.get([]).append(path)
    yield path
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
    """
    table_name = f"mailroster_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()

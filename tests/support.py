"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailroster.jobs import Job
from mailroster.schemas import TABLES
from mailroster.session import HOT_KEY_ROWS_CONF
from mailroster.sources.tables import table_path

# Low thresholds so that a few rows are enough to trigger the hot-key code paths.
LOW_THRESHOLD_CONF = {
    HOT_KEY_ROWS_CONF: 3,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all tables to ``folder`` as Parquet. Rows are tuples or dicts of non-null values; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(name, ())), table_path(folder, name)
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(record.keys() <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def records(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=nulls_first)


def nulls_first(row: Iterable) -> list:
    return [
        (
            value is not None,
            nulls_first(value) if isinstance(value, (list, tuple)) else value,
        )
        for value in row
    ]


def run_jobs(
    spark: SparkSession, data_dir: str, jobs: dict[str, Job]
) -> dict[str, Future[pa.Table]]:
    """Run jobs to completion. They run concurrently because small tables leave most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for name, job in jobs.items()
        }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _arrow_to_rows(run_sql(data_dir, sql))


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result, allowing for float rounding. Return the row count."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\ninstead of\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _arrow_to_rows(actual), _arrow_to_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row}\ninstead of\n{expected_row}"
    return actual.num_rows


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    shuffled_columns = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName() == "Exchange":
            shuffled_columns.append(set(node.schema().fieldNames()))
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffled_columns


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _is_close(found: object, wanted: object) -> bool:
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return math.isclose(found, wanted, rel_tol=1e-9) if both_floats else found == wanted

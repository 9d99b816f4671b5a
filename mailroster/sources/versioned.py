"""Versioned tables that support safe updates on top of immutable Parquet files.

Every write goes to a new folder and becomes visible only once a small commit file references it. A job
that fails midway therefore leaves the previous version readable, and nothing is ever overwritten or
deleted. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from mailroster.operators.joins import filter_by_keys
from mailroster.operators.ordering import first_per_key
from mailroster.session import (
    new_temp_path,
    read_bucketed,
    write_bucketed,
    write_parquet,
)
from mailroster.sources.commit_log import CommitLog

log = logging.getLogger(__name__)

# Compact once this many delta commits have accumulated, to keep reads cheap.
COMPACT_AFTER = 16

# Rewrite the full table only when the changed rows reach this fraction of it.
REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class Commit:
    """Metadata for one completed write.

    At this version, the table consists of the rows of commit ``snapshot``, if any, plus the deltas of all
    commits from ``first_change`` onward. ``note`` is writer-defined metadata, committed together with the rows.
    """

    number: int
    folder: str
    schema: dict[str, Any]
    keys: list[str]
    note: dict[str, Any]
    snapshot: int | None
    first_change: int
    bucket_by: str | None = None
    buckets: int | None = None


class VersionedTable:
    """A merge-on-read table: the latest full snapshot plus subsequent appends or upserts.

    ``initial`` provides the contents before the first snapshot. Use either ``append`` or ``upsert`` on a
    table, not both.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self.path = path
        self._spark = spark
        self._initial = initial
        self._log = CommitLog(spark, path)
        self._commits: dict[int, Commit] = {}
        self._count = self._log.last_number()

    @property
    def last_commit(self) -> Commit | None:
        """The latest commit, or ``None`` if nothing has been committed."""
        return self._commit(self._count) if self._count else None

    @property
    def note(self) -> dict[str, Any]:
        """The writer-defined metadata of the latest commit."""
        return self.last_commit.note if self._count else {}

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame.

        ``only`` filters the result with a semi-join on its columns, which must be key columns.
        The filter is applied during the scan, before any deltas are merged.
        """
        base_df, deltas = self._base(), self._changes()
        if base_df is None and not deltas:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if base_df is None:
            return self._newest_changes(only)
        filtered_df = _restrict_rows(base_df, only)
        if not deltas:
            return filtered_df
        if deltas[-1].keys:
            filtered_df = filtered_df.join(
                _restrict_rows(self._rows(*deltas), only), deltas[-1].keys, "left_anti"
            )
        return filtered_df.unionByName(self._newest_changes(only))

    def replace(
        self, df: DataFrame, bucket_by: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Write a new full snapshot and return the stored rows. ``bucket_by`` is passed to ``write_bucketed``."""
        return self._write(df, (), metadata, "all", bucket_by)

    def append(
        self, df: DataFrame, bucket_by: str | None = None, **metadata: Any
    ) -> DataFrame:
        """Append ``df`` and return the stored rows."""
        return self._write(df, (), metadata, "nothing", bucket_by)

    def upsert(self, df: DataFrame, keys: Sequence[str], **metadata: Any) -> DataFrame:
        """Upsert ``df`` on ``keys``, which must be unique and non-null, and return the stored rows."""
        stored_df = self._write(df, keys, metadata)
        self.compact()
        return stored_df

    def compact(self) -> None:
        """Compact the deltas if enough have accumulated. Upserts do this automatically; call it after appends."""
        base_df, deltas = self._base(), self._changes()
        if len(deltas) < COMPACT_AFTER:
            return
        if (
            base_df is None
            or self._rows(*deltas).count() >= REWRITE_THRESHOLD * base_df.count()
        ):
            self.replace(self.read(), **self.note)
        else:
            self._write(
                self._newest_changes(), deltas[-1].keys, self.note, supersedes="changes"
            )

    def superseded_folders(self) -> list[str]:
        """List the data folders that the current version no longer references, so the owner can expire them."""
        latest = self.last_commit
        older_versions = range(1, latest.first_change) if latest else ()
        return [
            self._folder(self._commit(number))
            for number in older_versions
            if number != latest.snapshot
        ]

    def _base(self) -> DataFrame | None:
        latest = self.last_commit
        return (
            self._rows(self._commit(latest.snapshot))
            if latest and latest.snapshot
            else self._initial
        )

    def _changes(self) -> list[Commit]:
        latest = self.last_commit
        return (
            [
                self._commit(number)
                for number in range(latest.first_change, latest.number + 1)
            ]
            if latest
            else []
        )

    def _newest_changes(self, only: DataFrame | None = None) -> DataFrame:
        deltas = self._changes()
        keys = deltas[-1].keys
        if not keys or len(deltas) == 1:
            return _restrict_rows(self._rows(*deltas), only)
        delta_dfs = (
            self._rows(delta).withColumn("_commit", lit(delta.number))
            for delta in deltas
        )
        versions_df = _restrict_rows(reduce(DataFrame.unionByName, delta_dfs), only)
        return first_per_key(versions_df, keys, [desc("_commit")]).drop("_commit")

    def _write(
        self,
        df: DataFrame,
        keys: Sequence[str],
        metadata: dict[str, Any],
        supersedes: Literal["nothing", "changes", "all"] = "nothing",
        bucket_by: str | None = None,
    ) -> DataFrame:
        number = self._count + 1
        previous = self.last_commit
        snapshot, first_change = (
            (previous.snapshot, previous.first_change) if previous else (None, 1)
        )
        if supersedes == "all":
            snapshot, first_change = number, number + 1
        elif supersedes == "changes":
            first_change = number
        folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path}/{folder}"
        schema = df.schema.jsonValue()
        buckets = (
            write_bucketed(df, path, bucket_by)
            if bucket_by
            else write_parquet(df, path)
        )
        commit = Commit(
            number,
            folder,
            schema,
            list(keys),
            metadata,
            snapshot,
            first_change,
            bucket_by,
            buckets,
        )
        self._log.add(number, asdict(commit))
        self._commits[number], self._count = commit, number
        log.info("committed version %d of %s", number, self.path)
        return self._rows(commit)

    def _commit(self, number: int) -> Commit:
        if number not in self._commits:
            self._commits[number] = Commit(**self._log.read(number))
        return self._commits[number]

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/{commit.folder}"

    def _rows(self, *commits: Commit) -> DataFrame:
        latest = commits[-1]
        schema = StructType.fromJson(latest.schema)
        if latest.bucket_by and len(commits) == 1:
            return read_bucketed(
                self._spark,
                self._folder(latest),
                schema,
                latest.bucket_by,
                latest.buckets,
            )
        return self._spark.read.schema(schema).parquet(*map(self._folder, commits))


def _restrict_rows(df: DataFrame, only: DataFrame | None) -> DataFrame:
    return df if only is None else filter_by_keys(df, only).select(df.columns)


class OutputFolder:
    """The location of a job's tables and checkpoints. Defaults to a new temporary path in the shared folder."""

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else new_temp_path(spark, "output")

    def table(self, name: str, initial: DataFrame | None = None) -> VersionedTable:
        """Open a table in this folder."""
        return VersionedTable(self.spark, f"{self.path}/{name}", initial)

    def subfolder(self, name: str) -> OutputFolder:
        """Return the subfolder ``name`` as an ``OutputFolder``."""
        return OutputFolder(self.spark, f"{self.path}/{name}")

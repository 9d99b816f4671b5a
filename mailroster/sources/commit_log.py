"""Commit log of completed writes, stored on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

from mailroster.session import resolve_hadoop_path


class CommitLog:
    """A log of small, write-once JSON files in ``<path>/_commits``, with versions starting at 1."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files, self._folder = resolve_hadoop_path(spark, f"{path}/_commits")

    def last_number(self) -> int:
        """Return the latest version, even if earlier entries have expired, or 0 if the log is empty."""
        if not self._files.exists(self._folder):
            return 0
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._folder)
        )
        # Fetch all paths as a single string, because each call into the JVM is slow.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return max(map(int, re.findall(r"/_commits/(\d+)\.json\b", listing)), default=0)

    def read(self, version: int) -> dict[str, Any]:
        """Read the entry for ``version``."""
        stream = self._files.open(self._file(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add(self, version: int, entry: dict[str, Any]) -> None:
        """Write an entry atomically. Raises ``FileExistsError`` if the version already exists."""
        temp_path = self._path_class(self._folder, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        commit_path = self._file(version)
        if self._files.exists(commit_path) or not self._files.rename(
            temp_path, commit_path
        ):
            raise FileExistsError(commit_path.toString())

    def _file(self, version: int) -> Any:
        return self._path_class(self._folder, f"{version:08d}.json")

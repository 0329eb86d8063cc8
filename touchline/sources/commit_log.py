"""A versioned commit log that supports concurrent writers without locks or a coordination service."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from touchline.sources.files import (
    exists,
    resolve_hadoop_path,
    write_text_atomically,
    read_text,
)

_ENTRY_FILENAME = "entry.json"


@dataclass(frozen=True)
class CommitLog:
    """A log with optimistic concurrency control, where version n is an immutable JSON file in subfolder n.

    A writer stages its entry in a private folder and renames it to the next version. If that version already exists,
    the rename either fails or moves the staging folder inside the existing one, and the writer retries with the next
    version. A failed writer therefore never blocks others. Requires atomic folder renames, as on HDFS and POSIX.
    """

    spark: SparkSession
    folder: str

    def size(self) -> int:
        """Return the number of entries, using exponential search to limit existence checks."""
        limit = 1
        while self._has(limit - 1):
            limit *= 2
        return bisect_left(
            range(limit), True, limit // 2, key=lambda version: not self._has(version)
        )

    def read(self, version: int) -> dict:
        """Return the entry committed at ``version``."""
        return self._signed(version)["entry"]

    def commit(self, build_entry: Callable[[int], dict]) -> int:
        """Commit ``build_entry(version)`` at the next version and return that version. Rebuild and retry on conflict."""
        version = self.size()
        while not self._claim(version, build_entry(version)):
            version = self.size()
        return version

    def _claim(self, version: int, entry: dict) -> bool:
        staging_name = f"_draft-{uuid.uuid4().hex}"
        write_text_atomically(
            self.spark,
            f"{self.folder}/{staging_name}/{_ENTRY_FILENAME}",
            json.dumps({"writer": staging_name, "entry": entry}),
        )
        file_system, staging_path = resolve_hadoop_path(
            self.spark, f"{self.folder}/{staging_name}"
        )
        file_system.rename(
            staging_path, resolve_hadoop_path(self.spark, f"{self.folder}/{version}")[1]
        )
        if self._signed(version)["writer"] == staging_name:
            return True
        file_system.delete(staging_path, True)
        file_system.delete(
            resolve_hadoop_path(self.spark, f"{self.folder}/{version}/{staging_name}")[
                1
            ],
            True,
        )
        return False

    def _has(self, version: int) -> bool:
        return exists(self.spark, f"{self.folder}/{version}/{_ENTRY_FILENAME}")

    def _signed(self, version: int) -> dict:
        return json.loads(
            read_text(self.spark, f"{self.folder}/{version}/{_ENTRY_FILENAME}")
        )

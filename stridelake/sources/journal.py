"""A durable commit log of a job's completed work, stored alongside the data."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from stridelake.sources import files


class Journal:
    """A directory of small JSON records, numbered consecutively from 1. Each record is written atomically."""

    def __init__(self, spark: SparkSession, log_dir: str) -> None:
        self._spark = spark
        self._folder = log_dir
        self._seen = 0

    def __len__(self) -> int:
        # Streaming adds a record per micro-batch, so exponential search is much cheaper than listing the directory.
        count, step = self._seen, 1
        while step:
            if files.exists(self._spark, self._path(count + step)):
                count, step = count + step, step * 2
            else:
                step //= 2
        self._seen = count
        return count

    def read(self, sequence_number: int) -> dict[str, Any]:
        return json.loads(files.read_text(self._spark, self._path(sequence_number)))

    def latest(self) -> dict[str, Any] | None:
        count = len(self)
        return self.read(count) if count else None

    def append(
        self, record: dict[str, Any], sequence_number: int | None = None
    ) -> None:
        """Append a record. If `sequence_number` is given, fail if a concurrent writer has already committed it."""
        files.create_text_file(
            self._spark,
            self._path(sequence_number or len(self) + 1),
            json.dumps(record),
        )

    def _path(self, sequence_number: int) -> str:
        return files.join(self._folder, f"{sequence_number:08d}.json")

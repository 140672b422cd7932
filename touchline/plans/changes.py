"""Tables that grow by what changed.

A batch adds one part with its changed rows, committed by one marker that lists all parts. Nothing that is stored
is written again, so a batch costs what it holds, not what the table holds. Readers reduce the parts to the current
rows. After `MOST_PARTS` parts, the current rows are written as one part, which keeps reading cheap.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import storage

MOST_PARTS = 200


class ChangeTable:
    """A table of appended changes; `current` reduces the rows of all parts to those that hold now."""

    def __init__(self, spark: SparkSession, table_dir: str, current: Callable[[DataFrame], DataFrame]):
        self.spark, self.table_dir, self.current = spark, table_dir.rstrip("/"), current

    def _log(self) -> dict:
        text = storage.latest_commit(self.spark, self.table_dir)
        return json.loads(text) if text else {"parts": [], "batches": {}}

    def committed_batches(self) -> dict[str, str]:
        """Fingerprints by batch."""
        return self._log()["batches"]

    def _read(self, parts: list[str]) -> DataFrame | None:
        return self.current(self.spark.read.parquet(*(f"{self.table_dir}/{p}" for p in parts))) if parts else None

    def read(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        return self._read(self._log()["parts"])

    def append(self, batch: str, changes: DataFrame, fingerprint: str = "") -> None:
        """Adds the changed rows of a batch and commits them together with its fingerprint."""
        self.commit_part(batch, storage.write_version(changes, self.table_dir), fingerprint)

    def commit_part(self, batch: str, part: str, fingerprint: str = "") -> None:
        """Makes a part that is already written in the table's folder count."""
        log = self._log()
        parts = [*log["parts"], part]
        if len(parts) > MOST_PARTS:
            parts = [storage.write_version(self._read(parts), self.table_dir)]
        storage.commit(self.spark, self.table_dir, json.dumps({"parts": parts, "batches": {**log["batches"], batch: fingerprint}}))

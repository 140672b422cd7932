"""Tables of which single partitions are replaced, several tables under one commit.

A partition is one value of a column or expression, such as a month, in a folder of its own. Replacing some of them
writes new folders and then one marker that says for each table which folders hold its partitions now. Other
partitions are not written again, and a run that stops before the marker leaves all tables as they were.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.plans import storage

FOLDER = "_partition"


class PartitionedTables:
    """The tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _log(self) -> dict:
        text = storage.latest_commit(self.spark, self.root)
        return json.loads(text) if text else {}

    def replace(self, column: str | Column, tables: dict[str, tuple[DataFrame, Iterable | None]]) -> None:
        """Replaces partitions by `column` in all `tables` (name: rows, values) at once.

        `values` are the partitions to replace, None all of them; one without rows is empty afterwards. The rows
        have no other values.
        """
        log = self._log()
        for name, (rows, values) in tables.items():
            keyed = rows.withColumn(FOLDER, (F.col(column) if isinstance(column, str) else column).cast("string"))
            version = storage.write_version(keyed.repartition(FOLDER), f"{self.root}/{name}", [FOLDER])
            parts = {} if values is None else dict(log.get(name, {}).get("parts", {}))
            for value in values or ():
                parts.pop(str(value), None)
            for folder in storage.subfolders(self.spark, f"{self.root}/{name}/{version}"):
                parts[unquote(folder.partition("=")[2])] = f"{name}/{version}/{folder}"
            log[name] = {"schema": rows.schema.json(), "parts": parts}
        storage.commit(self.spark, self.root, json.dumps(log))

    def partitions(self, name: str) -> dict[str, str]:
        """The folder of each partition that has rows."""
        return self._log().get(name, {}).get("parts", {})

    def read(self, name: str, values: Iterable | None = None) -> DataFrame:
        """A table, or only some of its partitions."""
        table = self._log()[name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        parts = table["parts"] if values is None else {v: table["parts"][v] for v in map(str, values) if v in table["parts"]}
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{p}" for p in parts.values()))

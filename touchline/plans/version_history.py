"""A stored history of match versions that takes new fetches, late ones included.

A batch reads the stored versions of its own fixtures only. Their fetches and the new ones give the fixture's
versions anew, so a late fetch splits or joins the versions around it. The changed fixtures are appended, and the
newest versions of a fixture count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.operators.history import feed_history
from touchline.operators.versions import fetches_of, fixture_versions
from touchline.plans.changes import ChangeTable


def _newest(rows: DataFrame) -> DataFrame:
    newest = F.max("revision").over(Window.partitionBy("fixture_id"))
    return rows.withColumn("_newest", newest).where("revision = _newest").drop("_newest")


def version_table(spark: SparkSession, table_dir: str) -> ChangeTable:
    """The stored history in `table_dir`: `fixture_versions` rows with the number of the batch that wrote them, revision."""
    return ChangeTable(spark, table_dir, _newest)


def add_fetches(spark: SparkSession, feed: DataFrame, table_dir: str) -> DataFrame:
    """Adds the match feed rows that the stored history lacks and returns the history.

    Rows that are stored change nothing, and the order in which rows arrive has no effect. If all are stored,
    nothing is written.
    """
    table = version_table(spark, table_dir)
    stored, fetches, revision = table.read(), feed_history(feed).drop("fetch_date"), len(table.committed_batches())
    if stored is not None:
        before = fetches_of(stored)
        new = fetches.join(before, ["fixture_id", "fetched_at"], "left_anti")
        if new.isEmpty():
            return stored
        changed = new.select("fixture_id").distinct()
        fetches = new.unionByName(before.join(changed, "fixture_id", "left_semi"))
    table.append(str(revision), fixture_versions(fetches).withColumn("revision", F.lit(revision)))
    return table.read()

"""The team mart as it stood at the end of past months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators.marts import TEAM_PERFORMANCE_COLUMNS
from touchline.operators.snapshots import fetch_month, newest_by_month
from touchline.plans.models import Models
from touchline.plans.partitions import PartitionedTables
from touchline.plans.storage import new_run_dir
from touchline.sources import documents

TEAM_MART = "team_mart_by_month"


def team_mart_by_month(feeds: Models, months: Iterable[dt.date]) -> DataFrame:
    """The team mart from only what was fetched before the end of each month, with snapshot_month.

    The models are the daily ones: a team at the end of a month is a team of its own to them, with the month as
    a part of its id, so one plan makes all months.
    """
    months = list(months)
    of_month = lambda team: F.when(F.col(team).isNotNull(), F.struct("snapshot_month", F.col(team).alias("team_id")))
    fixtures = newest_by_month(fx.flatten_matches(feeds.feed), "fixture_id", months)
    fixtures = fixtures.withColumns({c: of_month(c) for c in ("home_team_id", "away_team_id")})
    folder = new_run_dir(feeds.feed.sparkSession, "fixtures_by_month")
    fixtures.write.parquet(folder)  # home records, away records and forms all need them

    usable = documents.standing_documents(feeds.standing_docs).where("reason is null")
    docs = newest_by_month(usable, "league_code", months, "doc_id")
    docs = docs.withColumn("doc_id", F.struct("doc_id", "snapshot_month"))
    entries = documents.standing_entries(docs, feeds.competitions).withColumn("snapshot_month", F.col("doc_id.snapshot_month"))
    entries = entries.withColumn("team_id", of_month("team_id")).drop("snapshot_month")

    mart = Models.from_raw(feeds.feed.sparkSession.read.parquet(folder), entries, None).team_performance
    out: list[Column] = [F.col("team_id.snapshot_month").alias("snapshot_month"), F.col("team_id.team_id").alias("team_id")]
    return mart.select(*out, *(c for c in TEAM_PERFORMANCE_COLUMNS if c != "team_id"))


def backfill_team_mart(spark: SparkSession, feeds: Models, root: str, months: Iterable[dt.date] | None = None) -> DataFrame:
    """Writes the team mart of each month with a fetch, or of the given ones, and returns the whole history.

    A month that was written before is replaced; the others stay as they are.
    """
    fetched = feeds.feed.select(fetch_month(F.col("fetched_at")).alias("month")).distinct()
    fetched = {r.month for r in fetched.collect()}  # as many as the calendar has
    wanted = fetched if months is None else set(months)
    tables = PartitionedTables(spark, root)
    tables.replace("snapshot_month", {TEAM_MART: (team_mart_by_month(feeds, sorted(fetched & wanted)), wanted)})
    return tables.read(TEAM_MART)

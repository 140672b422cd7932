"""Reloading some leagues in all three raw tables, while the others stay as stored."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ingestion import leagues_frame
from touchline.plans.models import Models
from touchline.plans.partitions import PartitionedTables
from touchline.plans.storage import new_run_dir

# The columns of each raw table whose sum is its number of goals.
GOAL_COLUMNS = {"fixtures": ["home_goals", "away_goals"], "standings": ["goals_for"], "scorers": ["goals"]}


BUCKETS = 64
"""Folders of each raw table, however many leagues there are; a reload writes those of its leagues again."""


def _bucket() -> Column:
    return F.pmod(F.xxhash64("league_code"), F.lit(BUCKETS))


def _raw_tables(feeds: Models) -> dict[str, DataFrame]:
    return {"fixtures": feeds.current_fixtures, "standings": feeds.standing_entries, "scorers": feeds.scorer_entries}


def load_raw_tables(spark: SparkSession, feeds: Models, root: str) -> None:
    """Writes the three raw tables of all leagues in `feeds`, dealt into `BUCKETS` partitions by league."""
    PartitionedTables(spark, root).replace(_bucket(), {name: (df, None) for name, df in _raw_tables(feeds).items()})


def reload_leagues(spark: SparkSession, feeds: Models, root: str) -> None:
    """Replaces the leagues that `feeds` is restricted to in the three stored raw tables.

    All three change with one commit. A fixture that another league has stored under the same id stays only as
    reloaded. Only the buckets of the chosen leagues and of those with such fixtures are written again.
    """
    tables, leagues, new = PartitionedTables(spark, root), feeds.leagues, _raw_tables(feeds)
    folder = new_run_dir(spark, "reloaded_fixtures")
    new["fixtures"].write.parquet(folder)
    fixtures = spark.read.parquet(folder)
    other = ~F.coalesce(F.col("league_code").isin(leagues), F.lit(False))
    shared = tables.read("fixtures").where(other).join(fixtures, "fixture_id", "left_semi")
    own = leagues_frame(spark, leagues).select(_bucket().alias("bucket"))
    values = lambda buckets: [r.bucket for r in buckets.distinct().collect()]  # BUCKETS at most
    touched = values(own)
    holding = values(own.union(shared.select(_bucket().alias("bucket"))))
    left = tables.read("fixtures", holding).where(other).join(fixtures, "fixture_id", "left_anti")
    tables.replace(_bucket(), {"fixtures": (fixtures.unionByName(left), holding)} | {
        name: (new[name].unionByName(tables.read(name, touched).where(other)), touched) for name in ("standings", "scorers")})


def load_report(spark: SparkSession, competitions: DataFrame, root: str, leagues: Iterable[str]) -> DataFrame:
    """Rows and goals that each raw table holds per league, and in total with a null league_code.

    Every configured league has a row per table. `reloaded` says whether a league is one of `leagues`.
    """
    codes, out = competitions.select(F.col("code").alias("league_code")), None
    for name, columns in GOAL_COLUMNS.items():
        goals = sum((F.coalesce(c, F.lit(0)) for c in columns), F.lit(0))
        held = PartitionedTables(spark, root).read(name).groupBy("league_code").agg(F.count("*").alias("rows"), F.sum(goals).alias("goals"))
        held = held.unionByName(codes.select("league_code", F.lit(0).alias("rows"), F.lit(0).alias("goals")))
        sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "goals")]
        per_league = held.groupBy("league_code").agg(*sums).withColumn("reloaded", F.col("league_code").isin(list(leagues)))
        total = held.agg(*sums).select(F.lit(None).cast("string").alias("league_code"), "rows", "goals", F.lit(None).cast("boolean").alias("reloaded"))
        both = per_league.unionByName(total).select(F.lit(name).alias("feed"), "*")
        out = both if out is None else out.unionByName(both)
    return out

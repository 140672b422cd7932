"""The versions a match went through, each with the period in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.fixtures import RAW_FIXTURE_COLUMNS

STATE = [c for c in RAW_FIXTURE_COLUMNS if c != "fixture_id"]
VERSION_COLUMNS = ["fixture_id", "version", "valid_from", "valid_to", *STATE]


def fixture_versions(fetches: DataFrame) -> DataFrame:
    """One row per run of equal states of a fixture, from its rows in `fetches` (fixture_id, fetched_at and its state).

    Rows equal in (fixture_id, fetched_at) are copies. States are compared exactly, and nulls are equal. Adds
    `fetches`, the times at which the version was fetched; with them, `fetches_of` gives the rows back.
    """
    line = Window.partitionBy("fixture_id").orderBy("fetched_at")
    state = F.struct(*STATE)
    starts = ~F.coalesce(state.eqNullSafe(F.lag(state).over(line)), F.lit(False))
    rows = fetches.dropDuplicates(["fixture_id", "fetched_at"]).withColumn("_starts", starts)
    rows = rows.withColumn("version", F.count_if("_starts").over(line))
    versions = rows.groupBy("fixture_id", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first(state).alias("_state"), F.sort_array(F.collect_list("fetched_at")).alias("fetches"))
    until = F.lead("valid_from").over(Window.partitionBy("fixture_id").orderBy("version"))
    return versions.withColumn("valid_to", until).select("fixture_id", "version", "valid_from", "valid_to", "_state.*", "fetches")


def fetches_of(versions: DataFrame) -> DataFrame:
    """The rows that `versions` were made from."""
    return versions.select("fixture_id", F.explode("fetches").alias("fetched_at"), *STATE)

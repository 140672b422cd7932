"""Declared schemas of the landed feed tables and their readers.

Landing tables are read under the schemas below, never inferred, so a
changed file layout fails loudly instead of silently changing types, and
only the columns a plan uses are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEAM_SIDE = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])

MATCH_FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("competition", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("season", T.StructType([T.StructField("start_date", T.StringType())])),
        T.StructField("utc_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("matchday", T.LongType()),
        T.StructField("home_team", TEAM_SIDE),
        T.StructField("away_team", TEAM_SIDE),
        T.StructField(
            "score",
            T.StructType(
                [
                    T.StructField(
                        "full_time",
                        T.StructType([T.StructField("home", T.LongType()), T.StructField("away", T.LongType())]),
                    )
                ]
            ),
        ),
    ]
)

FEED_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("league_code", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

COMPETITIONS_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("season_start", T.StringType()),
        T.StructField("tracked", T.BooleanType()),
    ]
)

SCHEMAS = {
    "match_feed": MATCH_FEED_SCHEMA,
    "standing_docs": FEED_DOCUMENT_SCHEMA,
    "scorer_docs": FEED_DOCUMENT_SCHEMA,
    "competitions": COMPETITIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (`match_feed`, `standing_docs`, `scorer_docs` or
    `competitions`) from `data_dir` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "match_feed")


def standing_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "standing_docs")


def scorer_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "scorer_docs")


def competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing(spark, data_dir, "competitions")

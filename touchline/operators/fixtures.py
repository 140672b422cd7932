"""Match feed to fixtures: flattening, current state and staging.

A match is fetched many times; its latest fetch is its current state.
Choosing it is a top-1-per-key window on the fixture id. Ids carry only a
handful of fetches each, so the shuffle on `id` is evenly spread however
skewed teams or competitions are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import kickoff_instant, season_year, utc_day

# Statuses the staging layer treats as played and as still to be played.
FINISHED = "FINISHED"
UPCOMING_STATUSES = ("TIMED", "SCHEDULED")

RAW_FIXTURE_COLUMNS = [
    "fixture_id", "league_code", "league_name", "season", "matchday", "date", "status",
    "home_team_id", "home_team_name", "away_team_id", "away_team_name", "home_goals", "away_goals",
]

STAGED_FIXTURE_COLUMNS = [
    "fixture_id", "league_code", "league_name", "season", "matchday", "fixture_date", "fixture_status",
    "home_team_id", "home_team_name", "away_team_id", "away_team_name",
    "home_goals_fulltime", "away_goals_fulltime",
]


def flatten_matches(feed: DataFrame) -> DataFrame:
    """One flat, typed row per fetched match object (text kept as fetched).

    Columns: fixture_id, fetched_at and the raw fixture columns.
    """
    return feed.select(
        F.col("id").alias("fixture_id"),
        "fetched_at",
        "league_code",
        F.col("competition.name").alias("league_name"),
        season_year(F.col("season.start_date")).alias("season"),
        "matchday",
        F.col("utc_date").alias("date"),
        "status",
        F.col("home_team.id").alias("home_team_id"),
        F.col("home_team.name").alias("home_team_name"),
        F.col("away_team.id").alias("away_team_id"),
        F.col("away_team.name").alias("away_team_name"),
        F.col("score.full_time.home").alias("home_goals"),
        F.col("score.full_time.away").alias("away_goals"),
    )


def latest_per_fixture(rows: DataFrame) -> DataFrame:
    """Keeps each fixture id's row with the latest fetched_at.

    Rows equal in (fixture_id, fetched_at) are copies of one fetched object,
    so whichever copy is kept carries the same values.

    Rows are dealt out by id before they are sorted. Spark would otherwise sort
    each file split first to drop older fetches early, and a split of well
    compressed Parquet takes many times its size in memory.
    """
    w = Window.partitionBy("fixture_id").orderBy(F.col("fetched_at").desc())
    return rows.repartition("fixture_id").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def current_fixtures(feed: DataFrame, leagues: Iterable[str] | None = None) -> DataFrame:
    """The raw fixtures table: the current state of every match, with fetched_at.

    `leagues` restricts the requested competition codes; None means every
    code present. An id fetched under several codes yields one row.
    """
    if leagues is not None:
        feed = feed.where(F.col("league_code").isin(list(leagues)))
    return latest_per_fixture(flatten_matches(feed))


def raw_fixtures(feed: DataFrame, leagues: Iterable[str] | None = None) -> DataFrame:
    """The raw fixtures table with exactly its 13 columns."""
    return current_fixtures(feed, leagues).select(*RAW_FIXTURE_COLUMNS)


def stage_fixtures(raw: DataFrame) -> DataFrame:
    """Staged fixtures: the UTC match date and staging column names.

    Extra columns of `raw` (such as fetched_at) are dropped.
    """
    return raw.select(
        "fixture_id",
        "league_code",
        "league_name",
        "season",
        "matchday",
        utc_day(kickoff_instant(F.col("date"))).alias("fixture_date"),
        F.col("status").alias("fixture_status"),
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        F.col("home_goals").alias("home_goals_fulltime"),
        F.col("away_goals").alias("away_goals_fulltime"),
    )


def finished_fixtures(fixtures: DataFrame) -> DataFrame:
    """Staged fixtures whose current status is exactly FINISHED."""
    return fixtures.where(F.col("fixture_status") == FINISHED)


def upcoming_fixtures(fixtures: DataFrame, statuses: Iterable[str] = UPCOMING_STATUSES) -> DataFrame:
    """Staged fixtures still to be played, whatever their date."""
    return fixtures.where(F.col("fixture_status").isin(list(statuses)))


# DuckDB SQL over the landed tables stating what the fixture queries return;
# the tests compare the Spark plans with it.
CURRENT_FIXTURES_CTE = r"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM match_feed
    ) WHERE rn = 1
), raw AS (
    SELECT
        id AS fixture_id, league_code, competition.name AS league_name,
        CASE WHEN regexp_matches(substr(season.start_date, 1, 4), '^[0-9]{4}$')
             THEN CAST(substr(season.start_date, 1, 4) AS BIGINT) END AS season,
        matchday, utc_date AS date, status,
        home_team.id AS home_team_id, home_team.name AS home_team_name,
        away_team.id AS away_team_id, away_team.name AS away_team_name,
        score.full_time.home AS home_goals, score.full_time.away AS away_goals, fetched_at
    FROM latest
), stg AS (
    SELECT
        fixture_id, league_code, league_name, season, matchday,
        CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
             THEN DATE '1970-01-01' + CAST(floor(epoch(TRY_CAST(date AS TIMESTAMPTZ)) / 86400) AS INTEGER) END
            AS fixture_date,
        status AS fixture_status, home_team_id, home_team_name, away_team_id, away_team_name,
        home_goals AS home_goals_fulltime, away_goals AS away_goals_fulltime
    FROM raw
), finished AS (
    SELECT * FROM stg WHERE fixture_status = 'FINISHED'
)
"""

RAW_FIXTURES_SQL = CURRENT_FIXTURES_CTE + """
SELECT fixture_id, league_code, league_name, season, matchday, date, status, home_team_id, home_team_name,
       away_team_id, away_team_name, home_goals, away_goals
FROM raw
"""

STAGE_FIXTURES_SQL = CURRENT_FIXTURES_CTE + "SELECT * FROM stg"

FINISHED_FIXTURES_SQL = CURRENT_FIXTURES_CTE + "SELECT * FROM finished"

UPCOMING_FIXTURES_SQL = CURRENT_FIXTURES_CTE + "SELECT * FROM stg WHERE fixture_status IN ('TIMED', 'SCHEDULED')"

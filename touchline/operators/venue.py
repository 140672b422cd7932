"""Home and away records of each team over finished fixtures.

Each record is one hash aggregate with map-side partial aggregation, so a
club that plays a tenth of all matches adds one partial row per input
partition to the shuffle, not a tenth of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx

HOME_KEYS = ["league_code", "league_name", "home_team_id", "home_team_name", "season"]
AWAY_KEYS = ["league_code", "league_name", "away_team_id", "away_team_name", "season"]


def _record(finished: DataFrame, keys: list[str], side: str) -> DataFrame:
    own = F.col(f"{side}_goals_fulltime")
    other = F.col(f"{'away' if side == 'home' else 'home'}_goals_fulltime")
    return finished.groupBy(*keys).agg(
        F.count_if(own > other).alias(f"{side}_wins"),
        F.count_if(own == other).alias(f"{side}_draws"),
        F.count_if(own < other).alias(f"{side}_losses"),
        F.sum(own).alias(f"{side}_goals_scored"),
        F.sum(other).alias(f"{side}_goals_conceded"),
    )


def home_venue_stats(finished: DataFrame) -> DataFrame:
    """Home record per (league, league name, team, team name, season).

    Names are compared exactly, so a renamed team gives several rows; a null
    score counts as no win, draw or loss.
    """
    return _record(finished, HOME_KEYS, "home")


def away_venue_stats(finished: DataFrame) -> DataFrame:
    """Away record per (league, league name, team, team name, season)."""
    return _record(finished, AWAY_KEYS, "away")


def venue_totals(finished: DataFrame, side: str) -> DataFrame:
    """One side's record per (league_code, team_id) over all seasons and names.

    Columns: league_code, team_id, {side}_matches, {side}_wins, {side}_draws,
    {side}_losses, total_{side}_goals_scored, total_{side}_goals_conceded.
    """
    own = F.col(f"{side}_goals_fulltime")
    other = F.col(f"{'away' if side == 'home' else 'home'}_goals_fulltime")
    return (
        finished.where(F.col(f"{side}_team_id").isNotNull())
        .groupBy("league_code", F.col(f"{side}_team_id").alias("team_id"))
        .agg(
            F.count(F.lit(1)).alias(f"{side}_matches"),
            F.count_if(own > other).alias(f"{side}_wins"),
            F.count_if(own == other).alias(f"{side}_draws"),
            F.count_if(own < other).alias(f"{side}_losses"),
            F.sum(own).alias(f"total_{side}_goals_scored"),
            F.sum(other).alias(f"total_{side}_goals_conceded"),
        )
    )


def _venue_sql(side: str) -> str:
    other = "away" if side == "home" else "home"
    return f"""
SELECT league_code, league_name, {side}_team_id, {side}_team_name, season,
       count(CASE WHEN {side}_goals_fulltime > {other}_goals_fulltime THEN 1 END) AS {side}_wins,
       count(CASE WHEN {side}_goals_fulltime = {other}_goals_fulltime THEN 1 END) AS {side}_draws,
       count(CASE WHEN {side}_goals_fulltime < {other}_goals_fulltime THEN 1 END) AS {side}_losses,
       CAST(sum({side}_goals_fulltime) AS BIGINT) AS {side}_goals_scored,
       CAST(sum({other}_goals_fulltime) AS BIGINT) AS {side}_goals_conceded
FROM finished
GROUP BY ALL
"""


# DuckDB SQL over the landed tables stating what the venue records hold.
HOME_VENUE_STATS_SQL = fx.CURRENT_FIXTURES_CTE + _venue_sql("home")
AWAY_VENUE_STATS_SQL = fx.CURRENT_FIXTURES_CTE + _venue_sql("away")

"""Team results and recent form.

`team_match_results` reads the finished fixtures once and emits both sides
with `inline`, instead of a union of two scans. The latest-five selections
are `row_number` windows filtered to the top five; Spark plans them with a
partial `WindowGroupLimit` before the shuffle, so even the busiest club sends
at most five rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import match_result
from touchline.operators import fixtures as fx

FORM_LENGTH = 5


def team_match_results(finished: DataFrame) -> DataFrame:
    """Each finished fixture from both sides: two rows with W, D or L.

    Columns: fixture_id, is_home, team_id, league_code, fixture_date,
    goals_for, goals_against, match_result.
    """
    hg, ag = F.col("home_goals_fulltime"), F.col("away_goals_fulltime")
    home = F.struct(
        F.lit(1).cast("bigint").alias("is_home"), F.col("home_team_id").alias("team_id"),
        hg.alias("goals_for"), ag.alias("goals_against"),
    )
    away = F.struct(
        F.lit(0).cast("bigint").alias("is_home"), F.col("away_team_id").alias("team_id"),
        ag.alias("goals_for"), hg.alias("goals_against"),
    )
    sides = finished.select("fixture_id", "league_code", "fixture_date", F.inline(F.array(home, away)))
    return sides.select(
        "fixture_id", "is_home", "team_id", "league_code", "fixture_date", "goals_for", "goals_against",
        match_result(F.col("goals_for"), F.col("goals_against")).alias("match_result"),
    )


def newest_first() -> list[Column]:
    """Match order from newest: later date first (null dates oldest), then greater id.

    A team on both sides of a match has its home row first.
    """
    return [F.col("fixture_date").desc_nulls_last(), F.col("fixture_id").desc(), F.col("is_home").desc()]


def recent_by_venue(results: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Each team's n newest results at home and n newest away."""
    w = Window.partitionBy("team_id", "is_home").orderBy(*newest_first())
    return (
        results.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .select("team_id", "fixture_id", "fixture_date", "is_home", "match_result")
    )


def recent_overall(results: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Each team's n newest results over both venues, recency 1 being newest.

    Works on all results or on `recent_by_venue` output alike, since each of a
    team's n newest matches is among the n newest at its venue.
    """
    w = Window.partitionBy("team_id").orderBy(*newest_first())
    return (
        results.withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
        .select("team_id", "recency", "fixture_id", "fixture_date", "is_home", "match_result")
    )


NEWEST_FIRST_SQL = "fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC"


def _form(condition_sql: str) -> Column:
    """Results of the rows meeting a condition, concatenated newest first."""
    return F.expr(
        f"listagg(CASE WHEN {condition_sql} THEN match_result END, '') WITHIN GROUP (ORDER BY {NEWEST_FIRST_SQL})"
    )


def form_strings(recent: DataFrame, n: int = FORM_LENGTH) -> DataFrame:
    """Form strings per non-null team from its newest results by venue.

    `recent` is `recent_by_venue` output (at most n rows per team and venue),
    so each group holds at most 2n rows. One aggregate builds all three
    strings: the overall form from the n newest of the team's rows, and the
    home and away forms from the rows of each venue (null without any).
    """
    ranked = recent.where(F.col("team_id").isNotNull()).withColumn(
        "_overall", F.row_number().over(Window.partitionBy("team_id").orderBy(*newest_first()))
    )
    return ranked.groupBy("team_id").agg(
        _form(f"_overall <= {int(n)}").alias("team_form"),
        _form("is_home = 1").alias("team_form_home"),
        _form("is_home = 0").alias("team_form_away"),
    )


# DuckDB SQL over the landed tables stating what results and forms hold.
_RESULTS_CTE = """, results AS (
    SELECT fixture_id, 1::BIGINT AS is_home, home_team_id AS team_id, league_code, fixture_date,
           home_goals_fulltime AS goals_for, away_goals_fulltime AS goals_against FROM finished
    UNION ALL
    SELECT fixture_id, 0::BIGINT, away_team_id, league_code, fixture_date,
           away_goals_fulltime, home_goals_fulltime FROM finished
), labelled AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 'W' WHEN goals_for < goals_against THEN 'L' ELSE 'D' END
              AS match_result FROM results
), by_venue AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id, is_home
                                     ORDER BY fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC) AS rn
        FROM labelled
    ) WHERE rn <= 5
), overall AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY team_id
                                     ORDER BY fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC) AS recency
        FROM labelled
    ) WHERE recency <= 5
)
"""

TEAM_MATCH_RESULTS_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_CTE + """
SELECT fixture_id, is_home, team_id, league_code, fixture_date, goals_for, goals_against, match_result FROM labelled
"""

RECENT_MATCHES_BY_VENUE_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_CTE + """
SELECT team_id, fixture_id, fixture_date, is_home, match_result FROM by_venue
"""

RECENT_MATCHES_OVERALL_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_CTE + """
SELECT team_id, CAST(recency AS INTEGER) AS recency, fixture_id, fixture_date, is_home, match_result FROM overall
"""

TEAM_FORM_STRINGS_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_CTE + """
, o AS (SELECT team_id, string_agg(match_result, '' ORDER BY fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC) AS f
        FROM overall WHERE team_id IS NOT NULL GROUP BY team_id)
, h AS (SELECT team_id, string_agg(match_result, '' ORDER BY fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC) AS f
        FROM by_venue WHERE team_id IS NOT NULL AND is_home = 1 GROUP BY team_id)
, a AS (SELECT team_id, string_agg(match_result, '' ORDER BY fixture_date DESC NULLS LAST, fixture_id DESC, is_home DESC) AS f
        FROM by_venue WHERE team_id IS NOT NULL AND is_home = 0 GROUP BY team_id)
SELECT o.team_id, o.f AS team_form, h.f AS team_form_home, a.f AS team_form_away
FROM o LEFT JOIN h USING (team_id) LEFT JOIN a USING (team_id)
"""

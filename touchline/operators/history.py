"""Fetch histories: every fetch of every match, standings table and scorer
list, not only the latest, and the questions that need them.

`standings_as_of_kickoff` is an as-of join: fixtures and standings fetches
of one league are merged into one time line and each fixture takes the last
fetch before it with `last(..., ignorenulls)` over that line. A league's
line is bounded by its fixtures (at most 24 teams in a double round robin)
and its fetches, so the window never grows with the number of leagues.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import kickoff_instant, utc_day
from touchline.operators.audit import distinct_fetches
from touchline.operators import fixtures as fx
from touchline.operators import standings as st
from touchline.operators.league import league_fixtures

HISTORY_COLUMNS = [
    "fixture_id", "fetched_at", "league_code", "league_name", "season", "matchday", "date", "status",
    "home_team_id", "home_team_name", "away_team_id", "away_team_name", "home_goals", "away_goals",
]


def feed_history(feed: DataFrame) -> DataFrame:
    """One flat row per match per fetch, exact repeats collapsed, plus fetch_date."""
    return distinct_fetches(feed).select(
        *HISTORY_COLUMNS, utc_day(F.col("fetched_at")).alias("fetch_date")
    )


def standings_as_of_kickoff(
    fixtures: DataFrame, competitions: DataFrame, standing_history: DataFrame, usable_docs: DataFrame
) -> DataFrame:
    """Both sides' published position and points in the last standings fetch
    strictly before each league fixture's kickoff.

    `fixtures` are raw current fixtures (with `date`); `usable_docs` has one
    row per usable standings document (doc_id, league_code, fetched_at).
    """
    games = league_fixtures(fixtures, competitions).select(
        "league_code", "fixture_id", "home_team_id", "away_team_id",
        kickoff_instant(F.col("date")).alias("_t"),
    ).where(F.col("_t").isNotNull())
    line = games.select(
        "league_code", "_t", F.lit(0).alias("_kind"), F.col("fixture_id").alias("_order"),
        "fixture_id", "home_team_id", "away_team_id",
        F.lit(None).cast("struct<doc_id:bigint,fetched_at:timestamp>").alias("_doc"),
    ).unionByName(
        usable_docs.select(
            "league_code", F.col("fetched_at").alias("_t"), F.lit(1).alias("_kind"), F.col("doc_id").alias("_order"),
            F.lit(None).cast("bigint").alias("fixture_id"), F.lit(None).cast("bigint").alias("home_team_id"),
            F.lit(None).cast("bigint").alias("away_team_id"),
            F.struct("doc_id", "fetched_at").alias("_doc"),
        )
    )
    # At equal times fixtures come first, so a fetch at kickoff is not "before" it;
    # among fetches at one time the greatest doc_id comes last and wins.
    w = Window.partitionBy("league_code").orderBy("_t", "_kind", "_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asof = line.select(
        "fixture_id", "home_team_id", "away_team_id", "_kind", F.last("_doc", ignorenulls=True).over(w).alias("_doc")
    ).where(F.col("_kind") == 0)
    entries = standing_history.where(F.col("team_id").isNotNull()).groupBy("doc_id", "team_id").agg(
        F.min_by(F.struct("position", "points"), F.col("entry_index")).alias("_entry")
    )
    home = entries.select(
        F.col("doc_id").alias("_home_doc"), F.col("team_id").alias("home_team_id"), F.col("_entry").alias("_home")
    )
    away = entries.select(
        F.col("doc_id").alias("_away_doc"), F.col("team_id").alias("away_team_id"), F.col("_entry").alias("_away")
    )
    out = asof.select(
        "fixture_id", "home_team_id", "away_team_id",
        F.col("_doc.doc_id").alias("standings_doc_id"), F.col("_doc.fetched_at").alias("standings_fetched_at"),
    )
    out = out.join(
        home, (out["standings_doc_id"] == home["_home_doc"]) & (out["home_team_id"] == home["home_team_id"]), "left"
    ).drop(home["home_team_id"])
    out = out.join(
        away, (out["standings_doc_id"] == away["_away_doc"]) & (out["away_team_id"] == away["away_team_id"]), "left"
    ).drop(away["away_team_id"])
    return out.select(
        "fixture_id", "standings_doc_id", "standings_fetched_at",
        F.col("_home.position").alias("home_position"), F.col("_home.points").alias("home_points"),
        F.col("_away.position").alias("away_position"), F.col("_away.points").alias("away_points"),
    )


def _snapshots(history: DataFrame, key: str) -> DataFrame:
    """One entry per (league_code, key, fetched_at): greatest doc_id, then lowest entry_index."""
    w = Window.partitionBy("league_code", key, "fetched_at").orderBy(F.col("doc_id").desc(), F.col("entry_index").asc())
    return (
        history.where(F.col("league_code").isNotNull() & F.col(key).isNotNull())
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def standings_movement(standing_history: DataFrame) -> DataFrame:
    """How each team's published position moved across standings fetches."""
    snaps = _snapshots(standing_history, "team_id")
    return snaps.groupBy("league_code", "team_id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by("position", "fetched_at").alias("first_position"),
        F.max_by("position", "fetched_at").alias("latest_position"),
        F.min("position").alias("best_position"),
        F.max("position").alias("worst_position"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("latest_fetched_at"),
    )


def scorer_progress(scorer_history: DataFrame) -> DataFrame:
    """Each listed scorer's goals at the first and latest fetch, and the gain."""
    snaps = _snapshots(scorer_history, "player_id")
    out = snaps.groupBy("league_code", "player_id").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min_by("goals", "fetched_at").alias("first_goals"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.max_by("goals", "fetched_at").alias("last_goals"),
        F.max_by("player_name", "fetched_at").alias("player_name"),
    )
    return out.select(
        "league_code", "player_id", "player_name", "appearances", "first_fetched_at", "first_goals",
        "last_fetched_at", "last_goals", (F.col("last_goals") - F.col("first_goals")).alias("goal_gain"),
    )


def top_scorers_overall(scorer_entries: DataFrame, top: int = 20) -> DataFrame:
    """The `top` leading scorers over all competitions, ties at the cut included.

    Ranks come from counts per distinct goal tally (a table as small as the
    number of distinct tallies), so no single task has to sort all scorers.
    """
    first = Window.partitionBy("league_code", "player_id").orderBy("doc_id", "entry_index")
    candidates = (
        scorer_entries.where(F.col("goals").isNotNull())
        .withColumn("_rank", F.row_number().over(first))
        .where(F.col("_rank") == 1)
        .select("league_code", "player_id", "player_name", "team_name", F.col("goals").alias("total_goals"))
    )
    tallies = candidates.groupBy("total_goals").agg(F.count(F.lit(1)).alias("_n"))
    ranks = tallies.select(
        "total_goals",
        (F.sum("_n").over(Window.orderBy(F.col("total_goals").desc())) - F.col("_n") + 1).alias("rank"),
    ).where(F.col("rank") <= top)
    return candidates.join(ranks, "total_goals").select(
        F.col("rank").cast("bigint").alias("rank"), "league_code", "player_id", "player_name", "team_name", "total_goals"
    )


def standings_staleness(fixtures: DataFrame, competitions: DataFrame, usable_docs: DataFrame) -> DataFrame:
    """Per league, how far its current published table lags behind its results.

    `fixtures` are raw current fixtures; `usable_docs` has one row per usable
    standings document (doc_id, league_code, fetched_at). One row per league
    of kind LEAGUE with a finished fixture or a usable document:
    latest_result_kickoff (latest kickoff of a finished fixture),
    latest_standings_fetched_at, results_after_standings (finished fixtures
    kicking off after that fetch, which the published table cannot include;
    all of them when the league has no usable document) and stale_hours
    (latest kickoff minus latest fetch, in hours; null if either is missing).
    """
    finished = league_fixtures(fixtures, competitions).where(F.col("status") == "FINISHED").select(
        "league_code", kickoff_instant(F.col("date")).alias("kickoff")
    )
    fetches = league_fixtures(usable_docs, competitions).groupBy("league_code").agg(
        F.max("fetched_at").alias("latest_standings_fetched_at")
    )
    joined = finished.join(fetches, "league_code", "full_outer")
    after = F.col("kickoff").isNotNull() & (
        F.col("latest_standings_fetched_at").isNull() | (F.col("kickoff") > F.col("latest_standings_fetched_at"))
    )
    out = joined.groupBy("league_code").agg(
        F.max("kickoff").alias("latest_result_kickoff"),
        F.max("latest_standings_fetched_at").alias("latest_standings_fetched_at"),
        F.count_if(after).alias("results_after_standings"),
    )
    lag = (F.unix_micros("latest_result_kickoff") - F.unix_micros("latest_standings_fetched_at")) / 3_600_000_000
    return out.withColumn("stale_hours", lag.cast("double"))


# DuckDB SQL over the landed tables stating what the as-of standings hold.
STANDINGS_AS_OF_KICKOFF_SQL = fx.CURRENT_FIXTURES_CTE + ", " + st.CURRENT_STANDINGS_CTES + r"""
, usable AS (SELECT doc_id, league_code, fetched_at, j, ti FROM sd_total WHERE ti IS NOT NULL),
hist AS (
    SELECT u.doc_id, r.i AS entry_index,
           TRY_CAST(json_extract_string(u.j, '$.standings[' || u.ti || '].table[' || r.i || '].team.id') AS BIGINT)
               AS team_id,
           TRY_CAST(json_extract_string(u.j, '$.standings[' || u.ti || '].table[' || r.i || '].position') AS BIGINT)
               AS position,
           TRY_CAST(json_extract_string(u.j, '$.standings[' || u.ti || '].table[' || r.i || '].points') AS BIGINT)
               AS points
    FROM usable u,
         range(CAST(coalesce(json_array_length(u.j, '$.standings[' || u.ti || '].table'), 0) AS BIGINT)) r(i)
), entry AS (
    SELECT doc_id, team_id, arg_min(position, entry_index) AS position, arg_min(points, entry_index) AS points
    FROM hist WHERE team_id IS NOT NULL GROUP BY ALL
), games AS (
    SELECT fixture_id, league_code, home_team_id, away_team_id, TRY_CAST(date AS TIMESTAMPTZ) AS kickoff FROM raw
    WHERE regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
      AND league_code IN (SELECT code FROM competitions WHERE kind = 'LEAGUE')
), picked AS (
    SELECT g.*, (
        SELECT u.doc_id FROM usable u WHERE u.league_code = g.league_code AND u.fetched_at < g.kickoff
        ORDER BY u.fetched_at DESC, u.doc_id DESC LIMIT 1
    ) AS doc_id
    FROM games g
)
SELECT a.fixture_id, a.doc_id AS standings_doc_id, u.fetched_at AS standings_fetched_at,
       h.position AS home_position, h.points AS home_points, w.position AS away_position, w.points AS away_points
FROM picked a
LEFT JOIN usable u ON u.doc_id = a.doc_id
LEFT JOIN entry h ON h.doc_id = a.doc_id AND h.team_id = a.home_team_id
LEFT JOIN entry w ON w.doc_id = a.doc_id AND w.team_id = a.away_team_id
"""

"""League analytics over current match results: tables recomputed from
results, reconciliation with the provider, head-to-head records, streaks,
rolling form, rest days and competition profiles.

Per-team sequences (streaks, rolling points, rest days) are split by match
day (see `sequences`), so the busiest club never lands in one task;
per-competition profiles are grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import kickoff_instant
from touchline.operators import fixtures as fx
from touchline.operators import standings as st
from touchline.operators.sequences import run_lengths, with_previous

LEAGUE_KIND = "LEAGUE"
PLAYED_OR_SCHEDULED = ("FINISHED", "TIMED", "SCHEDULED")


def complete_results(finished: DataFrame) -> DataFrame:
    """Finished fixtures with both team ids and both goals present."""
    return finished.where(
        F.col("home_team_id").isNotNull() & F.col("away_team_id").isNotNull()
        & F.col("home_goals_fulltime").isNotNull() & F.col("away_goals_fulltime").isNotNull()
    )


def league_fixtures(fixtures: DataFrame, competitions: DataFrame) -> DataFrame:
    """Fixtures whose competition is of kind LEAGUE."""
    leagues = competitions.where(F.col("kind") == LEAGUE_KIND).select(F.col("code").alias("league_code"))
    return fixtures.join(leagues, "league_code", "left_semi")


def _both_sides(results: DataFrame) -> DataFrame:
    hg, ag = F.col("home_goals_fulltime"), F.col("away_goals_fulltime")
    home = F.struct(F.col("home_team_id").alias("team_id"), hg.alias("gf"), ag.alias("ga"))
    away = F.struct(F.col("away_team_id").alias("team_id"), ag.alias("gf"), hg.alias("ga"))
    return results.select("league_code", "fixture_id", "fixture_date", F.inline(F.array(home, away)))


def recompute_league_table(finished: DataFrame, competitions: DataFrame) -> DataFrame:
    """Every league's table rebuilt from complete finished results.

    Position orders a league's teams by points, goal difference and goals
    for (descending), then team id.
    """
    sides = _both_sides(complete_results(league_fixtures(finished, competitions)))
    gf, ga = F.col("gf"), F.col("ga")
    table = sides.groupBy("league_code", "team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(gf > ga).alias("won"),
        F.count_if(gf == ga).alias("drawn"),
        F.count_if(gf < ga).alias("lost"),
        F.sum(gf).alias("goals_for"),
        F.sum(ga).alias("goals_against"),
    )
    table = table.withColumn("goal_difference", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", 3 * F.col("won") + F.col("drawn")
    )
    w = Window.partitionBy("league_code").orderBy(
        F.col("points").desc(), F.col("goal_difference").desc(), F.col("goals_for").desc(), F.col("team_id").asc()
    )
    return table.select(
        "league_code", "team_id", F.row_number().over(w).cast("bigint").alias("position"),
        "played", "won", "drawn", "lost", "goals_for", "goals_against", "goal_difference", "points",
    )


def standings_reconciliation(feed_standings: DataFrame, results_table: DataFrame) -> DataFrame:
    """Teams where the provider's table and the recomputed table disagree.

    `feed_standings` holds one staged row per (league_code, team_id).
    """
    feed = feed_standings.select(
        "league_code", "team_id", F.lit(True).alias("in_feed"),
        F.col("matches_played").alias("feed_played"), F.col("points").alias("feed_points"),
        F.col("goals_for").alias("feed_goals_for"), F.col("goals_against").alias("feed_goals_against"),
    )
    res = results_table.select(
        "league_code", "team_id", F.lit(True).alias("in_results"),
        F.col("played").alias("results_played"), F.col("points").alias("results_points"),
        F.col("goals_for").alias("results_goals_for"), F.col("goals_against").alias("results_goals_against"),
    )
    joined = feed.join(res, ["league_code", "team_id"], "full_outer").select(
        "league_code", "team_id",
        F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
        F.coalesce("in_results", F.lit(False)).alias("in_results"),
        "feed_played", "results_played", "feed_points", "results_points",
        "feed_goals_for", "results_goals_for", "feed_goals_against", "results_goals_against",
    )
    differs = [
        ~F.col(f"feed_{m}").eqNullSafe(F.col(f"results_{m}")) for m in ("played", "points", "goals_for", "goals_against")
    ]
    cond = ~F.col("in_feed") | ~F.col("in_results")
    for d in differs:
        cond = cond | d
    return joined.where(cond)


def head_to_head(finished: DataFrame) -> DataFrame:
    """Record of every pair of teams that met, regardless of venue."""
    rows = complete_results(finished).where(F.col("home_team_id") != F.col("away_team_id"))
    home_is_a = F.col("home_team_id") < F.col("away_team_id")
    hg, ag = F.col("home_goals_fulltime"), F.col("away_goals_fulltime")
    a_goals = F.when(home_is_a, hg).otherwise(ag)
    b_goals = F.when(home_is_a, ag).otherwise(hg)
    return (
        rows.select(
            F.least("home_team_id", "away_team_id").alias("team_a"),
            F.greatest("home_team_id", "away_team_id").alias("team_b"),
            a_goals.alias("ag"), b_goals.alias("bg"), "fixture_date",
        )
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("ag") > F.col("bg")).alias("team_a_wins"),
            F.count_if(F.col("ag") < F.col("bg")).alias("team_b_wins"),
            F.count_if(F.col("ag") == F.col("bg")).alias("draws"),
            F.sum("ag").alias("team_a_goals"),
            F.sum("bg").alias("team_b_goals"),
            F.max("fixture_date").alias("last_meeting"),
        )
    )


def longest_streaks(results: DataFrame) -> DataFrame:
    """Longest winning and unbeaten runs per team, and the run it is on now.

    Matches run oldest to newest by date (nulls oldest), then fixture id.
    Runs are found per (team, day) and folded over the team's days, so the
    busiest club's matches are not gathered into one task.
    """
    rows = results.where(F.col("team_id").isNotNull())
    return run_lengths(rows, "team_id", "fixture_date", "fixture_id")


def rolling_points_form(finished: DataFrame, window: int = 5) -> DataFrame:
    """Points per finished match and over the team's last `window` matches."""
    rows = finished.where(~F.coalesce(F.col("home_team_id") == F.col("away_team_id"), F.lit(False)))
    hg, ag = F.col("home_goals_fulltime"), F.col("away_goals_fulltime")
    home = F.struct(F.col("home_team_id").alias("team_id"), hg.alias("gf"), ag.alias("ga"))
    away = F.struct(F.col("away_team_id").alias("team_id"), ag.alias("gf"), hg.alias("ga"))
    sides = rows.select("fixture_id", "fixture_date", F.inline(F.array(home, away))).where(
        F.col("team_id").isNotNull()
    )
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") < F.col("ga"), 0).otherwise(1).cast("bigint")
    sides = with_previous(sides.withColumn("points", points), "team_id", "fixture_date", "fixture_id", ["points"],
                          window - 1)
    earlier = F.col("_previous")
    return sides.select(
        "team_id", "fixture_id", "fixture_date", "points",
        (F.size(earlier) + 1).cast("bigint").alias("window_matches"),
        (F.col("points") + F.aggregate(earlier, F.lit(0).cast("bigint"), lambda acc, p: acc + p["points"])).alias(
            "window_points"
        ),
    )


def rest_days_between_matches(fixtures: DataFrame) -> DataFrame:
    """Days since each team's previous played or scheduled match."""
    rows = fixtures.where(
        F.col("fixture_status").isin(list(PLAYED_OR_SCHEDULED))
        & F.col("fixture_date").isNotNull()
        & ~F.coalesce(F.col("home_team_id") == F.col("away_team_id"), F.lit(False))
    )
    sides = rows.select(
        "fixture_id", "fixture_date", "fixture_status",
        F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"),
    ).where(F.col("team_id").isNotNull())
    sides = with_previous(sides, "team_id", "fixture_date", "fixture_id", ["fixture_date"], 1)
    return sides.select(
        "team_id", "fixture_id", "fixture_date", "fixture_status",
        F.date_diff(F.col("fixture_date"), F.get(F.col("_previous"), 0)["fixture_date"]).alias("rest_days"),
    )


def home_advantage_by_league(finished: DataFrame) -> DataFrame:
    """Result shares and average goals of home and away sides per competition."""
    rows = finished.where(F.col("home_goals_fulltime").isNotNull() & F.col("away_goals_fulltime").isNotNull())
    hg, ag = F.col("home_goals_fulltime"), F.col("away_goals_fulltime")
    out = rows.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(hg > ag).alias("home_wins"),
        F.count_if(hg == ag).alias("draws"),
        F.count_if(hg < ag).alias("away_wins"),
        F.avg(hg.cast("double")).alias("avg_home_goals"),
        F.avg(ag.cast("double")).alias("avg_away_goals"),
    )
    return out.select(
        "league_code", "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / F.col("matches")).alias("home_win_share"),
        "avg_home_goals", "avg_away_goals",
        (F.col("avg_home_goals") - F.col("avg_away_goals")).alias("goal_edge"),
    )


def scoreline_frequency(finished: DataFrame) -> DataFrame:
    """How often each full-time scoreline occurs per competition, with its share."""
    rows = finished.where(F.col("home_goals_fulltime").isNotNull() & F.col("away_goals_fulltime").isNotNull())
    counts = rows.groupBy(
        "league_code", F.col("home_goals_fulltime").alias("home_goals"), F.col("away_goals_fulltime").alias("away_goals")
    ).agg(F.count(F.lit(1)).alias("matches"))
    totals = counts.groupBy("league_code").agg(F.sum("matches").alias("_total"))
    return counts.join(totals, "league_code").select(
        "league_code", "home_goals", "away_goals", "matches", (F.col("matches") / F.col("_total")).alias("share")
    )


def clean_sheets_and_btts(results: DataFrame) -> DataFrame:
    """Clean sheets, failures to score, both-scored and over-2.5 counts per team."""
    rows = results.where(
        F.col("team_id").isNotNull() & F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()
    )
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(ga == 0).alias("clean_sheets"),
        F.count_if(gf == 0).alias("failed_to_score"),
        F.count_if((gf > 0) & (ga > 0)).alias("both_scored"),
        F.count_if(gf + ga >= 3).alias("over_2_5"),
    )


def kickoff_hour_profile(raw_fixtures: DataFrame) -> DataFrame:
    """Current fixtures per competition and UTC kickoff hour."""
    kickoff = kickoff_instant(F.col("date"))
    seconds = F.unix_seconds(kickoff)
    hour = F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")
    return (
        raw_fixtures.where(kickoff.isNotNull())
        .groupBy("league_code", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("fixtures"))
    )


def upcoming_opponent_difficulty(team_mart: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Upcoming fixtures per mart team and the table strength of its opponents.

    A team's opponent row is its mart row with the lowest position, then
    the lowest league code.
    """
    best = Window.partitionBy("team_id").orderBy(
        F.col("position").asc_nulls_last(), F.col("league_code").asc_nulls_last()
    )
    opponent_rows = (
        team_mart.where(F.col("team_id").isNotNull())
        .withColumn("_rank", F.row_number().over(best))
        .where(F.col("_rank") == 1)
        .select(F.col("team_id").alias("opponent_id"), F.col("position").alias("opponent_position"), F.lit(True).alias("_rated"))
    )
    sides = upcoming.select(
        "fixture_id",
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opponent_id")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opponent_id")),
            )
        ),
    ).where(F.col("team_id").isNotNull()).dropDuplicates(["team_id", "fixture_id"])
    # Counted per pair first: the busiest club is then one row for each team that meets it.
    pairs = sides.groupBy("team_id", "opponent_id").agg(F.count(F.lit(1)).alias("_n"))
    rated = pairs.join(opponent_rows, "opponent_id", "left")
    n, position = F.col("_n"), F.col("opponent_position")
    placed = F.sum(F.when(position.isNotNull(), n))
    per_team = rated.groupBy("team_id").agg(
        F.sum(n).alias("upcoming"),
        F.sum(F.when(F.col("_rated"), n)).alias("rated"),
        (F.sum(position * n).cast("double") / placed).alias("avg_opponent_position"),
        F.sum(F.when(position <= 4, n)).alias("top_four_opponents"),
    )
    teams = team_mart.select("league_code", "team_id")
    return teams.join(per_team, "team_id", "left").select(
        "league_code", "team_id",
        F.coalesce("upcoming", F.lit(0)).cast("bigint").alias("upcoming"),
        F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
        "avg_opponent_position",
        F.coalesce("top_four_opponents", F.lit(0)).cast("bigint").alias("top_four_opponents"),
    )


# DuckDB SQL over the landed tables stating what the league analytics return.
_COMPLETE = """, complete AS (
    SELECT * FROM finished WHERE home_team_id IS NOT NULL AND away_team_id IS NOT NULL
        AND home_goals_fulltime IS NOT NULL AND away_goals_fulltime IS NOT NULL
)
"""

_RESULTS_TABLE_CTES = _COMPLETE + """
, sides AS (
    SELECT league_code, home_team_id AS team_id, home_goals_fulltime AS gf, away_goals_fulltime AS ga FROM complete
    UNION ALL
    SELECT league_code, away_team_id, away_goals_fulltime, home_goals_fulltime FROM complete
), t AS (
    SELECT league_code, team_id, count(*) AS played, count(CASE WHEN gf > ga THEN 1 END) AS won,
           count(CASE WHEN gf = ga THEN 1 END) AS drawn, count(CASE WHEN gf < ga THEN 1 END) AS lost,
           CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
    FROM sides WHERE league_code IN (SELECT code FROM competitions WHERE kind = 'LEAGUE')
    GROUP BY ALL
), results_table AS (
    SELECT league_code, team_id,
           row_number() OVER (PARTITION BY league_code ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC,
                                                                goals_for DESC, team_id) AS position,
           played, won, drawn, lost, goals_for, goals_against, goals_for - goals_against AS goal_difference,
           3 * won + drawn AS points
    FROM t
)
"""

RECOMPUTE_LEAGUE_TABLE_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_TABLE_CTES + "SELECT * FROM results_table"

STANDINGS_RECONCILIATION_SQL = fx.CURRENT_FIXTURES_CTE + _RESULTS_TABLE_CTES + ", " + st.CURRENT_STANDINGS_CTES + """
, feed AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_code, team_id ORDER BY entry_index) AS n
        FROM current_standings
    ) WHERE n = 1
), pairs AS (
    SELECT coalesce(f.league_code, r.league_code) AS league_code, coalesce(f.team_id, r.team_id) AS team_id,
           f.league_code IS NOT NULL AS in_feed, r.league_code IS NOT NULL AS in_results,
           f.played_games AS feed_played, r.played AS results_played, f.points AS feed_points,
           r.points AS results_points, f.goals_for AS feed_goals_for, r.goals_for AS results_goals_for,
           f.goals_against AS feed_goals_against, r.goals_against AS results_goals_against
    FROM feed f FULL OUTER JOIN results_table r ON f.league_code = r.league_code AND f.team_id = r.team_id
)
SELECT * FROM pairs
WHERE NOT in_feed OR NOT in_results
   OR feed_played IS DISTINCT FROM results_played OR feed_points IS DISTINCT FROM results_points
   OR feed_goals_for IS DISTINCT FROM results_goals_for OR feed_goals_against IS DISTINCT FROM results_goals_against
"""

HEAD_TO_HEAD_SQL = fx.CURRENT_FIXTURES_CTE + _COMPLETE + """
, p AS (
    SELECT least(home_team_id, away_team_id) AS team_a, greatest(home_team_id, away_team_id) AS team_b,
           CASE WHEN home_team_id < away_team_id THEN home_goals_fulltime ELSE away_goals_fulltime END AS ag,
           CASE WHEN home_team_id < away_team_id THEN away_goals_fulltime ELSE home_goals_fulltime END AS bg,
           fixture_date
    FROM complete WHERE home_team_id <> away_team_id
)
SELECT team_a, team_b, count(*) AS matches, count(CASE WHEN ag > bg THEN 1 END) AS team_a_wins,
       count(CASE WHEN ag < bg THEN 1 END) AS team_b_wins, count(CASE WHEN ag = bg THEN 1 END) AS draws,
       CAST(sum(ag) AS BIGINT) AS team_a_goals, CAST(sum(bg) AS BIGINT) AS team_b_goals,
       max(fixture_date) AS last_meeting
FROM p GROUP BY ALL
"""

HOME_ADVANTAGE_BY_LEAGUE_SQL = fx.CURRENT_FIXTURES_CTE + """
, s AS (
    SELECT league_code, count(*) AS matches,
           count(CASE WHEN home_goals_fulltime > away_goals_fulltime THEN 1 END) AS home_wins,
           count(CASE WHEN home_goals_fulltime = away_goals_fulltime THEN 1 END) AS draws,
           count(CASE WHEN home_goals_fulltime < away_goals_fulltime THEN 1 END) AS away_wins,
           avg(home_goals_fulltime) AS avg_home_goals, avg(away_goals_fulltime) AS avg_away_goals
    FROM finished WHERE home_goals_fulltime IS NOT NULL AND away_goals_fulltime IS NOT NULL GROUP BY ALL
)
SELECT league_code, matches, home_wins, draws, away_wins, home_wins / matches AS home_win_share,
       avg_home_goals, avg_away_goals, avg_home_goals - avg_away_goals AS goal_edge
FROM s
"""

SCORELINE_FREQUENCY_SQL = fx.CURRENT_FIXTURES_CTE + """
, c AS (
    SELECT league_code, home_goals_fulltime AS home_goals, away_goals_fulltime AS away_goals, count(*) AS matches
    FROM finished WHERE home_goals_fulltime IS NOT NULL AND away_goals_fulltime IS NOT NULL GROUP BY ALL
)
SELECT league_code, home_goals, away_goals, matches,
       matches / sum(matches) OVER (PARTITION BY league_code) AS share
FROM c
"""

CLEAN_SHEETS_AND_BTTS_SQL = fx.CURRENT_FIXTURES_CTE + """
, r AS (
    SELECT home_team_id AS team_id, home_goals_fulltime AS gf, away_goals_fulltime AS ga FROM finished
    UNION ALL
    SELECT away_team_id, away_goals_fulltime, home_goals_fulltime FROM finished
)
SELECT team_id, count(*) AS matches, count(CASE WHEN ga = 0 THEN 1 END) AS clean_sheets,
       count(CASE WHEN gf = 0 THEN 1 END) AS failed_to_score,
       count(CASE WHEN gf > 0 AND ga > 0 THEN 1 END) AS both_scored,
       count(CASE WHEN gf + ga >= 3 THEN 1 END) AS over_2_5
FROM r WHERE team_id IS NOT NULL AND gf IS NOT NULL AND ga IS NOT NULL GROUP BY team_id
"""

KICKOFF_HOUR_PROFILE_SQL = fx.CURRENT_FIXTURES_CTE + r"""
, k AS (
    SELECT league_code, epoch(TRY_CAST(date AS TIMESTAMPTZ)) AS s FROM raw
    WHERE regexp_matches(date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
)
SELECT league_code, CAST(floor((s - 86400 * floor(s / 86400)) / 3600) AS INTEGER) AS hour, count(*) AS fixtures
FROM k GROUP BY ALL
"""

REST_DAYS_BETWEEN_MATCHES_SQL = fx.CURRENT_FIXTURES_CTE + """
, f AS (
    SELECT * FROM stg WHERE fixture_status IN ('FINISHED', 'TIMED', 'SCHEDULED') AND fixture_date IS NOT NULL
        AND (home_team_id IS NULL OR away_team_id IS NULL OR home_team_id <> away_team_id)
), s AS (
    SELECT home_team_id AS team_id, fixture_id, fixture_date, fixture_status FROM f
    UNION ALL
    SELECT away_team_id, fixture_id, fixture_date, fixture_status FROM f
)
SELECT team_id, fixture_id, fixture_date, fixture_status,
       CAST(fixture_date - lag(fixture_date) OVER (PARTITION BY team_id ORDER BY fixture_date, fixture_id) AS INTEGER)
           AS rest_days
FROM s WHERE team_id IS NOT NULL
"""

ROLLING_POINTS_FORM_SQL = fx.CURRENT_FIXTURES_CTE + """
, f AS (
    SELECT * FROM finished WHERE home_team_id IS NULL OR away_team_id IS NULL OR home_team_id <> away_team_id
), s AS (
    SELECT home_team_id AS team_id, fixture_id, fixture_date, home_goals_fulltime AS gf, away_goals_fulltime AS ga
    FROM f
    UNION ALL
    SELECT away_team_id, fixture_id, fixture_date, away_goals_fulltime, home_goals_fulltime FROM f
), p AS (
    SELECT team_id, fixture_id, fixture_date,
           CAST(CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 ELSE 1 END AS BIGINT) AS points
    FROM s WHERE team_id IS NOT NULL
)
SELECT team_id, fixture_id, fixture_date, points,
       count(*) OVER w AS window_matches, CAST(sum(points) OVER w AS BIGINT) AS window_points
FROM p
WINDOW w AS (PARTITION BY team_id ORDER BY fixture_date ASC NULLS FIRST, fixture_id
             ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

"""Feed audits: repeated deliveries, invalid rows and documents, name
variants, score corrections, late results, status changes and postponements.

All of them work on the whole fetch history. Per-match questions are
windows or aggregates keyed by the match id, which spreads evenly however
skewed teams or competitions are; per-status and per-competition counts are
grouped aggregates with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import kickoff_instant, season_year
from touchline.functions.text import normalized_name
from touchline.operators import fixtures as fx
from touchline.operators import standings as st
from touchline.operators.fixtures import flatten_matches

# Every status the match feed may carry.
KNOWN_STATUSES = (
    "SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "FINISHED", "SUSPENDED", "POSTPONED", "CANCELLED", "AWARDED",
)

LATE_RESULT_LAG_HOURS = 48
MICROS_PER_HOUR = 3_600_000_000


def distinct_fetches(feed: DataFrame) -> DataFrame:
    """Flat feed rows with exact repeats collapsed: one row per (fixture_id, fetched_at).

    Rows equal in (id, fetched_at) are copies of one fetched object.
    """
    return flatten_matches(feed).dropDuplicates(["fixture_id", "fetched_at"])


def duplicate_feed_records(feed: DataFrame) -> DataFrame:
    """Match objects delivered more than once by the same fetch."""
    return (
        feed.groupBy(F.col("id").alias("fixture_id"), "fetched_at")
        .agg(F.first("league_code").alias("league_code"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("fixture_id", "league_code", "fetched_at", "copies")
    )


def invalid_match_reasons(feed: DataFrame) -> DataFrame:
    """Every fetched match row with an array of the rules it breaks (maybe empty).

    Columns: the flat match columns plus `reasons`.
    """
    rows = feed.select(
        "*",
        kickoff_instant(F.col("utc_date")).alias("_kickoff"),
        season_year(F.col("season.start_date")).alias("_season"),
    )
    hg, ag = F.col("score.full_time.home"), F.col("score.full_time.away")
    hid, aid = F.col("home_team.id"), F.col("away_team.id")
    status = F.col("status")
    finished = status == "FINISHED"
    checks = [
        ("bad_kickoff", F.col("_kickoff").isNull()),
        ("bad_season", F.col("_season").isNull()),
        ("unknown_status", status.isNull() | ~status.isin(list(KNOWN_STATUSES))),
        ("same_team", hid.isNotNull() & aid.isNotNull() & (hid == aid)),
        ("finished_without_score", finished & (hg.isNull() | ag.isNull())),
        ("score_before_play", status.isin("SCHEDULED", "TIMED") & (hg.isNotNull() | ag.isNotNull())),
        ("negative_goals", (hg < 0) | (ag < 0)),
        ("undecided_finished", finished & (hid.isNull() | aid.isNull())),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda r: r.isNotNull(),
    )
    return rows.withColumn("reasons", reasons).drop("_kickoff", "_season")


def quarantined_matches(checked: DataFrame) -> DataFrame:
    """One row per distinct (fixture_id, fetched_at, reason) of the invalid rows."""
    return (
        checked.where(F.size("reasons") > 0)
        .select(
            F.col("id").alias("fixture_id"), "fetched_at", F.explode("reasons").alias("reason"), "league_code", "status"
        )
        .dropDuplicates(["fixture_id", "fetched_at", "reason"])
    )


def valid_matches(checked: DataFrame) -> DataFrame:
    """The feed rows that break no rule, in the landed feed's shape."""
    return checked.where(F.size("reasons") == 0).drop("reasons")


def invalid_feed_documents(standing_documents: DataFrame, scorer_documents: DataFrame) -> DataFrame:
    """Unusable standings and scorers documents with the first reason that applies."""
    cols = ["doc_id", "league_code", "fetched_at", "http_status", "reason"]
    standings = standing_documents.where(F.col("reason").isNotNull()).select(F.lit("standings").alias("feed"), *cols)
    scorers = scorer_documents.where(F.col("reason").isNotNull()).select(F.lit("scorers").alias("feed"), *cols)
    return standings.unionByName(scorers)


def team_name_variants(feed: DataFrame) -> DataFrame:
    """Teams fetched under several exact names, and how many remain after normalizing.

    Names are first reduced to distinct (team_id, name) pairs, so the Python
    normalization runs once per distinct spelling rather than once per row.
    """
    sides = feed.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team.id").alias("team_id"), F.col("home_team.name").alias("name")),
                F.struct(F.col("away_team.id").alias("team_id"), F.col("away_team.name").alias("name")),
            )
        )
    )
    names = sides.where(F.col("team_id").isNotNull() & F.col("name").isNotNull()).distinct()
    return (
        names.withColumn("_normal", normalized_name(F.col("name")))
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("exact_names"),
            F.count_distinct("_normal").alias("normalized_names"),
        )
        .where(F.col("exact_names") >= 2)
    )


def score_corrections(feed: DataFrame) -> DataFrame:
    """Finished matches whose full-time score changed between fetches."""
    rows = distinct_fetches(feed).where(
        (F.col("status") == "FINISHED") & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    by_fetch = Window.partitionBy("fixture_id").orderBy("fetched_at")
    prev_home = F.lag("home_goals").over(by_fetch)
    prev_away = F.lag("away_goals").over(by_fetch)
    changed = rows.withColumn(
        "_changed",
        (prev_home.isNotNull() & ((prev_home != F.col("home_goals")) | (prev_away != F.col("away_goals")))).cast("int"),
    )
    first = F.struct("fetched_at", "home_goals", "away_goals")
    return (
        changed.groupBy("fixture_id")
        .agg(
            F.min_by(first, F.col("fetched_at")).alias("_first"),
            F.max_by(F.struct("fetched_at", "home_goals", "away_goals", "league_code"), F.col("fetched_at")).alias("_last"),
            F.sum("_changed").cast("bigint").alias("changes"),
        )
        .where(F.col("changes") > 0)
        .select(
            "fixture_id",
            F.col("_last.league_code").alias("league_code"),
            F.col("_first.home_goals").alias("first_home"),
            F.col("_first.away_goals").alias("first_away"),
            F.col("_last.home_goals").alias("final_home"),
            F.col("_last.away_goals").alias("final_away"),
            "changes",
            F.col("_first.fetched_at").alias("first_fetched_at"),
            F.col("_last.fetched_at").alias("last_fetched_at"),
        )
    )


def late_arriving_results(feed: DataFrame, lag_hours: int = LATE_RESULT_LAG_HOURS) -> DataFrame:
    """Matches whose first final result arrived more than `lag_hours` after kickoff."""
    finished = feed.where(F.col("status") == "FINISHED").select(
        F.col("id").alias("fixture_id"), "fetched_at", "league_code", "utc_date"
    )
    first = finished.groupBy("fixture_id").agg(
        F.min_by(F.struct("fetched_at", "league_code", "utc_date"), F.col("fetched_at")).alias("_first")
    )
    rows = first.select(
        "fixture_id",
        F.col("_first.league_code").alias("league_code"),
        kickoff_instant(F.col("_first.utc_date")).alias("kickoff"),
        F.col("_first.fetched_at").alias("first_result_at"),
    ).where(F.col("kickoff").isNotNull())
    delay = (F.unix_micros("first_result_at") - F.unix_micros("kickoff")) / MICROS_PER_HOUR
    return rows.where(delay > lag_hours).withColumn("delay_hours", delay.cast("double"))


def status_transitions(feed: DataFrame) -> DataFrame:
    """Counts of consecutive (from_status, to_status) pairs per match history."""
    rows = feed.select(F.col("id").alias("fixture_id"), "fetched_at", "status").dropDuplicates(
        ["fixture_id", "fetched_at"]
    )
    w = Window.partitionBy("fixture_id").orderBy("fetched_at")
    pairs = rows.select(
        "fixture_id",
        F.lag("status").over(w).alias("from_status"),
        F.col("status").alias("to_status"),
        F.row_number().over(w).alias("_n"),
    ).where(F.col("_n") > 1)
    per_fixture = pairs.groupBy("from_status", "to_status", "fixture_id").agg(F.count(F.lit(1)).alias("_pairs"))
    return per_fixture.groupBy("from_status", "to_status").agg(
        F.sum("_pairs").cast("bigint").alias("transitions"), F.count(F.lit(1)).alias("fixtures")
    )


def postponement_report(feed: DataFrame) -> DataFrame:
    """Per competition of the latest row: matches ever postponed and their outcome."""
    per_match = feed.groupBy(F.col("id").alias("fixture_id")).agg(
        F.max((F.col("status") == "POSTPONED").cast("int")).alias("_postponed"),
        F.max_by(F.struct("status", "league_code"), F.col("fetched_at")).alias("_latest"),
    )
    postponed = per_match.where(F.col("_postponed") == 1).select(
        F.col("_latest.league_code").alias("league_code"), F.col("_latest.status").alias("status")
    )
    s = F.col("status")
    pending = s.isin("SCHEDULED", "TIMED")
    played = s == "FINISHED"
    still = s == "POSTPONED"
    return postponed.groupBy("league_code").agg(
        F.count(F.lit(1)).alias("postponed"),
        F.count_if(pending).alias("rescheduled_pending"),
        F.count_if(played).alias("played_later"),
        F.count_if(still).alias("still_postponed"),
        F.count_if(~(pending | played | still) | s.isNull()).alias("other"),
    )


def venue_stats_fanout(standings: DataFrame, home_stats: DataFrame, away_stats: DataFrame) -> DataFrame:
    """Standings teams whose home or away record splits into several groups."""
    teams = standings.select("league_code", "team_id").distinct()
    home = home_stats.groupBy("league_code", F.col("home_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("home_groups")
    )
    away = away_stats.groupBy("league_code", F.col("away_team_id").alias("team_id")).agg(
        F.count(F.lit(1)).alias("away_groups")
    )
    joined = teams.join(home, ["league_code", "team_id"], "left").join(away, ["league_code", "team_id"], "left")
    return joined.select(
        "league_code",
        "team_id",
        F.coalesce("home_groups", F.lit(0)).cast("bigint").alias("home_groups"),
        F.coalesce("away_groups", F.lit(0)).cast("bigint").alias("away_groups"),
    ).where((F.col("home_groups") > 1) | (F.col("away_groups") > 1))


# DuckDB SQL over the landed tables stating what the feed audits return.
DUPLICATE_FEED_RECORDS_SQL = """
SELECT id AS fixture_id, any_value(league_code) AS league_code, fetched_at, count(*) AS copies
FROM match_feed GROUP BY id, fetched_at HAVING count(*) > 1
"""

STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (id, fetched_at) id, fetched_at, status FROM match_feed),
p AS (
    SELECT id, lag(status) OVER (PARTITION BY id ORDER BY fetched_at) AS from_status, status AS to_status,
           row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS n
    FROM d
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT id) AS fixtures
FROM p WHERE n > 1 GROUP BY ALL
"""

POSTPONEMENT_REPORT_SQL = """
WITH m AS (
    SELECT id, max(CASE WHEN status = 'POSTPONED' THEN 1 ELSE 0 END) AS postponed,
           arg_max(status, fetched_at) AS status, arg_max(league_code, fetched_at) AS league_code
    FROM match_feed GROUP BY id
)
SELECT league_code, count(*) AS postponed,
       count(CASE WHEN status IN ('SCHEDULED', 'TIMED') THEN 1 END) AS rescheduled_pending,
       count(CASE WHEN status = 'FINISHED' THEN 1 END) AS played_later,
       count(CASE WHEN status = 'POSTPONED' THEN 1 END) AS still_postponed,
       count(CASE WHEN status IS NULL OR status NOT IN ('SCHEDULED', 'TIMED', 'FINISHED', 'POSTPONED')
                  THEN 1 END) AS other
FROM m WHERE postponed = 1 GROUP BY league_code
"""

SCORE_CORRECTIONS_SQL = """
WITH d AS (
    SELECT DISTINCT ON (id, fetched_at) id, fetched_at, league_code, score.full_time.home AS h,
           score.full_time.away AS a
    FROM match_feed
    WHERE status = 'FINISHED' AND score.full_time.home IS NOT NULL AND score.full_time.away IS NOT NULL
), c AS (
    SELECT *, CASE WHEN lag(h) OVER w IS NOT NULL AND (lag(h) OVER w <> h OR lag(a) OVER w <> a) THEN 1 ELSE 0 END
              AS changed
    FROM d WINDOW w AS (PARTITION BY id ORDER BY fetched_at)
)
SELECT id AS fixture_id, arg_max(league_code, fetched_at) AS league_code,
       arg_min(h, fetched_at) AS first_home, arg_min(a, fetched_at) AS first_away,
       arg_max(h, fetched_at) AS final_home, arg_max(a, fetched_at) AS final_away,
       CAST(sum(changed) AS BIGINT) AS changes, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM c GROUP BY id HAVING sum(changed) > 0
"""

LATE_ARRIVING_RESULTS_SQL = r"""
WITH f AS (
    SELECT id, arg_min(league_code, fetched_at) AS league_code, arg_min(utc_date, fetched_at) AS utc_date,
           min(fetched_at) AS first_result_at
    FROM match_feed WHERE status = 'FINISHED' GROUP BY id
), k AS (
    SELECT *, TRY_CAST(utc_date AS TIMESTAMPTZ) AS kickoff FROM f
    WHERE regexp_matches(utc_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
)
SELECT id AS fixture_id, league_code, kickoff, first_result_at,
       (epoch(first_result_at) - epoch(kickoff)) / 3600.0 AS delay_hours
FROM k WHERE epoch(first_result_at) - epoch(kickoff) > 48 * 3600
"""

QUARANTINE_INVALID_MATCHES_SQL = r"""
WITH r AS (
    SELECT id, fetched_at, league_code, status, utc_date, season, home_team.id AS h, away_team.id AS a,
           score.full_time.home AS hg, score.full_time.away AS ag
    FROM match_feed
), reasons AS (
    SELECT id, fetched_at, league_code, status, 'bad_kickoff' AS reason FROM r
    WHERE utc_date IS NULL
       OR NOT regexp_matches(utc_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$')
       OR TRY_CAST(utc_date AS TIMESTAMPTZ) IS NULL
    UNION ALL SELECT id, fetched_at, league_code, status, 'bad_season' FROM r
    WHERE season IS NULL OR season.start_date IS NULL
       OR NOT regexp_matches(substr(season.start_date, 1, 4), '^[0-9]{4}$')
    UNION ALL SELECT id, fetched_at, league_code, status, 'unknown_status' FROM r
    WHERE status IS NULL OR status NOT IN ('SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'SUSPENDED',
                                           'POSTPONED', 'CANCELLED', 'AWARDED')
    UNION ALL SELECT id, fetched_at, league_code, status, 'same_team' FROM r WHERE h IS NOT NULL AND h = a
    UNION ALL SELECT id, fetched_at, league_code, status, 'finished_without_score' FROM r
    WHERE status = 'FINISHED' AND (hg IS NULL OR ag IS NULL)
    UNION ALL SELECT id, fetched_at, league_code, status, 'score_before_play' FROM r
    WHERE status IN ('SCHEDULED', 'TIMED') AND (hg IS NOT NULL OR ag IS NOT NULL)
    UNION ALL SELECT id, fetched_at, league_code, status, 'negative_goals' FROM r WHERE hg < 0 OR ag < 0
    UNION ALL SELECT id, fetched_at, league_code, status, 'undecided_finished' FROM r
    WHERE status = 'FINISHED' AND (h IS NULL OR a IS NULL)
)
SELECT DISTINCT id AS fixture_id, fetched_at, reason, league_code, status FROM reasons
"""

TEAM_NAME_VARIANTS_SQL = r"""
WITH s AS (
    SELECT DISTINCT team_id, name FROM (
        SELECT home_team.id AS team_id, home_team.name AS name FROM match_feed
        UNION ALL SELECT away_team.id, away_team.name FROM match_feed
    ) WHERE team_id IS NOT NULL AND name IS NOT NULL
)
SELECT team_id, count(*) AS exact_names,
       count(DISTINCT lower(regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g'))) AS normalized_names
FROM s GROUP BY team_id HAVING count(*) >= 2
"""

VENUE_STATS_FANOUT_SQL = fx.CURRENT_FIXTURES_CTE + ", " + st.CURRENT_STANDINGS_CTES + """
, home AS (
    SELECT league_code, home_team_id AS team_id, count(*) AS home_groups FROM (
        SELECT DISTINCT league_code, league_name, home_team_id, home_team_name, season FROM finished
    ) GROUP BY ALL
), away AS (
    SELECT league_code, away_team_id AS team_id, count(*) AS away_groups FROM (
        SELECT DISTINCT league_code, league_name, away_team_id, away_team_name, season FROM finished
    ) GROUP BY ALL
), teams AS (SELECT DISTINCT league_code, team_id FROM current_standings)
SELECT t.league_code, t.team_id, coalesce(h.home_groups, 0) AS home_groups, coalesce(a.away_groups, 0) AS away_groups
FROM teams t
LEFT JOIN home h ON h.league_code = t.league_code AND h.team_id = t.team_id
LEFT JOIN away a ON a.league_code = t.league_code AND a.team_id = t.team_id
WHERE coalesce(h.home_groups, 0) > 1 OR coalesce(a.away_groups, 0) > 1
"""

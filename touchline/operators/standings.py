"""Raw and staged standings and top scorers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.documents import (
    latest_usable,
    scorer_documents,
    scorer_entries,
    standing_documents,
    standing_entries,
)

RAW_STANDING_COLUMNS = [
    "league_code", "league_name", "season", "position", "team_id", "team_name", "played_games", "won",
    "draw", "lost", "points", "goals_for", "goals_against", "goal_difference", "team_crest_url",
]

RAW_SCORER_COLUMNS = [
    "league_code", "league_name", "season", "player_id", "player_name", "team_id", "team_name",
    "goals", "assists", "penalties",
]


def current_standing_entries(standing_docs: DataFrame, competitions: DataFrame) -> DataFrame:
    """Entries of each league's current TOTAL table, with doc_id and entry_index."""
    return standing_entries(latest_usable(standing_documents(standing_docs)), competitions)


def raw_standings(standing_docs: DataFrame, competitions: DataFrame) -> DataFrame:
    """The raw standings table: one row per team of each league's current TOTAL table."""
    return current_standing_entries(standing_docs, competitions).select(*RAW_STANDING_COLUMNS)


def current_scorer_entries(scorer_docs: DataFrame) -> DataFrame:
    """Elements of each competition's current scorers document, with doc_id and entry_index."""
    return scorer_entries(latest_usable(scorer_documents(scorer_docs)))


def raw_scorers(scorer_docs: DataFrame) -> DataFrame:
    """The raw top-scorers table, absent counts 0 and JSON nulls kept null."""
    return current_scorer_entries(scorer_docs).select(*RAW_SCORER_COLUMNS)


def stage_standings(raw: DataFrame) -> DataFrame:
    """Staged standings: raw rows with staging names. Extra columns are kept
    at the end (entry_index lets the marts take a team's first entry)."""
    renames = {"played_games": "matches_played", "won": "matches_won", "draw": "matches_draw", "lost": "matches_lost"}
    cols = [
        "league_code", "league_name", "season", "position", "team_id", "team_name", "team_crest_url",
        "played_games", "won", "draw", "lost", "points", "goals_for", "goals_against", "goal_difference",
    ]
    extra = [c for c in raw.columns if c not in cols]
    return raw.select(*[F.col(c).alias(renames.get(c, c)) for c in cols], *extra)


STAGED_STANDING_COLUMNS = [
    "league_code", "league_name", "season", "position", "team_id", "team_name", "team_crest_url",
    "matches_played", "matches_won", "matches_draw", "matches_lost", "points", "goals_for",
    "goals_against", "goal_difference",
]


def stage_scorers(raw: DataFrame) -> DataFrame:
    """Staged scorers: goal, assist and penalty counts renamed to totals."""
    renames = {"goals": "total_goals", "assists": "total_assists", "penalties": "total_penalties"}
    return raw.select(*[F.col(c).alias(renames.get(c, c)) for c in raw.columns])


STAGED_SCORER_COLUMNS = [
    "league_code", "league_name", "season", "player_id", "player_name", "team_id", "team_name",
    "total_goals", "total_assists", "total_penalties",
]


def first_entry_per_team(standings: DataFrame) -> DataFrame:
    """A team listed twice in one league's table keeps only its first entry.

    Needs the `entry_index` column of the current standings entries.
    """
    w = Window.partitionBy("league_code", "team_id").orderBy("entry_index")
    return standings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# DuckDB SQL over the landed tables stating what the raw standings and
# top-scorers tables hold, using DuckDB's own JSON functions.
# CTEs (without WITH, so they compose with the fixture CTEs) ending in
# `current_standings`: the entries of each league's current TOTAL table.
CURRENT_STANDINGS_CTES = r"""
sd_docs AS (
    SELECT doc_id, league_code, fetched_at, CAST(body AS JSON) AS j
    FROM standing_docs WHERE http_status = 200 AND json_valid(body)
), sd_total AS (
    SELECT sd_docs.*, (
        SELECT min(i) FROM range(CAST(coalesce(json_array_length(j, '$.standings'), 0) AS BIGINT)) r(i)
        WHERE json_extract_string(j, '$.standings[' || i || '].type') = 'TOTAL'
    ) AS ti
    FROM sd_docs
), sd_latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_code ORDER BY fetched_at DESC, doc_id DESC) AS rn
        FROM sd_total WHERE ti IS NOT NULL
    ) WHERE rn = 1
), sd_entries AS (
    SELECT l.league_code, l.j, r.i AS entry_index,
           json_extract(l.j, '$.standings[' || l.ti || '].table[' || r.i || ']') AS x
    FROM sd_latest l,
         range(CAST(coalesce(json_array_length(l.j, '$.standings[' || l.ti || '].table'), 0) AS BIGINT)) r(i)
), current_standings AS (
    SELECT sd_entries.league_code, entry_index, c.slug AS league_name,
           CASE WHEN regexp_matches(substr(json_extract_string(j, '$.season.startDate'), 1, 4), '^[0-9]{4}$')
                THEN CAST(substr(json_extract_string(j, '$.season.startDate'), 1, 4) AS BIGINT) END AS season,
           TRY_CAST(json_extract_string(x, '$.position') AS BIGINT) AS position,
           TRY_CAST(json_extract_string(x, '$.team.id') AS BIGINT) AS team_id,
           json_extract_string(x, '$.team.name') AS team_name,
           TRY_CAST(json_extract_string(x, '$.playedGames') AS BIGINT) AS played_games,
           TRY_CAST(json_extract_string(x, '$.won') AS BIGINT) AS won,
           TRY_CAST(json_extract_string(x, '$.draw') AS BIGINT) AS draw,
           TRY_CAST(json_extract_string(x, '$.lost') AS BIGINT) AS lost,
           TRY_CAST(json_extract_string(x, '$.points') AS BIGINT) AS points,
           TRY_CAST(json_extract_string(x, '$.goalsFor') AS BIGINT) AS goals_for,
           TRY_CAST(json_extract_string(x, '$.goalsAgainst') AS BIGINT) AS goals_against,
           TRY_CAST(json_extract_string(x, '$.goalDifference') AS BIGINT) AS goal_difference,
           json_extract_string(x, '$.team.crest') AS team_crest_url
    FROM sd_entries LEFT JOIN competitions c ON c.code = sd_entries.league_code
)
"""

RAW_STANDINGS_SQL = "WITH " + CURRENT_STANDINGS_CTES + """
SELECT league_code, league_name, season, position, team_id, team_name, played_games, won, draw, lost, points,
       goals_for, goals_against, goal_difference, team_crest_url
FROM current_standings
"""

_CURRENT_SCORERS_CTE = r"""
WITH d AS (
    SELECT doc_id, league_code, fetched_at, CAST(body AS JSON) AS j
    FROM scorer_docs
    WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON), '$.scorers') = 'ARRAY'
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_code ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM d
    ) WHERE rn = 1
), e AS (
    SELECT l.league_code, l.j, r.i AS entry_index, json_extract(l.j, '$.scorers[' || r.i || ']') AS x
    FROM latest l, range(CAST(json_array_length(l.j, '$.scorers') AS BIGINT)) r(i)
), scorers AS (
    SELECT league_code, entry_index,
           CASE WHEN json_extract(j, '$.competition.name') IS NULL THEN ''
                ELSE json_extract_string(j, '$.competition.name') END AS league_name,
           CASE WHEN regexp_matches(substr(json_extract_string(j, '$.season.startDate'), 1, 4), '^[0-9]{4}$')
                THEN CAST(substr(json_extract_string(j, '$.season.startDate'), 1, 4) AS BIGINT) END AS season,
           TRY_CAST(json_extract_string(x, '$.player.id') AS BIGINT) AS player_id,
           json_extract_string(x, '$.player.name') AS player_name,
           TRY_CAST(json_extract_string(x, '$.team.id') AS BIGINT) AS team_id,
           json_extract_string(x, '$.team.name') AS team_name,
           CASE WHEN json_extract(x, '$.goals') IS NULL THEN 0
                ELSE TRY_CAST(json_extract_string(x, '$.goals') AS BIGINT) END AS goals,
           CASE WHEN json_extract(x, '$.assists') IS NULL THEN 0
                ELSE TRY_CAST(json_extract_string(x, '$.assists') AS BIGINT) END AS assists,
           CASE WHEN json_extract(x, '$.penalties') IS NULL THEN 0
                ELSE TRY_CAST(json_extract_string(x, '$.penalties') AS BIGINT) END AS penalties
    FROM e
)
"""

RAW_SCORERS_SQL = _CURRENT_SCORERS_CTE + """
SELECT league_code, league_name, season, player_id, player_name, team_id, team_name, goals, assists, penalties
FROM scorers
"""

TOP_SCORERS_OVERALL_SQL = _CURRENT_SCORERS_CTE + """
, candidates AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY league_code, player_id ORDER BY entry_index) AS rn
        FROM scorers WHERE goals IS NOT NULL
    ) WHERE rn = 1
), ranked AS (
    SELECT *, rank() OVER (ORDER BY goals DESC) AS rank FROM candidates
)
SELECT CAST(rank AS BIGINT) AS rank, league_code, player_id, player_name, team_name, goals AS total_goals
FROM ranked WHERE rank <= 20
"""

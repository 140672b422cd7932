"""Dashboard queries over the marts: team picker, team page, league table,
player leaderboard, headline cards and chart data.

Team and league names arrive as parameters and are compared as column
values, never pasted into SQL text, so names with apostrophes work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.ordering import with_ordinal

# Display labels of the three tracked leagues and their competition codes.
LEAGUE_LABELS = {"Premier League": "PL", "La Liga": "PD", "Primeira Liga": "PPL"}


def resolve_league(league: str | None) -> str | None:
    """A competition code from a code or display label; None or 'all' means all."""
    if league is None or league.lower() == "all":
        return None
    return LEAGUE_LABELS.get(league, league)


def team_directory(team_mart: DataFrame) -> DataFrame:
    """Distinct (team_name, team_crest_url), ordered by name then crest (nulls first)."""
    pairs = team_mart.select("team_name", "team_crest_url").distinct()
    numbered = with_ordinal(
        pairs, [F.col("team_name").asc_nulls_first(), F.col("team_crest_url").asc_nulls_first()]
    )
    return numbered.select("ordinal", "team_name", "team_crest_url")


TEAM_SUMMARY_COLUMNS = [
    "league_code", "position", "team_name", "matches_played", "total_wins", "total_draws", "total_losses",
    "points", "total_goals_scored", "total_goals_conceded", "team_form", "home_win_rate", "away_win_rate",
    "goals_scored_per_match", "goals_conceded_per_match", "avg_total_goals_per_match",
    "total_home_goals_scored", "total_away_goals_scored", "total_home_goals_conceded",
    "total_away_goals_conceded",
]


def team_summary(team_mart: DataFrame, team: str) -> DataFrame:
    """Team page summary: every mart row under one exact team name, by position."""
    return (
        team_mart.where(F.col("team_name") == F.lit(team))
        .select(*TEAM_SUMMARY_COLUMNS)
        .orderBy(F.col("position").asc_nulls_first(), "league_code")
    )


def team_schedule(fixture_mart: DataFrame, team: str) -> DataFrame:
    """Upcoming previewed fixtures of one named team, home or away, by date."""
    name = F.lit(team)
    rows = fixture_mart.where((F.col("home_team_name") == name) | (F.col("away_team_name") == name)).select(
        "fixture_id", "fixture_date", "league_name", "matchday", "home_team_name", "home_team_position",
        "home_team_points", "home_team_form_home", "away_team_name", "away_team_position", "away_team_points",
        "away_team_form_away",
    )
    numbered = with_ordinal(rows, [F.col("fixture_date").asc_nulls_first(), F.col("fixture_id").asc()])
    return numbered.select("ordinal", *[c for c in rows.columns])


def league_table(team_mart: DataFrame, league: str | None = None) -> DataFrame:
    """League tables from the team mart, ordered by position within each league."""
    code = resolve_league(league)
    rows = team_mart if code is None else team_mart.where(F.col("league_code") == F.lit(code))
    order = [F.col("position").asc_nulls_first(), F.col("team_id").asc_nulls_first()]
    w = Window.partitionBy("league_code").orderBy(*order)
    return (
        rows.select(
            "league_code", F.row_number().over(w).cast("bigint").alias("ordinal"), "team_id", "position",
            "team_name", "matches_played", "total_wins", "total_draws", "total_losses", "total_goals_scored",
            "total_goals_conceded", "points", "team_form",
        )
        .orderBy(F.col("league_code").asc_nulls_first(), "ordinal")
    )


def scorer_leaderboard(player_mart: DataFrame, league: str | None = None) -> DataFrame:
    """Scorers per league by goals, equal goals sharing a rank; no limit."""
    code = resolve_league(league)
    rows = player_mart if code is None else player_mart.where(F.col("league_code") == F.lit(code))
    w = Window.partitionBy("league_code").orderBy(F.col("total_player_goals").desc_nulls_last())
    return rows.select(
        "league_code", F.rank().over(w).cast("bigint").alias("rank"), "player_name", "team_name",
        "total_player_goals", "total_player_assists", "total_player_penalties", "open_play_goals",
        "goals_per_match", "percentage_player_contribution", "penalty_dependency_ratio",
    ).orderBy(F.col("league_code").asc_nulls_first(), "rank", "player_name")


def _first_per_name(team_mart: DataFrame) -> DataFrame:
    """Each team name's row with the lowest position."""
    w = Window.partitionBy("team_name").orderBy(
        F.col("position").asc_nulls_last(), F.col("team_id").asc_nulls_last(), F.col("league_code").asc_nulls_last()
    )
    return team_mart.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def team_cards(team_mart: DataFrame) -> DataFrame:
    """Headline card per team name, from its row with the lowest position."""
    return _first_per_name(team_mart).select(
        "team_name", "team_id", "team_crest_url", "position", "points", "total_wins", "team_form",
        "home_win_rate", "away_win_rate", "avg_total_goals_per_match",
    )


def goals_by_venue(team_mart: DataFrame) -> DataFrame:
    """Goals scored and conceded per team and venue, one row per venue."""
    home = F.struct(
        F.lit("Home").alias("venue"), F.col("total_home_goals_scored").alias("scored"),
        F.col("total_home_goals_conceded").alias("conceded"),
    )
    away = F.struct(
        F.lit("Away").alias("venue"), F.col("total_away_goals_scored").alias("scored"),
        F.col("total_away_goals_conceded").alias("conceded"),
    )
    return team_mart.select("league_code", "team_id", F.inline(F.array(home, away)))


def result_distribution(team_mart: DataFrame) -> DataFrame:
    """Wins, draws and losses per team as three rows (standings figures)."""
    return team_mart.select(
        "league_code", "team_id",
        F.col("total_wins").alias("Wins"), F.col("total_draws").alias("Draws"), F.col("total_losses").alias("Losses"),
    ).unpivot(["league_code", "team_id"], ["Wins", "Draws", "Losses"], "outcome", "matches")


def _profile_scores() -> list[Column]:
    scored = F.col("goals_scored_per_match").cast("double")
    conceded = F.col("goals_conceded_per_match").cast("double")
    attack = F.when(scored.isNotNull(), F.least(scored / 3 * 100, F.lit(100.0)))
    defence = F.when(conceded == 0, F.lit(100.0)).when(
        conceded.isNotNull(), F.least(F.lit(100.0) / conceded, F.lit(100.0))
    )
    form = F.regexp_count(F.col("team_form"), F.lit("W")).cast("double") * 20
    return [
        attack.alias("attack"), defence.alias("defence"),
        F.col("home_win_rate").cast("double").alias("home_strength"),
        F.col("away_win_rate").cast("double").alias("away_strength"),
        form.alias("form"),
    ]


def team_profile_scores(team_mart: DataFrame) -> DataFrame:
    """Five 0-100 scores per team from the mart's rounded rates; null stays null."""
    return team_mart.select("league_code", "team_id", *_profile_scores())


PAGE_COLUMNS = [
    "team_name", "league_code", "team_id", "team_crest_url", "position", "points", "total_wins", "total_draws",
    "total_losses", "team_form", "total_home_goals_scored", "total_home_goals_conceded", "total_away_goals_scored",
    "total_away_goals_conceded",
]


def page_fixtures(fixture_mart: DataFrame) -> DataFrame:
    """The upcoming fixtures on each team's page: team_name and the fixture mart's columns.

    A fixture with one name on both sides is on its page once.
    """
    names = F.array_distinct(F.array_compact(F.array("home_team_name", "away_team_name")))
    return fixture_mart.select(F.explode(names).alias("team_name"), "*")


def team_pages(team_mart: DataFrame, fixture_mart: DataFrame) -> DataFrame:
    """Every team name's page: its card's mart row, profile scores, and how many fixtures are to come and which is next."""
    cards = _first_per_name(team_mart).select(*PAGE_COLUMNS, *_profile_scores())
    dated = F.when(F.col("fixture_date").isNotNull(), F.struct("fixture_date", "fixture_id"))
    coming = page_fixtures(fixture_mart).groupBy("team_name").agg(F.count("*").alias("_n"), F.min(dated).alias("_next"))
    return cards.join(coming, "team_name", "left").select(
        *cards.columns, F.coalesce("_n", F.lit(0)).cast("bigint").alias("upcoming"),
        F.col("_next.fixture_date").alias("next_fixture_date"), F.col("_next.fixture_id").alias("next_fixture_id"),
    )

"""The three marts: team performance, player performance and fixture previews.

Venue records are aggregated to (league_code, team_id) before they meet the
standings, so each join sees at most one row per key on its right side and
the mart cannot fan out. Joins are plain equi-joins: Spark broadcasts a side
only when its measured size is under the session's threshold, and otherwise
shuffles both sides on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import percent, ratio
from touchline.operators.venue import venue_totals

TEAM_PERFORMANCE_COLUMNS = [
    "team_id", "team_name", "team_crest_url", "league_code", "league_name", "season", "points", "position",
    "matches_played", "home_wins", "home_draws", "home_losses", "away_wins", "away_draws", "away_losses",
    "total_home_goals_scored", "total_home_goals_conceded", "total_away_goals_scored",
    "total_away_goals_conceded", "total_goals_scored", "total_goals_conceded", "goals_scored_per_match",
    "goals_conceded_per_match", "total_wins", "total_draws", "total_losses", "avg_total_goals_per_match",
    "home_win_rate", "away_win_rate", "team_form", "team_form_home", "team_form_away",
]

PLAYER_PERFORMANCE_COLUMNS = [
    "league_code", "league_name", "season", "player_name", "team_name", "total_player_goals",
    "total_player_assists", "total_player_penalties", "matches_played", "matches_won", "matches_drawn",
    "matches_lost", "team_points", "team_goals_scored", "team_goals_conceded", "team_goal_difference",
    "percentage_player_contribution", "open_play_goals", "goals_per_match", "assists_per_match",
    "goal_contributions_per_match", "penalty_dependency_ratio",
]

FIXTURE_PREVIEW_COLUMNS = [
    "fixture_id", "fixture_date", "season", "league_name", "matchday", "fixture_status", "home_team_id",
    "home_team_name", "home_team_position", "home_team_points", "home_team_form_home", "away_team_id",
    "away_team_name", "away_team_position", "away_team_points", "away_team_form_away",
]


def team_performance(standings: DataFrame, finished: DataFrame, forms: DataFrame) -> DataFrame:
    """Team mart: standings figures, venue splits from results, rates and forms.

    `standings` holds one row per (league_code, team_id) (see
    `first_entry_per_team`); `finished` are the finished staged fixtures of
    all competitions; `forms` is `form_strings` output. A team needs at least
    one finished home and one finished away fixture in its own league.
    Standings figures are the provider's and are not recomputed.
    """
    home = venue_totals(finished, "home")
    away = venue_totals(finished, "away")
    joined = standings.join(home, ["league_code", "team_id"]).join(away, ["league_code", "team_id"])
    joined = joined.join(forms, "team_id", "left")
    w, d, l_ = F.col("home_wins"), F.col("home_draws"), F.col("home_losses")
    aw, ad, al = F.col("away_wins"), F.col("away_draws"), F.col("away_losses")
    played = F.col("matches_played")
    return joined.select(
        "team_id",
        "team_name",
        "team_crest_url",
        "league_code",
        "league_name",
        "season",
        "points",
        "position",
        "matches_played",
        "home_wins",
        "home_draws",
        "home_losses",
        "away_wins",
        "away_draws",
        "away_losses",
        "total_home_goals_scored",
        "total_home_goals_conceded",
        "total_away_goals_scored",
        "total_away_goals_conceded",
        F.col("goals_for").alias("total_goals_scored"),
        F.col("goals_against").alias("total_goals_conceded"),
        ratio(F.col("goals_for"), played).alias("goals_scored_per_match"),
        ratio(F.col("goals_against"), played).alias("goals_conceded_per_match"),
        F.col("matches_won").alias("total_wins"),
        F.col("matches_draw").alias("total_draws"),
        F.col("matches_lost").alias("total_losses"),
        ratio(F.col("goals_for") + F.col("goals_against"), played).alias("avg_total_goals_per_match"),
        percent(w, w + d + l_).alias("home_win_rate"),
        percent(aw, aw + ad + al).alias("away_win_rate"),
        "team_form",
        "team_form_home",
        "team_form_away",
    )


def player_performance(scorers: DataFrame, standings: DataFrame) -> DataFrame:
    """Player mart: scorer totals beside the team's standings record.

    One row per pair of a scorer row and a standings row with equal team_id
    and league_code, so cup scorers drop. Every ratio is null when its
    divisor is 0 or null.
    """
    team = standings.select(
        "league_code", "team_id", "matches_played", "matches_won",
        F.col("matches_draw").alias("matches_drawn"), "matches_lost",
        F.col("points").alias("team_points"), F.col("goals_for").alias("team_goals_scored"),
        F.col("goals_against").alias("team_goals_conceded"), F.col("goal_difference").alias("team_goal_difference"),
    )
    joined = scorers.join(team, ["team_id", "league_code"])
    goals = F.col("total_goals")
    assists = F.coalesce(F.col("total_assists"), F.lit(0))
    penalties = F.col("total_penalties")
    played = F.col("matches_played")
    return joined.select(
        "league_code",
        "league_name",
        "season",
        "player_name",
        "team_name",
        goals.alias("total_player_goals"),
        assists.alias("total_player_assists"),
        penalties.alias("total_player_penalties"),
        "matches_played",
        "matches_won",
        "matches_drawn",
        "matches_lost",
        "team_points",
        "team_goals_scored",
        "team_goals_conceded",
        "team_goal_difference",
        percent(goals + assists, F.col("team_goals_scored")).alias("percentage_player_contribution"),
        (goals - F.coalesce(penalties, F.lit(0))).alias("open_play_goals"),
        ratio(goals, played).alias("goals_per_match"),
        ratio(assists, played).alias("assists_per_match"),
        ratio(goals + assists, played).alias("goal_contributions_per_match"),
        percent(penalties, goals).alias("penalty_dependency_ratio"),
    )


def fixture_previews(upcoming: DataFrame, team_mart: DataFrame) -> DataFrame:
    """Fixture mart: upcoming fixtures whose two sides are both in the team mart.

    Sides are matched on team id alone, so a cup fixture between two league
    teams stays and shows their domestic figures.
    """
    def side(prefix: str, form: str) -> DataFrame:
        return team_mart.select(
            F.col("team_id").alias(f"{prefix}_team_id"),
            F.col("team_name").alias(f"{prefix}_mart_team_name"),
            F.col("position").alias(f"{prefix}_team_position"),
            F.col("points").alias(f"{prefix}_team_points"),
            F.col(form).alias(f"{prefix}_team_{form.removeprefix('team_')}"),
        )

    f = upcoming.select(
        "fixture_id", "fixture_date", "season", "league_name", "matchday", "fixture_status",
        "home_team_id", "away_team_id",
    )
    joined = f.join(side("home", "team_form_home"), "home_team_id").join(side("away", "team_form_away"), "away_team_id")
    return joined.select(
        "fixture_id", "fixture_date", "season", "league_name", "matchday", "fixture_status",
        "home_team_id", F.col("home_mart_team_name").alias("home_team_name"), "home_team_position",
        "home_team_points", "home_team_form_home",
        "away_team_id", F.col("away_mart_team_name").alias("away_team_name"), "away_team_position",
        "away_team_points", "away_team_form_away",
    )

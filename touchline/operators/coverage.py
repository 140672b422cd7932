"""Which source rows the marts leave out, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _known(rows: DataFrame, mark: str, **keys: str) -> DataFrame:
    """The distinct keys of `rows` (column: name after it) with a true column `mark`, to left join."""
    return rows.select(*(F.col(c).alias(k) for k, c in keys.items())).distinct().withColumn(mark, F.lit(True))


def _left_out(rows: DataFrame, mart: str, item: str, reason: Column) -> DataFrame:
    out = rows.select(F.lit(mart).alias("mart"), "league_code", F.col(item).alias("item_id"), reason.alias("reason"))
    return out.where("reason is not null").groupBy("mart", "league_code", "item_id", "reason").agg(F.count("*").alias("source_rows"))


def rows_missing_from_marts(
    standings: DataFrame, scorers: DataFrame, finished: DataFrame, upcoming: DataFrame, team_mart: DataFrame
) -> DataFrame:
    """(mart, league_code, item_id, reason, source_rows): staged rows that reach no mart row, by the first reason that applies.

    Standings teams are missing from the team mart (item: team), scorers from the player mart (player), and
    upcoming fixtures from the fixture mart (fixture).
    """
    missing = lambda mark: F.col(mark).isNull()
    team = ["league_code", "team_id"]
    teams = standings.select(*team)
    for side in ("home", "away"):
        teams = teams.join(_known(finished, side, league_code="league_code", team_id=f"{side}_team_id"), team, "left")
    no_team = F.when(F.col("team_id").isNull(), "no_team_id")
    teams = _left_out(teams, "team_performance", "team_id", no_team.when(missing("home"), "no_home_result").when(missing("away"), "no_away_result"))

    players = scorers.select(*team, "player_id").join(_known(standings, "league", league_code="league_code"), "league_code", "left")
    players = players.join(_known(standings, "team", league_code="league_code", team_id="team_id"), team, "left")
    players = _left_out(players, "player_performance", "player_id",
                        no_team.when(missing("league"), "no_league_standings").when(missing("team"), "team_not_in_standings"))

    fixtures = upcoming.select("league_code", "fixture_id", "home_team_id", "away_team_id")
    for side in ("home", "away"):
        fixtures = fixtures.join(_known(team_mart, side, **{f"{side}_team_id": "team_id"}), f"{side}_team_id", "left")
    undecided = F.when(F.col("home_team_id").isNull() | F.col("away_team_id").isNull(), "undecided_side")
    fixtures = _left_out(fixtures, "fixture_previews", "fixture_id",
                         undecided.when(missing("home"), "home_not_in_mart").when(missing("away"), "away_not_in_mart"))
    return teams.unionByName(players).unionByName(fixtures)

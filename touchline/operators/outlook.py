"""What scorers can be expected to do in their team's next league fixture."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_fixtures(outcomes: DataFrame) -> DataFrame:
    """(league_code, team_id, next): each team's earliest fixture, dated ones first, then by the lowest fixture_id.

    `outcomes` are upcoming fixtures with expected goals. A minimum per team is found before the shuffle, so a
    busy team costs no more than others. A team on both sides of a fixture counts as the home side.
    """
    def side(own: str, other: str, is_home: int):
        return F.struct(
            F.col("fixture_date").isNull().alias("undated"), "fixture_date", "fixture_id", F.lit(1 - is_home).alias("is_away"),
            F.col(f"{own}_team_id").alias("team_id"), F.col(f"{other}_team_id").alias("opponent_team_id"),
            F.col(f"expected_{own}_goals").alias("expected"))

    sides = outcomes.select("league_code", F.explode(F.array(side("home", "away", 1), side("away", "home", 0))).alias("next"))
    return sides.groupBy("league_code", F.col("next.team_id").alias("team_id")).agg(F.min("next").alias("next"))


def scorer_outlook(scorers: DataFrame, standings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Expected goals and assists of every league scorer in the team's next league fixture.

    A scorer's share of the team's goals so far is applied to the goals expected from the team. `scorers` are
    staged scorers with `entry_index`, of which a player's first entry counts; `standings` has one row per
    league and team. Scorers whose team is in no table of that league drop out, as in cups. Without a next
    fixture or team goals the figures are null.
    """
    first = Window.partitionBy("league_code", "player_id").orderBy("entry_index")
    players = scorers.where("player_id is not null").withColumn("_rank", F.row_number().over(first)).where("_rank = 1")
    teams = standings.select("league_code", "team_id", "goals_for")
    rows = players.join(teams, ["league_code", "team_id"]).join(next_fixtures(outcomes), ["league_code", "team_id"], "left")
    per_goal = F.col("next.expected") / F.when(F.col("goals_for") != 0, F.col("goals_for"))
    goals = F.col("total_goals") * per_goal
    return rows.select(
        "league_code", "player_id", "player_name", "team_id",
        F.col("next.fixture_id").alias("next_fixture_id"), F.col("next.fixture_date").alias("next_fixture_date"),
        F.col("next.opponent_team_id").alias("opponent_team_id"), (1 - F.col("next.is_away")).cast("long").alias("is_home"),
        goals.alias("expected_goals"), (F.coalesce("total_assists", F.lit(0)) * per_goal).alias("expected_assists"),
        (1 - F.exp(-goals)).alias("scoring_chance"))

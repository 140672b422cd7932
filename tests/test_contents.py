"""What staging, dashboard and history queries hold, with answers derived by hand from invented rows."""

from __future__ import annotations

import pytest

from tests.conftest import COMPETITIONS, doc, scorer, scorers_body, standing_entry, standings_body, write_landing
from touchline.plans import queries as q

FIRST, SECOND, THIRD = (f"2025-10-{day}T07:00:00Z" for day in (10, 17, 24))


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_staged_standings(spark, worked_example):
    columns = ["team_id", "league_name", "season", "position", "matches_played", "matches_won", "matches_draw", "matches_lost", "points", "goals_for", "goals_against", "goal_difference"]
    assert values(q.stage_standings(spark, worked_example), *columns) == [
        (1, "premier_league", 2025, 1, 6, 3, 1, 2, 10, 7, 5, 2),
        (2, "premier_league", 2025, 2, 5, 1, 1, 3, 4, 4, 7, -3),
        (3, "premier_league", 2025, 3, 1, 1, 0, 0, 3, 1, 0, 1)]


def test_dashboard_cards_and_charts(spark, worked_example):
    assert values(q.team_cards(spark, worked_example), "team_name", "position", "points", "total_wins", "team_form", "home_win_rate") == [
        ("Team 1", 1, 10, 3, "LWDLW", 75.0), ("Team 2", 2, 4, 1, "WLLDL", 50.0)]
    assert values(q.goals_by_venue(spark, worked_example), "team_id", "venue", "scored", "conceded") == [
        (1, "Away", 1, 3), (1, "Home", 6, 2), (2, "Away", 1, 6), (2, "Home", 3, 1)]
    assert values(q.result_distribution(spark, worked_example), "team_id", "outcome", "matches") == [
        (1, "Draws", 1), (1, "Losses", 2), (1, "Wins", 3), (2, "Draws", 1), (2, "Losses", 3), (2, "Wins", 1)]


def test_opponents_to_come(spark, worked_example):
    # Team 1 meets 2 twice and 3, which is not in the mart; team 2 meets 1 twice.
    assert values(q.upcoming_opponent_difficulty(spark, worked_example), "team_id", "upcoming", "rated", "avg_opponent_position", "top_four_opponents") == [
        (1, 3, 2, 2.0, 2), (2, 2, 2, 1.0, 2)]


@pytest.fixture(scope="module")
def histories(spark, tmp_path_factory):
    """Two usable fetches per feed and one that is not, made up for the test."""
    entry = lambda team, position: standing_entry(team, position, 1, 1, 0, 0, 3, 1, 0)
    standings = [doc(1, "PL", FIRST, standings_body("PL", [entry(1, 1), entry(2, 2)])),
                 doc(2, "PL", SECOND, standings_body("PL", [entry(2, 1), entry(1, 2)])),
                 doc(3, "PL", THIRD, standings_body("PL", [entry(1, 1)])[:-9])]
    scorers = [doc(11, "PL", FIRST, scorers_body("PL", [scorer(101, 1, 2)])),
               doc(12, "PL", SECOND, scorers_body("PL", [scorer(101, 1, 5), scorer(102, 2, 1)])),
               doc(13, "PL", THIRD, "<html></html>", 503)]
    return write_landing(spark, str(tmp_path_factory.mktemp("histories")), [], standings, scorers, COMPETITIONS)


def test_flattened_histories(spark, histories):
    assert values(q.flatten_standings_history(spark, histories), "doc_id", "entry_index", "position", "team_id", "league_name") == [
        (1, 0, 1, 1, "premier_league"), (1, 1, 2, 2, "premier_league"), (2, 0, 1, 2, "premier_league"), (2, 1, 2, 1, "premier_league")]
    assert values(q.flatten_scorers_history(spark, histories), "doc_id", "entry_index", "player_id", "team_id", "goals", "assists") == [
        (11, 0, 101, 1, 2, 0), (12, 0, 101, 1, 5, 0), (12, 1, 102, 2, 1, 0)]


def test_movement_and_progress(spark, histories):
    columns = ["team_id", "snapshots", "first_position", "latest_position", "best_position", "worst_position"]
    assert values(q.standings_movement(spark, histories), *columns) == [(1, 2, 1, 2, 1, 2), (2, 2, 2, 1, 1, 2)]
    assert values(q.scorer_progress(spark, histories), "player_id", "appearances", "first_goals", "last_goals", "goal_gain") == [
        (101, 2, 2, 5, 3), (102, 1, 1, 1, 0)]


def test_invalid_documents(spark, histories):
    assert values(q.invalid_feed_documents(spark, histories), "feed", "doc_id", "http_status", "reason") == [
        ("scorers", 13, 503, "http_error"), ("standings", 3, 200, "malformed_json")]

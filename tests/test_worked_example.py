"""The worked example: three marts, profile scores and the check suite on
thirteen invented fixtures, whose expected values were derived by hand."""

from __future__ import annotations

import pytest

from touchline.plans import queries as q


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_team_mart_drops_teams_without_both_venues(spark, worked_example):
    mart = rows_by(q.team_performance(spark, worked_example), "team_id")
    assert set(mart) == {1, 2}


def test_team_mart_team_one(spark, worked_example):
    t = rows_by(q.team_performance(spark, worked_example), "team_id")[1]
    assert (t["home_wins"], t["home_draws"], t["home_losses"]) == (3, 0, 1)
    assert (t["away_wins"], t["away_draws"], t["away_losses"]) == (0, 1, 1)
    assert (t["total_home_goals_scored"], t["total_home_goals_conceded"]) == (6, 2)
    assert (t["total_away_goals_scored"], t["total_away_goals_conceded"]) == (1, 3)
    assert t["goals_scored_per_match"] == 1.17
    assert t["goals_conceded_per_match"] == 0.83
    assert t["avg_total_goals_per_match"] == 2.0
    assert t["home_win_rate"] == 75.0
    assert t["away_win_rate"] == 0.0
    # The cup loss counts in form, and the finished match without a score is a draw.
    assert (t["team_form"], t["team_form_home"], t["team_form_away"]) == ("LWDLW", "WDLWL", "LD")
    assert t["league_name"] == "premier_league"


def test_team_mart_team_two(spark, worked_example):
    t = rows_by(q.team_performance(spark, worked_example), "team_id")[2]
    assert (t["home_wins"], t["home_draws"], t["home_losses"]) == (1, 1, 0)
    assert (t["away_wins"], t["away_draws"], t["away_losses"]) == (0, 0, 3)
    assert (t["total_home_goals_scored"], t["total_home_goals_conceded"]) == (3, 1)
    assert (t["total_away_goals_scored"], t["total_away_goals_conceded"]) == (1, 6)
    assert (t["goals_scored_per_match"], t["goals_conceded_per_match"], t["avg_total_goals_per_match"]) == (
        0.8, 1.4, 2.2,
    )
    assert (t["home_win_rate"], t["away_win_rate"]) == (50.0, 0.0)
    assert (t["team_form"], t["team_form_home"], t["team_form_away"]) == ("WLLDL", "WD", "LLL")


def test_player_mart(spark, worked_example):
    players = {r["player_name"]: r.asDict() for r in q.player_performance(spark, worked_example).collect()}
    assert set(players) == {"Player 101", "Player 102", "Player 103", "Player 104"}
    expected = {
        "Player 101": (71.43, 3, 0.67, 0.17, 0.83, 25.0),
        "Player 102": (50.0, 2, 0.4, 0.0, 0.4, None),
        "Player 103": (28.57, 0, 0.0, 0.33, 0.33, None),
        "Player 104": (100.0, 1, 1.0, 0.0, 1.0, 0.0),
    }
    for name, values in expected.items():
        p = players[name]
        got = (
            p["percentage_player_contribution"], p["open_play_goals"], p["goals_per_match"],
            p["assists_per_match"], p["goal_contributions_per_match"], p["penalty_dependency_ratio"],
        )
        assert got == values, name
    assert players["Player 102"]["total_player_assists"] == 0
    assert players["Player 102"]["total_player_penalties"] is None
    assert players["Player 104"]["total_player_penalties"] == 0


def test_fixture_mart(spark, worked_example):
    previews = rows_by(q.fixture_previews(spark, worked_example), "fixture_id")
    assert set(previews) == {9, 11}
    assert (previews[9]["home_team_form_home"], previews[9]["away_team_form_away"]) == ("WDLWL", "LLL")
    assert (previews[11]["home_team_form_home"], previews[11]["away_team_form_away"]) == ("WD", "LD")
    assert previews[11]["home_team_position"] == 2


def test_profile_scores(spark, worked_example):
    scores = rows_by(q.team_profile_scores(spark, worked_example), "team_id")
    one = scores[1]
    assert one["attack"] == pytest.approx(39.0)
    assert one["defence"] == 100.0
    assert (one["home_strength"], one["away_strength"], one["form"]) == (75.0, 0.0, 40.0)
    two = scores[2]
    assert two["attack"] == pytest.approx(26.6667, abs=1e-3)
    assert two["defence"] == pytest.approx(71.4286, abs=1e-3)
    assert (two["home_strength"], two["away_strength"], two["form"]) == (50.0, 0.0, 20.0)


def test_check_suite_has_no_errors_and_six_warnings(spark, worked_example):
    report = q.run_data_checks(spark, worked_example).collect()
    assert len(report) == 122
    failed = {(r["model"], r["column_name"]) for r in report if r["failures"] > 0}
    assert all(r["status"] != "error" for r in report)
    assert failed == {
        ("stage_fixtures", "home_team_id"), ("stage_fixtures", "home_team_name"),
        ("stage_fixtures", "away_team_id"), ("stage_fixtures", "away_team_name"),
        ("stage_scorers", "total_assists"), ("stage_scorers", "total_penalties"),
    }
    assert all(r["status"] == "warn" for r in report if r["failures"] > 0)


def test_fixture_date_is_utc_day_in_any_session_zone(spark, worked_example):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        dates = rows_by(q.stage_fixtures(spark, worked_example), "fixture_id")
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(dates[3]["fixture_date"]) == "2025-08-15"


def test_daily_refresh_report_equals_checks_and_is_repeatable(spark, worked_example):
    first = sorted(tuple(r) for r in q.daily_refresh(spark, worked_example).collect())
    second = sorted(tuple(r) for r in q.daily_refresh(spark, worked_example).collect())
    direct = sorted(tuple(r) for r in q.run_data_checks(spark, worked_example).collect())
    assert first == second == direct


def test_standings_staleness(spark, worked_example):
    rows = {r.league_code: r for r in q.standings_staleness(spark, worked_example).collect()}
    assert set(rows) == {"PL"}
    pl = rows["PL"]
    # The one PL standings fetch comes after every finished PL result.
    assert pl.results_after_standings == 0
    assert str(pl.latest_result_kickoff) == "2025-09-12 15:00:00"
    assert pl.stale_hours == -(27 * 24 + 16)

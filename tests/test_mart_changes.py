"""Changes between two states of the marts, and what scorers can expect, against answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from touchline.operators import mart_changes, outlook
from touchline.plans import queries as q
from touchline.plans.models import Models

SINCE = "2025-12-01T00:00:00Z"


def test_an_item_is_compared_by_its_distinct_values(spark):
    schema = "league string, team long, points long, form string"
    old = spark.createDataFrame([
        ("PL", 1, 3, "W"), ("PL", 2, 1, "D"), ("PL", 3, 0, None), (None, 4, 0, "L"), ("PL", 5, 7, "a"), ("PL", 5, 8, "b"), ("PL", 7, 1, "x")], schema)
    new = spark.createDataFrame([
        ("PL", 1, 3, "W"), ("PL", 1, 3, "W"), ("PL", 2, 4, "WD"), ("PL", 3, 0, "L"), (None, 4, 0, "L"), ("PL", 5, 8, "a"), ("PL", 5, 7, "b"),
        ("PL", 6, None, None)], schema)
    found = {r.team: (r.change, r.changed_columns) for r in mart_changes.mart_changes(old, new, ["league", "team"]).collect()}
    assert found == {2: ("changed", ["form", "points"]), 3: ("changed", ["form"]), 6: ("added", None), 7: ("removed", None)}
    assert mart_changes.mart_changes(old.limit(0), new.limit(0), ["league", "team"]).count() == 0


def test_changes_of_all_marts_equal_a_comparison_of_their_rows(spark, data_root):
    landed = f"{data_root}/sf0.001"
    found = {(r.mart, r.league_code, r.item_id, r.item_name): (r.change, r.changed_columns) for r in q.refresh_changes(spark, landed, SINCE).collect()}
    now = Models.from_landing(spark, landed)
    before = [df.where(f"fetched_at < timestamp'{SINCE}'") for df in (now.feed, now.standing_docs, now.scorer_docs)]
    keys = {"team_performance": lambda r: (r.league_code, r.team_id, None), "player_performance": lambda r: (r.league_code, None, r.player_name),
            "fixture_previews": lambda r: (None, r.fixture_id, None)}
    states = []
    for m in (Models(*before, now.competitions), now):
        items = {}
        for mart, key in keys.items():
            for r in (m.fixture_previews() if mart == "fixture_previews" else getattr(m, mart)).collect():
                for column, value in r.asDict().items():
                    items.setdefault((mart, *key(r)), {}).setdefault(column, set()).add(value)
        states.append(items)
    old, new = states
    expected = {k: ("added", None) for k in new.keys() - old.keys()} | {k: ("removed", None) for k in old.keys() - new.keys()}
    expected |= {k: ("changed", sorted(c for c in new[k] if new[k][c] != old[k][c])) for k in new.keys() & old.keys() if new[k] != old[k]}
    assert found == expected and {c for c, _ in found.values()} >= {"added", "changed"}


def test_scorers_share_what_their_team_can_expect(spark):
    scorers = spark.createDataFrame([
        ("PL", 1, "first entry", 10, 5, None, 0), ("PL", 1, "second entry", 10, 9, 9, 1), ("PL", 2, "no goals yet", 11, None, 2, 2),
        ("PL", 3, "no next fixture", 12, 4, 1, 3), ("PL", 4, "team without goals", 13, 1, 1, 4), ("CL", 1, "in a cup", 10, 3, 1, 0),
        ("PL", None, "without an id", 10, 3, 1, 5)],
        "league_code string, player_id long, player_name string, team_id long, total_goals long, total_assists long, entry_index int")
    standings = spark.createDataFrame([("PL", 10, 20), ("PL", 11, 8), ("PL", 12, 9), ("PL", 13, 0)], "league_code string, team_id long, goals_for long")
    day = dt.date(2026, 2, 1)
    outcomes = spark.createDataFrame([
        ("PL", 1, None, 10, 13, 9.0, 9.0), ("PL", 3, day, 11, 10, 1.6, 2.0), ("PL", 4, day, 10, 11, 9.0, 9.0), ("CL", 2, day, 10, 11, 9.0, 9.0)],
        "league_code string, fixture_id long, fixture_date date, home_team_id long, away_team_id long, expected_home_goals double, expected_away_goals double")
    found = {r.player_id: r for r in outlook.scorer_outlook(scorers, standings, outcomes).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert found[1][:8] == ("PL", 1, "first entry", 10, 3, day, 11, 0)
    assert found[1][8:] == pytest.approx((0.5, 0.0, 1 - math.exp(-0.5)))
    assert found[2][4:8] == (3, day, 10, 1) and found[2][8:] == (None, pytest.approx(0.4), None)
    assert found[3][4:] == (None,) * 7
    assert found[4][4:] == (1, None, 10, 0, None, None, None)

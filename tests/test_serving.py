"""Dashboard queries: order, numbering, ranks and names with apostrophes."""

from __future__ import annotations

from touchline.functions.ordering import with_ordinal
from touchline.operators import serving
from touchline.plans import queries as q


def test_with_ordinal_numbers_rows_in_order_across_partitions(spark):
    df = spark.range(0, 5000).selectExpr("id", "(id * 7919) % 5000 AS k").repartition(13)
    rows = with_ordinal(df, ["k", "id"]).collect()
    assert [r.ordinal for r in rows] == list(range(1, 5001))
    assert [r.k for r in rows] == sorted(r.k for r in rows)


def test_team_directory_order(spark, data_root):
    rows = q.team_directory(spark, f"{data_root}/sf0.01").collect()
    keys = [(r.team_name.encode("utf-8"), r.team_crest_url is not None, r.team_crest_url or "") for r in rows]
    assert keys == sorted(keys)
    assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))


def test_league_table_and_leaderboard(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    table = q.league_table(spark, data_dir).collect()
    by_league = {}
    for r in table:
        by_league.setdefault(r.league_code, []).append(r)
    for rows in by_league.values():
        assert [r.ordinal for r in rows] == list(range(1, len(rows) + 1))
        assert [(r.position, r.team_id) for r in rows] == sorted((r.position, r.team_id) for r in rows)
    board = q.scorer_leaderboard(spark, data_dir).collect()
    for league in {r.league_code for r in board}:
        rows = [r for r in board if r.league_code == league]
        for r in rows:
            assert r.rank == 1 + sum(o.total_player_goals > r.total_player_goals for o in rows)


def test_team_name_with_apostrophe(spark):
    mart = spark.createDataFrame(
        [(1, "Newell's Old Boys", "PL", 3, 10), (2, "Other", "PL", 1, 20)],
        "team_id bigint, team_name string, league_code string, position bigint, points bigint",
    )
    for c in serving.TEAM_SUMMARY_COLUMNS:
        if c not in mart.columns:
            mart = mart.withColumn(c, mart.points * 0)
    rows = serving.team_summary(mart, "Newell's Old Boys").collect()
    assert [r.team_name for r in rows] == ["Newell's Old Boys"]


def test_with_ordinal_keeps_every_row_of_a_wide_table(spark):
    df = spark.range(0, 300_000).selectExpr("id", "(id * 7919) % 300000 AS k", "repeat('x', int(id % 90)) AS wide", "id % 7 AS more")
    rows = with_ordinal(df, ["k"]).selectExpr("count(*) n", "count(distinct ordinal) d", "min(ordinal) low", "max(ordinal) high",
                                              "sum(int(ordinal != k + 1)) wrong").first()
    assert tuple(rows) == (300_000, 300_000, 1, 300_000, 0)


def test_team_schedule_lists_both_venues_in_date_order(spark, worked_example):
    rows = q.team_schedule(spark, worked_example, "Team 1").collect()
    assert [r.ordinal for r in rows] == [1, 2]
    assert [r.fixture_id for r in rows] == [9, 11]

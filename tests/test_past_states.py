"""Team marts of past months, reloaded leagues, team pages and rows that the marts leave out."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.operators import coverage, serving
from touchline.plans import backfill, queries as q, refresh, reload
from touchline.plans.models import Models
from touchline.plans.partitions import PartitionedTables


def rows(df, *columns):
    return sorted(map(str, (df.select(*columns) if columns else df).collect()))


@pytest.fixture(scope="module")
def landed(data_root):
    return f"{data_root}/sf0.001"


def test_a_month_equals_the_mart_of_what_was_fetched_by_then(spark, landed, scratch_dir):
    feeds = Models.from_landing(spark, landed)
    history = backfill.backfill_team_mart(spark, feeds, scratch_dir)
    months = sorted(r[0] for r in history.select("snapshot_month").distinct().collect())
    for month, end in ((dt.date(2025, 10, 1), "2025-11-01"), (dt.date(2026, 1, 1), "2027-01-01")):
        by_then = [df.where(F.col("fetched_at") < F.to_timestamp(F.lit(f"{end}T00:00:00Z"))) for df in (feeds.feed, feeds.standing_docs)]
        expected = Models(*by_then, feeds.scorer_docs, feeds.competitions).team_performance
        found = history.where(F.col("snapshot_month") == F.lit(month)).drop("snapshot_month")
        assert rows(found) == rows(expected) and found.count() > 0

    tables = PartitionedTables(spark, scratch_dir)
    before = tables.partitions(backfill.TEAM_MART)
    again = backfill.backfill_team_mart(spark, feeds, scratch_dir, [months[-1]])
    after = tables.partitions(backfill.TEAM_MART)
    assert {m for m in after if after[m] != before[m]} == {str(months[-1])} and rows(again) == rows(history)


def test_reloading_replaces_the_chosen_leagues_only(spark, landed, scratch_dir, monkeypatch):
    feeds = Models.from_landing(spark, landed)
    early = [df.where("fetched_at < timestamp'2025-11-01 00:00:00Z'") for df in (feeds.feed, feeds.standing_docs, feeds.scorer_docs)]
    early[0] = early[0].withColumn("league_code", F.when(F.col("id") % 50 == 0, F.lit("XX")).otherwise(F.col("league_code")))  # ids stored under another league
    reload.load_raw_tables(spark, Models(*early, feeds.competitions), scratch_dir)
    tables, chosen = PartitionedTables(spark, scratch_dir), ["PL", "CL"]
    names = list(reload.GOAL_COLUMNS)
    before, stored = {n: rows(tables.read(n)) for n in names}, tables.read("fixtures")
    some = Models.from_landing(spark, landed, chosen)

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr("touchline.plans.storage.commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        reload.reload_leagues(spark, some, scratch_dir)
    assert {n: rows(tables.read(n)) for n in names} == before

    reload.reload_leagues(spark, some, scratch_dir)
    kept = stored.where(~F.col("league_code").isin(chosen)).join(some.current_fixtures, "fixture_id", "left_anti")
    assert rows(tables.read("fixtures")) == rows(some.current_fixtures.unionByName(kept))
    assert rows(tables.read("standings").where("league_code = 'PL'")) == rows(some.standing_entries)
    others = lambda n: [r for r in before[n] if "league_code='PL'" not in r and "league_code='CL'" not in r]
    assert all([r for r in rows(tables.read(n)) if "league_code='PL'" not in r and "league_code='CL'" not in r] == others(n) for n in names[1:])

    report = rows(reload.load_report(spark, feeds.competitions, scratch_dir, chosen))
    reload.reload_leagues(spark, some, scratch_dir)
    assert rows(reload.load_report(spark, feeds.competitions, scratch_dir, chosen)) == report


def test_pages_count_each_fixture_once_and_read_no_feed(spark, tmp_path):
    mart = ", ".join(f"{c} {'string' if c in ('team_name', 'league_code', 'team_crest_url', 'team_form') else 'bigint'}" for c in serving.PAGE_COLUMNS)
    mart += ", goals_scored_per_match double, goals_conceded_per_match double, home_win_rate double, away_win_rate double"
    team = lambda name, league, team_id, position: (name, league, team_id, None, position, 10, 3, 1, 2, "WWDL", 5, 2, 3, 4, 1.5, 2.0, 50.0, None)
    teams = spark.createDataFrame([team("A", "PL", 1, 2), team("A", "XX", 7, 1), team("B", "PL", 2, 3), team(None, "PL", 3, None)], mart)
    fixtures = spark.createDataFrame(
        [(5, dt.date(2026, 2, 1), "A", "B"), (4, dt.date(2026, 2, 1), "A", "A"), (3, None, "B", "A"), (9, dt.date(2026, 1, 1), None, None)],
        "fixture_id bigint, fixture_date date, home_team_name string, away_team_name string")
    dirs = refresh.table_dirs(str(tmp_path))
    refresh.storage.replace_table(teams, dirs["team_performance"])
    refresh.storage.replace_table(fixtures, dirs["fixture_previews"])
    pages = {r.team_name: r for r in refresh.publish_team_pages(spark, str(tmp_path)).collect()}
    assert (pages["A"].league_code, pages["A"].upcoming, pages["A"].next_fixture_id) == ("XX", 3, 4)
    assert (pages["B"].upcoming, pages["B"].next_fixture_id, pages["B"].next_fixture_date) == (2, 5, dt.date(2026, 2, 1))
    assert (pages[None].upcoming, pages[None].next_fixture_id, len(pages)) == (0, None, 3)
    assert [pages["A"][c] for c in ("attack", "defence", "home_strength", "away_strength", "form")] == [50, 50, 50, None, 40]
    listed = refresh.read_mart(spark, str(tmp_path), "page_fixtures").where("team_name = 'A'").collect()
    assert [r.fixture_id for r in listed] == [3, 4, 5]


def test_mart_rows_and_missing_rows_add_up_to_the_source(spark, worked_example):
    found = {(r.mart, r.league_code, r.item_id, r.reason, r.source_rows) for r in q.rows_missing_from_marts(spark, worked_example).collect()}
    # Team 3 has no home result; player 105 plays in a cup, and fixture 13 has no sides yet.
    assert found == {("team_performance", "PL", 3, "no_home_result", 1), ("player_performance", "CL", 105, "no_league_standings", 1),
                     ("fixture_previews", "PL", 10, "home_not_in_mart", 1), ("fixture_previews", "CL", 13, "undecided_side", 1)}


def test_every_source_row_is_in_its_mart_or_listed(spark, landed):
    m = Models.from_landing(spark, landed)
    missing = coverage.rows_missing_from_marts(m.stage_standings, m.stage_scorers, m.finished, m.upcoming, m.team_performance)
    listed = {r.mart: r.n for r in missing.groupBy("mart").agg(F.sum("source_rows").alias("n")).collect()}
    assert m.team_mart_standings.count() == m.team_performance.count() + listed.get("team_performance", 0)
    assert m.upcoming.count() == m.fixture_previews().select("fixture_id").distinct().count() + listed["fixture_previews"]

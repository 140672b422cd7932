"""What a refresh writes besides the marts, and when it stops."""

from __future__ import annotations

import pytest

from tests.conftest import doc, worked_example_rows, write_landing
from touchline.operators import serving
from touchline.operators.quality import ModelChecks
from touchline.plans import queries as q
from touchline.plans import refresh, storage
from touchline.plans.models import Models


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    rows, standings, scorers, comps = worked_example_rows()
    standings = [*standings, doc(2, "PL", "2025-09-18T07:00:00Z", "{} {}")]
    data = write_landing(spark, str(tmp_path_factory.mktemp("landing")), rows, standings, scorers, comps)
    out = str(tmp_path_factory.mktemp("warehouse"))
    refresh.refresh(spark, data, out, leagues=["PL"])
    return data, out


def test_only_requested_leagues_are_loaded_and_reported(spark, refreshed):
    _, out = refreshed
    report = {(r.feed, r.league_code): r.rows for r in refresh.read_mart(spark, out, "load_report").collect()}
    assert report == {("fixtures", "PL"): 10, ("fixtures", None): 10, ("standings", "PL"): 3, ("standings", None): 3,
                      ("scorers", "PL"): 4, ("scorers", None): 4}
    assert {r.league_code for r in refresh.read_mart(spark, out, "top_scorers").collect()} == {"PL"}


def test_unusable_documents_are_written_with_their_reason(spark, refreshed):
    rejects = refresh.read_mart(spark, refreshed[1], "standings_rejects").collect()
    assert [r.doc_id for r in rejects] == [2] and rejects[0].reason


def test_dashboard_operators_read_published_marts(spark, refreshed):
    data, out = refreshed
    table = serving.league_table(refresh.read_mart(spark, out, "team_performance"), "PL")
    landed = Models.from_landing(spark, data, ["PL"]).team_performance
    assert table.collect() == serving.league_table(landed, "PL").collect()
    assert "match_feed" not in " ".join(table.inputFiles())


def test_a_league_without_rows_stops_before_anything_is_written(spark, refreshed, tmp_path):
    with pytest.raises(refresh.EmptyFeedError, match="fixtures/BL1"):
        refresh.refresh(spark, refreshed[0], str(tmp_path), leagues=["PL", "BL1"])
    assert not list(tmp_path.iterdir())


def test_a_failed_error_check_raises_after_the_report(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(refresh, "SUITE", [ModelChecks("fixtures", ["id"], error_not_null=["id"])])
    rows = spark.createDataFrame([(None,), (1,)], "id int")
    with pytest.raises(refresh.DataCheckFailure, match="fixtures.id:not_null") as failure:
        refresh.run_data_checks({"fixtures": rows}, str(tmp_path / "report"))
    assert [r.failures for r in storage.read_table(spark, failure.value.report_dir).collect()] == [1]


def test_valid_matches_are_ingested_beside_the_quarantine(spark, refreshed, tmp_path):
    feed = q.landing.match_feed(spark, refreshed[0])
    checked = refresh.quarantine_matches(spark, feed, str(tmp_path))
    done = refresh.ingest_match_feed(spark, checked.valid, str(tmp_path))
    bad = {r.fixture_id for r in storage.read_table(spark, checked.quarantine_dir).collect()}
    good = {r.fixture_id for r in storage.read_table(spark, done.table_dir).collect()}
    assert good == set(range(1, 14)) - bad

"""Landed JSON responses against the same matches as feed rows; the responses are made up for the test."""

from __future__ import annotations

import json
import os

from tests.conftest import match_row
from touchline.operators import fixtures as fx
from touchline.plans import refresh, storage
from touchline.sources.landing import MATCH_FEED_SCHEMA


def land(folder, league, fetched, *lines):
    path = f"{folder}/league_code={league}/fetched_at={fetched}"
    os.makedirs(path, exist_ok=True)
    with open(f"{path}/{len(os.listdir(path))}.json", "w", encoding="utf-8") as file:
        file.write("\n".join(x if isinstance(x, str) else json.dumps(x, ensure_ascii=False) for x in lines))


def response(*rows):
    """Feed rows as the service sends them, half of the nulls left out."""
    def match(r):
        m = {"id": r["id"], "competition": r["competition"], "season": r["season"] and {"startDate": r["season"]["start_date"]}, "utcDate": r["utc_date"],
             "status": r["status"], "matchday": r["matchday"], "homeTeam": r["home_team"], "awayTeam": r["away_team"],
             "score": {"fullTime": r["score"]["full_time"]}}
        return {k: v for k, v in m.items() if v is not None or r["id"] % 2}
    return {"filters": {"season": 2025}, "matches": [match(r) for r in rows]}


def test_documents_give_the_rows_of_the_feed(spark, tmp_path):
    first, second = "2025-09-01T07:03:11.250000Z", "2025-09-02T07:00:00Z"
    rows = [match_row(1, "PL", first, "2025-09-03T14:00:00Z", "TIMED", 1, 2, home_name='  Été "A" ', matchday=None),
            match_row(2, "PL", first, None, "TIMED", None, None, season=None),
            match_row(3, "PL", first, "x", "FINISHED", 4, 5, 0, None, home_name="é  é"),
            match_row(1, "PL", second, "2025-09-03T14:00:00Z", "FINISHED", 1, 2, 3, 1),
            match_row(9, "CL", second, "2025-09-03T14:00:00Z", "SUSPENDED", 1, 2)]
    folder = str(tmp_path / "landed")
    land(folder, "PL", first, response(rows[0]), response(rows[2]))
    land(folder, "PL", first, response(rows[1]))
    land(folder, "PL", second, response(rows[3]))
    land(folder, "CL", second, response(rows[4]), response())
    land(folder, "PL", "2025-09-03T07:00:00Z", {"message": "Too many requests.", "errorCode": 429})
    land(folder, "BL1", second, '{"matches":[{"id":7', json.dumps(response(rows[0])) + " {}", '{"matches":"none"}')
    done = refresh.ingest_match_documents(spark, folder, str(tmp_path / "out"))
    written = storage.read_table(spark, done.table_dir)
    expected = fx.current_fixtures(spark.createDataFrame(rows, MATCH_FEED_SCHEMA))
    assert sorted(written.collect()) == sorted(expected.collect())
    assert {(r.league_code, r.rows) for r in done.counts.collect()} == {("PL", 3), ("CL", 1), ("BL1", 0), (None, 4)}
    rejects = refresh.read_mart(spark, str(tmp_path / "out"), "fixtures_rejects").collect()
    assert sorted((r.league_code, r.reason) for r in rejects) == [
        ("BL1", "malformed_json"), ("BL1", "malformed_json"), ("BL1", "no_matches"), ("PL", "no_matches")]


def test_bundled_responses_give_the_rows_of_the_feed(spark, tmp_path):
    fetched = "2025-09-01T07:03:11.250000Z"
    rows = [match_row(1, "PL", fetched, "2025-09-03T14:00:00Z", "TIMED", 1, 2, home_name='  Été "A" \n', matchday=None),
            match_row(2, "CL", fetched, None, "TIMED", None, None, season=None)]
    bodies = [("PL", json.dumps(response(rows[0]))), ("CL", json.dumps(response(rows[1]), ensure_ascii=False)), ("CL", '{"matches":[{"id":7')]
    (tmp_path / "landed").mkdir()
    lines = [json.dumps({"league_code": league, "fetched_at": fetched, "body": body}) for league, body in bodies]
    (tmp_path / "landed" / "0.json").write_text("\n".join(lines), encoding="utf-8")
    done = refresh.ingest_match_documents(spark, str(tmp_path / "landed"), str(tmp_path / "out"), bundled=True)
    expected = fx.current_fixtures(spark.createDataFrame(rows, MATCH_FEED_SCHEMA))
    assert sorted(storage.read_table(spark, done.table_dir).collect()) == sorted(expected.collect())
    rejects = refresh.read_mart(spark, str(tmp_path / "out"), "fixtures_rejects").collect()
    assert [(r.league_code, r.reason) for r in rejects] == [("CL", "malformed_json")]

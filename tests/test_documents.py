"""Parsing of standings and scorer documents: usability, the first TOTAL
table, absent versus null counts, and the choice of each league's current
document."""

from __future__ import annotations

import json

from tests.conftest import COMPETITIONS, doc, scorer, scorers_body, standing_entry, standings_body
from touchline.operators import standings as st
from touchline.sources import documents
from touchline.sources.landing import FEED_DOCUMENT_SCHEMA

HOME_TABLE = {"stage": "REGULAR_SEASON", "type": "HOME", "group": None,
              "table": [standing_entry(7, 1, 1, 1, 0, 0, 3, 2, 0)]}


def frame(spark, rows):
    return spark.createDataFrame(rows, FEED_DOCUMENT_SCHEMA)


def test_first_total_table_is_used(spark):
    second_total = {"stage": "REGULAR_SEASON", "type": "TOTAL", "group": None,
                    "table": [standing_entry(8, 1, 1, 1, 0, 0, 3, 1, 0)]}
    body = json.loads(standings_body("PL", [standing_entry(1, 1, 2, 2, 0, 0, 6, 4, 1)], extra_tables=[HOME_TABLE]))
    body["standings"].append(second_total)
    docs = frame(spark, [doc(1, "PL", "2025-10-01T07:00:00Z", json.dumps(body))])
    comps = spark.createDataFrame(COMPETITIONS, "code string, slug string, name string, area string, kind string, "
                                  "season_start string, tracked boolean")
    rows = st.raw_standings(docs, comps).collect()
    assert [(r.team_id, r.league_name, r.season, r.points) for r in rows] == [(1, "premier_league", 2025, 6)]


def test_unusable_documents_and_reasons(spark):
    docs = frame(spark, [
        doc(1, "PL", "2025-10-01T07:00:00Z", standings_body("PL", [], extra_tables=[]).replace('"TOTAL"', '"HOME"')),
        doc(2, "PL", "2025-10-02T07:00:00Z", '{"message": "error"}'),
        doc(3, "PL", "2025-10-03T07:00:00Z", '{"standings": [{"type": "TOTAL", "table": [{"posi'),
        doc(4, "PL", "2025-10-04T07:00:00Z", '{"message": "slow down", "errorCode": 429}', status=429),
        doc(5, "PL", "2025-10-05T07:00:00Z", "<html><body>503</body></html>", status=503),
    ])
    reasons = {r.doc_id: r.reason for r in documents.standing_documents(docs).collect()}
    assert reasons == {1: "no_total_table", 2: "no_total_table", 3: "malformed_json", 4: "http_error",
                       5: "http_error"}
    assert documents.latest_usable(documents.standing_documents(docs)).count() == 0


def test_latest_usable_document_wins_ties_by_doc_id(spark):
    body_a = standings_body("PL", [standing_entry(1, 1, 1, 1, 0, 0, 3, 1, 0)])
    body_b = standings_body("PL", [standing_entry(2, 1, 1, 1, 0, 0, 3, 1, 0)])
    docs = frame(spark, [
        doc(1, "PL", "2025-10-01T07:00:00Z", body_a),
        doc(2, "PL", "2025-10-05T07:00:00Z", body_b),
        doc(3, "PL", "2025-10-05T07:00:00Z", body_a),
        doc(4, "PL", "2025-10-09T07:00:00Z", "cut {"),
    ])
    latest = documents.latest_usable(documents.standing_documents(docs)).collect()
    assert [r.doc_id for r in latest] == [3]


def test_scorer_counts_keep_absent_apart_from_null(spark):
    body = scorers_body("PL", [
        scorer(1, 10, 5, assists=2, penalties=1),
        scorer(2, 10, 3, assists=None, penalties=None),
        scorer(3, 11, 2),
        scorer(3, 11, 2),
    ])
    no_competition = scorers_body("PD", [scorer(4, 12, 1)], competition=None)
    docs = frame(spark, [doc(1, "PL", "2025-10-01T07:00:00Z", body), doc(2, "PD", "2025-10-01T07:00:00Z", no_competition)])
    rows = sorted((r.player_id, r.goals, r.assists, r.penalties, r.league_name) for r in st.raw_scorers(docs).collect())
    assert rows == [
        (1, 5, 2, 1, "League PL"),
        (2, 3, None, None, "League PL"),
        (3, 2, 0, 0, "League PL"),
        (3, 2, 0, 0, "League PL"),
        (4, 1, 0, 0, ""),
    ]


def test_scorers_without_array_are_unusable(spark):
    docs = frame(spark, [
        doc(1, "PL", "2025-10-01T07:00:00Z", json.dumps({"count": 0, "scorers": None})),
        doc(2, "PL", "2025-10-02T07:00:00Z", json.dumps({"count": 0})),
        doc(3, "PL", "2025-10-03T07:00:00Z", json.dumps({"count": 0, "scorers": []})),
    ])
    reasons = {r.doc_id: r.reason for r in documents.scorer_documents(docs).collect()}
    assert reasons == {1: "no_scorers", 2: "no_scorers", 3: None}


def test_text_beside_the_json_value_makes_a_body_malformed(spark, scratch_dir):
    good = standings_body("PL", [standing_entry(1, 1, 6, 3, 1, 2, 10, 7, 5)])
    bodies = [good, good + " trailing", good + '{"b":2}', good + "}", good + ',"x":1', "", None, f"  {good}\n"]
    docs = [doc(k, "PL", "2025-10-10T07:00:00Z", body) for k, body in enumerate(bodies)]
    rows = documents.standing_documents(spark.createDataFrame(docs, FEED_DOCUMENT_SCHEMA)).collect()
    assert {r.doc_id for r in rows if r.reason is None} == {0, 7}
    assert {r.reason for r in rows if r.doc_id not in (0, 7)} == {"malformed_json"}

"""Shared fixtures: a local Spark session, the test-data folder and a small
landing folder built from rows the tests write themselves."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from touchline.sources.landing import COMPETITIONS_SCHEMA, FEED_DOCUMENT_SCHEMA, MATCH_FEED_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="touchline-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("touchline-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="touchline-case-")


def ts(text: str):
    import datetime as dt

    return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))


def match_row(fid, league, fetched, date, status, home, away, hg=None, ag=None, *, matchday=1,
              name=None, home_name="auto", away_name="auto", season="2025-08-01"):
    """One match feed row in the landed nested shape."""
    def side(team, label):
        if team is None:
            return None if label == "auto" else {"id": None, "name": label}
        return {"id": team, "name": f"Team {team}" if label == "auto" else label}

    return {
        "id": fid,
        "league_code": league,
        "fetched_at": ts(fetched),
        "competition": {"name": name or f"League {league}"},
        "season": None if season is None else {"start_date": season},
        "utc_date": date,
        "status": status,
        "matchday": matchday,
        "home_team": side(home, home_name) or {"id": None, "name": None},
        "away_team": side(away, away_name) or {"id": None, "name": None},
        "score": {"full_time": {"home": hg, "away": ag}},
    }


def write_landing(spark, folder: str, feed_rows, standing_docs, scorer_docs, competitions) -> str:
    """Writes the four landed tables as Parquet files into `folder`."""
    spark.createDataFrame(feed_rows, MATCH_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/match_feed.parquet")
    spark.createDataFrame(standing_docs, FEED_DOCUMENT_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/standing_docs.parquet"
    )
    spark.createDataFrame(scorer_docs, FEED_DOCUMENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/scorer_docs.parquet")
    spark.createDataFrame(competitions, COMPETITIONS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/competitions.parquet"
    )
    return folder


def standing_entry(team, position, played, won, draw, lost, points, gf, ga, gd=None, crest="auto"):
    return {
        "position": position,
        "team": {"id": team, "name": f"Team {team}", "shortName": "T",
                 "crest": f"crest/{team}.png" if crest == "auto" else crest},
        "playedGames": played, "form": None, "won": won, "draw": draw, "lost": lost, "points": points,
        "goalsFor": gf, "goalsAgainst": ga, "goalDifference": gf - ga if gd is None else gd,
    }


def standings_body(code, entries, season="2025-08-01", extra_tables=()):
    tables = list(extra_tables) + [{"stage": "REGULAR_SEASON", "type": "TOTAL", "group": None, "table": entries}]
    return json.dumps({
        "filters": {"season": "2025"}, "area": {"name": "Area"},
        "competition": {"name": f"League {code}", "code": code, "type": "LEAGUE"},
        "season": {"startDate": season, "endDate": "2026-05-31", "currentMatchday": 7},
        "standings": tables,
    })


def scorers_body(code, scorers, season="2025-08-01", competition="auto"):
    doc = {"count": len(scorers), "filters": {"limit": 10, "season": "2025"}, "season": {"startDate": season},
           "scorers": scorers}
    if competition == "auto":
        doc["competition"] = {"name": f"League {code}", "code": code}
    elif competition is not None:
        doc["competition"] = competition
    return json.dumps(doc)


def scorer(player, team, goals, **counts):
    """A scorer element; keyword counts (assists, penalties) are included only when given."""
    element = {"player": {"id": player, "name": f"Player {player}", "nationality": "X"},
               "team": {"id": team, "name": f"Team {team}"}, "playedMatches": 6, "goals": goals}
    element.update(counts)
    return element


def doc(doc_id, league, fetched, body, status=200):
    return {"doc_id": doc_id, "league_code": league, "fetched_at": ts(fetched), "http_status": status, "body": body}


COMPETITIONS = [
    {"code": "PL", "slug": "premier_league", "name": "League PL", "area": "A", "kind": "LEAGUE",
     "season_start": "2025-08-01", "tracked": True},
    {"code": "CL", "slug": "champions_league", "name": "League CL", "area": "A", "kind": "CUP",
     "season_start": "2025-08-01", "tracked": True},
]

F_AT = "2025-10-10T07:00:00Z"


def worked_example_rows():
    """The worked example: 13 fixtures, three PL standings rows, five scorers (all invented)."""
    rows = [
        match_row(1, "PL", F_AT, "2025-08-01T15:00:00Z", "FINISHED", 1, 2, 2, 0),
        match_row(2, "PL", F_AT, "2025-08-08T15:00:00Z", "FINISHED", 2, 1, 1, 1),
        match_row(3, "PL", F_AT, "2025-08-15T23:30:00Z", "FINISHED", 1, 3, 0, 1),
        match_row(4, "PL", F_AT, "2025-08-22T15:00:00Z", "FINISHED", 1, 2, 3, 1),
        match_row(5, "CL", F_AT, "2025-08-26T19:00:00Z", "FINISHED", 1, 9, 0, 2, matchday=None),
        match_row(6, "PL", F_AT, "2025-08-29T15:00:00Z", "FINISHED", 1, 3, None, None),
        match_row(7, "PL", F_AT, "2025-09-05T15:00:00Z", "FINISHED", 1, 2, 1, 0),
        match_row(8, "PL", F_AT, "2025-09-12T15:00:00Z", "FINISHED", 2, 1, 2, 0),
        match_row(9, "PL", F_AT, "2025-09-19T15:00:00Z", "TIMED", 1, 2),
        match_row(10, "PL", F_AT, "2025-09-26T15:00:00Z", "SCHEDULED", 3, 1),
        match_row(11, "CL", F_AT, "2025-09-30T19:00:00Z", "SCHEDULED", 2, 1, matchday=None),
        match_row(12, "PL", F_AT, "2025-10-03T15:00:00Z", "POSTPONED", 2, 1),
        match_row(13, "CL", F_AT, "2025-10-07T19:00:00Z", "TIMED", None, None, matchday=None,
                  home_name=None, away_name=None),
    ]
    standings = [doc(1, "PL", F_AT, standings_body("PL", [
        standing_entry(1, 1, 6, 3, 1, 2, 10, 7, 5),
        standing_entry(2, 2, 5, 1, 1, 3, 4, 4, 7),
        standing_entry(3, 3, 1, 1, 0, 0, 3, 1, 0),
    ]))]
    scorers = [
        doc(11, "PL", F_AT, scorers_body("PL", [
            scorer(101, 1, 4, assists=1, penalties=1),
            scorer(102, 2, 2, assists=None, penalties=None),
            scorer(103, 1, 0, assists=2, penalties=0),
            scorer(104, 3, 1),
        ])),
        doc(12, "CL", F_AT, scorers_body("CL", [scorer(105, 9, 2, assists=0, penalties=0)])),
    ]
    return rows, standings, scorers, COMPETITIONS


@pytest.fixture(scope="session")
def worked_example(spark) -> str:
    folder = tempfile.mkdtemp(prefix="touchline-example-")
    rows, standings, scorers, comps = worked_example_rows()
    return write_landing(spark, folder, rows, standings, scorers, comps)

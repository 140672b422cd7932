"""Fetch-day upserts, restart after a stop, and streaming jobs all end with
the same tables as the one-shot batch queries, whatever the arrival order."""

from __future__ import annotations

import random

import pytest

from tests.conftest import COMPETITIONS, match_row, write_landing
from touchline.operators import fixtures as fx
from touchline.plans import queries as q
from touchline.plans import upsert
from touchline.sources.landing import MATCH_FEED_SCHEMA
from touchline.streaming import feed as streams


def history_rows():
    """Invented fetch history: reschedules, late and corrected results, repeats."""
    rows = []
    for fid, (home, away) in enumerate([(1, 2), (3, 4), (2, 3), (4, 1), (1, 3), (2, 4)], start=100):
        rows.append(match_row(fid, "PL", "2025-08-01T07:00:00Z", "2025-08-20T14:00:00Z", "SCHEDULED", home, away))
        rows.append(match_row(fid, "PL", "2025-08-10T07:00:00Z", "2025-08-20T15:00:00+01:00", "TIMED", home, away))
    rows.append(match_row(100, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 1, 2, 2, 1))
    rows.append(match_row(100, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 1, 2, 2, 1))
    rows.append(match_row(100, "PL", "2025-08-25T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 1, 2, 2, 2))
    rows.append(match_row(101, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "POSTPONED", 3, 4))
    rows.append(match_row(101, "PL", "2025-09-02T07:00:00Z", "2025-09-01T14:00:00Z", "FINISHED", 3, 4, 0, 0))
    rows.append(match_row(102, "PL", "2025-08-28T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 2, 3, 1, 3))
    rows.append(match_row(103, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 4, 1, None, None))
    rows.append(match_row(104, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 1, 3, 1, 0))
    rows.append(match_row(104, "PL", "2025-08-30T07:00:00Z", "2025-08-20T14:00:00Z", "POSTPONED", 1, 3))
    return rows


@pytest.fixture(scope="module")
def history_landing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    return write_landing(spark, folder, history_rows(), [], [], COMPETITIONS)


def sorted_rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_upsert_equals_one_shot_ingest(spark, history_landing):
    expected = sorted_rows(fx.current_fixtures(q.landing.match_feed(spark, history_landing)), upsert.STATE_COLUMNS)
    got = sorted_rows(q.upsert_fixture_state(spark, history_landing), upsert.STATE_COLUMNS)
    assert got == expected


class Stop(Exception):
    pass


def test_resume_after_stops_equals_uninterrupted(spark, history_landing, tmp_path):
    feed = q.landing.match_feed(spark, history_landing)
    table_dir = str(tmp_path / "state")
    seen = []

    def stop_at(batch):
        def hook(key):
            seen.append(key)
            if len(seen) == batch:
                raise Stop(key)
        return hook

    for batch in (2, 3, 2):
        seen.clear()
        with pytest.raises(Stop):
            upsert.ingest_by_fetch_day(spark, feed, table_dir, before_batch=stop_at(batch))
    table = upsert.FixtureStateTable(spark, table_dir)
    committed = list(table.committed_batches())
    assert committed == sorted(committed) and len(committed) == 1 + 2 + 1
    final = upsert.ingest_by_fetch_day(spark, feed, table_dir)
    expected = sorted_rows(fx.current_fixtures(feed), upsert.STATE_COLUMNS)
    assert sorted_rows(final, upsert.STATE_COLUMNS) == expected
    assert len(table.committed_batches()) == len(upsert.fetch_days(feed))


def test_half_written_batch_leaves_no_trace(spark, history_landing, tmp_path):
    feed = q.landing.match_feed(spark, history_landing)
    table_dir = str(tmp_path / "state")
    table = upsert.FixtureStateTable(spark, table_dir)
    days = list(upsert.fetch_days(feed))
    table.merge(days[0].isoformat(), feed.where("fetched_at < '2025-08-02'"))
    before = sorted_rows(table.read(), upsert.STATE_COLUMNS)
    # A stop between writing a version and committing it: the version is written, the log is not.
    upsert.merge_rows(table.read(), feed).write.parquet(f"{table_dir}/v-orphan")
    assert sorted_rows(table.read(), upsert.STATE_COLUMNS) == before
    assert list(table.committed_batches()) == [days[0].isoformat()]


def test_rows_that_land_late_for_a_committed_day_are_merged(spark, history_landing, tmp_path):
    feed, table_dir = q.landing.match_feed(spark, history_landing), str(tmp_path / "state")
    upsert.ingest_by_fetch_day(spark, feed.where("id != 103 and fetched_at < '2025-08-22'"), table_dir)
    merged = []
    late = upsert.ingest_by_fetch_day(spark, feed.where("fetched_at < '2025-08-22'"), table_dir, before_batch=merged.append)
    assert merged == ["2025-08-01", "2025-08-10", "2025-08-21"]
    expected = fx.current_fixtures(feed.where("fetched_at < '2025-08-22'"))
    assert sorted_rows(late, upsert.STATE_COLUMNS) == sorted_rows(expected, upsert.STATE_COLUMNS)


@pytest.fixture(scope="module")
def shuffled_feed_folder(spark, tmp_path_factory):
    """The history split into single-row files landing in a random order."""
    folder = str(tmp_path_factory.mktemp("stream"))
    rows = history_rows()
    random.Random(7).shuffle(rows)
    for i, row in enumerate(rows):
        spark.createDataFrame([row], MATCH_FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def _glob_stream(spark, folder):
    return spark.read.schema(MATCH_FEED_SCHEMA).parquet(f"{folder}/part-*")


def test_stream_fixture_state_equals_batch(spark, shuffled_feed_folder, tmp_path, history_landing):
    expected = sorted_rows(fx.current_fixtures(q.landing.match_feed(spark, history_landing)), upsert.STATE_COLUMNS)
    out = str(tmp_path / "out")
    parts = [f"{shuffled_feed_folder}/{p}" for p in sorted(__import__("os").listdir(shuffled_feed_folder))]
    flat_dir = str(tmp_path / "landing")
    import shutil

    __import__("os").makedirs(flat_dir)
    for i, p in enumerate(parts):
        for name in __import__("os").listdir(p):
            if name.endswith(".parquet"):
                shutil.copy(f"{p}/{name}", f"{flat_dir}/feed-{i:03d}.parquet")
    got = streams.stream_fixture_state(spark, flat_dir, out, files_per_batch=3)
    assert sorted_rows(got, upsert.STATE_COLUMNS) == expected
    # A restart over the same checkpoint reads nothing new and changes nothing.
    again = streams.stream_fixture_state(spark, flat_dir, out, files_per_batch=3)
    assert sorted_rows(again, upsert.STATE_COLUMNS) == expected
    forms = streams.stream_team_form(spark, flat_dir, str(tmp_path / "forms"), files_per_batch=2)
    want_forms = q.team_form_strings(spark, history_landing)
    cols = ["team_id", "team_form", "team_form_home", "team_form_away"]
    assert sorted_rows(forms, cols) == sorted_rows(want_forms, cols)
    comps = q.landing.competitions(spark, history_landing)
    tables = streams.stream_league_table(spark, flat_dir, comps, str(tmp_path / "tables"), files_per_batch=4)
    want_tables = q.recompute_league_table(spark, history_landing)
    assert sorted_rows(tables, want_tables.columns) == sorted_rows(want_tables, want_tables.columns)
    volume = streams.stream_fetch_volume(spark, flat_dir, str(tmp_path / "volume"), files_per_batch=5)
    feed = q.landing.match_feed(spark, history_landing)
    from pyspark.sql import functions as F

    from touchline.functions.columns import utc_day

    want_volume = feed.groupBy("league_code", utc_day(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("matches")
    )
    cols = ["league_code", "fetch_date", "rows", "matches"]
    assert sorted_rows(volume, cols) == sorted_rows(want_volume, cols)


def test_history_append_is_idempotent(spark, history_landing, tmp_path):
    from touchline.plans import refresh

    feed = q.landing.match_feed(spark, history_landing)
    table = str(tmp_path / "history")
    refresh.append_feed_history(spark, feed.where("fetched_at < '2025-08-22'"), table)
    refresh.append_feed_history(spark, feed, table)
    refresh.append_feed_history(spark, feed, table)
    rows = spark.read.parquet(table)
    distinct = feed.select("id", "fetched_at").distinct().count()
    assert rows.count() == distinct
    assert rows.select("fixture_id", "fetched_at").distinct().count() == distinct


def test_streams_read_a_feed_of_part_files(spark, worked_example, scratch_dir):
    feed = spark.read.parquet(f"{worked_example}/match_feed.parquet")
    feed.repartition(3).write.parquet(f"{scratch_dir}/match_feed.parquet")
    rows = q.stream_fixture_state(spark, scratch_dir).select("fixture_id").collect()
    assert sorted(r.fixture_id for r in rows) == list(range(1, 14))


def test_a_stop_before_the_output_loses_no_team(spark, tmp_path, monkeypatch):
    """A match moves to other teams; the run stops before the forms are replaced, and is started again."""
    landing = str(tmp_path / "landing")
    first = [match_row(1, "PL", "2025-08-21T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 1, 2, 2, 1),
             match_row(2, "PL", "2025-08-21T07:00:00Z", "2025-08-19T14:00:00Z", "FINISHED", 1, 2, 0, 1)]
    moved = [match_row(1, "PL", "2025-08-22T07:00:00Z", "2025-08-20T14:00:00Z", "FINISHED", 3, 4, 2, 1)]
    write = lambda rows: spark.createDataFrame(rows, MATCH_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    write(first)
    streams.stream_team_form(spark, landing, str(tmp_path / "out"))
    write(moved)

    def stop(*args):
        raise Stop

    with monkeypatch.context() as patched:
        patched.setattr(streams, "replace_groups", stop)
        with pytest.raises(Exception, match="Stop"):
            streams.stream_team_form(spark, landing, str(tmp_path / "out"))
    forms = streams.stream_team_form(spark, landing, str(tmp_path / "out"))
    assert sorted_rows(forms, ["team_id", "team_form"]) == [(1, "L"), (2, "W"), (3, "W"), (4, "L")]

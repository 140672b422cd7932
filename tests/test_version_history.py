"""Versions of matches: periods without gaps, in any order of arrival."""

from __future__ import annotations

import random

from tests.conftest import match_row
from touchline.operators.fixtures import current_fixtures
from touchline.operators.versions import VERSION_COLUMNS
from touchline.plans import changes, version_history
from touchline.sources.landing import MATCH_FEED_SCHEMA


def fetched(day):
    return f"2025-09-{day:02d}T07:00:00Z"


def rows_of(df):
    return sorted(df.select(*VERSION_COLUMNS).collect(), key=lambda r: (r.fixture_id, r.version))


def test_a_late_row_splits_and_a_later_one_joins(spark, scratch_dir):
    row = lambda day, status: match_row(1, "PL", fetched(day), None, status, 1, 2)
    def versions(*rows):
        found = version_history.add_fetches(spark, spark.createDataFrame(rows, MATCH_FEED_SCHEMA), f"{scratch_dir}/t")
        return [(r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows_of(found)]
    assert versions(row(1, "TIMED"), row(5, "TIMED")) == [(1, "TIMED", 1, None)]
    assert versions(row(3, "POSTPONED")) == [(1, "TIMED", 1, 3), (2, "POSTPONED", 3, 5), (3, "TIMED", 5, None)]
    assert versions(row(4, "POSTPONED"), row(1, "TIMED")) == [(1, "TIMED", 1, 3), (2, "POSTPONED", 3, 5), (3, "TIMED", 5, None)]
    assert versions(row(2, "TIMED"), row(7, "TIMED"), row(8, "FINISHED"))[-2:] == [(3, "TIMED", 5, 8), (4, "FINISHED", 8, None)]


def test_order_of_arrival_and_reruns_change_nothing(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(changes, "MOST_PARTS", 3)  # so that parts are joined in between
    rng = random.Random(3)
    rows = [match_row(f, "PL", fetched(day), None, rng.choice(["TIMED", "FINISHED"]), 1, 2, rng.choice([None, 1]), 0, home_name=rng.choice([None, "A", "a"]))
            for f in range(12) for day in rng.sample(range(1, 29), rng.randint(1, 6))]
    feed = spark.createDataFrame(rows + rows[:5], MATCH_FEED_SCHEMA)
    whole = version_history.add_fetches(spark, feed, f"{scratch_dir}/whole")
    rng.shuffle(rows)
    for k in range(5):
        parts = version_history.add_fetches(spark, spark.createDataFrame(rows[k::5], MATCH_FEED_SCHEMA), f"{scratch_dir}/parts")
    assert rows_of(parts) == rows_of(whole)
    batches = version_history.version_table(spark, f"{scratch_dir}/parts").committed_batches()
    assert rows_of(version_history.add_fetches(spark, feed, f"{scratch_dir}/parts")) == rows_of(whole)
    assert version_history.version_table(spark, f"{scratch_dir}/parts").committed_batches() == batches
    for before, after in zip(rows_of(whole), rows_of(whole)[1:]):
        assert before.valid_to == after.valid_from if before.fixture_id == after.fixture_id else before.valid_to is None
    state = VERSION_COLUMNS[:1] + VERSION_COLUMNS[4:]
    assert sorted(map(str, whole.where("valid_to is null").select(*state).collect())) == sorted(map(str, current_fixtures(feed).select(*state).collect()))

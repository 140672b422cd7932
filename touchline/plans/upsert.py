"""Incremental, restartable ingestion of the match feed.

The raw fixtures table is kept current by merging fetch-day batches into it,
keyed by fixture id, the newest fetch winning. Each merge appends the batch's
newest rows only (see `changes`); the commit is one new marker file (renamed
into place whole) that names every part and every batch merged so far. So:

- a batch is either fully committed or leaves no trace (a part written before
  a stop is never pointed to);
- a restart reads the latest marker, skips the batches it lists and redoes the
  first one that is missing;
- the marker also keeps a fingerprint of each batch's rows, so a day for which
  rows landed later is merged again;
- merging a batch twice changes nothing, because the newest fetch wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import utc_day
from touchline.operators import fixtures as fx
from touchline.plans import storage
from touchline.plans.changes import ChangeTable

BATCH, UNDATED = "_batch", "undated"
STATE_COLUMNS = fx.RAW_FIXTURE_COLUMNS + ["fetched_at"]


def fetch_days(feed: DataFrame) -> dict[dt.date | None, str]:
    """The UTC calendar days of fetched_at, oldest first (one per batch), each with a fingerprint of its rows.

    A fingerprint begins with the number of rows and a colon. Rows without a fetch time are a batch of their own, None.
    """
    rows = feed.select(utc_day(F.col("fetched_at")).alias("day"), F.xxhash64("id", "fetched_at").cast("decimal(20,0)").alias("row"))
    days = rows.groupBy("day").agg(F.count("*").alias("n"), F.sum("row").alias("total")).orderBy("day")
    return {r.day: f"{r.n}:{r.total}" for r in days.collect()}


def merge_rows(current: DataFrame | None, rows: DataFrame) -> DataFrame:
    """The table after merging feed rows: per fixture id, the newest fetch.

    A stored row is replaced only by a strictly later fetch; rows equal in
    (fixture_id, fetched_at) are copies, so either one may be kept.
    """
    incoming = fx.latest_per_fixture(fx.flatten_matches(rows)).select(*STATE_COLUMNS)
    if current is None:
        return incoming
    return fx.latest_per_fixture(current.select(*STATE_COLUMNS).unionByName(incoming))


class FixtureStateTable(ChangeTable):
    """A raw fixtures table (plus fetched_at) merged batch by batch."""

    def __init__(self, spark: SparkSession, table_dir: str):
        super().__init__(spark, table_dir, fx.latest_per_fixture)

    def merge(self, batch: str, rows: DataFrame, fingerprint: str = "") -> None:
        """Merges one batch and commits it with one new commit marker, unless it was committed with this fingerprint."""
        if self.committed_batches().get(batch) != fingerprint:
            self.append(batch, merge_rows(None, rows), fingerprint)


DAYS_A_WRITE = 31
"""Fetch days whose rows one job writes; each is still committed on its own."""
ROWS_A_TASK = 250_000
"""About the most rows that one task sorts and writes, however well they compress."""


def _midnight(day: dt.date) -> Column:
    """The start of a UTC day; a literal, so that Parquet statistics let a scan skip other days."""
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def _fetched_within(days: list[dt.date | None]) -> Column:
    """Whether a row was fetched from the first to the last of some UTC days; None stands for rows without a time."""
    at, dated = F.col("fetched_at"), [d for d in days if d is not None]
    within = F.lit(False) if not dated else (at >= _midnight(min(dated))) & (at < _midnight(max(dated) + dt.timedelta(days=1)))
    return within | at.isNull() if None in days else within


def ingest_by_fetch_day(
    spark: SparkSession,
    feed: DataFrame,
    table_dir: str,
    before_batch: Callable[[str], None] | None = None,
) -> DataFrame:
    """Merges the feed into the table one fetch day at a time, in day order.

    Batches already committed are skipped, unless rows landed for their day since.
    One job writes the rows of up to `DAYS_A_WRITE` days, a folder each with as many
    files as the day's rows need, so that no task holds a whole day. The days are
    then committed day by day. `before_batch` is called with each batch key before
    it is merged; a stop raised there, or anywhere during a merge, leaves the table
    at its last committed batch. Returns the table after the last batch.
    """
    table = FixtureStateTable(spark, table_dir)
    done = table.committed_batches()
    key_of = lambda day: UNDATED if day is None else day.isoformat()
    pending = [(day, fingerprint) for day, fingerprint in fetch_days(feed).items() if done.get(key_of(day)) != fingerprint]
    batch = F.coalesce(utc_day(F.col("fetched_at")).cast("string"), F.lit(UNDATED))
    for start in range(0, len(pending), DAYS_A_WRITE):
        days = pending[start: start + DAYS_A_WRITE]
        rows = fx.flatten_matches(feed.where(_fetched_within([d for d, _ in days]))).select(*STATE_COLUMNS, batch.alias(BATCH))
        held = sum(int(fingerprint.partition(":")[0]) for _, fingerprint in days)
        tasks = max(spark.sparkContext.defaultParallelism, -(-held // ROWS_A_TASK))
        rows = rows.where(F.col(BATCH).isin([key_of(d) for d, _ in days])).repartitionByRange(tasks, BATCH, "fixture_id")
        version = storage.write_version(rows, table.table_dir, [BATCH])
        for day, fingerprint in days:
            if before_batch is not None:
                before_batch(key_of(day))
            table.commit_part(key_of(day), f"{version}/{BATCH}={key_of(day)}", fingerprint)
    out = table.read()
    if out is None:
        return spark.createDataFrame([], fx.current_fixtures(feed).select(*STATE_COLUMNS).schema)
    return out

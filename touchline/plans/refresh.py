"""Ingestion jobs and the full refresh.

Ingestion turns landed feeds into the three raw tables; the refresh then
rebuilds staging and intermediate models (published as views), writes the
marts as tables, and runs the declared checks on what was published.

Every table is replaced through `storage.replace_table`, so a failed run
leaves the previous tables readable.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import fixtures as fx
from touchline.operators import audit, history, quality, serving
from touchline.operators import standings as st
from touchline.operators.ingestion import ingest_counts, leagues_frame, requested_leagues
from touchline.plans import storage
from touchline.plans.checks import SUITE
from touchline.plans.models import Models
from touchline.sources import documents
from touchline.sources import match_documents as md

STANDINGS_KINDS = ("LEAGUE",)

REJECT_COLUMNS = ["doc_id", "league_code", "fetched_at", "http_status", "reason"]


class EmptyFeedError(RuntimeError):
    """A requested competition has no rows in a feed."""


class DataCheckFailure(RuntimeError):
    """An error-severity data check failed; the report was written first."""

    def __init__(self, message: str, report_dir: str):
        super().__init__(message)
        self.report_dir = report_dir


@dataclass
class Ingested:
    """A written raw table, and the written report of its rows per league and in total."""

    table_dir: str
    counts: DataFrame


def table_dirs(out_root: str) -> dict[str, str]:
    root = out_root.rstrip("/")
    return {
        "fixtures": f"{root}/raw/fixtures",
        "standings": f"{root}/raw/standings",
        "top_scorers": f"{root}/raw/top_scorers",
        "fixtures_rejects": f"{root}/raw/fixtures_rejects",
        "standings_rejects": f"{root}/raw/standings_rejects",
        "top_scorers_rejects": f"{root}/raw/top_scorers_rejects",
        "fixtures_counts": f"{root}/raw/fixtures_counts",
        "standings_counts": f"{root}/raw/standings_counts",
        "top_scorers_counts": f"{root}/raw/top_scorers_counts",
        "load_report": f"{root}/raw/load_report",
        "team_performance": f"{root}/marts/team_performance",
        "player_performance": f"{root}/marts/player_performance",
        "fixture_previews": f"{root}/marts/fixture_previews",
        "team_pages": f"{root}/pages/teams",
        "page_fixtures": f"{root}/pages/fixtures",
        "check_report": f"{root}/checks/report",
    }


def read_mart(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """A table that `refresh` published, by its name in `table_dirs`; the dashboard's operators run on it."""
    return storage.read_table(spark, table_dirs(out_root)[name])


def _reported(counts: DataFrame, report_dir: str) -> DataFrame:
    """`counts`, written as a report table (a row per league).

    Only the finished rows go to one task; `coalesce` would count the whole feed there.
    """
    storage.replace_table(counts.repartition(1), report_dir)
    return storage.read_table(counts.sparkSession, report_dir)


def _write_rejects(docs: DataFrame, table_dir: str) -> None:
    """Writes the documents that cannot be used, with their reasons."""
    storage.replace_table(docs.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), table_dir)


def _requested(spark: SparkSession, competitions: DataFrame, leagues: Iterable[str] | None, kinds=None) -> DataFrame:
    if leagues is None:
        return requested_leagues(competitions, kinds)
    frame = leagues_frame(spark, leagues)
    if kinds is None:
        return frame
    return frame.join(requested_leagues(competitions, kinds), "league_code", "left_semi")


def ingest_match_feed(
    spark: SparkSession, feed: DataFrame, out_root: str, leagues: Iterable[str] | None = None,
    requested: DataFrame | None = None,
) -> Ingested:
    """Writes the raw fixtures table (plus fetched_at) and counts rows per league.

    `leagues` None ingests every code present in the feed; it reports those, or
    the codes in `requested` (league_code).
    """
    dirs = table_dirs(out_root)
    raw = fx.current_fixtures(feed, leagues)
    storage.replace_table(raw, dirs["fixtures"])
    table = storage.read_table(spark, dirs["fixtures"])
    if requested is None:
        requested = feed.select("league_code").distinct() if leagues is None else leagues_frame(spark, leagues)
    return Ingested(dirs["fixtures"], _reported(ingest_counts(table, requested, "fixtures"), dirs["fixtures_counts"]))


def ingest_match_documents(spark: SparkSession, folder: str, out_root: str, bundled: bool = False) -> Ingested:
    """Writes the raw fixtures table from landed JSON responses (see `match_documents`).

    Responses that cannot be used are written with their reason. The report has
    every league with a landed response, also if none of them can be used.
    """
    docs = md.match_documents(spark, folder, bundled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = docs.where("reason is not null").select("league_code", "fetched_at", "reason", "body")
        storage.replace_table(rejects, table_dirs(out_root)["fixtures_rejects"])
        return ingest_match_feed(spark, md.matches_in(docs), out_root, requested=docs.select("league_code").distinct())
    finally:
        docs.unpersist()


def ingest_standings_feed(
    spark: SparkSession, standing_docs: DataFrame, competitions: DataFrame, out_root: str
) -> Ingested:
    """Writes the raw standings table and the rejected documents with reasons."""
    dirs = table_dirs(out_root)
    docs = documents.standing_documents(standing_docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_rejects(docs, dirs["standings_rejects"])
        entries = documents.standing_entries(documents.latest_usable(docs), competitions)
        storage.replace_table(entries, dirs["standings"])
    finally:
        docs.unpersist()
    table = storage.read_table(spark, dirs["standings"])
    requested = standing_docs.select("league_code").distinct()
    return Ingested(dirs["standings"], _reported(ingest_counts(table, requested, "standings"), dirs["standings_counts"]))


def ingest_scorers_feed(spark: SparkSession, scorer_docs: DataFrame, out_root: str) -> Ingested:
    """Writes the raw top-scorers table and the rejected documents with reasons."""
    dirs = table_dirs(out_root)
    docs = documents.scorer_documents(scorer_docs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_rejects(docs, dirs["top_scorers_rejects"])
        storage.replace_table(documents.scorer_entries(documents.latest_usable(docs)), dirs["top_scorers"])
    finally:
        docs.unpersist()
    table = storage.read_table(spark, dirs["top_scorers"])
    requested = scorer_docs.select("league_code").distinct()
    return Ingested(dirs["top_scorers"], _reported(ingest_counts(table, requested, "scorers"), dirs["top_scorers_counts"]))


def feed_row_counts(
    spark: SparkSession, models: Models, leagues: Iterable[str] | None = None
) -> DataFrame:
    """Rows per requested competition for the three feeds, zero included, with totals.

    Requested: `leagues`, or every code in competitions; standings only for
    competitions of kind LEAGUE.
    """
    comps = models.competitions
    all_codes = _requested(spark, comps, leagues)
    league_codes = _requested(spark, comps, leagues, STANDINGS_KINDS)
    return (
        ingest_counts(models.raw_fixtures, all_codes, "fixtures")
        .unionByName(ingest_counts(models.raw_standings, league_codes, "standings"))
        .unionByName(ingest_counts(models.raw_scorers, all_codes, "scorers"))
    )


def _publish_views(models: Models) -> dict[str, DataFrame]:
    """Registers the staging and intermediate models as temporary views."""
    views = {
        "stage_fixtures": models.stage_fixtures,
        "stage_standings": models.stage_standings,
        "stage_scorers": models.stage_scorers.select(*st.STAGED_SCORER_COLUMNS),
        "home_venue_stats": models.home_venue_stats,
        "away_venue_stats": models.away_venue_stats,
        "recent_matches_by_venue": models.recent_by_venue,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_data_checks(models: dict[str, DataFrame], report_dir: str, fail_on_error: bool = True) -> DataFrame:
    """Runs the declared suite, writes the report, then fails on any error check."""
    report = quality.run_checks(models, SUITE)
    storage.replace_table(report.repartition(1), report_dir)
    spark = report.sparkSession
    written = storage.read_table(spark, report_dir)
    if fail_on_error:
        failed = quality.failed_errors(written)
        if not failed.isEmpty():
            names = [f"{r.model}.{r.column_name}:{r.check_name}" for r in failed.collect()]
            raise DataCheckFailure(f"error-severity checks failed: {', '.join(names)}", report_dir)
    return written


def refresh(
    spark: SparkSession,
    data_dir: str,
    out_root: str,
    leagues: Iterable[str] | None = None,
    allow_empty: bool = False,
    fail_on_error: bool = True,
) -> DataFrame:
    """Full refresh from the landed tables in `data_dir` into `out_root`.

    1. Stops before writing anything if a requested league has no rows in a
       feed, unless `allow_empty`.
    2. Writes the three raw tables, the report of their rows per league, and
       the documents that could not be used.
    3. Publishes staging and intermediate models as views over them.
    4. Writes the team mart, then the fixture mart over the written team
       mart, and the player mart.
    5. Runs every check on the published models, writes the report, and
       then raises `DataCheckFailure` if an error-severity check failed
       (`fail_on_error`). Published tables are not rolled back.

    Returns the check report.
    """
    dirs = table_dirs(out_root)
    feeds = Models.from_landing(spark, data_dir, leagues)
    raws = {
        "fixtures": feeds.current_fixtures.persist(StorageLevel.MEMORY_AND_DISK),
        "standings": feeds.standing_entries.persist(StorageLevel.MEMORY_AND_DISK),
        "top_scorers": feeds.scorer_entries.persist(StorageLevel.MEMORY_AND_DISK),
    }
    try:
        counts = feed_row_counts(spark, feeds, leagues)
        empties = counts.where(F.col("empty"))
        if not allow_empty and not empties.isEmpty():
            names = [f"{r.feed}/{r.league_code}" for r in empties.collect()]
            raise EmptyFeedError(f"requested leagues without rows: {', '.join(names)}")
        for name, df in raws.items():
            storage.replace_table(df, dirs[name])
        _reported(counts, dirs["load_report"])
        _write_rejects(documents.standing_documents(feeds.standing_docs), dirs["standings_rejects"])
        _write_rejects(documents.scorer_documents(feeds.scorer_docs), dirs["top_scorers_rejects"])
    finally:
        for df in raws.values():
            df.unpersist()

    models = Models.from_raw(
        storage.read_table(spark, dirs["fixtures"]),
        storage.read_table(spark, dirs["standings"]),
        storage.read_table(spark, dirs["top_scorers"]),
    )
    published = _publish_views(models)
    storage.replace_table(models.team_performance, dirs["team_performance"])
    team_mart = storage.read_table(spark, dirs["team_performance"])
    storage.replace_table(models.fixture_previews(team_mart), dirs["fixture_previews"])
    storage.replace_table(models.player_performance, dirs["player_performance"])
    published.update(
        team_performance=team_mart,
        player_performance=storage.read_table(spark, dirs["player_performance"]),
        fixture_previews=storage.read_table(spark, dirs["fixture_previews"]),
    )
    return run_data_checks(published, dirs["check_report"], fail_on_error)

def publish_team_pages(spark: SparkSession, out_root: str) -> DataFrame:
    """Writes every team's dashboard page, and its upcoming fixtures in date order, from the published marts alone."""
    dirs = table_dirs(out_root)
    team_mart, fixture_mart = (read_mart(spark, out_root, m) for m in ("team_performance", "fixture_previews"))
    storage.replace_table(serving.team_pages(team_mart, fixture_mart), dirs["team_pages"])
    order = ["team_name", "fixture_date", "fixture_id"]
    fixtures = serving.page_fixtures(fixture_mart).repartitionByRange(*order).sortWithinPartitions(*order)
    storage.replace_table(fixtures, dirs["page_fixtures"])
    return storage.read_table(spark, dirs["team_pages"])


@dataclass
class Quarantined:
    quarantine_dir: str
    valid: DataFrame


def quarantine_matches(spark: SparkSession, feed: DataFrame, out_root: str) -> Quarantined:
    """Writes invalid match rows with their reasons to a quarantine table.

    Returns the quarantine table folder and the valid rows, in the landed
    feed's shape, to pass on to ingestion.
    """
    checked = audit.invalid_match_reasons(feed)
    quarantine_dir = f"{out_root.rstrip('/')}/raw/match_quarantine"
    storage.replace_table(audit.quarantined_matches(checked), quarantine_dir)
    return Quarantined(quarantine_dir, audit.valid_matches(checked))


def append_feed_history(spark: SparkSession, feed: DataFrame, table_dir: str) -> str:
    """Appends fetches not yet in the history table; rerunning adds nothing.

    The table is partitioned by UTC fetch_date (one folder per day, a number
    bounded by the calendar) and each file is sorted by league_code, so
    Parquet statistics let readers skip other leagues' row groups without a
    folder per (league, day). New rows are found with an anti-join on
    (fetch_date, league_code, fixture_id, fetched_at), which reads only the days
    between the batch's first and last.
    """
    batch = history.feed_history(feed)
    if storage.exists(spark, table_dir):
        existing = spark.read.parquet(table_dir).select("fetch_date", "league_code", "fixture_id", "fetched_at")
        days = batch.agg(F.min("fetch_date").alias("first"), F.max("fetch_date").alias("last")).first()
        existing = existing.where(F.col("fetch_date").between(F.lit(days["first"]), F.lit(days["last"])))
        batch = batch.join(existing, ["fetch_date", "league_code", "fixture_id", "fetched_at"], "left_anti")
    (
        batch.repartitionByRange("fetch_date", "league_code", "fixture_id")
        .sortWithinPartitions("league_code", "fixture_id", "fetched_at")
        .write.mode("append")
        .partitionBy("fetch_date")
        .parquet(table_dir)
    )
    return table_dir

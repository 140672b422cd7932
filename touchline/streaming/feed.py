"""Continuous jobs over the match feed.

Each job reads the feed with `readStream` under its declared schema and
keeps its state in Spark's checkpointed state store, so a restart resumes
from the last committed micro-batch without losing or double counting rows:

- Current match state: a streaming aggregation keyed by fixture id keeps the
  row with the latest fetched_at (`max_by`), however late older rows come.
- Team form and league tables: each micro-batch upserts the changed match
  states into a state table, then recomputes only the teams or leagues those
  matches touch and upserts them into the output table.
- Fetch volume: a streaming count per (competition, fetch day, match); each
  micro-batch upserts those counts and recomputes the touched days.

No watermark is set: a row however late must still count, so state is kept
for every key. Output tables are versioned and replaced only on success, and
each micro-batch's upsert is idempotent, so a batch replayed after a failure
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import utc_day
from touchline.operators import fixtures as fx
from touchline.operators import form, league
from touchline.plans import storage
from touchline.sources.landing import MATCH_FEED_SCHEMA

STATE_COLUMNS = fx.RAW_FIXTURE_COLUMNS + ["fetched_at"]


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The match feed files in `folder` whose names match `file_glob`, as a stream.

    New files landing in the folder are picked up as they arrive.
    """
    reader = spark.readStream.schema(MATCH_FEED_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def latest_match_states(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per fixture id, the flat row of its latest fetch.

    In update mode each micro-batch emits the ids whose state it touched. Rows are
    dealt out by id first, else each task would sort a whole file split for `max_by`.
    """
    flat = fx.flatten_matches(stream).repartition("fixture_id")
    others = [c for c in STATE_COLUMNS if c != "fixture_id"]
    return (
        flat.groupBy("fixture_id")
        .agg(F.max_by(F.struct(*others), F.col("fetched_at")).alias("_row"))
        .select("fixture_id", *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def run_until_caught_up(
    updates: DataFrame, checkpoint_dir: str, on_batch: Callable[[DataFrame, int], None]
) -> None:
    """Runs a streaming query over everything available now, then stops."""
    def kept_for_the_batch(rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist()  # else every use computes the stateful aggregate anew
        try:
            on_batch(rows, batch_id)
        finally:
            rows.unpersist()

    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(kept_for_the_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _read_or_none(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return None if storage.current_version(spark, table_dir) is None else storage.read_table(spark, table_dir)


def upsert(spark: SparkSession, table_dir: str, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces the rows of `table_dir` whose keys occur in `rows`; returns the new table."""
    current = _read_or_none(spark, table_dir)
    merged = rows if current is None else current.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
    storage.replace_table(merged, table_dir)
    return storage.read_table(spark, table_dir)


def replace_groups(
    spark: SparkSession, table_dir: str, touched: DataFrame, rows: DataFrame, keys: list[str]
) -> DataFrame:
    """Replaces every row whose keys are in `touched` by `rows` (which may have fewer)."""
    current = _read_or_none(spark, table_dir)
    merged = rows if current is None else current.join(touched, keys, "left_anti").unionByName(rows)
    storage.replace_table(merged, table_dir)
    return storage.read_table(spark, table_dir)


def _merged_state(spark: SparkSession, state_dir: str, updates: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Merges changed match states: (previous rows of the changed ids, new state, its version).

    The new state is written but not current. Commit the version after the output is replaced: a batch that
    is replayed after a stop in between then still finds the previous rows, and their old teams and leagues.
    """
    updates = updates.select(*STATE_COLUMNS)
    current = _read_or_none(spark, state_dir)
    if current is None:
        previous, merged = spark.createDataFrame([], updates.schema), updates
    else:
        previous = current.join(updates.select("fixture_id"), "fixture_id", "left_semi")
        merged = current.join(updates.select("fixture_id"), "fixture_id", "left_anti").unionByName(updates)
    version = storage.write_version(merged, state_dir)
    return previous, spark.read.schema(merged.schema).parquet(f"{state_dir}/{version}"), version


def stream_fixture_state(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keeps the current state of every match while feed rows stream in."""
    out_dir = out_dir.rstrip("/")
    table_dir = f"{out_dir}/fixture_state"

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        upsert(spark, table_dir, updates.select(*STATE_COLUMNS), ["fixture_id"])

    run_until_caught_up(
        latest_match_states(read_feed_stream(spark, feed_dir, file_glob, files_per_batch)), f"{out_dir}/_checkpoint", on_batch
    )
    return storage.read_table(spark, table_dir)


def _written_keys(spark: SparkSession, keys: DataFrame, folder: str) -> DataFrame:
    """The distinct keys that a micro-batch touched, written and read back.

    Spark does not recognise persisted rows of a micro-batch that a plan joins several times, and would compute
    the stateful aggregate anew for each join.
    """
    version = storage.write_version(keys.distinct(), folder)
    return spark.read.schema(keys.schema).parquet(f"{folder}/{version}")


def _teams_of(rows: DataFrame) -> DataFrame:
    return rows.select(F.explode(F.array("home_team_id", "away_team_id")).alias("team_id")).where(
        F.col("team_id").isNotNull()
    )


def stream_team_form(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Keeps every team's form strings current while feed rows stream in.

    A micro-batch recomputes only the teams of the matches it changed (with
    their teams before and after the change) and upserts those teams.
    """
    out_dir = out_dir.rstrip("/")
    state_dir, forms_dir = f"{out_dir}/fixture_state", f"{out_dir}/team_form"

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        previous, state, version = _merged_state(spark, state_dir, updates)
        touched = _written_keys(spark, _teams_of(updates).unionByName(_teams_of(previous)), f"{out_dir}/touched_teams")
        finished = fx.finished_fixtures(fx.stage_fixtures(state))
        involved = finished.join(
            touched.withColumnRenamed("team_id", "home_team_id"), "home_team_id", "left_semi"
        ).unionByName(
            finished.join(touched.withColumnRenamed("team_id", "away_team_id"), "away_team_id", "left_semi")
        ).dropDuplicates(["fixture_id"])
        forms = form.form_strings(form.recent_by_venue(form.team_match_results(involved)))
        forms = forms.join(touched, "team_id", "left_semi")
        replace_groups(spark, forms_dir, touched, forms, ["team_id"])
        storage.commit(spark, state_dir, version)

    run_until_caught_up(
        latest_match_states(read_feed_stream(spark, feed_dir, file_glob, files_per_batch)), f"{out_dir}/_checkpoint", on_batch
    )
    return storage.read_table(spark, forms_dir)


def stream_league_table(
    spark: SparkSession, feed_dir: str, competitions: DataFrame, out_dir: str, file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keeps every league table recomputed from results current while feed rows stream in.

    A micro-batch recomputes only the leagues of the matches it changed.
    """
    out_dir = out_dir.rstrip("/")
    state_dir, table_dir = f"{out_dir}/fixture_state", f"{out_dir}/league_table"

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        previous, state, version = _merged_state(spark, state_dir, updates)
        leagues = updates.select("league_code").unionByName(previous.select("league_code"))
        touched = _written_keys(spark, leagues, f"{out_dir}/touched_leagues")
        finished = fx.finished_fixtures(fx.stage_fixtures(state)).join(touched, "league_code", "left_semi")
        tables = league.recompute_league_table(finished, competitions)
        replace_groups(spark, table_dir, touched, tables, ["league_code"])
        storage.commit(spark, state_dir, version)

    run_until_caught_up(
        latest_match_states(read_feed_stream(spark, feed_dir, file_glob, files_per_batch)), f"{out_dir}/_checkpoint", on_batch
    )
    return storage.read_table(spark, table_dir)


def stream_fetch_volume(spark: SparkSession, feed_dir: str, out_dir: str, file_glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Counts delivered rows and distinct matches per competition and UTC fetch day.

    The streaming state holds a row count per (competition, day, match);
    each micro-batch upserts the counts it changed and recomputes those days.
    """
    out_dir = out_dir.rstrip("/")
    counts_dir, volume_dir = f"{out_dir}/match_counts", f"{out_dir}/fetch_volume"
    keys = ["league_code", "fetch_date"]
    stream = read_feed_stream(spark, feed_dir, file_glob, files_per_batch)
    per_match = stream.groupBy("league_code", utc_day(F.col("fetched_at")).alias("fetch_date"), "id").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def on_batch(updates: DataFrame, batch_id: int) -> None:
        counts = upsert(spark, counts_dir, updates, ["league_code", "fetch_date", "id"])
        touched = updates.select(*keys).distinct()
        volume = (
            counts.join(touched, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("matches"))
        )
        replace_groups(spark, volume_dir, touched, volume, keys)

    run_until_caught_up(per_match, f"{out_dir}/_checkpoint", on_batch)
    return storage.read_table(spark, volume_dir)

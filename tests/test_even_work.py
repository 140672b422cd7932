"""Work stays dealt out over tasks, and no task holds a whole file split, day or report."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import match_row
from touchline.operators import fixtures as fx
from touchline.plans import refresh, reload, upsert
from touchline.plans.models import Models
from touchline.plans.partitions import PartitionedTables
from touchline.sources.landing import MATCH_FEED_SCHEMA
from touchline.streaming import feed as streams
from touchline.streaming.feed import latest_match_states


def one_day(spark, tmp_path, n=200):
    rows = [match_row(k, f"L{k % 20}", "2025-09-01T07:00:00Z", "2025-09-03T14:00:00Z", "TIMED", k, k + 1) for k in range(n)]
    spark.createDataFrame(rows, MATCH_FEED_SCHEMA).write.parquet(str(tmp_path / "feed"))
    return spark.read.schema(MATCH_FEED_SCHEMA).parquet(str(tmp_path / "feed"))


def before_first_shuffle(df):
    return df._jdf.queryExecution().executedPlan().toString().rpartition("Exchange")[2]


def test_rows_are_dealt_out_by_id_before_they_are_sorted(spark, tmp_path):
    assert "Sort" not in before_first_shuffle(fx.current_fixtures(one_day(spark, tmp_path)))


def test_streamed_rows_are_dealt_out_by_id_before_they_are_sorted(spark, tmp_path):
    assert "Sort" not in before_first_shuffle(latest_match_states(one_day(spark, tmp_path)))


def test_a_report_is_computed_by_many_tasks(spark, tmp_path):
    counts = spark.range(0, 8, 1, 4).select(F.spark_partition_id().alias("task"))
    assert refresh._reported(counts, str(tmp_path)).distinct().count() == 4


def test_a_fetch_day_is_written_by_many_tasks(spark, tmp_path):
    feed, table = one_day(spark, tmp_path), str(tmp_path / "state")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        upsert.ingest_by_fetch_day(spark, feed, table)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "state").glob("v*/_batch=2025-09-01/*.parquet"))) > 1


def test_a_writing_task_holds_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    """However small the rows are once compressed, which is what Spark merges its partitions by."""
    monkeypatch.setattr(upsert, "ROWS_A_TASK", 20)
    upsert.ingest_by_fetch_day(spark, one_day(spark, tmp_path), str(tmp_path / "state"))
    files = list((tmp_path / "state").glob("v*/_batch=2025-09-01/*.parquet"))
    assert len(files) >= 8 and max(spark.read.parquet(str(f)).count() for f in files) <= 40


def test_a_micro_batch_computes_its_match_states_once(spark, tmp_path, monkeypatch):
    """The forms are planned over written tables, not over the stateful aggregate."""
    one_day(spark, tmp_path)
    plans, replace = [], streams.replace_groups

    def noted(spark, table_dir, touched, rows, keys):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return replace(spark, table_dir, touched, rows, keys)

    monkeypatch.setattr(streams, "replace_groups", noted)
    streams.stream_team_form(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    assert plans and not any("LogicalRDD" in plan or "Aggregate [fixture_id" in plan and "max_by" in plan for plan in plans)


def test_folders_do_not_grow_with_leagues(spark, worked_example, scratch_dir, monkeypatch, tmp_path):
    monkeypatch.setattr(reload, "BUCKETS", 3)
    m = Models.from_landing(spark, worked_example)
    reload.load_raw_tables(spark, Models(one_day(spark, tmp_path), m.standing_docs, m.scorer_docs, m.competitions), scratch_dir)
    tables = PartitionedTables(spark, scratch_dir)
    assert len(tables.partitions("fixtures")) <= 3 and tables.read("fixtures").count() == 200

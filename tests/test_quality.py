"""Data checks catch seeded violations and report them with severity."""

from __future__ import annotations

from touchline.operators import quality


def test_not_null_unique_and_accepted_values(spark):
    df = spark.createDataFrame(
        [(1, "TIMED", None), (1, "TIMED", "a"), (2, "timed", ""), (None, None, "b"), (3, "FINISHED", "c")],
        "id bigint, status string, note string",
    )
    nulls = {r.column_name: (r.nulls, r.rows) for r in quality.check_not_null(df).collect()}
    assert nulls == {"id": (1, 5), "status": (1, 5), "note": (1, 5)}
    assert [(r.value, r.occurrences) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    outside = sorted((r.value, r.rows) for r in quality.check_accepted_values(df, "status", ["TIMED", "SCHEDULED"]).collect())
    assert outside == [("FINISHED", 1), ("timed", 1)]


def test_suite_report_and_status(spark):
    df = spark.createDataFrame([(1, "W"), (1, "X"), (None, "D")], "team_id bigint, match_result string")
    suite = [quality.ModelChecks("m", ["team_id", "match_result"], error_not_null=["team_id"], unique=["team_id"],
                                 accepted={"match_result": ["W", "D", "L"]})]
    report = {(r.column_name, r.check_name): (r.severity, r.failures, r.status)
              for r in quality.run_checks({"m": df}, suite).collect()}
    assert report == {
        ("team_id", "not_null"): ("error", 1, "error"),
        ("match_result", "not_null"): ("warn", 0, "pass"),
        ("team_id", "unique"): ("error", 1, "error"),
        ("match_result", "accepted_values"): ("error", 1, "error"),
    }
    assert quality.failed_errors(quality.run_checks({"m": df}, suite)).count() == 3

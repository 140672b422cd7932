"""Data checks: not-null, unique and accepted-values, and a suite runner.

A model's not-null and accepted-values checks are answered by one aggregate
over the model (one scan however many columns are checked); a unique check
is one more grouped aggregate. The suite unions every result into a report
of (model, column_name, check_name, severity, failures, status).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"
PASS = "pass"


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per column in one pass: (column_name, nulls, rows)."""
    columns = list(df.columns if columns is None else columns)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)
    ]
    counts = df.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)]
    )
    return counts.select(F.inline(entries), F.col("_rows").alias("rows"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values occurring in two or more rows: (value, occurrences)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-null values outside the allowed list, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(list(values)))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


@dataclass(frozen=True)
class ModelChecks:
    """The checks declared on one model.

    Every column gets not_null at `warn` unless listed in `error_not_null`
    (checked at error) or in `unchecked` (no not_null check). `unique` and
    `accepted` columns are checked at error.
    """

    model: str
    columns: Sequence[str]
    error_not_null: Sequence[str] = ()
    unchecked: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: Mapping[str, Sequence] = field(default_factory=dict)

    def rules(self) -> list[tuple[str, str, str]]:
        """(column, check, severity) in declaration order."""
        out = []
        for c in self.columns:
            if c in self.unchecked:
                continue
            out.append((c, "not_null", ERROR if c in self.error_not_null else WARN))
        out += [(c, "unique", ERROR) for c in self.unique]
        out += [(c, "accepted_values", ERROR) for c in self.accepted]
        return out


def _model_report(df: DataFrame, spec: ModelChecks) -> DataFrame:
    rules = spec.rules()
    aggs, entries = [], []
    for i, (column, check, severity) in enumerate(rules):
        c = F.col(f"`{column}`")
        if check == "not_null":
            aggs.append(F.count_if(c.isNull()).alias(f"_f{i}"))
        elif check == "accepted_values":
            allowed = list(spec.accepted[column])
            aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(allowed), c)).alias(f"_f{i}"))
        else:
            continue
        entries.append((i, column, check, severity))
    parts = []
    if aggs:
        row = df.agg(*aggs)
        parts.append(
            row.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                                F.lit(severity).alias("severity"), F.col(f"_f{i}").cast("bigint").alias("failures"),
                            )
                            for i, column, check, severity in entries
                        ]
                    )
                )
            )
        )
    for column, check, severity in rules:
        if check != "unique":
            continue
        dupes = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
        parts.append(
            dupes.select(
                F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                F.lit(severity).alias("severity"), F.col("failures").cast("bigint"),
            )
        )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(F.lit(spec.model).alias("model"), "*")


def run_checks(models: Mapping[str, DataFrame], suite: Sequence[ModelChecks]) -> DataFrame:
    """Runs a suite of declared checks; one report row per check."""
    reports = [_model_report(models[spec.model], spec) for spec in suite]
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    status = F.when(F.col("failures") == 0, F.lit(PASS)).otherwise(F.col("severity"))
    return report.select("model", "column_name", "check_name", "severity", "failures", status.alias("status"))


def failed_errors(report: DataFrame) -> DataFrame:
    """Report rows of error-severity checks that failed."""
    return report.where((F.col("severity") == ERROR) & (F.col("failures") > 0))

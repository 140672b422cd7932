"""Per-team match sequences without one task per team.

A window partitioned by team alone puts every match of the busiest club in
one task. These helpers split a team's sequence by match day instead:

- `with_previous` gives each row its k preceding rows. Rows are numbered
  within (team, day); each (team, day) passes on its last k rows; a window
  over those small per-day tails (at most k rows per day a team plays)
  carries them into the following days.
- `run_lengths` finds longest runs by summarising each (team, day) as
  prefix, suffix and longest inner runs, then folding a team's day
  summaries in date order. A team's fold sees one small struct per day it
  played, a number bounded by the calendar rather than by its matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_DAY = "0001-01-01"  # stands for a missing date, which sorts oldest


def _day(day: str) -> Column:
    return F.coalesce(F.col(day), F.lit(NULL_DAY).cast("date"))


def with_previous(rows: DataFrame, key: str, day: str, tiebreak: str, columns: Sequence[str], k: int) -> DataFrame:
    """Adds `_previous`: the k rows before each row (oldest first) in the order
    (day, nulls first; tiebreak) within `key`, as an array of structs of `columns`."""
    value = F.struct(*[F.col(c) for c in columns])
    rows = rows.withColumn("_d", _day(day))
    in_day = Window.partitionBy(key, "_d").orderBy(tiebreak)
    rows = rows.select(
        "*",
        F.row_number().over(in_day).alias("_seq"),
        F.count(F.lit(1)).over(Window.partitionBy(key, "_d")).alias("_n"),
        F.collect_list(value).over(in_day.rowsBetween(-k, -1)).alias("_before_in_day"),
    )
    tails = (
        rows.where(F.col("_seq") > F.col("_n") - k)
        .groupBy(key, "_d")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_seq"), value.alias("v")))).alias("_tail"))
        .select(key, "_d", F.transform("_tail", lambda t: t["v"]).alias("_tail"))
    )
    by_day = Window.partitionBy(key).orderBy("_d").rowsBetween(-k, -1)
    carry = tails.select(
        key, "_d", F.flatten(F.collect_list("_tail").over(by_day)).alias("_carry")
    )
    joined = rows.join(carry, [key, "_d"], "left")
    combined = F.concat(F.coalesce("_carry", F.array().cast(joined.schema["_before_in_day"].dataType)), "_before_in_day")
    last_k = F.slice(combined, F.greatest(F.size(combined) - k + 1, F.lit(1)), k)
    return joined.withColumn("_previous", last_k).drop("_d", "_seq", "_n", "_before_in_day", "_carry")


def _runs(text: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(f"({pattern}+)"), 1), lambda s: F.length(s))


def _longest(text: Column, pattern: str) -> Column:
    return F.coalesce(F.array_max(_runs(text, pattern)), F.lit(0))


def run_lengths(results: DataFrame, key: str, day: str, tiebreak: str) -> DataFrame:
    """Per key: matches, longest run of W, longest run of W or D, and the
    newest result with the length of the run of it that ends the sequence.

    `results` has one row per match with `match_result` W, D or L.
    """
    rows = results.withColumn("_d", _day(day))
    per_day = rows.groupBy(key, "_d").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col(tiebreak), F.col("match_result")))),
                lambda s: s["match_result"],
            ),
            "",
        ).alias("s")
    )
    s = F.col("s")

    def summary(pattern: str) -> Column:
        return F.struct(
            F.length(F.regexp_extract(s, f"^{pattern}*", 0)).alias("prefix"),
            F.length(F.regexp_extract(s, f"{pattern}*$", 0)).alias("suffix"),
            _longest(s, pattern).alias("inner"),
        )

    days = per_day.select(
        key, "_d",
        F.struct(
            F.col("_d").alias("d"),
            F.length(s).alias("n"),
            summary("W").alias("win"),
            summary("[WD]").alias("unbeaten"),
            summary("W").alias("w"),
            summary("D").alias("dr"),
            summary("L").alias("lo"),
            F.substring(s, -1, 1).alias("last"),
        ).alias("day"),
    )
    per_key = days.groupBy(key).agg(F.sort_array(F.collect_list("day")).alias("days"))

    def fold(acc: Column, d: Column) -> Column:
        def run(name: str) -> tuple[Column, Column]:
            whole = d[name]["prefix"] == d["n"]
            best = F.greatest(acc[f"{name}_best"], d[name]["inner"], acc[f"{name}_tail"] + d[name]["prefix"])
            tail = F.when(whole, acc[f"{name}_tail"] + d["n"]).otherwise(d[name]["suffix"])
            return best, tail

        fields = []
        for name in ("win", "unbeaten", "w", "dr", "lo"):
            best, tail = run(name)
            fields += [best.alias(f"{name}_best"), tail.alias(f"{name}_tail")]
        fields += [(acc["n"] + d["n"]).alias("n"), d["last"].alias("last")]
        return F.struct(*fields)

    zero = F.struct(
        *[F.lit(0).alias(f"{name}_{part}") for name in ("win", "unbeaten", "w", "dr", "lo") for part in ("best", "tail")],
        F.lit(0).alias("n"),
        F.lit(None).cast("string").alias("last"),
    )
    total = F.aggregate("days", zero, fold)
    out = per_key.select(key, total.alias("t"))
    t = F.col("t")
    current = (
        F.when(t["last"] == "W", t["w_tail"]).when(t["last"] == "D", t["dr_tail"]).when(t["last"] == "L", t["lo_tail"])
    )
    return out.select(
        key,
        t["n"].cast("bigint").alias("matches"),
        t["win_best"].cast("bigint").alias("longest_win_streak"),
        t["unbeaten_best"].cast("bigint").alias("longest_unbeaten_streak"),
        t["last"].alias("current_result"),
        current.cast("bigint").alias("current_length"),
    )

"""What was known at the end of each month, for all months in one plan."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import utc_day


def fetch_month(fetched_at: Column) -> Column:
    """The first day of the UTC month of a fetch."""
    return F.trunc(utc_day(fetched_at), "month")


def newest_by_month(rows: DataFrame, key: str, months: Iterable[dt.date], *ties: str) -> DataFrame:
    """For each of `months`, the rows that were the newest of their key at its end; adds snapshot_month.

    Newest is the latest fetched_at, then the greatest of `ties`. A row stands for the months from its own to the
    one before its successor's, so it is read once, however many months it was current.
    """
    order = Window.partitionBy(key).orderBy("fetched_at", *ties)
    since = fetch_month(F.col("fetched_at"))
    spans = rows.withColumn("_since", since).withColumn("_until", F.lead(since).over(order))
    current = F.filter(F.array(*map(F.lit, months)).cast("array<date>"),
                       lambda m: (m >= F.col("_since")) & (F.col("_until").isNull() | (m < F.col("_until"))))
    return spans.withColumn("snapshot_month", F.explode(current)).drop("_since", "_until")

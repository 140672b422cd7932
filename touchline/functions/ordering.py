"""Numbering the rows of a sorted DataFrame without a single-task window.

`row_number()` over an unpartitioned window moves every row into one task.
`with_ordinal` instead range-partitions the sort across tasks, counts rows
per sorted partition (one small row per partition), turns the counts into
offsets, and numbers each row as its partition's offset plus its place in
the partition. The sorted rows are written once and both branches read that
copy, so the counts and the rows always come from the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.storage import new_run_dir

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def with_ordinal(df: DataFrame, order: Sequence[Column | str], name: str = "ordinal") -> DataFrame:
    """Adds `name` = 1, 2, ... in the given total order, computed across tasks.

    The order should be total (break ties on a key); rows that tie exactly
    get consecutive numbers in an unspecified order.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    path = new_run_dir(df.sparkSession, "with_ordinal")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")).alias("_offset"),
    )
    # One row per partition of the sort: a size bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name,
        F.col("_offset") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _PARTITION_BITS)) + 1,
    )
    return numbered.drop("_pid", "_mid", "_offset").orderBy(*order)

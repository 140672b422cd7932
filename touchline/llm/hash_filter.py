"""A filter of fixed size on hashes: says of each whether it may be in a set, and is never wrong when it says no.

The set may be of any size. The more hashes it holds, the more others pass too, so what passes must be checked
exactly afterwards; a full filter costs work, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
"""The filter has 2^27 places, 16 MB."""


def places(hashes: np.ndarray) -> np.ndarray:
    """The place of each unsigned 64-bit hash, by its upper bits."""
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def hash_filter(hashes: DataFrame, column: str) -> Broadcast:
    """A broadcast filter of a column of 64-bit hashes; `may_hold` reads it."""
    place = F.shiftrightunsigned(F.col(column), 64 - BITS)
    bits = F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))"))
    words = hashes.groupBy(F.shiftright(place, 6).cast("int").alias("at")).agg(bits.alias("bits")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(table)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter's set."""
    at = places(hashes)
    return (table[at >> 6] >> (at & 63)) & 1 == 1


PLAIN_BITS = 26
"""The filter within a query has 2^26 places, 8 MB."""


def may_be_among(key: Column, hashes: DataFrame) -> Column:
    """Whether a 64-bit hash may be in the only column of `hashes`, by built-in functions alone.

    Null hashes are in no set. The filter is a scalar subquery: an array of long integers, each with 64 places.
    """
    spark, block = hashes.sparkSession, 1 << 10
    place = lambda h: F.shiftrightunsigned(h, 64 - PLAIN_BITS)
    held = place(F.col(hashes.columns[0]))
    bit = F.element_at(F.array(*[F.lit(1 << k if k < 63 else -(1 << 63)).cast("long") for k in range(64)]), (held % 64 + 1).cast("int"))
    bits = hashes.where(held.isNotNull()).select(F.shiftright(held, 6).alias("at"), bit.alias("bits"))
    empty = spark.range(1 << (PLAIN_BITS - 6)).select(F.col("id").alias("at"), F.lit(0).cast("long").alias("bits"))
    bits = bits.unionByName(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    in_order = lambda at: F.array_sort(F.collect_list(F.struct(at, "bits")))["bits"].alias("bits")
    blocks = bits.groupBy(F.floor(F.col("at") / block).alias("block")).agg(in_order("at"))
    table = blocks.agg(F.flatten(in_order("block")).alias("bits"))
    return F.getbit(F.get(table.scalar(), F.shiftright(place(key), 6).cast("int")), (place(key) % 64).cast("int")) == 1

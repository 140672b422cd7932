"""Near-duplicate vectors by products of 8-bit tiles with error bounds.

Vectors are scaled to length one and rounded to 8-bit integers. The length of what rounding takes away
bounds how far a product of rounded vectors can lie from the true cosine, pair by pair. Pairs that lie
above the threshold whatever the error are links, pairs below it are none, and only those in between are
multiplied again in double precision.

Vectors are dealt out over blocks, and each pair of blocks is one task of fixed size: every vector meets
every other once. A tile returns sums and one edge for each vector, never its pairs. Equal vectors count as
one with a weight. The work grows with the square of the distinct vectors, as an exact comparison of
vectors without structure must.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.workspace import rekeyed, ship_package, written

BLOCK = 8_192
"""Vectors in a block, on average."""
STRIP = 1_024
"""Rows of a tile that are multiplied at a time."""


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, their scales, and the lengths of the rounding errors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole, scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def tile_links(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers (i, j) of the pairs of `a` and `b` with a cosine of `threshold` or more."""
    length = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    unit_a, unit_b = a / length(a)[:, None], b / length(b)[:, None]
    (qa, sa, ea), (qb, sb, eb) = quantised(unit_a), quantised(unit_b)
    # Whole numbers in single precision are exact up to 2^24: 1,040 products of 127 and 127.
    kind = np.float32 if a.shape[1] <= 1040 else np.float64
    qb_t, found = qb.astype(kind).T, []
    for k in range(0, len(a), STRIP):
        near = qa[k: k + STRIP].astype(kind) @ qb_t * sa[k: k + STRIP, None] * sb
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|.
        error = ea[k: k + STRIP, None] + (1 + ea[k: k + STRIP, None]) * eb + 1e-6
        i, j = np.nonzero(near + error >= threshold)
        open_ = np.flatnonzero(near[i, j] - error[i, j] < threshold)
        linked = np.ones(len(i), bool)
        for s in range(0, len(open_), 1 << 18):
            at = open_[s: s + (1 << 18)]
            linked[at] = np.einsum("ij,ij->i", unit_a[i[at] + k], unit_b[j[at]]) >= threshold
        found.append((i[linked] + k, j[linked]))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with a cosine of `threshold` (over 0) or more are linked, whatever their other columns.
    n_links counts the other vectors linked to it; component_id is the smallest vec_id reachable, and
    kept says whether that is its own. Vectors that are null, empty or zero, or hold null or non-finite
    components, link with nothing; nor do vectors of different dimension. Repeated rows each count as a
    vector. An empty table gives an empty result.
    """
    doubles = F.col("embedding").cast("array<double>")
    usable = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    base = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), doubles.alias("v"))
    # x + 0 turns a negative zero into zero.
    base = base.select("vec_id", F.when(usable, F.transform("v", lambda x: x + F.lit(0.0))).alias("v"))
    alike = base.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    nodes = written(alike, "vectors")
    blocks = max(1, -(-nodes.count() // BLOCK))
    block = F.pmod(F.xxhash64("node"), F.lit(blocks))
    dealt = nodes.select("node", "weight", "v", block.alias("own"),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    dealt = dealt.select("node", "weight", "v", "own", F.least("own", "other").alias("i"),
                         F.greatest("own", "other").alias("j"), F.size("v").alias("dimension"))

    def tile(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, j = key[:2]
        a, b = rows[rows["own"] == i], rows[rows["own"] == j]
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "n_links": [], "to": []})
        x, y = tile_links(np.stack(a["v"]), np.stack(b["v"]), threshold)
        ids = np.concatenate([a["node"], b["node"]]) if i != j else a["node"].to_numpy()
        weights = np.concatenate([a["weight"], b["weight"]]) if i != j else a["weight"].to_numpy()
        if i != j:
            y = y + len(a)
            x, y = np.concatenate([x, y]), np.concatenate([y, x])
        apart = x != y
        x, y = x[apart], y[apart]
        links = np.bincount(x, weights[y], len(ids)).astype(np.int64)
        least, before = ids.copy(), None
        while before is None or (least != before).any():
            before = least.copy()
            np.minimum.at(least, x, before[y])
        return pd.DataFrame({"id": ids, "n_links": links, "to": least})[links > 0]

    ship_package(vectors.sparkSession)
    tiles = dealt.groupBy("i", "j", "dimension").applyInPandas(tile, "id long, n_links long, to long")
    tiles = written(tiles, "vectors")
    copies = written(base.where("v is not null").join(
        nodes.select("v", "node", "weight"), "v").select("vec_id", "node", "weight"), "vectors")
    edges = tiles.select(F.col("id").alias("a"), F.col("to").alias("b"))
    found = connected_components(edges.unionByName(copies.select(F.col("vec_id").alias("a"), F.col("node").alias("b"))))
    links = tiles.groupBy(F.col("id").alias("node")).agg(F.sum("n_links").alias("n_links"))
    linked = copies.join(rekeyed(links, "node"), "node", "left").select(
        "vec_id", (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    idle = base.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"))
    out = linked.unionByName(idle).join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", "n_links", component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))

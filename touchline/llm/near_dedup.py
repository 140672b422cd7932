"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document's set of word shingles is summed up in registers: truncated minima of exponentially
distributed hashes on an exponential scale. Registers of a union are the larger ones of both sides,
and two sets agree in a register about as often as they share elements. Runs of registers are bands,
and documents that agree in a band are candidates. Their similarity is then estimated by likelihood
from all registers and their sizes, and what may reach the threshold is confirmed on the full sets.

Equal sets are one node from the start. A band's bucket may hold a third of all documents, so pairs
are never listed in full: each member meets the bucket's least member. Where a bucket still spans several
components, the members outside its largest one are compared with all others on their full sets, in
blocks of bounded size, so no link within a bucket is lost.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.hash_filter import may_be_among
from touchline.llm.wordhash import shingle_hashes
from touchline.llm.workspace import map_batches, rekeyed, written

BANDS, ROWS = 20, 4
"""A pair of similarity 0.8 agrees in at least one of 20 bands of 4 registers with probability 0.99997."""
STEP, TOP, RATE = 1.001, 65_534, 20.0
"""The registers' scale: its base, the largest value, and the rate of the exponential distribution."""
BLOCK, LEAST_WEIGHT = 500_000, 250
"""Shingles of a block of documents that are compared together; a document counts as so many at least."""
PORTION = 500
"""Full sets that are sent back at a time, which bounds what Python and Spark hold outside their heaps."""


@functools.lru_cache(maxsize=1)
def _factors() -> np.ndarray:
    return np.random.default_rng(20).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch registers of a set of hashes that is not empty, as 16-bit integers."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i: i + 1024, None] * _factors()).min(axis=0), out=least)
    exponential = -np.log1p(-(least.astype(float) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / math.log(STEP)), 0, TOP + 1).astype(np.uint16)


def estimated_similarity(less: np.ndarray, more: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair, in hundredths.

    `less` and `more` count the registers of a below and above those of b; n_a and n_b are the set sizes.
    """
    u, v = (n_a / (n_a + n_b))[:, None], (n_b / (n_a + n_b))[:, None]
    at = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (STEP - 1) / STEP) / math.log(STEP)
    above, below = chance(u - v * at), chance(v - u * at)
    equal = np.log(np.clip(1 - above - below, 1e-9, 1))
    less, more = less[:, None], more[:, None]
    likely = more * np.log(above) + less * np.log(below) + (BANDS * ROWS - less - more) * equal
    return at[np.arange(len(at)), likely.argmax(axis=1)]


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, same, bands): `same` is equal for equal sets; both are null for empty ones."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, bands = [], [], []
            for text in batch["text"]:
                found = shingle_hashes(text.as_py(), width)
                sizes.append(len(found))
                same.append(_digest(found) if len(found) else None)
                bands.append(registers(found).view(np.int64) if len(found) else None)
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                       pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "same", "bands"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), sketched,
                       "doc_id long, n_shingles long, same binary, bands array<long>")


def _digest(shingles: np.ndarray) -> bytes:
    import hashlib

    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, out of candidates that are estimated first."""
    side = lambda x: nodes.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                                  F.col("bands").alias(f"bands_{x}"))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.asarray(batch[c].flatten()).view(np.uint16).reshape(-1, BANDS * ROWS) for c in ("bands_a", "bands_b"))
            n_a, n_b = np.asarray(batch["n_a"], float), np.asarray(batch["n_b"], float)
            found = estimated_similarity((a < b).sum(axis=1), (a > b).sum(axis=1), n_a, n_b)
            # Five standard deviations of the estimate are left below the threshold.
            keep = found >= percent / 100 - 5 * math.sqrt(0.16 / (BANDS * ROWS))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    sized = pairs.join(side("a"), "a").join(side("b"), "b")
    sized = sized.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    pairs = written(map_batches(sized, likely, "a long, b long"), "near-dedup")

    sets = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("set_a")), "a")
    both = both.join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("set_b")), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _full_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, set) of the documents whose ids are in `wanted`, and of a few others; texts are not shuffled."""

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PORTION):
                some = batch.slice(start, PORTION)
                sets = [shingle_hashes(t.as_py(), width).view(np.int64) for t in some["text"]]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "set"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    texts = texts.where(may_be_among(F.xxhash64("doc_id"), wanted.select(F.xxhash64("doc_id"))))
    return written(map_batches(texts, full, "doc_id long, set array<long>"), "near-dedup")


def shared_counts(sets: list[np.ndarray], rows: np.ndarray, portion: int = 4096) -> np.ndarray:
    """How many elements each set of `rows` shares with each other set, by matrix products over some elements at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    owner, element = owner[common[element]], (np.cumsum(common) - 1)[element[common[element]]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    shared = np.zeros((len(rows), len(sets)))
    for start in range(0, int(common.sum()), portion):
        low, high = np.searchsorted(element, [start, start + portion])
        holds = np.zeros((len(sets), min(portion, int(common.sum()) - start)), np.float32)
        holds[owner[low:high], element[low:high] - start] = 1
        shared += holds[rows] @ holds.T
    return shared


def _links_across(placed: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the components that a bucket still holds; one for each document and other component.

    `placed` has key, doc_id and component. Members outside a bucket's largest component are its strays. Strays
    and members are dealt out to blocks, and each pair of blocks is a group of its own.
    """
    placed = placed.join(nodes.select("doc_id", F.greatest("n_shingles", F.lit(LEAST_WEIGHT)).alias("weight")), "doc_id")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("weight").alias("weight"))
    main = F.max(F.struct("n", "component", "weight"))
    buckets = parts.groupBy("key").agg(main.alias("main"), F.sum("weight").alias("all"), F.count("*").alias("parts")).where("parts > 1")
    blocks = lambda weight: F.ceil(weight / BLOCK).cast("int")
    buckets = buckets.select("key", F.col("main.component").alias("main"), blocks(F.col("all")).alias("blocks"),
                             blocks(F.col("all") - F.col("main.weight")).alias("stray_blocks"))
    placed = written(placed.join(rekeyed(buckets, "key"), "key"), "near-dedup")

    own = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    members = placed.select("*", own("blocks").alias("block"), every("stray_blocks").alias("stray_block"), F.lit(False).alias("stray"))
    strays = placed.where("component != main").select(
        "*", every("blocks").alias("block"), own("stray_blocks").alias("stray_block"), F.lit(True).alias("stray"))
    group = F.xxhash64("key", "block", "stray_block").alias("group")
    dealt = members.unionByName(strays).select(group, "doc_id", "component", "stray")
    dealt = dealt.join(_full_sets(docs, placed.select("doc_id"), width), "doc_id")

    def compared(table: pa.Table) -> pa.Table:
        ids, component, stray = (table[c].to_numpy() for c in ("doc_id", "component", "stray"))
        sets = [s.values.to_numpy() for s in table["set"]]
        rows, size = np.flatnonzero(stray), np.array([len(s) for s in sets])
        shared = shared_counts(sets, rows)
        linked = 100 * shared >= percent * (size[rows, None] + size[None, :] - shared)
        found = {}
        for i, j in zip(*np.nonzero(linked & (component[rows, None] != component[None, :]))):
            found[ids[rows[i]], component[j]] = ids[j]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array(found.values(), pa.int64())})

    return dealt.groupBy("group").applyInArrow(compared, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of `width`-word shingles have a Jaccard similarity of `percent`
    hundredths or more; component_id is the smallest doc_id reachable over links, and kept says whether
    that is the document itself. Words are runs of anything but ASCII white space, with A-Z in lower
    case. A text with fewer words has one shingle, the whole sequence. Null and blank texts have none
    and link with nothing. Rows that repeat a doc_id give a row each and belong together by that id.
    Columns other than doc_id and text are not read. An empty table gives an empty result.
    """
    base = written(sketches(docs, width), "near-dedup")
    classes = base.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("node"))
    members = written(base.where("same is not null").select("doc_id", "same").join(
        classes.withColumn("same", F.concat("same", F.lit(b""))), "same").select("doc_id", "node"), "near-dedup")
    nodes = written(base.join(members.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id"]), "near-dedup")

    banded = nodes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    key = F.xxhash64("band", "value").alias("key")
    entries = banded.select(key, "doc_id")
    heads = entries.groupBy("key").agg(F.min("doc_id").alias("head"), F.count("*").alias("size")).where("size > 1")
    entries = written(entries.join(rekeyed(heads, "key"), "key"), "near-dedup")

    pairs = entries.where("doc_id != head").select(F.col("head").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = written(_confirmed(pairs, nodes, docs, width, percent), "near-dedup")
    found = connected_components(links)

    placed = entries.where("size > 2").select("key", "doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    links = links.unionByName(_links_across(placed, nodes, docs, width, percent))
    found = connected_components(links.unionByName(members.select(F.col("node").alias("a"), F.col("doc_id").alias("b"))))

    joined = base.select("doc_id", "n_shingles").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))

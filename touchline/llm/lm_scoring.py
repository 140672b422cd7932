"""Domain scores of documents by cross-entropy difference of two n-gram models.

One model is trained on target documents, the other on all documents. Both share the vocabulary and the
smoothing, and the counts of the second are scaled to as many words as the target has, so their losses on a word
differ only by what they have read. A document's score is the mean difference per word: below zero, it reads
more like the target than like the rest. The target's model leaves out the document that it scores, so documents
of the target are scored like all others; the model of all documents has read every one.

Every word and every pair of words has counts of its own. Documents are read once and kept in portions, as
numbers of their words. Each portion sums its counts and sends them on as sorted, compressed arrays, one per
range of hashes; the sums over all portions return in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordhash import BASE, mixed, word_hashes
from touchline.llm.workspace import map_batches, written

PORTION_WORDS = 1 << 21
"""Words after which a portion ends with its document; a bound on memory, without effect on results."""
RANGE_WORDS = 1 << 20
"""Words of the corpus for each range of hashes; a bound on memory, without effect on results."""
SMOOTHING = 50.0
PORTIONS = "portion long, doc_ids array<long>, lengths array<long>, words binary, n_known long, known binary"
SUMS = "range long, portion long, size long, {0}n_target binary, n binary"


def packed(numbers: np.ndarray) -> bytes:
    """Long integers, compressed with their lowest bytes first and their highest last."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data.as_buffer(), 8 * int(size), "zstd"), np.uint8)
    return planes.reshape(8, int(size)).T.copy().view(np.int64)[:, 0]


class Portion:
    """The words of some texts and their grams: each word, the start of a text, and each pair, in order of their hashes.

    The hash of a pair is odd, all others are even.
    """

    def __init__(self, row: pa.Table):
        self.doc_ids, self.lengths = row["doc_ids"][0].values, row["lengths"][0].values.to_numpy()
        self.doc = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.wanted = np.isin(self.doc, row["target"][0].as_py() or [])
        own = unpacked(row["words"][0], len(self.doc))
        known = np.append(unpacked(row["known"][0], row["n_known"][0].as_py()).view(np.uint64), np.uint64(0))
        start = len(known) - 1
        self.first = np.diff(self.doc, prepend=-1) > 0
        before = np.where(self.first, start, np.roll(own, 1))
        pairs, pair = np.unique(before * len(known) + own, return_inverse=True)
        left, right = np.divmod(pairs, len(known))
        grams = np.concatenate([known, mixed(known[left] * np.uint64(BASE) + known[right]) | np.uint64(1)])
        order = np.argsort(grams)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.grams, self.own, self.before, self.pair = grams[order], place[own], place[before], place[len(known) + pair]

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """How often each gram occurs among the chosen words."""
        found = [self.own[chosen], self.before[chosen & self.first], self.pair[chosen]]
        return np.bincount(np.concatenate(found), minlength=len(self.grams))

    def in_document(self, gram: np.ndarray) -> np.ndarray:
        """For the gram at each word, how often its document has it."""
        _, at, n = np.unique(self.doc * len(self.grams) + gram, return_inverse=True, return_counts=True)
        return n[at]

    def mean_losses(self, models: list[tuple[np.ndarray, int, np.ndarray]], vocabulary: int) -> list[pa.Array]:
        """The mean loss of each document in models, given by their counts, their words, and the words whose document they leave out."""
        own, pair = self.in_document(self.own), self.in_document(self.pair)
        before = np.where(self.first, 1, np.roll(own, 1))
        found = []
        for n, read, without in models:
            scale = models[0][1] / max(read, 1)
            single = (scale * (n[self.own] - without * own) + 1) / (scale * (read - without * self.lengths[self.doc]) + vocabulary)
            both = scale * (n[self.pair] - without * pair) + SMOOTHING * single
            loss = np.log(scale * (n[self.before] - without * before) + SMOOTHING) - np.log(both)
            sums = np.bincount(self.doc, loss, len(self.lengths))
            found.append(pa.array(sums / np.maximum(self.lengths, 1), mask=self.lengths == 0))
        return found


def portion_row(number: int, docs: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
    """A row of `PORTIONS` for documents, given by doc_id and the hashes of their words."""
    ids, hashes = zip(*docs)
    known, words, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-n)  # frequent words get small numbers, which compress well
    number_of = np.empty(len(order), np.int64)
    number_of[order] = np.arange(len(order))
    known = known & ~np.uint64(1)
    return pa.RecordBatch.from_pydict({
        "portion": pa.array([number]), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
        "lengths": pa.array([[len(h) for h in hashes]], pa.list_(pa.int64())), "words": pa.array([packed(number_of[words])], pa.binary()),
        "n_known": pa.array([len(known)]), "known": pa.array([packed(known[order])], pa.binary())})


def in_portions(docs: DataFrame) -> DataFrame:
    """The rows of all portions, from (doc_id, text)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                held.append((doc.as_py(), word_hashes(text.as_py())))
                size += len(held[-1][1]) + 1
                if size >= PORTION_WORDS:
                    yield portion_row(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield portion_row(number, held)

    return written(map_batches(docs.select("doc_id", "text"), cut, PORTIONS), "scoring")


def places_of(portions: DataFrame, target: DataFrame) -> DataFrame:
    """Where the target's documents stand in each portion, and how many words they have; texts are not shuffled for it."""
    docs = portions.select("portion", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("place", "doc"))
    docs = docs.select("portion", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.lengths").alias("length"))
    found = docs.join(target.select(F.col("doc_id").cast("long")), "doc_id", "left_semi")
    return written(found.groupBy("portion").agg(F.collect_list("place").alias("target"), F.sum("length").alias("n_words")), "scoring")


def summed(portions: DataFrame, ranges: int) -> DataFrame:
    """The corpus's counts of the grams of each portion, by range; n_words is the words that a range holds, in one of its rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = pa.Table.from_batches([batch.slice(k, 1)])
                portion = Portion(row)
                at = ((portion.grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                edges = np.flatnonzero(np.diff(at)) + 1
                part = lambda numbers: np.split(numbers, edges)
                yield pa.RecordBatch.from_pydict({
                    "range": at[np.append(0, edges)], "portion": np.full(len(edges) + 1, row["portion"][0].as_py()),
                    "size": np.diff(np.concatenate([[0], edges, [len(at)]])),
                    "grams": pa.array([packed(np.diff(g, prepend=np.uint64(0))) for g in part(portion.grams)], pa.binary()),
                    "n_target": pa.array([*map(packed, part(portion.counts(portion.wanted)))], pa.binary()),
                    "n": pa.array([*map(packed, part(portion.counts(portion.wanted | True)))], pa.binary())})

    def add(cells: pa.Table) -> pa.Table:
        sizes = cells["size"].to_numpy()
        read = lambda name: [unpacked(data, n) for data, n in zip(cells[name], sizes)]
        grams, at = np.unique(np.concatenate([np.cumsum(g.view(np.uint64), dtype=np.uint64) for g in read("grams")]), return_inverse=True)
        ends = np.cumsum(sizes)[:-1]
        sums = {}
        for name in ("n_target", "n"):
            total = np.bincount(at, np.concatenate(read(name))).astype(np.int64)
            sums[name] = pa.array([*map(packed, np.split(total[at], ends))], pa.binary())
        n_words = np.zeros(len(sizes), np.int64)
        n_words[0] = np.count_nonzero((grams & np.uint64(1) == 0) & (grams > 0))
        return pa.table({"range": cells["range"], "portion": cells["portion"], "size": cells["size"], "n_words": n_words, **sums})

    counted = map_batches(portions, count, SUMS.format("grams binary, "))
    return written(counted.groupBy("range").applyInArrow(add, SUMS.format("n_words long, ")), "scoring")


def score_by_cross_entropy(docs: DataFrame, target: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, target_loss, background_loss and score, their difference.

    `target` lists the doc_id of the target's documents; null, unknown and repeated ones do no harm. Losses
    are means per word in nats. A null or blank text has no words, and its losses and score are null.
    Repeated rows get a row each; columns other than doc_id and text are not read. An empty table gives an
    empty result. Without a target, every score is 0.
    """
    portions = in_portions(docs.select(F.col("doc_id").cast("long"), "text"))
    n_words = portions.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    places = places_of(portions, target)
    read = [places.agg(F.sum("n_words")).first()[0] or 0, n_words]
    portions = portions.join(places.drop("n_words"), "portion", "left")
    sums = summed(portions, 1 + read[1] // RANGE_WORDS)
    vocabulary = sums.agg(F.sum("n_words")).first()[0] or 0

    def scored(texts: pa.Table, found: pa.Table) -> pa.Table:
        portion, found = Portion(texts), found.sort_by("range")
        n_target, n = (np.concatenate([unpacked(data, size.as_py()) for data, size in zip(found[name], found["size"])]) for name in ("n_target", "n"))
        losses = portion.mean_losses([(n_target, read[0], portion.wanted), (n, read[1], np.zeros_like(portion.wanted))], vocabulary)
        return pa.table({"doc_id": portion.doc_ids, "n_words": portion.lengths, "target_loss": losses[0], "background_loss": losses[1]})

    sums = sums.select(F.col("portion").alias("holder"), "range", "size", "n_target", "n")
    found = portions.groupBy("portion").cogroup(sums.groupBy("holder")).applyInArrow(
        scored, "doc_id long, n_words long, target_loss double, background_loss double")
    return found.withColumn("score", F.col("target_loss") - F.col("background_loss"))

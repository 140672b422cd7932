"""Benchmark items in documents, also reworded, by latent semantic retrieval.

Benchmark items are weighed by TF-IDF, with document frequencies of the whole corpus, and a distributed
randomised singular value decomposition gives the space that they span. Every document is read in
overlapping passages. Each passage is projected into that space, and items with a large enough cosine are
candidates. A candidate counts if the longest common subsequence of words holds most of the item, and much of
its end, where an item has its answer.

Most passages share little weight with the words of any item, which bounds every cosine, and are passed over
before the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordhash import word_hashes
from touchline.llm.workspace import map_batches

BUCKETS = 1 << 16
"""Counters of document frequencies; words share them by hash."""
RANK = 256
"""Items that share a latent space, and its most dimensions: each item keeps its whole length in it."""
ITEMS = 1_000
"""Items that are looked for in one pass over the documents."""
STRIDE = 32
"""A passage is two strides long, and one starts at each stride."""
COSINE, COMMON, ANSWER = 0.25, 0.7, 0.5
"""Least cosine of a candidate; least shares of the item's words, and of its last quarter, in common order."""


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by hash bucket, over all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                held = np.zeros(BUCKETS, bool)
                held[_bucket(word_hashes(text.as_py()))] = True
                found += held
                texts += 1
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([*at, -1], pa.int64()), pa.array([*found[at], texts], pa.int64())], ["bucket", "n"])

    rows = map_batches(docs.select("text"), counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = {r["bucket"]: r["n"] for r in rows.collect()}  # a row per bucket at most
    texts = n.pop(-1, 0)
    return np.log((texts + 1) / (np.array([n.get(i, 0) for i in range(BUCKETS)]) + 0.5)).clip(0.01)


def _bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


@dataclass
class Items:
    """Benchmark items with their words and the latent space that they span."""

    ids: list[int]
    words: list[np.ndarray]
    idf: np.ndarray

    def __post_init__(self):
        self.vocabulary = np.unique(np.concatenate(self.words))
        self.space = self.latent = None

    def features(self, words: np.ndarray) -> np.ndarray:
        """The number of each word in the items' vocabulary, or -1."""
        at = np.searchsorted(self.vocabulary, words).clip(0, len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at, -1)

    def vector(self, words: np.ndarray) -> np.ndarray:
        weights = np.bincount(self.features(words), self.idf[_bucket(words)], len(self.vocabulary))
        return weights / np.linalg.norm(weights)


def latent_space(items: Items, spark) -> np.ndarray:
    """The leading right singular vectors of the items' TF-IDF matrix, by a randomised decomposition.

    Tasks hold the rows of the matrix; only products of fixed size come back.
    """
    rows = spark.range(0, len(items.ids), 1, 8).select(F.col("id").alias("row"))
    width = len(items.vocabulary)
    rank = min(RANK + 8, width)

    def product(basis: np.ndarray, back: bool) -> np.ndarray:
        """The sum over rows a of a'(a basis), or of (a basis)'(a basis)."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    a = np.array([items.vector(items.words[k]) for k in batch["row"].to_pylist()])
                    seen = a @ basis
                    yield pa.RecordBatch.from_arrays([pa.array([((a if back else seen).T @ seen).tobytes()], pa.binary())], ["part"])

        parts = map_batches(rows, partial, "part binary").toLocalIterator()
        return sum(np.frombuffer(p["part"]).reshape(-1, basis.shape[1]) for p in parts)

    start = np.random.default_rng(8).standard_normal((width, rank))
    basis = np.linalg.qr(product(start, back=True))[0]
    size, turn = np.linalg.eigh(product(basis, back=False))
    return basis @ turn[:, size > 1e-9][:, -RANK:]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence, with a bit for each word of `a`."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        if word in places:
            hit = row & places[word]
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def find_items(words: np.ndarray, items: Items) -> dict[int, tuple[float, float]]:
    """By item number: the largest share of common words and cosine among the passages that hold the item."""
    if not len(words):
        return {}
    weights, features = items.idf[_bucket(words)], items.features(words)
    starts = np.arange(0, len(words), STRIDE)
    both = lambda x: x + np.append(x[1:], np.zeros_like(x[:1]), axis=0)
    total = both(np.add.reduceat(weights**2, starts))
    shared = both(np.add.reduceat(np.where(features >= 0, weights**2, 0), starts))
    found: dict[int, tuple[float, float]] = {}
    if not (shared >= COSINE**2 * total).any():
        return found
    inside = np.flatnonzero(features >= 0)
    stretches, first = np.unique(inside // STRIDE, return_index=True)
    projected = np.zeros((len(starts), items.space.shape[1]), np.float32)
    projected[stretches] = np.add.reduceat(items.space[features[inside]] * weights[inside, None].astype(np.float32), first)
    cosines = both(projected) @ items.latent.T / np.sqrt(total)[:, None]
    for k, item in zip(*np.nonzero(cosines >= COSINE)):
        own = items.words[item]
        around = words[max(0, starts[k] - STRIDE): starts[k] + 2 * STRIDE + len(own)]
        share = common_words(own, around) / len(own)
        end = own[-max(1, len(own) // 4):]
        if share >= COMMON and common_words(end, around) >= ANSWER * len(end):
            found[item] = max(found.get(item, (0.0, 0.0)), (share, min(1.0, float(cosines[k, item]))))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, common_share, cosine) for every benchmark item that a document holds.

    Case and white space are ignored. Items that are null or have fewer than 8 words are not looked for, as
    they stand in texts by chance. Null texts hold nothing. Repeated rows count once per (doc_id, item_id).
    Columns other than doc_id, item_id and text are not read. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    idf, out = document_frequencies(docs), None
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    pending, rows = [], benchmark.where("text is not null and item_id is not null").select("item_id", "text").toLocalIterator()
    for row in rows:
        words = word_hashes(row["text"])
        if len(words) >= 8:
            pending.append((row["item_id"], words))
        if len(pending) == ITEMS:
            found = _pass(texts, pending, idf, spark)
            out, pending = (out.unionByName(found) if out else found), []
    if pending or not out:
        found = _pass(texts, pending, idf, spark)
        out = out.unionByName(found) if out else found
    return out.groupBy("doc_id", "item_id").agg(F.max("common_share").alias("common_share"), F.max("cosine").alias("cosine"))


def _pass(texts: DataFrame, pending: list[tuple[int, np.ndarray]], idf: np.ndarray, spark) -> DataFrame:
    schema = "doc_id long, item_id long, common_share double, cosine double"
    if not pending:
        return spark.createDataFrame([], schema)
    blocks = []
    for k in range(0, len(pending), RANK):
        ids, words = zip(*pending[k: k + RANK])
        items = Items(list(ids), list(words), idf)
        items.space = latent_space(items, spark).astype(np.float32)
        items.latent = np.array([items.vector(w) for w in items.words]).astype(np.float32) @ items.space
        blocks.append(items)
    held = spark.sparkContext.broadcast(blocks)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = word_hashes(text.as_py())
                rows += [(doc.as_py(), items.ids[k], *hit) for items in held.value for k, hit in find_items(words, items).items()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["doc_id", "item_id", "common_share", "cosine"])

    return map_batches(texts, searched, schema)

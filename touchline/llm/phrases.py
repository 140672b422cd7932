"""Phrases whose words stand together far more often than by chance, in two passes over the texts.

The first pass finds which phrases can be frequent at all, without counting every phrase exactly. All phrases are
dealt by hash into partitions of bounded mass, and each partition keeps a Misra-Gries summary: a table of counters
that, when it overflows, lowers all of them by the same amount and drops those at zero. Summaries of parts of the
corpus merge in the same way. A table with more counters than the partition's mass divided by the threshold
lowers them by less than the threshold in total, so every frequent phrase is left. The second pass counts the
phrases that are left exactly, as text.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.hash_filter import hash_filter, may_hold
from touchline.llm.wordhash import BASE, mixed
from touchline.llm.workspace import map_batches, ship_package, written

END = b"\xff"
"""Stands for the end of a piece of text; no UTF-8 text has this byte."""
SIGNS = bytes(255 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
"""What each byte becomes: signs that end a piece are `END`, and A-Z are in lower case."""
HELD_BYTES = 8_000_000
"""Text that a task splits into words at a time."""
HELD_COUNTERS = 2_000_000
"""Phrases that a task counts before it passes them on."""
PARTITION_MASS = 8_000_000
"""Places of phrases in a partition, about."""
SPARE = 4
"""Counters of a partition, as a multiple of the least number that keeps every frequent phrase; more let fewer others pass."""


class Counted:
    """The distinct phrases of n words in some text of one language, with their counts there."""

    def __init__(self, lang: str, words: pa.Array, hashes: np.ndarray, ids: list[np.ndarray], counts: np.ndarray):
        """`ids` has for each place in the phrase the numbers of its words in `words`; `hashes` are those of `words`."""
        self.lang, self.words, self.ids, self.counts = lang, words, ids, counts
        self.hashes = np.full(len(counts), int(pd.util.hash_array(np.array([lang], object))[0]), np.uint64)
        for at in ids:
            self.hashes = mixed(self.hashes * np.uint64(BASE) + hashes[at])

    def table(self, chosen: np.ndarray) -> pa.RecordBatch:
        """lang, size, phrase and count of the chosen phrases."""
        parts = [self.words.take(pa.array(at[chosen])) for at in self.ids]
        text = pc.binary_join_element_wise(*parts, b" ").cast(pa.string())
        n = len(text)
        return pa.RecordBatch.from_arrays([pa.repeat(self.lang, n), pa.repeat(pa.scalar(len(parts), pa.int32()), n), text,
                                           pa.array(self.counts[chosen], pa.int64())], ["lang", "size", "phrase", "count"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Languages and texts, many documents joined as pieces of one text."""
    held, size = {}, 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > HELD_BYTES:
                yield from ((k, END.join(v)) for k, v in held.items())
                held, size = {}, 0
    yield from ((k, END.join(v)) for k, v in held.items())


def _words(text: bytes) -> pa.Array:
    """The words of a text in lower case, cut from it all at once; the end of a piece is a word of its own, `END`."""
    data = np.frombuffer(text.translate(SIGNS), np.uint8)
    held = (data != 32) & (data != 9)
    ends = data == END[0]
    starts = held.copy()
    starts[1:] &= ~held[:-1] | ends[1:] | ends[:-1]
    at = np.flatnonzero(starts[held]).astype(np.int32)
    data = data[held]
    offsets = np.append(at, np.int32(len(data)))
    return pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def phrases_of(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[Counted]:
    """All phrases of 1 to `longest` words, counted in portions of the texts."""
    step = (1 << min(20, 62 // longest)) - longest  # so that the numbers of a phrase's words fit into one of 63 bits
    for lang, text in _texts(batches):
        words = _words(text)
        for start in range(0, len(words), step):
            coded = words[start: start + step + longest - 1].dictionary_encode()
            known, ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
            hashes = pd.util.hash_array(known.to_numpy(zero_copy_only=False), categorize=False)
            inside = ids != pc.index(known, pa.scalar(END, pa.binary())).as_py()
            keys, whole, bits = ids, inside, len(known).bit_length()
            for n in range(1, longest + 1):
                if n > 1:
                    keys, whole = keys[:-1] << bits | ids[n - 1:], whole[:-1] & inside[n - 1:]
                found, counts = np.unique(keys[:step][whole[:step]], return_counts=True)
                yield Counted(lang, known, hashes, [found >> bits * k & (1 << bits) - 1 for k in range(n - 1, -1, -1)], counts)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of the counts of each."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(starts) else counts


class Summary:
    """A Misra-Gries summary: a key's true count lies between its counter and `lowered` more, also if it has none."""

    def __init__(self, capacity: int):
        self.capacity, self.lowered = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray, lowered: int = 0) -> None:
        """Adds the counters of another summary, or exact counts."""
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.lowered += lowered
        if (over := len(self.keys) - self.capacity) > 0:
            by = np.partition(self.counts, over - 1)[over - 1]  # leaves no more counters than there may be
            left = self.counts > by
            self.keys, self.counts, self.lowered = self.keys[left], self.counts[left] - by, self.lowered + int(by)

    def may_reach(self, threshold: int) -> np.ndarray:
        return self.keys[self.counts + self.lowered >= threshold]


def _frequent(texts: DataFrame, longest: int, threshold: int) -> DataFrame:
    """Hashes of phrases, among them all that occur `threshold` times or more in a language."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = ceil((size / 6 * longest + 1) / PARTITION_MASS)  # a word and what parts it from the next take about 6 bytes

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for phrases in phrases_of(batches, longest):
            held.append((phrases.hashes, phrases.counts))
            n += len(phrases.counts)
            if n > HELD_COUNTERS:
                yield packed(held)
                held, n = [], 0
        if n:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        """A row per partition: sorted keys as compressed differences, and counts."""
        hashes, counts = map(np.concatenate, zip(*held))
        partition = (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(n_partitions)
        keys, counts = summed(partition << np.uint64(32) | hashes >> np.uint64(32), counts)
        of, rows = (keys >> np.uint64(32)).astype(np.int64), []
        ends = np.flatnonzero(np.diff(of, append=-1)) + 1
        for start, end in zip([0, *ends[:-1]], ends):
            apart = np.diff(keys[start:end].astype(np.uint32), prepend=np.uint32(0))
            rows.append((of[start], end - start, *(pa.compress(a.astype("<u4").tobytes(), "zstd", asbytes=True) for a in (apart, counts[start:end]))))
        return pa.RecordBatch.from_pylist([dict(zip(("partition", "n", "keys", "counts"), r)) for r in rows],
                                          pa.schema([("partition", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def left(table: pa.Table) -> pa.Table:
        """Hashes of the phrases of a partition that may be frequent; the lower half of their bits is not known."""
        unpack = lambda data, n: np.frombuffer(pa.decompress(data, 4 * n, "zstd"), "<u4")
        rows = [(r["n"], r["keys"], unpack(r["counts"], r["n"])) for r in table.to_pylist()]
        summary = Summary(SPARE * (sum(int(c.sum(dtype=np.int64)) for *_, c in rows) // threshold + 1))
        held, n = [], 0
        for i, (size, keys, counts) in enumerate(rows, 1):
            held.append((np.cumsum(unpack(keys, size), dtype=np.uint32), counts.astype(np.int64)))
            n += size
            if n > summary.capacity or i == len(rows):
                summary.merge(*map(np.concatenate, zip(*held)))
                held, n = [], 0
        return pa.table({"hash": (summary.may_reach(threshold).astype(np.uint64) << np.uint64(32)).view(np.int64)})

    counted = map_batches(texts, portions, "partition int, n int, keys binary, counts binary")
    return counted.groupBy("partition").applyInArrow(left, "hash long")


def count_phrases(docs: DataFrame, longest: int = 3, threshold: int = 10) -> DataFrame:
    """(lang, size, phrase, count) of all phrases of 1 to `longest` words that occur `threshold` times or more in a language.

    Words are in lower case (A-Z) and stand between spaces and tabs; a phrase is joined by spaces. No phrase goes
    beyond one of .,;:!? or a line break. A row of size 0 with an empty phrase counts all words of a language. A null
    language is `und`, and null texts have no words. Every row counts, also a repeated one; columns other than text
    and lang are not read. An empty table gives an empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    ship_package(docs.sparkSession)
    frequent = hash_filter(_frequent(texts, longest, threshold), "hash")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = {}
        for phrases in phrases_of(batches, longest):
            if len(phrases.ids) == 1:
                words[phrases.lang] = words.get(phrases.lang, 0) + int(phrases.counts.sum())
            yield phrases.table(np.flatnonzero(may_hold(frequent.value, phrases.hashes)))
        n = len(words)
        yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array([0] * n, pa.int32()), pa.array([""] * n, pa.string()),
                                          pa.array(words.values(), pa.int64())], ["lang", "size", "phrase", "count"])

    found = map_batches(texts, counts, "lang string, size int, phrase string, count long")
    found = found.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
    return found.where((F.col("count") >= threshold) | (F.col("size") == 0))


def collocations(docs: DataFrame, longest: int = 3, threshold: int = 10, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most: lang, rank, phrase, a, l, r, n, score.

    Candidates are phrases of 2 to `longest` words with a count a of `threshold` or more (see `count_phrases`). A
    candidate is cut in two where that gives the lowest score, a million times a * a / (l * r) without its fraction, l
    and r being the counts of its parts; of equal cuts the first one counts. A candidate goes if half its places or
    more lie within one longer candidate. n counts the language's words. Ranks follow the score, then a, then the
    phrase. Languages without candidates have no rows.
    """
    counts = written(count_phrases(docs, longest, threshold), "phrases")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("words"))
    part = lambda start, n: F.array_join(F.slice("words", start, n), " ")

    within = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1), lambda start: part(start, n))))
    longer = phrases.where("size > 2").select("lang", F.explode(within).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    cuts = own.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - 1), lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("size") - k).alias("rest")))).alias("cut")).select("lang", "phrase", "a", "cut.*")
    of = lambda name, count: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    cuts = cuts.join(of("first", "l"), ["lang", "first"]).join(of("rest", "r"), ["lang", "rest"])
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"(1000000 * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

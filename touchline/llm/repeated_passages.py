"""Passages that stand in a corpus more than once, removed wherever they do.

A window is a run of `length` bytes of a text, and windows that start anywhere else too are repeated. Comparing all
windows of a corpus takes three steps, each on less of it.

Windows are dealt out so that equal ones meet. Each window has an anchor, the place in it with the least hash, which
depends on its content alone. Up to 64 windows in a row with one anchor are a run, and all of them share a core.
Only runs whose core stands elsewhere can hold repeated windows, and if a whole run stands elsewhere, all its windows
are repeated.

What is left are runs with equal cores but different surroundings. Their surroundings, with one symbol for the core,
are put into a Burrows-Wheeler transform. Intervals of suffixes with a common beginning grow backwards in it, breadth
first, by one symbol a round, and those with a single suffix end. So the rounds find the common prefixes by
increasing length; they stop at the length that makes up a window.

A core with very many different surroundings, as around a passage that a third of all documents quote, is not
compared in one task. Its runs are divided into shorter ones, whose cores are longer, down to single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.hash_filter import hash_filter, may_hold
from touchline.llm.wordhash import BASE, _powers, mixed
from touchline.llm.workspace import map_batches, written

WIDTHS = (64, 8, 1)
"""Windows in a run; the smaller ones divide runs whose core has too many surroundings."""
MOST_SURROUNDINGS = 10_000
"""Different surroundings of one core that a task compares, for which it takes about 200 MB."""
GRAM = 32
"""Bytes whose hash makes a place an anchor."""
PLACE_BITS = 18
"""An anchor is kept as the upper bits of its hash and, in so many lower bits, its place in the portion."""
PORTION = 250_000
"""Windows that are looked at together, of many short texts or a part of a long one; without effect on results."""
SYMBOLS = 500_000
"""Symbols of a Burrows-Wheeler transform, about."""


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places at which any column differs from the place before; the first place is one."""
    if not len(columns[0]):
        return np.empty(0, np.int64)
    return np.flatnonzero(np.append(True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])))


class Texts:
    """The bytes of many texts, one after the other."""

    def __init__(self, texts: pa.BinaryArray):
        _, ends, data = texts.buffers()
        self.bounds = np.frombuffer(ends, np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
        self.data = np.frombuffer(data or b"", np.uint8)

    def text_at(self, places: np.ndarray) -> np.ndarray:
        """Which text each place lies in."""
        return np.searchsorted(self.bounds, places, "right") - 1

    def gram_hashes(self, start: int, end: int) -> np.ndarray:
        """A hash of the `GRAM` bytes at each place from `start`, as far as they lie before `end`."""
        hashes, size = mixed(np.arange(1, 257, dtype=np.uint64))[self.data[start:end]], 1
        while size < GRAM:
            hashes = hashes[:-size] * np.uint64(pow(BASE, size, 1 << 64)) + hashes[size:]
            size *= 2
        return mixed(hashes)

    def windows(self, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Starts of windows within a text, the place of each one's anchor, and the anchor's hash, in portions."""
        shift, width = np.uint64(PLACE_BITS), length - GRAM + 1
        for start in range(int(self.bounds[0]), int(self.bounds[-1]) - length + 1, PORTION):
            hashes = self.gram_hashes(start, min(start + PORTION + length - 1, int(self.bounds[-1])))
            hashes = hashes >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
            n = len(hashes) - width + 1
            # The least value of each window: of the rest of a block from its start, and of the next block up to its end.
            blocks = np.full((-(-len(hashes) // width), width), np.iinfo(np.uint64).max)
            blocks.ravel()[: len(hashes)] = hashes
            ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n]
            least = np.minimum(ahead, np.minimum.accumulate(blocks, axis=1).ravel()[width - 1: width - 1 + n])
            within = np.ones(n, bool)
            for end in (self.bounds[slice(*np.searchsorted(self.bounds, [start, start + n + length]))] - start).tolist():
                within[max(0, end - length + 1): max(0, end)] = False
            least, starts = least[within], np.flatnonzero(within) + start
            yield starts, (least & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64) + start, least >> shift << shift


class Runs(NamedTuple):
    """Runs of windows with one anchor in some texts.

    The windows of a run start at `last` or up to width - 1 bytes before, and its anchor stands `step` widths after
    `last`. All of them share a core. `core` is a digest of it, and of the step; `content` is one of all bytes of
    the run. Runs with one content agree in both, which makes 128 bits.
    """

    text: np.ndarray
    last: np.ndarray
    step: np.ndarray
    core: np.ndarray
    content: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(c[chosen] for c in self))


def _runs(texts: Texts, length: int, width: int, last: np.ndarray, step: np.ndarray) -> Runs:
    """Runs by their `last` and `step`, which come in the order of the texts and lie near each other."""
    text = texts.text_at(last)
    low, high = texts.bounds[text], texts.bounds[text + 1]
    core_end, first, end = last - width + 1 + length, np.maximum(last - width + 1, low), np.minimum(last + length, high)
    if not len(last):
        return Runs(text, last, step, *np.empty((2, 0), np.uint64))
    start = int(first.min())
    hashes = texts.gram_hashes(start, int(end.max()))
    up, down = _powers(1 << len(hashes).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64))
    digest = lambda a, b: mixed((sums[b - GRAM + 1 - start] - sums[a - start]) * down[a - start])
    core = mixed(digest(last, core_end) + step.astype(np.uint64))
    return Runs(text, last, step, core, mixed(digest(first, end) + (last - first).astype(np.uint64)))


def runs_of(texts: Texts, length: int, widths: tuple[int, ...], filters: list[np.ndarray]) -> Runs:
    """The runs of the last of `widths`. The first filter chooses among anchors, and the others among the cores at each width."""
    found = []
    for starts, anchors, hashes in texts.windows(length):
        first = _changes(anchors)
        left = np.repeat(may_hold(filters[0], hashes[first]), np.diff(first, append=len(starts)))
        for width, chosen in zip_longest(widths, filters[1:]):
            starts, anchors = starts[left], anchors[left]
            steps = (anchors - starts) // width
            first = _changes(anchors, steps)
            runs = _runs(texts, length, width, anchors[first] - steps[first] * width, steps[first])
            if chosen is not None:
                passes = may_hold(chosen, runs.core)
                left, runs = np.repeat(passes, np.diff(first, append=len(starts))), runs.where(passes)
        found.append(runs)
    if not found:
        return Runs(*np.empty((3, 0), np.int64), *np.empty((2, 0), np.uint64))
    runs = Runs(*map(np.concatenate, zip(*found)))
    return runs.where(_changes(runs.last, runs.step))  # a run may go on in the next portion


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes' places, in the order of their first `depth` symbols; the text is a ring."""
    rank, known = np.unique(symbols, return_inverse=True)[1], 1
    while known < depth:
        rank = np.unique(rank * (rank.max() + 1) + np.roll(rank, -known), return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def repeated_starts(symbols: np.ndarray, length: int) -> np.ndarray:
    """Places at which a string of `length` symbols starts that starts elsewhere too.

    Expands the intervals of the Burrows-Wheeler transform backwards, all of one length in a round.
    """
    order = suffix_order(symbols, length)
    first, rank = symbols[order], np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    extended = rank[order - 1]  # where a suffix stands once the symbol before it is added
    members, came = np.arange(len(order)), np.zeros(len(order), np.int64)
    for _ in range(length):
        # Suffixes with the same beginning stand side by side; an interval of one ends here.
        begins = np.append(_changes(came[members], first[members]), len(members))
        size = np.diff(begins)
        interval = np.repeat(members[begins[:-1]], size)[np.repeat(size > 1, size)] if len(members) else members
        members = members[np.repeat(size > 1, size)] if len(members) else members
        grown, came = members, np.full(len(order), -1)
        came[extended[grown]] = interval
        members = np.flatnonzero(came >= 0)
    return order[grown]


def repeated_in_runs(groups: list[list[tuple[bytes, bytes]]], width: int) -> list[int]:
    """Which windows of each run stand in another run of its group; bit i stands for the window that starts i before the last.

    A group has the bytes before and after a common core, for each run.
    """
    runs = [run for group in groups for run in group]
    text = b"".join(b"%b\0%b\0" % run for run in runs)
    symbols = np.frombuffer(text, np.uint8).astype(np.int64)
    before, after = (np.array([len(run[i]) for run in runs]) for i in (0, 1))
    ends = np.cumsum(before + after + 2) - 1
    cores = ends - after - 1
    symbols[cores] = 256 + np.repeat(np.arange(len(groups)), [len(g) for g in groups])
    symbols[ends] = 256 + len(groups) + np.arange(len(runs))  # no other symbol is like these, so no match goes beyond a run
    starts = repeated_starts(symbols, width)
    run, found = np.searchsorted(ends, starts), np.zeros(len(runs), np.uint64)
    np.bitwise_or.at(found, run, np.uint64(1) << (cores[run] - starts).astype(np.uint64))
    return found.view(np.int64).tolist()


def _surroundings(texts: DataFrame, length: int, widths: tuple[int, ...], filters: list) -> DataFrame:
    """core, content, and the bytes before and after the core, once for each content that the filters let pass."""

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, width = [f.value for f in filters], widths[-1]
        for batch in batches:
            texts = Texts(batch["text"])
            runs = runs_of(texts, length, widths, tables)
            runs = runs.where(np.unique(runs.content, return_index=True)[1])
            first, data = runs.last - width + 1, texts.data
            before = [data[a:b].tobytes() for a, b in zip(np.maximum(first, texts.bounds[runs.text]).tolist(), runs.last.tolist())]
            ends = np.minimum(runs.last + length, texts.bounds[runs.text + 1])
            after = [data[a:b].tobytes() for a, b in zip((first + length).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(runs.core.view(np.int64)), pa.array(runs.content.view(np.int64)),
                                              pa.array(before, pa.binary()), pa.array(after, pa.binary())], ["core", "content", "before", "after"])

    found = map_batches(texts.select("text"), surroundings, "core long, content long, before binary, after binary")
    return found.groupBy("core", "content").agg(F.first("before").alias("before"), F.first("after").alias("after"))


def _compared(surroundings: DataFrame, width: int) -> DataFrame:
    """core, content and the repeated windows of each run, comparing those with one core."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for core, group in zip(batch["core"].to_pylist(), batch["runs"].to_pylist()):
                held.append((core, group))
                n += 2 * width * len(group)
                if n > SYMBOLS:
                    yield compared(held)
                    held, n = [], 0
        if held:
            yield compared(held)

    def compared(groups: list) -> pa.RecordBatch:
        windows = repeated_in_runs([[(r["before"], r["after"]) for r in group] for _, group in groups], width)
        core, content = zip(*((core, r["content"]) for core, group in groups for r in group))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (core, content, windows)], ["core", "content", "windows"])

    grouped = surroundings.groupBy("core").agg(F.collect_list(F.struct("content", "before", "after")).alias("runs"))
    return map_batches(grouped, compare, "core long, content long, windows long")


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, last, windows): the repeated windows of each text. Bit i of `windows` is the one that starts at last - i."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, places, hashes in Texts(batch["text"]).windows(length):
                yield pa.RecordBatch.from_arrays([pa.array(hashes[_changes(places)].view(np.int64))], ["anchor"])

    shared = map_batches(texts.select("text"), anchors, "anchor long").groupBy("anchor").count().where("count > 1")
    filters, parts = [hash_filter(shared, "anchor")], []
    for depth, width in enumerate(WIDTHS, 1):
        def members(batches: Iterator[pa.RecordBatch], widths=WIDTHS[:depth], filters=tuple(filters)) -> Iterator[pa.RecordBatch]:
            tables = [f.value for f in filters]
            for batch in batches:
                texts = Texts(batch["text"])
                runs = runs_of(texts, length, widths, tables)
                of = pa.array(runs.text)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(of), batch["text_hash"].take(of), pa.array(runs.last - texts.bounds[runs.text]),
                                                  pa.array(runs.core.view(np.int64)), pa.array(runs.content.view(np.int64))], names)

        names = ["doc_id", "text_hash", "last", "core", "content"]
        runs = written(map_batches(texts, members, ", ".join(f"{c} long" for c in names)), "passages")
        contents = written(runs.groupBy("core", "content").agg(F.count("*").alias("n")), "passages")
        cores = written(contents.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "passages")
        few = cores.where(F.col("n") <= MOST_SURROUNDINGS)
        around = _surroundings(texts, length, WIDTHS[:depth], [*filters, hash_filter(few, "core")])
        compared = _compared(around.join(few.select("core"), "core", "left_semi"), width)
        whole = contents.where("n > 1").select("core", "content", F.lit((1 << width) - 1 if width < 64 else -1).cast("long").alias("windows"))
        found = whole.unionByName(compared.where("windows != 0")).groupBy("core", "content").agg(F.bit_or("windows").alias("windows"))
        found = written(found, "passages")
        parts.append(runs.join(found, ["core", "content"]).select("doc_id", "text_hash", "last", "windows"))
        many = cores.where(F.col("n") > MOST_SURROUNDINGS)
        if many.isEmpty():
            break
        filters.append(hash_filter(many, "core"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def covered(last: np.ndarray, windows: np.ndarray, n_bytes: int, length: int) -> list[tuple[int, int]]:
    """Start and end of each stretch of a text of `n_bytes` that the given windows cover."""
    bits = np.arange(64)
    starts = np.unique((last[:, None] - bits)[(windows[:, None] >> bits) & 1 == 1])
    starts = starts[(starts >= 0) & (starts <= n_bytes - length)]
    if not len(starts):
        return []
    gaps = np.flatnonzero(starts[1:] > starts[:-1] + length)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, -1)] + length).tolist()))


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) of each document: what is left without the passages that stand elsewhere too.

    Removed is each byte within a string of `length` bytes (128 or more) that starts at another place as well, in the
    same document or another, so no copy stays. Strings are those of the UTF-8 bytes of a whole text. spans are the
    start and end of each removed stretch; kept are the other bytes, which may begin or end within a character.
    A null text is an empty one. Every row is a document, also if it repeats another; columns other than doc_id and
    text are not read. An empty table gives an empty result.
    """
    if length < 2 * WIDTHS[0]:
        raise ValueError(f"passages have at least {2 * WIDTHS[0]} bytes")
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text.cast("binary").alias("text"))
    found = repeated_windows(texts.where(F.length("text") >= length), length)
    found = written(found.groupBy("doc_id", "text_hash").agg(F.collect_list("last").alias("last"), F.collect_list("windows").alias("windows")), "passages")
    affected = hash_filter(found, "text_hash")

    def chosen(wanted: bool):
        """Only texts that may lose something are shuffled to meet what they lose."""
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(may_hold(affected.value, batch["text_hash"].to_numpy().view(np.uint64)) == wanted))
        return map_batches(texts, choose, texts.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for data, last, windows in zip(*(batch[c].to_pylist() for c in ("text", "last", "windows"))):
                gone = covered(np.array(last or [], np.int64), np.array(windows or [], np.int64), len(data), length)
                places = [0, *(p for span in gone for p in span), len(data)]
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join(data[a:b] for a, b in zip(places[::2], places[1::2])))
            kinds = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            n_bytes = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], n_bytes, pa.array(spans, kinds), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    some, found = chosen(True), found.withColumnRenamed("doc_id", "id")
    joined = some.join(found, some["doc_id"].eqNullSafe(found["id"]) & (some["text_hash"] == found["text_hash"]), "left")
    joined = map_batches(joined.select("doc_id", "text", "last", "windows"), cut, schema)
    spared = chosen(False).select("doc_id", F.length("text").cast("long").alias("n_bytes"),
                                  F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.col("text").alias("kept"))
    return joined.unionByName(spared)

"""Packing of documents into training sequences by powers of two.

Every document is tokenized and cut into pieces whose lengths are powers of two, the longest first:
5,000 tokens give pieces of 4,096, 512, 256, 128 and 8. Each piece is one sequence, so no sequence
holds two documents and none needs padding; batches are drawn from sequences of equal length.
There is no shuffle: each task cuts the documents that it reads.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.workspace import map_batches

KNOWN_WORDS = 200_000
"""Words whose ids a process remembers, the first that it meets; a bound on memory, without effect on results."""

PLAIN_WORDS = re.compile(r"^([a-zA-ZÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)$", re.MULTILINE)
"""Letters, with any ASCII signs after them; one word a line."""


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that add up to n, none above `longest`, from the longest."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(longest.bit_length() - 1, -1, -1) if rest >> k & 1]


class WordIds:
    """Token ids of texts as little-endian 32-bit integers.

    For byte-level tokenizers that split at white space and drop it, part letters from other signs, ignore
    case and mark the last token of a word with `</w>`: a word has the same ids wherever it stands, so each
    is tokenized once and then looked up.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer, self.plain = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        # Words of small letters need no more than being split at spaces.
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = self._learn(set().union(*split).difference(self.known))
        beyond = list(islice(new, max(0, KNOWN_WORDS - len(self.known)), None))
        self.known.update(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in beyond:
            del self.known[word]
        return found

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids by word: plain words are tokenized many at a time and without the signs after them, others singly."""
        parts = PLAIN_WORDS.findall("\n".join(words))
        small = list({letters.lower() for letters, _ in parts})
        ids = dict(zip(small, self._plain_ids(small)))
        signs = {s for _, s in parts}
        signs = dict(zip(signs, self._ids(list(signs))))
        found = {letters + sign: ids[letters.lower()] + signs[sign] for letters, sign in parts}
        odd = list(words.difference(found))
        found.update(zip(odd, self._ids(odd)))
        return found

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in found]

    def _plain_ids(self, words: list[str]) -> Iterator[bytes]:
        for i in range(0, len(words), 20_000):
            runs = [" ".join(words[k: k + 200]) for k in range(i, min(i + 20_000, len(words)), 200)]
            found = self.plain.encode_batch_fast(runs, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids, "<u4") for e in found])
            ends, data = (4 * (np.flatnonzero(self.is_last[ids]) + 1)).tolist(), ids.tobytes()
            yield from map(data.__getitem__, map(slice, [0, *ends[:-1]], ends))


@dataclass
class SharedTokenizer:
    """A tokenizer's definition, to be broadcast.

    What a process learns with it lives as long as the broadcast there: from task to task, until other work comes.
    """

    json: str

    @functools.cached_property
    def ids(self) -> WordIds:
        return WordIds(self.json)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, longest: int = 4096,
                   with_tokens: bool = True) -> DataFrame:
    """One row per piece, each a sequence of its own.

    Columns: doc_id; start, the tokens of the document before the piece; length; ids_crc32 of the
    piece's ids as little-endian unsigned 32-bit integers; doc_tokens, `end_id` included;
    sequence_id; offset in the sequence; and, on request, tokens.

    `longest` is a power of two. A null or empty text is a document of one token, `end_id`. Repeated
    rows are packed each on their own, as are rows without a doc_id; columns other than doc_id and
    text are not read. The tokenizer must be of the kind that `WordIds` names. An empty table gives an
    empty result.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(file.read()))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    schema = pa.schema([(n, pa.int64()) for n in names] + [("tokens", pa.list_(pa.int32()))] * with_tokens)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, end = tokenizer.value.ids, end_id.to_bytes(4, "little")
        rows, held = [], 0
        for doc_ids, texts in _portions(batches):
            for doc_id, data in zip(doc_ids, ids(texts)):
                data += end
                start, total = 0, len(data) // 4
                for n in piece_lengths(total, longest):
                    piece = data[4 * start: 4 * (start + n)]
                    row = (doc_id, start, n, zlib.crc32(piece), total)
                    rows.append((*row, piece) if with_tokens else row)
                    start, held = start + n, held + (n if with_tokens else 8)
            if held > 500_000:
                yield _batch(rows, schema)
                rows, held = [], 0
        if rows:
            yield _batch(rows, schema)

    out = ", ".join(f"{n} long" for n in names) + ", tokens array<int>" * with_tokens
    packed = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), pieces, out)
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def _portions(batches: Iterator[pa.RecordBatch], chars: int = 1_000_000) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of some documents at a time, with about so many characters."""
    doc_ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            held += len(texts[-1])
            if held > chars:
                yield doc_ids, texts
                doc_ids, texts, held = [], [], 0
    if texts:
        yield doc_ids, texts


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows))
    arrays = [pa.array(c, pa.int64()) for c in columns[:5]]
    if len(columns) > 5:
        ends = np.cumsum([0, *columns[2]], dtype=np.int32)
        arrays.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(columns[5]), np.int32)))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def write_by_length(packed: DataFrame, path: str) -> None:
    """Writes sequences into one folder per length, ready to be batched without padding."""
    packed.write.partitionBy("length").parquet(path)

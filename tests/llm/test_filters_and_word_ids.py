"""The built-in hash filter never loses a member, and remembered words have the tokenizer's own ids."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F

from touchline.llm import packing
from touchline.llm.hash_filter import may_be_among
from touchline.llm.queries import tokenizer_path


def test_members_pass_and_most_others_do_not(spark):
    members = spark.range(0, 60_000, 3).select(F.xxhash64("id")).unionByName(spark.range(0, 9, 3).select(F.xxhash64("id")))
    passed = spark.range(60_000).where(may_be_among(F.xxhash64("id"), members))
    assert passed.where("id % 3 = 0").count() == 20_000 and passed.where("id % 3 != 0").count() < 100
    edges = spark.createDataFrame([(-1,), (0,), (63 << 38,), (-(1 << 63),), ((1 << 63) - 1,), (None,)], "h long")
    assert edges.where(may_be_among(F.col("h"), edges)).count() == 5
    assert edges.where(may_be_among(F.col("h"), edges.limit(0))).count() == 0


def test_words_have_the_same_ids_wherever_they_stand(monkeypatch):
    # Invented texts with signs, marks and white space of all kinds.
    texts = ["It's, don't. 'S a'b word'' s", "a\x1cb c\xa0d", "É é ﬁ Ω İx ß ſ ÀÉ!!' w-́", "x_y _ a__ 'll q'\nb's", "", "\n\n a\n", "ab\r\ncd\te $$$, end.$$$",
             "many words many WORDS Many, words."]
    monkeypatch.setattr(packing, "KNOWN_WORDS", 10)
    ids = packing.WordIds(open(tokenizer_path(), encoding="utf-8").read())
    own = [e.ids for e in ids.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [list(struct.unpack(f"<{len(b) // 4}I", b)) for b in ids(texts)] == own
        assert len(ids.known) == 10
    assert ids([]) == []

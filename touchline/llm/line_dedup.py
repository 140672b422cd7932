"""Repeated lines across documents, up to one changed word, by a deletion-neighbourhood join.

Two lines that differ in one word inserted, left out or replaced become equal once a word is deleted from
the longer or from both. So every line is keyed by the hashes of all its variants with one word deleted;
equal variants meet, the words are compared to verify the edit distance, and the earliest line stays.

Four things keep this small. Equal lines are one from the start. A line can only be one word from another
if it shares its first or second half with it, so variants are written only for lines that do. A long line is
cut into segments, and only a segment of which another line shares all that surrounds it gets variants. And a
group of equal variants needs no pairs: all but its earliest line go, which takes a minimum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.hash_filter import may_be_among
from touchline.llm.workspace import rekeyed, written

LEAST_WORDS = 5
"""Shorter lines repeat in many texts by nature and always stay."""
NEAR_WORDS = 10
"""Lines of so many words or more also count as the same with one other word; shorter ones only if equal."""
LONG_WORDS = 100
"""Lines of so many words or more are compared by segments, which keeps their variants few; without effect on results."""


def lines_of(docs: DataFrame, places: DataFrame | None = None) -> DataFrame:
    """(place, words): place is (doc_id, line_no) with lines numbered from 0; words are in lower case.

    On request only the lines of some places.
    """
    lines = docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    lines = lines.select(F.struct("doc_id", "line_no").alias("place"), "line")
    if places is not None:
        # Most other lines stop here, before they are shuffled.
        lines = lines.where(may_be_among(F.xxhash64("place"), places.select(F.xxhash64("place"))))
        lines = lines.join(places, "place", "left_semi")
    words = F.split(F.btrim("line", F.lit(" \t\r")), " ")
    return lines.select("place", words.alias("words")).where(F.size("words") >= LEAST_WORDS)


def _halves() -> Column:
    """Keys of which two lines share one if they are one word apart: their first or last half, with the longer one's length."""
    n, found = F.size("words"), []
    for longer in (n, n + 1):
        first, last = F.floor(longer / 2).cast("int"), F.ceil(longer / 2).cast("int")
        found += [F.xxhash64(longer, F.lit(1), F.slice("words", 1, first)),
                  F.xxhash64(longer, F.lit(2), F.slice("words", n - last + 1, last))]
    return F.when(n >= NEAR_WORDS, F.array(*found))


def _segments() -> Column:
    """The segments of a line, each with a key of all words around it, which lines share if they differ only inside.

    A segment is about as long as there are segments. They are counted in the longer of two lines, which has as
    many words as this one or one more.
    """
    n = F.size("words")

    def counted_in(longer: Column) -> Column:
        width = F.ceil(F.sqrt(longer)).cast("int")

        def segment(k: Column) -> Column:
            before = k * width
            after = F.greatest(longer - before - width, F.lit(0))
            around = F.xxhash64(longer, k, F.slice("words", F.lit(1), before), F.slice("words", n - after + 1, after))
            return F.struct(around.alias("around"), F.slice("words", before + 1, n - before - after).alias("words"))

        return F.transform(F.sequence(F.lit(0), F.ceil(longer / width).cast("int") - 1), segment)

    return F.concat(counted_in(n), counted_in(n + 1))


def _one_apart(a: str, b: str) -> Column:
    """Whether two arrays of words are equal but for one word inserted, left out or replaced."""
    same = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
    before, after = same(F.col(a), F.col(b)), same(F.reverse(a), F.reverse(b))
    return (before == 0) | (before + after - 2 >= F.greatest(F.size(a), F.size(b)) - 1)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no) of every line that an earlier one makes redundant.

    Earlier means a smaller (doc_id, line_no). Lines of 5 words or more repeat another if all words are
    equal, and lines of 10 words or more also if one word is inserted, left out or replaced. Words are what
    stands between spaces; case and white space at the ends of a line are ignored. Null texts have no
    lines. Rows that repeat a doc_id are one document. Columns other than doc_id and text are not read. An
    empty table gives an empty result.
    """
    keyed = written(lines_of(docs).select("place", F.xxhash64("words").alias("line"), _halves().alias("halves")), "lines")
    firsts = keyed.groupBy("line").agg(F.min("place").alias("first"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    firsts = written(firsts, "lines")
    copies = keyed.select("place", "line").join(firsts.where("copies > 1").select("line", "first"), "line")
    copies = copies.where("place > first").select("place", "first")

    # Lines that share a half with another one; their words are read again.
    halves = firsts.where("halves is not null").select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().where("count > 1").select("half")
    near = written(halves.join(rekeyed(shared, "half"), "half", "left_semi").select(F.col("first").alias("place")).distinct(), "lines")
    near = written(lines_of(docs, near).dropDuplicates(["place"]), "lines")

    # What is compared: short lines as a whole, and the segments of long ones that another line has in the same place.
    segments = near.where(F.size("words") >= LONG_WORDS).select("place", F.explode(_segments()).alias("s"))
    segments = written(segments.select("place", "s.around", "s.words"), "lines")
    around = segments.groupBy("around").count().where("count > 1").select("around")
    parts = near.where(F.size("words") <= LONG_WORDS).select("place", F.lit(0).cast("long").alias("around"), "words")
    parts = parts.unionByName(segments.join(rekeyed(around, "around"), "around", "left_semi"))

    # Variants with a word deleted, by the length of the part; position 0 is the whole part, one word shorter than others.
    n = F.size("words")
    variant = lambda i: F.struct(i.alias("gap"), F.xxhash64("around", F.when(i == 0, n + 1).otherwise(n), F.concat(
        F.slice("words", 1, F.greatest(i - 1, F.lit(0))), F.slice("words", i + 1, n))).alias("variant"))
    variants = parts.select("place", F.explode(F.transform(F.sequence(F.lit(0), n), variant)).alias("v")).select("place", "v.*")
    whole, cut = F.when(F.col("gap") == 0, F.col("place")), F.when(F.col("gap") > 0, F.col("place"))
    met = variants.groupBy("variant").agg(F.count("*").alias("n"), F.min(whole).alias("whole"), F.min(cut).alias("cut"))
    met = written(variants.join(rekeyed(met.where("n > 1").drop("n"), "variant"), "variant"), "lines")
    same_gap = met.groupBy("variant", "gap").agg(F.min("place").alias("replaced"))
    met = met.join(rekeyed(same_gap, "variant"), ["variant", "gap"])
    earliest = F.when(F.col("gap") == 0, F.col("cut")).otherwise(F.least("whole", "replaced"))
    pairs = met.select("place", earliest.alias("first")).where("first < place").groupBy("place").agg(F.min("first").alias("first"))
    texts = near.select(F.col("place").alias("first"), F.col("words").alias("first_words"))
    pairs = pairs.join(near, "place").join(texts, "first").where(_one_apart("words", "first_words")).select("place", "first")

    # Copies of a redundant line are redundant too.
    later = keyed.select("place", "line").join(
        firsts.join(pairs.withColumnRenamed("first", "nearest"), firsts["first"] == pairs["place"]).select("line", "nearest"), "line")
    found = copies.unionByName(later.select("place", F.col("nearest").alias("first")))
    found = found.groupBy("place").agg(F.min("first").alias("first"))
    return found.select("place.*", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` without the lines that `repeated_lines` finds, and without documents of which nothing is left.

    Documents that lose no line stay as they are. A column n_chars, where there is one, follows the text.
    """
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("_gone"))
    joined = docs.join(written(gone, "lines"), "doc_id", "left")
    left = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    joined = joined.withColumn("_left", F.when(F.col("_gone").isNotNull(), F.array_join(left, "\n")))
    out = joined.where("_left is null or trim(_left) != ''").withColumn("text", F.coalesce("_left", "text"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_left").isNotNull(), F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(docs.columns)

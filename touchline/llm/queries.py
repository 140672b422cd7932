"""The corpus operators over a folder of Parquet tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (decontamination, embedding_dedup, filter_audit, language_id, license_scan, line_dedup, lm_scoring,
                           near_dedup, packing, phrases, repeated_passages, toxicity, url_filter)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that an earlier line of any document makes redundant."""
    return line_dedup.repeated_lines(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), with_tokens=False)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the documents is held out from learning."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), _remainder(4) != 2)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in each document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled good than like the corpus."""
    good = _table(spark, data_dir, "labels").where("quality = 1")
    return lm_scoring.score_by_cross_entropy(_table(spark, data_dir, "documents"), good)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from learning."""
    return language_id.identify_language(_table(spark, data_dir, "documents"), _remainder(3) != 1)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(_table(spark, data_dir, "documents"), width=2, percent=80)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), 0.9)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each crawled page, by its address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source in every order: A few words, B repetitive, C capitals, D symbols, E copies."""
    rows = filter_audit.quality_failures(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    filters = dict(zip("ABCDE", map(F.col, ("few_words", "repetitive", "capitals", "symbols", "copy"))))
    return filter_audit.audit_filters(rows, F.col("source"), filters, F.col("good"), F.col("toxic"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when every passage of 400 bytes that stands elsewhere too is removed."""
    left = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))

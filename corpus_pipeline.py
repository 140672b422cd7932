"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; it is written as Parquet and read again as
the next stage's documents. All but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.decontamination import contaminated
from touchline.llm.line_dedup import without_repeated_lines
from touchline.llm.near_dedup import near_duplicates
from touchline.llm.packing import pack_documents
from touchline.llm.queries import tokenizer_path
from touchline.llm.toxicity import without_toxic
from touchline.llm.workspace import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read as toxic."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents of which nothing else is left."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    others = written(near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id"), "pipeline")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    leaks = written(contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct(), "pipeline")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts the remaining documents into token sequences of power-of-two lengths."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return docs

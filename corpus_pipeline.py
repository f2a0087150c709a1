"""Clean a table of documents for training a language model, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and returns the documents that it keeps. What a
stage returns is written before the next one reads it. The last stage counts
and checks the tokens of what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigbook.llm import byte_bpe, decontaminate, line_dedup, simhash, toxicity
from gigbook.plans.tables import table_path
from gigbook.session import staged


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents."""
    return toxicity.drop_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that stand earlier, exactly or with up to a fifth of the words edited."""
    return line_dedup.drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents with passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text, and return the count and digests of its tokens."""
    return byte_bpe.digest_tokens(docs, byte_bpe.vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near dedup", remove_near_copies),
    ("decontamination", remove_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, tables_dir) and works on all that the one before it kept. Its
result is written as Parquet and read again for the next stage, so that a lost executor or a
failed stage never costs more than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import exact_dedup, mixing, order_minhash, packing, quality_rules
from tributary.llm.jobs import tokenizer_file
from tributary.session import run_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each group of equal texts, the one with the largest doc_id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One of each class of near-duplicates."""
    return order_minhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix in which sources weigh 1, 2, 3 in turn; scarce sources are repeated up to three times."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of at most 4096 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

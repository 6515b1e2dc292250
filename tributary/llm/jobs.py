"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    alignment,
    exact_dedup,
    html_extraction,
    jaccard_join,
    license_index,
    mixing,
    ngram_quality,
    order_minhash,
    packing,
    quality_rules,
    sanitize,
    sharding,
    spelling,
)
from tributary.llm.tables import pin, text_or_empty


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3 in turn.

    The mix is as large as the corpus; a document is taken up to three times.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    planned = mixing.schedule(docs, size=F.col("size"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in 40 shards of near-equal bytes; equal texts stay together."""
    text = text_or_empty()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", F.crc32(text).alias("text_crc32"))
    dealt = sharding.shard_documents(docs, F.octet_length(text).cast("long") + 16, shards=40)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the equal one that stays, the largest doc_id of its group."""
    digest = F.sha2(text_or_empty(), 256).alias("text_sha256")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", digest)
    marked = exact_dedup.mark_copies(docs)
    return marked.select(F.col("row.doc_id").alias("doc_id"), "keep_id", F.col("group_size").cast("long").alias("group_size"),
                         "kept", F.col("row.text_sha256").alias("text_sha256"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the trusted ones, and whether it is kept."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    judged = ngram_quality.classify(docs, trusted)
    return judged.select("row.doc_id", "row.lang", "perplexity", "threshold", "kept")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = html_extraction.extract_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the terms beside it that give it away."""
    found = sanitize.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in sanitize.PATTERNS]
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.concat("spans", "more")).alias("spans"),
    )


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    found = license_index.scan_licences(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    place = lambda f: f("places").cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        place(F.array_min).alias("first_word"), place(F.array_max).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer, by default that with which documents are packed, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts that describe each document's quality, and whether the rules keep it."""
    judged = quality_rules.judge(_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text"))
    return judged.select(F.col("row.doc_id").alias("doc_id"), *quality_rules.COUNTS, "base_failed", "kept")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near-duplicates, and the one document of each class that is kept."""
    found = order_minhash.near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "class_id", F.col("class_size").cast("long").alias("class_size"), "kept")


def join_on_shingles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of four-word runs, and the smallest document that links lead to."""
    found = jaccard_join.link_documents(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_shingles", "component_id")


def group_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word with its usual spelling, in documents of which one word in 31 lacks a letter."""
    words = spelling.count_words(_table(spark, tables_dir, "documents").select("doc_id", "text"), slips=31)
    return spelling.group_variants(words)


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how usual their pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = alignment.align(_table(spark, tables_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = alignment.agreement(pin(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Exact de-duplication by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import pin, same, text_or_empty

#: Characters that the second step looks at.
PREFIX = 256
#: Rows up to which a table of repeated keys is sent to every task.
BROADCAST_ROWS = 1_000_000


def _repeated(keys: DataFrame, *names: str) -> DataFrame:
    """Key combinations that at least two rows share; counted before the shuffle."""
    return keys.groupBy(*names).count().where("count > 1").drop("count")


def _digest(rows: DataFrame, suspects: DataFrame) -> DataFrame:
    """Adds ``digest``, the SHA-256 of the text, to rows whose length and prefix repeat.

    With few repeated prefixes they are sent to the rows, and only those rows' texts are
    hashed. With many, hashing beforehand is cheaper than moving texts to the keys.
    """
    keys, full = ["length", "prefix"], F.sha2(text_or_empty("content"), 256)
    if suspects.count() <= BROADCAST_ROWS:
        marked = rows.join(F.broadcast(suspects.withColumn("again", F.lit(True))), keys, "left")
        return marked.withColumn("digest", F.when(F.col("again"), full)).drop("again", *keys)
    hashed = rows.withColumn("full", full)
    marked = hashed.join(suspects.withColumn("again", F.lit(True)), keys, "left")
    return marked.withColumn("digest", F.when(F.col("again"), F.col("full"))).drop("again", "full", *keys)


def mark_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row per document, telling which of its equal texts stays.

    Returns ``row`` (the document's columns as a struct), keep_id, group_size, kept and digest
    (SHA-256 of the text, NULL where length or prefix already rule a copy out). Of equal texts
    the row with the largest ``order`` stays; a NULL order loses to any other. NULL texts equal
    the empty text. Rows that also tie in ``order`` keep one of them. Texts are compared as
    they are, over their whole length.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(text).alias("content"), F.col(order).alias("place"),
        F.length(text_or_empty(text)).alias("length"),
        F.xxhash64(F.substring(text_or_empty(text), 1, PREFIX)).alias("prefix"),
    )
    lengths = _repeated(rows.select("length"), "length")
    suspects = pin(_repeated(rows.select("length", "prefix").join(lengths, "length", "left_semi"), "length", "prefix"))
    hashed = _digest(rows, suspects)
    by_place = hashed.where("digest IS NOT NULL").groupBy("digest", "place").agg(F.count("*").alias("n"))
    top = F.max(F.struct("place", "n"))
    groups = by_place.groupBy("digest").agg(F.sum("n").alias("group_size"), top.alias("top"))
    groups = pin(groups.where("group_size > 1").select(
        "digest", "group_size", F.col("top.place").alias("keep_id"), (F.col("top.n") > 1).alias("tied"),
    ))
    any_tied = not groups.where("tied").isEmpty()
    few = groups.count() <= BROADCAST_ROWS
    found = hashed.join(F.broadcast(groups) if few else groups, "digest", "left")
    copy = F.col("group_size").isNotNull()
    marked = found.select(
        "row", "digest", "place",
        F.when(copy, F.col("keep_id")).otherwise(F.col("place")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (~copy | same(F.col("keep_id"), F.col("place"))).alias("kept"),
        F.coalesce("tied", F.lit(False)).alias("tied"),
    )
    return _break_ties(marked) if any_tied else marked.drop("place", "tied")


def _break_ties(marked: DataFrame) -> DataFrame:
    """Keeps one row of those equal in text and order; only such rows are shuffled."""
    tied: Column = F.col("tied") & F.col("kept")
    first = F.row_number().over(Window.partitionBy("digest").orderBy(F.xxhash64("row"))) == 1
    columns = ["row", "keep_id", "group_size", "kept", "digest"]
    single = marked.where(~tied).select(columns)
    return single.unionByName(marked.where(tied).withColumn("kept", first).select(columns))


def drop_copies(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` without the copies that :func:`mark_copies` gives up."""
    return mark_copies(docs, text, order).where("kept").select("row.*")

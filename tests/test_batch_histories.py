"""Histories and appended tables that grow batch by batch equal those built from all rows at once."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash
from tributary.functions.text import landing_date
from tributary.plans.model import CANONICAL_COLUMNS
from tributary.sources.exports import Tables, canonical_rows
from tributary.sources.registry import Source
from tributary.streaming.consumers import dedup_stream, idempotent_append_consumer, read_appended
from tributary.streaming.lake import Lake, write_batch_once

SOURCE = Source("hospital_e", "raw/hospital_e", "hospital_e")


@pytest.fixture(scope="module")
def rows(spark, tables_dir):
    return canonical_rows(Tables(spark, tables_dir), ["hospital_e"]).withColumn("content_hash", content_hash(list(CANONICAL_COLUMNS))).cache()


def new_lake() -> Lake:
    return Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))


def same_rows(got, want) -> bool:
    got = got.select(want.columns)
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_appended_rows_do_not_depend_on_batches(spark, rows):
    some = rows.where(F.xxhash64("file_name") % 12 == 0).cache()
    again = some.limit(40).withColumns({"landing_file": F.lit("raw/hospital_e/2023-12-31/a.csv"), "file_name": F.lit("a.csv")})
    some = some.unionByName(again).cache()  # lines of later files, sent in an early one too
    files = [r.landing_file for r in some.select("landing_file").distinct().orderBy(F.desc("landing_file")).collect()]
    tables = []
    for limit in (6, len(files)):
        lake, consume = new_lake(), idempotent_append_consumer()
        for batch, at in enumerate(range(0, len(files), limit)):
            for _ in range(2):
                consume(some.where(F.col("landing_file").isin(files[at : at + limit])), SOURCE, batch, lake)
        tables.append(read_appended(spark, lake).drop("batch_id"))
    first = F.min_by("file_name", F.struct(landing_date("landing_file"), "file_name")).alias("file_name")
    wanted = some.groupBy("source_system", *CANONICAL_COLUMNS).agg(first)
    assert all(same_rows(t, wanted) for t in tables)


def test_stream_drops_copies_that_arrive_after_a_restart(spark, rows):
    lake = new_lake()
    first = rows.where(F.xxhash64("visit_id") % 20 == 0).cache()
    batch = lambda df, n: write_batch_once(df.withColumn("batch_id", F.lit(n).cast("bigint")), lake.table("hub", "wide"), "hospital_e", n)
    other = rows.where(F.xxhash64("visit_id") % 20 == 1)
    batch(first.unionByName(first), 0)
    schema = spark.read.parquet(lake.table("hub", "wide")).schema
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for n, more in enumerate([None, first, first.unionByName(other)]):
        if more is not None:
            batch(more, n)
        found = dedup_stream(spark, lake, schema)  # each call stops at the end of what is there
        whole = first if n < 2 else first.unionByName(other)
        assert same_rows(found, whole.select(*CANONICAL_COLUMNS, "source_system", "file_name").distinct())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store

"""Per-micro-batch consumers of the ingest stream and streams over the wide hub.

Each consumer receives the canonical wide rows of one micro-batch (whole landed files) and
writes its own table write-once per (source_system, batch_id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash
from tributary.functions.text import landing_date
from tributary.plans import quality
from tributary.plans.model import CANONICAL_COLUMNS, WIDE_COLUMNS
from tributary.session import quick_listing, session_setting
from tributary.sources.registry import Source
from tributary.streaming.lake import Lake, path_exists, read_partitioned, write_batch_once

QUARANTINE_TABLE = "data_quality_quarantine"


def quarantine_consumer(clock: dt.datetime | None = None):
    """Append the batch's rule failures to the quarantine table (copies in a file once)."""

    def consume(wide: DataFrame, source: Source, batch_id: int, lake: Lake) -> None:
        rejected = quality.quarantine(wide.select(*WIDE_COLUMNS, "landing_file", "source_system", "file_name"), clock)
        write_batch_once(
            rejected.withColumn("batch_id", F.lit(batch_id).cast("bigint")),
            lake.table("audit", QUARANTINE_TABLE), source.source_system, batch_id,
        )

    return consume


APPEND_TABLE, ARRIVALS_TABLE = "deduplicated_rows", "first_arrivals"


def idempotent_append_consumer():
    """Append each content (source_system + 52 canonical columns) the first time it arrives.

    Content that an earlier batch brought is skipped, so replayed files and re-sent rows never add
    a row twice. Which file brought it first is kept apart: each batch notes, per content, its
    first file in landing order (landing day, then file name), and the least of these notes
    counts. So neither the order nor the size of batches changes the table.
    """

    def consume(wide: DataFrame, source: Source, batch_id: int, lake: Lake) -> None:
        rows, arrivals = lake.table("append", APPEND_TABLE), lake.table("append", ARRIVALS_TABLE)
        arrival = F.struct(landing_date("landing_file").alias("landing_day"), "file_name")
        # rows with equal hashes are equal, so any one of them will do
        first = wide.groupBy("source_system", "content_hash").agg(
            F.min(arrival).alias("arrival"), F.first(F.struct(*CANONICAL_COLUMNS)).alias("content")
        ).withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            new = first.select("source_system", "batch_id", "content_hash", "content.*")
            # content keys include the source, so only this source's other batches can hold a match
            own = f"{rows}/source_system={source.source_system}"
            if path_exists(wide.sparkSession, own):
                stored = wide.sparkSession.read.parquet(own).where(F.col("batch_id") != batch_id)
                new = new.join(stored.select("content_hash"), "content_hash", "left_anti")
            write_batch_once(new, rows, source.source_system, batch_id)
            write_batch_once(first.select("source_system", "batch_id", "content_hash", "arrival.*"), arrivals, source.source_system, batch_id)
        finally:
            first.unpersist()

    return consume


def read_appended(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every content once, with the first file that brought it and that file's batch."""
    noted = read_partitioned(spark, lake.table("append", ARRIVALS_TABLE))
    first = noted.groupBy("source_system", "content_hash").agg(F.min(F.struct("landing_day", "file_name", "batch_id")).alias("first"))
    rows = read_partitioned(spark, lake.table("append", APPEND_TABLE)).drop("batch_id")
    found = rows.join(first, ["source_system", "content_hash"])
    return found.select("source_system", *CANONICAL_COLUMNS, "first.file_name", "first.batch_id")


def dedup_key(columns: list[str]) -> F.Column:
    """Null-safe hash of the named columns taken in sorted name order, so the key does not
    depend on the order in which a caller lists them."""
    return content_hash(sorted(columns))


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def dedup_stream(spark: SparkSession, lake: Lake, hub_schema, max_files: int = 1000):
    """Stateful streaming de-duplication of canonical rows over the wide hub.

    Seen rows are remembered in the checkpointed state store across micro-batches and
    restarts; the key is a hash of the sorted compared columns, so state holds 64-character
    digests rather than whole rows. RocksDB keeps that state on local disks and its changes in
    the checkpoint, so it may outgrow memory; a checkpoint keeps the store it began with. No
    watermark: a late repeat is still dropped. The result is appended to a Parquet table whose
    sink log makes each micro-batch land once.
    """
    cols = [*CANONICAL_COLUMNS, "source_system", "file_name"]
    stream = (
        spark.readStream.schema(hub_schema).option("maxFilesPerTrigger", str(max_files))
        .option("basePath", lake.table("hub", "wide")).parquet(lake.table("hub", "wide"))
    )
    keyed = stream.select(*cols, dedup_key(cols).alias("__key")).dropDuplicates(["__key"]).drop("__key")
    writer = (
        keyed.writeStream.format("parquet")
        .option("checkpointLocation", lake.checkpoint("dedup_stream", "all"))
        .option("path", lake.table("dedup", "dedup_stream"))
        .trigger(availableNow=True)
    )
    with session_setting(spark, "spark.sql.streaming.stateStore.providerClass", ROCKSDB):
        with quick_listing(spark):
            query = writer.start()  # a query keeps the settings that it starts with
    query.awaitTermination()
    return spark.read.parquet(lake.table("dedup", "dedup_stream"))

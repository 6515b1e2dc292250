"""Incremental ingest of landed CSV exports: one file stream per enabled source.

Each source has its own stream and checkpoint (``_checkpoints/ingest/<source>``), so adding
or disabling a source never invalidates another's progress. The file source records every
file it has taken; a restart continues with files not yet taken, and a file already taken is
never read again. Each micro-batch holds whole files and fans out, in this order, to:

* the **wide** hub table: canonical text columns with lineage, partitioned by
  (source_system, batch_id); every later layer reads it instead of re-parsing CSV;
* the five **bronze** entity tables (per-file de-duplication is exact inside one batch);
* optional per-batch consumers (quarantine, idempotent append, type 1 change log).

All writes are write-once per (source_system, batch_id), so a replayed batch adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash
from tributary.functions.text import file_base_name
from tributary.plans.bronze import BRONZE_COMMENTS, BRONZE_TABLES, extract_entity, stamp_wide
from tributary.plans.model import CANONICAL_COLUMNS, WIDE_COLUMNS
from tributary.session import quick_listing
from tributary.sources.csv_files import (
    SCAN_WIDTH, assemble, folder_glob, header_width, landed_headers, scan_landed, stream_files, taken_paths,
)
from tributary.sources.registry import Source, dialect_maps, enabled_sources
from tributary.streaming.lake import Lake, partition_path, path_exists, read_partitioned, register_table, write_batch_once

# consumer(wide_batch, source, batch_id, lake) -> None
Consumer = Callable[[DataFrame, Source, int, Lake], None]

WIDE_TABLE = "wide"


def landing_file_of(path_col: str, landing_root: str) -> F.Column:
    """The path of a landed file relative to the landing root (``raw/<source>/<day>/<file>``)."""
    return F.regexp_extract(F.col(path_col), r"(raw/[^/]+/[^/]+/[^/]+)$", 1)


def canonical_batch(
    spark: SparkSession, paths: Sequence[str], source: Source, mapping: Mapping[str, str], batch_id: int, landing_root: str
) -> DataFrame:
    """Canonical wide rows of one micro-batch of landed files.

    What is known per file (at most ``maxFilesPerTrigger`` of them) is broadcast to the scan
    instead of shuffling rows.
    """
    headers = landed_headers(spark, paths)
    names = {"file_name": file_base_name("file_path"), "landing_file": landing_file_of("file_path", landing_root)}
    rows = assemble(scan_landed(spark, paths, header_width(headers, SCAN_WIDTH)), headers, WIDE_COLUMNS, mapping, names)
    return rows.select(
        *WIDE_COLUMNS,
        F.lit(source.source_system).alias("source_system"),
        "file_name",
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        content_hash(list(CANONICAL_COLUMNS)).alias("content_hash"),
        "landing_file",
    )


@dataclass
class IngestStream:
    """Refresh the wide hub and bronze tables from every enabled source's landed files.

    ``bronze`` tells whether to keep all bronze tables or none, or names those to keep."""

    spark: SparkSession
    landing_root: str
    lake: Lake
    registry: DataFrame
    dialect: DataFrame
    sources: Iterable[str] | None = None
    max_files_per_trigger: int = 1000
    bronze: bool | Sequence[str] = True
    consumers: list[Consumer] = field(default_factory=list)
    clock: dt.datetime | None = None

    def _register_bronze(self) -> None:
        for table in self._tables():
            path = self.lake.table("bronze", table)
            if self.spark.catalog.tableExists(table):
                if _location(self.spark, table).rstrip("/").endswith(path.split(":", 1)[-1].rstrip("/")):
                    continue
                # the name points at another lake's folder: re-point the catalog entry (an
                # external table, so dropping it removes no data)
                self.spark.sql(f"DROP TABLE {table}")
            probe = empty_bronze(self.spark, table)
            register_table(self.spark, table, probe, path, BRONZE_COMMENTS[table], {"quality": "bronze"})

    def _handle(self, source: Source, mapping: Mapping[str, str]):
        def run(batch: DataFrame, batch_id: int) -> None:
            paths = taken_paths(batch)
            if not paths:
                return
            self._wrote = True
            wide = canonical_batch(self.spark, paths, source, mapping, batch_id, self.landing_root)
            write_batch_once(wide, self.lake.table("hub", WIDE_TABLE), source.source_system, batch_id)
            self._derive(_written(wide, self.lake, source.source_system, batch_id), source, batch_id)

        return run

    def _derive(self, wide: DataFrame, source: Source, batch_id: int) -> None:
        """Bring one batch of the hub to the bronze tables and the consumers."""
        stamped = stamp_wide(wide.drop("batch_id"), self.clock)
        for table in self._tables():
            out = extract_entity(stamped, BRONZE_TABLES[table]).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            write_batch_once(out, self.lake.table("bronze", table), source.source_system, batch_id)
        for consume in self.consumers:
            consume(wide, source, batch_id, self.lake)

    def _tables(self) -> list[str]:
        if isinstance(self.bronze, bool):
            return list(BRONZE_TABLES) if self.bronze else []
        return list(self.bronze)

    def catch_up(self) -> None:
        """Bring the batches that the hub already holds to bronze tables and consumers added since.

        No file is read again. Bronze tables skip the batches that they have, and consumers take
        a batch again without a change."""
        hub = read_hub(self.spark, self.lake)
        sources = {s.source_system: s for s in enabled_sources(self.registry, self.sources)}
        taken = hub.select("source_system", "batch_id").distinct().orderBy("source_system", "batch_id").collect()
        self._register_bronze()
        for system, batch_id in taken:
            if system in sources:
                self._derive(_written(hub, self.lake, system, batch_id), sources[system], batch_id)
        self._recover_bronze()

    def _recover_bronze(self) -> None:
        """Make partitions that were added by path visible through the catalog tables."""
        for table in self._tables():
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def run(self) -> list[str]:
        """Take every file landed so far (``availableNow``) for each enabled source."""
        with quick_listing(self.spark):
            return self._run()

    def _run(self) -> list[str]:
        chosen: list[Source] = enabled_sources(self.registry, self.sources)
        self._wrote = False
        maps = dialect_maps(self.dialect)
        self._register_bronze()
        # the sources' streams are independent (own checkpoint, own partitions), so they run
        # concurrently and share the cluster
        queries = []
        for source in chosen:
            files = stream_files(self.spark, folder_glob(self.landing_root, source.path), self.max_files_per_trigger)
            queries.append(
                files.writeStream.foreachBatch(self._handle(source, maps.get(source.name, {})))
                .option("checkpointLocation", self.lake.checkpoint("ingest", source.name))
                .trigger(availableNow=True)
                .queryName(f"ingest_{source.name}")
                .start()
            )
        for query in queries:
            query.awaitTermination()
        if self._wrote:
            self._recover_bronze()
        return [s.source_system for s in chosen]


def _written(wide: DataFrame, lake: Lake, source_system: str, batch_id: int) -> DataFrame:
    """A batch as the hub holds it, so that each later step reads just the columns it needs."""
    spark, path = wide.sparkSession, partition_path(lake.table("hub", WIDE_TABLE), source_system, batch_id)
    if not path_exists(spark, path):
        return wide.limit(0)  # no file of the batch has a row
    lineage = {"source_system": F.lit(source_system), "batch_id": F.lit(batch_id).cast("bigint")}
    return spark.read.parquet(path).withColumns(lineage).select(*wide.columns)


def _location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def read_hub(spark: SparkSession, lake: Lake) -> DataFrame:
    """The wide hub table (empty with the right columns if nothing was ingested)."""
    path = lake.table("hub", WIDE_TABLE)
    if not path_exists(spark, path):
        cols = [*WIDE_COLUMNS, "file_name", "content_hash", "landing_file", "source_system"]
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in cols) + ", batch_id bigint")
    return read_partitioned(spark, path)


def empty_bronze(spark: SparkSession, table: str) -> DataFrame:
    """A bronze table's columns, without rows."""
    empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*WIDE_COLUMNS, "source_system", "file_name"]))
    return extract_entity(stamp_wide(empty), BRONZE_TABLES[table]).withColumn("batch_id", F.lit(0).cast("bigint"))


def read_bronze(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """A bronze table, with its columns even if no source has rows for it."""
    path, empty = lake.table("bronze", table), empty_bronze(spark, table)
    if not path_exists(spark, path):
        return empty
    return spark.read.schema(empty.schema).parquet(path)

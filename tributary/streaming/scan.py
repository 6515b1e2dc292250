"""Streaming and batch reads of one source's landed CSV files, named by their own headers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import file_base_name
from tributary.session import quick_listing
from tributary.sources.csv_files import (
    SCAN_WIDTH, assemble, folder_glob, header_width, landed_headers, scan_landed, stream_files, taken_paths,
)
from tributary.streaming.lake import Lake, read_partitioned, write_batch_once


def _files_of(source_dir: str) -> str:
    return folder_glob(*source_dir.rstrip("/").rsplit("/", 1))


def read_landed(spark: SparkSession, source_dir: str, columns: Sequence[str]) -> DataFrame:
    """Batch read of every CSV file below ``source_dir`` at any depth: ``columns``
    as text (NULL where a file lacks one) and ``file_path``."""
    with quick_listing(spark):
        headers = landed_headers(spark, _files_of(source_dir))
        rows = scan_landed(spark, _files_of(source_dir), header_width(headers, SCAN_WIDTH))
    return assemble(rows, headers, columns)


def scan_stream(
    spark: SparkSession, source_dir: str, source_system: str, columns: Sequence[str], lake: Lake, max_files: int = 1000
) -> DataFrame:
    """Stream one source's CSV files into a table, each file read once across runs.

    The file source's checkpoint records the files taken; each micro-batch is written
    write-once, so a restart neither loses nor repeats a file. Returns the table: ``file_name``
    then ``columns`` as text.
    """
    table = lake.table("scan", source_system)

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = taken_paths(batch)
        if not paths:
            return
        headers = landed_headers(spark, paths)
        data = scan_landed(spark, paths, header_width(headers, SCAN_WIDTH))
        rows = assemble(data, headers, columns, about={"file_name": file_base_name("file_path")}).select(
            "file_name", *columns,
            F.lit(source_system).alias("source_system"), F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        write_batch_once(rows, table, source_system, batch_id)

    with quick_listing(spark):
        query = (
            stream_files(spark, _files_of(source_dir), max_files).writeStream.foreachBatch(handle)
            .option("checkpointLocation", lake.checkpoint("scan", source_system))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return read_partitioned(spark, table).select("file_name", *columns)

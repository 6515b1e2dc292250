"""Read a source whose CSV headers change over time, keeping every column that any file brings.

The table stores columns under numbers (``c0``, ``c1``, ...), in the order in which they were first
seen, so a header may hold any name. A small state file maps names to numbers; it is written before
the rows that need it, so a batch that runs again after a failure finds the same numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import file_base_name
from tributary.session import quick_listing
from tributary.sources.csv_files import assemble, header_width, landed_headers, scan_landed, stream_files, taken_paths
from tributary.streaming.lake import Lake, read_text, write_text


def grow_columns(known: list[str], headers: Iterable[list[str | None]]) -> list[str]:
    """``known`` with the new names of ``headers``, each before the next name already listed."""
    names = list(known)
    for header in headers:
        after = len(names)
        for name in reversed(header):
            if not name:
                continue
            if name in names:
                after = names.index(name)
            else:
                names.insert(after, name)
    return names


def scan_evolving(spark: SparkSession, source_dir: str, source: str, lake: Lake, max_files: int = 1000) -> DataFrame:
    """Take all CSV files below ``source_dir`` not taken yet; return all rows taken so far.

    Returns file_name and, as text, every column of any file, NULL where a file lacks it. Each
    file is read once across runs and restarts. Only the paths and headers of one batch of at
    most ``max_files`` files reach the driver.
    """
    table, state = lake.table("evolving", source), lake.state(f"columns_{source}.json")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = taken_paths(batch)
        if not paths:
            return
        headers = landed_headers(spark, paths)
        columns = json.loads(read_text(spark, state) or '{"order": [], "number": {}}')
        order, number = grow_columns(columns["order"], [headers[path] for path in sorted(headers)]), columns["number"]
        for name in order:
            number.setdefault(name, len(number))
        write_text(spark, state, json.dumps({"order": order, "number": number}))
        names = {name: f"c{k}" for name, k in number.items()}
        rows = assemble(scan_landed(spark, paths, header_width(headers)), headers, list(names.values()), names)
        rows.withColumn("file_name", file_base_name("file_path")).drop("file_path").write.mode("overwrite").parquet(
            f"{table}/batch_id={batch_id}"
        )

    with quick_listing(spark):
        query = (
            stream_files(spark, source_dir, max_files)
            .writeStream.foreachBatch(handle).option("checkpointLocation", lake.checkpoint("evolving", source))
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
    columns = json.loads(read_text(spark, state) or '{"order": [], "number": {}}')
    stored = ", ".join(["file_name string", *(f"c{k} string" for k in range(len(columns["number"])))])
    if not columns["order"]:
        return spark.createDataFrame([], stored)
    rows = spark.read.schema(stored).parquet(table)
    return rows.select("file_name", *(F.col(f"c{columns['number'][name]}").alias(name) for name in columns["order"]))

"""The lake: folder layout, write-once partitions, versioned tables and catalog entries.

Micro-batch sinks (``foreachBatch``) are at-least-once: after a failure, the last batch runs
again with the same id and the same input files. Every sink here writes the partition named
by (source_system, batch_id) exactly once: a replay finds the committed partition and writes
nothing, and a partial attempt is invisible because partitions appear only at job commit.
Tables that are recomputed (silver, gold) are written to a new version folder and published
by a small pointer file, so a reader never sees a half-written table and a writer never reads
the folder it is replacing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file atomically (write a new file, then rename over)."""
    p, fs = _hadoop_path(spark, path)
    tmp, _ = _hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    context = spark.sparkContext
    rename = context._jvm.org.apache.hadoop.fs.Options.Rename
    how = context._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    files = context._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), context._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(p), how)


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake below ``root``."""

    root: str

    def table(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def checkpoint(self, job: str, part: str) -> str:
        return f"{self.root.rstrip('/')}/_checkpoints/{job}/{part}"

    def state(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/_state/{name}"


def partition_path(table_path: str, source_system: str, batch_id: int) -> str:
    return f"{table_path}/source_system={source_system}/batch_id={batch_id}"


def write_batch_once(df: DataFrame, table_path: str, source_system: str, batch_id: int) -> bool:
    """Write ``df`` as the (source_system, batch_id) partition unless it is already committed.

    Returns False for a replay. ``df`` must carry ``source_system`` and ``batch_id``.
    """
    spark = df.sparkSession
    if path_exists(spark, partition_path(table_path, source_system, batch_id)):
        return False
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_system", "batch_id")
        .parquet(table_path)
    )
    return True


def read_partitioned(spark: SparkSession, table_path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    found = reader.option("basePath", table_path).parquet(table_path)
    return found.withColumn("batch_id", found["batch_id"].cast("bigint")) if "batch_id" in found.columns else found


def publish_version(df: DataFrame, table_path: str, version: str) -> str:
    """Write ``df`` to a new version folder and point the table at it."""
    target = _write_version(df, table_path, version)
    _point_at(df.sparkSession, table_path, version, target)
    return target


def _write_version(df: DataFrame, table_path: str, version: str) -> str:
    target = f"{table_path}/v={version}"
    if not path_exists(df.sparkSession, f"{target}/_SUCCESS"):  # a failed attempt leaves no marker
        df.write.mode("overwrite").parquet(target)
    return target


def _point_at(spark: SparkSession, table_path: str, version: str, target: str) -> None:
    write_text(spark, f"{table_path}/_current", json.dumps({"version": version, "path": target}))


def publish_layer(spark: SparkSession, lake: Lake, layer: str, tables: dict[str, DataFrame], version: str) -> None:
    """Write all tables of a layer, then switch them at once: readers of :func:`read_layer` never mix versions."""
    paths = {name: _write_version(df, lake.table(layer, name), version) for name, df in tables.items()}
    write_text(spark, lake.table(layer, "_current"), json.dumps({"version": version, "paths": paths}))
    for name, path in paths.items():
        _point_at(spark, lake.table(layer, name), version, path)


def layer_version(spark: SparkSession, lake: Lake, layer: str) -> str | None:
    """The version that a layer's tables were last published under, or None."""
    pointer = read_text(spark, lake.table(layer, "_current"))
    return json.loads(pointer)["version"] if pointer else None


def read_layer(spark: SparkSession, lake: Lake, layer: str) -> dict[str, DataFrame]:
    """All tables of a layer, from one and the same version; none if none was published."""
    pointer = read_text(spark, lake.table(layer, "_current"))
    return {name: spark.read.parquet(path) for name, path in json.loads(pointer)["paths"].items()} if pointer else {}


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The published version of a versioned table, or None if none is published."""
    pointer = read_text(spark, f"{table_path}/_current")
    if pointer is None:
        return None
    return spark.read.parquet(json.loads(pointer)["path"])


def register_table(
    spark: SparkSession,
    name: str,
    df_schema: DataFrame,
    location: str,
    comment: str,
    properties: dict[str, str],
    partitioned_by: tuple[str, ...] = ("source_system", "batch_id"),
) -> None:
    """Create (if absent) a catalog table over ``location`` with a comment and properties,
    and pick up partitions already on storage."""
    cols = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.schema.fields if f.name not in partitioned_by
    )
    parts = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in df_schema.schema.fields if f.name in partitioned_by
    )
    props = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}, {parts}) USING parquet "
        f"PARTITIONED BY ({', '.join(partitioned_by)}) LOCATION '{location}' "
        f"COMMENT '{comment}' TBLPROPERTIES ({props})"
    )
    if path_exists(spark, location):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


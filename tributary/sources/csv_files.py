"""Headered CSV files as clinics land them: writing, header discovery and header-aware reads.

Files of one source do not share one header: a file omits columns that are empty in all its
rows, legacy files have fewer columns, and later files add new ones. Spark's CSV reader binds
one schema by position to every file, so a file with a different header would be misread.
Instead every file is read positionally into a fixed set of text columns. Headers are read apart from
rows: the driver opens each file and reads its first line only, so their cost grows with the number of
files and not with their size. Where each wanted column lies is then looked up once per file; rows only
pick their values by position. So all lines are parsed once, inside the JVM, and no row is on the driver.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Executors run this module's helpers without needing the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Greatest width of a positional CSV scan, unless a reader asks for more. One more column is read: what
# a line holds beyond the header.
SCAN_WIDTH = 128

# Bytes of a file that are first read to find its header, and files that are opened at a time. More than
# some 6,000 bytes take the way to Python in several parts, which takes fifty times as long.
HEADER_BYTES, OPEN_FILES = 4_096, 16

CSV_OPTIONS = {
    "header": "true",  # each file's first line is no row
    "multiLine": "true",  # quoted values may hold line breaks
    "escape": '"',  # inner quotes are doubled
    "quote": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    # Let the parser fill in the columns that a line lacks; Spark itself takes far longer over each of them.
    "columnPruning": "true",
    "recursiveFileLookup": "true",  # files may lie at any depth below a source's folder
    "pathGlobFilter": "*.csv",
}


def _filesystem(uri: str):
    """A pyarrow filesystem and path for a URI or local path (executor-side I/O)."""
    from pyarrow import fs

    if uri.startswith("file:"):
        path = uri[5:]
        while path.startswith("//"):
            path = path[1:]
        return fs.LocalFileSystem(), path
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def first_record(text: str, whole: bool) -> list[str] | None:
    """The first record of CSV text that isn't blank; None if it may go on behind the text."""
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    found = next(records, None)
    return (found or []) if whole or next(records, None) else None


def _header(place, settings) -> list[str]:
    stream = place.getFileSystem(settings).open(place)
    try:
        head, found = b"", None
        while found is None:
            more = stream.readNBytes(max(HEADER_BYTES, len(head)))
            head += more
            found = first_record(head.decode("utf-8-sig", "replace"), whole=not more)
        return found
    finally:
        stream.close()


def landed_headers(spark: SparkSession, paths: str | Sequence[str]) -> dict[str, list[str]]:
    """The header of each CSV file at any depth below ``paths``, empty cells included."""
    listed = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.csv")
    files = listed.load(paths if isinstance(paths, str) else list(paths)).select("path", "_metadata.file_path").collect()
    # looked up once: finding a class by its name takes longer than reading a header
    path_class, settings = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    with ThreadPoolExecutor(OPEN_FILES) as pool:
        return dict(zip([f.file_path for f in files], pool.map(lambda f: _header(path_class(f.path), settings), files)))


def header_width(headers: Mapping[str, Sequence[str]], limit: int | None = None) -> int:
    """Columns of the widest header. Every column that the parser is asked for costs time on each line.

    Fails on a header of more than ``limit`` columns, whose values would be lost."""
    for path, header in headers.items():
        if limit and len(header) > limit:
            raise ValueError(f"more than {limit} columns in {path}")
    return max(map(len, headers.values()), default=1) or 1


def folder_glob(root: str, folder: str) -> str:
    """A path that matches the folder itself, and nothing, without an error, if it is absent."""
    return f"{root.rstrip('/')}/{{{folder.strip('/')}}}"


def csv_reader(spark: SparkSession, width: int):
    # the last column is never read: the parser fills lines up only if it is asked for fewer columns than there are
    positional = StructType([StructField(f"_c{i}", StringType()) for i in range(width + 2)])
    return spark.read.schema(positional).options(**CSV_OPTIONS, maxColumns=str(max(20_480, width + 2)))


def stream_files(spark: SparkSession, path: str, max_files: int) -> DataFrame:
    """A stream of the paths of CSV files at any depth below ``path``; the files are not opened."""
    files = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    return files.options(recursiveFileLookup="true", pathGlobFilter="*.csv", maxFilesPerTrigger=str(max_files)).load(path).select("path")


def taken_paths(batch: DataFrame) -> list[str]:
    """The paths of one batch of :func:`stream_files`, escaped for readers that take patterns."""
    return [re.sub(r"([\[\]{}*?\\])", r"\\\1", r.path) for r in batch.select("path").collect()]


def scan_landed(spark: SparkSession, paths: str | Sequence[str], width: int | None = None) -> DataFrame:
    """Positional scan of landed CSV files, without their headers, with each row's file path
    (``__path``) and its lines numbered in file order (``__line``).

    Without a ``width``, it is as wide as the widest header, up to :data:`SCAN_WIDTH`.
    """
    width = width or header_width(landed_headers(spark, paths), SCAN_WIDTH)
    df = csv_reader(spark, width).csv(paths if isinstance(paths, str) else list(paths))
    cells = [f"_c{i}" for i in range(width + 1)]
    df = df.select(*cells, F.col("_metadata.file_path").alias("__path"))
    # Always true, but needs every cell: the parser may miscount lines if it skips quoted values with line breaks.
    return df.where(F.size(F.array(*cells)) > 0).withColumn("__line", F.monotonically_increasing_id())


def assemble(
    scanned: DataFrame,
    headers: Mapping[str, Sequence[str]],
    columns: Sequence[str],
    rename: Mapping[str, str] | None = None,
    about: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rows of a positional scan, named by each file's own header.

    ``rename`` maps header names to output names (a dialect map); the leftmost header column
    wins when two map to one name. Output: ``columns`` (NULL where a file lacks one), then
    ``file_path`` and what ``about`` derives from it, once per file. Text values are untouched.
    """
    rename, files = rename or {}, []
    for path, header in headers.items():
        place: dict[str, int] = {}
        for k, name in enumerate(header):
            place.setdefault(rename.get(name, name), k)
        files.append((path, [place.get(c) if c else None for c in columns]))
    placed = scanned.sparkSession.createDataFrame(files, "file_path string, __places array<int>").withColumns(dict(about or {}))
    values = [F.col(c) for c in scanned.columns if c.startswith("_c")][:-1]
    rows = scanned.select("__path", F.array(*values).alias("__values"))
    joined = rows.join(F.broadcast(placed), rows["__path"] == placed["file_path"])
    picked = [F.get("__values", F.get("__places", F.lit(i))).alias(c) for i, c in enumerate(columns)]
    return joined.select(*picked, "file_path", *(about or {}))


def _quoted(values: pa.Array) -> pa.Array:
    """Text values as CSV fields: quoted only if they hold a comma, quote or line break; NULL is empty."""
    special = pc.match_substring_regex(values, '[,"\\r\\n]')
    if pc.any(special).as_py():
        doubled = pc.replace_substring(values, '"', '""')
        values = pc.if_else(special, pc.binary_join_element_wise('"', doubled, '"', ""), values)
    return pc.fill_null(values, "")


def _lines(rows: pa.RecordBatch) -> pa.Array:
    fields = [_quoted(column.cast("string")) for column in rows.columns]
    if len(fields) == 1:  # an empty line would not be read as a row
        fields = [pc.if_else(pc.equal(fields[0], ""), '""', fields[0])]
    return pc.binary_join_element_wise(*fields, ",") if fields else pa.array([""] * len(rows))


def _write_one(base: str, target: str, body: pa.Table) -> dict[str, object]:
    body = body.select([c for c in body.column_names if body[c].null_count < len(body)])
    filesystem, path = _filesystem(f"{base}/{target}")
    folder, name = path.rsplit("/", 1)
    filesystem.create_dir(folder, recursive=True)
    hidden = f"{folder}/_{name}.part"  # readers skip it, so they never see half a file
    with filesystem.open_output_stream(hidden) as f:
        f.write((",".join(_quoted(pa.array(body.column_names, "string")).to_pylist()) + "\n").encode("utf-8"))
        for rows in body.to_batches():
            f.write("\n".join([*_lines(rows).to_pylist(), ""]).encode("utf-8"))
    filesystem.move(hidden, path)
    return {"landing_file": target, "rows": len(body), "columns": body.num_columns}


def write_landing_files(
    rows: DataFrame, root: str, exclude: Sequence[str] = ("landing_file",), partitions: int | None = None
) -> DataFrame:
    """Write rows as headered CSV files at ``<root>/<landing_file>``.

    Each file's header lists the columns (in table order, minus ``exclude``) that have a value
    in at least one of its rows. Values with commas, quotes or line breaks are quoted with inner
    quotes doubled; NULL is an empty field. Rows are hash-partitioned by file and sorted within
    partitions, so every task writes whole files, streaming through its partition one file at a
    time. Returns one row per file: landing_file, rows, columns.
    """
    cols = [c for c in rows.columns if c not in exclude]
    base = root.rstrip("/")
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        current = None

        def finish() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([_write_one(base, current, pa.Table.from_batches(pending).select(cols))], written)

        for batch in batches:
            files, start = pc.run_end_encode(batch["landing_file"]), 0
            for target, end in zip(files.values.to_pylist(), files.run_ends.to_pylist()):
                if current is not None and target != current:
                    yield finish()
                    pending = []
                current = target
                pending.append(batch.slice(start, end - start))
                start = end
        if current is not None:
            yield finish()

    written = pa.schema([("landing_file", "string"), ("rows", "int64"), ("columns", "int32")])
    # numbers are compared faster than paths, which begin alike
    ordered = rows.where("landing_file IS NOT NULL").repartition(n, "landing_file").sortWithinPartitions(F.xxhash64("landing_file"), "landing_file")
    return ordered.mapInArrow(write, "landing_file string, rows long, columns int")

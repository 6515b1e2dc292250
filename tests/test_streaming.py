"""Landed CSV files: exact round trips, header drift, and restart-safe incremental ingest."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tributary.plans.bronze import bronze_tables
from tributary.sources.csv_files import write_landing_files
from tributary.sources.exports import Tables, canonical_rows
from tributary.streaming.ingest import IngestStream
from tributary.streaming.lake import Lake
from tributary.streaming.scan import read_landed, scan_stream


def _odd_rows(spark):
    # made-up export lines with awkward text: commas, doubled quotes, line breaks,
    # leading zeros, non-ASCII letters, empty-looking values and whole NULL columns
    rows = [
        ("raw/src/2024-01-01/a.csv", "V1", "0123456789", 'Say "hi", then leave', "Zoë", None),
        ("raw/src/2024-01-01/a.csv", "V2", "007", "line one\nline two", "Łukasz", None),
        ("raw/src/2024-01-02/b.csv", "V3", None, "  padded  ", "x,y", "late column"),
    ]
    return spark.createDataFrame(rows, "landing_file string, id string, phone string, note string, name string, extra string")


def test_csv_landing_round_trip_and_header_drift(spark):
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    df = _odd_rows(spark)
    written = {r["landing_file"]: (r["rows"], r["columns"]) for r in write_landing_files(df, root).collect()}
    # a.csv has no value in `extra` and b.csv none in `phone`, so their headers leave them out
    assert written == {"raw/src/2024-01-01/a.csv": (2, 4), "raw/src/2024-01-02/b.csv": (1, 4)}
    cols = ["id", "phone", "note", "name", "extra"]
    back = read_landed(spark, f"{root}/raw/src", cols).withColumn(
        "landing_file", F.regexp_extract("file_path", r"(raw/.*)$", 1)
    ).select(df.columns)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_scan_stream_reads_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lake = Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    df = _odd_rows(spark)
    cols = ["id", "phone", "note", "name", "extra"]
    write_landing_files(df.where("landing_file like '%a.csv'"), root).collect()
    first = scan_stream(spark, f"{root}/raw/src", "src", cols, lake)
    assert first.count() == 2
    write_landing_files(df.where("landing_file like '%b.csv'"), root).collect()
    second = scan_stream(spark, f"{root}/raw/src", "src", cols, lake)
    assert second.count() == 3
    again = scan_stream(spark, f"{root}/raw/src", "src", cols, lake)
    assert again.count() == 3


def test_no_enabled_source_is_an_error(spark, tables_dir):
    t = Tables(spark, tables_dir)
    registry = t.registry.withColumn("enabled", F.lit(False))
    stream = IngestStream(spark, "/nonexistent", Lake("/nonexistent"), registry, t.dialect)
    with pytest.raises(ValueError):
        stream.run()


def test_named_unknown_or_disabled_source_is_an_error(spark, tables_dir):
    from tributary.sources.registry import enabled_sources

    t = Tables(spark, tables_dir)
    with pytest.raises(ValueError):
        enabled_sources(t.registry, ["hospital_zz"])
    with pytest.raises(ValueError):
        enabled_sources(t.registry, ["hospital_f"])
    assert [s.name for s in enabled_sources(t.registry, ["hospital_b"])] == ["hospital_b"]


def test_streaming_daily_revenue_with_late_files_equals_batch(spark, tables_dir):
    from tributary.plans.silver import Silver
    from tributary.streaming.revenue import daily_revenue, daily_revenue_stream

    t = Tables(spark, tables_dir)
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lake = Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    days = F.regexp_extract("landing_file", r"/(\d{4}-\d{2}-\d{2})/", 1)
    stream = IngestStream(spark, root, lake, t.registry, t.dialect, bronze=False)
    for part in (days >= "2025-03-01", days < "2025-03-01"):  # older files land late
        for name in t.export_names():
            write_landing_files(t.export(name).where(part), root).collect()
        stream.run()
        daily_revenue_stream(spark, lake)
    got = daily_revenue_stream(spark, lake)
    full = Silver(canonical_rows(t))
    want = daily_revenue(full.core("visit_fact"), full.core("invoice_fact"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

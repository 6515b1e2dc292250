"""Landed CSV files of unusual shape keep every value; clocks and forecasts hold at the edges."""

import datetime as dt
import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tributary.plans.analytics import connected_components, visit_volume_forecast
from tributary.plans.bronze import bronze_tables
from tributary.plans.quality import run_metrics
from tributary.sources.csv_files import SCAN_WIDTH, landed_headers, scan_landed, write_landing_files
from tributary.sources.exports import Tables, canonical_rows
from tributary.streaming.ingest import IngestStream, read_bronze
from tributary.streaming.lake import Lake
from tributary.streaming.scan import read_landed


def _land(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    for name, text in files.items():
        path = os.path.join(root, "src", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)
    return f"{root}/src"


def test_wide_files_empty_header_cells_and_nested_folders(spark):
    names = [f"c{k}" for k in range(100)]
    wide = ",".join(names) + "\n" + ",".join(f"v{k}" for k in range(100)) + "\n"
    folder = _land({"2024-01-01/wide.csv": wide, "top.csv": "c0,,c99\n1,x,Ann\n", "a/b/c/deep.csv": "c99\nlow\n"})
    rows = {(r.c0, r.c96, r.c99) for r in read_landed(spark, folder, names).collect()}
    assert rows == {("v0", "v96", "v99"), ("1", None, "Ann"), (None, None, "low")}


def test_a_header_wider_than_the_scan_is_an_error(spark):
    names = [f"c{k}" for k in range(SCAN_WIDTH + 1)]
    with pytest.raises(Exception, match="more than"):
        read_landed(spark, _land({"w.csv": ",".join(names) + "\n1\n"}), ["c0"]).collect()


def test_run_metrics_never_end_before_they_start(spark, tables_dir):
    start = dt.datetime.now(dt.timezone.utc)
    before = os.environ.get("TZ")
    assert all(0 <= r.duration_seconds < 600 for r in run_metrics(canonical_rows(Tables(spark, tables_dir)), start).collect()), before


def test_new_hospital_gets_its_true_load(spark):
    days = spark.range(14).select(F.lit(1).alias("hospital_key"), F.expr("date_add(date'2025-01-01', int(id))").alias("visit_date"))
    visits = days.withColumn("n", F.explode(F.array(*map(F.lit, range(4)))))
    masters = spark.createDataFrame([(1, "New")], "hospital_key int, hospital_name string")
    out = visit_volume_forecast(SimpleNamespace(visit_fact=visits, hospital_master=masters)).collect()
    assert len(out) == 28 and {r.forecast_visits for r in out} == {4.0}


def test_one_phone_shared_by_a_third_of_all_owners(spark):
    nodes = spark.range(600).select(F.col("id").alias("owner_key"))
    shared = nodes.select("owner_key", F.when(F.col("owner_key") < 200, "p:1").otherwise(F.concat(F.lit("e:"), "owner_key")).alias("token"))
    found = connected_components(shared, nodes).groupBy("cluster_id").count().collect()
    assert sorted(r["count"] for r in found)[-2:] == [1, 200]


def test_short_lines_and_line_breaks_are_counted_right(spark):
    """Made-up lines: a count needs no value, yet quoted line breaks must not add rows."""
    text = 'a,b,c\n1,"x\n""y"",\nz",2\n3\n"q\n",,\n'
    rows = read_landed(spark, _land({"2024-01-01/f.csv": text}), ["c", "b", "a"])
    assert rows.count() == 3
    assert {(r.a, r.b, r.c) for r in rows.collect()} == {("1", 'x\n"y",\nz', "2"), ("3", None, None), ("q\n", None, None)}


def test_columns_are_looked_up_per_file_not_per_row(spark):
    rows = read_landed(spark, _land({"f.csv": "a,b\n1,2\n"}), ["b", "a"])
    picked = rows._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert "array_position" not in picked


def test_a_scan_is_as_wide_as_the_widest_header(spark):
    """Made-up files: commas in later lines don't widen the scan, and a blank line or a line break don't narrow it."""
    folder = _land({"a.csv": "\na,b,c\n" + "1,2,3,,,,,,\n" * 3, "b.csv": "b\n7\n"})
    assert scan_landed(spark, folder).columns == ["_c0", "_c1", "_c2", "_c3", "__path", "__line"]
    assert {(r.a, r.b, r.c) for r in read_landed(spark, folder, ["a", "b", "c"]).collect()} == {("1", "2", "3"), (None, "7", None)}
    broken = read_landed(spark, _land({"a.csv": '"a\nz",b,c\n1,2,3\n'}), ["a\nz", "c"])
    assert [tuple(r)[:2] for r in broken.collect()] == [("1", "3")]


def test_a_table_added_later_catches_up_from_the_hub(spark, tables_dir):
    t, root = Tables(spark, tables_dir), tempfile.mkdtemp(prefix="land-", dir="/tmp")
    lake = Lake(tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    write_landing_files(t.export("hospital_e"), root).collect()
    IngestStream(spark, root, lake, t.registry, t.dialect, ["hospital_e"], bronze=False).run()
    IngestStream(spark, root, lake, t.registry, t.dialect, ["hospital_e"], bronze=["bronze_invoice"]).catch_up()
    columns = ["invoice_id", "invoice_amount", "payment_status", "file_name"]
    found = read_bronze(spark, lake, "bronze_invoice").select(columns)
    wanted = bronze_tables(canonical_rows(t, ["hospital_e"]))["bronze_invoice"].select(columns)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).isEmpty()


def test_headers_are_read_without_scanning_the_files(spark):
    """Made-up files: odd names, a byte order mark, Windows line ends, and a header longer than one read."""
    long = ["x" * 9000 + str(k) for k in range(5)]
    folder = _land({"a b%20[1].csv": "﻿a,b\r\n1,2\r\na,b\r\n", "long.csv": ",".join(long) + "\n" + "1,2,3,4,5\n" * 9, "none.csv": ""})
    headers = landed_headers(spark, folder)
    assert sorted(headers.values()) == [["a", "b"], long]
    rows = read_landed(spark, folder, ["a", "b", long[4]]).drop("file_path").collect()
    assert sorted(map(tuple, rows), key=str) == sorted([("1", "2", None), ("a", "b", None), *[(None, None, "5")] * 9], key=str)

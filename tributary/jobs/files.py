"""File jobs: landing export rows as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.session import run_folder
from tributary.sources.csv_files import write_landing_files
from tributary.sources.exports import Tables, union_all_by_name


def csv_landing_sink(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land every export table's rows as headered CSV files under ``root`` (default: a new
    folder below the session's shared checkpoint folder); one row per written file."""
    t = Tables(spark, tables_dir)
    target = root or run_folder(spark, "landing")
    return union_all_by_name([write_landing_files(t.export(n), target) for n in t.export_names()])

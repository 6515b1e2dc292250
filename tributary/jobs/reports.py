"""Report jobs over the landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans import bronze, reports
from tributary.sources.exports import Tables, canonical_rows


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns carried per source and file, with first and last appearance."""
    t = Tables(spark, tables_dir)
    return reports.schema_drift_report({n: t.export(n) for n in t.export_names()}, t.maps())


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines per source."""
    return reports.duplicate_report(canonical_rows(Tables(spark, tables_dir)))


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids with several distinct attribute versions."""
    return reports.conflicting_versions(canonical_rows(Tables(spark, tables_dir)))


def source_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed, null-key, kept and repeated rows per source and entity."""
    canon = canonical_rows(Tables(spark, tables_dir))
    return reports.source_reconciliation(canon, bronze.bronze_tables(canon))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late export lines land after the visit, per source."""
    t = Tables(spark, tables_dir)
    return reports.late_arrival_report({n: t.export(n) for n in t.export_names()}, t.maps())

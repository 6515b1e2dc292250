"""Gold and analytics jobs over the silver model built from the export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.jobs.silver import silver_of
from tributary.plans import analytics, gold, restatement
from tributary.sources.exports import Tables, canonical_rows


def daily_revenue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per visit date, hospital and doctor."""
    return gold.daily_revenue_summary(silver_of(spark, tables_dir))


def top_treatment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used treatments up to the latest visit date."""
    return gold.top_treatment_summary(silver_of(spark, tables_dir))


def repeat_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit counts, span and repeat flag per pet."""
    return gold.repeat_visit_summary(silver_of(spark, tables_dir))


def active_pet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last visit and activity per pet as of the default date."""
    return gold.active_pet_summary(silver_of(spark, tables_dir))


def revenue_by_hospital(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital performance."""
    return gold.revenue_by_hospital(silver_of(spark, tables_dir))


def revenue_by_doctor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor performance."""
    return gold.revenue_by_doctor(silver_of(spark, tables_dir))


def visit_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit volumes per hospital, month, weekday and type, with holiday visits."""
    return gold.visit_patterns(silver_of(spark, tables_dir), Tables(spark, tables_dir).table("holiday_calendar"))


def executive_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Executive dashboard table with a grand total."""
    return gold.executive_kpis(silver_of(spark, tables_dir))


def pet_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly pet retention cohorts."""
    return gold.pet_retention_cohorts(silver_of(spark, tables_dir))


def outstanding_receivables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aged unpaid invoices per hospital."""
    return gold.outstanding_receivables(silver_of(spark, tables_dir))


def approx_distinct_pets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct pets per hospital and month."""
    return analytics.approx_distinct_pets(silver_of(spark, tables_dir))


def invoice_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate invoice amount percentiles per hospital."""
    return analytics.invoice_amount_quantiles(silver_of(spark, tables_dir))


def diagnosis_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per diagnosis, source and month with the month share."""
    return analytics.diagnosis_trends(silver_of(spark, tables_dir))


def doctor_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly load per doctor with the busiest day."""
    return analytics.doctor_workload(silver_of(spark, tables_dir))


def owner_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household identities across sources."""
    return analytics.owner_identity_clusters(silver_of(spark, tables_dir).owner_master)


def visit_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily visit forecast per hospital for the next four weeks."""
    return analytics.visit_volume_forecast(silver_of(spark, tables_dir))


def denormalize_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per visit rebuilt from the silver model."""
    return gold.denormalize_export(silver_of(spark, tables_dir))


def household_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and activity per household identity across clinics."""
    return analytics.household_revenue(silver_of(spark, tables_dir))


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per hospital at month close against what is known now."""
    return restatement.revenue_restatement(canonical_rows(Tables(spark, tables_dir)))

"""Silver jobs: dimensions, facts, quality checks, keys and histories from the export tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.plans import history, keys, quality
from tributary.plans.silver import Silver
from tributary.session import run_folder
from tributary.sources.exports import Tables, canonical_rows
from tributary.streaming import audit
from tributary.streaming.lake import Lake


def silver_of(spark: SparkSession, tables_dir: str) -> Silver:
    t = Tables(spark, tables_dir)
    return Silver(canonical_rows(t), t.table("treatment_categories"))


def hospital_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hospital dimension, one current row per hospital and source."""
    return silver_of(spark, tables_dir).hospital_master


def owner_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner dimension from rows passing the owner rules."""
    return silver_of(spark, tables_dir).owner_master


def pet_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pet dimension linked to its owner."""
    return silver_of(spark, tables_dir).pet_master


def doctor_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doctor dimension with a display name."""
    return silver_of(spark, tables_dir).doctor_master


def medication_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medication dimension, identified by name."""
    return silver_of(spark, tables_dir).medication_master


def visit_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit fact with pet, doctor and hospital keys."""
    return silver_of(spark, tables_dir).visit_fact


def treatment_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treatment fact with visit and medication keys and a category."""
    return silver_of(spark, tables_dir).treatment_fact


def invoice_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice fact with its visit key."""
    return silver_of(spark, tables_dir).invoice_fact


def expect_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The row rules each canonical row fails."""
    return quality.expect_rows(canonical_rows(Tables(spark, tables_dir)))


def expect_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each row's doctor, hospital and medication exist in silver."""
    s = silver_of(spark, tables_dir)
    return quality.expect_references(s.rows, s)


def quarantine(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rows rejected from each silver table, with reasons and the raw row, appended to ``lake``'s quarantine."""
    return audit.append_quarantine(canonical_rows(Tables(spark, tables_dir)), lake or Lake(run_folder(spark, "lake")))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passing and failing rows per source and rule."""
    s = silver_of(spark, tables_dir)
    return quality.quality_summary(canonical_rows(Tables(spark, tables_dir)), s)


def run_metrics(spark: SparkSession, tables_dir: str, lake: Lake | None = None) -> DataFrame:
    """Row accounting of one visit_fact build per source, appended to ``lake``'s run metrics."""
    t = Tables(spark, tables_dir)
    systems = [s.source_system for s in t.sources()]
    return audit.audited_build(canonical_rows(t), systems, lake or Lake(run_folder(spark, "lake")))


def referential_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and dangling foreign keys per silver fact."""
    return quality.referential_integrity_report(silver_of(spark, tables_dir).tables())


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surrogate key of every business key of the eight keyed entities."""
    return keys.surrogate_keys(canonical_rows(Tables(spark, tables_dir)))


def surrogate_key_collision_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness of surrogate keys per entity."""
    return keys.collision_check(keys.surrogate_keys(canonical_rows(Tables(spark, tables_dir))))


def owner_master_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner dimension with type 2 history."""
    return history.owner_history(canonical_rows(Tables(spark, tables_dir)))


def as_of_snapshot(spark: SparkSession, tables_dir: str, t: str = history.DEFAULT_SNAPSHOT_TIME) -> DataFrame:
    """The owner dimension as it stood at time ``t``."""
    return history.owner_snapshot(owner_master_history(spark, tables_dir), t)


def resolve_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension keys in place of business ids on every canonical row."""
    s = silver_of(spark, tables_dir)
    owners = history.owner_history(s.rows).where("is_current")
    dims = {"pet": s.pet_master, "doctor": s.doctor_master, "hospital": s.hospital_master, "owner": owners}
    return keys.resolve_foreign_keys(s.rows, dims)


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of each invoice's payment status."""
    return history.payment_status_history(canonical_rows(Tables(spark, tables_dir)))


def payment_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of payment status transitions per source."""
    return history.payment_status_transitions(scd2_history(spark, tables_dir))


def scd1_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 1 merge of every visit version (one merge of all rows)."""
    changes = history.visit_changes(canonical_rows(Tables(spark, tables_dir)))
    return history.visit_scd1_result(history.visit_scd1(None, changes))


def quarantine_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each quarantined record is still missing, outdated or repaired in silver."""
    return quality.quarantine_follow_up(canonical_rows(Tables(spark, tables_dir)))

"""Gold marts over the silver star schema.

Shared definitions: an invoice *counts* when its visit_key matches a visit_fact row. Revenue
sums invoice_amount over all payment statuses; net revenue is revenue minus discount (tax is
charged on top of the amount, so it is left out). Money sums are DECIMAL(18,2).

Distinct counts are computed as two-level aggregations (first per visit or per pet, then per
grain) rather than ``count(DISTINCT ...)`` beside other aggregates, which Spark would plan as
an Expand that multiplies every input row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tributary.functions.text import full_name, normalized_status
from tributary.operators.lineage import run_clock
from tributary.plans.silver import Silver

MONEY = "decimal(18,2)"

GOLD_TABLES = (
    "daily_revenue_summary",
    "top_treatment_summary",
    "repeat_visit_summary",
    "active_pet_summary",
    "revenue_by_hospital",
    "revenue_by_doctor",
    "visit_patterns",
    "executive_kpis",
    "pet_retention_cohorts",
    "outstanding_receivables",
)

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def grain_key(*cols: Column | str) -> Column:
    """A BIGINT unique per grain value, NULL-safe and stable across refreshes."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    digest = F.sha2(F.to_json(F.array(*[p.cast("string") for p in parts])), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def invoices_per_visit(silver: Silver) -> DataFrame:
    """Counted invoices rolled up per visit: count, paid count and money sums."""
    inv = silver.invoice_fact.where(F.col("visit_key").isNotNull())
    return inv.groupBy("visit_key").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.count_if(normalized_status("payment_status") == "paid").alias("n_paid"),
        F.sum("invoice_amount").alias("revenue"),
        F.sum("tax_amount").alias("tax"),
        F.sum("discount_amount").alias("discount"),
    )


def visits_with_invoices(silver: Silver) -> DataFrame:
    """Every visit_fact row with its counted-invoice roll-up (zeros when it has none)."""
    v = silver.visit_fact.select("visit_key", "visit_date", "hospital_key", "doctor_key", "pet_key")
    j = v.join(invoices_per_visit(silver), "visit_key", "left")
    return j.select(
        "visit_key", "visit_date", "hospital_key", "doctor_key", "pet_key",
        F.coalesce("n_invoices", F.lit(0)).alias("n_invoices"),
        F.coalesce("n_paid", F.lit(0)).alias("n_paid"),
        F.coalesce("revenue", F.lit(0)).alias("revenue"),
        F.coalesce("tax", F.lit(0)).alias("tax"),
        F.coalesce("discount", F.lit(0)).alias("discount"),
    )


def _distinct_pets(visits: DataFrame, grain: list[str]) -> DataFrame:
    return (
        visits.where(F.col("pet_key").isNotNull())
        .select(*grain, "pet_key")
        .distinct()
        .groupBy(*grain)
        .agg(F.count(F.lit(1)).alias("pet_count"))
    )


def daily_revenue_summary(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Revenue, tax, discount, net, invoices and visits per visit date, hospital and doctor."""
    per_visit = invoices_per_visit(silver)
    v = silver.visit_fact.select("visit_key", F.col("visit_date").alias("revenue_date"), "hospital_key", "doctor_key")
    grain = ["revenue_date", "hospital_key", "doctor_key"]
    agg = v.join(per_visit, "visit_key").groupBy(*grain).agg(
        _money(F.sum("revenue")).alias("total_revenue"),
        _money(F.sum("tax")).alias("total_tax"),
        _money(F.sum("discount")).alias("total_discount"),
        F.sum("n_invoices").cast("int").alias("invoice_count"),
        F.count(F.lit(1)).cast("int").alias("visit_count"),
    )
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    d = silver.doctor_master.select("doctor_key", "doctor_name")
    out = agg.join(h, "hospital_key", "left").join(d, "doctor_key", "left")
    return out.select(
        grain_key(*grain).alias("revenue_id"), *grain, "hospital_name", "doctor_name",
        "total_revenue", "total_tax", "total_discount",
        _money(F.col("total_revenue") - F.col("total_discount")).alias("net_revenue"),
        "invoice_count", "visit_count", run_clock(clock).alias("refreshed_at"),
    )


def max_visit_date(silver: Silver) -> dt.date | None:
    """The greatest visit_date in visit_fact (one scalar brought to the driver)."""
    return silver.visit_fact.agg(F.max("visit_date")).first()[0]


def top_treatment_summary(silver: Silver, as_of: dt.date | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Uses, distinct pets, usage rank and most used medication per treatment, up to as_of.

    The final ``dense_rank`` runs over one row per (treatment name, category): a catalogue,
    whose size does not grow with the number of visits.
    """
    if as_of is None:
        as_of = max_visit_date(silver)
    visits = silver.visit_fact.where(F.col("visit_date") <= F.lit(as_of)).select("visit_key", "pet_key")
    meds = silver.medication_master.select("medication_key", "medication_name")
    uses = (
        silver.treatment_fact.select("visit_key", "medication_key", "treatment_name", "treatment_category")
        .join(visits, "visit_key")
        .join(meds, "medication_key", "left")
    )
    grain = ["treatment_name", "treatment_category"]
    # null-safe grouping keys: NULL name/category form their own group
    per_pet = uses.groupBy(*grain, "pet_key").agg(F.count(F.lit(1)).alias("n"))
    counts = per_pet.groupBy(*grain).agg(
        F.sum("n").alias("usage_count"), F.count("pet_key").alias("unique_pets_treated")
    )
    per_med = uses.groupBy(*grain, "medication_name").agg(F.count(F.lit(1)).alias("n"))
    top_med = per_med.groupBy(*grain).agg(
        F.min_by("medication_name", F.struct(-F.col("n"), F.col("medication_name"))).alias("most_used_medication")
    )
    joined = counts.join(top_med, [counts[c].eqNullSafe(top_med[c]) for c in grain]).select(
        *[counts[c] for c in grain], "usage_count", "unique_pets_treated", "most_used_medication"
    )
    ranked = joined.withColumn("usage_rank", F.dense_rank().over(Window.orderBy(F.desc("usage_count"))))
    return ranked.select(
        grain_key(*grain).alias("treatment_key"), *grain,
        F.col("usage_count").cast("int").alias("usage_count"),
        F.col("unique_pets_treated").cast("int").alias("unique_pets_treated"),
        F.col("usage_rank").cast("int").alias("usage_rank"),
        "most_used_medication", F.lit(as_of).cast("date").alias("snapshot_date"),
        run_clock(clock).alias("refreshed_at"),
    )


def _pet_names(silver: Silver) -> DataFrame:
    o = silver.owner_master.select("owner_key", full_name("first_name", "last_name").alias("owner_name"))
    return silver.pet_master.select("pet_key", "pet_name", "species", "owner_key").join(o, "owner_key", "left")


def repeat_visit_summary(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Per pet: visits, first and last visit, mean days between visits, repeat flag."""
    v = silver.visit_fact.where(F.col("pet_key").isNotNull())
    agg = v.groupBy("pet_key").agg(
        F.count(F.lit(1)).alias("n"), F.min("visit_date").alias("first_visit_date"),
        F.max("visit_date").alias("last_visit_date"),
    )
    span = F.datediff("last_visit_date", "first_visit_date").cast("decimal(12,0)")
    avg = F.when(F.col("n") > 1, F.round(span / (F.col("n") - 1).cast("decimal(12,0)"), 2))
    out = agg.join(_pet_names(silver), "pet_key", "left")
    return out.select(
        "pet_key", "pet_name", "owner_name",
        F.col("n").cast("int").alias("total_visit_count"),
        "first_visit_date", "last_visit_date",
        avg.try_cast("decimal(5,2)").alias("avg_days_between_visits"),
        (F.col("n") > 1).alias("is_repeat_visitor"),
        run_clock(clock).alias("refreshed_at"),
    )


def active_pet_summary(
    silver: Silver, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 365, clock: dt.datetime | None = None
) -> DataFrame:
    """Per pet: last visit up to as_of, its hospital, days since, and activity in a window."""
    v = silver.visit_fact.where(F.col("pet_key").isNotNull() & (F.col("visit_date") <= F.lit(as_of)))
    agg = v.groupBy("pet_key").agg(
        F.max("visit_date").alias("last_visit_date"),
        F.max_by("hospital_key", F.struct("visit_date", "visit_id")).alias("hospital_key"),
    )
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    out = agg.join(_pet_names(silver), "pet_key", "left").join(h, "hospital_key", "left")
    days = F.datediff(F.lit(as_of), F.col("last_visit_date"))
    return out.select(
        "pet_key", "pet_name", "species", "owner_name", "hospital_name", "last_visit_date",
        days.cast("int").alias("days_since_last_visit"),
        (days <= window_days).alias("is_active"),
        F.lit(window_days).cast("int").alias("active_window_days"),
        run_clock(clock).alias("refreshed_at"),
    )


def _performance(silver: Silver, key: str) -> DataFrame:
    visits = visits_with_invoices(silver)
    agg = visits.groupBy(key).agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.sum("n_invoices").alias("invoice_count"),
        _money(F.sum("revenue")).alias("total_revenue"),
        _money(F.sum("tax")).alias("total_tax"),
        _money(F.sum("discount")).alias("total_discount"),
    )
    pets = _distinct_pets(visits, [key])
    return agg.join(pets, key, "left").select(
        key, "visit_count", F.coalesce("pet_count", F.lit(0)).alias("pet_count"), "invoice_count",
        "total_revenue", "total_tax", "total_discount",
        _money(F.col("total_revenue") - F.col("total_discount")).alias("net_revenue"),
    )


def revenue_by_hospital(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Hospital performance: visits, distinct pets, invoices and revenue per hospital."""
    perf = _performance(silver, "hospital_key")
    h = silver.hospital_master.select("hospital_key", "hospital_id", "hospital_name", "source_system")
    out = h.join(perf, "hospital_key")
    return out.select(
        "hospital_key", "hospital_id", "hospital_name", "source_system",
        F.col("visit_count").cast("bigint"), F.col("pet_count").cast("bigint"),
        F.col("invoice_count").cast("bigint"), "total_revenue", "total_tax", "total_discount", "net_revenue",
        run_clock(clock).alias("refreshed_at"),
    )


def revenue_by_doctor(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Doctor performance: visits, distinct pets, invoices and revenue per doctor."""
    perf = _performance(silver, "doctor_key")
    d = silver.doctor_master.select("doctor_key", "doctor_id", "doctor_name", "specialization", "source_system")
    out = d.join(perf, "doctor_key")
    return out.select(
        "doctor_key", "doctor_id", "doctor_name", "specialization", "source_system",
        F.col("visit_count").cast("bigint"), F.col("pet_count").cast("bigint"),
        F.col("invoice_count").cast("bigint"), "total_revenue", "total_tax", "total_discount", "net_revenue",
        run_clock(clock).alias("refreshed_at"),
    )


def visit_patterns(silver: Silver, holidays: DataFrame | None = None, clock: dt.datetime | None = None) -> DataFrame:
    """Visits per hospital, month, weekday (1 = Monday) and appointment type, with holiday visits."""
    v = silver.visit_fact.select(
        "hospital_key", "appointment_type", "visit_date",
        F.trunc("visit_date", "month").alias("visit_month"),
        (F.weekday("visit_date") + 1).alias("weekday"),
    )
    if holidays is not None:
        days = holidays.select(F.col("holiday_date").alias("visit_date")).distinct().withColumn("is_holiday", F.lit(1))
        v = v.join(days, "visit_date", "left")
    else:
        v = v.withColumn("is_holiday", F.lit(None).cast("int"))
    grain = ["hospital_key", "visit_month", "weekday", "appointment_type"]
    agg = v.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("visit_count"), F.count("is_holiday").alias("holiday_visits")
    )
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    out = agg.join(h, "hospital_key", "left")
    return out.select(
        "hospital_key", "hospital_name", "visit_month", F.col("weekday").cast("int"), "appointment_type",
        "visit_count", "holiday_visits", run_clock(clock).alias("refreshed_at"),
    )


def executive_kpis(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Revenue, visits and paid share per hospital name, plus a grand-total row."""
    visits = visits_with_invoices(silver)
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    j = visits.join(h, "hospital_key", "left")
    agg = j.rollup("hospital_name").agg(
        F.grouping("hospital_name").alias("g"),
        F.count(F.lit(1)).alias("visit_count"),
        F.sum("n_invoices").alias("invoice_count"),
        F.sum("n_paid").alias("n_paid"),
        _money(F.sum("revenue")).alias("total_revenue"),
        _money(F.sum("revenue") - F.sum("discount")).alias("net_revenue"),
    )
    return agg.select(
        F.when(F.col("g") == 0, F.col("hospital_name")).alias("hospital_name"),
        (F.col("g") == 1).alias("is_total"),
        F.col("visit_count").cast("bigint"), F.col("invoice_count").cast("bigint"),
        "total_revenue", "net_revenue",
        F.when(F.col("invoice_count") > 0, F.col("n_paid") / F.col("invoice_count")).cast("double").alias("paid_share"),
        run_clock(clock).alias("refreshed_at"),
    )


def pet_retention_cohorts(silver: Silver, clock: dt.datetime | None = None) -> DataFrame:
    """Of pets first seen in a month, how many visit in each later month."""
    pm = (
        silver.visit_fact.where(F.col("pet_key").isNotNull())
        .select("pet_key", F.trunc("visit_date", "month").alias("m"))
        .distinct()
    )
    first = pm.groupBy("pet_key").agg(F.min("m").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = pm.join(first, "pet_key").withColumn(
        "months_since", F.months_between("m", "cohort_month").cast("int")
    )
    agg = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("pets"))
    out = agg.join(sizes, "cohort_month")
    return out.select(
        "cohort_month", "months_since", "cohort_size", "pets",
        (F.col("pets") / F.col("cohort_size")).cast("double").alias("retention"),
        run_clock(clock).alias("refreshed_at"),
    )


def outstanding_receivables(silver: Silver, as_of: dt.date = DEFAULT_AS_OF, clock: dt.datetime | None = None) -> DataFrame:
    """Pending and failed counted invoices per hospital, aged by days since the visit."""
    status = normalized_status("payment_status")
    inv = silver.invoice_fact.where(status.isin("pending", "failed")).select(
        "visit_key", status.alias("payment_status"), "invoice_amount"
    )
    v = silver.visit_fact.where(F.col("visit_date") <= F.lit(as_of)).select("visit_key", "visit_date", "hospital_key")
    age = F.datediff(F.lit(as_of), F.col("visit_date"))
    bucket = (
        F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("90+")
    )
    j = inv.join(v, "visit_key").withColumn("bucket", bucket)
    agg = j.groupBy("hospital_key", "bucket", "payment_status").agg(
        F.count(F.lit(1)).alias("invoice_count"), _money(F.sum("invoice_amount")).alias("amount")
    )
    h = silver.hospital_master.select("hospital_key", "hospital_name")
    return agg.join(h, "hospital_key", "left").select(
        "hospital_key", "bucket", "payment_status", "hospital_name", "invoice_count", "amount",
        run_clock(clock).alias("refreshed_at"),
    )


def gold_marts(silver: Silver, holidays: DataFrame | None = None, clock: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Every gold mart with default parameters, sharing one refreshed_at."""
    return {
        "daily_revenue_summary": daily_revenue_summary(silver, clock),
        "top_treatment_summary": top_treatment_summary(silver, None, clock),
        "repeat_visit_summary": repeat_visit_summary(silver, clock),
        "active_pet_summary": active_pet_summary(silver, DEFAULT_AS_OF, 365, clock),
        "revenue_by_hospital": revenue_by_hospital(silver, clock),
        "revenue_by_doctor": revenue_by_doctor(silver, clock),
        "visit_patterns": visit_patterns(silver, holidays, clock),
        "executive_kpis": executive_kpis(silver, clock),
        "pet_retention_cohorts": pet_retention_cohorts(silver, clock),
        "outstanding_receivables": outstanding_receivables(silver, DEFAULT_AS_OF, clock),
    }


def denormalize_export(silver: Silver) -> DataFrame:
    """One wide row per visit_fact row, rebuilt from the silver model by surrogate keys.

    Pet, owner (through the pet), doctor, hospital, and the visit's treatment and invoice are
    attached with left joins, so a missing match gives NULLs and never drops the visit. A
    visit with several treatments or invoices takes the one with the greatest id.
    """
    v = silver.visit_fact.select("visit_key", "visit_id", "visit_date", "pet_key", "doctor_key", "hospital_key", "source_system")
    pets = silver.pet_master.select("pet_key", "pet_id", "pet_name", "species", "owner_key")
    owners = silver.owner_master.select(
        "owner_key", "owner_id", full_name("first_name", "last_name").alias("owner_name")
    )
    doctors = silver.doctor_master.select("doctor_key", "doctor_id", "doctor_name")
    hospitals = silver.hospital_master.select("hospital_key", "hospital_id", "hospital_name")
    meds = silver.medication_master.select("medication_key", "medication_name")
    treatments = (
        silver.treatment_fact.where(F.col("visit_key").isNotNull())
        .join(meds, "medication_key", "left")
        .groupBy("visit_key")
        .agg(F.max_by(F.struct("treatment_id", "treatment_name", "medication_name"), F.col("treatment_id")).alias("t"))
        .select("visit_key", "t.*")
    )
    invoices = (
        silver.invoice_fact.where(F.col("visit_key").isNotNull())
        .groupBy("visit_key")
        .agg(
            F.max_by(
                F.struct("invoice_id", "invoice_amount", "tax_amount", "discount_amount", "payment_status"),
                F.col("invoice_id"),
            ).alias("i")
        )
        .select("visit_key", "i.*")
    )
    out = (
        v.join(pets, "pet_key", "left")
        .join(owners, "owner_key", "left")
        .join(doctors, "doctor_key", "left")
        .join(hospitals, "hospital_key", "left")
        .join(treatments, "visit_key", "left")
        .join(invoices, "visit_key", "left")
    )
    return out.select(
        "source_system", "visit_id", "visit_date", "hospital_id", "hospital_name", "pet_id", "pet_name", "species",
        "owner_id", "owner_name", "doctor_id", "doctor_name", "treatment_id", "treatment_name", "medication_name",
        "invoice_id", _money(F.col("invoice_amount")).alias("invoice_amount"),
        _money(F.col("tax_amount")).alias("tax_amount"), _money(F.col("discount_amount")).alias("discount_amount"),
        "payment_status",
    )

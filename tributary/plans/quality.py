"""Data quality: rule checks, quarantine routing, quality metrics and run metrics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash, surrogate_key
from tributary.functions.parse import parse_timestamp
from tributary.functions.rules import SILVER_TABLE_RULES, all_rules, failed_rules, row_rules
from tributary.operators.lineage import run_clock
from tributary.plans.model import CANONICAL_COLUMNS
from tributary.plans.silver import CORES, Silver

REFERENCE_RULES = ("doctor_exists", "hospital_exists", "medication_exists")


def checked_in_file(canonical: DataFrame) -> DataFrame:
    """Per distinct row of each file: the row rules' outcomes and the ids that reference rules need.

    Copies are found by a hash of the 52 canonical columns (NULLs equal), which takes their place
    before rows are shuffled.
    """
    outcomes = [F.coalesce(passes, F.lit(False)).alias(name) for name, passes in row_rules().items()]
    return canonical.select(
        "source_system", "file_name", content_hash(list(CANONICAL_COLUMNS)).alias("content_hash"),
        "doctor_id", "hospital_id", "medication_name", *outcomes,
    ).distinct()


def expect_rows(canonical: DataFrame) -> DataFrame:
    """Per canonical row: the names of the row rules it fails, in rule order."""
    return canonical.select("source_system", "landing_file", "visit_id", failed_rules(row_rules()).alias("failed_rules"))


def with_reference_flags(canonical: DataFrame, silver: Silver) -> DataFrame:
    """Add doctor_exists, hospital_exists, medication_exists: the id is non-NULL and its
    dimension holds a row of the same source. Joins run on BIGINT surrogate keys."""
    refs = {
        "doctor_exists": ("doctor_id", silver.doctor_master, "doctor_key"),
        "hospital_exists": ("hospital_id", silver.hospital_master, "hospital_key"),
        "medication_exists": ("medication_name", silver.medication_master, "medication_key"),
    }
    out = canonical
    for flag, (id_col, dim, key) in refs.items():
        keys = dim.select(F.col(key).alias(f"__{flag}_k")).withColumn(f"__{flag}_hit", F.lit(True))
        out = out.withColumn(f"__{flag}_c", surrogate_key("source_system", id_col)).join(
            keys, F.col(f"__{flag}_c") == F.col(f"__{flag}_k"), "left"
        )
        out = out.withColumn(flag, F.coalesce(F.col(f"__{flag}_hit"), F.lit(False))).drop(
            f"__{flag}_c", f"__{flag}_k", f"__{flag}_hit"
        )
    return out


def expect_references(canonical: DataFrame, silver: Silver) -> DataFrame:
    """Per canonical row: whether its doctor, hospital and medication exist in silver."""
    flagged = with_reference_flags(canonical, silver)
    return flagged.select("source_system", "landing_file", "visit_id", *REFERENCE_RULES)


def _table_checks() -> Column:
    """Per silver table: its name, the row's id in it and the names of its rules that fail."""
    rules = all_rules()
    return F.array(*[
        F.struct(
            F.lit(table).alias("rejected_from_table"),
            F.col(id_col).alias("bad_record_id"),
            failed_rules({n: rules[n] for n in names}).alias("failed"),
        )
        for table, (id_col, names) in SILVER_TABLE_RULES.items()
    ])


def rejected_rows(canonical: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows failing a silver table's rules, one per (row, table), with the failed rules.

    Exact copies within a file count once. They fail alike, so rows that pass every rule are
    dropped first and only the failing few are shuffled to find the copies.
    """
    failing = canonical.where(F.size(failed_rules(all_rules())) > 0)
    rows = failing.select(*CANONICAL_COLUMNS, "source_system", "file_name", *carry).distinct()
    exploded = rows.select(*CANONICAL_COLUMNS, "source_system", *carry, F.inline(_table_checks()))
    return exploded.where(F.size("failed") > 0)


def quarantine_follow_up(canonical: DataFrame) -> DataFrame:
    """Whether silver lacks each quarantined record, shows an outdated version, or has a good one.

    One row per source, table and id (rows without an id share one). ``missing``: no row of that
    id passes the table's rules; ``stale``: the last rejected version is later than every passing
    one; ``repaired``: otherwise. Timestamps that don't parse count as earliest.
    """
    keys = ["source_system", "rejected_from_table", "bad_record_id"]
    updated = parse_timestamp("updated_timestamp")
    rejected = rejected_rows(canonical).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rejected_rows"), F.max(updated).alias("last_rejected_update")
    )
    checked = canonical.select("source_system", updated.alias("updated"), F.inline(_table_checks()))
    passing = checked.where((F.size("failed") == 0) & F.col("bad_record_id").isNotNull()).groupBy(*keys).agg(
        F.max("updated").alias("last_good"), F.lit(True).alias("found")
    )
    last, good = F.col("last_rejected_update"), F.col("last_good")
    state = F.when(F.col("found").isNull(), "missing").when(last.isNotNull() & (good.isNull() | (last > good)), "stale")
    return rejected.join(passing, keys, "left").select(
        *keys, "rejected_rows", "last_rejected_update", state.otherwise("repaired").alias("state")
    )


def quarantine(canonical: DataFrame, clock: dt.datetime | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows failing each silver table's rules, one row per (row, table), with reasons and JSON.

    The JSON of the raw row is built only for rejected rows. ``carry`` names columns passed
    through unchanged; they must be constant within a file (e.g. the batch a file came in).
    """
    rejected = rejected_rows(canonical, carry)
    raw = F.to_json(F.struct(*[F.col(c) for c in CANONICAL_COLUMNS]), {"ignoreNullFields": "false"})
    return rejected.select(
        "source_system", "rejected_from_table", "bad_record_id",
        run_clock(clock).alias("rejected_timestamp"),
        F.array_join("failed", ", ").alias("error_reason"),
        raw.alias("raw_data"), *carry,
    )


def quality_summary(canonical: DataFrame, silver: Silver) -> DataFrame:
    """Rows passing and failing each of the nine rules, per source (distinct rows per file)."""
    rows = with_reference_flags(checked_in_file(canonical), silver)
    rules = [*row_rules(), *REFERENCE_RULES]
    aggs = [F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(name)).alias(name) for name in rules]]
    per_source = rows.groupBy("source_system").agg(*aggs)
    long = per_source.select(
        "source_system", "__n",
        F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("passed")) for n in rules])),
    )
    return long.select(
        "source_system", "rule", "passed",
        (F.col("__n") - F.col("passed")).alias("failed"),
        ((F.col("__n") - F.col("passed")) / F.col("__n")).cast("double").alias("failed_share"),
    )


def run_metrics(
    canonical: DataFrame,
    start_time: dt.datetime,
    job_name: str = "silver_refresh",
    pipeline_name: str = "visit_fact",
    status: str = "SUCCEEDED",
    error_message: str | None = None,
    end_time: dt.datetime | None = None,
) -> DataFrame:
    """Per source: rows read, failed (NULL visit id), quarantined and processed for one run."""
    rules = all_rules()
    visit_ok = rules["visit_date_not_null"] & rules["doctor_exists"] & rules["hospital_exists"]
    agg = canonical.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("visit_id").isNull()).alias("rows_failed"),
        F.count_if(F.col("visit_id").isNotNull() & ~visit_ok).alias("rows_quarantined"),
    )
    start = F.lit(start_time).cast("timestamp")
    end = run_clock(end_time)
    return agg.select(
        F.lit(job_name).alias("job_name"), F.lit(pipeline_name).alias("pipeline_name"),
        start.alias("start_time"), end.alias("end_time"), F.lit(status).alias("status"),
        "rows_read",
        (F.col("rows_read") - F.col("rows_failed") - F.col("rows_quarantined")).alias("rows_processed"),
        "rows_failed", "rows_quarantined", "source_system",
        F.lit(error_message).cast("string").alias("error_message"),
        (F.unix_micros(end) - F.unix_micros(start)).cast("double").__truediv__(1e6).alias("duration_seconds"),
    )


#: The ids without which a canonical row gives no row of a bronze table.
BRONZE_IDS = {
    "bronze_hospital": ("hospital_id",), "bronze_user": ("owner_id", "doctor_id"), "bronze_pet": ("pet_id",),
    "bronze_visit": ("visit_id",), "bronze_invoice": ("invoice_id",),
}


def table_counts(canonical: DataFrame) -> DataFrame:
    """What each bronze and silver table reads from canonical rows, per source, in one pass.

    Returns job_name, pipeline_name (the table), source_system, rows_read, rows_failed (no id) and
    rows_quarantined (an id, but a rule of the silver table broken). A table that stacks two
    roles reads each row twice.
    """
    sums: dict[str, Column] = {}
    for table, ids in BRONZE_IDS.items():
        missing = sum((F.col(i).isNull().cast("long") for i in ids), F.lit(0))
        sums[f"bronze_refresh.{table}"] = _counted(F.lit(len(ids)), missing, F.lit(0))
    for table, core in CORES.items():
        known = F.col(core.id_col).isNotNull()
        broken = known & ~F.coalesce(core.passes(), F.lit(False))
        sums[f"silver_refresh.{table}"] = _counted(F.lit(1), (~known).cast("long"), broken.cast("long"))
    flat = [F.sum(c[k]).alias(f"{name}.{k}") for name, c in sums.items() for k in ("read", "failed", "quarantined")]
    totals = canonical.groupBy("source_system").agg(*flat)
    rows = [
        F.struct(*[F.lit(part).alias(n) for n, part in zip(("job_name", "pipeline_name"), name.split("."))],
                 *[F.col(f"`{name}.{k}`").alias(f"rows_{k}") for k in ("read", "failed", "quarantined")])
        for name in sums
    ]
    return totals.select("source_system", F.inline(F.array(*rows)))


def _counted(read: Column, failed: Column, quarantined: Column) -> dict[str, Column]:
    return {"read": read.cast("long"), "failed": failed.cast("long"), "quarantined": quarantined.cast("long")}


# (table, foreign key column, referenced table, referenced key)
FOREIGN_KEYS = (
    ("visit_fact", "pet_key", "pet_master", "pet_key"),
    ("visit_fact", "doctor_key", "doctor_master", "doctor_key"),
    ("visit_fact", "hospital_key", "hospital_master", "hospital_key"),
    ("treatment_fact", "visit_key", "visit_fact", "visit_key"),
    ("treatment_fact", "medication_key", "medication_master", "medication_key"),
    ("invoice_fact", "visit_key", "visit_fact", "visit_key"),
    ("pet_master", "owner_key", "owner_master", "owner_key"),
)


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact and foreign key: rows, NULL keys and keys pointing to no dimension row."""
    parts = []
    for table, col, ref, ref_key in FOREIGN_KEYS:
        refs = tables[ref].select(F.col(ref_key).alias("__ref")).withColumn("__hit", F.lit(1))
        j = tables[table].select(F.col(col).alias("__k")).join(refs, F.col("__k") == F.col("__ref"), "left")
        parts.append(
            j.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("__k").isNull()).alias("null_keys"),
                F.count_if(F.col("__k").isNotNull() & F.col("__hit").isNull()).alias("dangling"),
            ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "rows", "null_keys", "dangling")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Operational reports over landed exports: drift, repeats, versions, reconciliation, lateness,
type inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash
from tributary.functions.parse import parse_date, parse_timestamp
from tributary.functions.text import landing_date
from tributary.plans.model import CANONICAL_COLUMNS
from tributary.sources.exports import union_all_by_name


def _melt(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Long form (keep..., column_name, value) of ``columns``; generated per row inside the
    scan, then aggregated map-side, so the long form is never materialised."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(*keep, F.inline(pairs))


def schema_drift_report(exports: Mapping[str, DataFrame], maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Per source and column: first and last landing date of files carrying it, file count,
    whether the source's map lists it, and its canonical name."""
    parts = []
    for source, df in exports.items():
        cols = [c for c in df.columns if c != "landing_file"]
        long = _melt(df, cols, ["landing_file"]).where(F.col("value").isNotNull())
        per_file = long.select("landing_file", "column_name").distinct()
        mapping = maps.get(source, {})
        lookup = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]) if mapping else None
        agg = per_file.groupBy("column_name").agg(
            F.min(landing_date("landing_file")).alias("first_file_date"),
            F.max(landing_date("landing_file")).alias("last_file_date"),
            F.count(F.lit(1)).alias("files"),
        )
        canonical = F.element_at(lookup, F.col("column_name")) if lookup is not None else F.lit(None).cast("string")
        parts.append(
            agg.select(
                F.lit(source).alias("source_system"), "column_name", "first_file_date", "last_file_date", "files",
                canonical.isNotNull().alias("mapped"),
                F.coalesce(canonical, F.col("column_name")).alias("canonical_name"),
            )
        )
    return union_all_by_name(parts)


def duplicate_report(canonical: DataFrame) -> DataFrame:
    """Per source: lines, distinct lines per file, copies in file, distinct content, re-sent
    lines and distinct visits. Content is hashed null-safely, so the distinct counts shuffle
    64-character digests instead of 52 text columns."""
    h = canonical.select(
        "source_system", "file_name", "visit_id", content_hash(list(CANONICAL_COLUMNS)).alias("h")
    )
    per_file = h.groupBy("source_system", "h", "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_content = per_file.groupBy("source_system", "h").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files")
    )
    counts = per_content.groupBy("source_system").agg(
        F.sum("rows").alias("rows"),
        F.sum("files").alias("distinct_in_file"),
        F.count(F.lit(1)).alias("distinct_content"),
    )
    visits = (
        canonical.where(F.col("visit_id").isNotNull()).select("source_system", "visit_id").distinct()
        .groupBy("source_system").agg(F.count(F.lit(1)).alias("distinct_visits"))
    )
    out = counts.join(visits, "source_system", "left")
    return out.select(
        "source_system", F.col("rows").cast("bigint"), F.col("distinct_in_file").cast("bigint"),
        (F.col("rows") - F.col("distinct_in_file")).cast("bigint").alias("copies_in_file"),
        F.col("distinct_content").cast("bigint"),
        (F.col("distinct_in_file") - F.col("distinct_content")).cast("bigint").alias("resent"),
        F.coalesce("distinct_visits", F.lit(0)).cast("bigint").alias("distinct_visits"),
    )


VERSIONED_ENTITIES: dict[str, tuple[str, tuple[str, ...]]] = {
    "owner": (
        "owner_id",
        ("owner_first_name", "owner_last_name", "owner_phone", "owner_email", "owner_address", "owner_city", "owner_state"),
    ),
    "pet": ("pet_id", ("pet_name", "species", "breed", "gender", "birth_date", "weight_kg", "microchip_number")),
    "visit": ("visit_id", tuple(c for c in CANONICAL_COLUMNS if c != "visit_id")),
}


def conflicting_versions(canonical: DataFrame) -> DataFrame:
    """Business ids carrying two or more distinct attribute tuples within a source."""
    ts = parse_timestamp("updated_timestamp")
    parts = []
    for ent, (id_col, attrs) in VERSIONED_ENTITIES.items():
        rows = canonical.where(F.col(id_col).isNotNull()).select(
            "source_system", F.col(id_col).alias("id"), content_hash(list(attrs)).alias("h"), ts.alias("ts")
        )
        per_version = rows.groupBy("source_system", "id", "h").agg(
            F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")
        )
        per_id = per_version.groupBy("source_system", "id").agg(
            F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"),
            F.min("lo").alias("first_seen"), F.max("hi").alias("last_seen"),
        )
        parts.append(per_id.where(F.col("versions") >= 2).select(F.lit(ent).alias("entity"), "*"))
    return union_all_by_name(parts).select(
        "entity", "source_system", "id", "versions", F.col("rows").cast("bigint"), "first_seen", "last_seen"
    )


RECONCILED_ENTITIES = {"hospital": "hospital_id", "pet": "pet_id", "visit": "visit_id", "invoice": "invoice_id"}


def source_reconciliation(canonical: DataFrame, bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Per source and entity: lines landed, lines with a NULL id, rows kept in bronze, repeats."""
    landed = canonical.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("landed"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{e}") for e, c in RECONCILED_ENTITIES.items()],
    )
    long = landed.select(
        "source_system", "landed",
        F.inline(F.array(*[F.struct(F.lit(e).alias("entity"), F.col(f"null_{e}").alias("null_key")) for e in RECONCILED_ENTITIES])),
    )
    kept = union_all_by_name(
        [
            bronze[f"bronze_{e}"].groupBy("source_system").agg(F.count(F.lit(1)).alias("kept")).withColumn("entity", F.lit(e))
            for e in RECONCILED_ENTITIES
        ]
    )
    out = long.join(kept, ["source_system", "entity"], "left")
    k = F.coalesce("kept", F.lit(0))
    return out.select(
        "source_system", "entity", "landed", "null_key", k.alias("kept"),
        (F.col("landed") - F.col("null_key") - k).alias("repeats"),
    )


LAG_BUCKETS = ("0-1", "2-7", "8-30", "31-90", "91+", "unparsed")


def late_arrival_report(exports: Mapping[str, DataFrame], maps: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Per source and lag bucket: lines, and the greatest lag in days from visit to landing."""
    parts = []
    for source, df in exports.items():
        inverse = {v: k for k, v in maps.get(source, {}).items()}
        visit_col = inverse.get("visit_date", "visit_date")
        lag = F.datediff(landing_date("landing_file"), parse_date(visit_col))
        bucket: Column = (
            F.when(lag.isNull(), "unparsed").when(lag <= 1, "0-1").when(lag <= 7, "2-7")
            .when(lag <= 30, "8-30").when(lag <= 90, "31-90").otherwise("91+")
        )
        parts.append(
            df.select(bucket.alias("bucket"), lag.alias("lag"))
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("lines"), F.max("lag").cast("int").alias("max_lag"))
            .select(F.lit(source).alias("source_system"), "bucket", "lines", "max_lag")
        )
    return union_all_by_name(parts)


#: A bit for each candidate type, in the order in which they are tried.
_BIGINT, _DOUBLE, _DATE, _TIMESTAMP = 1, 2, 4, 8


def _ruled_out(v: Column) -> Column:
    """The candidate types that a text is not a value of, added up; most text is told by its first character."""
    every = _BIGINT + _DOUBLE + _DATE + _TIMESTAMP
    day = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    instant = v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    instant = instant & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (
        F.when(~F.substring(v, 1, 1).between("-", "9"), every)
        .when(v.rlike(r"^-?[0-9]+\z"), every - _DOUBLE - F.when(v.try_cast("bigint").isNotNull(), _BIGINT).otherwise(0))
        .when(v.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"), every - _DOUBLE)
        .when(day, every - _DATE)
        .when(instant, every - _TIMESTAMP)
        .otherwise(every)
    )


def csv_type_inference(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Per source and column: the narrowest type all non-NULL values satisfy, and their count.

    Each column has one mergeable aggregate, the types that any of its values rules out, so a
    source is read once and every task sends a single row. The types are tried in one function over
    the array of values: written out for each column, they exceed what the JVM compiles.
    """
    parts = []
    for source, df in exports.items():
        cols = [c for c in df.columns if c != "landing_file"]
        values = F.array(*[F.col(f"`{c}`").cast("string") for c in cols])
        unfit = df.select(F.transform(values, lambda v: F.when(v.isNotNull(), _ruled_out(v))).alias("unfit"))
        each = lambda form: ", ".join(form.format(i) for i in range(len(cols)))
        totals = unfit.select(F.expr(f"array({each('bit_or(unfit[{0}])')})"), F.expr(f"array({each('count(unfit[{0}])')})")).toDF("out", "non_null")
        found = totals.select(F.inline(F.arrays_zip(F.lit(cols), "out", "non_null"))).toDF("column_name", "out", "non_null")
        fits = lambda bit: F.col("out").bitwiseAND(F.lit(bit)) == 0
        inferred = F.when(fits(_BIGINT), "bigint").when(fits(_DOUBLE), "double").when(fits(_DATE), "date").when(fits(_TIMESTAMP), "timestamp")
        parts.append(
            found.select(F.lit(source).alias("source_system"), "column_name", inferred.otherwise("string").alias("inferred_type"), "non_null")
        )
    return union_all_by_name(parts)

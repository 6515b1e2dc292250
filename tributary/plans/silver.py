"""Silver star schema: five dimensions and three facts with BIGINT surrogate keys.

Every table is a function of the canonical rows. For each, the rows are first checked
against the table's rules (so a corrupt later version never displaces a good one), then one
current row per (source_system, business id) is kept: the row with the greatest
updated_timestamp, then the greatest file_name.

"Latest row per key" is an aggregation (``max_by`` over a struct ordering), not a window:
it combines rows map-side before the shuffle, so a key holding a large share of all rows
(a shelter owning thousands of pets, a pet visiting every week) costs one partial row per
map partition instead of one oversized sort partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import surrogate_key
from tributary.functions.parse import parse_date, parse_decimal, parse_timestamp
from tributary.functions.rules import presence_rules, row_rules
from tributary.functions.text import full_name

SILVER_TABLES = (
    "hospital_master",
    "owner_master",
    "pet_master",
    "doctor_master",
    "medication_master",
    "visit_fact",
    "treatment_fact",
    "invoice_fact",
)


def typed_rows(canonical: DataFrame) -> DataFrame:
    """Canonical rows plus the parsed version timestamps used to pick the latest version."""
    return canonical.withColumns(
        {
            "created_ts": parse_timestamp("created_timestamp"),
            "updated_ts": parse_timestamp("updated_timestamp"),
        }
    )


def latest_per_key(rows: DataFrame, keys: list[str], payload: dict[str, Column]) -> DataFrame:
    """One row per key: ``payload`` from the latest row, plus created_at and updated_at.

    Latest = greatest updated_ts (NULL least), then greatest file_name. Rows tying on both are
    ordered by their payload (greatest first, NULL least), so reruns pick the same row.
    created_at is the least created_ts and updated_at the latest row's updated_ts.
    """
    values = F.struct(*[expr.alias(name) for name, expr in payload.items()])
    latest = F.max_by(values, F.struct(F.col("updated_ts"), F.col("file_name"), values))
    agg = rows.groupBy(*keys).agg(
        latest.alias("__latest"),
        F.min("created_ts").alias("created_at"),
        F.max("updated_ts").alias("updated_at"),
    )
    return agg.select(*keys, *[F.col(f"__latest.{n}").alias(n) for n in payload], "created_at", "updated_at")


def link_key(df: DataFrame, candidate: Column, dimension_keys: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Add ``name`` = ``candidate`` when the dimension holds that key, else NULL.

    A left join to the dimension's (unique) key column; the planner broadcasts it when its
    measured size is under the broadcast threshold and shuffles both sides on the key
    otherwise.
    """
    keys = dimension_keys.select(F.col(dim_key).alias("__dim_key"))
    joined = df.withColumn("__cand", candidate).join(keys, F.col("__cand") == F.col("__dim_key"), "left")
    return joined.withColumn(name, F.col("__dim_key")).drop("__cand", "__dim_key")


def _rule(name: str) -> Column:
    return {**row_rules(), **presence_rules()}[name]


@dataclass(frozen=True)
class Core:
    """The per-key part of a silver table: which rows pass, the business id, and the values
    taken from the latest passing row. Links to other tables are added afterwards."""

    id_col: str
    passes: Callable[[], Column]
    payload: Callable[[], dict[str, Column]]


CORES: dict[str, Core] = {
    "hospital_master": Core("hospital_id", lambda: F.col("hospital_id").isNotNull(), lambda: {"hospital_name": F.col("hospital_name")}),
    "owner_master": Core(
        "owner_id",
        lambda: _rule("owner_id_not_null") & _rule("owner_email_valid"),
        lambda: {
            "first_name": F.col("owner_first_name"),
            "last_name": F.col("owner_last_name"),
            "phone": F.col("owner_phone"),
            "email": F.col("owner_email"),
            "address": F.col("owner_address"),
            "city": F.col("owner_city"),
            "state": F.col("owner_state"),
        },
    ),
    "pet_master": Core(
        "pet_id",
        lambda: _rule("pet_id_not_null") & _rule("pet_name_not_null"),
        lambda: {
            "pet_name": F.col("pet_name"),
            "species": F.col("species"),
            "breed": F.col("breed"),
            "gender": F.col("gender"),
            "birth_date": parse_date("birth_date"),
            "weight_kg": parse_decimal("weight_kg", 5, 2),
            "microchip_number": F.col("microchip_number"),
            "owner_id": F.col("owner_id"),
        },
    ),
    "doctor_master": Core(
        "doctor_id",
        lambda: F.col("doctor_id").isNotNull(),
        lambda: {
            "first": F.col("doctor_first_name"),
            "last": F.col("doctor_last_name"),
            "legacy": F.col("physician_name"),
            "specialization": F.col("doctor_specialization"),
        },
    ),
    "medication_master": Core("medication_name", lambda: F.col("medication_name").isNotNull(), lambda: {}),
    "visit_fact": Core(
        "visit_id",
        lambda: F.col("visit_id").isNotNull() & _rule("visit_date_not_null") & _rule("doctor_exists") & _rule("hospital_exists"),
        lambda: {
            "visit_date": parse_date("visit_date"),
            "pet_id": F.col("pet_id"),
            "doctor_id": F.col("doctor_id"),
            "hospital_id": F.col("hospital_id"),
            "appointment_type": F.col("appointment_type"),
            "visit_reason": F.col("visit_reason"),
            "diagnosis_code": F.col("diagnosis_code"),
            "diagnosis_description": F.col("diagnosis_description"),
        },
    ),
    "treatment_fact": Core(
        "treatment_id",
        lambda: F.col("treatment_id").isNotNull() & _rule("medication_exists"),
        lambda: {
            "visit_id": F.col("visit_id"),
            "medication_name": F.col("medication_name"),
            "treatment_name": F.col("treatment_name"),
            "dosage": F.col("dosage"),
        },
    ),
    "invoice_fact": Core(
        "invoice_id",
        lambda: F.col("invoice_id").isNotNull() & _rule("invoice_amount_positive"),
        lambda: {
            "visit_id": F.col("visit_id"),
            "invoice_amount": parse_decimal("invoice_amount", 10, 2),
            "tax_amount": parse_decimal("tax_amount", 10, 2),
            "discount_amount": parse_decimal("discount_amount", 10, 2),
            "payment_method": F.col("payment_method"),
            "payment_status": F.col("payment_status"),
        },
    ),
}


def build_core(rows: DataFrame, name: str) -> DataFrame:
    """One silver table's per-key rows from typed canonical rows (rules before versions)."""
    spec = CORES[name]
    passing = rows.where(spec.passes())
    keys = ["source_system", spec.id_col]
    payload = spec.payload()
    if not payload:
        return passing.groupBy(*keys).agg(
            F.min("created_ts").alias("created_at"), F.max("updated_ts").alias("updated_at")
        )
    return latest_per_key(passing, keys, payload)


def refresh_cores(cores: dict[str, DataFrame], all_rows: DataFrame, new_rows: DataFrame) -> dict[str, DataFrame]:
    """Incremental refresh: rebuild only the keys that new rows touch.

    For each table, the keys present in ``new_rows`` are rebuilt from every retained row of
    those keys (so a late, older version cannot displace a newer one, and an earlier passing
    version survives a failing later one); all other keys keep their stored rows. The result
    equals :func:`build_core` over all rows. Tables absent from ``cores`` are skipped.
    """
    out = {}
    for name, spec in CORES.items():
        if cores.get(name) is None:
            continue
        keys = ["source_system", spec.id_col]
        touched = new_rows.where(F.col(spec.id_col).isNotNull()).select(*keys).distinct()
        rebuilt = build_core(all_rows.join(touched, keys, "left_semi"), name)
        kept = cores[name].join(touched, keys, "left_anti")
        out[name] = kept.unionByName(rebuilt)
    return out


def _key_set(core: DataFrame, id_col: str, name: str) -> DataFrame:
    return core.select(surrogate_key("source_system", id_col).alias(name))


class Silver:
    """The silver tables of one set of canonical rows, built lazily and shared by the marts.

    ``cores`` may supply stored per-key rows (e.g. from an incremental refresh); otherwise they
    are built from ``canonical``. Links between tables are always recomputed from the cores
    with joins on BIGINT keys, so a newly arrived owner links pets that came earlier.
    """

    def __init__(self, canonical: DataFrame | None = None, categories: DataFrame | None = None,
                 cores: dict[str, DataFrame] | None = None):
        self.rows = typed_rows(canonical) if canonical is not None else None
        self.categories = categories
        self._cores = dict(cores or {})

    def core(self, name: str) -> DataFrame:
        if name not in self._cores:
            if self.rows is None:
                raise ValueError(f"no rows or stored core for {name}")
            self._cores[name] = build_core(self.rows, name)
        return self._cores[name]

    def cores(self) -> dict[str, DataFrame]:
        return {name: self.core(name) for name in CORES}

    # -- key sets used for links ------------------------------------------------------
    def key_set(self, name: str, key: str) -> DataFrame:
        """Surrogate keys of one table. From stored cores when given; otherwise straight from
        the passing rows (a hash-aggregated distinct), without the table's latest-version
        aggregation."""
        spec = CORES[name]
        if name in self._cores or self.rows is None:
            return _key_set(self.core(name), spec.id_col, key)
        passing = self.rows.where(spec.passes()).select("source_system", spec.id_col).distinct()
        return _key_set(passing, spec.id_col, key)

    @cached_property
    def owner_keys(self) -> DataFrame:
        return self.key_set("owner_master", "owner_key")

    @cached_property
    def pet_keys(self) -> DataFrame:
        return self.key_set("pet_master", "pet_key")

    @cached_property
    def visit_keys(self) -> DataFrame:
        return self.key_set("visit_fact", "visit_key")

    # -- dimensions -------------------------------------------------------------------
    @cached_property
    def hospital_master(self) -> DataFrame:
        return self.core("hospital_master").select(
            surrogate_key("source_system", "hospital_id").alias("hospital_key"),
            "hospital_id", "hospital_name", "source_system", "created_at", "updated_at",
        )

    @cached_property
    def owner_master(self) -> DataFrame:
        return self.core("owner_master").select(
            surrogate_key("source_system", "owner_id").alias("owner_key"),
            "owner_id", "first_name", "last_name", "phone", "email", "address", "city", "state",
            F.lit(None).cast("string").alias("zip_code"), "source_system", "created_at", "updated_at",
        )

    @cached_property
    def pet_master(self) -> DataFrame:
        cur = self.core("pet_master")
        linked = link_key(cur, surrogate_key("source_system", "owner_id"), self.owner_keys, "owner_key", "owner_key")
        return linked.select(
            surrogate_key("source_system", "pet_id").alias("pet_key"),
            "pet_id", "pet_name", "species", "breed", "gender", "birth_date", "weight_kg",
            "microchip_number", "owner_key", "source_system", "created_at", "updated_at",
        )

    @cached_property
    def doctor_master(self) -> DataFrame:
        return self.core("doctor_master").select(
            surrogate_key("source_system", "doctor_id").alias("doctor_key"),
            "doctor_id",
            F.coalesce(full_name("first", "last"), F.col("legacy")).alias("doctor_name"),
            "specialization", "source_system", "created_at", "updated_at",
        )

    @cached_property
    def medication_master(self) -> DataFrame:
        return self.core("medication_master").select(
            surrogate_key("source_system", "medication_name").alias("medication_key"),
            F.col("medication_name").alias("medication_id"),
            "medication_name", "source_system", "created_at", "updated_at",
        )

    # -- facts ------------------------------------------------------------------------
    @cached_property
    def visit_fact(self) -> DataFrame:
        cur = self.core("visit_fact")
        linked = link_key(cur, surrogate_key("source_system", "pet_id"), self.pet_keys, "pet_key", "pet_key")
        return linked.select(
            surrogate_key("source_system", "visit_id").alias("visit_key"),
            "visit_id", "visit_date", "pet_key",
            surrogate_key("source_system", "doctor_id").alias("doctor_key"),
            surrogate_key("source_system", "hospital_id").alias("hospital_key"),
            "appointment_type", "visit_reason", "diagnosis_code", "diagnosis_description",
            "source_system", "created_at", "updated_at",
        )

    @cached_property
    def treatment_fact(self) -> DataFrame:
        cur = self.core("treatment_fact")
        linked = link_key(cur, surrogate_key("source_system", "visit_id"), self.visit_keys, "visit_key", "visit_key")
        if self.categories is not None:
            # one category per name (the lookup promises unique names; min keeps it total)
            cats = self.categories.groupBy(F.col("treatment_name").alias("cat_name")).agg(
                F.min("treatment_category").alias("treatment_category")
            )
            linked = linked.join(cats, F.col("treatment_name") == F.col("cat_name"), "left").drop("cat_name")
        else:
            linked = linked.withColumn("treatment_category", F.lit(None).cast("string"))
        return linked.select(
            surrogate_key("source_system", "treatment_id").alias("treatment_key"),
            "treatment_id", "visit_key",
            surrogate_key("source_system", "medication_name").alias("medication_key"),
            "treatment_name", "treatment_category", "source_system", "dosage",
            F.lit(None).cast("string").alias("frequency"), "created_at",
        )

    @cached_property
    def invoice_fact(self) -> DataFrame:
        cur = self.core("invoice_fact")
        linked = link_key(cur, surrogate_key("source_system", "visit_id"), self.visit_keys, "visit_key", "visit_key")
        return linked.select(
            surrogate_key("source_system", "invoice_id").alias("invoice_key"),
            "invoice_id", "visit_key", "invoice_amount", "tax_amount", "discount_amount",
            "payment_method", "payment_status", "source_system", "created_at",
        )

    def table(self, name: str) -> DataFrame:
        if name not in SILVER_TABLES:
            raise ValueError(f"unknown silver table {name!r}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in SILVER_TABLES}


class StoredSilver:
    """Silver tables already materialised (e.g. read from the lake), for the gold marts."""

    def __init__(self, tables: dict[str, DataFrame]):
        missing = set(SILVER_TABLES) - set(tables)
        if missing:
            raise ValueError(f"missing silver tables: {sorted(missing)}")
        for name, df in tables.items():
            setattr(self, name, df)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SILVER_TABLES}

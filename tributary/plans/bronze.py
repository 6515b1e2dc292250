"""Bronze entities: the canonical rows reshaped into five typed entity tables.

Each bronze table keeps one row per distinct (entity columns, source_system, file_name):
a line repeated within a file collapses, the same line in two files stays twice, and two
versions of one id both stay (uniqueness is enforced in silver). Rows with a NULL entity id
are dropped. Because the de-duplication key contains the file name and a file is never split
across micro-batches, per-batch de-duplication in the incremental refresh equals this
whole-table result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.operators.columns import conform_to_schema
from tributary.operators.lineage import run_clock, utc_date, with_record_hash
from tributary.operators.rows import dedup_content, require_keys, stack_roles
from tributary.plans.model import ENTITIES, LINEAGE_COLUMNS, WIDE_COLUMNS, entity

BRONZE_TABLES: dict[str, str] = {f"bronze_{name}": name for name in ENTITIES}

BRONZE_COMMENTS: dict[str, str] = {
    "bronze_hospital": "Distinct hospital records per landed file across all enabled sources",
    "bronze_user": "Owners and doctors of every export row, stacked into one user entity",
    "bronze_pet": "Distinct pet records per landed file; owner id as user_id, weight as double",
    "bronze_visit": "Distinct visit records per landed file with diagnosis and treatment inline",
    "bronze_invoice": "Distinct invoice records per landed file with decimal money",
}


def stamp_wide(canonical: DataFrame, clock: dt.datetime | None = None) -> DataFrame:
    """The wide row with lineage: canonical fields, then source_system, ingest_date,
    ingest_timestamp, file_name, and the row hash over all of them."""
    ts = run_clock(clock)
    wide = canonical.select(
        *[F.col(c) for c in WIDE_COLUMNS],
        F.col("source_system"),
        utc_date(ts).alias("ingest_date"),
        ts.alias("ingest_timestamp"),
        F.col("file_name"),
    )
    return with_record_hash(wide)


def extract_entity(stamped: DataFrame, entity_name: str, strict: bool = False) -> DataFrame:
    """Reshape, type, key-filter and de-duplicate stamped wide rows into one entity.

    ``entity_name`` is one of hospital, user, pet, visit, invoice; anything else raises
    ``ValueError``. Output: the entity's columns, then the lineage columns.
    """
    ent = entity(entity_name)
    lineage = list(LINEAGE_COLUMNS)
    if ent.name == "user":
        shaped = stack_roles(stamped, carry=["hospital_id", *lineage])
    elif ent.renames:
        shaped = stamped.withColumnsRenamed(ent.renames)
    else:
        shaped = stamped
    typed = conform_to_schema(shaped, ent.columns, strict, keep=lineage)
    kept = require_keys(typed, ent.keys)
    return dedup_content(kept, ignore=("ingest_timestamp", "record_hash"))


def bronze_tables(canonical: DataFrame, clock: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All five bronze tables from one set of canonical rows."""
    stamped = stamp_wide(canonical, clock)
    return {table: extract_entity(stamped, name) for table, name in BRONZE_TABLES.items()}

"""Row-level operators: key filters, content de-duplication, role stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-NULL ('' counts as present).

    An empty key list returns the input untouched. The filter is a plain conjunction, so
    Catalyst pushes it through projections and unions into the scans.
    """
    if not keys:
        return df
    cond: Column | None = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def dedup_content(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row per distinct combination of all columns except ``ignore``; NULLs compare equal.

    Without ignored columns this is ``distinct()`` (hash aggregate with map-side partial
    aggregation, so a value repeated millions of times is collapsed before the shuffle).
    Ignored columns are carried from one surviving row, chosen deterministically as the least
    struct of their values, so reruns give the same survivor.
    """
    if not ignore:
        return df.distinct()
    keys = [c for c in df.columns if c not in set(ignore)]
    survivor = F.min(F.struct(*[F.col(c) for c in ignore])).alias("__survivor")
    out = df.groupBy(*keys).agg(survivor)
    return out.select(*[F.col(c) if c in keys else F.col(f"__survivor.{c}").alias(c) for c in df.columns])


OWNER_FIELDS = {
    "first_name": "owner_first_name",
    "last_name": "owner_last_name",
    "gender": "owner_gender",
    "dob": "owner_dob",
    "email": "owner_email",
    "phone": "owner_phone",
    "address": "owner_address",
    "city": "owner_city",
    "state": "owner_state",
}
DOCTOR_FIELDS = {
    "first_name": "doctor_first_name",
    "last_name": "doctor_last_name",
    "gender": "doctor_gender",
    "dob": "doctor_dob",
    "email": "doctor_email",
    "phone": "doctor_phone",
    "address": "doctor_address",
    "city": "doctor_city",
    "state": "doctor_state",
}
USER_FIELDS = ("first_name", "last_name", "gender", "dob", "email", "phone", "address", "city", "state")


def stack_roles(df: DataFrame, carry: Sequence[str] = ("hospital_id", "source_system", "file_name")) -> DataFrame:
    """Turn each wide row into an OWNER row and a DOCTOR row with shared user column names.

    One scan and one generator (``inline`` of a two-element array of structs) instead of two
    projections and a union, so the input is read once. Output: user_id, user_type, the user
    fields, specialization (NULL for owners), then the ``carry`` columns.
    """
    present = set(df.columns)

    def field(src: str) -> Column:
        return F.col(src) if src in present else F.lit(None).cast("string")

    def role(kind: str, id_col: str, fields: dict[str, str], spec: Column) -> Column:
        return F.struct(
            field(id_col).alias("user_id"),
            F.lit(kind).alias("user_type"),
            *[field(fields[f]).alias(f) for f in USER_FIELDS],
            spec.alias("specialization"),
            *[field(c).alias(c) for c in carry],
        )

    owner = role("OWNER", "owner_id", OWNER_FIELDS, F.lit(None).cast("string"))
    doctor = role("DOCTOR", "doctor_id", DOCTOR_FIELDS, field("doctor_specialization"))
    return df.select(F.inline(F.array(owner, doctor)))

"""Named data-quality rules as boolean column expressions.

A rule passes only when its expression is TRUE; NULL counts as a failure. All rules are
built-in expressions, so checking them stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.parse import parse_date, parse_decimal


def _passes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def row_rules() -> dict[str, Column]:
    """The row rules, in reporting order, over canonical (text) rows."""
    return {
        "pet_name_not_null": F.col("pet_name").isNotNull(),
        "visit_date_not_null": parse_date("visit_date").isNotNull(),
        "pet_id_not_null": F.col("pet_id").isNotNull(),
        "owner_id_not_null": F.col("owner_id").isNotNull(),
        "invoice_amount_positive": _passes(parse_decimal("invoice_amount") > 0),
        "owner_email_valid": F.col("owner_email").isNull() | F.col("owner_email").contains("@"),
    }


def presence_rules() -> dict[str, Column]:
    """Referential rules in their simplest form: the referenced id is present.

    Silver dimensions are built from the same canonical rows, holding every non-NULL id of
    their source, so within one build "exists in the dimension" equals "is non-NULL". The
    join form, for checking against dimensions built elsewhere, is
    :func:`tributary.plans.quality.expect_references`.
    """
    return {
        "doctor_exists": F.col("doctor_id").isNotNull(),
        "hospital_exists": F.col("hospital_id").isNotNull(),
        "medication_exists": F.col("medication_name").isNotNull(),
    }


# Rules guarding each silver table, in order, and the id that names a rejected row.
SILVER_TABLE_RULES: dict[str, tuple[str, tuple[str, ...]]] = {
    "pet_master": ("pet_id", ("pet_id_not_null", "pet_name_not_null")),
    "owner_master": ("owner_id", ("owner_id_not_null", "owner_email_valid")),
    "visit_fact": ("visit_id", ("visit_date_not_null", "doctor_exists", "hospital_exists")),
    "treatment_fact": ("treatment_id", ("medication_exists",)),
    "invoice_fact": ("invoice_id", ("invoice_amount_positive",)),
}


def all_rules() -> dict[str, Column]:
    return {**row_rules(), **presence_rules()}


def failed_rules(rules: dict[str, Column]) -> Column:
    """ARRAY<STRING> of the names of failing rules, in the given order (empty if none fail)."""
    return F.filter(
        F.array(*[F.when(~_passes(expr), F.lit(name)) for name, expr in rules.items()]),
        lambda x: x.isNotNull(),
    )

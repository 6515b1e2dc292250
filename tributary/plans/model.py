"""The clinic data model: canonical wide columns and entity schemas.

Every clinic system exports one wide row per visit. After renaming, each row carries the 52
canonical fields below, in this order, all as text. Two fields appear only in some files and
keep their own names: ``physician_name`` (a legacy single doctor name) and ``visit_reason``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    StringType,
    TimestampType,
)

# The 52 canonical export fields, in canonical order.
CANONICAL_COLUMNS: tuple[str, ...] = (
    "visit_id", "visit_date",
    "hospital_id", "hospital_name", "hospital_address", "hospital_phone", "hospital_email",
    "pet_id", "pet_name", "species", "breed", "gender", "birth_date", "weight_kg", "microchip_number",
    "owner_id", "owner_first_name", "owner_last_name", "owner_gender", "owner_dob", "owner_phone",
    "owner_email", "owner_address", "owner_city", "owner_state",
    "doctor_id", "doctor_first_name", "doctor_last_name", "doctor_gender", "doctor_dob", "doctor_phone",
    "doctor_email", "doctor_address", "doctor_city", "doctor_state", "doctor_specialization",
    "appointment_type", "diagnosis_code", "diagnosis_description",
    "treatment_id", "treatment_name", "medication_name", "dosage",
    "invoice_id", "invoice_amount", "tax_amount", "discount_amount", "payment_method",
    "payment_status", "insurance_provider",
    "created_timestamp", "updated_timestamp",
)

# Fields some files carry beyond the canonical map; they keep their own names.
EXTRA_COLUMNS: tuple[str, ...] = ("physician_name", "visit_reason")

WIDE_COLUMNS: tuple[str, ...] = CANONICAL_COLUMNS + EXTRA_COLUMNS

STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)


@dataclass(frozen=True)
class Entity:
    """A bronze entity: its typed columns, in order, and its key columns."""

    name: str
    columns: tuple[tuple[str, DataType], ...]
    keys: tuple[str, ...]
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]


def _s(*names: str) -> tuple[tuple[str, DataType], ...]:
    return tuple((n, STRING) for n in names)


HOSPITAL = Entity(
    "hospital",
    _s("hospital_id", "hospital_name", "hospital_address", "hospital_phone", "hospital_email"),
    ("hospital_id",),
)

USER = Entity(
    "user",
    _s("user_id", "user_type", "first_name", "last_name", "gender")
    + (("dob", DATE),)
    + _s("email", "phone", "address", "city", "state", "specialization", "license_number", "hospital_id"),
    ("user_id",),
)

PET = Entity(
    "pet",
    _s("pet_id", "user_id", "hospital_id", "pet_name", "species", "breed", "gender")
    + (("birth_date", DATE), ("weight", DOUBLE))
    + _s("microchip_number"),
    ("pet_id",),
    renames={"owner_id": "user_id", "weight_kg": "weight"},
)

VISIT = Entity(
    "visit",
    _s("visit_id", "pet_id", "doctor_id", "hospital_id")
    + (("visit_date", DATE), ("visit_time", TIMESTAMP))
    + _s(
        "appointment_type", "diagnosis_code", "diagnosis_description", "treatment_notes",
        "visit_status", "treatment_id", "treatment_name", "medication_name", "dosage",
    ),
    ("visit_id",),
)

INVOICE = Entity(
    "invoice",
    _s("invoice_id", "visit_id", "hospital_id")
    + (
        ("invoice_date", DATE),
        ("invoice_amount", MONEY),
        ("tax_amount", MONEY),
        ("discount_amount", MONEY),
        ("net_amount", MONEY),
    )
    + _s("payment_method", "payment_status", "insurance_provider"),
    ("invoice_id",),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (HOSPITAL, USER, PET, VISIT, INVOICE)}

# Lineage columns every bronze table ends with, in this order.
LINEAGE_COLUMNS: tuple[str, ...] = ("source_system", "ingest_date", "ingest_timestamp", "file_name", "record_hash")


def entity(name: str) -> Entity:
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None

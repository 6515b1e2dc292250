"""Parsing of export text into typed values.

Exports carry every field as text. Parsing never fails a job by default: text that does not
parse becomes NULL (``strict=True`` raises instead), so one bad line cannot stop a refresh
while ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType

# yyyy-MM-dd, optionally followed by a time part
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T].*)?$"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail_on_bad(text: Column, parsed: Column, what: str) -> Column:
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), text))
    )


def parse_date(c: Column | str, strict: bool = False) -> Column:
    """DATE from ``yyyy-MM-dd`` text, with or without a trailing time; NULL if unparseable."""
    text = _col(c)
    parsed = F.when(text.rlike(_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return _fail_on_bad(text, parsed, "date") if strict else parsed


def parse_timestamp(c: Column | str, strict: bool = False) -> Column:
    """TIMESTAMP from ``yyyy-MM-dd HH:mm:ss`` (or bare ``yyyy-MM-dd``) text; NULL if unparseable."""
    text = _col(c)
    parsed = F.coalesce(
        F.try_to_timestamp(text, F.lit(_TIMESTAMP_FORMAT)),
        F.when(F.length(text) == 10, F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))),
    )
    return _fail_on_bad(text, parsed, "timestamp") if strict else parsed


def parse_as(c: Column | str, dtype: DataType, strict: bool = False) -> Column:
    """Convert text to ``dtype``; dates and timestamps use the export formats."""
    text = _col(c)
    name = dtype.simpleString()
    if name == "date":
        return parse_date(text, strict)
    if name == "timestamp":
        return parse_timestamp(text, strict)
    if name == "string":
        return text.cast("string")
    parsed = text.try_cast(dtype)
    return _fail_on_bad(text, parsed, name) if strict else parsed


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """DECIMAL(p, s) from text, rounding half up; a thousands comma or overflow gives NULL."""
    return _col(c).try_cast(DecimalType(precision, scale))


def parse_double(c: Column | str) -> Column:
    return _col(c).try_cast(DoubleType())

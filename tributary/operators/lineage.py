"""Lineage stamps: where a row came from, when it was taken, and what it contains."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.keys import content_hash, record_hash


def run_clock(clock: dt.datetime | None = None) -> Column:
    """The run's clock: a fixed instant if given (for reproducible runs), else now.

    ``current_timestamp()`` is evaluated once per query, so every row of a run shares it.
    """
    if clock is None:
        return F.current_timestamp()
    return F.lit(clock).cast("timestamp")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def with_ingest_metadata(
    df: DataFrame,
    source_system: str,
    file_name: Column,
    clock: dt.datetime | None = None,
    order: Sequence[str] = ("source_system", "file_name", "ingest_timestamp", "ingest_date"),
) -> DataFrame:
    """Add source_system, file_name, ingest_timestamp and ingest_date (UTC) to every row."""
    ts = run_clock(clock)
    stamps = {
        "source_system": F.lit(source_system),
        "file_name": file_name,
        "ingest_timestamp": ts,
        "ingest_date": utc_date(ts),
    }
    base = [c for c in df.columns if c not in stamps]
    return df.select(*base, *[stamps[c].alias(c) for c in order])


def with_record_hash(df: DataFrame, name: str = "record_hash", exclude: Sequence[str] = ()) -> DataFrame:
    """Append the bronze row hash over every other column in column order (NULLs skipped)."""
    cols = [c for c in df.columns if c != name and c not in set(exclude)]
    return df.withColumn(name, record_hash(cols))


def with_content_hash(df: DataFrame, cols: Sequence[str], name: str = "content_hash") -> DataFrame:
    """Append a null-safe, position-aware hash of ``cols``."""
    return df.withColumn(name, content_hash(list(cols)))

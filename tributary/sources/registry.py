"""Source registry and column dialects.

Both are small configuration tables (one row per source, one row per source column), so they
are read to the driver once and drive the plan; no data row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Source:
    name: str
    path: str
    source_system: str


def load_sources(registry: DataFrame) -> dict[str, tuple[Source, bool]]:
    """All registered sources with their enabled flag; a NULL flag counts as disabled."""
    out: dict[str, tuple[Source, bool]] = {}
    for r in registry.select("source_name", "enabled", "path", "source_system").collect():
        out[r["source_name"]] = (Source(r["source_name"], r["path"], r["source_system"]), r["enabled"] is True)
    return out


def enabled_sources(registry: DataFrame, names: Iterable[str] | None = None) -> list[Source]:
    """The sources to load: the named ones, or every enabled one.

    Raises ``ValueError`` for an unknown or disabled named source, or when none is enabled.
    """
    known = load_sources(registry)
    if names is not None:
        chosen = []
        for n in names:
            if n not in known:
                raise ValueError(f"unknown source {n!r}")
            src, on = known[n]
            if not on:
                raise ValueError(f"source {n!r} is disabled")
            chosen.append(src)
        if not chosen:
            raise ValueError("no source requested")
        return chosen
    chosen = sorted((s for s, on in known.values() if on), key=lambda s: s.name)
    if not chosen:
        raise ValueError("no enabled source")
    return chosen


def dialect_maps(dialect: DataFrame) -> dict[str, dict[str, str]]:
    """Per source, the map from its column names to canonical names."""
    maps: dict[str, dict[str, str]] = {}
    rows = dialect.select("source_name", "source_column", "canonical_column", "position").distinct().collect()
    for r in sorted(rows, key=lambda r: (r["source_name"], r["position"])):
        maps.setdefault(r["source_name"], {})[r["source_column"]] = r["canonical_column"]
    return maps


def dialect_order(dialect: DataFrame, source_name: str) -> list[str]:
    """A source's own column names in canonical order."""
    rows = (
        dialect.where(dialect.source_name == source_name)
        .select("source_column", "position")
        .distinct()
        .collect()
    )
    return [r["source_column"] for r in sorted(rows, key=lambda r: r["position"])]

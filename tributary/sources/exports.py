"""Export tables and the canonical row set built from them.

Each clinic system exports one wide row per visit in its own column dialect. Tables of
landed rows (one per source, ``<source>_export``, with the ``landing_file`` each line came
in) are the batch input; CSV files landed under ``raw/<source>/<date>/`` are the streaming
input (see :mod:`tributary.sources.csv_files`). Both yield the same canonical rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import file_base_name
from tributary.operators.columns import rename_by_mapping
from tributary.plans.model import WIDE_COLUMNS
from tributary.sources.registry import Source, dialect_maps, enabled_sources, load_sources


@dataclass
class Tables:
    """The input tables of one folder of Parquet tables (``<folder>/<name>.parquet``)."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def registry(self) -> DataFrame:
        return self.table("source_registry")

    @property
    def dialect(self) -> DataFrame:
        return self.table("dialect_columns")

    def export(self, source_name: str) -> DataFrame:
        return self.table(f"{source_name}_export")

    def sources(self, names: Iterable[str] | None = None) -> list[Source]:
        return enabled_sources(self.registry, names)

    def maps(self) -> dict[str, dict[str, str]]:
        return dialect_maps(self.dialect)

    def export_names(self) -> list[str]:
        """Registered sources (enabled or not) that have an export table in the folder."""
        names = []
        for name in sorted(load_sources(self.registry)):
            try:
                self.export(name)
            except AnalysisException:  # no export table for this source
                continue
            names.append(name)
        return names


def union_all_by_name(frames: list[DataFrame]) -> DataFrame:
    """N-way bag union aligned by column name, NULL-filling absent columns."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def canonicalize(df: DataFrame, source: Source, mapping: Mapping[str, str], file_col: str = "landing_file") -> DataFrame:
    """One source's rows renamed to canonical names, stamped with source_system and file_name."""
    renamed = rename_by_mapping(df, mapping)
    return renamed.withColumns(
        {"source_system": F.lit(source.source_system), "file_name": file_base_name(F.col(file_col))}
    )


def canonical_rows(
    tables: Tables, sources: Iterable[str] | None = None, keep_unlisted: bool = False
) -> DataFrame:
    """Canonical rows of the chosen (default: all enabled) sources' export tables.

    Columns: the 52 canonical fields, ``physician_name``, ``visit_reason`` (NULL where a source
    lacks them), any other unmapped column if ``keep_unlisted``, then ``landing_file``,
    ``source_system`` and ``file_name``. Copies and versions are kept.
    """
    maps = tables.maps()
    frames = [canonicalize(tables.export(s.name), s, maps.get(s.name, {})) for s in tables.sources(sources)]
    merged = union_all_by_name(frames)
    tail = ["landing_file", "source_system", "file_name"]
    present = set(merged.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in WIDE_COLUMNS]
    if keep_unlisted:
        cols += [F.col(c) for c in merged.columns if c not in set(WIDE_COLUMNS) | set(tail)]
    return merged.select(*cols, *[F.col(c) for c in tail])

"""Column-shape operators: positional de-duplication, dialect renames, schema conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tributary.functions.parse import parse_as


def _rename_positional(df: DataFrame, target_of) -> DataFrame:
    """Give column i the name ``target_of(name_i)``; the leftmost column keeps a repeated name.

    Works by position, so it is exact even when the input already has repeated names
    (which name-based selection cannot address). It is one projection: no data moves.
    """
    names = df.columns
    staged = df.toDF(*[f"__c{i}" for i in range(len(names))])
    seen: set[str] = set()
    out = []
    for i, name in enumerate(names):
        target = target_of(name)
        if target in seen:
            continue
        seen.add(target)
        out.append(F.col(f"__c{i}").alias(target))
    return staged.select(*out)


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name, by position, in first-appearance order."""
    return _rename_positional(df, lambda n: n)


def rename_by_mapping(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename dialect columns to canonical names; unmapped columns keep their names.

    Names match exactly (case-sensitive). When two columns would get one name, the leftmost
    keeps it and the later one is dropped. An empty mapping leaves names unchanged.
    """
    return _rename_positional(df, lambda n: mapping.get(n, n))


def to_source_dialect(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Inverse of :func:`rename_by_mapping`: canonical names back to a source's own names."""
    inverse = {canonical: own for own, canonical in mapping.items()}
    return _rename_positional(df, lambda n: inverse.get(n, n))


def conform_to_schema(
    df: DataFrame,
    schema: Sequence[tuple[str, DataType]],
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Force rows into a declared schema.

    Declared columns present in ``df`` are converted from text (unparseable values become NULL
    unless ``strict``), absent ones are added as typed NULL, others are dropped, and the
    declared order is applied. Columns named in ``keep`` follow unchanged. One projection,
    evaluated inside whole-stage codegen.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in schema:
        if name in present:
            cols.append(parse_as(F.col(name), dtype, strict).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *[F.col(c) for c in keep])

"""Shared steps of the corpus operators: cut lineage, check sizes, number rows without hot tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import shared_root

#: Words are maximal runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: A hash of 64 bits is cut into this many slices, so that no task numbers a whole group.
SLICE_BITS = 12


def pin(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's shared checkpoint folder."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def small_side(pinned: DataFrame, rows: int = 500_000) -> DataFrame:
    """A pinned, narrow table, hinted for broadcast only if it has at most ``rows`` rows."""
    return F.broadcast(pinned) if pinned.count() <= rows else pinned


def same(left: Column, right: Column) -> Column:
    """Join condition under which NULL equals NULL."""
    return left.eqNullSafe(right)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_key(name: str = "text") -> Column:
    """128-bit identity of a text; NULL counts as the empty text."""
    return F.unhex(F.md5(text_or_empty(name)))


def slice_of(spread: Column) -> Column:
    """The slice of a 64-bit hash; slices follow the order of the hashes."""
    return F.shiftright(spread, 64 - SLICE_BITS).cast("int")


def sum_before(totals: DataFrame, group: Sequence[str], value: str, name: str) -> DataFrame:
    """Adds to a table of one row per group and ``slice`` what its earlier slices sum up to."""
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn(name, F.coalesce(F.sum(value).over(earlier), F.lit(0)))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores appended until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name

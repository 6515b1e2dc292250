"""Mix sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import WORD, pin, same, slice_of, small_side, sum_before, text_or_empty


def word_count(text: str = "text") -> Column:
    """Words of a text, the unit in which sources are weighed; NULL has none."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def cycled_weights(weights: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Weights dealt to the sources in code point order, NULL last, starting over at the end."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def source_targets(totals: DataFrame, weight: Column, share: float, passes: int) -> DataFrame:
    """Words that each source gives to the mix.

    ``totals`` has a row per source, with ``source_size``. At virtual time v a source of
    weight w has been served w * v words, but never more than ``passes`` times its size. The
    budget is spent at the largest v that any set of exhausted sources allows; the windows
    below run over one row per source.
    """
    limit, rate = F.col("limit"), F.col("weight")
    by_end = Window.orderBy(F.try_divide(limit, rate), F.col("source").asc_nulls_last())
    ended = F.coalesce(F.sum("limit").over(by_end.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    active = F.sum("weight").over(by_end.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (
        totals.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * passes)
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("end_time", F.max(F.try_divide(F.col("budget") - ended, active)).over(everything))
        .withColumn("target", F.least(rate * F.col("end_time"), limit.cast("double")))
        .select("source", "source_size", "weight", "target")
    )


def schedule(
    docs: DataFrame,
    size: Column | None = None,
    weight: Column | None = None,
    share: float = 1.0,
    passes: int = 3,
    seed: int = 7,
) -> DataFrame:
    """Every document with its place in a mix of the sources.

    Documents of a source are shuffled by a hash. A document's virtual finish time is the
    source's cumulative size up to and with it, divided by the source's weight; the mix takes
    whatever finishes before the budget (``share`` of all sizes) is spent, and a document that is
    half done by then, so that a source misses its target by half a document at most. A source that runs
    dry starts over, at most ``passes`` times in all; what it can't give goes to the others by
    weight. Adds size, source_size, weight, target, ``served`` (cumulative size) and ``copies``
    (how often the mix takes the document, from 0 to ``passes``).

    Needs doc_id, source and whatever ``size`` reads. NULL sources form one source, NULL texts
    have size 0, repeated rows count one by one, an empty table gives an empty table. Columns of
    the input that bear one of the added names are replaced.
    """
    added = ["size", "source_size", "weight", "target", "served", "copies", "slice", "spread", "before"]
    sized = docs.withColumn("size", word_count() if size is None else size)
    sized = sized.drop(*(c for c in docs.columns if c in added and c != "size"))
    rows = sized.withColumn("spread", F.xxhash64(F.lit(seed), "doc_id", "size"))
    rows = rows.withColumn("slice", slice_of(F.col("spread")))
    histogram = pin(rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")))
    totals = histogram.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(totals, cycled_weights() if weight is None else weight, share, passes)
    plan = sum_before(histogram, ["source"], "slice_size", "before").alias("p")
    plan = plan.join(targets.alias("t"), same(F.col("p.source"), F.col("t.source")))
    plan = plan.select(
        F.col("p.source").alias("plan_source"), F.col("slice").alias("plan_slice"),
        "before", "source_size", "weight", "target",
    )
    placed = rows.join(
        small_side(pin(plan)),
        same(F.col("source"), F.col("plan_source")) & (F.col("slice") == F.col("plan_slice")),
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("spread", "doc_id", "size")
    served = F.col("before") + F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    room = F.col("target") - F.col("served") + F.col("size") / 2
    full_turns = F.floor(F.try_divide(room, F.col("source_size")) + 1e-9)
    copies = F.greatest(F.lit(0), F.least(F.lit(passes), F.coalesce(full_turns, F.lit(0)) + 1))
    return (
        placed.withColumn("served", served)
        .withColumn("copies", copies.cast("int"))
        .drop("plan_source", "plan_slice", "before", "slice", "spread")
    )


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: taken documents, repeats included, in order of virtual finish time.

    ``settings`` go to :func:`schedule`. The result has the columns of ``docs`` alone. Files
    written from it follow one another in the order of the mix.
    """
    wrapped = docs.select("doc_id", "source", word_count().alias("size"), F.struct("*").alias("row"))
    taken = schedule(wrapped, size=F.col("size"), **settings).where("copies > 0")
    turns = taken.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    finish = (F.col("turn") * F.col("source_size") + F.col("served")) / F.col("weight")
    ordered = turns.withColumn("finish", finish).repartitionByRange("finish", "doc_id")
    return ordered.sortWithinPartitions("finish", "doc_id").select("row.*")

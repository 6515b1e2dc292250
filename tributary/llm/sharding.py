"""Deal indivisible groups of rows into shards of near-equal size: best-fit-decreasing packing."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import pin, slice_of, small_side, sum_before, text_key

#: Groups that one task packs.
POOL_GROUPS = 100_000


def best_fit_decreasing(sizes: Iterable[int], capacities: list[float]) -> list[int]:
    """The bin of each size: the tightest that still holds it, or else the emptiest.

    Takes sizes in falling order. Bins are kept sorted by what they have left, so that a
    binary search finds the tightest fit.
    """
    left = sorted((room, k) for k, room in enumerate(capacities))
    bins = []
    for size in sizes:
        at = bisect_left(left, (size, -1))
        room, k = left.pop(at if at < len(left) else -1)
        insort(left, (room - size, k))
        bins.append(k)
    return bins


def open_as_needed(sizes: Iterable[int], capacity: int) -> list[int]:
    """The bin of each size, as above, but a bin is opened whenever none has room left."""
    left: list[tuple[int, int]] = []
    bins, count = [], 0
    for size in sizes:
        at = bisect_left(left, (size, -1))
        if at < len(left):
            room, k = left.pop(at)
        else:
            room, k = capacity, count
            count += 1
        insort(left, (room - size, k))
        bins.append(k)
    return bins


def level_capacities(loads: list[float], more: float) -> list[float]:
    """Room of each bin if ``more`` is poured in and evens them out as far as it can."""
    level, below = 0.0, sorted(loads)
    for k, load in enumerate(below, 1):
        poured = (more + sum(below[:k])) / k
        if k == len(below) or poured <= below[k]:
            level = poured
            break
    return [max(0.0, level - load) for load in loads]


def _pack_pools(groups: DataFrame, room: list[float], total: float) -> DataFrame:
    """Packs each pool of groups on its own, into its share of every shard's room."""

    def pack(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["group_size", "group"], ascending=[False, True])
        part = float(pool["group_size"].sum()) / total
        turn = int(pool["pool"].iloc[0]) % len(room)  # rounding leftovers fall on another shard each time
        order = [*range(turn, len(room)), *range(turn)]
        bins = best_fit_decreasing(pool["group_size"], [room[k] * part for k in order])
        return pd.DataFrame({"group": pool["group"], "shard": [order[k] for k in bins]})

    return groups.groupBy("pool").applyInPandas(pack, "group binary, shard int")


def _fill_shards(groups: DataFrame, capacity: int) -> DataFrame:
    """Packs each pool of groups into bins of ``capacity``, then the bins of all pools into shards."""

    def pack(pool: pd.DataFrame) -> pd.DataFrame:
        pool = pool.sort_values(["group_size", "group"], ascending=[False, True])
        return pool.assign(bin=open_as_needed(pool["group_size"], capacity))[["group", "group_size", "pool", "bin"]]

    packed = pin(groups.groupBy("pool").applyInPandas(pack, "group binary, group_size long, pool long, bin int"))
    bins = packed.groupBy("pool", "bin").agg(F.sum("group_size").alias("load")).orderBy(F.desc("load"), "pool", "bin").collect()
    shards = open_as_needed((b.load for b in bins), capacity)
    placed = groups.sparkSession.createDataFrame([(b.pool, b.bin, k) for b, k in zip(bins, shards)], "pool long, bin int, shard int")
    return packed.join(placed, ["pool", "bin"]).select("group", "shard")


def assign_shards(rows: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """The shard of every group, for rows with ``group`` (binary, no NULL) and ``size``.

    Give the number of ``shards``, or the ``capacity`` of one. With a capacity, shards are opened
    as needed, and only a single group that is larger itself exceeds it. Groups are never split.

    With a number of shards, those too large for a pool's share of a shard are packed
    first, all together; there are at most 4 for each shard and pool. The others are packed in
    pools of some 100,000 groups, each of which fills its share of every shard, so that no task
    sees all groups. No rows give no shards.
    """
    groups = pin(rows.groupBy("group").agg(F.sum("size").alias("group_size")))
    count, total = groups.agg(F.count("*"), F.coalesce(F.sum("group_size"), F.lit(0))).first()
    pools = max(1, math.ceil(count / POOL_GROUPS))
    pool = F.pmod(F.xxhash64("group"), F.lit(pools)).cast("long")
    if shards is None:
        return _fill_shards(groups.withColumn("pool", pool), capacity)
    large = total / shards / pools / 4
    first = groups.where(F.col("group_size") > large).orderBy(F.desc("group_size"), "group").collect()
    loads = [0.0] * shards
    placed = []
    for row, shard in zip(first, best_fit_decreasing((r.group_size for r in first), [total / shards] * shards)):
        loads[shard] += row.group_size
        placed.append((row.group, shard))
    rest = total - sum(loads)
    small = groups.where(F.col("group_size") <= large).withColumn("pool", pool)
    packed = _pack_pools(small, level_capacities(loads, rest), max(rest, 1))
    early = rows.sparkSession.createDataFrame(placed, "group binary, shard int")
    return packed.unionByName(early)


def number_rows(rows: DataFrame, group: str, spread: Column, name: str) -> DataFrame:
    """Adds gapless row numbers from 0 within each ``group``, in the order of a hash.

    Each group is cut into slices that are numbered apart, so that a group may be of any size.
    ``rows`` must be pinned, as it is read twice.
    """
    sliced = rows.withColumn("spread", spread).withColumn("slice", slice_of(F.col("spread")))
    counts = sum_before(sliced.groupBy(group, "slice").agg(F.count("*").alias("n")), [group], "n", "before")
    placed = sliced.join(small_side(pin(counts.drop("n"))), [group, "slice"])
    order = Window.partitionBy(group, "slice").orderBy("spread")
    return placed.withColumn(name, F.col("before") + F.row_number().over(order) - 1).drop("before", "slice", "spread")


def shard_documents(docs: DataFrame, size: Column, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, gapless within the shard.

    Equal texts are one group and stay together; a NULL text equals the empty one. Repeated
    rows each get a slot. An empty table gives an empty table. Replaces input columns that
    bear one of the added names.
    """
    sized = docs.withColumn("size", size).drop("shard", "slot", "group")
    grouped = pin(sized.withColumn("group", text_key()).drop("text"))
    assigned = pin(assign_shards(grouped.select("group", "size"), shards, capacity))
    dealt = pin(grouped.join(assigned, "group"))
    return number_rows(dealt, "shard", F.xxhash64("doc_id", "group"), "slot").drop("group")

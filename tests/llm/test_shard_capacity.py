"""Shards of a fixed capacity."""

from collections import Counter

import pytest

from tributary.llm import sharding


@pytest.mark.parametrize("pool", [2, 100_000])
def test_no_shard_exceeds_its_capacity(spark, monkeypatch, pool):
    monkeypatch.setattr(sharding, "POOL_GROUPS", pool)
    for sizes, shards in (([60] * 6, 6), ([250, 60, 40, 30], 3)):
        rows = spark.createDataFrame([(bytes([k]), n) for k, n in enumerate(sizes)], "group binary, size long")
        loads, held = Counter(), Counter()
        for r in sharding.assign_shards(rows, capacity=100).collect():
            loads[r.shard] += sizes[r.group[0]]
            held[r.shard] += 1
        assert sum(held.values()) == len(sizes) and sorted(loads) == list(range(len(loads)))
        assert all(load <= 100 or held[k] == 1 for k, load in loads.items())
        assert len(loads) == shards

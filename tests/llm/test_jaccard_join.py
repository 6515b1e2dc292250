"""The exact join on shingles against a comparison of all pairs; all texts are made up."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tributary.llm.jaccard_join import link_documents

WORDS = [f"{a}{b}" for a in "ka lo mi nu re sa ti vo".split() for b in "ban dor fel gim hun jas".split()]


def changed(words: list[str], rng: random.Random, n: int) -> list[str]:
    out = list(words)
    for _ in range(n):
        out[rng.randrange(len(out))] = rng.choice(WORDS).upper()
    return out


def made_up_rows() -> list[tuple]:
    """Chains of near copies with one to six changes, a passage that many texts share, and odd rows."""
    rng = random.Random(11)
    texts = []
    for group, members in enumerate([60, 5, 5, 2, 2, 2]):
        first = rng.choices(WORDS, k=60 + 30 * group)
        texts += [" ".join(changed(first, rng, rng.randrange(7))) for _ in range(members)]
    passage = rng.choices(WORDS, k=80)
    texts += [" ".join(passage + rng.choices(WORDS, k=rng.randrange(4, 20))) for _ in range(60)]
    texts += [" ".join(rng.choices(WORDS, k=rng.randrange(1, 12))) for _ in range(60)]
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "two one", "a b c d", "a b c d", "É é", "é É", " ".join(rng.choices(WORDS, k=30_000))]
    return list(enumerate(texts + texts[3:9], 5)) + [(None, texts[0])]


def by_all_pairs(rows: list[tuple]) -> dict:
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()

    sets = [shingles(t) for _, t in rows]
    root = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = root[b], root[a]
            root = [new if r == old else r for r in root]
    least = {r: min((i for (i, _), s in zip(rows, root) if s == r and i is not None), default=None) for r in root}
    return sorted(((i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root)), key=str)


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


def test_links_equal_all_pairs(spark, rows):
    clash = [F.lit(1).alias(n) for n in ("id", "key", "size", "root", "row", "place", "shingle")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).select("*", *clash)
    out = link_documents(docs).select("row.doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, out), key=str) == by_all_pairs(rows)


def test_no_documents(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

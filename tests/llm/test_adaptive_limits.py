"""Limits that follow good texts, in sources with much junk; all texts are made up."""

import random

import pytest

from tributary.llm import quality_rules

WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ban dor fel gim hun jas".split()]


@pytest.mark.parametrize("junk", [0.3, 0.5])
def test_junk_does_not_raise_the_limits(spark, junk):
    rng = random.Random(3)
    bad = lambda k: k % 10 < junk * 10
    texts = [(k, " ".join(w + "#" * bad(k) for w in rng.choices(WORDS, k=80)), "en", "s") for k in range(400)]
    out = quality_rules.judge(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r.row.doc_id for r in out if not r.kept} == {k for k in range(400) if bad(k)}


def test_limits_are_tighter_where_texts_are_alike(spark):
    rng = random.Random(5)
    prose = lambda: " ".join(w.capitalize() if k % 10 == 0 else w for k, w in enumerate(rng.choices(WORDS, k=80)))
    shouting = " ".join(w.upper() if k % 5 == 0 else w for k, w in enumerate(rng.choices(WORDS, k=80)))
    texts = [(k, prose(), "en", "s") for k in range(300)] + [(1000, shouting, "en", "s")]
    out = quality_rules.judge(spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")).collect()
    assert {r.row.doc_id for r in out if not r.kept} == {1000}

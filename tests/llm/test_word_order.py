"""Quality by word order against plain Python, on small made-up texts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm import ngram_quality

WORDS = [a + b for a in "ka lo mi nu re".split() for b in "ban dor fel gim".split()]


def ordered(seed: int, n: int = 60) -> list[str]:
    """Words that mostly follow one another in a fixed order."""
    draw, at, out = random.Random(seed), seed, []
    for _ in range(n):
        at = at + 1 if draw.random() < 0.9 else draw.randrange(len(WORDS))
        out.append(WORDS[at % len(WORDS)])
    return out


def triples(words: list[str]) -> list[tuple[str, ...]]:
    marked = ["<", "<", *words, ">"]
    return [tuple(marked[k : k + 3]) for k in range(len(words) + 1)]


def plain_model(texts: list[list[str]]):
    """Interpolated modified Kneser-Ney of order 3 with dictionaries."""
    counts = {3: Counter(g for words in texts for g in triples(words))}
    for k in (2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    cuts = {}
    for k, grams in counts.items():
        n = [sum(v == times for v in grams.values()) for times in range(1, 5)]
        cuts[k] = (0.5, 0.75, 0.9)
        if all(n):
            y = n[0] / (n[0] + 2 * n[1])
            cuts[k] = tuple(min(max(t - (t + 1) * y * n[t] / n[t - 1], 0.1), t - 0.05) for t in (1, 2, 3))
    after = defaultdict(list)
    for k, grams in counts.items():
        for gram, n in grams.items():
            after[k, gram[:-1]].append((n, cuts[k][min(n, 3) - 1]))

    def p(gram: tuple[str, ...]) -> float:
        k = len(gram)
        lower = p(gram[1:]) if k > 1 else 1 / (len(counts[1]) + 1)
        met, n = after.get((k, gram[:-1])), counts[k][gram]
        if not met:
            return lower
        total = sum(m for m, _ in met)
        return (n - cuts[k][min(n, 3) - 1] if n else 0) / total + sum(c for _, c in met) / total * lower

    return p


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_scores_equal_plain_kneser_ney(spark, broadcast_rows):
    taught = [ordered(k) for k in range(12)] + [ordered(3)]
    asked = [ordered(50), ["never", "seen", *ordered(51)[:9]], ["kaban"]]
    rows = [(f"{' '.join(w)}", " \n".join(w), k < len(taught)) for k, w in enumerate(taught + asked)] + [("", " \t", False)]
    found = ngram_quality.scores(spark.createDataFrame(rows, "key string, text string, trains boolean"), broadcast_rows).collect()
    p = plain_model(taught)
    expected = {" ".join(w): (sum(math.log(p(g)) for g in triples(w)), len(w) + 1) for w in taught + asked}
    assert {r.key: (pytest.approx(r.log_p), r.places) for r in found} == expected


def test_texts_with_shuffled_words_are_not_kept(spark):
    texts = [ordered(k, 300) for k in range(60)]
    shuffled = [random.Random(k).sample(words, len(words)) for k, words in enumerate(texts[:10])]
    docs = [(k, " ".join(words), "en") for k, words in enumerate(texts + shuffled)]
    trusted = spark.range(50).select(F.col("id").alias("doc_id"))
    out = ngram_quality.classify(spark.createDataFrame(docs, "doc_id long, text string, lang string"), trusted).collect()
    assert {r.row.doc_id for r in out if not r.kept} == set(range(60, 70))

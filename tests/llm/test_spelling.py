"""Spelling variants against a comparison of all pairs of words; all words are made up."""

import random
import re
from collections import Counter
from zlib import crc32

from pyspark.sql import functions as F

from tributary.llm.spelling import LONG, count_words, group_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] if len(a) < len(b) else len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def plainly(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and one_edit(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def edited(word: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcéÿ")
    return word[:at] + rng.choice(["", letter, letter + word[at]]) + word[at + 1 :]


def test_variants_equal_all_pairs(spark):
    rng = random.Random(12)
    words = ["".join(rng.choices("abcé", k=rng.choice([7, 8, 9, 12, LONG - 1, LONG, LONG + 1, 300]))) for _ in range(60)]
    words += ["aaaaaaaa", "aaaaaaaaa", "a" * LONG, "a" * (LONG + 1), "a" * 30_000, "a" * 29_999 + "b"]
    for _ in range(3):
        words += [edited(w, rng) for w in words[:150]]
    counts = {w: rng.choice([2, 3, 30, 300, 4000]) for w in words}
    table = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    out = group_variants(table.withColumn("root", F.lit(1)))
    assert set(map(tuple, out.collect())) == plainly(counts)
    assert group_variants(table.limit(0)).count() == 0


def test_words_and_slips_are_counted_in_all_documents(spark):
    rng = random.Random(3)
    words = ["Kilometer", "kilometer", "Straßenbahn", "ÉCOLIERS", "l'ouvrage", "short", "x1separated2words"]
    rows = [(k, " ".join(rng.choices(words, k=30))) for k in range(80)] + [(None, "kilometer"), (7, None), (8, "")]
    wanted = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            drawn = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = drawn % len(run) if drawn % 5 == 0 else None
            wanted[run if at is None else run[:at] + run[at + 1 :]] += 1
    found = count_words(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), slips=5).collect()
    assert dict(map(tuple, found)) == {w: n for w, n in wanted.items() if len(w) >= 7 and n >= 2}

"""The alignment of two tokenizers against plain Python, byte by byte; all texts are made up."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm.alignment import ByteTokenizer, PieceTokenizer, agreement, align
from tributary.llm.jobs import tokenizer_file

FILES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plainly(texts: list) -> list[tuple]:
    first, second = (kind(path) for kind, path in zip((ByteTokenizer, PieceTokenizer), FILES))
    rows, pairs = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a, b = (side.encode([text])[0] if text else [] for side in (first, second))
        spelt = [[side.tokens[k].as_py() for k in ids] for side, ids in ((first, a), (second, b))]
        if any(b"".join(s) != whole for s in spelt):
            a, b, spelt = [], [], [[], []]
        ends = [[sum(map(len, s[: k + 1])) for k in range(len(s))] for s in spelt]
        groups, links = defaultdict(lambda: ([], [])), []
        shared = sorted(set(ends[0]) & set(ends[1]))
        for side, ids in enumerate((a, b)):
            for k, end in zip(ids, ends[side]):
                groups[next(s for s in shared if s >= end)][side].append(str(k))
        links = [(x, y) for x, e in zip(a, ends[0]) for y, f in zip(b, ends[1]) if e == f]
        pairs.update(links)
        rows.append((len(a), len(b), len(shared), ";".join(f"{','.join(x)}|{','.join(y)}" for _, (x, y) in sorted(groups.items())), links))
    most = Counter()
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return [(*r[:4], len(r[4]), sum(pairs[p] == most[p[1]] for p in r[4]), sum(pairs[p] for p in r[4])) for r in rows]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(13)
    words = "the Übermaß <|endoftext|> naïve 12,345 don't 東京 🙂 \n\n \t </s> é antidisestablishmentarianism x=1;".split(" ")
    out = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(60)]
    return out + out[:3] + [None, "", " ", "  two  blanks ", "a▁b", "\x00\x7f", "<s>", "word " * 1500]


def test_alignment_equals_plain_python(spark, texts):
    clash = [F.lit(1).alias(n) for n in ("groups", "links", "n_a", "nth_row", "a", "b")]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3).select("*", *clash)
    out = agreement(align(docs, *FILES).cache()).orderBy("doc_id")
    found = out.select("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum").collect()
    assert list(map(tuple, found)) == plainly(texts)
    assert out.count() == len(texts)


def test_no_texts(spark):
    assert agreement(align(spark.createDataFrame([], "doc_id long, text string"), *FILES)).count() == 0

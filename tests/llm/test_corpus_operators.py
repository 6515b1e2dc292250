"""The corpus operators against plain Python, on small rows built here; all texts are made up."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import (
    exact_dedup, html_extraction, license_index, mixing, ngram_quality, order_minhash, packing, quality_rules, sanitize, sharding,
)
from tributary.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ka lo mi nu re sa ti vo".split() for b in "ban dor fel gim hun jas".split()]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, place: int) -> str:
    words = text.split()
    words[place] = "changed"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Clean texts, exact and near copies, and odd rows: NULLs, empty and long texts, repeated rows."""
    out = [(k, prose(k, 60 + k), "en" if k % 3 else "de", f"s{k % 4}", 1) for k in range(40)]
    out += [(100 + k, prose(1, 61), "en", "s0", None) for k in range(5)]
    out += [(200 + k, edited(prose(2, 62), 20 + k), "en", "s1", 3) for k in range(4)]
    out += [(300, None, None, None, None), (301, "", "en", None, 0), (None, prose(3, 63), None, "s2", 1), (302, " \n\t ", "en", "s1", 4)]
    out += [(303, prose(9, 20_000), "en", "s3", 5), (304, "one two", "en", "s3", 5), (304, "one two", "en", "s3", 5)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def clashing(docs):
    """The same rows with columns that bear names the operators use themselves."""
    names = ["size", "row", "key", "group", "slice", "kept", "root", "content", "place", "words", "quality", "shard", "copies"]
    return docs.select("*", *(F.lit(1).alias(n) for n in names))


KEEPERS = [quality_rules.keep_good, exact_dedup.drop_copies, order_minhash.keep_one_of_each, mixing.mix, sanitize.sanitise]


@pytest.mark.parametrize("operator", KEEPERS)
def test_filters_keep_the_columns_even_if_names_clash(operator, clashing, empty):
    out = operator(clashing)
    assert out.columns == clashing.columns
    assert out.count() > 0
    assert operator(empty).count() == 0


def test_mix_comes_near_targets(docs, rows):
    out = mixing.schedule(docs).collect()
    assert len(out) == len(rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in out:
        assert r.size == len((r.text or "").split()) and 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    largest = {s: max(r.size for r in out if r.source == s) for s in sizes}
    for source, words in target.items():
        assert words <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - words) <= largest[source] / 2 + 1
    assert sorted(map(str, out)) == sorted(map(str, mixing.schedule(docs.repartition(5)).collect()))


def test_sequential_packing_takes_the_tightest_bin():
    assert sharding.best_fit_decreasing([5, 4, 3, 2], [10, 6, 5]) == [2, 1, 0, 1]
    assert sharding.level_capacities([10.0, 0.0, 2.0], 6.0) == [0.0, 4.0, 2.0]


def test_shards_are_even_and_keep_equal_texts_together(docs, empty, monkeypatch):
    monkeypatch.setattr(sharding, "POOL_GROUPS", 10)
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 16
    out = sharding.shard_documents(docs.where("doc_id IS NULL OR doc_id <> 303").withColumn("mark", F.md5(F.coalesce("text", F.lit("")))), size, shards=4).collect()
    loads, slots, marks = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        marks[r.mark].add(r.shard)
    assert max(loads.values()) < 1.2 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in marks.values())
    assert sharding.shard_documents(empty, size, shards=4).count() == 0


@pytest.mark.parametrize("few", [0, 1_000_000])
def test_copies_keep_the_largest_id(docs, rows, few, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BROADCAST_ROWS", few)
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    out = exact_dedup.mark_copies(docs).collect()
    kept = Counter()
    for r in out:
        group = groups[r.row.text or ""]
        assert r.group_size == len(group)
        assert r.keep_id == max((i for i in group if i is not None), default=None)
        assert r.digest in (None, hashlib.sha256((r.row.text or "").encode()).hexdigest())
        kept[r.row.text or ""] += r.kept
    assert len(out) == len(rows) and set(kept.values()) == {1}


def test_near_duplicates_equal_brute_force(docs, rows):
    def parts(text):
        words = (text or "").split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    texts = sorted({t or "" for _, t, *_ in rows})
    root = {t: t for t in texts}

    def top(t):
        return t if root[t] == t else top(root[t])

    for a, b in itertools.combinations(texts, 2):
        x, y = parts(a), parts(b)
        if x | y and len(x & y) >= 0.8 * len(x | y):
            root[top(a)] = top(b)
    size = Counter(top(t or "") for _, t, *_ in rows)
    out = order_minhash.near_duplicates(docs).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.class_size == size[top(r.row.text or "")]
    assert sum(r.kept for r in out) == len(size)


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    """Thousands of texts share 85% of their words; only the made-up pairs are similar enough."""
    rng = random.Random(4)
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, texts = own(174), []
    for k in range(3000):
        end = own(30)
        texts.append((k, " ".join(passage + end)))
        if k < 100:
            texts.append((10_000 + k, " ".join(passage + end[:14] + own(16))))
    out = order_minhash.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(8)).collect()
    assert {r.row.doc_id: (r.class_id, r.class_size) for r in out} == {k: (k % 10_000, 2 if k % 10_000 < 100 else 1) for k, _ in texts}


def test_quality_rules_drop_junk_and_keep_prose(spark):
    clean = [(k, prose(k, 80), "en", f"s{k % 3}", 1) for k in range(60)]
    junk = [(100, " ".join(w + "***" for w in prose(5, 80).split()), "en", "s0", 1), (101, prose(6, 80).upper(), "en", "s1", 1),
            (102, " ".join(w + " " + w for w in prose(7, 60).split()), "en", "s2", 1), (103, "short", "en", "s2", 1), (104, None, None, None, 1)]
    out = quality_rules.judge(spark.createDataFrame(clean + junk, SCHEMA)).collect()
    assert {r.row.doc_id for r in out if not r.kept} == {100, 101, 102, 103, 104}


def test_repeated_words_equal_brute_force():
    for seed in range(30):
        words = random.Random(seed).choices([b"a", b"b", b"c"] if seed % 2 else [w.encode() for w in WORDS[:6]], k=seed * 3)
        seen = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {j for k in range(len(words) - 7) if seen[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        assert quality_rules.repeated_words(words) == len(inside)


def test_perplexity_separates_and_does_not_depend_on_the_way(spark):
    texts = [(k, prose(k, 80), "en", "s", 1) for k in range(40)] + [(90, "zzxq qxzz wwqk " * 9, "en", "s", 1), (91, None, "xx", "s", 1)]
    docs = spark.createDataFrame(texts, SCHEMA)
    trusted = spark.range(30).select(F.col("id").alias("doc_id"))
    sent = {r.row.doc_id: r for r in ngram_quality.classify(docs, trusted).collect()}
    joined = {r.row.doc_id: r for r in ngram_quality.classify(docs, trusted, broadcast_rows=0).collect()}
    assert {k for k, r in sent.items() if not r.kept} == {90, 91}
    for k, r in sent.items():
        assert joined[k].perplexity == (None if r.perplexity is None else pytest.approx(r.perplexity))


PAGE = ("""<html><head><title>x</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>{open}<h1>Head &amp; line</h1>
<p>First   paragraph with <a href=x>a link</a> in it &#233; and enough words to look like a text.<p>Second one.<p>""" + "And a third that goes on. " * 30 + """{close}
<div class="comments"><p>A reader says that this is wrong, at some length, over and over.</p></div><div id="cookie-notice">We use cookies</div>
<form><p>Your name</p></form><footer>&copy; us</footer></body></html>""")


@pytest.mark.parametrize("part", [("<article>", "</article>"), ("<div class=content>", "</div>"), ("<main><div>", "</div></main>"), ("<div>", "</div>")])
def test_main_text_of_pages(spark, part):
    taught = [(k, PAGE.format(open="<article>", close="</article>")) for k in range(20)]
    pages = spark.createDataFrame(taught, "page_id long, html string")
    model = html_extraction.train(pages)
    text = html_extraction.main_text(PAGE.format(open=part[0], close=part[1]), model)
    assert text == "Head & line\nFirst paragraph with a link in it é and enough words to look like a text.\nSecond one.\n" + ("And a third that goes on. " * 30).strip()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "<article><p>cut o")], "page_id long, html string")
    assert [r.text for r in html_extraction.extract_text(odd, model).orderBy("page_id").collect()] == ["", "", "cut o"]


def test_messages_give_exact_marginals():
    blocks = [html_extraction.Block(f"t{k}", parent) for k, parent in enumerate([-1, 0, 0, 1, 1, 2])]
    model = html_extraction.TreeModel({f"tag t{k}": w for k, w in enumerate([0.3, -1, 0.7, 1.2, -0.4, 0.1])}, (0.2, 0.8))
    total, on = 0.0, np.zeros(6)
    for state in itertools.product((0, 1), repeat=6):
        weight = np.exp(sum(model.evidence(b) for b, s in zip(blocks, state) if s))
        for k in range(1, 6):
            p = model.steps[state[blocks[k].parent]]
            weight *= p if state[k] else 1 - p
        total += weight
        on += weight * np.array(state)
    assert model.marginals(blocks) == pytest.approx(list(on / total))


def test_personal_data_equals_plain_patterns(spark):
    parts = ["mail a.b@c.de, x@y.z@q.r", "at 10.0.0.1 or 999.1.1.1 and 1.2.3.4.5", "card 4111 1111 1111 1111 no 4111111111111112", "call +49 (30) 1234-567. ok", "+1", "é@", "a@b.c_d@e.f"]
    texts = [(k, " ".join(random.Random(k).choices(parts, k=4)), "en", "s", 1) for k in range(40)] + [(50, None, None, None, None), (51, "a" * 200_000, "en", "s", 1)]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    for r in sanitize.find_personal_data(spark.createDataFrame(texts, SCHEMA)).collect():
        found = {(s.kind, s.start, s.end) for s in r.spans}
        for kind, pattern in plain.items():
            wanted = {(kind, m.start(), m.end()) for m in re.finditer(pattern, r.row.text or "" if r.row.doc_id != 51 else "")}
            wanted = {w for w in wanted if kind == "email" or 8 <= len(re.sub("[^0-9]", "", r.row.text[w[1] : w[2]])) <= 15}
            assert wanted == {s for s in found if s[0] == kind}
        assert all(s.value != "4111111111111112" for s in r.spans)


def test_terms_that_give_an_entity_away_are_generalised(spark):
    told = [(k, f"{prose(k, 30)} Zebulon wrote from zeb@mail.org {prose(k + 50, 30)}", "en", "s", 1) for k in range(4)]
    others = [(10 + k, prose(k + 100, 60) + " wrote from", "en", "s", 1) for k in range(60)]
    for r in sanitize.sanitise(spark.createDataFrame(told + others, SCHEMA)).where("doc_id < 10").collect():
        assert "[term] wrote from [email]" in r.text


def test_licence_notices(spark):
    texts = ["x Licensed under the Apache License, Version 2.0. y", "All Rights  Reserved; cc-by", "the mit license was released", None, "", "under CC BY-NC 4.0",
             "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its documentation files (the Software), to deal in the Software"]
    out = license_index.scan_licences(spark.createDataFrame([(k, t, "en", "s", 1) for k, t in enumerate(texts)], SCHEMA)).collect()
    found = {r.row.doc_id: (r.n_words, sorted(r.places), r.base_labels, r.labels) for r in out}
    assert found[0] == (10, [], [], ["apache-2.0"])
    assert found[1] == (5, [0, 3], ["cc-by", "reserved"], ["cc-by", "reserved"])
    assert found[2] == (5, [], [], []) and found[3] == found[4] == (0, [], [], [])
    assert found[6][3] == ["mit"]


def test_packing_is_a_round_trip_without_padding(docs, rows, empty):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file())
    texts = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids + [2]) for _, t, *_ in rows if _ != 304)
    pieces = packing.pack(docs.where("doc_id IS NULL OR doc_id <> 304"), tokenizer_file(), packing.Limits(512, 4, 512)).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    wanted = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, *_ in rows if i != 304)
    assert sorted(tuple(x for _, part in sorted(parts) for x in part) for parts in whole.values()) == wanted and texts
    for parts in sequences.values():
        parts.sort()
        size = sum(n for _, n in parts)
        assert len(parts) <= 4 and size & (size - 1) == 0
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert packing.pack(empty, tokenizer_file()).count() == 0


def test_prompts_bear_no_loss():
    packer = packing.Packer(packing.Limits(100, 8, 40), [packing.Piece(k, 0, 60, 30) for k in range(7)])
    placed = list(packer.sequences(0))
    assert sum(p.end - p.start for s in placed for p in s) == 420
    assert all(sum(p.loss for p in s) <= 40 and sum(p.end - p.start for p in s) <= 100 for s in placed)

"""Find licence notices through a positional index of their rarest words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import text_or_empty

#: A word is a run of ASCII letters, digits and non-ASCII characters, after lower-casing.
LICENCE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence by themselves, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: GNU licences by label: what stands before "general public license", and the version.
_GNU = {"gpl-2.0": ("gnu", "2"), "gpl-3.0": ("gnu", "3"), "lgpl-2.1": ("gnu lesser", "2 1"), "lgpl-3.0": ("gnu lesser", "3"), "agpl-3.0": ("gnu affero", "3")}
#: Terms of Creative Commons licences in short and in words.
_COMMONS = {
    "by": "attribution", "by nc": "attribution noncommercial", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
    "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives",
}


def _families() -> list[tuple[str, list[str], str]]:
    """Notices of licences that differ in few words; these are among the key phrases."""
    out = []
    for label, (name, version) in _GNU.items():
        keys = [f"{name} general public license", f"version {version}"]
        out.append((label, keys, f"this work is licensed under the {keys[0]} {keys[1]}"))
        out.append((label, keys, f"it under the terms of the {keys[0]} as published by the free software foundation either {keys[1]} "
                    "of the license or at your option any later version"))
    for short, full in _COMMONS.items():
        for version in ("2 0", "2 5", "3 0", "4 0"):
            label = f"cc-{short.replace(' ', '-')}-{version.replace(' ', '.')}"
            out.append((label, [f"cc {short} {version}"], f"licensed under cc {short} {version}"))
            out.append((label, [f"creative commons {full} {version}"], f"licensed under a creative commons {full} {version}"))
    return out


#: Label, key phrases without any of which a notice doesn't count, and words of the notice.
NOTICES = [
    ("apache-2.0", ["apache license version 2 0"], "licensed under the apache license version 2 0"),
    ("apache-2.0", ["apache org licenses license 2 0"], "you may not use this file except in compliance with the license you may obtain a copy "
     "of the license at http www apache org licenses license 2 0"),
    ("bsd", ["redistribution and use"], "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met"),
    ("cc0-1.0", ["cc0 1 0"], "released under cc0 1 0 universal"),
    ("epl-1.0", ["eclipse public license v1 0"], "made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", ["eclipse public license 2 0"], "made available under the terms of the eclipse public license 2 0"),
    ("isc", ["permission to use copy modify and"], "permission to use copy modify and or distribute this software for any purpose with or without "
     "fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", ["mit license"], "released under the mit license"),
    ("mit", ["permission is hereby granted"], "permission is hereby granted free of charge to any person obtaining a copy of "
     "this software and associated documentation files the software to deal in the software without restriction"),
    ("mpl-2.0", ["mozilla public license v 2 0"], "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", ["free and unencumbered software"], "this is free and unencumbered software released into the public domain"),
    *_families(),
]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(LICENCE_WORD), F.lit(0))


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def phrase_places(words: Column, phrase: str) -> Column:
    """Places, counted in words from 0, at which the phrase's words stand one after another."""
    parts = phrase.split()

    def here(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return found

    there = F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)
    return F.when(F.array_contains(words, parts[-1]), there).otherwise(F.array().cast("array<int>"))


def notice_index(docs: DataFrame, least: float, text: str = "text") -> list[tuple[str, int, int]]:
    """Postings (word, notice, place in it) of each notice's rarest words.

    Rarity is the inverse document frequency over all documents; only words of the notices are
    counted, so the result has a fixed size. A text that has the share ``least`` of a notice's
    words must have one of its n * (1 - least) + 1 rarest, so that no other need be indexed.
    """
    notices = [n.split() for _, _, n in NOTICES]
    vocabulary = sorted({w for n in notices for w in n})
    seen = F.explode(F.array_intersect(words_of(text_or_empty(text)), strings(vocabulary)))
    frequency = {r.word: r["count"] for r in docs.select(seen.alias("word")).groupBy("word").count().collect()}
    postings = []
    for k, notice in enumerate(notices):
        rarest = sorted(range(len(notice)), key=lambda p: (frequency.get(notice[p], 0), notice[p], p))
        postings += [(notice[p], k, p) for p in rarest[: math.floor(len(notice) * (1 - least) + 1e-9) + 1]]
    return postings


def matched_notices(words: Column, postings: list[tuple[str, int, int]], least: float) -> Column:
    """Labels and shares of the notices that a text holds, as an array of structs.

    Each indexed word of the text proposes a notice and where it would begin; proposals that
    agree are one. There the words are compared place by place and the key phrases are looked up.
    Of notices that overlap, the one with the largest share counts, and of equal ones the longest.
    """
    table = F.array(*(F.struct(F.lit(w).alias("word"), F.lit(k).alias("notice"), F.lit(p).alias("place")) for w, k, p in postings))
    notices = F.array(*(
        F.struct(F.lit(label).alias("label"), strings([f" {p} " for p in phrases]).alias("phrases"), strings(notice.split()).alias("words"))
        for label, phrases, notice in NOTICES
    ))
    rare = strings(sorted({w for w, _, _ in postings}))
    hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: F.array_contains(rare, h.word))
    starts = F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(
        F.filter(table, lambda p: p.word == h.word),
        lambda p: F.struct(p.notice.alias("notice"), (h["at"] - p.place).alias("start")),
    ))))

    def compare(s: Column) -> Column:
        notice = F.get(notices, s.notice)
        equal = F.filter(notice.words, lambda w, k: F.coalesce(F.get(words, s.start + k) == w, F.lit(False)))
        part = F.slice(words, F.greatest(s.start, F.lit(0)) + 1, F.size(notice.words))
        joined = F.concat(F.lit(" "), F.array_join(part, " "), F.lit(" "))
        named = F.forall(notice.phrases, lambda phrase: F.contains(joined, phrase))
        share = F.when(named, F.size(equal) / F.size(notice.words)).otherwise(0.0)
        return F.struct(notice.label.alias("label"), share.alias("share"), s.start.alias("start"), F.size(notice.words).alias("length"))

    def beaten(m: Column, other: Column) -> Column:
        overlap = (other.start < m.start + m["length"]) & (m.start < other.start + other["length"])
        return overlap & (F.struct(other.share, other["length"]) > F.struct(m.share, m["length"]))

    found = F.filter(F.transform(starts, compare), lambda m: m.share >= least)
    best = F.transform(F.array(found), lambda all_: F.filter(all_, lambda m: ~F.exists(all_, lambda other: beaten(m, other))))
    return F.when(F.arrays_overlap(words, rare), F.get(best, F.lit(0)))


def scan_licences(docs: DataFrame, least: float = 0.75, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (its columns as a struct) and its licence notices.

    Adds n_words, ``places`` (words at which a phrase of :data:`PHRASES` begins), base_labels
    and labels (sorted; labels also has the notices found through the index) and ``score``, the
    largest share of a notice's words found in place. NULL and empty texts have no words and no
    labels; repeated rows are judged one by one; an empty table gives an empty table.
    """
    postings = notice_index(docs, least, text)
    split = docs.select(F.struct("*").alias("row"), words_of(text_or_empty(text)).alias("words"))
    names = sorted(PHRASES)
    found = split.select(
        "row", F.size("words").cast("long").alias("n_words"),
        F.array(*(phrase_places(F.col("words"), p) for p in names)).alias("by_phrase"),
        F.coalesce(matched_notices(F.col("words"), postings, least), F.array()).alias("notices"),
    )
    base = F.array_compact(F.array(*(F.when(F.size(F.get("by_phrase", F.lit(k))) > 0, F.lit(PHRASES[p])) for k, p in enumerate(names))))
    return found.select(
        "row", "n_words", F.flatten("by_phrase").alias("places"),
        F.array_sort(F.array_distinct(base)).alias("base_labels"),
        F.array_sort(F.array_union(base, F.col("notices.label"))).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.lit(0.0)).alias("score"),
    )

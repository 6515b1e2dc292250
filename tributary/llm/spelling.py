"""Spelling variants: words one edit apart, found by walking a trie that is kept as a table.

The trie's edges are the prefixes of all words. A state is a word, the node it has reached and
what is left of it; each level of the walk is one join of all states with the edges. An edge spans
four letters at first and twice as many on each further level, so that few joins reach the end. To
keep the walk away from the crowded top of the trie, each word is walked twice: forwards for edits
in its second half, and backwards, through a trie of reversed words, for edits in its first half.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import pin, small_side

#: Letters that words consist of.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Words of fewer letters, or found less often, are left out.
LETTERS, FOUND = 7, 2
#: A form is at least so many times as frequent as its variant.
RATIO = 10
#: Longer words are compared by what is left when a letter is taken out, not by the trie.
LONG = 48
#: Different words that a task counts before it passes them on.
HELD = 200_000


def typed_words(doc_id: int | None, text: str, slips: int) -> Iterator[tuple[str, int]]:
    """The words of a text with their numbers, ASCII capitals in lower case.

    With ``slips``, one in so many pairs of document and word lacks a letter, as if mistyped; the
    crc32 of ``<doc_id>:<word>`` tells which word and which letter.
    """
    start = crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in Counter(RUN.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))).items():
        if slips:
            drawn = crc32(word.encode(), start)
            if drawn % slips == 0:
                at = drawn % len(word)
                word = word[:at] + word[at + 1 :]
        yield word, n


def count_words(docs: DataFrame, text: str = "text", order: str = "doc_id", slips: int = 0) -> DataFrame:
    """(word, n) of all words of at least seven letters that occur at least twice in ``docs``."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter = Counter()
        for part in parts:
            for doc_id, content in zip(part["doc_id"], part["text"]):
                for word, n in typed_words(doc_id, content, slips):
                    if len(word) >= LETTERS:
                        held[word] += n
                if len(held) > HELD:
                    yield pd.DataFrame(held.items(), columns=["word", "n"])
                    held.clear()
        yield pd.DataFrame(held.items(), columns=["word", "n"])

    ids = F.col(order).cast("string").alias("doc_id")
    counts = docs.where(F.col(text).isNotNull()).select(ids, F.col(text).alias("text")).mapInPandas(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FOUND)


def _ways(words: DataFrame) -> DataFrame:
    """Both ways to walk each word: its ``path`` with end marks, and where edits ``begin``.

    The first letter of a path tells the trie: ``>`` forwards, ``<`` backwards.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(">"), "word", F.lit("$$")).alias("path"), (half + 1).alias("begin")),
        F.struct(F.concat(F.lit("<"), F.reverse("word"), F.lit("$$")).alias("path"), (F.length("word") - half + 1).alias("begin")),
    )
    return words.select(F.inline(ways))


def _node(text: str, depth: str) -> Column:
    """The node that stands for the first ``depth`` letters: their hash."""
    return F.expr(f"xxhash64(left({text}, {depth}))")


def _fork(path: str) -> Column:
    """The node at ``depth`` together with the letter after the next."""
    return F.expr(f"xxhash64(left({path}, depth), substring({path}, depth + 2, 1))").alias("fork")


def _depths(ways: DataFrame) -> DataFrame:
    """Each way at every depth from its first possible edit to its end."""
    return ways.select("path", F.explode(F.sequence("begin", F.length("path") - 2)).alias("depth"))


def edges(ways: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tries as two tables: letters that lead on from each fork, and all nodes.

    Both leave out the beginning of each word, where no edit of its way and so no walk to it begins.
    """
    cells = _depths(ways)
    forks = cells.select(_fork("path"), F.expr("substring(path, depth + 1, 1)").alias("letter")).distinct()
    return forks, cells.select(_node("path", "depth + 2").alias("node")).distinct()


#: The way of the other word of a state, if there is such a word.
NEAR = "concat(left(path, at), letter, substring(path, at + 2))"


def first_edits(ways: DataFrame, forks: DataFrame) -> DataFrame:
    """States (path, at, letter, depth) after the one edit of each word, at each place that can have one.

    The letter behind the first ``at`` ones is replaced by ``letter``, one that the tree has
    there, or left out. So far the tree is known to hold ``depth`` letters of the outcome.
    Additions are what the other word of a pair leaves out; of two words that a replacement
    joins, the one with the lesser letter finds the other.
    """
    own = _depths(ways).where("depth < length(path) - 2")  # there, only the end marks are left
    replaced = own.withColumn("fork", _fork("path")).join(forks, "fork").where("letter > substring(path, depth + 1, 1)")
    shorter = own.where("substring(path, depth + 1, 1) <> substring(path, depth + 2, 1)")
    at = F.col("depth").alias("at")
    return replaced.select("path", at, "letter", F.expr("depth + 2 AS depth")).unionByName(shorter.select("path", at, F.lit("").alias("letter"), "depth"))


def walk(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """(path, near) of all states that the tree leads on to the end of a word."""
    nodes, ends, letters = pin(nodes), [], 4
    ended = F.expr(f"depth >= length({NEAR}) - 1")
    while True:
        on = states.withColumn("depth", F.expr(f"least(depth + {letters}, length({NEAR}))"))
        led = on.withColumn("node", _node(NEAR, "depth")).join(nodes, "node", "left_semi")
        led = pin(led.select("path", "at", "letter", "depth"))
        ends.append(led.where(ended).select("path", F.expr(NEAR).alias("near")))
        states, letters = led.where(~ended), letters * 2
        if states.isEmpty():
            return reduce(DataFrame.unionByName, ends)


def _word(path: str) -> Column:
    """The word of a way that has reached its end."""
    letters = F.expr(f"trim(BOTH '<>$' FROM {path})")
    return F.when(F.col(path).startswith("<"), F.reverse(letters)).otherwise(letters)


def shortened(word: str) -> np.ndarray:
    """Hashes of a word and of what is left of it when each letter in turn is taken out."""
    odd = 0x9E3779B97F4A7C15
    code = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(0x51ED27)
    powers = np.full(len(code), odd, np.uint64)
    powers[:1] = 1
    terms = code * np.cumprod(powers, dtype=np.uint64)
    before = np.cumsum(terms, dtype=np.uint64)
    after = (before[-1] - before) * np.uint64(pow(odd, -1, 1 << 64))
    return np.unique(np.append(before - terms + after, before[-1]).view(np.int64))


def long_pairs(words: DataFrame) -> DataFrame:
    """Pairs (a, b) of long words one edit apart: such words leave the same when a letter is taken out."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for word in part["word"]:
                left = shortened(word)
                yield pd.DataFrame({"word": [word] * len(left), "left": left})

    left = words.mapInPandas(run, "word string, left long")
    a, b = left.select(F.col("word").alias("a"), "left"), left.select(F.col("word").alias("b"), "left")
    return a.join(b, "left").where("a < b").select("a", "b").distinct().where(F.levenshtein("a", "b", 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near), both ways round, of ``words`` that are one edit apart."""
    ways = _ways(words.where(F.length("word") <= LONG))
    forks, nodes = edges(ways)
    found = walk(first_edits(ways, forks), nodes).select(_word("path").alias("a"), _word("near").alias("b"))
    found = found.unionByName(long_pairs(words.where(F.length("word") >= LONG))).distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))))
    return found.select(both.alias("p")).select("p.*")


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of ``forms`` (word, form): the last word that forms lead to.

    Every round doubles the distance. Each form is ten times as frequent as the one before, so
    a handful of rounds suffice.
    """
    roots = pin(forms.select("word", F.col("form").alias("root")))
    while True:
        on = small_side(roots).select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = pin(roots.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Each word of ``words`` (word, n) with its form and root, the variants' usual spelling.

    Returns word, form, root, n, n_near (words one edit apart) and form_n. The form is the most
    frequent near word (ties: the first by code points) if it is ten times as frequent, else
    NULL; the root is where forms lead to, the word itself if it has none. Words are taken as
    they are, each once; NULL words are left out, and an empty table gives an empty table.
    """
    words = pin(words.where("word IS NOT NULL AND word <> ''").select("word", "n"))
    pairs = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.order")
    formed = words.join(near, "word", "left").withColumn("better", F.coalesce(form_n >= F.col("n") * RATIO, F.lit(False)))
    formed = pin(formed.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("better"), F.col("best.near")).alias("form"), F.when(F.col("better"), form_n).alias("form_n"),
    ))
    roots = follow(formed.where("form IS NOT NULL"))
    found = formed.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

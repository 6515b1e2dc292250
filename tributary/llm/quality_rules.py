"""Quality rules whose thresholds follow the corpus, by language and source."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import pin, same, small_side

WHITE = " \t\n\r\x0b\f"
SYMBOLS = "#*$%&|<>"
#: Length in words of the windows that count as repeated when they occur twice in a text.
WINDOW = 8
#: Rates that are held against the corpus, each with the least distance from usual texts that is a
#: fault. It decides where usual texts don't differ, as with rates that most of them have at 0.
RATES = {"symbols_per_word": 0.2, "capital_share": 0.02, "mark_share": 0.05, "dup_line_share": 0.5, "stutter_share": 0.02}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of 8 words which the text holds at least twice."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    code = np.fromiter((ids.setdefault(w, len(ids) + 1) for w in words), np.uint64, len(words))
    if len(ids) == len(words):
        return 0
    code *= np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(29)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0xBF58476D1CE4E5B9) + code[k : k + n]
    order = np.argsort(windows, kind="stable")
    ranked = windows[order]
    twin = np.zeros(n, bool)
    equal = ranked[1:] == ranked[:-1]
    twin[1:] |= equal
    twin[:-1] |= equal
    starts = np.zeros(len(words) + 1, np.int64)
    hits = order[twin]
    np.add.at(starts, hits, 1)
    np.add.at(starts, hits + WINDOW, -1)
    return int((np.cumsum(starts)[:-1] > 0).sum())


def measure(text: str | None) -> tuple[float, ...]:
    """The counts and rates of one text, over its whole length; NULL has no words."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [x for x in text.split("\n") if x.strip(WHITE)]
    n = len(words)
    chars = len(text) - sum(map(text.count, WHITE))
    symbols = sum(map(text.count, SYMBOLS))
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    octets = np.frombuffer(raw, np.uint8)
    capitals = int(np.count_nonzero((octets >= 65) & (octets <= 90)))
    small = int(np.count_nonzero((octets >= 97) & (octets <= 122)))
    some = max(n, 1)
    return (
        n, chars, symbols, dup_lines, repeats,
        symbols / some, capitals / max(capitals + small, 1), text.count("!") / max(chars, 1),
        dup_lines / max(len(lines), 1), sum(map(eq, words, words[1:])) / some,
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``quality``: a struct of counts and rates of the text."""
    fields = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{c} double" for c in RATES)])

    @F.pandas_udf(fields)
    def quality(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            yield pd.DataFrame(map(measure, part), columns=[*COUNTS, *RATES]).astype(dict.fromkeys(COUNTS, "int64"))

    return docs.withColumn("quality", quality(F.col(text)))


def thresholds(rates: DataFrame, least_rows: int = 200, reach: float = 10.0) -> DataFrame:
    """Upper limits of each rate, per (lang, source).

    Each group's distribution is held in a KLL sketch. Sketches merge, so a language's sketch
    comes from those of its sources, and the corpus's from those of the languages; a group of
    fewer than ``least_rows`` documents uses the next wider one. A limit is the 0.4
    quantile plus ``reach`` times its distance from the 0.1 quantile, or plus the rate's least
    distance. Both quantiles are those of good texts even if half of a group is junk.
    """
    names = list(RATES)
    sketch = [F.kll_sketch_agg_double(c, F.lit(400)).alias(c) for c in names]
    merge = [F.kll_merge_agg_double(c).alias(c) for c in names]
    groups = pin(rates.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketch))

    def upper(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.1, 0.4))
        return (high + F.greatest((high - low) * reach, F.lit(RATES[name]))).alias(name)

    def limits(sketches: DataFrame, name: str) -> DataFrame:
        keys = [c for c in ("lang", "source") if c in sketches.columns]
        return sketches.select(*keys, F.struct("n", *map(upper, names)).alias(name))

    total = F.sum("n").alias("n")
    own = limits(groups, "own").alias("own_rows")
    wide = limits(groups.groupBy("lang").agg(total, *merge), "wide").withColumnRenamed("lang", "wide_lang")
    whole = limits(groups.agg(total, *merge).where("n > 0"), "whole")
    joined = own.join(wide, same(F.col("lang"), F.col("wide_lang"))).join(F.broadcast(whole))
    chosen = F.when(F.col("own.n") >= least_rows, F.col("own")).when(F.col("wide.n") >= least_rows, F.col("wide"))
    return joined.select("lang", "source", chosen.otherwise(F.col("whole")).alias("limit"))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``row`` (its columns as a struct), counts, base_failed and kept.

    ``base_failed`` marks texts under 20 words and those with over 30 % of words in repeated
    windows. Others are kept unless a rate is above its limit for their language and source.
    NULL languages and sources form groups of their own, NULL and empty texts fail, and an
    empty table gives an empty table.
    """
    rows = measured(docs.select(F.struct("*").alias("row"), F.col(text).alias("content"),
                                F.col("lang").alias("lang"), F.col("source").alias("source")), "content")
    rates = rows.select("lang", "source", "quality.*").where(_sound())
    limits = small_side(pin(thresholds(rates))).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limit")
    found = rows.join(limits, same(F.col("lang"), F.col("of_lang")) & same(F.col("source"), F.col("of_source")), "left")
    above = F.lit(False)
    for c in RATES:
        above = above | F.coalesce(F.col(f"quality.{c}") > F.col(f"limit.{c}"), F.lit(False))
    failed = ~_sound("quality.")
    return found.select("row", *(f"quality.{c}" for c in COUNTS), failed.alias("base_failed"), (~failed & ~above).alias("kept"))


def _sound(prefix: str = "") -> Column:
    words, repeats = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words >= 20) & (repeats * 100 <= words * 30)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the documents that :func:`judge` rejects."""
    return judge(docs, text).where("kept").select("row.*")

"""Near-duplicate documents by order min-hash, verified by banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.tables import pin, same, small_side, text_key, text_or_empty

#: Words in a shingle, shingles in a sketch, sketches of a document, and the least similarity.
SHINGLE, ORDERED, SKETCHES, SIMILARITY = 5, 3, 20, 0.8
#: Members of a bucket that all others are compared with at first.
CENTRES = 4
#: Texts that are compared in all pairs if they share a bucket or a shingle.
PART = 32
_MIX = np.random.default_rng(20).integers(1, 1 << 63, (2, SKETCHES), np.uint64) | np.uint64(1)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's runs of five words, labelled with their occurrence; which are the first.

    Words are compared in lower case. A text of fewer words is one shingle; one without words
    has none.
    """
    words = text.lower().encode("utf-8", "surrogatepass").split()
    code = np.fromiter(map(crc32, words), np.uint64, len(words))
    code = (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    code ^= code >> np.uint64(31)
    width = min(SHINGLE, len(words))
    out = np.zeros(max(len(words) - width + 1, 0) if width else 0, np.uint64)
    for k in range(width):
        out = out * np.uint64(0xBF58476D1CE4E5B9) + code[k : k + len(out)]
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    fresh = np.ones(len(out), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    first = np.ones(len(out), bool)
    first[order] = fresh
    if not fresh.all():
        place = np.arange(len(out))
        occurrence = place - np.maximum.accumulate(np.where(fresh, place, 0))
        out[order] = ranked + occurrence.astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    return out, first


def different(text: str) -> np.ndarray:
    """The different shingles of a text, in the order in which they first occur."""
    found, first = shingles(text)
    return found[first]


def sketch(found: np.ndarray) -> np.ndarray:
    """For each of 20 hash functions, the three smallest shingles in the order of the text."""
    multiply, add = _MIX
    hashed = found * multiply[:, None] + add[:, None]
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    if len(found) > ORDERED:
        least = np.sort(np.argpartition(hashed, ORDERED - 1, axis=1)[:, :ORDERED], axis=1)
        hashed = np.take_along_axis(hashed, least, axis=1)
    out = np.arange(SKETCHES, dtype=np.uint64)
    for column in hashed.T:
        out = (out ^ column) * np.uint64(0xFF51AFD7ED558CCD)
        out ^= out >> np.uint64(33)
    return out.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of two texts' different shingles that stand in both in the same order.

    Aligns the texts at shingles that occur in both, within the band of shifts that texts of
    the least similarity can have; the longest rising chain of them is the alignment.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)):
        return 0.0
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    there = order[at]
    band = (1 - SIMILARITY) / SIMILARITY * max(len(a), len(b)) + 1
    there = there[(b[there] == a) & (np.abs(there - np.arange(len(a))) <= band)]
    if len(there) < SIMILARITY / (1 + SIMILARITY) * (len(a) + len(b)) - 1e-9:
        return 0.0
    chain = len(there)
    if (np.diff(there) < 0).any():
        tails: list[int] = []
        for place in there.tolist():
            k = bisect_left(tails, place)
            tails[k : k + 1] = [place]
        chain = len(tails)
    return chain / (len(a) + len(b) - chain)


def sketched(texts: DataFrame) -> DataFrame:
    """``key``, number of different shingles and sketches of each row of (key, text)."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = []
            for text in part["text"]:  # a text's shingles are dropped before the next one's are made
                hashes, first = shingles(text)
                found.append((int(first.sum()), sketch(hashes)))
            sizes, sketches = zip(*found) if found else ((), ())
            yield pd.DataFrame({"key": part["key"], "size": pd.Series(sizes, part.index, "int32"), "sketches": pd.Series(sketches, part.index, object)})

    return texts.mapInPandas(run, "key binary, size int, sketches array<long>")


def shared_sketches(sketches: DataFrame) -> DataFrame:
    """(sketch, key, size) of every sketch that at least two texts have: they form its bucket."""
    rows = sketches.where("size > 0").select(F.explode("sketches").alias("sketch"), "key", "size")
    return rows.join(rows.groupBy("sketch").count().where("count > 1"), "sketch", "left_semi")


def candidates(shared: DataFrame, draws: list[Column]) -> DataFrame:
    """Pairs (a, b) to verify: each member of a bucket with each of the bucket's centres.

    ``shared`` has sketch, key, size and ``root``. The least of each draw is a centre, so a bucket
    of n texts costs n pairs a draw. Left out are pairs that are linked already (same root) and
    those whose lengths differ too much for the least similarity.
    """
    least = [F.min(F.struct(draw.alias("draw"), "key", "size", "root")) for draw in draws]
    centres = shared.groupBy("sketch").agg(F.array_distinct(F.array(*least)).alias("centres"))
    met = shared.join(centres, "sketch").select("key", "size", "root", F.explode("centres").alias("centre"))
    near = F.least("size", "centre.size") >= F.greatest("size", "centre.size") * SIMILARITY
    a, b = F.least("key", "centre.key"), F.greatest("key", "centre.key")
    return met.where((F.col("root") != F.col("centre.root")) & near).select(a.alias("a"), b.alias("b")).distinct()


def find_links(texts: DataFrame) -> DataFrame:
    """Links (a, b) that join all near-duplicates of ``texts`` (key, text) to their classes.

    First each bucket has one centre, the same for buckets with like members; that links most of
    a large group at few pairs, and each of its texts is then linked to the least one alone. Then
    texts not linked yet meet four centres that every bucket draws anew. Buckets that still hold
    texts of several classes are then searched in full, see :func:`remaining`. Similar texts share
    about ten buckets of twenty.
    """
    single = sketched(texts).groupBy("key").agg(F.first("size").alias("size"), F.first("sketches").alias("sketches"))
    shared = pin(shared_sketches(pin(single)))
    first = candidates(shared.withColumn("root", F.col("key")), [F.col("key")])
    roots = components(pin(verified(pin(first), texts)))
    linked = pin(_rooted(shared, roots))
    again = candidates(linked, [F.xxhash64(F.lit(k), "sketch", "key") for k in range(CENTRES)])
    links = pin(_to_roots(roots).unionByName(verified(pin(again), texts)))
    roots = components(links)
    rest = pin(remaining(pin(_open_buckets(_rooted(shared, roots))), texts))
    return links if rest.isEmpty() else _to_roots(roots).unionByName(pin(verified(rest, texts)))


def _rooted(shared: DataFrame, roots: DataFrame) -> DataFrame:
    return shared.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))


def _to_roots(roots: DataFrame) -> DataFrame:
    return roots.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b"))


def _open_buckets(shared: DataFrame) -> DataFrame:
    """Members of buckets that hold several classes, with the bucket's ``members`` and ``main`` class.

    Two members alone have met already.
    """
    classes = shared.groupBy("sketch", "root").agg(F.count("*").alias("n"))
    buckets = classes.groupBy("sketch").agg(F.sum("n").alias("members"), F.count("*").alias("classes"), F.max_by("root", F.struct("n", "root")).alias("main"))
    return shared.join(buckets.where("classes > 1 AND members > 2").drop("classes"), "sketch")


def _pairs(left: DataFrame, right: DataFrame, on: str, also: Column | None = None) -> DataFrame:
    """Pairs (a, b) of rows that agree in ``on``, are of different classes and alike in length."""
    x, y = left.alias("x"), right.alias("y")
    met = (F.col(f"x.{on}") == F.col(f"y.{on}")) & (F.col("x.root") != F.col("y.root"))
    met = met & (F.least("x.size", "y.size") >= F.greatest("x.size", "y.size") * SIMILARITY)
    found = x.join(y, met if also is None else met & also)
    return found.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()


def remaining(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (a, b) that link whatever similar texts of open buckets are not linked yet.

    Buckets of up to :data:`PART` texts are compared in all pairs. Larger ones are split by
    shingles. Those that more than PART of their texts have are common. Two similar texts share
    one of the rarest fifth of their shingles; if that isn't common, they meet there. The others
    share common shingles alone, see :func:`_alike_in_common`.
    """
    small = members.where(F.col("members") <= PART)
    pairs = _pairs(small, small, "sketch", F.col("x.key") < F.col("y.key"))
    large = members.where(F.col("members") > PART)
    if large.isEmpty():
        return pairs
    first = [F.first(c).alias(c) for c in ("size", "root")]
    split = pin(_split(pin(large.groupBy("key").agg(*first, F.collect_list("sketch").alias("buckets"))), texts))
    rare = split.select("key", "size", "root", "buckets", F.explode("rare").alias("shingle"))
    by_shingle = _pairs(rare, rare, "shingle", (F.col("x.key") < F.col("y.key")) & F.arrays_overlap("x.buckets", "y.buckets"))
    return pairs.unionByName(by_shingle).unionByName(_alike_in_common(large, split)).distinct()


def _alike_in_common(large: DataFrame, split: DataFrame) -> DataFrame:
    """Pairs that link texts which are similar by their common shingles alone.

    Of texts with the same common shingles, the shortest stands for all that are similar to it:
    it has no less in common with any other text, and is no longer. Of two similar texts, the
    shorter is always similar to the one that stands for it. So only the shortest ones, and texts
    that are not similar to theirs, have to meet the shortest ones of their buckets.
    """
    least = SIMILARITY / (1 + SIMILARITY) - 1e-9  # shared part of two sizes' sum at the least similarity
    groups = split.groupBy("digest").agg(F.min(F.struct("size", "key", "root")).alias("short"))
    grouped = split.drop("rare").join(groups, "digest")
    stands = F.col("key") == F.col("short.key")
    held = F.size("common") >= (F.col("size") + F.col("short.size")) * least
    own = grouped.where(held & (F.col("root") != F.col("short.root")))
    own = own.select(F.least("key", "short.key").alias("a"), F.greatest("key", "short.key").alias("b"))
    meeting = grouped.where((stands | ~held) & (F.size("common") >= F.col("size") * SIMILARITY)).select("key", "buckets", "common", stands.alias("stands"))
    rows = pin(large.join(meeting, "key"))
    once = F.array_min(F.array_intersect("x.buckets", "y.buckets")) == F.col("x.sketch")
    both = F.size(F.array_intersect("x.common", "y.common")) >= (F.col("x.size") + F.col("y.size")) * least
    minor, main = rows.where("root <> main"), rows.where("root = main")
    met = _pairs(minor, rows.where("stands"), "sketch", once & both).unionByName(_pairs(minor.where("stands"), main, "sketch", once & both))
    return own.unionByName(met)


def _split(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``members`` with their ``rare`` shingles to meet at, and the ``common`` ones in order with a digest."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for key, text in zip(part["key"], part["text"]):
                found = different(text).view(np.int64)
                yield pd.DataFrame({"key": [key] * len(found), "place": np.arange(len(found), dtype=np.int32), "shingle": found})

    held = texts.join(members.select("key"), "key", "left_semi").dropDuplicates(["key"])
    rows = pin(held.mapInPandas(run, "key binary, place int, shingle long"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    counted = rows.join(counts, "shingle", "left").select("key", F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle", "place").alias("s"))
    ranked = counted.groupBy("key").agg(F.array_sort(F.collect_list("s")).alias("ranked"))
    reach = F.floor(F.size("ranked") * (1 - SIMILARITY) + 1e-9).cast("int") + 1
    rare = F.filter(F.slice("ranked", F.lit(1), reach), lambda s: s.n.between(2, PART))
    common = F.array_sort(F.transform(F.filter("ranked", lambda s: s.n > PART), lambda s: F.struct(s.place.alias("place"), s.shingle.alias("shingle"))))
    found = ranked.select("key", F.transform(rare, lambda s: s.shingle).alias("rare"), F.transform(common, lambda s: s.shingle).alias("common"))
    return members.join(found.withColumn("digest", F.sha2(F.array_join("common", ","), 256)), "key")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose aligned similarity is at least 0.8; only their texts are moved."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(different(x), different(y)) >= SIMILARITY for x, y in zip(left, right)], dtype=bool)

    met = small_side(pin(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()))
    texts = pin(texts.join(met, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")))
    a = texts.select(F.col("key").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("key").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").where(alike("text_a", "text_b")).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """(key, root) of every key in ``links`` (a, b): root is the least key of its component.

    Each round merges every key into the least of itself and its neighbours, so that the links
    left join ever fewer keys; it ends when none are left. The merges are then followed in order.
    """
    merges: list[DataFrame] = []
    while not merges or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = pin(both.groupBy(F.col("a").alias("key")).agg(F.min("b").alias("near")).select("key", F.least("key", "near").alias("root")))
        merges.append(merged)
        of_a = merged.select(F.col("key").alias("a"), F.col("root").alias("root_a"))
        of_b = merged.select(F.col("key").alias("b"), F.col("root").alias("root_b"))
        left = links.join(of_a, "a").join(of_b, "b").where("root_a <> root_b")
        links = pin(left.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
    roots = merges[0]
    for merged in merges[1:]:
        further = merged.select(F.col("key").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("key", F.coalesce("further", "root").alias("root"))
    return pin(roots)


def near_duplicates(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` (its columns as a struct), class_id, class_size and kept.

    Texts are near-duplicates when at least 0.8 of their five-word shingles stand in both in the
    same order; classes follow chains of them. class_id is the smallest ``order`` in the class,
    and that row is kept. Equal texts are one text from the start, so a group of copies costs no
    more than its rows. NULL texts equal the empty text and are duplicates of one another, as are
    texts without words that are equal. NULL orders come last; rows that tie keep one of them.
    An empty table gives an empty table.
    """
    keyed = docs.select(F.struct("*").alias("row"), text_key(text).alias("key"), F.col(order).alias("place"))
    texts = docs.select(text_key(text).alias("key"), text_or_empty(text).alias("text"))
    roots = components(find_links(texts))
    return _classes(keyed, roots)


def _classes(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """Gives each row its class, from the root of its text or else the text alone."""
    places = keyed.groupBy("key", "place").agg(F.count("*").alias("n"))
    rooted = places.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    first = F.min(F.struct(F.col("place").isNull().alias("none"), "place", "key", "n"))
    classes = rooted.groupBy("root").agg(F.sum("n").alias("class_size"), first.alias("first")).where("class_size > 1")
    members = rooted.select("key", "root").distinct().join(classes, "root")
    members = pin(members.select("key", "class_size", "first"))
    some = F.broadcast(members) if members.count() <= 500_000 else members
    found = keyed.join(some, "key", "left")
    alone = F.col("first").isNull()
    kept = alone | ((F.col("key") == F.col("first.key")) & same(F.col("place"), F.col("first.place")))
    marked = found.select(
        "row", "key",
        F.when(alone, F.col("place")).otherwise(F.col("first.place")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        kept.alias("kept"), F.coalesce(F.col("first.n") > 1, F.lit(False)).alias("tied"),
    )
    if members.where("first.n > 1").isEmpty():
        return marked.drop("key", "tied")
    return _one_of_ties(marked)


def _one_of_ties(marked: DataFrame) -> DataFrame:
    """Keeps one of the rows that tie for their class; only those are shuffled."""
    tie = F.col("kept") & F.col("tied")
    first = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("row"))) == 1
    columns = ["row", "class_id", "class_size", "kept"]
    return marked.where(~tie).select(columns).unionByName(marked.where(tie).withColumn("kept", first).select(columns))


def keep_one_of_each(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates."""
    return near_duplicates(docs, text, order).where("kept").select("row.*")

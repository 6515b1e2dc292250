"""Exact Jaccard join of texts on runs of four words, as a product of sparse matrices.

Rows of the incidence matrix are texts, columns are shingles; an entry of the product of the
matrix with its transpose is the number of shingles that two texts share. The columns are taken
in two blocks. The first holds the rarest shingles of each text, of which similar texts share at
least one, so it shows which entries can matter at all; only those are summed over the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tributary.llm.order_minhash import components
from tributary.llm.tables import pin, small_side, text_key, text_or_empty

#: Words in a shingle, and the percentage of their union that linked texts share at least.
SHINGLE, PERCENT = 4, 85
#: Shingles whose hash is below this, three in ten, tell whether any other text can be similar.
SAMPLE_BELOW = int((0.3 - 0.5) * 2**64)
#: Rows of a column that all others are compared with before the rest is searched in full.
CENTRES = 8


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of four words, ASCII capitals in lower case.

    A text of fewer words is one run; one without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    width = min(SHINGLE, len(words))
    if not width:
        return np.zeros(0, np.int64)
    code = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out + code[k : k + len(out)]) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def _per_text(texts: DataFrame, column: str, schema: str, values: Callable[[np.ndarray], tuple]) -> DataFrame:
    """Rows of (``column``, values of the text's shingles) for each row of (``column``, text)."""
    names = [c.split()[0] for c in schema.split(", ")]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [values(shingle_set(text)) for text in part["text"]]
            rows = pd.DataFrame(dict(zip(names[1:], zip(*found))) if found else {n: [] for n in names[1:]})
            yield rows.assign(**{column: part[column].to_numpy()})[names]

    return texts.mapInPandas(run, schema)


def _sampled(shingles: np.ndarray) -> tuple[int, np.ndarray]:
    return len(shingles), shingles[: np.searchsorted(shingles, SAMPLE_BELOW)]


def likely(sets: DataFrame, samples: DataFrame) -> DataFrame:
    """The rows of ``sets`` (key, id, size) that can be similar to another one, by ``samples`` (id, sample).

    Linked texts share at least 85% of the larger one's shingles. So a text is linked with none
    if more than 15% of its shingles are in no other text, be it in the sample alone.
    """
    seen = samples.join(small_side(sets.select("id")), "id", "left_semi").select("id", F.explode("sample").alias("shingle"))
    own = seen.groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    own = own.groupBy("id").agg(F.count("*").alias("own"))
    spare = F.col("size") * (100 - PERCENT)
    return sets.join(own, "id", "left").where((F.col("size") > 0) & (F.coalesce("own", F.lit(0)) * 100 <= spare))


def incidence(full: DataFrame) -> DataFrame:
    """Rows (id, size, shingles) of the matrix, without shingles that only one text has.

    The shingles of a row are ordered from rare to frequent, alike in all rows.
    """
    cells = full.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = cells.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    ranked = F.array_sort(F.collect_list(F.struct("n", "shingle")))
    rows = cells.join(shared, "shingle").groupBy("id").agg(F.first("size").alias("size"), ranked.alias("ranked"))
    return rows.select("id", "size", F.transform("ranked", lambda s: s.shingle).alias("shingles"))


def rare_block(matrix: DataFrame) -> DataFrame:
    """(shingle, id, size, place) of the first block: the rarest 15% of each text's shingles and one more.

    Two texts that share none of these share less than 85%. ``place`` counts the rarer shingles
    of the text. Columns with a single entry are left out.
    """
    own = F.col("size") - F.size("shingles")
    width = F.col("size") - F.ceil(F.col("size") * PERCENT / 100).cast("int") + 1
    first = F.slice("shingles", F.lit(1), F.greatest(width - own, F.lit(0)))
    cells = matrix.select("id", "size", own.alias("own"), F.posexplode(first).alias("nth", "shingle"))
    columns = cells.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    return cells.join(columns, "shingle").select("shingle", "id", "size", (F.col("own") + F.col("nth")).alias("place"))


def _reaches(most: Column, sizes: Column) -> Column:
    """Whether texts of these sizes, summed up, are linked if they share ``most`` shingles."""
    return most * (100 + PERCENT) >= sizes * PERCENT


def centred(block: DataFrame, draws: list[Column]) -> DataFrame:
    """Pairs (a, b) of each entry of a column with the column's centres, the least of each draw."""
    least = [F.min(F.struct(draw.alias("draw"), "id", "size", "root")) for draw in draws]
    centres = block.groupBy("shingle").agg(F.array_distinct(F.array(*least)).alias("centres"))
    met = block.join(centres, "shingle").select("id", "size", "root", F.explode("centres").alias("c"))
    alike = _reaches(F.least("size", "c.size"), F.col("size") + F.col("c.size"))
    return met.where((F.col("root") != F.col("c.root")) & alike).select(F.col("id").alias("a"), F.col("c.id").alias("b")).distinct()


def remaining(block: DataFrame) -> DataFrame:
    """Pairs (a, b) of unlinked classes that can still reach the bound by what they share.

    At the first shingle that both have, they share at most what is left of either text.
    """
    open_columns = block.groupBy("shingle").agg((F.min("root") != F.max("root")).alias("open")).where("open")
    rows = pin(block.join(open_columns, "shingle", "left_semi"))
    own = rows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "shingle"))).alias("own"))
    rows = pin(rows.join(own, "id").withColumn("own", F.transform("own", lambda s: s.shingle)))
    x, y = rows.alias("x"), rows.alias("y")
    left = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place"))
    met = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.id") < F.col("y.id")) & (F.col("x.root") != F.col("y.root"))
    first = F.element_at(F.array_intersect("x.own", "y.own"), 1) == F.col("x.shingle")
    found = x.join(y, met & _reaches(left, F.col("x.size") + F.col("y.size")) & first)
    return found.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def linked(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """The pairs whose entry of the product, summed over both blocks, reaches the bound."""
    a, b = (matrix.select(F.col("id").alias(n), F.col("size").alias(f"size_{n}"), F.col("shingles").alias(f"of_{n}")) for n in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return pairs.join(a, "a").join(b, "b").where(_reaches(shared, F.col("size_a") + F.col("size_b"))).select("a", "b")


def classes(matrix: DataFrame) -> DataFrame:
    """(key, root) of every text that is linked with others; root is the least id it can reach.

    Members of a column first meet its smallest text alone, then eight drawn ones, which links
    large groups at few pairs; pairs within a class need not be compared any more.
    """
    block = pin(rare_block(matrix))

    def rooted(roots: DataFrame) -> DataFrame:
        return block.join(roots.withColumnRenamed("key", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    def with_found(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        known = roots.where("key <> root").select(F.col("key").alias("a"), F.col("root").alias("b"))
        return components(pin(known.unionByName(linked(pin(pairs), matrix))))

    roots = components(pin(linked(pin(centred(block.withColumn("root", F.col("id")), [F.col("size")])), matrix)))
    roots = with_found(roots, centred(rooted(roots), [F.xxhash64(F.lit(k), "shingle", "id") for k in range(CENTRES)]))
    return with_found(roots, remaining(rooted(roots)))


def link_documents(docs: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row per document: ``row`` (its columns as a struct), n_shingles and component_id.

    Texts are linked when 85% of all four-word runs of both stand in both; component_id is the
    smallest ``order`` among the documents that links lead to, the document's own included.
    Equal texts are one text from the start. NULL, empty and wordless texts have no shingles and
    are linked with nothing, not even with one another. NULL orders count last; repeated rows
    are documents of their own. An empty table gives an empty table.
    """
    texts = docs.select(text_key(text).alias("key"), text_or_empty(text).alias("text"))
    found = _per_text(texts, "key", "key binary, size int, sample array<long>", _sampled)
    found = pin(found.withColumn("id", F.monotonically_increasing_id()))
    sets = pin(found.groupBy("key").agg(F.min("id").alias("id"), F.max("size").alias("size")))
    some = small_side(pin(likely(sets, found.select("id", "sample")).select("key", "id")))
    chosen = texts.join(some, "key").groupBy("id").agg(F.first("text").alias("text"))
    matrix = pin(incidence(_per_text(chosen, "id", "id long, shingles array<long>", lambda s: (s,))))
    roots = classes(matrix).withColumnRenamed("key", "id")
    rooted = pin(sets.select("key", "id", "size").join(roots, "id", "left").select("key", "size", F.coalesce("root", "id").alias("root")))
    return _with_components(docs, rooted, text, order)


def _with_components(docs: DataFrame, rooted: DataFrame, text: str, order: str) -> DataFrame:
    keyed = docs.select(F.struct("*").alias("row"), text_key(text).alias("key"), F.col(order).alias("place"))
    places = keyed.select("key", "place").join(small_side(rooted), "key")
    least = places.groupBy("root").agg(F.min("place").alias("component_id"))
    members = pin(rooted.join(least, "root").drop("root"))
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("place"))
    return keyed.join(small_side(members), "key").select("row", F.col("size").cast("long").alias("n_shingles"), component.alias("component_id"))

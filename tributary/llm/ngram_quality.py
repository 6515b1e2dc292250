"""Text quality as perplexity under a Kneser-Ney model of the word order of trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import WORD, pin, same, small_side, text_key, text_or_empty

#: Stand for the places before a text's first word and for its end; words are hashes of 64 bits.
BEGIN, END = 0, 1
#: Words of average held-out text that each document is judged together with.
PRIOR = 20
#: One in so many trusted texts doesn't train the model but shows how it takes unseen text.
HELD_OUT = 5
#: Rows up to which the scored n-grams are sent to every task.
BROADCAST_ROWS = 500_000


def trigrams(texts: DataFrame) -> DataFrame:
    """Each word of a column ``text`` as ``c`` behind the two before it, ``a`` and ``b``, and the text's end likewise.

    Other columns are kept. Texts without words have no rows."""
    others = [c for c in texts.columns if c != "text"]
    found = texts.select(*others, F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)).alias("words"))
    mark = lambda *values: F.array(*[F.lit(v).cast("long") for v in values])
    marked = found.where(F.size("words") > 0).select(*others, F.concat(mark(BEGIN, BEGIN), "words", mark(END)).alias("words"))
    behind = [F.slice("words", k, F.size("words") - 2).alias(name) for k, name in enumerate("abc", 1)]
    return marked.select(*others, *behind).select(*others, F.inline(F.arrays_zip("a", "b", "c")))


def _cut(grams: DataFrame) -> Column:
    """What is taken off the count ``n``: less for n-grams seen once than for others, by how many were seen 1 to 4 times."""
    seen = {r.n: r["count"] for r in grams.where("n BETWEEN 1 AND 4").groupBy("n").count().collect()}
    n = [seen.get(k, 0) for k in range(1, 5)]
    once, twice, more = 0.5, 0.75, 0.9
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        once, twice, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1), k - 0.05) for k in (1, 2, 3))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)


def _interpolated(grams: DataFrame, lower: DataFrame) -> DataFrame:
    """The probability ``p`` of the last word of each ``gram``, given the others.

    Each has the ``context`` before that word, and ``end``, the n-gram without its first word, whose
    probability is in ``lower``. Contexts that training never met leave all to it."""
    counted = grams.withColumn("cut", _cut(grams))
    contexts = counted.where("n > 0").groupBy("context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("back"))
    own = F.coalesce((F.col("n") - F.col("cut")) / F.col("total"), F.lit(0.0))
    rows = counted.join(contexts, "context", "left").join(lower.select(F.col("gram").alias("end"), F.col("p").alias("p_lower")), "end")
    return rows.select("gram", (own + F.coalesce("back", F.lit(1.0)) * F.col("p_lower")).alias("p"))


def kneser_ney(uses: DataFrame) -> DataFrame:
    """The probability ``p`` of ``c`` after ``a`` and ``b`` for every different trigram of ``uses``.

    Interpolated modified Kneser-Ney. Rows with ``trains`` are counted; shorter n-grams count the
    different words seen before them. As n-grams that are only asked for have a count of 0, counts
    and questions meet in one aggregate, and no table of the model is held by one task. Tables meet
    by a 64-bit hash of each n-gram, which sorts far faster than its words.
    """
    pair = lambda first, second: F.xxhash64(first, second)
    counts = F.sum(F.col("trains").cast("long")).alias("n")
    three = pin(uses.groupBy("gram").agg(F.first(pair("a", "b")).alias("context"), F.first("b").alias("b"), F.first("c").alias("c"), counts))
    seen = F.sum((F.col("n") > 0).cast("long")).alias("n")
    two = pin(three.groupBy(pair("b", "c").alias("gram")).agg(F.first("b").alias("context"), F.first("c").alias("end"), seen))
    one = pin(two.groupBy(F.col("end").alias("gram")).agg(seen))
    words = one.withColumn("cut", _cut(one))
    all_words = words.agg(F.sum("n").alias("total"), F.sum("cut").alias("cut"), F.count_if(F.col("n") > 0).alias("kinds")).first()
    total = all_words.total or 1
    unseen = (all_words.cut / total if all_words.total else 1.0) / (all_words.kinds + 1)
    p_one = words.select("gram", ((F.col("n") - F.col("cut")) / total + unseen).alias("p"))
    return _interpolated(three.select("gram", "context", pair("b", "c").alias("end"), "n"), _interpolated(two, p_one))


def scores(texts: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """The log probability ``log_p`` and the number of ``places`` of each different text.

    ``texts`` has key, text and ``trains``. Places are words and the end. Texts without words have no row."""
    uses = trigrams(texts).withColumn("gram", F.xxhash64("a", "b", "c"))
    model = small_side(pin(kneser_ney(uses).select("gram", F.ln("p").alias("log_p"))), broadcast_rows)
    copies = F.count_if("ends")  # each copy of a text ends once
    return uses.select("key", "gram", (F.col("c") == END).alias("ends")).join(model, "gram").groupBy("key").agg(
        (F.sum("log_p") / copies).alias("log_p"), (F.count("*") / copies).alias("places")
    )


def classify(
    docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, slack: float = 1.1, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """One row per document: ``row`` (its columns as a struct), perplexity, threshold and kept.

    Perplexity is per word, by the two words before it. As a few words say little, each document is
    taken together with 20 words of average trusted text.

    ``trusted_ids`` (doc_id) names the documents whose text is trusted. Four in five of their texts
    train the model. The others are held out, as a model takes unseen text worse than what it was
    trained on: a document is kept up to ``slack`` times the perplexity that the share ``quantile``
    of the held-out documents of its language stays below. Languages without any are held against
    all. Documents without words are not kept; NULL languages form one language; repeated rows are
    judged alike; without held-out documents all that have words are kept.
    """
    ids = small_side(pin(trusted_ids.select(F.col("doc_id").alias("trusted_id")).distinct()))
    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key"), text_or_empty().alias("text"))
    known = rows.join(ids, F.col("row.doc_id") == F.col("trusted_id"), "left").withColumn("trusted", F.col("trusted_id").isNotNull())
    held_out = F.col("trusted") & (F.pmod(F.xxhash64("key"), F.lit(HELD_OUT)) == 0)
    scored = pin(scores(known.select("key", "text", (F.col("trusted") & ~held_out).alias("trains")), broadcast_rows))
    held = pin(known.where(held_out).select(F.col("row.lang").alias("lang"), "key").join(scored, "key").drop("key"))
    average = held.agg(F.try_divide(F.sum("log_p"), F.sum("places")).alias("log_p")).first().log_p or 0.0
    perplexity = F.exp((PRIOR * -average - F.col("log_p")) / (F.col("places") + PRIOR)).alias("perplexity")
    limit = (F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000)) * slack).alias("limit")
    held = held.select("lang", perplexity)
    languages = held.groupBy(F.col("lang").alias("of_lang")).agg(limit)
    overall = held.agg(limit).first().limit
    found = rows.select("row", "key").join(scored.select("key", perplexity), "key", "left")
    found = found.join(F.broadcast(languages), same(F.col("row.lang"), F.col("of_lang")), "left")
    threshold = F.coalesce("limit", F.lit(overall).cast("double"))
    kept = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return found.select("row", "perplexity", threshold.alias("threshold"), kept.alias("kept"))

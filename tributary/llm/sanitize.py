"""Find and generalise personal data, and terms that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import pin, small_side, text_key, text_or_empty

#: Patterns of the protected kinds, in the order in which spans are listed. Each finds the same
#: spans as its plain form, but starts only where a span can begin, so that long runs cost no more.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text can't hold the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
TERM = r"(?<!\p{L})\p{L}++"


#: Running sums are taken within runs of this many values, then over the runs.
RUN = 256


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column) -> Column:
    """For each integer of an array, the sum up to and including it; the work grows with the array, not its square."""
    zero = F.array(F.lit(0))
    add = lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v))
    within = lambda start, run: F.slice(F.aggregate(run, F.array(start), add), 2, RUN)
    total = lambda run: F.aggregate(run, F.lit(0), lambda n, v: n + v)

    def over(runs: Column) -> Column:
        starts = F.aggregate(F.transform(runs, total), zero, add)
        return F.flatten(F.zip_with(F.slice(starts, 1, F.size(runs)), runs, within))

    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN).cast("int")), lambda k: F.slice(v, k * RUN + 1, RUN))
    return bound(values, lambda v: F.when(F.size(v) > 0, bound(cut(v), over)).otherwise(v))


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches as structs of start, end (code points, end exclusive) and value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)

    def placed(found: Column) -> Column:
        # a match starts behind the match before it and the text between them
        steps = F.zip_with(F.slice(between, 1, F.size(found)), F.slice(F.concat(F.array(F.lit("")), found), 1, F.size(found)), lambda n, m: n + F.length(m))
        return F.zip_with(running_sums(steps), found, lambda at, m: F.struct(at.alias("start"), (at + F.length(m)).alias("end"), m.alias("value")))

    return bound(found, placed)


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(back, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.substring(part, -3, 3).cast("int") <= 255))
    if kind == "card":
        return luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def entity_spans(text: Column) -> Column:
    """Spans of protected kinds: structs of kind, start, end and value, by kind and start."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")

    def of(kind: str, pattern: str) -> Column:
        sound = F.filter(matches(text, pattern), lambda m: valid(kind, m.value))
        fields = [F.lit(kind).alias("kind")]
        named = F.transform(sound, lambda m: F.struct(*fields, *(m[f].alias(f) for f in ("start", "end", "value"))))
        possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
        return F.when(possible & text.rlike(pattern), named).otherwise(none)

    return F.concat(*(of(kind, pattern) for kind, pattern in PATTERNS.items()))


def windows(rows: DataFrame, size: int, reach: int) -> DataFrame:
    """Cut texts into windows of ``size`` characters, each with its neighbours' text and the spans around it.

    ``text`` begins ``at`` characters into the document; a window answers for the ends of spans
    from ``low`` to below ``high``. ``size`` must exceed ``reach``. (Outer forms of exploding keep
    Spark from computing the arrays once more to see whether they are empty.)
    """
    parts = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{size}}}+"), F.lit(0))

    def window(parts: Column, i: Column) -> Column:
        low, high = F.greatest("low", F.col("at") + i * size), F.least("high", F.col("at") + (i + 1) * size)
        return F.struct(
            (F.col("at") + F.greatest(i - 1, F.lit(0)) * size).alias("at"), low.alias("low"), high.alias("high"),
            F.array_join(F.slice(parts, F.greatest(i, F.lit(1)), F.when(i == 0, 2).otherwise(3)), "").alias("text"),
            F.filter("spans", lambda s: (s.end >= low - reach) & (s.start <= high + reach)).alias("spans"),
        )

    held = lambda i: (F.col("at") + i * size < F.col("high")) & (F.col("at") + (i + 1) * size > F.col("low"))
    numbers = F.filter(F.sequence(F.lit(0), F.floor(F.length("text") / size).cast("int")), held)
    cut = bound(parts, lambda p: F.transform(numbers, lambda i: window(p, i)))
    return rows.select("key", "n", "size", F.inline_outer(F.filter(cut, lambda w: F.size(w.spans) > 0))).where("low IS NOT NULL")


def neighbours(hits: DataFrame, reach: int) -> DataFrame:
    """Words within ``reach`` characters of an entity, with their places.

    Long texts are cut into windows first, large ones and then small ones, so that no word is held
    against the entities of a whole text.
    """
    whole = hits.select("key", "n", F.length("text").alias("size"), F.lit(0).alias("at"), F.lit(0).alias("low"), (F.length("text") + 1).alias("high"), "text", "spans")
    rows = windows(windows(whole, 512 * (reach + 1), reach), 8 * (reach + 1), reach)
    own = lambda place: (place >= F.col("low")) & (place < F.col("high"))

    def side(s: Column, begin: Column, stop: Column) -> Column:
        return F.struct(s.value.alias("entity"), begin.alias("at"), F.substring("text", begin - F.col("at") + 1, stop - begin).alias("part"))

    before = F.transform(F.filter("spans", lambda s: own(s.start)), lambda s: side(s, F.greatest(s.start - reach, F.lit(0)), s.start))
    after = F.transform(F.filter("spans", lambda s: own(s.end)), lambda s: side(s, s.end, s.end + reach))
    near = rows.select("key", "n", "spans", "size", F.explode_outer(F.concat(before, after)).alias("side"))
    terms = near.select("key", "n", "spans", "size", "side", F.explode_outer(matches(F.col("side.part"), TERM)).alias("term"))
    begin, stop = F.col("side.at") + F.col("term.start"), F.col("side.at") + F.col("term.end")
    cut = ((F.col("term.start") == 0) & (begin > 0)) | ((F.col("term.end") == F.length("side.part")) & (stop < F.col("size")))
    inside = F.exists("spans", lambda s: (s.start < stop) & (s.end > begin))
    return terms.where(~cut & ~inside).select("key", "n", "side.entity", F.lower("term.value").alias("term"), begin.alias("start"), stop.alias("end"))


def revealing_terms(docs: DataFrame, hits: DataFrame, threshold: float, support: int, reach: int) -> DataFrame:
    """Terms that disclose an entity.

    With probabilities over all documents, a term t discloses as much of an entity e as their
    pointwise mutual information, log P(e|t) / P(e); e itself carries -log P(e). Terms that
    disclose the share ``threshold`` of that are taken, if they stand by e in at least
    ``support`` different texts.
    """
    near = neighbours(hits, reach)
    texts = near.groupBy("entity", "term", "key").agg(F.first("n").alias("n"))
    joint = pin(texts.groupBy("entity", "term").agg(F.count("*").alias("texts"), F.sum("n").alias("joint")).where(F.col("texts") >= support))
    terms = small_side(pin(joint.select("term").distinct()))
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text_or_empty()), F.lit(TERM), F.lit(0))))
    frequency = docs.select(words.alias("term")).join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("with_term"))
    entities = hits.select("n", F.explode(F.array_distinct("spans.value")).alias("entity")).groupBy("entity").agg(F.sum("n").alias("with_entity"))
    total = F.lit(docs.count())
    disclosed = F.log2(F.col("joint") * total / (F.col("with_term") * F.col("with_entity")))
    carried = F.log2(total / F.col("with_entity"))
    told = joint.join(frequency, "term").join(entities, "entity").where((carried > 0) & (disclosed >= carried * threshold))
    return told.select("term").distinct()


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Spans (key, ``more``) of every occurrence of the terms in any document, outside of entities."""
    words = F.explode(F.array_distinct(F.regexp_extract_all(text_or_empty(), F.lit(TERM), F.lit(0))))
    spelled = docs.select(text_key().alias("key"), words.alias("word")).withColumn("term", F.lower("word"))
    held = pin(spelled.join(small_side(terms), "term", "left_semi").groupBy("key").agg(F.array_sort(F.collect_set("word")).alias("words")))
    texts = docs.select(text_key().alias("key"), text_or_empty().alias("text")).join(small_side(held), "key").dropDuplicates(["key"])
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    found = texts.withColumn("pattern", pattern).select("key", entity_spans(F.col("text")).alias("spans"), matches(F.col("text"), F.col("pattern")).alias("found"))
    outside = F.filter("found", lambda m: ~F.exists("spans", lambda s: (s.start < m.end) & (s.end > m.start)))
    return found.select("key", F.transform(outside, lambda m: F.struct(F.lit("term").alias("kind"), m.start.alias("start"), m.end.alias("end"), F.lower(m.value).alias("value"))).alias("more"))


def find_personal_data(docs: DataFrame, threshold: float = 0.8, support: int = 3, reach: int = 60) -> DataFrame:
    """One row per document: ``row`` (its columns as a struct), ``spans`` and ``more``.

    ``spans`` holds emails, IP addresses, card and phone numbers; ``more`` every occurrence, in
    any document, of the terms that by their co-occurrence over all documents give them away. NULL texts are empty and
    have no spans; equal texts get equal spans; an empty table gives an empty table.
    """
    found = docs.select(F.struct("*").alias("row"), text_key().alias("key"), text_or_empty().alias("text"), entity_spans(text_or_empty()).alias("spans"))
    hits = found.where(F.size("spans") > 0).groupBy("key").agg(F.first("text").alias("text"), F.first("spans").alias("spans"), F.count("*").alias("n"))
    more = pin(term_spans(docs, pin(revealing_terms(docs, pin(hits), threshold, support, reach))))
    if more.count() <= 200_000:
        more = F.broadcast(more)
    return found.drop("text").join(more, "key", "left").select("row", "spans", F.coalesce("more", F.array()).alias("more"))


def generalised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping ones the first."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def put(done: Column, s: Column) -> Column:
        part = F.concat(done.out, F.substring(text, done["at"] + 1, s.start - done["at"]), F.lit("["), s.kind, F.lit("]"))
        return F.when(s.start >= done["at"], F.struct(s.end.alias("at"), part.alias("out"))).otherwise(done)

    return F.aggregate(ordered, begin, put, lambda done: F.concat(done.out, F.substring(text, done["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with personal data and revealing terms generalised; NULL texts stay NULL."""
    found = find_personal_data(docs, **settings)
    clean = generalised(F.col("row.text"), F.concat("spans", "more"))
    return found.select(*(clean.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))

"""Personal data in texts that hold very many entities."""

import re
import time

from pyspark.sql import functions as F

from tributary.llm import sanitize


def test_neighbours_of_long_texts_equal_a_plain_search(spark):
    # made-up addresses among words; every text is longer than a window
    words = ["Ann", "writes", "to", "żółw", "and", "😀", "often"]
    texts = [" ".join(f"{words[i * k % 7]} {words[i % 5]} u{i}@mail.example" if i % k else words[i % 7] * 9 for i in range(400)) for k in (2, 3, 11)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "key int, text string")
    hits = docs.withColumns({"spans": sanitize.entity_spans(F.col("text")), "n": F.lit(1)})
    found = sorted((r.key, r.entity, r.term, r.start, r.end) for r in sanitize.neighbours(hits, 60).collect())
    wanted = []
    for key, text in enumerate(texts):
        spans = [m.span() for m in re.finditer(r"[\w.]+@[\w.]+", text)]
        terms = [m for m in re.finditer(r"[^\W\d_]+", text) if not any(a < m.end() and b > m.start() for a, b in spans)]
        for a, b in spans:
            for m in terms:
                # a word that ends where the search does may go on behind it
                before = a - 60 < m.start() < a or m.start() == 0 and a <= 60
                after = b <= m.start() and m.end() < b + 60 or b <= m.start() and m.end() == len(text) <= b + 60
                if before or after and m.start() > b:
                    wanted.append((key, text[a:b], m.group().lower(), m.start(), m.end()))
    assert found == sorted(wanted)


def test_a_text_with_100000_addresses_is_searched_in_time(spark):
    text = " ".join(f"write to user{i}@mail.example or call" for i in range(100_000))  # made-up addresses
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    start = time.monotonic()
    spans = {r.doc_id: r.spans for r in sanitize.find_personal_data(docs).select("row.doc_id", "spans").collect()}
    assert time.monotonic() - start < 150  # hours, if the work grew with the square
    assert [(s.start, s.end) for s in spans[1]] == [m.span() for m in re.finditer(r"user\d+@mail\.example", text)]
    assert spans[2] == spans[3] == []

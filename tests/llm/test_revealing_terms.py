"""Terms that give personal data away, wherever they stand; names and addresses are made up."""

from tributary.llm import sanitize


def test_terms_are_generalised_in_every_document(spark):
    told = [(k, f"number {k} Li wrote from li@mail.org " + "and so on " * 20 + "said Li") for k in range(4)]
    others = [(10 + k, f"number {k} wrote from here and said so on") for k in range(80)]
    docs = spark.createDataFrame([*told, *others, (100, "Here LI stands alone, not Lisa. li"), (101, None)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in sanitize.sanitise(docs).collect()}
    assert out[100] == "Here [term] stands alone, not Lisa. [term]" and out[101] is None
    assert all("[term] wrote from [email]" in out[k] and out[k].endswith("said [term]") for k in range(4))
    assert all(out[k] == text for k, text in others)

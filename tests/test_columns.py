"""Column-shape operators on small rows built here, including odd names and values."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators.columns import conform_to_schema, drop_duplicate_columns, rename_by_mapping, to_source_dialect
from tributary.plans.model import VISIT


def test_drop_duplicate_columns_keeps_leftmost(spark):
    df = spark.createDataFrame([("a", "b", None, None)], "x string, y string, x2 string, y2 string").toDF("x", "y", "x", "y")
    out = drop_duplicate_columns(df)
    assert out.columns == ["x", "y"]
    assert out.first() == ("a", "b")


def test_rename_by_mapping_collision_unmapped_and_case(spark):
    df = spark.createDataFrame([("1", "2", "3", "4")], "a string, b string, keep string, A string")
    out = rename_by_mapping(df, {"a": "id", "b": "id", "A": "upper"})
    assert out.columns == ["id", "keep", "upper"]
    assert out.first() == ("1", "3", "4")
    assert rename_by_mapping(df, {}).columns == df.columns


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(["p", "q", "r", "s"]), min_size=1, max_size=4, unique=True), st.data())
def test_dialect_round_trip_is_identity(spark, names, data):
    canon = [f"c_{n}" for n in names]
    mapping = dict(zip(names, canon))
    values = data.draw(st.lists(st.one_of(st.none(), st.text(max_size=5)), min_size=len(names), max_size=len(names)))
    df = spark.createDataFrame([tuple(values)], ", ".join(f"{n} string" for n in names))
    back = to_source_dialect(rename_by_mapping(df, mapping), mapping)
    assert back.columns == names
    assert back.collect() == df.collect()


def test_conform_to_schema_parses_and_fills(spark):
    # made-up visit rows, with dates that do not parse
    rows = [("V1", "2025-01-02", "x"), ("V2", "2025-01-03 10:11:12", "y"), ("V3", "31/02/2025", "z"),
            ("V4", "TBD", None), ("V5", "2025-02-31", None), ("V6", None, None)]
    df = spark.createDataFrame(rows, "visit_id string, visit_date string, extra string")
    out = conform_to_schema(df, VISIT.columns)
    assert out.columns == VISIT.names
    got = {r["visit_id"]: r["visit_date"] for r in out.collect()}
    assert str(got["V1"]) == "2025-01-02" and str(got["V2"]) == "2025-01-03"
    assert got["V3"] is None and got["V4"] is None and got["V5"] is None and got["V6"] is None
    assert out.where(F.col("visit_time").isNotNull()).count() == 0


def test_conform_to_schema_strict_fails_on_bad_text(spark):
    import pytest

    df = spark.createDataFrame([("V1", "TBD")], "visit_id string, visit_date string")
    with pytest.raises(Exception):
        conform_to_schema(df, VISIT.columns, strict=True).collect()

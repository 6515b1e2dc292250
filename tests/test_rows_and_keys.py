"""Row operators, hashes and surrogate keys."""

import hashlib

from pyspark.sql import functions as F

from tributary.functions.keys import content_hash, record_hash, surrogate_key
from tributary.operators.rows import dedup_content, require_keys, stack_roles


def test_require_keys(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("", None), ("", "")], "k1 string, k2 string")
    assert require_keys(df, ["k1", "k2"]).count() == 2
    assert require_keys(df, []).count() == 4


def test_dedup_content_nulls_equal_and_idempotent(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", ""), ("A", None)], "x string, y string")
    once = dedup_content(df)
    assert once.count() == 3
    assert dedup_content(once).count() == 3


def test_dedup_content_with_ignored_columns_keeps_one_real_row(spark):
    df = spark.createDataFrame([("a", 2, "h2"), ("a", 1, "h1")], "x string, t int, h string")
    out = dedup_content(df, ignore=("t", "h")).collect()
    assert [tuple(r) for r in out] == [("a", 1, "h1")]


def test_stack_roles_two_rows_per_input(spark):
    df = spark.createDataFrame(
        [("O1", "Ann", None, "D1", "Bob", "Surgery", "H1", "s", "f.csv"), (None, None, None, None, None, None, "H1", "s", "f.csv")],
        "owner_id string, owner_first_name string, owner_email string, doctor_id string, doctor_first_name string, "
        "doctor_specialization string, hospital_id string, source_system string, file_name string",
    )
    out = stack_roles(df)
    assert out.count() == 4
    rows = {(r["user_type"], r["user_id"]): r for r in out.collect()}
    assert rows[("OWNER", "O1")]["specialization"] is None
    assert rows[("DOCTOR", "D1")]["specialization"] == "Surgery"


def test_record_hash_collides_where_content_hash_does_not(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    out = df.select(record_hash(["x", "y", "z"]).alias("r"), content_hash(["x", "y", "z"]).alias("c")).collect()
    assert out[0]["r"] == out[1]["r"] == hashlib.sha256(b"a||b").hexdigest()
    assert out[0]["c"] != out[1]["c"]


def test_surrogate_key_matches_definition(spark):
    df = spark.createDataFrame([("hospital_a", "H011_O1"), ("hospital_b", "Ünïcode")], "s string, x string")
    got = [r[0] for r in df.select(surrogate_key("s", "x")).collect()]
    want = [int(hashlib.sha256(f"{s}|{x}".encode()).hexdigest()[:15], 16) for s, x in [("hospital_a", "H011_O1"), ("hospital_b", "Ünïcode")]]
    assert got == want
    assert df.select(surrogate_key("s", F.lit(None).cast("string"))).first()[0] is None

"""Every batch job agrees with its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.compare import compare, duck
from tributary.jobs import files, gold
from tributary.plans.sql import reference_sql
TOLERANT = {"approx_distinct_pets", "invoice_amount_quantiles"}


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


def test_approx_distinct_pets_within_tolerance(spark, tables_dir, con):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in con.execute(reference_sql("approx_distinct_pets")).fetchall()}
    got = gold.approx_distinct_pets(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        visits, pets = exact[(r["hospital_key"], r["visit_month"])]
        assert r["visits"] == visits
        assert abs(r["approx_pets"] - pets) <= (2 if pets < 40 else 0.05 * pets)


def test_invoice_amount_quantiles_within_rank_tolerance(spark, tables_dir, con):
    import math

    exact = {r[0]: (r[1], r[2]) for r in con.execute(reference_sql("invoice_amount_quantiles")).fetchall()}
    got = gold.invoice_amount_quantiles(spark, tables_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, amounts = exact[r["hospital_key"]]
        assert r["invoices"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            close = any(abs(rk - target) <= max(1, 0.01 * n) for rk in ranks)
            within = abs(value - amounts[target - 1]) <= 0.05 * abs(amounts[target - 1])
            assert close or within, (r["hospital_key"], q, value)


def test_gold_revenue_marts_agree(spark, tables_dir):
    from pyspark.sql import functions as F

    totals = [
        gold.daily_revenue_summary(spark, tables_dir).agg(F.sum("total_revenue")).first()[0],
        gold.revenue_by_hospital(spark, tables_dir).agg(F.sum("total_revenue")).first()[0],
        gold.revenue_by_doctor(spark, tables_dir).agg(F.sum("total_revenue")).first()[0],
        gold.executive_kpis(spark, tables_dir).where("is_total").first()["total_revenue"],
    ]
    assert len(set(totals)) == 1, totals

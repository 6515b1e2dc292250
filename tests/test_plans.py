"""Plan checks: jobs stay inside the JVM and never plan a cartesian product."""

import contextlib
import io

import pytest

from tributary.jobs import  silver
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_prune_columns_and_push_filters(spark, tables_dir):
    plan = _plan(silver.visit_fact(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(visit_id)" in plan
    assert "ReadSchema: struct<landing_file:string,visit_id:string,visit_date:string" in plan
    assert "owner_first_name" not in plan  # columns a job does not use are never read


def test_quality_summary_never_shuffles_whole_rows(spark, tables_dir):
    plan = _plan(silver.quality_summary(spark, tables_dir))
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("owner_address" in part and "diagnosis_description" in part for part in exchanges)

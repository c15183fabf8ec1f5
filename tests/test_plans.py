"""Physical plans stay on the JVM, avoid cartesian products and prune scans."""

from __future__ import annotations

import pytest

from ivrlake.plans import ivr_jobs, school_jobs
from tests.conftest import table_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PRODUCTS = ("CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = [
    ivr_jobs.enrich_calls, ivr_jobs.vdn_aggregation, ivr_jobs.first_document, ivr_jobs.first_customer_phone,
    ivr_jobs.first_billing_account, ivr_jobs.neighbour_calls, ivr_jobs.repeat_calls,
    ivr_jobs.repeat_calls_clock_hours, ivr_jobs.repeat_call_episodes, ivr_jobs.repeat_call_rate_by_day,
    ivr_jobs.repeat_call_rate_by_vdn, ivr_jobs.outage_calls_by_day, ivr_jobs.customer_lookup_rate_by_day,
    ivr_jobs.calls_by_segment_language, ivr_jobs.duration_quantiles_by_vdn, ivr_jobs.hot_callers_by_day,
    ivr_jobs.approx_distinct_callers_by_day, ivr_jobs.calls_per_customer_document, ivr_jobs.ivr_input_audit,
    school_jobs.conform_modulo, school_jobs.audit_school_tables, school_jobs.fk_enrolment_alumno,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_and_no_products(spark, job):
    plan = _plan(job(spark, table_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PRODUCTS if n in plan]


def test_hot_callers_uses_group_limit(spark):
    plan = _plan(ivr_jobs.hot_callers_by_day(spark, table_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_detail_step_join_spreads_call_only_rows(spark):
    plan = _plan(ivr_jobs.detail_of(spark, table_dir("sf0.001")))
    assert "coalesce(_m_ivr_id" in plan


def test_audit_counts_repeats_after_the_shuffle(spark):
    plan = _plan(ivr_jobs.ivr_input_audit(spark, table_dir("sf0.001")))
    assert "REPARTITION_BY_COL" in plan


def test_call_key_is_common_to_a_call_group(spark):
    from pyspark.sql import functions as F

    from ivrlake.functions import round_half_away
    from ivrlake.functions.columns import call_key

    ids = spark.createDataFrame([(x,) for x in (0.0, -0.0, 0.49999999999999994, 0.5, 1.49, 1.5, 2.5, 3.0, 3.49, -2.5, 1e18, 1e300)], "id double")
    keys = ids.groupBy(round_half_away("id")).agg(F.count_distinct(call_key("id")).alias("n"))
    assert {r["n"] for r in keys.collect()} == {1}


def test_detail_shuffles_modules_and_steps_once(spark):
    detail = ivr_jobs.pseudonymise_detail(spark, table_dir("sf0.001"), "made up for this test")
    assert detail.collect()
    final = detail._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line]
    # One scan for the rows to join, whose shuffle is used twice, and one for rows without a key.
    assert [sum(column in line for line in scans) for column in ("module_name", "step_name")] == [2, 2]

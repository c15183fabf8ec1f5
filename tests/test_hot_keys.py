"""Hot-key paths give the same rows as the plain windows.

A low threshold sends the monitoring line, the NULL call group and other busy
keys through range-partitioned numbering and stitching.
"""

from __future__ import annotations

import pytest

from ivrlake.operators import features
from ivrlake.plans import ivr_jobs
from ivrlake.plans import reference_sql as R
from ivrlake.sources import read_input
from tests.conftest import assert_same_rows, duckdb_rows, table_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_numbering_hot_groups(spark, scale):
    base = table_dir(scale)
    got = features.mass_outage_flag(ivr_jobs.detail_of(spark, base), hot_rows=20).collect()
    assert_same_rows(got, duckdb_rows(base, R.MASS_OUTAGE_FLAG_SQL), f"mass_outage_flag hot@{scale}")


def test_hot_split_is_taken(spark):
    from ivrlake.operators.skew import split_hot

    calls = read_input(spark, table_dir("sf0.01"), "ivr_calls")
    cold, hot, n = split_hot(calls.select("phone_number"), ["phone_number"], 100)
    assert hot is not None and n > 100
    assert cold.count() + hot.count() == calls.count()


def test_heavy_call_ids_choose_split_joins(spark):
    from ivrlake.operators.detail import call_detail
    from ivrlake.operators.skew import looks_heavy

    base = table_dir("sf0.01")
    calls = read_input(spark, base, "ivr_calls")
    assert not looks_heavy(calls, "ivr_id", 2_000_000)
    assert looks_heavy(calls, "ivr_id", 10, fraction=1.0) is False
    modules = read_input(spark, base, "ivr_modules")
    assert looks_heavy(modules, "ivr_id", 2, fraction=1.0)
    spark.conf.set("ivrlake.hotKeyRows", "2")
    try:
        split = call_detail(calls, modules, read_input(spark, base, "ivr_steps"))
        plan = split._jdf.queryExecution().executedPlan().toString()
        assert "FullOuter" not in plan and "LeftAnti" in plan
    finally:
        spark.conf.unset("ivrlake.hotKeyRows")
    assert_same_rows(split.collect(), duckdb_rows(base, R.BUILD_IVR_DETAIL_SQL), "split detail")

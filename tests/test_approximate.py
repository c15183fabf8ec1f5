"""Approximate reports stay within their stated error."""

from __future__ import annotations

import duckdb
import pytest

from ivrlake.plans import ivr_jobs
from tests.conftest import duckdb_rows, table_dir

EXACT_CALLERS = """
SELECT strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') AS d, count(DISTINCT phone_number)
FROM ivr_calls WHERE phone_number <> 'UNKNOWN' GROUP BY 1
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_callers_within_five_percent(spark, scale):
    base = table_dir(scale)
    exact = dict(duckdb_rows(base, EXACT_CALLERS))
    got = {r["start_date_id"]: r["callers"] for r in ivr_jobs.approx_distinct_callers_by_day(spark, base).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n, day
        else:
            assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


DURATIONS = """
WITH e AS (
  SELECT DISTINCT *, (epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS total_duration
  FROM ivr_calls
)
SELECT CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT' WHEN starts_with(vdn_label, 'TECH') THEN 'TECH'
            WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END AS g, total_duration
FROM e WHERE total_duration IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duration_quantiles_rank_error(spark, scale):
    base = table_dir(scale)
    values: dict[str, list[int]] = {}
    for g, d in duckdb_rows(base, DURATIONS):
        values.setdefault(g, []).append(d)
    rows = ivr_jobs.duration_quantiles_by_vdn(spark, base).collect()
    assert {r["vdn_aggregation"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["vdn_aggregation"]])
        n = len(vals)
        assert r["calls"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(v < got for v in vals)
            at_most = sum(v <= got for v in vals)
            target = q * n
            # Some rank of the returned value lies within 1% of n from q * n.
            assert below - 0.01 * n <= target <= at_most + 0.01 * n, (r["vdn_aggregation"], q, got)


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall() == [(1,)]

"""Laws of the call-log operators on generated and real call logs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from hypothesis import strategies as st

from ivrlake.functions import clean_integer
from ivrlake.plans import ivr_jobs
from tests.conftest import table_dir

BASE = dt.datetime(2025, 1, 1)

# Generated call logs: a few call ids and numbers so that keys collide, repeats
# occur and orphans appear on every side.
ids = st.sampled_from([1.0, 2.0, 3.0, 4.0])
phones = st.sampled_from(["600", "601", "UNKNOWN", None])
starts = st.integers(min_value=0, max_value=4 * 24 * 3600).map(lambda s: BASE + dt.timedelta(seconds=s))
call = st.tuples(ids, phones, st.none(), st.sampled_from(["ATC_X", "TECH", None]), starts, st.none(),
                 st.none(), st.none(), st.none(), st.none())
module = st.tuples(ids, st.integers(1, 2), st.sampled_from(["AVERIA_MASIVA", "WELCOME"]), st.none(), st.none())
step = st.tuples(ids, st.integers(1, 2), st.integers(1, 2), st.sampled_from(["CUSTOMERINFOBYDNI.TX", "MENU"]),
                 st.sampled_from(["ok", "KO"]), st.none(), st.sampled_from(["DNI", None]),
                 st.sampled_from(["1A", "UNKNOWN", None]), st.none(), st.none())


def brute_detail(calls, modules, steps):
    """The two full outer joins, written as nested loops over the rows."""
    cm = []
    used_m = set()
    for c in calls:
        hit = [j for j, m in enumerate(modules) if m[0] == c[0]]
        used_m.update(hit)
        cm += [(c, modules[j]) for j in hit] or [(c, None)]
    cm += [(None, m) for j, m in enumerate(modules) if j not in used_m]
    out, used_s = [], set()
    for c, m in cm:
        hit = [j for j, s in enumerate(steps) if m is not None and s[0] == m[0] and s[1] == m[1]]
        used_s.update(hit)
        out += [(c, m, steps[j]) for j in hit] or [(c, m, None)]
    out += [(None, None, s) for j, s in enumerate(steps) if j not in used_s]
    return Counter((c and c[0], m and m[1], s and s[2]) for c, m, s in out)


def test_per_call_rows_occur_in_summary(spark):
    base = table_dir("sf0.01")
    per_call = ivr_jobs.build_ivr_summary_per_call(spark, base)
    full = ivr_jobs.build_ivr_summary(spark, base)
    calls = spark.read.parquet(f"{base}/ivr_calls.parquet").groupBy("ivr_id").count().where("count = 1")
    singles = per_call.join(calls.withColumnRenamed("ivr_id", "ivr_id"), "ivr_id", "left_semi")
    assert singles.exceptAll(full.select(*per_call.columns)).count() == 0
    assert singles.count() > 0


def test_independent_of_partition_count(spark):
    base = table_dir("odd")
    results = []
    for n in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append((
            sorted(map(tuple, ivr_jobs.build_ivr_summary_per_call(spark, base).collect()), key=str),
            sorted(map(tuple, ivr_jobs.mass_outage_flag(spark, base).select("calls_ivr_id", "masiva_ig").collect()), key=str),
            sorted(map(tuple, ivr_jobs.repeat_call_episodes(spark, base).collect()), key=str),
        ))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_clean_integer_idempotent_on_real_calls(spark):
    once = ivr_jobs.clean_integer_calls(spark, table_dir("odd"))
    twice = once.select(*[clean_integer(c).alias(c) if c in ("total_duration", "steps_module") else c
                          for c in once.columns])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert spark.sql("SELECT clean_integer(NULL) AS a, clean_integer(7) AS b").collect()[0] == (-999999, 7)

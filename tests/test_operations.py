"""Phone-line load, outages, customers, deliveries and tokens over small hand-worked call logs."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ivrlake.operators import capacity, customers, delivery, outages, privacy
from ivrlake.operators.features import mass_outage_flag
from ivrlake.operators.skew import sequence_by_range
from ivrlake.sources.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS
from tests.fixtures import frames, ts
from tests.test_storage import _plan


def _calls(spark, *rows):
    """Calls of (id, number, start, end, steps, modules)."""
    return spark.createDataFrame(
        [(float(i), n, None, None, ts(s), e and ts(e), None, None, *(rest or (None, None))) for i, n, s, e, *rest in rows], IVR_CALLS
    )


def test_peak_of_calls(spark):
    calls = _calls(
        spark,
        (1, "a", "2025-01-01 10:00:00", "2025-01-01 10:05:00"), (1, "a", "2025-01-01 09:00:00", None),  # an early copy
        (2, "b", "2025-01-01 10:05:00", "2025-01-01 10:10:00"),  # starts as the first ends
        (3, "c", "2025-01-01 10:04:59.999999", "2025-01-01 10:05:00.000001"),
        (4, "d", "2025-01-01 23:50:00", "2025-01-04 00:00:00"),  # touches three dates, not the fourth
        (5, "e", "2025-01-02 08:00:00", "2025-01-02 08:00:00"), (6, "f", "2025-01-05 08:00:00", "2025-01-05 07:00:00"),
    )
    peaks = sorted(map(tuple, capacity.peak_concurrent_calls_by_day(calls.unionAll(calls)).collect()))
    assert peaks == [
        ("20250101", 2, ts("2025-01-01 10:04:59.999999")), ("20250102", 1, ts("2025-01-02 00:00:00")), ("20250103", 1, ts("2025-01-03 00:00:00")),
    ]
    assert capacity.peak_concurrent_calls_by_day(calls.limit(0)).count() == 0


def test_busy_day_is_spread_by_minute(spark):
    plan = _plan(capacity.peak_concurrent_calls_by_day(_calls(spark, (1, "a", "2025-01-01 10:00:00", "2025-01-01 10:05:00"))))
    assert "minute" in plan and "SinglePartition" not in plan


def test_outage_periods(spark):
    hours = {8: (10, 2), 9: (5, 1), 10: (10, 1), 11: (1, 1), 13: (2, 2)}  # hour: calls, those that passed the outage module
    rows, hit, id = [], [], 0
    for hour, (n, affected) in hours.items():
        for k in range(n):
            id += 1
            rows.append((id, "UNKNOWN" if k == 0 else f"n{k}", f"2025-03-30 {hour:02}:30:00", None))
            hit += [(float(id), 1, "AVERIA_MASIVA", None, None)] * 2 if k < affected else [(float(id), 1, "averia_masiva", None, None)]
    rows.append((1, "n1", "2025-03-30 09:10:00", None))  # a copy of the first call that starts an hour later
    calls, modules = _calls(spark, *rows), spark.createDataFrame(hit, IVR_MODULES)
    day = "2025-03-30 "
    assert sorted(map(tuple, outages.outage_periods(calls, modules).collect())) == [
        (ts(day + "08:00:00"), ts(day + "10:00:00"), 15, 3, 1), (ts(day + "11:00:00"), ts(day + "12:00:00"), 1, 1, 0),
        (ts(day + "13:00:00"), ts(day + "14:00:00"), 2, 2, 1),
    ]
    assert outages.outage_periods(calls, modules.limit(0)).count() == 0


@pytest.mark.parametrize("hot_rows", [None, 0, 1])
def test_customers_by_number(spark, hot_rows):
    start = "2025-01-01 10:00:00"
    numbers = {1: "a", 2: "a", 3: "a", 4: "a", 5: "a", 6: "a", 7: "b", 8: "UNKNOWN", 9: None, 10: "UNKNOWN", 11: "b"}
    calls = _calls(spark, *[(i, n, start, None) for i, n in numbers.items()], (8, "b", start, None), (1, "a", start, None))
    known = {1: ["Z", "Y"], 2: ["Y"], 3: ["X"], 4: ["X"], 5: ["UNKNOWN", None], 8: ["W"], 10: ["V"]}  # invented documents
    steps = spark.createDataFrame(
        [(float(i), 1, k, None, None, None, None, doc, None, None) for i, docs in known.items() for k, doc in enumerate(docs)] * 2, IVR_STEPS
    )
    got = {int(r.ivr_id): (r.document_identification, r.source) for r in customers.resolve_call_customers(calls, steps, hot_rows).collect()}
    assert got == {
        1: ("Y", "call"), 2: ("Y", "call"), 3: ("X", "call"), 4: ("X", "call"), 5: ("X", "number"), 6: ("X", "number"),
        7: ("W", "number"), 8: ("W", "call"), 9: (None, None), 10: ("V", "call"), 11: ("W", "number"),
    }


def test_incomplete_calls(spark):
    start = "2025-01-01 10:00:00"
    calls = _calls(
        spark, (1, "a", start, start, 1, "HI,NONE"), (2, "a", start, start, 2, "HI"), (3, "a", start, start, None, None), (4, "a", start, start, 0, None),
        (5, "a", start, None, None, "HI"), (5, "a", start, start, 1, None), (6, "a", start, start, 0, "HI"),
    )
    modules = spark.createDataFrame([(1.0, 2, None, 3, "OK"), (1.0, 1, "HI", 3, "OK"), (1.0, 1, "HI", 3, "OK"), (2.0, 1, "HI", 3, "OK")], IVR_MODULES)
    steps = spark.createDataFrame([(float(i), 9, 1, *[None] * 7) for i in (1, 1, 2, 3, 5)], IVR_STEPS)
    assert sorted(map(tuple, delivery.incomplete_calls(calls, modules, steps).collect())) == [
        (2.0, 2, 1, "HI", "HI"), (6.0, 0, 0, "HI", None),
    ]


def test_tokens(spark):
    from ivrlake.operators.detail import call_detail

    secret = b"made up for the test"
    detail = call_detail(*frames(spark))
    hidden = privacy.pseudonymise_detail(detail, secret)
    assert hidden.schema.simpleString() == detail.schema.simpleString()
    columns = [c for names in privacy.IDENTIFIERS.values() for c in names]

    def token(kind, value):
        if value in (None, "UNKNOWN"):
            return value
        return hmac.new(hashlib.sha256(secret + kind.encode()).digest(), value.encode(), "sha256").hexdigest()

    kinds = {c: kind for kind, names in privacy.IDENTIFIERS.items() for c in names}
    expected = [tuple(token(kinds[c], v) if c in columns else v for c, v in r.asDict().items()) for r in detail.collect()]
    assert sorted(map(tuple, hidden.collect()), key=str) == sorted(expected, key=str)
    for short in ("", "short", b"123456789012345"):
        with pytest.raises(ValueError):
            privacy.pseudonymise_detail(detail, short)


def test_long_keys_are_hashed_first(spark):
    key = b"k" * 100
    got = spark.range(1).select(privacy.keyed_hash(F.lit("ñ"), key)).first()[0]
    assert got == hmac.new(key, "ñ".encode(), "sha256").hexdigest()


def test_alike_rows_of_a_hot_key_are_spread(spark):
    alike = spark.range(10_000, numPartitions=8).select(F.lit(None).cast("double").alias("key"), F.lit("x").alias("order"))
    rows = sequence_by_range(alike, ["key"], [F.col("order").asc()], 10_000, 2_000)
    sizes = [r["count"] for r in rows.groupBy("_pid").count().collect()]
    assert sum(sizes) == 10_000 and len(sizes) == 10 and max(sizes) <= 2 * 10_000 / len(sizes)
    detail = spark.range(1000).select(
        F.lit(None).cast("double").alias("calls_ivr_id"), F.lit("A").alias("module_name"), F.lit(1).alias("module_sequece"), F.lit(1).alias("step_sequence")
    )
    assert sorted(r.rn for r in mass_outage_flag(detail, hot_rows=100).collect()) == list(range(1, 1001))

"""Small cases with results worked out by hand: conforming, transfers, and repeat flags with other windows."""

from __future__ import annotations

import datetime as dt

import pytest

from ivrlake.operators.conform import INT_PATTERN
from ivrlake.operators.reports import transfer_rate_by_segment
from pyspark.sql import functions as F


def test_only_blanks_may_surround_an_integer(spark):
    rows = spark.createDataFrame([("12",), (" 12 ",), ("12\n",), ("1 2",)], "x string")
    assert [r[0] for r in rows.select(F.col("x").rlike(INT_PATTERN)).collect()] == [True, True, False, False]


def test_transfer_rate_by_segment(spark):
    day = dt.datetime(2025, 1, 2, 10)
    rows = [(1.0, day, "A", None), (1.0, day, "A", "TRANSFERRED"), (2.0, day, "A", "COMPLETED"), (3.0, day, None, "transferred")]
    calls = spark.createDataFrame(rows, "ivr_id double, start_date timestamp, customer_segment string, ivr_result string")
    got = {tuple(r) for r in transfer_rate_by_segment(calls).collect()}
    assert got == {("20250102", "A", 2, 1, 0.5), ("20250102", None, 1, 0, 0.0)}

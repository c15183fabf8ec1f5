"""Reports over the hand-built call logs, with results worked out by hand."""

from __future__ import annotations

import pytest

from ivrlake.operators import detail as det
from ivrlake.operators import reports
from tests.fixtures import frames, ts


@pytest.fixture(scope="module")
def logs(spark):
    calls, modules, steps = frames(spark)
    return {"calls": calls, "modules": modules, "steps": steps,
            "enriched": det.enrich_calls(calls), "detail": det.call_detail(calls, modules, steps)}


@pytest.mark.parametrize("report, inputs, expected", [
    (reports.outage_calls_by_day, ["detail"], {
        ("20240101", 1, 1, 1.0), ("20240102", 1, 0, 0.0), ("20240103", 2, 0, 0.0), ("20240104", 1, 0, 0.0), ("20240105", 2, 0, 0.0)}),
    (reports.customer_lookup_rate_by_day, ["detail"], {
        ("20240101", 1, 1, 1, 1, 1.0), ("20240102", 1, 0, 0, 0, 0.0), ("20240103", 2, 0, 0, 0, 0.0),
        ("20240104", 1, 0, 0, 0, 0.0), ("20240105", 2, 0, 0, 0, 0.0)}),
    (reports.calls_by_segment_language, ["enriched"], {
        ("20240101", None, None, 1, 90.0), ("20240102", None, None, 1, 45.0), ("20240103", None, None, 2, 1.0),
        ("20240104", None, None, 1, 10.0), ("20240105", None, None, 2, 6.0)}),
    (reports.duration_quantiles_by_vdn, ["enriched"], {
        ("FRONT", 2, 7.0, 90.0), ("TECH", 1, 45.0, 45.0), ("RESTO", 3, 5.0, 10.0)}),
    (reports.hot_callers_by_day, ["calls"], {
        ("20240101", 1, "P1", 1), ("20240102", 1, "P1", 1), ("20240103", 1, "P1", 1), ("20240105", 1, "P2", 2)}),
    (reports.approx_distinct_callers_by_day, ["calls"], {
        ("20240101", 1.0), ("20240102", 1.0), ("20240103", 1.0), ("20240105", 1.0)}),
    (reports.calls_per_customer_document, ["detail"], {("12A", 1, ts("2024-01-02 11:01:00"), ts("2024-01-02 11:01:00"))}),
    (reports.module_funnel, ["calls", "modules"], {
        (1, "WELCOME", 2, 1, 0.5), (2, "AVERIA_MASIVA", 1, 1, 1.0), (1, "IDENT", 1, 1, 1.0)}),
    (reports.step_failures_by_reason, ["steps"], {("CUSTOMERINFOBYDNI.TX", None, 1, 1)}),
    (reports.calls_by_hour_of_day, ["enriched"], {
        (8, "RESTO", 1, 10.0), (9, "RESTO", 1, 5.0), (9, "FRONT", 1, 7.0), (10, "FRONT", 1, 90.0), (11, "TECH", 1, 45.0),
        (12, "ABSORPTION", 1, None), (23, "RESTO", 1, 1.0)}),
    (reports.transfer_rate_by_day, ["calls"], {
        ("20240101", "FRONT", 1, 0, 0.0), ("20240102", "TECH", 1, 0, 0.0), ("20240103", "ABSORPTION", 1, 0, 0.0),
        ("20240103", "RESTO", 1, 0, 0.0), ("20240104", "RESTO", 1, 0, 0.0), ("20240105", "RESTO", 1, 0, 0.0), ("20240105", "FRONT", 1, 0, 0.0)}),
], ids=lambda v: getattr(v, "__name__", ""))
def test_report(logs, report, inputs, expected):
    rows = [tuple(r) for r in report(*(logs[i] for i in inputs)).collect()]
    assert set(rows) == expected and len(rows) == len(expected)

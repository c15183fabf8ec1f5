"""Operators on the hand-built call logs, with results worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest

from ivrlake.operators import detail as det
from ivrlake.operators import features
from ivrlake.functions import clean_integer
from tests.fixtures import frames


@pytest.fixture(scope="module")
def logs(spark):
    calls, modules, steps = frames(spark)
    return calls, modules, steps, det.call_detail(calls, modules, steps)


def by_id(rows, value):
    return {r["calls_ivr_id"]: value(r) for r in rows}


def test_enrich_calls(logs):
    calls = logs[0]
    rows = {r["ivr_id"]: r for r in det.enrich_calls(calls).collect()}
    assert [rows[i]["total_duration"] for i in range(1, 8)] == [90, 45, None, 1, 10, 5, 7]
    assert (rows[4]["start_date_id"], rows[4]["end_date_id"]) == ("20240103", "20240104")
    assert rows[3]["end_date_id"] is None


def test_call_detail_keeps_orphans(logs):
    rows = logs[3].collect()
    assert len(rows) == 11
    counts = Counter(r["calls_ivr_id"] for r in rows)
    assert counts == {1.0: 2, 2.0: 2, 3.0: 1, 4.0: 1, 5.0: 1, 6.0: 1, 7.0: 1, None: 2}
    orphans = [r for r in rows if r["calls_ivr_id"] is None]
    module_orphan = [r for r in orphans if r["module_name"] == "AVERIA_MASIVA"]
    step_orphan = [r for r in orphans if r["step_sequence"] is not None and r["module_sequece"] is None]
    assert len(module_orphan) == 1 and module_orphan[0]["step_name"] is None
    assert len(step_orphan) == 1 and step_orphan[0]["document_identification"] == "77Z"
    call3 = [r for r in rows if r["calls_ivr_id"] == 3.0][0]
    assert call3["module_name"] == "WELCOME" and call3["step_name"] is None


def test_vdn_aggregation(logs):
    groups = Counter(r["calls_vdn_aggregation"] for r in features.vdn_aggregation(logs[3]).collect())
    assert groups == {"FRONT": 3, "TECH": 2, "ABSORPTION": 1, "RESTO": 5}


def test_first_identifiers(logs):
    d = logs[3]
    docs = by_id(features.first_document(d).collect(), lambda r: (r["document_type"], r["document_identification"]))
    assert len(docs) == 8
    assert docs[1.0] == ("UNKNOWN", "UNKNOWN")
    assert docs[2.0] == ("CIF", "12A")
    assert all(docs[i] == (None, None) for i in (3.0, 4.0, 5.0, 6.0, 7.0, None))
    phones = by_id(features.first_customer_phone(d).collect(), lambda r: r["customer_phone"])
    assert phones[1.0] == "600" and all(v is None for k, v in phones.items() if k != 1.0)
    bills = by_id(features.first_billing_account(d).collect(), lambda r: r["billing_account_id"])
    assert bills[1.0] == "B1" and bills[2.0] == "B2"
    assert all(v is None for k, v in bills.items() if k not in (1.0, 2.0))


@pytest.mark.parametrize("hot_rows", [None, 1])
def test_mass_outage_flag(logs, hot_rows):
    rows = features.mass_outage_flag(logs[3], hot_rows=hot_rows).collect()
    assert len(rows) == 11
    flagged = Counter(r["calls_ivr_id"] for r in rows if r["masiva_ig"] == 1)
    assert flagged == {1.0: 1, None: 1}
    numbers = {}
    for r in rows:
        numbers.setdefault(r["calls_ivr_id"], []).append(r["rn"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in numbers.values())
    call1 = sorted((r["rn"], r["module_name"]) for r in rows if r["calls_ivr_id"] == 1.0)
    assert call1 == [(1, "WELCOME"), (2, "AVERIA_MASIVA")]


def test_lookup_flags(logs):
    phone = [r for r in features.info_by_phone_flag(logs[3]).collect() if r["info_by_phone_lg"] == 1]
    assert sorted(r["calls_ivr_id"] or 0 for r in phone) == [0, 1.0]
    dni = [r for r in features.info_by_dni_flag(logs[3]).collect() if r["info_by_dni_lg"] == 1]
    assert [r["calls_ivr_id"] for r in dni] == [1.0]


def test_clean_integer(logs):
    enriched = det.enrich_calls(logs[0])
    cleaned = enriched.select("ivr_id", clean_integer("total_duration").alias("d"))
    got = {r["ivr_id"]: r["d"] for r in cleaned.collect()}
    assert got == {1.0: 90, 2.0: 45, 3.0: -999999, 4.0: 1, 5.0: 10, 6.0: 5, 7.0: 7}
    twice = cleaned.select("ivr_id", clean_integer("d").alias("d"))
    assert sorted(twice.collect()) == sorted(cleaned.collect())


def test_boundary_durations(logs):
    rows = {r["ivr_id"]: r["total_duration"] for r in det.enrich_calls(logs[0], diff="boundary").collect()}
    # 23:59:59.9 to 00:00:01.1 crosses two second boundaries.
    assert rows[4.0] == 2 and rows[1.0] == 90

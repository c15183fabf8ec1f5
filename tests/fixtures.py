"""Small hand-built call logs with one row per edge case.

The rows are invented for the tests: a call with an outage module and two
lookups, repeat calls 24 h 2 min and exactly 25 h apart, a withheld number,
a NULL number and label, a call across midnight, two calls of one number at
the same instant, a module with no call and a step with no module.
"""

from __future__ import annotations

import datetime as dt

from ivrlake.sources.schemas import IVR_CALLS, IVR_MODULES, IVR_STEPS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CALLS = [
    (1.0, "P1", None, "ATC_SALES", ts("2024-01-01 10:59:00"), ts("2024-01-01 11:00:30"), None, None, None, None),
    (2.0, "P1", None, "TECH_FIBER", ts("2024-01-02 11:01:00"), ts("2024-01-02 11:01:45"), None, None, None, None),
    (3.0, "P1", None, "ABSORPTION", ts("2024-01-03 12:01:00"), None, None, None, None, None),
    (4.0, "UNKNOWN", None, "ABSORPTION_2", ts("2024-01-03 23:59:59.900000"), ts("2024-01-04 00:00:01.100000"),
     None, None, None, None),
    (5.0, None, None, None, ts("2024-01-04 08:00:00"), ts("2024-01-04 08:00:10"), None, None, None, None),
    (6.0, "P2", None, "atc_lower", ts("2024-01-05 09:00:00"), ts("2024-01-05 09:00:05"), None, None, None, None),
    (7.0, "P2", None, "ATC", ts("2024-01-05 09:00:00"), ts("2024-01-05 09:00:07"), None, None, None, None),
]
MODULES = [
    (1.0, 1, "WELCOME", None, None),
    (1.0, 2, "AVERIA_MASIVA", None, None),
    (2.0, 1, "IDENT", None, None),
    (3.0, 1, "WELCOME", None, None),
    (99.0, 1, "AVERIA_MASIVA", None, None),
]
STEPS = [
    (1.0, 1, 1, "CUSTOMERINFOBYPHONE.TX", "ok", None, "UNKNOWN", "UNKNOWN", "600", "UNKNOWN"),
    (1.0, 2, 1, "CUSTOMERINFOBYDNI.TX", "OK", None, "NIE", "X1", "UNKNOWN", "B1"),
    (2.0, 1, 1, "CUSTOMERINFOBYDNI.TX", "NOK", None, "DNI", "12A", "601", "B2"),
    (2.0, 1, 2, "MENU", "OK", None, "CIF", "12A", None, "B2"),
    (3.0, 9, 1, "CUSTOMERINFOBYPHONE.TX", "OK", None, "DNI", "77Z", "602", "B3"),
]


def frames(spark):
    return (
        spark.createDataFrame(CALLS, IVR_CALLS),
        spark.createDataFrame(MODULES, IVR_MODULES),
        spark.createDataFrame(STEPS, IVR_STEPS),
    )

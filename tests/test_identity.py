"""Identity groups equal a union-find over the same links."""

from __future__ import annotations

import pytest

from ivrlake.operators.identity import customer_identity_groups
from ivrlake.sources.schemas import IVR_STEPS
from tests.conftest import duckdb_rows, table_dir

KINDS = (("document", 7), ("phone", 8), ("account", 9))


def brute_force(rows):
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        nodes = [f"{k}:{r[i]}" for k, i in KINDS if r[i] is not None and r[i] != "UNKNOWN"]
        for n in nodes:
            parent.setdefault(n, n)
        for a in nodes[1:]:
            union(nodes[0], a)
    groups: dict[str, list[str]] = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        key = min(members)
        for m in members:
            kind, value = m.split(":", 1)
            out[(kind, value)] = (key, len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_union_find(spark, scale):
    base = table_dir(scale)
    rows = duckdb_rows(base, "SELECT * FROM ivr_steps")
    expected = brute_force(rows)
    steps = spark.read.parquet(f"{base}/ivr_steps.parquet")
    got = {(r["id_kind"], r["id_value"]): (r["group_key"], r["group_size"])
           for r in customer_identity_groups(steps).collect()}
    assert got == expected


def test_long_chain(spark):
    # Made-up identifiers forming one chain of 40 links through alternating kinds.
    rows = []
    for i in range(40):
        rows.append((1.0, 1, i, None, None, None, None, f"D{i}", f"6{i:08d}", None))
        rows.append((1.0, 1, 100 + i, None, None, None, None, f"D{i + 1}", None, f"B{i}"))
        rows.append((1.0, 1, 200 + i, None, None, None, None, None, f"6{i:08d}", f"B{i}"))
    steps = spark.createDataFrame(rows, IVR_STEPS)
    got = customer_identity_groups(steps).collect()
    keys = {r["group_key"] for r in got}
    assert keys == {"account:B0"}
    assert {r["group_size"] for r in got} == {len(got)}
    assert got and brute_force(rows) == {(r["id_kind"], r["id_value"]): (r["group_key"], r["group_size"]) for r in got}

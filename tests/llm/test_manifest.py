"""The dataset digest equals one computed row by row in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ivrlake.llm.manifest import check_rows, row_digest

SCHEMA = "doc_id long, source string, text string, digest string, place long, size long, root string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def _expected(rows: list[tuple], changed: dict[int, str]) -> list[tuple]:
    groups: dict = {}
    for id, group, text in sorted(rows, key=lambda r: (r[0], _leaf(*r))):
        leaf = _leaf(id, group, text)
        groups.setdefault(group, []).append((id, leaf, changed.get(id, leaf)))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: _levels([leaf for _, leaf, _ in groups[n]]) for n in names}
    top = _levels([trees[n][-1][0] for n in names])
    out = []
    for at, name in enumerate(names):
        for i, (id, leaf, new) in enumerate(groups[name]):
            beside, digest = "", new
            for levels, place in ((trees[name], i), (top, at)):
                for level in levels[:-1]:
                    run, k = level[place // 16 * 16 :][:16], place % 16
                    beside += "".join(run[:k] + run[k + 1 :])
                    digest = _hash("".join([*run[:k], digest, *run[k + 1 :]]))
                    place //= 16
            out.append((id, leaf, trees[name][-1][0], top[-1][0], _hash(beside), digest, digest == top[-1][0]))
    return out


def _rows(*groups: tuple[str | None, int]) -> list[tuple]:
    return [(i * 10 + k, name, None if i % 7 == 3 else f"é {i}") for k, (name, n) in enumerate(groups) for i in range(n)]


@pytest.mark.parametrize("rows", [
    _rows(("one", 1)),
    _rows((None, 17), ("", 1), ("a", 16), ("B", 33)),
    _rows(("large", 4097), ("é", 2), ("span", 4096)),
    _rows(*((f"s{k}", 1) for k in range(10))) * 2,  # repeated rows
    [],
], ids=["single", "null group", "several blocks", "repeated", "empty"])
def test_equals_plain_python(spark, rows):
    changed = {id: _hash(f"other {id}") for id, *_ in rows if id % 5 == 0}
    given = spark.createDataFrame([(*r, "x", 1, 2, "y") for r in rows], SCHEMA)
    marks = spark.createDataFrame(list(changed.items()) or [(None, None)], "doc_id long, found string")
    leaves = given.withColumn("leaf", row_digest(F.col("doc_id"), F.col("source"), F.col("text"))).join(marks, "doc_id", "left")
    assert sorted(map(tuple, check_rows(leaves).collect())) == sorted(_expected(rows, changed))

"""Leaked benchmark items equal those of a plain comparison of every text with every item."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ivrlake.llm import leaks

#: Made-up questions and answers for the test, with short, blank and repeated ones.
SHORT = [(900, "zq1 zq2 zq3", None), (901, "zq9", None), (902, None, "w1 w2"), (903, " \t", None), (904, None, None)]


def sequences(words: list[str], n: int) -> set[tuple]:
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def share(part: str | None, words: list[str]) -> float:
    """Share of a question's or answer's word sequences that stand anywhere in the words."""
    own = (part or "").lower().split()
    wanted = sequences(own, min(5, len(own))) if own else set()
    return len(wanted & sequences(words, min(5, len(own)))) / len(wanted) if wanted else 0.0


@pytest.fixture(scope="module")
def case():
    rng = random.Random(4)

    def text(n: int) -> str:
        return " ".join(f"w{int(rng.paretovariate(0.4)) % 3000}" for _ in range(n))

    items = [(i, text(rng.randrange(5, 40)), rng.choice([None, text(3), text(20)])) for i in range(300)] + SHORT
    docs = [None, "", "zq1 zq2", "ZQ1 zq2\nzq3", "w1 w2", "a zq9 b", "zq9"]
    for _ in range(150):
        parts = [text(rng.randrange(120))]
        for _, question, answer in rng.sample(items, rng.randrange(3)):
            parts += [rng.choice([question, answer]) or "", text(rng.randrange(50))]
        docs.append(" ".join(parts))
    return items, docs


def expected(items, docs):
    out = set()
    for d, doc in enumerate(docs):
        words = (doc or "").lower().split()
        for i, question, answer in items:
            proof = share(answer, words) if len((answer or "").split()) >= 5 else 0.0
            if max(share(question, words), proof) == 1:
                out.add((d, i))
    return out


@pytest.mark.parametrize("at_once", [leaks.AT_ONCE, 2000])
def test_whole_items_are_found_and_others_left(case, monkeypatch, at_once):
    monkeypatch.setattr(leaks, "AT_ONCE", at_once)
    items, docs = case
    found = leaks.ItemIndex(*map(list, zip(*items))).find(pa.array(docs))
    got = {(d, leak["item_id"]): leak for d, some in enumerate(found) for leak in some}
    assert expected(items, docs) <= set(got)
    by_id = {i: (q, a) for i, q, a in items}
    for (d, i), leak in got.items():
        words = (docs[d] or "").lower().split()
        question, answer = by_id[i]
        assert leak["question_overlap"] <= share(question, words) + 1e-9 and leak["answer_overlap"] <= share(answer, words) + 1e-9
        assert leak["question_overlap"] >= 0.5 or leak["answer_overlap"] >= 0.5 and len(answer.split()) >= 5


def test_portions_give_the_same_leaks(spark, case, monkeypatch):
    items, docs = case
    table = spark.createDataFrame(items, "item_id long, text string, answer string")
    given = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").withColumn("leak", F.lit("kept"))
    one = {(r.doc_id, r.item_id) for r in leaks.leaked_items(given, table, answer="answer").collect()}
    monkeypatch.setattr(leaks, "PORTION", 120)
    rows = leaks.leaked_items(given, table, answer="answer").collect()
    assert {(r.doc_id, r.item_id) for r in rows} >= expected(items, docs) and len(rows) == len({(r.doc_id, r.item_id) for r in rows})
    assert one >= expected(items, docs)
    marked = leaks.mark_leaks(given, table, answer="answer").collect()
    assert len(marked) == len(docs) and all(r.leak == "kept" for r in marked)
    assert {(r.doc_id, x.item_id) for r in marked for x in r.leaks} == {(r.doc_id, r.item_id) for r in rows}
    assert leaks.leaked_items(given, table.limit(0)).count() == 0

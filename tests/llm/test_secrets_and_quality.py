"""Secret spans and text measures against plain Python, on whole tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ivrlake.llm import queries, secrets
from tests.conftest import table_dir


@pytest.fixture(scope="module")
def texts(spark) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{table_dir('odd')}/documents.parquet").collect()}


def _secrets(text: str) -> tuple:
    spans = []
    for rank, (kind, pattern, group, least) in enumerate(secrets.PATTERNS):
        spans += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    counts = Counter(kind for _, _, kind, _ in spans)
    written = ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))
    return counts["assign"], counts["access"], counts["hex"], hashlib.sha256(written.encode()).hexdigest()


def test_secrets_of_every_document(spark, texts):
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in queries.secret_scan(spark, table_dir("odd")).collect()}
    assert got == {id: _secrets(t) for id, t in texts.items()}


def test_window_entropy(spark):
    rng = random.Random(5)
    alphabets = ["ab", string.hexdigits, string.ascii_letters + string.digits + "+/_=-"]
    strings = ["".join(rng.choices(a, k=n)) for a in alphabets for n in (20, 21, 39, 200)]

    def highest(s):
        windows = (Counter(s[i : i + 20]).values() for i in range(len(s) - 19))
        return max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows)

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", secrets._entropy(F.col("s")).alias("bits")).collect()
    assert all(r.bits == pytest.approx(highest(r.s)) for r in rows)


def test_long_unbroken_string(spark):
    long = "".join(random.Random(6).choices(string.ascii_letters + string.digits, k=200_000))
    start = time.time()
    found = secrets.find_secrets(spark.createDataFrame([(long,)], "text string")).first()
    assert [(s.start, s.end) for s in found.random_strings] == [(0, 200_000)]
    assert time.time() - start < 60


def _measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_of_every_document(spark, texts):
    got = {
        r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        for r in queries.document_quality(spark, table_dir("odd")).collect()
    }
    assert got == {id: _measures(t) for id, t in texts.items()}

"""Encoding in parts equals the tokenizer library on whole texts."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ivrlake.llm import byte_bpe
from ivrlake.llm.byte_bpe import PART, Coder, Decoder, decode_ids, encode_texts

PARTS = pa.struct([("text", pa.string()), ("words", pa.list_(pa.string())), ("goes_on", pa.bool_())])
FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Pieces whose neighbours change how they split or merge.
PIECES = [
    "a", "ab", "the ", "  ", "\n", "'re", "'", "é", "日本", "<|endoftext|>", "<|endo", "1", "12", "====", " ", "\x85", "\x1c", "aaaa", "ing",
    "\t ", "\xa0", "\u2003", "🙂", "ß", "  \n",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(FILE, encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("part", [2, 7, 31])
def test_parts_equal_whole(vocabulary, part):
    library, coder, rng = Tokenizer.from_str(vocabulary), Coder(vocabulary, part), random.Random(part)
    for _ in range(2000):
        chosen = rng.sample(PIECES, rng.choice([1, 2, 3, 8]))
        text = "".join(rng.choice(chosen) for _ in range(rng.choice([3, 10, 40])))
        parts = pa.array([{"text": None, "words": None, "goes_on": False, **p} for p in coder.cut(text)], PARTS)
        ids = coder.whole([{**p, "ids": i} for p, i in zip(parts.to_pylist(), coder.parts(parts).to_pylist())])
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_whole_job(spark, vocabulary):
    library = Tokenizer.from_str(vocabulary)
    texts = [
        None, "", " ", "Hello, world", "x" * (3 * PART), "ab" * PART + " end", " " * (2 * PART) + "x", "word " * PART,
        "a1-" * PART + "<|endoftext|>" + "é" * PART, "same", "same",
    ]
    rows = [(1, t, "kept", "x") for t in texts]
    given = spark.createDataFrame(rows, "doc_id long, text string, row string, part string")
    got = decode_ids(encode_texts(given, FILE), FILE).collect()
    expected = [(t or "", library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert sorted((r.text or "", r.ids) for r in got) == sorted(expected)
    assert all(r.decoded == (r.text or "") and r.row == "kept" for r in got)
    assert encode_texts(given.limit(0), FILE).count() == 0


def test_forgetting_words_changes_nothing(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 40)
    library, coder, rng = Tokenizer.from_str(vocabulary), Coder(vocabulary), random.Random(3)
    for _ in range(200):
        texts = ["".join(rng.choice(PIECES + [f" w{rng.randrange(99)}", " of"]) for _ in range(rng.randrange(30))) for _ in range(4)]
        assert coder.encode(pa.array(texts)).to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_decodes_bytes_that_are_no_text(vocabulary):
    library = Tokenizer.from_str(vocabulary)
    rows = [[222, 5, 50256], [], [188], [5, 7]]
    assert Decoder(vocabulary).texts(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [library.decode(r, skip_special_tokens=False) for r in rows]

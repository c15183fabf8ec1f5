"""Benchmark items inside training documents.

The questions and answers of the test items form a BM25 index. Every passage of every document
is a query to it, and all entries are retrieved that reach a share of the score they get from
their own text. The postings of a term are grouped into blocks of neighbouring entries with the
largest score in each, and a block is opened only if the terms of the passage could reach the
threshold in it (the block-max WAND test, made for many passages at once). A retrieved item
counts as leaked if enough of its question's, or of its answer's, word sequences stand in the
passage. A question under `SHINGLE` words must stand there as a whole; an answer that short is
no proof by itself, since it is common speech, but its overlap is reported.

Test items are indexed in portions of bounded size, and a task holds one portion at a time, so
a benchmark of any length works; documents are read once per portion. Null and blank items are
never found, and a null text contains nothing. Words are split at white space and A-Z are
lower-cased. Repeated item ids are reported once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivrlake.llm.near_copies import shingle_sets
from ivrlake.llm.words import Block, blocks, free_name
from ivrlake.session import checkpoint_dir

SHINGLE = 5
#: Share of an entry's own BM25 score that retrieves it, and share of its shingles that proves a leak.
RETRIEVE, PROVE = 0.5, 0.5
#: Items per portion of the index, and entries per block of the postings.
PORTION, BLOCK_ENTRIES = 20_000, 8
#: Postings and sums held at once while passages are looked up.
AT_ONCE = 4_000_000
K1, B = 1.2, 0.75


@dataclass
class Lists:
    """A list of (target, weight) for each key, one after the other."""

    at: np.ndarray
    target: np.ndarray
    weight: np.ndarray

    def open(self, passage: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all entries of the keys' lists, each with its passage."""
        size = self.at[key + 1] - self.at[key]
        place = np.arange(size.sum()) + np.repeat(self.at[key] - np.append(0, np.cumsum(size)[:-1]), size)
        return np.repeat(passage, size), place


def _lists(key: np.ndarray, target: np.ndarray, weight: np.ndarray, keys: int) -> Lists:
    return Lists(np.searchsorted(key, np.arange(keys + 1)), target, weight)


class ItemIndex:
    """BM25 index of one portion of the test items, and their shingles for the proof."""

    def __init__(self, ids: list, questions: list[str | None], answers: list[str | None]) -> None:
        self.ids = ids
        self.shingles = [self._shingles(questions), self._shingles(answers)]
        sides = [(i, text) for texts in (questions, answers) for i, text in enumerate(texts) if text]
        self.item = np.array([i for i, _ in sides], np.int64)
        found = [(b.first + b.row, b.hashes) for b in blocks(pa.array([text for _, text in sides], pa.string()))]
        entry, word = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, np.uint64))
        n = max(len(sides), 1)
        length = np.bincount(entry, minlength=n)
        self.longest = max(int(length.max()), SHINGLE)
        self.vocabulary, term = np.unique(word, return_inverse=True)
        pair, times = np.unique(term * n + entry, return_counts=True)
        term, entry = np.divmod(pair, n)
        having = np.bincount(term, minlength=len(self.vocabulary))
        rarity = np.log1p((n - having + 0.5) / (having + 0.5))
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / max(length.mean(), 1))[entry])
        weight /= np.bincount(entry, weight, minlength=n)[entry]  # an entry scores 1 on its own text
        self.n_blocks = n // BLOCK_ENTRIES + 1
        block, place = np.unique(term * self.n_blocks + entry // BLOCK_ENTRIES, return_inverse=True)
        most = np.zeros(len(block))
        np.maximum.at(most, place, weight)
        self.entries = _lists(place, entry, weight, len(block))
        term_of_block, block = np.divmod(block, self.n_blocks)
        self.blocks = _lists(term_of_block, block, most, len(self.vocabulary))
        self.most = np.zeros(len(self.vocabulary))
        np.maximum.at(self.most, term, weight)

    @staticmethod
    def _shingles(texts: list[str | None]) -> list[tuple[int, np.ndarray]]:
        """Words per shingle and the distinct shingles of each text."""
        out = []
        for b in blocks(pa.array(texts, pa.string())):
            row, hashes = shingle_sets(b, SHINGLE)
            at = np.searchsorted(row, np.arange(b.rows + 1))
            size = np.minimum(np.diff(b.word_at), SHINGLE)
            out += [(int(size[i]), hashes[at[i] : at[i + 1]]) for i in range(b.rows)]
        return out

    def _search(self, passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of passage and entry over the threshold, for passages numbered from 0 on."""
        asking, place = self.blocks.open(passage, term)
        target = asking * self.n_blocks + self.blocks.target[place]
        total = np.bincount(target, self.blocks.weight[place], passages * self.n_blocks)
        hopeful = total[target] >= RETRIEVE - 1e-9
        asking, place = self.entries.open(asking[hopeful], place[hopeful])
        n = self.n_blocks * BLOCK_ENTRIES
        total = np.bincount(asking * n + self.entries.target[place], self.entries.weight[place], 1)
        return np.divmod(np.flatnonzero(total >= RETRIEVE - 1e-9), n)

    def _retrieve(self, b: Block) -> Iterator[tuple[int, int, np.ndarray]]:
        """Row and words of each passage that reaches some items, with these items.

        A passage is two neighbouring stretches, each as long as the longest entry, so
        that every copy of an entry lies whole in some passage.
        """
        size = np.diff(b.word_at)
        stretches = -(-size // self.longest)
        row_of = np.repeat(np.arange(b.rows), stretches)
        first_of_row = np.append(0, np.cumsum(stretches))
        start = b.word_at[row_of] + (np.arange(len(row_of)) - first_of_row[row_of]) * self.longest
        place = np.minimum(np.searchsorted(self.vocabulary, b.hashes), len(self.vocabulary) - 1)
        at = np.flatnonzero(self.vocabulary[place] == b.hashes)
        stretch = np.searchsorted(start, at, "right") - 1
        earlier = stretch > first_of_row[row_of[stretch]]
        terms = len(self.vocabulary)
        pair = np.unique(np.append(stretch * terms + place[at], (stretch[earlier] - 1) * terms + place[at[earlier]]))
        passage, term = np.divmod(pair, terms)
        open_ = np.bincount(passage, self.most[term], minlength=len(start)) >= RETRIEVE - 1e-9
        passage, term = passage[open_[passage]], term[open_[passage]]
        # Passages are looked up in groups, so that memory depends neither on their number nor on the items'.
        asking, passage = np.unique(passage, return_inverse=True)
        postings = np.bincount(passage, np.diff(self.blocks.at)[term], len(asking)) + self.n_blocks
        group = np.cumsum(postings * BLOCK_ENTRIES) // AT_ONCE
        for first, last in zip(*(np.searchsorted(group, np.unique(group), side) for side in ("left", "right"))):
            some = slice(*np.searchsorted(passage, [first, last]))
            reached, entry = self._search(passage[some] - first, term[some], last - first)
            found, at = np.unique(reached, return_index=True)
            for k, reaching in zip(found, np.split(entry, at[1:])):
                p = asking[first + k]
                words = b.hashes[start[p] : min(start[p] + 2 * self.longest, b.word_at[row_of[p] + 1])]
                yield b.first + int(row_of[p]), words, np.unique(self.item[reaching])

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """The leaked items of each text."""
        out: list[dict] = [{} for _ in range(len(texts))]
        for b in blocks(texts) if len(self.vocabulary) else ():
            for row, words, items in self._retrieve(b) if len(b.hashes) else ():
                passage = Block(0, b.data, b.text_at[:2], b.start, b.end, words, np.array([0, len(words)]))
                there = {0: np.zeros(0, np.uint64)}
                for i in items:
                    share = []
                    for size, shingles in (side[i] for side in self.shingles):
                        if size not in there:
                            there[size] = shingle_sets(passage, size)[1]
                        share.append(float(np.isin(shingles, there[size]).mean()) if size else 0.0)
                    if share[0] >= PROVE or share[1] >= PROVE and self.shingles[1][i][0] == SHINGLE:
                        known = out[row].get(self.ids[i], (0.0, 0.0))
                        out[row][self.ids[i]] = tuple(map(max, known, share))
        return [[{"item_id": k, "question_overlap": q, "answer_overlap": a} for k, (q, a) in x.items()] for x in out]


def _portions(items: DataFrame, item_id: str, question: str, answer: str | None) -> Iterator[ItemIndex]:
    rows = items.select(
        F.col(item_id).alias("id"), F.col(question).alias("question"),
        (F.col(answer) if answer else F.lit(None).cast("string")).alias("answer"),
    ).where("id is not null")
    portions = max(1, -(-rows.count() // PORTION))
    for k in range(portions):
        part = rows.where(F.pmod(F.xxhash64("id", "question"), F.lit(portions)) == k).collect()
        part.sort(key=lambda r: (r[0], r[1] or "", r[2] or ""))
        yield ItemIndex(*([r[c] for r in part] for c in range(3)))


def _finder(index: Broadcast, kind: str):
    """A function of texts that looks up one portion of the items."""
    ids = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    leak = pa.struct([("item_id", ids), ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())])

    @F.arrow_udf(f"array<struct<item_id: {kind}, question_overlap: double, answer_overlap: double>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(index.value.find(texts), pa.list_(leak))

    return find


def _finders(docs: DataFrame, items: DataFrame, item_id: str, question: str, answer: str | None) -> list[Callable[[str], Column]]:
    kind = items.schema[item_id].dataType.simpleString()
    context = docs.sparkSession.sparkContext
    return [_finder(context.broadcast(index), kind) for index in _portions(items, item_id, question, answer)]


def mark_leaks(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", question: str = "text",
    answer: str | None = None, into: str = "leaks",
) -> DataFrame:
    """Add an array of the items found in each document, with the overlap of question and answer.

    ``item_id`` is a whole number or a string. ``into`` replaces a column of that name.
    """
    first, *others = _finders(docs, items, item_id, question, answer)
    marked = docs.withColumn(into, first(text))
    checkpoint_dir(docs.sparkSession)
    for find in others:  # written in between, so that no task holds two portions of the index
        marked = marked.checkpoint().withColumn(into, F.concat(into, find(text)))
    return marked


def leaked_items(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id",
    question: str = "text", answer: str | None = None,
) -> DataFrame:
    """One row per document and test item found in it."""
    leak = free_name(docs, "leak")
    parts = [docs.select(id, F.explode(find(text)).alias(leak)) for find in _finders(docs, items, item_id, question, answer)]
    return reduce(DataFrame.union, parts).select(id, f"{leak}.*")

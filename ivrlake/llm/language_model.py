"""Text likelihood under an interpolated, modified Kneser-Ney model of word pairs.

Spark counts the word pairs of the training texts: each task counts its own texts,
the counts are dealt out by the hashes of both words, and each share is merged and
written as sorted hash arrays into the cluster's shared folder. Workers map those
files into memory to score texts, so no model passes through the driver and no
worker holds one whole.

A text is its words, then one end, which counts as a token. A null text is only its
end. Words are split at white space and A-Z are lower-cased. With no training text
every token is equally unlikely. Extra columns are kept.
"""

from __future__ import annotations

import math
import os
import shutil
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.llm.words import Block, blocks
from ivrlake.session import scratch_path

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
#: Text bytes for one share of the counts, and for one round of counting or looking up.
SHARE_BYTES, ROUND_BYTES = 16_000_000, 5_000_000
#: Most ranges of first words. More shares than that also split the second words, so the
#: pairs of a frequent word spread over more shares as the texts grow.
FIRST_RANGES = 32
#: Added to each count of the unigram baseline.
ADDED = 0.1
_HIGH = np.uint64(0xFFFFFFFF00000000)
_32 = np.uint64(32)
#: Per word: times it comes first in a pair, its followers seen once, twice and more often,
#: times it is a token, and the number of different words before it.
STATS = 6


def _pairs(b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each token of the texts with the word before it."""
    return np.insert(b.hashes, b.word_at[:-1], START), np.insert(b.hashes, b.word_at[1:], END)


def _pair_key(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    return (before & _HIGH) | (token >> _32)


def _pair_share(key: np.ndarray, shares: int) -> np.ndarray:
    """The share of each `_pair_key`: a range of first words and one of second words."""
    across = -(-shares // FIRST_RANGES)
    first = (key >> _32) * np.uint64(shares // across) >> _32
    return (first * np.uint64(across) + ((key & ~_HIGH) * np.uint64(across) >> _32)).astype(np.int64)


def _share_bounds(shares: int) -> np.ndarray:
    """Smallest hash of each share: shares are ranges of hashes."""
    return np.array([-(-(k << 64) // shares) for k in range(shares)], np.uint64)


def _sum_equal(before: np.ndarray, token: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the counts of equal pairs; the result is in order of `_pair_key`."""
    order = np.argsort(_pair_key(before, token))
    before, token, count = before[order], token[order], count[order]
    new = np.ones(len(order), bool)
    new[1:] = (before[1:] != before[:-1]) | (token[1:] != token[:-1])
    at = np.flatnonzero(new)
    return before[at], token[at], np.add.reduceat(count, at) if len(at) else count


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write under another name first, so that a repeated task never leaves half a file."""
    part = os.path.join(folder, f".{name}-{os.getpid()}-{os.urandom(4).hex()}")
    with open(part, "wb") as file:
        np.save(file, values)
    os.replace(part, os.path.join(folder, name))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _count(batches: Iterator[pa.RecordBatch], shares: int) -> Iterator[pa.RecordBatch]:
    """Pair counts of some texts at a time, one row of arrays per share."""
    for b in (b for batch in batches for b in blocks(batch.column(0), size=ROUND_BYTES)):
        before, token = _pairs(b)
        before, token, count = _sum_equal(before, token, np.ones(len(token), np.uint64))
        share = _pair_share(_pair_key(before, token), shares)
        order = np.argsort(share, kind="stable")
        before, token, count = before[order], token[order], count[order]
        at = np.searchsorted(share[order], np.arange(shares + 1))
        rows = []
        for k in range(shares):
            part = slice(at[k], at[k + 1])
            first, runs = _runs(before[part])
            rows.append((k, first.tobytes(), runs.tobytes(), token[part].tobytes(), count[part].tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["share", "before", "runs", "token", "count"])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[at], np.diff(np.append(at, len(values))).astype(np.uint32)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(column)])


def _sum_words(word: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(word)
    word, stats = word[order], stats[order]
    at = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(word) else np.zeros(0, np.int64)
    return word[at], np.add.reduceat(stats, at) if len(at) else stats


def _merge_pairs(table: pa.Table, shares: int, folder: str) -> pa.Table:
    """Store one share of the pairs; return what it says about words, dealt out anew by word."""
    share = table.column("share")[0].as_py()
    before = np.repeat(_joined(table, "before", np.uint64), _joined(table, "runs", np.uint32))
    before, token, count = _sum_equal(before, _joined(table, "token", np.uint64), _joined(table, "count", np.uint64))
    _save(folder, f"pairs-{share}.npy", _pair_key(before, token))
    _save(folder, f"counts-{share}.npy", _small(count))
    often = np.bincount(np.minimum(count, 5).astype(np.int64), minlength=6)[1:5]

    as_first = np.zeros((len(count), STATS), np.uint32 if count.sum(dtype=float) < 2**32 else np.uint64)
    as_first[:, 0] = count
    as_first[np.arange(len(count)), np.minimum(count, 3).astype(np.int64)] = 1
    first, first_stats = _sum_words(before, as_first)
    as_first[:] = 0
    as_first[:, 4], as_first[:, 5] = count, 1
    last, last_stats = _sum_words(token, as_first)
    word, stats = _sum_words(np.append(first, last), np.concatenate([first_stats, last_stats]))
    at = np.append(np.searchsorted(word, _share_bounds(shares)), len(word))
    rows = [(k, word[at[k] : at[k + 1]].tobytes(), stats[at[k] : at[k + 1]].astype(np.uint64).T.tobytes(),
             (often if k == 0 else often * 0).tolist()) for k in range(shares)]
    return pa.Table.from_arrays([pa.array(c) for c in zip(*rows)], names=["share", "word", "stats", "often"])


def _merge_words(table: pa.Table, folder: str) -> pa.Table:
    """Store one share of the words; return its totals."""
    share = table.column("share")[0].as_py()
    stats = [np.frombuffer(x.as_buffer(), np.uint64).reshape(STATS, -1).T for x in table.column("stats")]
    word, stats = _sum_words(_joined(table, "word", np.uint64), np.concatenate(stats))
    _save(folder, f"words-{share}.npy", word)
    _save(folder, f"stats-{share}.npy", _small(stats))
    contexts = stats[:, 5]
    totals = {
        "tokens": [int(stats[:, 4].sum())], "distinct": [int((stats[:, 4] > 0).sum())], "pairs": [int(contexts.sum())],
        "pair_often": [np.sum(table.column("often").to_pylist(), 0).tolist()],
        "word_often": [np.bincount(np.minimum(contexts, 5).astype(np.int64), minlength=6)[1:5].tolist()],
    }
    return pa.table(totals)


def _discounts(often: list[int]) -> tuple[float, float, float, float]:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    if not all(often):
        return 0.0, 0.5, 0.75, 0.9  # too few texts to estimate them
    y = often[0] / (often[0] + 2 * often[1])
    return (0.0, *(min(max(k - (k + 1) * y * often[k] / often[k - 1], 0.01), k - 0.01) for k in (1, 2, 3)))


@dataclass(frozen=True)
class PairModel:
    """Where the arrays of a trained model are, and its totals."""

    folder: str
    shares: int
    tokens: int
    distinct: int
    pairs: int
    pair_often: tuple[int, ...]
    word_often: tuple[int, ...]


def train(texts: DataFrame, text: str = "text") -> PairModel:
    """Count the word pairs of all rows and store the model under ``spark.checkpoint.dir``.

    That folder must be one that every machine sees as files, such as a mounted volume.
    """
    folder = scratch_path(texts.sparkSession, "language-model").removeprefix("file:")
    if "://" in folder.replace("///", "/", 1):
        raise ValueError(f"workers can't map files in {folder}; set spark.checkpoint.dir to a mounted shared folder")
    folder = "/" + folder.lstrip("/")
    os.makedirs(folder)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shares = max(1, math.ceil(size / SHARE_BYTES))
    across = math.ceil(shares / FIRST_RANGES)
    shares = math.ceil(shares / across) * across
    counted = texts.select(F.col(text).cast("string")).mapInArrow(
        lambda batches: _count(batches, shares), "share long, before binary, runs binary, token binary, count binary"
    )
    words = counted.groupBy("share").applyInArrow(
        lambda table: _merge_pairs(table, shares, folder), "share long, word binary, stats binary, often array<long>"
    )
    totals = words.groupBy("share").applyInArrow(
        lambda table: _merge_words(table, folder),
        "tokens long, distinct long, pairs long, pair_often array<long>, word_often array<long>",
    ).agg(
        F.sum("tokens"), F.sum("distinct"), F.sum("pairs"),
        *(F.sum(F.col(c)[k]) for c in ("pair_often", "word_often") for k in range(4)),
    ).first()
    totals = [x or 0 for x in totals]
    return PairModel(folder, shares if totals[0] else 0, *totals[:3], tuple(totals[3:7]), tuple(totals[7:]))


class Scorer:
    """Scores texts in one worker; the model's arrays stay in files."""

    def __init__(self, model: PairModel) -> None:
        self.model = model
        self.bounds = _share_bounds(max(1, model.shares))
        load = lambda name: [np.load(os.path.join(model.folder, f"{name}-{k}.npy"), mmap_mode="r") for k in range(model.shares)]
        self.words, self.stats, self.pairs, self.counts = map(load, ("words", "stats", "pairs", "counts"))
        self.pair_off, self.word_off = np.array(_discounts(model.pair_often)), np.array(_discounts(model.word_often))

    def look_up(self, wanted: np.ndarray, share: np.ndarray, keys: list, values: list, out: np.ndarray) -> np.ndarray:
        """Fill out with the values of the wanted keys, each from its share; those not in the model keep zeros."""
        order = np.argsort(share, kind="stable")
        at = np.searchsorted(share[order], np.arange(self.model.shares + 1))
        for k in range(self.model.shares):
            rows = order[at[k] : at[k + 1]]
            part = wanted[rows]
            if len(part) and len(keys[k]):
                place = np.minimum(np.searchsorted(keys[k], part), len(keys[k]) - 1)
                hit = np.flatnonzero(keys[k][place] == part)
                out[rows[hit]] = values[k][place[hit]]
        return out

    def tokens(self, before: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: whether it is known, and its log10 probability by the baseline and by the model."""
        m = self.model
        words, place = np.unique(np.append(before, token), return_inverse=True)
        stats = self.look_up(words, np.searchsorted(self.bounds, words, "right") - 1, self.words, self.stats, np.zeros((len(words), STATS)))
        keys, pair_place = np.unique(_pair_key(before, token), return_inverse=True)
        pair = self.look_up(keys, _pair_share(keys, max(1, m.shares)), self.pairs, self.counts, np.zeros(len(keys)))[pair_place]

        contexts, times = stats[:, 5], stats[:, 4]
        once, twice = m.word_often[:2]
        spare = (self.word_off[1:] @ [once, twice, m.distinct - once - twice]) / m.pairs if m.pairs else 1.0
        alone = (contexts - self.word_off[np.minimum(contexts, 3).astype(int)]) / max(m.pairs, 1) + spare / (m.distinct + 1)
        baseline = np.log10((times + ADDED) / (m.tokens + ADDED * (m.distinct + 1)))
        total = np.maximum(stats[:, 0], 1)
        left = np.where(stats[:, 0] > 0, stats[:, 1:4] @ self.pair_off[1:] / total, 1.0)

        first, last = place[: len(before)], place[len(before) :]
        seen = (pair - self.pair_off[np.minimum(pair, 3).astype(int)]) / total[first]
        return times[last] > 0, baseline[last], np.log10(seen + left[first] * alone[last])

    def texts(self, texts: pa.Array) -> pa.StructArray:
        parts = []
        for b in blocks(texts, size=ROUND_BYTES):
            known, baseline, score = self.tokens(*_pairs(b))
            at = b.word_at[:-1] + np.arange(b.rows)  # every text has a token, its end
            parts.append((np.diff(b.word_at) + 1, np.add.reduceat(known.astype(np.int64), at), np.add.reduceat(baseline, at), np.add.reduceat(score, at)))
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, k) for k in (int, int, float, float)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: PairModel, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` (log10 probabilities)."""

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for batch in batches:
            yield scorer.texts(batch)

    return docs.withColumn("_scores", scores(text)).select(
        *docs.columns, "_scores.n_tokens", "_scores.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "_scores.base_score", "_scores.score",
    )


def score_held_out(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on about nine tenths of the documents, chosen by id, and score all of them.

    ``held_out`` marks the others. The model's files are removed once the scores are stored.
    """
    docs = docs.select(id, text, (F.coalesce(F.crc32(F.col(id).cast("string")), F.lit(1)) % 10 == 0).alias("held_out"))
    model = train(docs.where(~F.col("held_out")), text)
    scored = score(docs, model, text).drop(text).checkpoint()
    shutil.rmtree(model.folder)
    return scored

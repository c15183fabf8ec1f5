"""Document quality by rules that vote, weighed by how well they agree.

Each rule looks at one measure of a text and votes good (1) or bad (-1), or abstains
(0). No rule decides alone: expectation-maximisation over the votes of all documents
estimates how often each rule votes what on good and on bad documents, and from that
follows the probability that a document is good. The votes of the corpus reach the
driver only as counts of vote patterns, of which there are at most three to the power
of the number of rules.

A null text has no words. Texts under `MIN_WORDS` words, and texts in which more than
half the words stand in repeated three-word windows, are rejected whatever the votes.
Equal texts get equal verdicts. An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ivrlake.llm.words import Block, blocks, mix
from ivrlake.session import checkpoint_dir

MIN_WORDS = 50
#: Largest share, in percent, of words in repeated windows.
MAX_REPEATED = 50
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_stops", "n_shouts", "n_marked")

#: name, measure, per which measure, good up to, bad from. A rule abstains in between;
#: rules for one defect never vote good, as its absence doesn't make a text good.
RULES = (
    ("symbols", "n_symbols", "n_words", None, 0.1),
    ("marked_words", "n_marked", "n_words", None, 0.1),
    ("capitals", "n_capitals", "word_chars", None, 0.3),
    ("shouts", "n_shouts", "n_words", None, 0.1),
    ("repetition", "n_repeat_words", "n_words", None, 0.35),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.4),
    ("long_words", "word_chars", "n_words", None, 12.0),
    ("sentences", "n_words", "n_stops", 40.0, 120.0),
)

#: How often a rule is expected to vote bad, and good: on bad documents, on good ones.
EXPECTED = ((0.3, 0.3), (0.01, 0.6))
#: Expected share of good documents, and how many documents all expectations weigh as much as.
GOOD_SHARE, EXPECTED_WEIGHT = 0.8, 100.0


def _table(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(characters)] = True
    return out


#: Marks that words of prose don't hold.
_MARKS = _table(bytes(b for b in range(33, 128) if not chr(b).isalnum() and chr(b) not in "'-.,;:!?()\""))
_SYMBOLS, _CAPITALS, _STOPS, _SHOUTS = _table(b"#*$%&|<>"), _table(bytes(range(65, 91))), _table(b".?"), _table(b"!")


def _repeat_words(b: Block) -> np.ndarray:
    """For each word, whether it is in a three-word window that its text has more than once."""
    covered = np.zeros(len(b.hashes), bool)
    if len(covered) > 2:
        h, row = b.hashes, b.row
        at = np.flatnonzero(row[:-2] == row[2:])  # windows within one text
        window = mix(mix(mix(h[at]) + h[at + 1]) + h[at + 2]) + mix(row[at].astype(np.uint64) + np.uint64(1))
        _, place, times = np.unique(window, return_inverse=True, return_counts=True)
        for k in range(3):
            covered[at[times[place] > 1] + k] = True
    return covered


def _lines(text: str | None) -> tuple[int, int]:
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def measure(texts: pa.Array) -> pa.StructArray:
    """The `MEASURES` of each text."""
    out = {k: np.zeros(len(texts), np.int64) for k in MEASURES}
    for b in blocks(texts, lower=False):
        rows = slice(b.first, b.first + b.rows)

        def put(name: str, flags: np.ndarray, at: np.ndarray) -> None:
            total = np.append(0, np.cumsum(flags))
            out[name][rows] = total[at[1:]] - total[at[:-1]]

        out["n_words"][rows] = np.diff(b.word_at)
        put("n_repeat_words", _repeat_words(b), b.word_at)
        inside = (b.data & 0xC0 != 0x80) & (b.data != 32) & ((b.data < 9) | (b.data > 13))
        put("word_chars", inside, b.text_at)
        for name, table in (("n_symbols", _SYMBOLS), ("n_capitals", _CAPITALS), ("n_stops", _STOPS), ("n_shouts", _SHOUTS)):
            put(name, table[b.data], b.text_at)
        marks = np.append(0, np.cumsum(_MARKS[b.data]))
        put("n_marked", marks[b.end] > marks[b.start], b.word_at)
    for i, text in enumerate(texts):
        out["n_lines"][i], out["n_dup_lines"][i] = _lines(text.as_py())
    return pa.StructArray.from_arrays([pa.array(out[k]) for k in MEASURES], names=list(MEASURES))


@F.arrow_udf(StructType([StructField(k, LongType()) for k in MEASURES]))
def text_measures(texts: pa.Array) -> pa.Array:
    return measure(texts)


def votes(m: Column) -> list[Column]:
    """The vote of each rule: 1 good, -1 bad, 0 none."""
    out = []
    for _, part, whole, good, bad in RULES:
        share = m[part] / F.greatest(m[whole], F.lit(1))
        vote = F.when(share >= bad, -1)
        out.append((vote if good is None else vote.when(share <= good, 1)).otherwise(0))
    return out


def base_failed(m: Column) -> Column:
    return (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of a good document: before any vote, and for each rule's votes -1, 0, 1."""

    prior: float
    weights: tuple[tuple[float, float, float], ...]

    def probability(self, m: Column) -> Column:
        odds = F.lit(self.prior)
        for vote, (bad, none, good) in zip(votes(m), self.weights):
            odds = odds + F.when(vote == 1, good).when(vote == -1, bad).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> VoteModel:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) and how often each occurs.

    The model estimates how often each rule votes bad, votes good and abstains, on good and
    on bad documents. Rules that often vote bad together thus show what bad documents
    are like, and where only one of them does, the silence of the others speaks for the
    document. The expected rates count as a few documents from the start, which keeps "good" and
    "bad" from changing places.
    """
    if not len(patterns):
        return VoteModel(0.0, ((0.0, 0.0, 0.0),) * len(RULES))
    cast = np.stack([patterns == vote for vote in (-1, 0, 1)], 2).astype(float)  # pattern, rule, vote
    expected = np.array([(bad, 1 - bad - good, good) for bad, good in EXPECTED])[:, None]  # class, rule, vote
    trust = EXPECTED_WEIGHT * np.array([1 - GOOD_SHARE, GOOD_SHARE])
    share, rates = GOOD_SHARE, expected
    for _ in range(rounds):
        weights = np.log(rates[1] / rates[0]) * np.ones(cast.shape[1:])
        prior = np.log(share / (1 - share))
        good = 1 / (1 + np.exp(-(prior + (cast * weights).sum((1, 2)))))
        seen = np.stack([(1 - good) * counts, good * counts])
        share = (seen[1].sum() + trust[1]) / (counts.sum() + trust.sum())
        rates = (np.einsum("cp,prk->crk", seen, cast) + trust[:, None, None] * expected) / (seen.sum(1) + trust)[:, None, None]
    return VoteModel(float(prior), tuple(tuple(map(float, w)) for w in weights))


def fit_quality(measured: DataFrame, measures: str = "measures") -> VoteModel:
    """Fit the votes of all rows that the fixed rules don't reject."""
    m = F.col(measures)
    names = [r[0] for r in RULES]
    rows = (
        measured.where(~base_failed(m)).select(*(v.alias(n) for v, n in zip(votes(m), names)))
        .groupBy(*names).count().collect()
    )
    rows.sort()
    table = np.array(rows, float).reshape(-1, len(RULES) + 1)
    return fit_votes(table[:, :-1], table[:, -1])


def judge(measured: DataFrame, model: VoteModel, threshold: float = 0.5, measures: str = "measures") -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability that the document is good) and ``kept``."""
    m = F.col(measures)
    return (
        measured.withColumn("base_failed", base_failed(m)).withColumn("quality", model.probability(m))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )


def measured(docs: DataFrame, text: str = "text", into: str = "measures") -> DataFrame:
    """Add the `MEASURES` of each text as a struct."""
    checkpoint_dir(docs.sparkSession)
    return docs.withColumn(into, text_measures(text))

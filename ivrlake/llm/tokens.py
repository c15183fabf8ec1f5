"""Token counts of whole texts, equal to those of a subword tokenizer file.

Most words of a text are single entries of the vocabulary. `whole_tokens` proves
once, with the tokenizer itself, which vocabulary strings encode alone as one
token; such words are counted by looking them up, and only the other words are
merged. Words are independent because the tokenizer splits at white space.

A null or empty text has 0 bytes and 0 tokens. Special strings inside a text count
as the tokenizer counts them by default. Extra columns are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ivrlake.llm.words import blocks

#: A word of Latin letters, which the tokenizer takes as one piece, and one mark after it.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
#: Counts a worker remembers before it starts afresh; forgetting costs time, not exactness.
_REMEMBERED = 2_000_000


def _load(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def whole_tokens(vocabulary: str) -> frozenset[str]:
    """Lower-case words and marks that the tokenizer encodes as exactly one token.

    ``vocabulary`` is the text of a tokenizer file with word ends marked ``</w>``.
    """
    tokenizer = _load(vocabulary)
    strings = [t.removesuffix("</w>") for t in tokenizer.get_vocab(False) if re.fullmatch(r"([a-z]+|[.,])</w>", t)]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return frozenset(s for s, e in zip(strings, encoded) if len(e.ids) == 1)


class TokenCounter:
    """Counts the tokens of words and texts; keeps the counts of words it has seen."""

    def __init__(self, vocabulary: str, whole: frozenset[str]) -> None:
        self.tokenizer, self.whole = _load(vocabulary), whole
        self.bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.seen: dict[int, int] = {}

    def word(self, word: str) -> int:
        plain = _PLAIN.fullmatch(word)
        if not plain or plain[2] and plain[2] not in self.whole:
            return len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        stem, marks = plain[1].lower(), len(plain[2])
        if stem in self.whole:
            return 1 + marks
        if not stem.isascii():
            stem = self.bytes.pre_tokenize_str(stem)[0][0]
        return len(self.tokenizer.model.tokenize(stem)) + marks

    def texts(self, texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.int64)
        for b in blocks(texts, lower=False):
            _, first, place = np.unique(b.hashes, return_index=True, return_inverse=True)
            keys = b.hashes[first].tolist()
            if len(self.seen) > _REMEMBERED:
                self.seen.clear()
            counts = [self.seen.get(k, -1) for k in keys]
            for i, n in enumerate(counts):
                if n < 0:
                    word = b.data[b.start[first[i]] : b.end[first[i]]].tobytes().decode()
                    counts[i] = self.seen[keys[i]] = self.word(word)
            total = np.append(0, np.cumsum(np.array(counts, np.int64)[place]))
            out[b.first : b.first + b.rows] = total[b.word_at[1:]] - total[b.word_at[:-1]]
        return pa.array(out)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    The driver reads ``vocabulary_file`` and Spark ships it, so workers need no copy.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()
    whole = whole_tokens(vocabulary)

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary, whole)
        for batch in batches:
            yield counter.texts(batch)

    return (
        docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
        .withColumn("n_tokens", tokens(text))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )

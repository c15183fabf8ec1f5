"""Subword encoding of whole texts by a byte-level tokenizer file, and decoding.

The tokenizer always splits where white space follows another character, so a text's
words, each with the white space before it, are encoded on their own, and repeated words
only once. A long text is cut at such places and its parts are encoded in parallel. Where a
stretch has none, the tokenizer's own splitting gives its words, and a word that is
still too long is halved until its parts are short.

The parts of a word are put together as a tree. Two neighbours are joined by encoding
the last tokens of one with the first of the other again, in a window that grows until
its outermost tokens equal those that stood there. Then every two neighbouring tokens are ones
that the merge rules leave apart, and such a sequence is the word's only encoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from ivrlake.llm.words import blocks, free_name
from ivrlake.session import checkpoint_dir

#: Characters from which on a text is cut, and that a part has about.
PART = 32_768
#: Words a worker remembers before it starts afresh, and words it encodes at once.
REMEMBERED, AT_ONCE = 200_000, 10_000
#: White space that isn't ASCII, or that only some count as such; texts with it are encoded whole.
_OTHER_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200b}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
_ASCII_SPACE = b" \t\n\v\f\r"
_IDS = pa.list_(pa.int32())
_BREAK = re.compile(r"(?<=\S) ")
_PART = StructType().add("text", StringType()).add("words", ArrayType(StringType())).add("goes_on", BooleanType())


def _token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes that each token stands for."""
    # Byte-level tokens write each byte as one character: printable ones as they are, others from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]


class Coder:
    """A tokenizer file's encoder and decoder."""

    def __init__(self, vocabulary: str, part: int = PART) -> None:
        self.tokenizer, self.part = Tokenizer.from_str(vocabulary), part
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(f"({'|'.join(special)})") if special else None

        self.bytes_of = np.array([len(t) for t in _token_bytes(self.tokenizer)])
        # Known words by hash, in order, each with the number of its ids in ``ids``; and the blocks that had it.
        self.known, self.number = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.end = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.seen = np.zeros(0, np.int32)

    def _forget(self) -> None:
        """Keep the words that several blocks had since the last time, unless they are too many."""
        keep = self.seen > 1
        if keep.sum() > REMEMBERED // 2:
            keep[:] = False
        self.end, self.ids = self._ids_of(np.flatnonzero(keep))
        known = keep[self.number]
        self.known, self.number = self.known[known], (np.cumsum(keep) - 1)[self.number[known]]
        self.seen = np.zeros(keep.sum(), np.int32)

    def _ids_of(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each of some known words start, and all their ids."""
        size = self.end[word + 1] - self.end[word]
        at = np.append(0, np.cumsum(size))
        return at, self.ids[np.arange(at[-1]) + np.repeat(self.end[word] - at[:-1], size)]

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Encode words and remember their ids, one after the other in one array."""
        ids, sizes = self._joined_words(words) or self._single_words(words)
        self.ids = np.concatenate([self.ids, ids])
        self.end = np.concatenate([self.end, self.end[-1] + np.cumsum(sizes)])
        self.seen = np.concatenate([self.seen, np.zeros(len(words), np.int32)])
        known = np.concatenate([self.known, hashes])
        number = np.concatenate([self.number, np.arange(len(self.known), len(known))])
        order = np.argsort(known, kind="stable")
        self.known, self.number = known[order], number[order]

    def _single_words(self, words: list[bytes]) -> tuple[np.ndarray, list[int]]:
        encoded = self._library([w.decode() for w in words])
        return np.fromiter(chain.from_iterable(encoded), np.int32), [len(e) for e in encoded]

    def _joined_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words encoded as one text, which is faster, and how many each has.

        None if a token runs over the end of a word, or if a word doesn't start with white space
        or has none but that, since its neighbours could then change it.
        """
        if not all(w[0] in _ASCII_SPACE and w[-1] not in _ASCII_SPACE for w in words):
            return None
        ids = np.array(self._library([b"".join(words).decode()])[0], np.int32)
        token_end, word_end = np.cumsum(self.bytes_of[ids]), np.cumsum([len(w) for w in words])
        last = np.searchsorted(token_end, word_end)
        if last[-1] != len(ids) - 1 or (token_end[last] != word_end).any():
            return None
        return ids, np.diff(last, prepend=-1)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where known words stand, and which are known."""
        at = np.minimum(np.searchsorted(self.known, hashes), max(0, len(self.known) - 1))
        return at, self.known[at] == hashes if len(self.known) else np.zeros(len(hashes), bool)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; a null text has none."""
        texts = texts.fill_null("")
        special = pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)
        out = [pa.array([], _IDS)]
        for b in blocks(pc.if_else(pa.array(special), "", texts), lower=False, spaces=True):
            hashes, first, place = np.unique(b.hashes, return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self._forget()
            new = np.flatnonzero(~self._places(hashes)[1])
            edges = b.data[b.start[first[new]]], b.data[b.end[first[new]] - 1]
            alone = ~np.isin(edges[0], list(_ASCII_SPACE)) | np.isin(edges[1], list(_ASCII_SPACE))
            for some in (new[alone], new[~alone]):
                for i in range(0, len(some), AT_ONCE):
                    part = some[i : i + AT_ONCE]
                    self._learn(hashes[part], [b.data[b.start[f] : b.end[f]].tobytes() for f in first[part]])
            word = self.number[self._places(hashes)[0]] if len(hashes) else np.zeros(0, np.int64)
            self.seen[word] += 1
            at, ids = self._ids_of(word[place])
            out.append(pa.ListArray.from_arrays(pa.array(at[b.word_at], pa.int32()), pa.array(ids)))
        ids = pa.concat_arrays(out)
        if special.any():
            rows = np.arange(len(texts))
            rows[special] = len(texts) + np.arange(special.sum())
            ids = pa.concat_arrays([ids, pa.array(self._library(texts.filter(pa.array(special)).to_pylist()), _IDS)]).take(pa.array(rows))
        return ids

    # Cutting.

    def cut(self, text: str) -> Iterator[dict]:
        """Parts of a text: ``text`` to encode as it is, or ``words`` to encode one by one.

        A part that ``goes_on`` holds a half of the same word as the part before it.
        """
        start = last = 0
        for end in chain((m.start() for m in _BREAK.finditer(text)), [len(text)]):
            if end - last > self.part:
                if last > start:
                    yield {"text": text[start:last]}
                yield from self._stretch(text[last:end])
                start = end
            elif end - start > self.part:
                yield {"text": text[start:last]}
                start = last
            last = end
        if last > start:
            yield {"text": text[start:last]}

    def _stretch(self, text: str) -> Iterator[dict]:
        """Parts of a text without a certain break."""
        for k, piece in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                yield {"text": piece}
                continue
            words, size = [], 0
            for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(piece):
                if len(word) <= self.part:
                    words.append(word)
                    size += len(word)
                if words and (size > self.part or len(word) > self.part):
                    yield {"words": words}
                    words, size = [], 0
                if len(word) > self.part:
                    for i, half in enumerate(self._halves(word)):
                        yield {"words": [half], "goes_on": i > 0}
            if words:
                yield {"words": words}

    def _halves(self, word: str) -> list[str]:
        if len(word) <= self.part:
            return [word]
        middle = len(word) // 2
        return self._halves(word[:middle]) + self._halves(word[middle:])

    # Putting together.

    def word(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def parts(self, parts: pa.StructArray) -> pa.ListArray:
        """The ids of each part."""
        texts, words = parts.field("text"), parts.field("words").to_pylist()
        ids = self.encode(texts)
        if texts.null_count == 0:
            return ids
        apart = [[i for word in w for i in self.word(word)] if w is not None else None for w in words]
        return pc.if_else(texts.is_null(), pa.array(apart, _IDS), ids)

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of a word from those of its two halves."""
        reach = 1
        while True:
            before, after = left[-reach:], right[:reach]
            window = self.word("".join(map(self.tokenizer.id_to_token, before + after)))
            if (reach >= len(left) or window[0] == before[0]) and (reach >= len(right) or window[-1] == after[-1]):
                return left[:-reach] + window + right[reach:]
            reach *= 2

    def tree(self, halves: list[list[int]]) -> list[int]:
        """The encoding of a word from those of its parts, joined in pairs, then pairs of pairs."""
        while len(halves) > 1:
            odd = halves[-1:] if len(halves) % 2 else []
            halves = [self.joined(a, b) for a, b in zip(halves[::2], halves[1::2])] + odd
        return halves[0]

    def whole(self, parts: list[dict]) -> list[int]:
        """The encoding of a text from its parts in order."""
        words: list[list[list[int]]] = []
        for part in parts:
            if part["goes_on"]:
                words[-1].append(part["ids"])
            else:
                words.append([part["ids"]])
        return [i for halves in words for i in self.tree(halves)]


class Decoder:
    """Texts of token ids, put together from the tokens' bytes."""

    def __init__(self, vocabulary: str) -> None:
        self.vocabulary = vocabulary
        self.bytes = _token_bytes(Tokenizer.from_str(vocabulary))

    def text(self, ids: list[int]) -> str:
        try:
            return b"".join(map(self.bytes.__getitem__, ids)).decode()
        except UnicodeDecodeError:
            return _coder(self.vocabulary).tokenizer.decode(ids, skip_special_tokens=False)

    def texts(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of ids; bytes that are no valid text become replacement characters."""
        flat = ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([self.text(flat[a:b].tolist()) for a, b in zip([0, *ends], ends)], pa.string())


def _slices(batches: Iterator[pa.Array], rows: int = 200) -> Iterator[pa.Array]:
    """A few rows at a time, so that a worker holds little besides its input."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.slice(i, rows)


@cache
def _coder(vocabulary: str) -> Coder:
    """A worker's encoder, which later tasks find with the words it knows."""
    return Coder(vocabulary)


@cache
def _decoder(vocabulary: str) -> Decoder:
    return Decoder(vocabulary)


def _read(file: str) -> str:
    with open(file, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of each text as a list, without begin, end or padding tokens.

    Special strings inside a text become their tokens, as is the library's default. A null
    text has no tokens. All rows and other columns are kept; ``into`` replaces a column of that
    name. The driver reads ``vocabulary_file``, and Spark ships it to the workers.
    """
    vocabulary = _read(vocabulary_file)
    checkpoint_dir(docs.sparkSession)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for some in _slices(batches):
            yield coder.encode(some)

    @F.arrow_udf(ArrayType(_PART))
    def cut(texts: pa.Array) -> pa.Array:
        coder = _coder(vocabulary)
        parts = [[{"text": None, "words": None, "goes_on": False, **p} for p in coder.cut(t)] for t in texts.to_pylist()]
        return pa.array(parts, pa.list_(pa.struct([("text", pa.string()), ("words", pa.list_(pa.string())), ("goes_on", pa.bool_())])))

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode_part(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for some in _slices(parts):
            yield coder.parts(some)

    @F.arrow_udf(ArrayType(IntegerType()))
    def put_together(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(vocabulary)
        for some in _slices(texts, 10):
            yield pa.array([coder.whole(t.as_py()) for t in some], _IDS)

    docs = docs.drop(into) if into != text else docs
    given = F.coalesce(text, F.lit(""))
    row, size = free_name(docs, "row"), F.length(given)
    short = docs.where(size <= PART).withColumn(into, encode(given))
    long = docs.where(size > PART).withColumn(row, F.monotonically_increasing_id()).checkpoint()
    if long.isEmpty():
        return short
    parts = long.select(F.col(row).alias("row"), F.posexplode(cut(text)).alias("place", "part")).repartition("row", "place")
    encoded = parts.select("row", F.struct("place", "part.goes_on", encode_part("part").alias("ids")).alias("part"))
    texts = encoded.groupBy("row").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(
        F.col("row").alias(row), put_together("parts").alias(into)
    )
    return short.unionByName(long.join(texts, row).drop(row))


def decode_ids(docs: DataFrame, vocabulary_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of each list of token ids, special tokens included; a null list gives an empty text."""
    vocabulary = _read(vocabulary_file)

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _decoder(vocabulary)
        for some in _slices(batches):
            yield decoder.texts(some)

    return docs.withColumn(into, decode(ids))

"""Words of Arrow text columns as 64-bit hashes, computed on whole buffers at once.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed
and carriage return. Equal words have equal hashes in every task and session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Text bytes handled at once; a single longer text is still taken whole.
BLOCK_BYTES = 2_000_000
#: Bytes of a word that are hashed together with other words; longer words go one by one.
LONG_WORD = 64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Keeps the first n bytes of a little-endian 64-bit number.
_FIRST = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Block:
    """The words of some consecutive texts."""

    first: int  # row of the first text in the column
    data: np.ndarray  # bytes of the texts, one after the other
    text_at: np.ndarray  # where each text starts in data, and the end of the last
    start: np.ndarray  # where each word starts in data
    end: np.ndarray
    hashes: np.ndarray
    word_at: np.ndarray  # number of the first word of each text, and the number of words

    @property
    def rows(self) -> int:
        return len(self.text_at) - 1

    @property
    def row(self) -> np.ndarray:
        """Row within the block, for each word."""
        return np.repeat(np.arange(self.rows), np.diff(self.word_at))


def blocks(texts: pa.Array, lower: bool = True, size: int | None = None, spaces: bool = False) -> Iterator[Block]:
    """Hash the words of a string column; a null text is an empty one.

    With ``spaces``, each word has the white space before it, and what follows the last word
    of a text is one more word, so that the words make up the text.
    """
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    if not len(texts):
        return
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + (size or BLOCK_BYTES), "right")) - 1)
        yield _block(first, data[at[first] : at[last]], at[first : last + 1] - at[first], lower, spaces)
        first = last


def _block(first: int, data: np.ndarray, text_at: np.ndarray, lower: bool, spaces: bool) -> Block:
    # A word starts after white space or where a text starts, and ends likewise.
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_SPACE[data]
    edge = inside.copy()
    edge[1:] ^= inside[:-1]
    joint = text_at[(text_at > 0) & (text_at < len(data))]
    joint = np.unique(joint[inside[joint] & inside[joint - 1]])
    turns = np.flatnonzero(edge)
    start, end = np.sort(np.append(turns[::2], joint)), np.sort(np.append(turns[1::2], joint))
    if spaces:
        cuts = np.union1d(end, text_at)
        start, end = cuts[:-1], cuts[1:]
    return Block(first, data, text_at, start, end, _hashes(data, start, end, lower), np.searchsorted(start, text_at))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool) -> np.ndarray:
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = _LOWER[data] if lower else data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    size = end - start
    out = size.astype(np.uint64) * _STEP
    todo, at = slice(None), start
    for done in range(0, LONG_WORD, 8):
        left = size[todo] - done
        out[todo] = mix(out[todo] ^ (eight[at] & _FIRST[np.minimum(left, 8)]))
        more = np.flatnonzero(left > 8)
        if not len(more):
            return out
        todo = more if done == 0 else todo[more]
        at = at[more] + 8
    for i in todo:
        out[i] = int.from_bytes(hashlib.blake2b(padded[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores before it until no column of ``df`` has that name, whatever its letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

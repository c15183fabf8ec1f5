"""Near-duplicate documents: groups linked by the Jaccard similarity of their word shingles.

Every text becomes a one-permutation MinHash: one hash per shingle, the smallest in
each bin, and empty bins filled from bins picked by a second hash (optimal
densification). Documents that agree on a whole band of bins meet in a bucket. Each is
paired with one centre first: of the members that share most buckets with others, the
foremost one it meets. That makes stars, with one pair per document. Pairs are compared by one
bit of each bin, and confirmed on the full shingle sets if those bits are alike enough.

Buckets whose members are still in different groups get further centres, until every two
members were compared or are in one group. So pairs grow with the documents, not with the
square of a bucket. These members get a parity map of their shingles too: two maps never differ
in more bits than the sets in shingles, so texts that share a template but not enough else
aren't paired, and no link is lost.

Texts with equal shingle sets count as one until the end, so mass copies make no pairs.
A text with fewer words than a shingle has its whole word sequence as its only shingle. A null or
blank text has no shingle and is linked with nothing. Words are split at white space
and A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.llm.words import Block, blocks, mix
from ivrlake.operators.identity import connected_components
from ivrlake.session import checkpoint_dir, checkpointed, small_batches

#: 32 bands of 6 bins: a pair of similarity 0.8 shares no band once in 17,000 times.
BANDS, BINS_PER_BAND = 32, 6
BINS = BANDS * BINS_PER_BAND
_EMPTY = np.uint64(2**64 - 1)
#: Standard deviations by which the bits of a pair may differ more than expected.
ALLOWANCE = 5
PARITY_BITS = 1024
#: Growth of the centres of a bucket by round: each round shuffles all open buckets anew.
MORE_CENTRES = 64
#: The most ids sent to every machine, to pick their texts without moving the others.
SENT_IDS = 2_000_000


def _chain(hashes: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    out = np.full(len(at), words, np.uint64)
    for k in range(words):
        out = mix(out + hashes[at + k])
    return out


def shingle_sets(b: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each distinct shingle, ordered by row and hash."""
    row, size = b.row, np.diff(b.word_at)
    at = np.arange(max(0, len(row) - words + 1))
    at = at[row[at] == row[at + words - 1]]
    rows, hashes = [row[at]], [_chain(b.hashes, at, words)]
    for n in range(1, words):
        short = np.flatnonzero(size == n)
        rows.append(short)
        hashes.append(_chain(b.hashes, b.word_at[short], n))
    rows, hashes = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _densify(bins: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled one of a fixed random sequence of bins."""
    out = bins.copy()
    row, column = np.nonzero(bins == _EMPTY)
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix(column.astype(np.uint64) + np.uint64(attempt << 20)) % np.uint64(BINS)).astype(np.int64)
        found = bins[row, source] != _EMPTY
        out[row[found], column[found]] = bins[row[found], source[found]]
        row, column = row[~found], column[~found]
    return out


def _bands(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and one bit of each bin, of each text that has a shingle; others keep zeros."""
    bins = np.full(n_rows * BINS, _EMPTY)
    values = mix(hashes)
    np.minimum.at(bins, rows * BINS + (hashes % np.uint64(BINS)).astype(np.int64), values)
    bins = bins.reshape(n_rows, BINS)
    filled = np.unique(rows)
    out, bits = np.zeros((n_rows, BANDS), np.uint64), np.zeros((n_rows, BINS // 64), np.int64)
    if len(filled):
        dense = _densify(bins[filled])
        bits[filled] = np.packbits(dense & np.uint64(1) == 1, axis=1).view(np.int64)
        dense = dense.reshape(-1, BANDS, BINS_PER_BAND)
        keys = np.arange(BANDS, dtype=np.uint64)[None, :] * np.ones((len(filled), 1), np.uint64)
        for k in range(BINS_PER_BAND):
            keys = mix(keys + dense[:, :, k])
        out[filled] = keys
    return out, bits


_BITS = [f"bits{k}" for k in range(BINS // 64)]
_MEMBER = ["id", "n_shingles", *_BITS]
_PARITY = [f"parity{k}" for k in range(PARITY_BITS // 64)]


def _sketches(texts: pa.Array, words: int) -> pa.StructArray:
    size, key, bands = np.zeros(len(texts), np.int64), np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), BANDS), np.uint64)
    bits = np.zeros((len(texts), BINS // 64), np.int64)
    for b in blocks(texts):
        rows, hashes = shingle_sets(b, words)
        part = slice(b.first, b.first + b.rows)
        at = np.searchsorted(rows, np.arange(b.rows + 1))
        size[part] = np.diff(at)
        for k in range(2):  # a set's fingerprint: two sums of independent hashes
            total = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(k)), dtype=np.uint64))
            key[part, k] = total[at[1:]] - total[at[:-1]]
        bands[part], bits[part] = _bands(rows, hashes, b.rows)
    offsets = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
    return pa.StructArray.from_arrays(
        [pa.array(size), pa.array(key[:, 0].view(np.int64)), pa.array(key[:, 1].view(np.int64)),
         pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1).view(np.int64))), *(pa.array(bits[:, k].copy()) for k in range(BINS // 64))],
        names=["n_shingles", "key1", "key2", "bands", *_BITS],
    )


def _sets(texts: pa.Array, words: int) -> pa.ListArray:
    ends, values = [np.zeros(1, np.int64)], []
    for b in blocks(texts):
        rows, hashes = shingle_sets(b, words)
        ends.append(ends[-1][-1] + np.searchsorted(rows, np.arange(1, b.rows + 1)))
        values.append(hashes.view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32)), pa.array(np.concatenate([*values, np.zeros(0, np.int64)])))


def _members(texts: DataFrame) -> DataFrame:
    """Each text with each of its buckets that has other texts too."""
    buckets = texts.select("id", F.explode("bands").alias("band"))
    shared = buckets.join(buckets.groupBy("band").count().where("count > 1"), "band")
    return shared.join(texts.select(*_MEMBER), "id")


def _stars(members: DataFrame) -> DataFrame:
    """Each text with one ``centre``: the text with the largest buckets in all that it meets."""
    degree = members.groupBy("id").agg(F.sum("count").alias("degree"))
    rank = F.struct("degree", (-F.col("id")).alias("first"), F.struct(*_MEMBER).alias("who"))
    hubs = members.join(degree, "id").groupBy("band").agg(F.max(rank).alias("hub"))
    best = members.select("id", "band").join(hubs, "band").groupBy("id").agg(F.max("hub")["who"].alias("centre"))
    return members.select(*_MEMBER).dropDuplicates(["id"]).join(best, "id")


def _alike(percent: int) -> Column:
    """Whether a text and its ``centre`` can be linked, by their sizes and bits.

    Where two bins differ, their bits differ half the time. A text with few shingles fills few
    bins, so its bits vary more.
    """
    small, large = F.least("n_shingles", "centre.n_shingles"), F.greatest("n_shingles", "centre.n_shingles")
    apart = (100 - percent) / 200
    filled = BINS * (1 - F.exp(-small / F.lit(float(BINS))))
    limit = BINS * (apart + ALLOWANCE * F.sqrt(apart * (1 - apart) / filled))
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"centre.{c}"))) for c in _BITS), F.lit(0))
    return (F.col("id") != F.col("centre.id")) & (100 * small >= percent * large) & (differ <= limit)


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs (u > v) of a text and its ``centre``."""
    return joined.select(F.greatest("id", "centre.id").alias("u"), F.least("id", "centre.id").alias("v")).distinct()


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of buckets that hold several groups, with their ``component``; ``last`` marks the bucket's largest."""
    members = members.drop("component", "last").join(groups.select(F.col("node").alias("id"), "component"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    sizes = members.groupBy("band", "component").count()
    several = sizes.groupBy("band").agg(F.count("*").alias("n"), F.max(F.struct("count", "component"))["component"].alias("largest")).where("n > 1")
    return members.join(several, "band").drop("n").withColumn("last", F.col("component") == F.col("largest")).drop("largest")


def _parities(texts: pa.Array, words: int) -> pa.StructArray:
    """For each text, a map of ``PARITY_BITS`` bits: whether an odd number of its shingles fall on the bit."""
    maps = np.zeros((len(texts), PARITY_BITS // 64), np.int64)
    for b in blocks(texts):
        rows, hashes = shingle_sets(b, words)
        odd = np.zeros(b.rows * PARITY_BITS, np.uint8)
        np.bitwise_xor.at(odd, rows * PARITY_BITS + (mix(hashes) % np.uint64(PARITY_BITS)).astype(np.int64), np.uint8(1))
        maps[b.first : b.first + b.rows] = np.packbits(odd.reshape(b.rows, -1), axis=1).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(maps[:, k].copy()) for k in range(len(_PARITY))], names=_PARITY)


def _parities_alike(percent: int) -> Column:
    """Whether the maps of a text and its ``centre`` allow a link; they do for every linked pair."""
    differ = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"centre.{c}"))) for c in _PARITY), F.lit(0))
    return (100 + percent) * differ <= (100 - percent) * (F.col("n_shingles") + F.col("centre.n_shingles"))


def _link_the_rest(members: DataFrame, groups: DataFrame, confirm: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Groups after all members of each bucket were compared, but for those already in one group.

    A centre is compared with all members of other groups and then leaves its bucket. The first
    is from the bucket's largest group, which most others belong to if they belong to any; the next
    are from the smaller groups, ``MORE_CENTRES`` times as many each round. No pair is confirmed twice.
    """
    centres, known = 1, None
    while not (members := checkpointed(_unsettled(members, groups))).isEmpty():
        order = Window.partitionBy("band").orderBy(F.col("last") != (centres == 1), F.xxhash64("id"), "id")
        chosen = checkpointed(members.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= centres).select(
            F.col("band").alias("in"), F.struct(*_MEMBER, *_PARITY, "component").alias("centre")
        ))
        apart = members.join(chosen, (F.col("band") == F.col("in")) & (F.col("component") != F.col("centre.component")) & _alike(percent) & _parities_alike(percent))
        pairs = _pairs(apart)
        pairs = checkpointed(pairs if known is None else pairs.join(known, ["u", "v"], "left_anti"))
        known = pairs if known is None else known.unionByName(pairs)
        if not pairs.isEmpty() and not (links := checkpointed(confirm(pairs))).isEmpty():
            groups = connected_components(groups.select(F.col("node").alias("u"), F.col("component").alias("v")).unionByName(links))
        members = members.join(chosen.select(F.col("in").alias("band"), F.col("centre.id").alias("id")), ["band", "id"], "left_anti")
        centres *= MORE_CENTRES
    return groups


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``percent`` or more of their joint shingles are common to
    both. ``component_id`` is the smallest id reachable by links, and ``kept`` marks the
    document that has it.
    """
    checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)

    @F.arrow_udf(", ".join(["n_shingles long, key1 long, key2 long, bands array<long>", *(f"{c} long" for c in _BITS)]))
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketches(texts, words)

    @F.arrow_udf(", ".join(f"{c} long" for c in _PARITY))
    def parity(texts: pa.Array) -> pa.Array:
        return _parities(texts, words)

    @F.arrow_udf("array<long>")
    def full_set(texts: pa.Array) -> pa.Array:
        return _sets(texts, words)

    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    sketches = docs.select("id", sketch("text").alias("s")).select("id", "s.*").checkpoint()
    shingled = sketches.where("n_shingles > 0")
    first = shingled.groupBy("key1", "key2").agg(F.min("id").alias("id"))
    members = checkpointed(_members(shingled.join(first.select("id"), "id").dropDuplicates(["id"])))

    def texts_of(ids: DataFrame) -> DataFrame:
        wanted = checkpointed(ids.distinct().toDF("id"))
        if wanted.count() <= SENT_IDS:
            wanted = F.broadcast(wanted)  # so the texts, most of which aren't wanted, stay where they are
        return docs.join(wanted, "id").dropDuplicates(["id"])

    def confirm(pairs: DataFrame) -> DataFrame:
        sets = checkpointed(texts_of(pairs.select("u").union(pairs.select("v"))).select("id", full_set("text").alias("set")))
        both = pairs.join(sets.select(F.col("id").alias("u"), F.col("set").alias("set_u")), "u").join(
            sets.select(F.col("id").alias("v"), F.col("set").alias("set_v")), "v"
        )
        common = F.size(F.array_intersect("set_u", "set_v"))
        return both.where(100 * common >= percent * (F.size("set_u") + F.size("set_v") - common)).select("u", "v")

    groups = connected_components(confirm(checkpointed(_pairs(_stars(members).where(_alike(percent))))))
    members = checkpointed(_unsettled(members, groups).select("band", *_MEMBER))
    parities = texts_of(members.select("id")).select("id", parity("text").alias("p")).select("id", "p.*")
    members = checkpointed(members.join(parities, "id"))
    groups = _link_the_rest(members, groups, confirm, percent)

    classes = first.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "key1", "key2", F.coalesce("component", "id").alias("component")
    )
    return (
        sketches.select("id", "n_shingles", "key1", "key2").join(classes, ["key1", "key2"], "left")
        .select(F.col("id").alias(id), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id) == F.col("component_id"))
    )

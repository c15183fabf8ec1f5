"""A dataset's digest as a tree of hashes, and rows checked against it.

The digests of a group's rows (the leaves) are ordered and hashed in runs of `FAN`,
those hashes again in runs, and so on up to one subroot for each group; the groups'
subroots form a tree in the same way. One root stands for the whole dataset, and
changing a single row changes it.

To check a row, its path is folded: each parent is hashed again with another digest in
the row's slot. A parent keeps a copy of its hash state before each child, so folding
goes on from the state of that slot and reads only the new digest and those to its right.

Leaves are numbered by range partitions, so one large group is spread over many tasks,
and packed into blocks of `SPAN`. A task builds the three lowest levels of a block; the
tops of the blocks are the leaves of the next pass. Two passes cover 16 million rows of a
group, three cover 68 billion. A block gets its path to the root from above, which is at
most fifteen digests for each level.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ivrlake.session import checkpoint_dir

#: Children of a parent, levels built in one task, and leaves below such a block.
FAN, DEPTH = 16, 3
SPAN = FAN**DEPTH
_PATH = ArrayType(StructType().add("left", StringType()).add("right", StringType()))
_FOLDED = ArrayType(StructType().add("proof_sha256", StringType()).add("folded_root", StringType()))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so no two rows read alike."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(digests: list[bytes], size: int) -> list[list[bytes]]:
    """A block's nodes by level, from its leaves to its top.

    In a tree of several blocks every block has all levels, so that the tops are level.
    """
    levels = [digests]
    while len(levels[-1]) > 1 or (size > SPAN and len(levels) <= DEPTH):
        below = levels[-1]
        levels.append([hashlib.sha256(b"".join(below[i : i + FAN])).hexdigest().encode() for i in range(0, len(below), FAN)])
    return levels


def _siblings(level: list[bytes]) -> list[tuple[bytes, bytes]]:
    """What stands left and right of each node below its parent."""
    runs = (level[i : i + FAN] for i in range(0, len(level), FAN))
    return [(b"".join(run[:k]), b"".join(run[k + 1 :])) for run in runs for k in range(len(run))]


class _Slots:
    """The hash states of a level's parents before each child, and the digests right of it."""

    def __init__(self, level: list[bytes]) -> None:
        self.slots = []
        for i in range(0, len(level), FAN):
            run, state = level[i : i + FAN], hashlib.sha256()
            for k, digest in enumerate(run):
                self.slots.append((state.copy(), b"".join(run[k + 1 :])))
                state.update(digest)

    def fold(self, place: int, digest: bytes) -> bytes:
        """The parent's digest with ``digest`` in the slot ``place``."""
        before, right = self.slots[place]
        state = before.copy()
        state.update(digest + right)
        return state.hexdigest().encode()


def _bytes(values: pa.Scalar) -> list[bytes]:
    return values.values.cast(pa.binary()).to_pylist()


@F.arrow_udf(StringType())
def _top(digests: pa.Array, size: pa.Array) -> pa.Array:
    return pa.array([_levels(_bytes(d), n)[-1][0].decode() for d, n in zip(digests, size.to_pylist())], pa.string())


@F.arrow_udf(ArrayType(_PATH))
def _paths_of_nodes(digests: pa.Array, size: pa.Array, above: pa.Array) -> pa.Array:
    """For each node of a block, its siblings at every level up to the root."""
    out = []
    for block, n, path in zip(digests, size.to_pylist(), above.to_pylist()):
        sides = [_siblings(level) for level in _levels(_bytes(block), n)[:-1]]
        out.append([
            [{"left": s[i // FAN**k][0].decode(), "right": s[i // FAN**k][1].decode()} for k, s in enumerate(sides)] + path
            for i in range(len(block))
        ])
    return pa.array(out, pa.list_(pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))


@F.arrow_udf(_FOLDED)
def _folded(digests: pa.Array, found: pa.Array, size: pa.Array, above: pa.Array) -> pa.Array:
    """For each leaf of a block, the hash of its siblings, and the root with the found digest in its place."""
    proofs, roots, ends = [], [], [0]
    for block, new, n, path in zip(digests, found, size.to_pylist(), above.to_pylist()):
        levels = _levels(_bytes(block), n)[:-1]
        slots = [_Slots(level) for level in levels]
        beside = [[left + right for left, right in _siblings(level)] for level in levels]
        upper = [(hashlib.sha256(p["left"].encode()), p["right"].encode()) for p in path]
        outside = "".join(p["left"] + p["right"] for p in path).encode()
        for i, digest in enumerate(_bytes(new)):
            proof = hashlib.sha256()
            for k, level in enumerate(slots):
                proof.update(beside[k][i // FAN**k])
                digest = level.fold(i // FAN**k, digest)
            proof.update(outside)
            for before, right in upper:
                state = before.copy()
                state.update(digest + right)
                digest = state.hexdigest().encode()
            proofs.append(proof.hexdigest())
            roots.append(digest.decode())
        ends.append(len(proofs))
    both = pa.StructArray.from_arrays([pa.array(proofs, pa.string()), pa.array(roots, pa.string())], names=["proof_sha256", "folded_root"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), both)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``tree`` from 0 in ``order``, null first, and add the tree's ``size``."""
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    at = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    at = at.withColumn("part", F.shiftright("at", 33))
    whole = Window.partitionBy("of")
    earlier = F.sum("n").over(whole.orderBy("in").rowsBetween(Window.unboundedPreceding, -1))
    runs = at.groupBy(F.col("tree").alias("of"), F.col("part").alias("in")).agg(F.count("*").alias("n"), F.min("at").alias("first")).select(
        "of", "in", (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("zero"), F.sum("n").over(whole).alias("size")
    )
    numbered = at.join(runs, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    return numbered.select(*nodes.columns, "size", (F.col("at") - F.col("zero")).alias("place"))


def _blocks(nodes: DataFrame, *extra: str) -> DataFrame:
    """Pack the nodes of each tree into blocks of `SPAN`."""
    block = F.floor(F.col("place") / SPAN).alias("block")
    packed = nodes.groupBy("tree", "size", block).agg(F.sort_array(F.collect_list(F.struct("place", "digest", *extra))).alias("nodes"))
    return packed.withColumn("top", _top("nodes.digest", "size")).checkpoint()


def _above(blocks: DataFrame) -> DataFrame:
    """The ``path`` of each block from its top to the root of its tree, and that ``root``."""
    tops = blocks.select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("block").alias("place"), F.col("top").alias("digest"))
    if (blocks.agg(F.max("size")).first()[0] or 0) <= SPAN:
        return tops.select("tree", F.col("place").alias("block"), F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    higher = _with_paths(_blocks(tops))
    return higher.select(
        "tree", "root", F.explode(F.arrays_zip("nodes.place", _paths_of_nodes("nodes.digest", "size", "path").alias("path"))).alias("n")
    ).select("tree", F.col("n.place").alias("block"), "n.path", "root")


def _with_paths(blocks: DataFrame) -> DataFrame:
    above = _above(blocks).select(F.col("tree").alias("of"), F.col("block").alias("in"), "path", "root")
    return blocks.join(above, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in"))).drop("of", "in")


def check_rows(rows: DataFrame, id: str = "doc_id", group: str = "source", leaf: str = "leaf", found: str = "found") -> DataFrame:
    """Build the tree over ``leaf`` digests and fold each row's ``found`` digest into it.

    Returns for each row its id, ``leaf``, its group's ``subroot``, the ``root``,
    ``proof_sha256`` (the hash of all siblings on its path), ``folded_root``, and whether
    that is the root (``verified``). A null ``found`` means that the row is unchanged.
    Rows of a group are ordered by id and digest, groups by name, null first. Repeated
    rows are leaves of their own; an empty table gives an empty result.
    """
    checkpoint_dir(rows.sparkSession)
    leaves = rows.select(
        F.col(group).alias("tree"), F.col(id).alias("id"), F.col(leaf).alias("digest"), F.col(found).alias("found")
    ).checkpoint()
    groups = _with_paths(_blocks(_placed(leaves, ["id", "digest"]), "id", "found"))
    subroots = groups.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    top = _with_paths(_blocks(_placed(subroots, ["name"]), "name"))
    dataset = top.select("root", F.explode(
        F.arrays_zip("nodes.name", _paths_of_nodes("nodes.digest", "size", "path").alias("path"))
    ).alias("n")).select(F.col("n.name").alias("of"), F.col("n.path").alias("rest"), F.col("root").alias("dataset_root"))
    whole = groups.join(dataset, F.col("tree").eqNullSafe(F.col("of"))).withColumn("path", F.concat("path", "rest"))
    new = F.transform("nodes", lambda n: F.coalesce(n["found"], n["digest"]))
    checked = whole.select(F.col("root").alias("subroot"), "dataset_root", F.explode(
        F.arrays_zip("nodes", _folded("nodes.digest", new, "size", "path").alias("folded"))
    ).alias("n"))
    return checked.select(
        F.col("n.nodes.id").alias(id), F.col("n.nodes.digest").alias("leaf"), "subroot", F.col("dataset_root").alias("root"), "n.folded.*"
    ).withColumn("verified", F.col("folded_root") == F.col("root"))

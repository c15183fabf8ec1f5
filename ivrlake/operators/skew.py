"""Row numbering and neighbour lookups that stay balanced when one key is hot.

A window partitioned by a key sends every row of that key to one task. Calls
concentrate on a few keys (the NULL call id of orphan rows, a monitoring line
that makes a large share of all calls), so the window operators here first
count rows per key. Keys below the threshold take the plain window. Rows of
hot keys are range-partitioned on (key, order) across many tasks, numbered by
position inside each range partition, checkpointed so the numbering is fixed,
and stitched across partition edges with a small per-block table whose size is
bounded by the number of range partitions plus the number of hot keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ivrlake.session import checkpoint_dir

HOT_ROWS_CONF = "ivrlake.hotKeyRows"
DEFAULT_HOT_ROWS = 2_000_000

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def hot_threshold(spark: SparkSession, override: int | None = None) -> int:
    if override is not None:
        return int(override)
    return int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def looks_heavy(df: DataFrame, key: str, threshold: int, fraction: float = 0.01, seed: int = 17) -> bool:
    """Whether some ``key`` value seems to hold more than ``threshold`` rows.

    Counts keys in a ``fraction`` sample of the key column only. The answer
    picks a plan, never a result, so a sampling miss costs speed, not rows.
    """
    sampled = df.select(key).sample(fraction=fraction, seed=seed)
    top = sampled.groupBy(key).count().agg(F.max("count").alias("m")).collect()[0]["m"]
    return bool(top) and top / fraction > threshold


def join_blocks(rows: DataFrame, blocks: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join rows to their per-(key, range partition) block entry.

    ``blocks`` is small (one row per range partition and hot key) and is
    broadcast; its key columns are renamed first so the self-join resolves.
    """
    renamed = blocks.select(
        *[F.col(k).alias(f"_b_{k}") for k in keys],
        F.col("_pid").alias("_b_pid"),
        *[c for c in blocks.columns if c not in keys and c != "_pid"],
    )
    cond = None
    for k in keys:
        c = rows[k].eqNullSafe(renamed[f"_b_{k}"])
        cond = c if cond is None else cond & c
    cond = cond & (rows["_pid"] == renamed["_b_pid"])
    joined = rows.join(F.broadcast(renamed), cond, how)
    return joined.drop(*[f"_b_{k}" for k in keys], "_b_pid")


def split_hot(df: DataFrame, keys: list[str], threshold: int,
              materialize: bool = True) -> tuple[DataFrame, DataFrame | None, int]:
    """Split rows into (cold rows, hot rows or None, hot row count).

    NULL is a key value here: all NULL-keyed rows form one group. With
    ``materialize`` the input is checkpointed first, so counting the keys and
    the work that follows read it once instead of recomputing its joins.
    """
    spark = df.sparkSession
    if materialize:
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    checkpoint_dir(spark)
    sizes = df.groupBy(*keys).count().where(F.col("count") > threshold).checkpoint(eager=True)
    total = sizes.agg(F.sum("count")).first()[0]
    if not total:
        return df, None, 0
    hot = sizes.select(*[F.col(k).alias(k) for k in keys])
    cold = df.join(hot, _key_match(df, hot, keys), "left_anti")
    hot_df = df.join(hot, _key_match(df, hot, keys), "left_semi")
    return cold, hot_df, total


def sequence_by_range(df: DataFrame, keys: list[str], order: list[Column], n_rows: int, threshold: int) -> DataFrame:
    """Range-partition by (keys, order), number rows by position, and checkpoint.

    Adds ``_pid`` (range partition, in key order) and ``_pos`` (position within
    it). The checkpoint fixes both, since range bounds come from sampling.
    """
    checkpoint_dir(df.sparkSession)
    parts = max(1, math.ceil(n_rows / max(1, threshold)) * 2)
    ties = [F.xxhash64(*df.columns), F.col("_row")]
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + order + ties
    seq = (
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(parts, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("_row")
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return seq.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    ).drop("_mid")


def number_within_groups(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    out: str = "rn",
    threshold: int | None = None,
) -> DataFrame:
    """Number the rows of each key group 1..n in ``order`` (ties in any order)."""
    thr = hot_threshold(df.sparkSession, threshold)
    cold, hot, n_hot = split_hot(df, keys, thr)
    w = Window.partitionBy(*keys).orderBy(*order)
    numbered = cold.withColumn(out, F.row_number().over(w).cast("long"))
    if hot is None:
        return numbered
    seq = sequence_by_range(hot, keys, order, n_hot, thr)
    blocks = seq.groupBy(*keys, "_pid").agg(F.count("*").alias("_n"), F.min("_pos").alias("_first"))
    bw = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(bw), F.lit(0)))
    joined = join_blocks(seq, blocks.select(*keys, "_pid", "_first", "_before"), keys)
    hot_numbered = joined.select(
        *df.columns, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("long").alias(out)
    )
    return numbered.unionByName(hot_numbered)


def neighbours_in_order(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    value: str,
    prev_out: str,
    next_out: str,
    threshold: int | None = None,
) -> DataFrame:
    """Add the previous and next ``value`` within each key group in ``order``.

    ``order`` columns must be non-NULL and make rows unique within a key group.
    """
    thr = hot_threshold(df.sparkSession, threshold)
    cold, hot, n_hot = split_hot(df, keys, thr)
    w = Window.partitionBy(*keys).orderBy(*order)
    result = cold.withColumn(prev_out, F.lag(value).over(w)).withColumn(next_out, F.lead(value).over(w))
    if hot is None:
        return result
    order_cols = [F.col(c).asc() for c in order]
    seq = sequence_by_range(hot, keys, order_cols, n_hot, thr)
    bw = Window.partitionBy(*keys, "_pid").orderBy("_pos")
    inner = seq.withColumn("_lag", F.lag(value).over(bw)).withColumn("_lead", F.lead(value).over(bw))
    ends = seq.groupBy(*keys, "_pid").agg(
        F.min(F.struct("_pos", value))[value].alias("_head"),
        F.max(F.struct("_pos", value))[value].alias("_tail"),
    )
    ew = Window.partitionBy(*keys).orderBy("_pid")
    ends = ends.withColumn("_prev_tail", F.lag("_tail").over(ew)).withColumn(
        "_next_head", F.lead("_head").over(ew)
    )
    joined = join_blocks(inner, ends.select(*keys, "_pid", "_prev_tail", "_next_head"), keys)
    stitched = joined.select(
        *df.columns,
        F.coalesce("_lag", "_prev_tail").alias(prev_out),
        F.coalesce("_lead", "_next_head").alias(next_out),
    )
    return result.unionByName(stitched)


def consecutive_ids(df: DataFrame, out: str, start_after: Column | int = 0) -> DataFrame:
    """Give every row a distinct id ``start_after + 1 .. start_after + n`` with no gaps.

    Rows are numbered by position within their partition; a per-partition count
    table (one row per partition) gives each partition its offset. The input is
    checkpointed first so positions cannot change on recomputation.
    """
    checkpoint_dir(df.sparkSession)
    seq = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    seq = seq.withColumn("_pid", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_POS_MASK))
    )
    counts = seq.groupBy("_pid").agg(F.count("*").alias("_n"))
    cw = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.broadcast(
        counts.withColumn("_before", F.coalesce(F.sum("_n").over(cw), F.lit(0))).select("_pid", "_before")
    )
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return seq.join(offsets, "_pid").select(
        *[seq[c] for c in df.columns],
        (start + offsets["_before"] + seq["_pos"] + 1).alias(out),
    )

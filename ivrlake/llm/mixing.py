"""A training mix of several sources by temperature.

A source's weight is its share of all words raised to an exponent between 0 (all
sources alike) and 1 (as they are). Bisection finds the largest exponent that reaches
the wanted evenness: the entropy of the weights as a share of its maximum, or a limit
on how often a source may be repeated. The budget of the mix, in words, is then spent
block by block: a source's documents are dealt into blocks at random, each pass over the
source takes its blocks in another order and shuffles each, and the last pass ends where
the source's part of the budget does. Every source is stretched over the whole run, so the
weights hold in each stretch of it. The order depends on ids and the seed only.

By default the budget is the smallest that uses every document at least once. Rows with
a null source form a source of their own. Documents without words weigh nothing and are
taken in every full pass. Equal rows are dealt alike. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.session import checkpoint_dir

#: Words a block should hold; one document more may be taken than the budget allows.
BLOCK_WORDS = 1_000_000
#: Rows up to which a table of blocks is sent to all workers; a longer one is joined by shuffle.
BROADCAST_ROWS = 100_000


@dataclass(frozen=True)
class Mix:
    """The chosen exponent, the sum that normalises the weights, and the budget in words."""

    exponent: float
    total_weight: float
    budget: float


def _word_count(text: str) -> Column:
    """Runs of characters other than white space, without building them."""
    only_gaps = F.regexp_replace(F.trim(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\f\r", "     ")), "[^ ]+", "x")
    return F.length(F.regexp_replace(only_gaps, " +", "")).cast("long")


def choose_mix(
    sources: DataFrame, evenness: float | None = 0.9, max_repeats: float | None = None, budget: float | None = None,
    steps: int = 24,
) -> Mix:
    """Bisect the exponent over a table of ``source`` and ``words``; only sums reach the driver."""
    total, largest, n = sources.agg(F.sum("words"), F.max("words"), F.count("*")).first()
    if not total:
        return Mix(1.0, 1.0, 0.0)
    share = F.col("words") / F.lit(float(total))

    def measure(exponent: float) -> tuple[float, float, float]:
        """Sum of the raw weights, entropy over its maximum, and most passes over a source."""
        weight = F.pow(share, F.lit(exponent))
        z, wlog, per_word, least = sources.where("words > 0").agg(
            F.sum(weight), F.sum(weight * F.log(weight)), F.max(weight / share), F.min(weight / share)
        ).first()
        spend = budget / total if budget else z / least
        return z, (math.log(z) - wlog / z) / math.log(max(n, 2)), spend * per_word / z

    def fits(exponent: float) -> bool:
        _, entropy, repeats = measure(exponent)
        return (evenness is None or entropy >= evenness) if max_repeats is None else repeats <= max_repeats

    # More exponent means less evenness but also fewer repeats.
    low, high = 0.0, 1.0
    if max_repeats is None:
        if fits(1.0):
            low = 1.0
        else:
            for _ in range(steps):
                middle = (low + high) / 2
                low, high = (middle, high) if fits(middle) else (low, middle)
        exponent = low
    else:
        for _ in range(steps):
            middle = (low + high) / 2
            low, high = (low, middle) if fits(middle) else (middle, high)
        exponent = high
    z = measure(exponent)[0]
    needed = total * z / (largest / total) ** (exponent - 1)
    return Mix(exponent, z, float(budget or needed))


def _sized(table: DataFrame) -> DataFrame:
    """Ask for a broadcast only of a table known to be small."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def mix_sources(
    docs: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0, **choice: float | None
) -> DataFrame:
    """The documents of the mix: all columns of ``docs`` plus ``epoch`` and ``mix_order``.

    A document stands once for each pass that takes it; ``epoch`` is the number of that pass over
    its source. Sorting by ``mix_order`` gives the training order. Columns of ``docs`` with
    these two names are replaced. ``choice`` goes to `choose_mix`.
    """
    checkpoint_dir(docs.sparkSession)
    key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    spread = F.xxhash64(F.col(id), F.lit(seed))
    words = docs.select(key.alias("_source"), spread.alias("_spread"), _word_count(text).alias("_words")).checkpoint()
    sources = words.groupBy(F.col("_source")).agg(F.sum("_words").alias("words")).checkpoint()
    mix = choose_mix(sources, **choice)
    total = sources.agg(F.sum("words")).first()[0] or 1

    part = F.lit(mix.budget / mix.total_weight) * F.pow(F.col("words") / total, F.lit(mix.exponent))
    passes = F.when(F.col("words") > 0, part / F.col("words")).otherwise(1.0)
    near = F.round(passes)
    passes = F.when(F.abs(passes - near) < 1e-6, near).otherwise(passes)
    plan = _sized(sources.select(
        "_source", F.floor(passes).alias("_full"), ((passes - F.floor(passes)) * F.col("words")).alias("_rest"),
        F.ceil(F.greatest(F.col("words"), F.lit(1)) / BLOCK_WORDS).alias("_blocks"), passes.alias("_passes"),
    ).checkpoint())
    block = F.pmod(F.xxhash64("_spread"), F.col("_blocks"))

    # The unfinished pass: whole blocks in random order, then documents of the block that crosses the end.
    blocks = words.join(plan, "_source").groupBy("_source", "_full", "_rest", block.alias("_block")).agg(F.sum("_words").alias("_words"))
    order = Window.partitionBy("_source").orderBy(F.xxhash64("_block", "_full", F.lit(seed)), "_block")
    left = F.col("_rest") - (F.sum("_words").over(order) - F.col("_words"))
    blocks = blocks.withColumn("_left", left).select(
        "_source", "_block", F.when(F.col("_left") >= F.col("_words"), F.lit(float("inf"))).otherwise(F.greatest("_left", F.lit(0.0))).alias("_left")
    ).checkpoint()
    cut = _sized(blocks.where("_left > 0 and _left < double('inf')"))
    within = Window.partitionBy("_source", "_block").orderBy("_spread").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        words.join(plan, "_source").withColumn("_block", block).join(cut, ["_source", "_block"])
        .withColumn("_sum", F.sum("_words").over(within)).where(F.col("_sum") <= F.col("_left"))
        .groupBy("_source", "_block").agg(F.max("_spread").alias("_until"))
    )
    ends = _sized(blocks.join(last, ["_source", "_block"], "left").select(
        "_source", "_block", F.when(F.col("_left") == float("inf"), F.lit(2**63 - 1)).otherwise(F.col("_until")).alias("_until")
    ).checkpoint())

    taken = F.col("_full") + F.when(F.col("_spread") <= F.col("_until"), 1).otherwise(0)
    row = F.struct(*[F.col(c) for c in docs.columns if c.lower() not in ("epoch", "mix_order")])
    chosen = (
        docs.select(row.alias("_row"), key.alias("_source"), spread.alias("_spread")).join(plan, "_source").withColumn("_block", block)
        .join(ends, ["_source", "_block"]).where(taken > 0).withColumn("_epoch", F.explode(F.sequence(F.lit(0), (taken - 1).cast("int"))))
    )
    # Where in the run, from 0 to 1: the passes follow each other, and the blocks within a pass.
    chance = F.xxhash64("_spread", "_epoch", F.lit(seed))
    within = F.shiftrightunsigned(chance, 11) / 2.0**53
    turn = F.pmod(F.col("_block") + F.xxhash64("_source", "_epoch", F.lit(seed)), F.col("_blocks"))
    whole = F.col("_epoch") + (turn + within) / F.col("_blocks")
    partial = F.col("_full") + within * (F.col("_passes") - F.col("_full"))
    place = F.when(F.col("_epoch") < F.col("_full"), whole).otherwise(partial) / F.col("_passes")
    return chosen.select("_row.*", F.col("_epoch").alias("epoch"), F.struct(place.alias("place"), chance.alias("chance")).alias("mix_order"))

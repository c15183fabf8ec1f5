"""How many calls are under way at one moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.functions import date_id


def latest_end_first(end: str) -> list[Column]:
    """Struct fields whose smallest value belongs to the latest ``end``, NULL being the earliest."""
    return [F.col(end).isNull().alias("no_end"), (-F.unix_micros(end)).alias("before_end")]


def call_times(calls: DataFrame) -> DataFrame:
    """One row per call: start and end of its row with the latest end, then the earliest start."""
    best = F.min(F.struct(*latest_end_first("end_date"), "start_date", "end_date"))
    return calls.groupBy("ivr_id").agg(best.alias("best")).select("ivr_id", "best.start_date", "best.end_date")


def peak_concurrent_calls_by_day(calls: DataFrame) -> DataFrame:
    """Per UTC date, the most calls under way at one instant, and the earliest such instant.

    A call is under way from its start up to, but not at, its end. Calls without an end after
    their start are left out; one that crosses midnight counts on each date it touches.

    Each call adds one at its start and takes one away at its end, on each of its dates.
    These changes are summed per instant before they are shuffled, and running sums are taken
    within each minute. A minute starts from the sum of the day's earlier minutes, so a busy
    day is spread over as many tasks as it has minutes, and the last step sees at most
    1,440 rows a day.
    """
    under_way = call_times(calls).where(F.col("end_date") > F.col("start_date"))
    last = F.timestamp_micros(F.unix_micros("end_date") - 1)
    by_date = under_way.select("start_date", "end_date", F.explode(F.sequence(F.to_date("start_date"), F.to_date(last))).alias("day"))
    midnight, next_midnight = F.col("day").cast("timestamp"), F.date_add("day", 1).cast("timestamp")
    begins = F.struct(F.greatest("start_date", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.when(F.col("end_date") < next_midnight, F.struct(F.col("end_date").alias("at"), F.lit(-1).alias("change")))
    changes = by_date.select(F.explode(F.array_compact(F.array(begins, ends))).alias("e")).groupBy("e.at").agg(F.sum("e.change").alias("change"))

    inside = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    running = changes.withColumn("minute", F.date_trunc("minute", "at")).withColumn("calls", inside)
    peak = F.max(F.struct("calls", (-F.unix_micros("at")).alias("before")))
    minutes = running.groupBy("minute").agg(F.sum("change").alias("change"), peak.alias("peak"))
    minutes = minutes.withColumn("date_id", date_id("minute"))
    earlier = F.sum("change").over(Window.partitionBy("date_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    total = minutes.select("date_id", F.struct((F.col("peak.calls") + F.coalesce(earlier, F.lit(0))).alias("calls"), "peak.before").alias("peak"))
    return total.groupBy("date_id").agg(F.max("peak").alias("peak")).select(
        "date_id", F.col("peak.calls").alias("peak_calls"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )

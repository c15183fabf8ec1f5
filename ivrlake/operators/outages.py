"""Mass outages as periods of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.functions.columns import MASS_OUTAGE_MODULE, UNKNOWN

def outage_periods(calls: DataFrame, modules: DataFrame, share: float = 0.2) -> DataFrame:
    """When each mass outage began and ended, and the calls and callers it hit.

    An hour (UTC) is an outage hour when at least ``share`` of the calls that start in it
    passed the mass-outage module. Outage hours in a row make one period; any other hour ends it,
    also one without calls. A call counts once per period, whatever rows it has in it.

    Only the outage hours themselves are gathered in one place (under 9,000 a year); that
    list is what is broadcast to count the calls of each period.
    """
    affected = modules.where(F.col("module_name") == MASS_OUTAGE_MODULE).select("ivr_id").distinct()
    starts = calls.select("ivr_id", "phone_number", F.date_trunc("hour", "start_date").alias("hour")).where("ivr_id is not null").distinct()
    marked = starts.join(affected.withColumn("affected", F.lit(True)), "ivr_id", "left").withColumn("affected", F.coalesce("affected", F.lit(False)))

    per_call = marked.groupBy("hour", "ivr_id").agg(F.first("affected").alias("affected"))
    hourly = per_call.groupBy("hour").agg(F.count("*").alias("calls"), F.count_if("affected").alias("hit"))
    outage = hourly.where(F.col("hit") / F.col("calls") >= share).select("hour")
    # Hours in a row keep their distance to their rank, so that distance names the period.
    rank = F.row_number().over(Window.orderBy("hour"))
    first = F.timestamp_micros(F.unix_micros("hour") - rank * F.lit(3_600_000_000))
    numbered = outage.withColumn("run", first)
    whole = Window.partitionBy("run")
    periods = numbered.select(
        "hour", F.min("hour").over(whole).alias("period_start"), (F.max("hour").over(whole) + F.expr("interval 1 hour")).alias("period_end")
    )

    hit = F.col("affected")
    known = hit & (F.col("phone_number") != UNKNOWN)
    return marked.join(F.broadcast(periods), "hour").groupBy("period_start", "period_end").agg(
        F.count_distinct("ivr_id").alias("calls"), F.count_distinct(F.when(hit, F.col("ivr_id"))).alias("affected_calls"),
        F.count_distinct(F.when(known, F.col("phone_number"))).alias("affected_numbers"),
    )

"""Calls whose delivered parts disagree with what the platform reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.operators.capacity import latest_end_first

#: Stands for a module without a name in the platform's list.
NO_NAME = "NONE"


def incomplete_calls(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """Calls with another number of steps, or other modules, than their row reports.

    Of several rows of a call the one with the latest end counts (NULL lowest), then the one
    with the smallest values column by column. Steps count whether or not their module
    arrived; repeated rows count once. A call that reports no number of steps can
    disagree by its modules only.
    """
    others = [c for c in calls.columns if c != "ivr_id"]
    latest = F.min(F.struct(*latest_end_first("end_date"), *others)).alias("row")
    reported = calls.where("ivr_id is not null").groupBy("ivr_id").agg(latest).select(
        "ivr_id", F.col("row.steps_module").alias("reported_steps"), F.col("row.module_aggregation").alias("reported_modules")
    )
    arrived = steps.select("ivr_id", "module_sequece", "step_sequence").distinct().groupBy("ivr_id").agg(F.count("*").alias("arrived"))
    # Copies of a module are equal; the smallest struct keeps a missing name, which min alone would skip.
    visited = modules.groupBy("ivr_id", "module_sequece").agg(F.min(F.struct("module_name"))["module_name"].alias("name"))
    in_order = F.sort_array(F.collect_list(F.struct("module_sequece", F.coalesce("name", F.lit(NO_NAME)).alias("name"))))
    names = visited.groupBy("ivr_id").agg(F.array_join(in_order["name"], ",").alias("delivered_modules"))
    both = reported.join(arrived, "ivr_id", "left").join(names, "ivr_id", "left").select(
        "ivr_id", "reported_steps", F.coalesce("arrived", F.lit(0)).alias("delivered_steps"), "reported_modules", "delivered_modules"
    )
    other_steps = F.col("reported_steps").isNotNull() & (F.col("reported_steps") != F.col("delivered_steps"))
    return both.where(other_steps | ~F.col("reported_modules").eqNullSafe(F.col("delivered_modules")))

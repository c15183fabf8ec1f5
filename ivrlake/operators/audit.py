"""Data-quality counts of the raw call-log inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.functions.columns import call_key
from ivrlake.session import join_in_place

AUDIT_CHECKS = [
    "calls_repeated", "calls_conflicting", "calls_no_end", "calls_negative", "calls_no_module",
    "modules_repeated", "modules_no_call", "modules_no_step", "steps_repeated", "steps_no_module",
]


def _one(name: str, counted: DataFrame) -> DataFrame:
    return counted.select(F.lit(name).alias("check"), F.col("rows").cast("long").alias("rows"))


def _different(df: DataFrame) -> DataFrame:
    """The different rows with their ``count``.

    Few rows repeat, so counting them before the shuffle would only fill memory and spill.
    """
    join_in_place(df.sparkSession)
    return df.repartition(call_key("ivr_id")).groupBy(call_key("ivr_id").alias("_key"), *df.columns).count()


def _repeated(per_row: DataFrame) -> DataFrame:
    """Rows beyond the first of each exactly repeated row."""
    return per_row.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("rows"))


def _orphans(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    parent_keys = parent.select(*keys).distinct()
    cond = [child[k] == parent_keys[k] for k in keys]
    return child.join(parent_keys, cond, "left_anti").agg(F.count("*").alias("rows"))


def ivr_input_audit(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> DataFrame:
    """One row per check with its count; all ten checks are always present.

    NULL keys match nothing, so a row with a NULL key counts as an orphan.
    """
    different_calls = _different(calls)
    conflicting = (
        different_calls.drop("count").groupBy("_key", "ivr_id").count().where(F.col("count") > 1).agg(F.count("*").alias("rows"))
    )
    flags = calls.agg(
        F.count(F.when(F.col("end_date").isNull(), 1)).alias("no_end"),
        F.count(F.when(F.col("end_date") < F.col("start_date"), 1)).alias("negative"),
    )
    call_ids = calls.select("ivr_id").where(F.col("ivr_id").isNotNull()).distinct()
    parts = [
        _one("calls_repeated", _repeated(different_calls)),
        _one("calls_conflicting", conflicting),
        _one("calls_no_end", flags.select(F.col("no_end").alias("rows"))),
        _one("calls_negative", flags.select(F.col("negative").alias("rows"))),
        _one("calls_no_module", _orphans(call_ids, modules, ["ivr_id"])),
        _one("modules_repeated", _repeated(_different(modules))),
        _one("modules_no_call", _orphans(modules, calls, ["ivr_id"])),
        _one("modules_no_step", _orphans(modules, steps, ["ivr_id", "module_sequece"])),
        _one("steps_repeated", _repeated(_different(steps))),
        _one("steps_no_module", _orphans(steps, modules, ["ivr_id", "module_sequece"])),
    ]
    return reduce(DataFrame.unionByName, parts)

"""Daily and per-group reports over calls and the detail table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ivrlake.functions import date_id, lookup_flag, masiva_flag, vdn_group
from ivrlake.functions.columns import LOOKUP_BY_DNI_STEP, LOOKUP_BY_PHONE_STEP, UNKNOWN
from ivrlake.operators.features import first_document, CALL_GROUP
from ivrlake.functions import round_half_away


def outage_calls_by_day(detail: DataFrame) -> DataFrame:
    """Per start date id: calls, calls that passed the mass-outage module, and the share.

    Calls are distinct non-NULL ids; a call with rows on two dates counts under each.
    """
    per_call = detail.where(F.col("calls_ivr_id").isNotNull()).groupBy("calls_start_date_id", "calls_ivr_id").agg(
        F.max(masiva_flag("module_name")).alias("_outage")
    )
    daily = per_call.groupBy("calls_start_date_id").agg(
        F.count("*").alias("calls"), F.sum("_outage").cast("long").alias("outage_calls")
    )
    return daily.withColumn("outage_share", F.col("outage_calls") / F.col("calls"))


def customer_lookup_rate_by_day(detail: DataFrame) -> DataFrame:
    """Per start date id: calls, calls found by phone, by national id, by either, and that share."""
    per_call = detail.where(F.col("calls_ivr_id").isNotNull()).groupBy("calls_start_date_id", "calls_ivr_id").agg(
        F.max(lookup_flag("step_name", "step_result", LOOKUP_BY_PHONE_STEP)).alias("_p"),
        F.max(lookup_flag("step_name", "step_result", LOOKUP_BY_DNI_STEP)).alias("_d"),
    )
    daily = per_call.groupBy("calls_start_date_id").agg(
        F.count("*").alias("calls"),
        F.sum("_p").cast("long").alias("phone_lookups"),
        F.sum("_d").cast("long").alias("dni_lookups"),
        F.sum(F.greatest("_p", "_d")).cast("long").alias("identified"),
    )
    return daily.withColumn("identified_share", F.col("identified") / F.col("calls"))


def calls_by_segment_language(enriched: DataFrame) -> DataFrame:
    """Per (start date id, segment, language): distinct calls and mean duration.

    Exact repeated call rows count once; NULL is a group of its own.
    """
    distinct_rows = enriched.distinct()
    return distinct_rows.groupBy("start_date_id", "customer_segment", "ivr_language").agg(
        F.count_distinct("ivr_id").alias("calls"), F.avg("total_duration").alias("mean_duration")
    )


def duration_quantiles_by_vdn(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per entry-line group: call rows and approximate median and 90th percentile of duration.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is one
    partial aggregation; its rank error is at most size / accuracy.
    """
    rows = enriched.distinct().where(F.col("total_duration").isNotNull())
    q = F.percentile_approx("total_duration", [0.5, 0.9], accuracy)
    agg = rows.groupBy(vdn_group("vdn_label").alias("vdn_aggregation")).agg(
        F.count("*").alias("calls"), q.alias("_q")
    )
    return agg.select(
        "vdn_aggregation", "calls",
        F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"),
    )


def _known_calls(calls: DataFrame) -> DataFrame:
    return calls.where(F.col("phone_number") != UNKNOWN).select(
        date_id("start_date").alias("start_date_id"), "phone_number", "ivr_id"
    )


def hot_callers_by_day(calls: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` numbers with the most distinct calls (ties: number ascending).

    The distinct (day, number, id) step shuffles on all three columns, so a
    monitoring line does not land in one task; the rank filter becomes a
    per-partition top-k before the final shuffle.
    """
    counts = _known_calls(calls).distinct().groupBy("start_date_id", "phone_number").agg(
        F.count("*").alias("calls")
    )
    w = Window.partitionBy("start_date_id").orderBy(F.col("calls").desc(), F.col("phone_number").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("start_date_id", "rank", "phone_number", "calls")


def approx_distinct_callers_by_day(calls: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Per day, the estimated number of distinct known calling numbers.

    A HyperLogLog++ sketch per day (relative standard deviation ``rsd``) gives
    the estimate in one partial aggregation. Days whose estimate is small are
    recounted exactly; they are small by definition, so that pass is cheap and
    the day list broadcast to it is bounded by the number of days.
    """
    known = _known_calls(calls)
    est = known.groupBy("start_date_id").agg(
        F.approx_count_distinct("phone_number", rsd).cast("double").alias("callers")
    )
    margin = exact_below * 2
    small_days = est.where(F.col("callers") < margin).select("start_date_id")
    exact = (
        known.join(F.broadcast(small_days), "start_date_id", "left_semi")
        .groupBy("start_date_id")
        .agg(F.count_distinct("phone_number").cast("double").alias("_exact"))
    )
    return est.join(exact, "start_date_id", "left").select(
        "start_date_id", F.coalesce("_exact", "callers").alias("callers")
    )


def calls_per_customer_document(detail: DataFrame) -> DataFrame:
    """Per picked customer document: how many call groups picked it, first and last call start."""
    best = F.min(F.struct("document_identification", "document_type", "calls_ivr_id")).alias("_best")
    per_call = detail.groupBy(round_half_away("calls_ivr_id").alias(CALL_GROUP)).agg(
        best, F.min("calls_start_date").alias("_first"), F.max("calls_start_date").alias("_last")
    )
    picked = per_call.select(F.col("_best.document_identification").alias("document_identification"), "_first", "_last")
    picked = picked.where(F.col("document_identification") != UNKNOWN)
    return picked.groupBy("document_identification").agg(
        F.count("*").alias("calls"), F.min("_first").alias("first_call"), F.max("_last").alias("last_call")
    )




def module_funnel(calls: DataFrame, modules: DataFrame) -> DataFrame:
    """Per menu position and module name: calls that reached it and calls that ended there.

    Only modules of existing calls count; repeated module rows count once and
    a NULL name is a group of its own. A call ends at its highest module
    sequence. exit_share = last_module_calls / reached_calls.
    """
    known = calls.select("ivr_id").where(F.col("ivr_id").isNotNull()).distinct()
    visits = modules.select("ivr_id", "module_sequece", "module_name").distinct().join(known, "ivr_id", "left_semi")
    last = F.max("module_sequece").over(Window.partitionBy("ivr_id"))
    flagged = visits.withColumn("_last", (F.col("module_sequece") == last).cast("long"))
    funnel = flagged.groupBy("module_sequece", "module_name").agg(
        F.count("*").alias("reached_calls"), F.sum("_last").alias("last_module_calls")
    )
    return funnel.withColumn("exit_share", F.col("last_module_calls") / F.col("reached_calls"))


TRANSFERRED = "TRANSFERRED"


def _transfers(calls: DataFrame, group: Column, name: str) -> DataFrame:
    """Per start date id and group: distinct calls, and those with a row whose result is TRANSFERRED."""
    per_call = calls.groupBy(date_id("start_date").alias("start_date_id"), group.alias(name), "ivr_id").agg(
        F.max((F.col("ivr_result") == TRANSFERRED).cast("long")).alias("_t")
    )
    return per_call.groupBy("start_date_id", name).agg(
        F.count("*").alias("calls"), F.coalesce(F.sum("_t"), F.lit(0)).cast("long").alias("transferred_calls")
    )


def transfer_rate_by_day(calls: DataFrame) -> DataFrame:
    """Per start date id and entry-line group: calls, calls transferred to an agent, and the share.

    A call counts under each group its rows carry.
    """
    daily = _transfers(calls, vdn_group("vdn_label"), "vdn_aggregation")
    return daily.withColumn("transfer_share", F.col("transferred_calls") / F.col("calls"))


def transfer_rate_by_segment(calls: DataFrame) -> DataFrame:
    """Per start date id and customer segment: calls, calls transferred to an agent, and the share.

    A NULL segment is one of its own; a call counts under each segment its rows carry.
    """
    daily = _transfers(calls, F.col("customer_segment"), "customer_segment")
    return daily.withColumn("transfer_rate", F.col("transferred_calls") / F.col("calls"))


def step_failures_by_reason(steps: DataFrame) -> DataFrame:
    """Per step name and error text: failed steps and the distinct calls they hit.

    A step failed when its result, trimmed and in any letter case, is not OK
    (a NULL result counts as failed). Exact repeated step rows count once; a
    NULL name or error text is a group of its own.
    """
    rows = steps.select("ivr_id", "module_sequece", "step_sequence", "step_name", "step_result",
                        "step_description_error").distinct()
    ok = F.upper(F.trim(F.col("step_result"))) == "OK"
    failed = rows.where(~F.coalesce(ok, F.lit(False)))
    return failed.groupBy("step_name", "step_description_error").agg(
        F.count("*").alias("failed_steps"), F.count_distinct("ivr_id").alias("calls")
    )


def calls_by_hour_of_day(enriched: DataFrame) -> DataFrame:
    """Per UTC hour of the start (0-23) and entry-line group: distinct calls and mean duration.

    Exact repeated call rows count once; the mean is over rows with a
    duration, NULL when there is none.
    """
    rows = enriched.distinct()
    return rows.groupBy(
        F.hour("start_date").alias("start_hour"), vdn_group("vdn_label").alias("vdn_aggregation")
    ).agg(F.count_distinct("ivr_id").alias("calls"), F.avg("total_duration").alias("mean_duration"))


__all__ = [
    "outage_calls_by_day", "customer_lookup_rate_by_day", "calls_by_segment_language",
    "duration_quantiles_by_vdn", "hot_callers_by_day", "approx_distinct_callers_by_day",
    "calls_per_customer_document", "first_document", "module_funnel", "transfer_rate_by_day", "step_failures_by_reason", "calls_by_hour_of_day",
]

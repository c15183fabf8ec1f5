"""Flatten calls, menu modules and steps into one detail table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ivrlake.functions import date_id, elapsed_seconds
from ivrlake.functions.columns import call_key, clock_seconds_between
from ivrlake.operators.skew import hot_threshold, looks_heavy
from ivrlake.session import join_in_place

ENRICHED_COLUMNS = [
    "ivr_id", "phone_number", "ivr_result", "vdn_label", "start_date", "start_date_id",
    "end_date", "end_date_id", "total_duration", "customer_segment", "ivr_language",
    "steps_module", "module_aggregation",
]
MODULE_COLUMNS = ["module_sequece", "module_name", "module_duration", "module_result"]
STEP_COLUMNS = [
    "step_sequence", "step_name", "step_result", "step_description_error", "document_type",
    "document_identification", "customer_phone", "billing_account_id",
]
DETAIL_COLUMNS = (
    [f"calls_{c}" for c in ENRICHED_COLUMNS] + ["module_aggregation"] + MODULE_COLUMNS + STEP_COLUMNS
)


def enrich_calls(calls: DataFrame, keep: list[str] | None = None, diff: str = "elapsed") -> DataFrame:
    """Add ``yyyyMMdd`` date ids of start and end and the duration in whole seconds.

    With ``diff="elapsed"`` durations are whole seconds elapsed, truncated
    toward zero; with ``"boundary"`` they count second boundaries crossed.
    They may be negative; NULL in gives NULL out.
    """
    if diff not in ("elapsed", "boundary"):
        raise ValueError(f"diff must be 'elapsed' or 'boundary', not {diff!r}")
    seconds = elapsed_seconds if diff == "elapsed" else clock_seconds_between
    return calls.select(
        "ivr_id", "phone_number", "ivr_result", "vdn_label",
        "start_date", date_id("start_date").alias("start_date_id"),
        "end_date", date_id("end_date").alias("end_date_id"),
        seconds("start_date", "end_date").alias("total_duration"),
        "customer_segment", "ivr_language", "steps_module", "module_aggregation",
        *(keep or []),
    )


def _same_call(a: str, b: str) -> Column:
    return (call_key(a) == call_key(b)) & (F.col(a) == F.col(b))


def _with_and_without(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Rows with all ``keys``, and the others, which match nothing."""
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    return df.where(known), df.where(~known)


def _dealt_by_call(df: DataFrame, id: str) -> DataFrame:
    """``df`` shuffled by call, in a form that Spark shuffles once however often the result is used.

    Spark reuses a shuffle only where its plan is the same. Columns that keep their names may lose
    an alias in one place and not in another, so here all of them change names on the way.
    """
    moved = df.select(*(F.col(c).alias(f"_moved_{c}") for c in df.columns)).repartition(call_key(f"_moved_{id}"))
    return moved.select(*(F.col(f"_moved_{c}").alias(c) for c in df.columns))


def _join_by_call(c: DataFrame, m: DataFrame, s: DataFrame) -> DataFrame:
    """Full outer join call -> module -> step that shuffles each input once, by call; ``c`` comes dealt out so.

    Rows after a full outer join count as unordered, so a second join would shuffle them
    again, wide as they are. Left joins keep rows in place: one chain makes all rows that
    have a call, and what it leaves over is joined apart.
    """
    join_in_place(c.sparkSession)
    m, other_modules = _with_and_without(m, "_m_ivr_id")
    s, other_steps = _with_and_without(s, "_s_ivr_id", "_s_module_sequece")
    m, s = _dealt_by_call(m, "_m_ivr_id"), _dealt_by_call(s, "_s_ivr_id")
    own_call = _same_call("calls_ivr_id", "_m_ivr_id")
    # Steps belong to the module's id; the call's id keeps the rows of calls without a module apart.
    module_id = F.coalesce("_m_ivr_id", "calls_ivr_id")
    called = c.join(m, own_call, "left").join(
        s,
        (call_key("calls_ivr_id") == call_key("_s_ivr_id")) & (module_id == F.col("_s_ivr_id"))
        & (F.col("module_sequece") == F.col("_s_module_sequece")),
        "left",
    )
    ids = c.select("calls_ivr_id")
    uncalled_modules = m.join(ids, own_call, "left").where("calls_ivr_id IS NULL").drop("calls_ivr_id")
    taken = m.join(ids, own_call).select(F.col("_m_ivr_id").alias("_t_ivr_id"), F.col("module_sequece").alias("_t_module_sequece"))
    left_steps = s.join(
        taken, _same_call("_s_ivr_id", "_t_ivr_id") & (F.col("_s_module_sequece") == F.col("_t_module_sequece")), "left"
    ).where("_t_ivr_id IS NULL").drop(*taken.columns)
    uncalled = uncalled_modules.join(
        left_steps, _same_call("_m_ivr_id", "_s_ivr_id") & (F.col("module_sequece") == F.col("_s_module_sequece")), "full"
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [called, uncalled, other_modules, other_steps])


def _full_join(left: DataFrame, right: DataFrame, cond: Column) -> DataFrame:
    """Full outer join, as a left outer join plus the unmatched right rows.

    Both parts shuffle the same two inputs, and unlike a full outer join a left
    outer join is one that adaptive execution can split when a key of the left
    side is skewed (a call with very many copies makes a large product).
    """
    kept = left.join(right, cond, "left")
    only_right = right.join(left, cond, "left_anti")
    return kept.unionByName(only_right, allowMissingColumns=True)


def _join_in_parts(c: DataFrame, m: DataFrame, s: DataFrame) -> DataFrame:
    """Full outer join call -> module -> step that stays balanced when a call has very many copies.

    Rows of calls with no module carry a NULL module key into the step join.
    Hash partitioning would send all of them to one task, so that join keys on
    the call id for those rows instead: they still match nothing, because their
    module sequence is NULL, but they spread across tasks.
    """
    cm = _full_join(c, m, c["calls_ivr_id"] == m["_m_ivr_id"]).withColumn(
        "_k", F.coalesce(F.col("_m_ivr_id"), F.col("calls_ivr_id"))
    )
    return _full_join(cm, s, (cm["_k"] == s["_s_ivr_id"]) & (cm["module_sequece"] == s["_s_module_sequece"]))


SPLIT_JOINS_CONF = "ivrlake.splitDetailJoins"


def _split_wanted(calls: DataFrame, modules: DataFrame, steps: DataFrame) -> bool:
    setting = calls.sparkSession.conf.get(SPLIT_JOINS_CONF, "auto").lower()
    if setting in ("true", "false"):
        return setting == "true"
    threshold = hot_threshold(calls.sparkSession)
    return any(looks_heavy(df, "ivr_id", threshold) for df in (calls, modules, steps))


def call_detail(calls: DataFrame, modules: DataFrame, steps: DataFrame, carry: str | None = None,
                split_joins: bool | None = None) -> DataFrame:
    """Full outer join call -> module -> step, keeping unmatched rows of all three.

    Modules join calls on the call id; steps join the *module's* id and
    sequence, so a step without a module keeps only its own columns even when
    its call exists. Repeated input rows multiply.

    ``carry`` names a column present in all three inputs (such as a storage
    bucket of the call id); the output then ends with it, taken from whichever
    side the row has.

    Each input is shuffled once, by call. With ``split_joins`` every join shuffles
    its inputs, so adaptive execution can split a call id with very many copies;
    that moves and reads more. By default (session setting
    ``ivrlake.splitDetailJoins=auto``) it is used when a sample of the call ids
    of any input shows a key above the hot-key threshold; ``true`` or
    ``false`` force the choice.
    """
    if split_joins is None:
        split_joins = _split_wanted(calls, modules, steps)
    extra = [carry] if carry else []
    if not split_joins:
        calls = _dealt_by_call(calls, "ivr_id")  # before it gets more columns
    c = enrich_calls(calls, extra).select(
        [F.col(x).alias(f"calls_{x}") for x in ENRICHED_COLUMNS] + [F.col(x).alias(f"_c_{x}") for x in extra]
    )
    m = modules.select(F.col("ivr_id").alias("_m_ivr_id"), *MODULE_COLUMNS, *[F.col(x).alias(f"_m_{x}") for x in extra])
    s = steps.select(
        F.col("ivr_id").alias("_s_ivr_id"),
        F.col("module_sequece").alias("_s_module_sequece"),
        *STEP_COLUMNS,
        *[F.col(x).alias(f"_s_{x}") for x in extra],
    )
    cms = _join_in_parts(c, m, s) if split_joins else _join_by_call(c, m, s)
    return cms.select(
        *[F.col(f"calls_{x}") for x in ENRICHED_COLUMNS],
        F.col("calls_module_aggregation").alias("module_aggregation"),
        *MODULE_COLUMNS,
        *STEP_COLUMNS,
        *[F.coalesce(f"_c_{x}", f"_m_{x}", f"_s_{x}").alias(x) for x in extra],
    )

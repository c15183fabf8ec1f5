"""Scalar rules of the call-log pipeline as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND

# Entry-line groups: (label prefix, group) tested in this order, then the one
# label matched exactly, then the catch-all group.
VDN_PREFIX_GROUPS = (("ATC", "FRONT"), ("TECH", "TECH"))
VDN_EXACT_GROUPS = (("ABSORPTION", "ABSORPTION"),)
VDN_OTHER_GROUP = "RESTO"

# Module that announces a mass outage.
MASS_OUTAGE_MODULE = "AVERIA_MASIVA"
# Customer lookup steps, by calling number and by national id document.
LOOKUP_BY_PHONE_STEP = "CUSTOMERINFOBYPHONE.TX"
LOOKUP_BY_DNI_STEP = "CUSTOMERINFOBYDNI.TX"
LOOKUP_OK = "OK"
# Placeholder a telephony export writes for a withheld or not yet known value.
UNKNOWN = "UNKNOWN"

CLEAN_INTEGER_SENTINEL = -999999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_id(ts: str | Column) -> Column:
    """The calendar date of a timestamp as ``yyyyMMdd`` text (session zone, UTC)."""
    return F.date_format(_col(ts), "yyyyMMdd")


def _micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero; NULL in, NULL out."""
    return _trunc_div(_micros_between(_col(start), _col(end)), MICROS_PER_SECOND)


def _trunc_div(x: Column, d: int) -> Column:
    # The remainder keeps the dividend's sign, so x - x % d is the multiple of d
    # nearest zero and the quotient is exact: division truncated toward zero.
    return ((x - x % F.lit(d)) / F.lit(d)).cast("long")


def whole_hours_between(earlier: str | Column, later: str | Column) -> Column:
    """Whole hours elapsed between two timestamps, truncated toward zero."""
    return _trunc_div(_micros_between(_col(earlier), _col(later)), MICROS_PER_HOUR)


def clock_seconds_between(earlier: str | Column, later: str | Column) -> Column:
    """Second boundaries crossed: the difference of both times truncated to the second."""
    e = F.date_trunc("second", _col(earlier))
    lt = F.date_trunc("second", _col(later))
    return _trunc_div(_micros_between(e, lt), MICROS_PER_SECOND)


def clock_hours_between(earlier: str | Column, later: str | Column) -> Column:
    """Hour boundaries crossed: the difference of both times truncated to the hour."""
    e = F.date_trunc("hour", _col(earlier))
    lt = F.date_trunc("hour", _col(later))
    return _trunc_div(_micros_between(e, lt), MICROS_PER_HOUR)


def vdn_group(label: str | Column) -> Column:
    """Entry-line group of a label; exact, case-sensitive, untrimmed tests."""
    c = _col(label)
    expr = None
    for prefix, group in VDN_PREFIX_GROUPS:
        cond = c.startswith(prefix)
        expr = F.when(cond, group) if expr is None else expr.when(cond, group)
    for value, group in VDN_EXACT_GROUPS:
        expr = expr.when(c == value, group)
    return expr.otherwise(VDN_OTHER_GROUP)


def masiva_flag(module_name: str | Column) -> Column:
    """1 when the row passed the mass-outage module (exact name), else 0."""
    return F.when(_col(module_name) == MASS_OUTAGE_MODULE, 1).otherwise(0).cast("long")


def lookup_flag(step_name: str | Column, step_result: str | Column, step: str) -> Column:
    """1 for a successful lookup step: exact step name, result OK in any letter case."""
    ok = (_col(step_name) == step) & (F.upper(_col(step_result)) == LOOKUP_OK)
    return F.when(ok, 1).otherwise(0).cast("long")


def round_half_away(x: str | Column) -> Column:
    """Round to the nearest whole number, halves away from zero (grouping key of a call)."""
    return F.round(_col(x), 0)


def call_key(id: str | Column) -> Column:
    """A whole number that equal call ids, and all ids of a call group, have in common.

    Tables dealt out by it (``df.repartition(call_key("ivr_id"))``) can be joined and grouped
    by call, by call and module, or by call group without another shuffle, if the key is named
    as well. The id itself can't serve: Spark normalises floating-point keys of joins, so it
    doesn't recognise that rows already lie together.
    """
    # Half of the doubled size, rounded up: as ``round_half_away`` groups ids, but much faster.
    # A hash is never NULL, so Spark adds no filter that would keep it from sharing a shuffle.
    return F.hash(F.shiftright(-F.floor(F.abs(_col(id)) * 2), 1))


def clean_integer(x: str | Column, sentinel: int = CLEAN_INTEGER_SENTINEL) -> Column:
    """Replace a NULL integer by the sentinel; any other value is unchanged."""
    return F.coalesce(_col(x).cast("long"), F.lit(sentinel).cast("long"))


def clean_integers(df, columns: list[str], sentinel: int = CLEAN_INTEGER_SENTINEL):
    """Apply :func:`clean_integer` to the named integer columns of a DataFrame, in place."""
    wanted = set(columns)
    return df.select(*[clean_integer(c, sentinel).alias(c) if c in wanted else F.col(c) for c in df.columns])


def register_clean_integer(spark: SparkSession, sentinel: int = CLEAN_INTEGER_SENTINEL) -> None:
    """Register ``clean_integer(x)`` as a session SQL function; Catalyst inlines its body."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION clean_integer(x BIGINT) "
        f"RETURNS BIGINT RETURN coalesce(x, {int(sentinel)})"
    )

"""Call-log jobs. Each takes a session and the folder holding the input tables.

Jobs that store a table write it to the session catalog and return the stored
table read back. Jobs whose input is "the detail" build it from the three raw
tables in the same plan, or read it from the table named by ``stored`` (such as the
one that `build_ivr_detail` stores); the repeat-call jobs read only the calls table, since
every call row reaches the detail with its own id, number, start and label,
so the eligible calls are the same and the two joins are skipped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ivrlake.functions import clean_integers, register_clean_integer
from ivrlake.operators import audit, capacity, customers, delivery, detail as det, features, identity, outages, privacy, repeats, reports, summary
from ivrlake.plans.storage import partition_by_day, replace_table, store_by_key
from ivrlake.session import ensure_utc
from ivrlake.sources import read_input

DETAIL_TABLE = "ivr_detail"


def _calls(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "ivr_calls")


def detail_of(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """The flattened detail rows: those of table ``stored``, or built from the three raw tables."""
    if stored:
        ensure_utc(spark)
        return spark.table(stored)
    return det.call_detail(
        _calls(spark, base), read_input(spark, base, "ivr_modules"), read_input(spark, base, "ivr_steps")
    )


def build_ivr_detail(spark: SparkSession, base: str) -> DataFrame:
    """Store the detail as table ``ivr_detail``; a rerun replaces it."""
    return replace_table(detail_of(spark, base), DETAIL_TABLE)


def enrich_calls(spark: SparkSession, base: str) -> DataFrame:
    """Every raw call row with its date ids and duration in seconds."""
    return det.enrich_calls(_calls(spark, base))


def vdn_aggregation(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Entry-line group of every detail row."""
    return features.vdn_aggregation(detail_of(spark, base, stored))


def vdn_aggregation_in_place(spark: SparkSession, base: str) -> DataFrame:
    """Replace the stored detail by its entry-line grouping, computed from that same table."""
    build_ivr_detail(spark, base)
    grouped = features.vdn_aggregation(spark.table(DETAIL_TABLE))
    return replace_table(grouped, DETAIL_TABLE)


def first_document(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per call group, the document type and number that sort first."""
    return features.first_document(detail_of(spark, base, stored))


def first_customer_phone(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per call group, the step customer phone that sorts first."""
    return features.first_customer_phone(detail_of(spark, base, stored))


def first_billing_account(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per call group, the billing account that sorts first."""
    return features.first_billing_account(detail_of(spark, base, stored))


def mass_outage_flag(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Outage flag and per-call row number of every detail row, stored as ``ivr_detail_masiva``."""
    return replace_table(features.mass_outage_flag(detail_of(spark, base, stored)), "ivr_detail_masiva")


def info_by_phone_flag(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Phone-lookup flag of every detail row, stored as ``ivr_detail_info_phone``."""
    return replace_table(features.info_by_phone_flag(detail_of(spark, base, stored)), "ivr_detail_info_phone")


def info_by_dni_flag(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """National-id lookup flag of every detail row, stored as ``ivr_detail_info_dni``."""
    return replace_table(features.info_by_dni_flag(detail_of(spark, base, stored)), "ivr_detail_info_dni")


def neighbour_calls(spark: SparkSession, base: str) -> DataFrame:
    """Each call from a known number with the starts of that number's previous and next call."""
    return repeats.neighbour_calls(_calls(spark, base))


def repeat_calls(spark: SparkSession, base: str) -> DataFrame:
    """Per eligible call, whether its previous / next call came within 24 whole hours."""
    return repeats.repeat_calls(_calls(spark, base))


def repeat_calls_clock_hours(spark: SparkSession, base: str) -> DataFrame:
    """As repeat_calls, counting clock-hour boundaries crossed."""
    return repeats.repeat_calls(_calls(spark, base), diff="boundary")


def repeat_call_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Contact episodes of each known number (a gap over 24 whole hours starts a new one)."""
    return repeats.repeat_call_episodes(_calls(spark, base))


def repeat_call_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per start date, eligible calls, repeat calls and their share."""
    return repeats.repeat_call_rate_by_day(_calls(spark, base))


def repeat_call_rate_by_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Per entry-line group, eligible calls, calls followed within 24 hours and their share."""
    return repeats.repeat_call_rate_by_vdn(_calls(spark, base))


def build_ivr_summary(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Every combination of a call's rows and feature values, stored as ``ivr_summary`` by id."""
    rows = summary.call_summary(detail_of(spark, base, stored), repeats.repeat_calls(_calls(spark, base)))
    return replace_table(rows, "ivr_summary")


def build_ivr_summary_per_call(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """One summary row per call, stored as ``ivr_summary_per_call``."""
    rows = summary.call_summary_per_call(detail_of(spark, base, stored), repeats.repeat_calls(_calls(spark, base)))
    return replace_table(rows, "ivr_summary_per_call")


def clean_integer_calls(spark: SparkSession, base: str) -> DataFrame:
    """Enriched calls with NULL durations and step counts replaced by the sentinel.

    Also registers ``clean_integer`` as a SQL function of the session.
    """
    register_clean_integer(spark)
    return clean_integers(det.enrich_calls(_calls(spark, base)), ["total_duration", "steps_module"])


def outage_calls_by_day(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per start date id, calls, calls through the mass-outage module and their share."""
    return reports.outage_calls_by_day(detail_of(spark, base, stored))


def customer_lookup_rate_by_day(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per start date id, calls found by phone, by national id, by either, and that share."""
    return reports.customer_lookup_rate_by_day(detail_of(spark, base, stored))


def calls_by_segment_language(spark: SparkSession, base: str) -> DataFrame:
    """Per date, segment and language, distinct calls and mean duration."""
    return reports.calls_by_segment_language(det.enrich_calls(_calls(spark, base)))


def duration_quantiles_by_vdn(spark: SparkSession, base: str) -> DataFrame:
    """Per entry-line group, call rows and approximate median and 90th percentile duration."""
    return reports.duration_quantiles_by_vdn(det.enrich_calls(_calls(spark, base)))


def hot_callers_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the ten numbers with the most calls."""
    return reports.hot_callers_by_day(_calls(spark, base))


def approx_distinct_callers_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the estimated number of distinct known calling numbers."""
    return reports.approx_distinct_callers_by_day(_calls(spark, base))


def calls_per_customer_document(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Per picked customer document, its calls and first and last call start."""
    return reports.calls_per_customer_document(detail_of(spark, base, stored))


def module_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per menu position and module, calls that reached it and calls that ended there."""
    return reports.module_funnel(_calls(spark, base), read_input(spark, base, "ivr_modules"))


def transfer_rate_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day and entry-line group, calls, transferred calls and their share."""
    return reports.transfer_rate_by_day(_calls(spark, base))


def transfer_rate_by_segment(spark: SparkSession, base: str) -> DataFrame:
    """Per day and customer segment, calls, transferred calls and their share."""
    return reports.transfer_rate_by_segment(_calls(spark, base))


def calls_by_hour_of_day(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC start hour and entry-line group, distinct calls and mean duration."""
    return reports.calls_by_hour_of_day(det.enrich_calls(_calls(spark, base)))


def step_failures_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Per step name and error text, failed steps and the calls they hit."""
    return reports.step_failures_by_reason(read_input(spark, base, "ivr_steps"))


def ivr_input_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of repeats, conflicts, orphans and missing ends; fails on a schema mismatch."""
    return audit.ivr_input_audit(
        _calls(spark, base), read_input(spark, base, "ivr_modules"), read_input(spark, base, "ivr_steps")
    )


def customer_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Customer identifiers grouped by the steps that link them."""
    return identity.customer_identity_groups(read_input(spark, base, "ivr_steps"))


def cluster_detail_by_day(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Store the detail with one folder per call start date id, as ``ivr_detail_by_day``."""
    return partition_by_day(detail_of(spark, base, stored), "calls_start_date_id", "ivr_detail_by_day", spread=["calls_ivr_id"])


def peak_concurrent_calls_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day, the most calls under way at one moment, to size the menu's phone lines."""
    return capacity.peak_concurrent_calls_by_day(_calls(spark, base))


def outage_periods(spark: SparkSession, base: str, share: float = 0.2) -> DataFrame:
    """When each mass outage began and ended, and how many calls and callers it hit."""
    return outages.outage_periods(_calls(spark, base), read_input(spark, base, "ivr_modules"), share)


def pseudonymise_detail(spark: SparkSession, base: str, secret: bytes | str, stored: str | None = None) -> DataFrame:
    """The detail for analysts, with keyed tokens for phone numbers, documents and accounts."""
    return privacy.pseudonymise_detail(detail_of(spark, base, stored), secret)


def resolve_call_customers(spark: SparkSession, base: str) -> DataFrame:
    """The customer document behind each call, if need be from other calls of its number."""
    return customers.resolve_call_customers(_calls(spark, base), read_input(spark, base, "ivr_steps"))


def incomplete_calls(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose delivered modules or steps disagree with the platform's report, to request again."""
    return delivery.incomplete_calls(
        _calls(spark, base), read_input(spark, base, "ivr_modules"), read_input(spark, base, "ivr_steps")
    )


def refresh_ivr_tables(spark: SparkSession, base: str, stored: str | None = None) -> DataFrame:
    """Store the detail once and refresh the four tables derived from it.

    ``stored`` names a detail table stored earlier, which is then taken as it is. Returns one
    row per table with its row count and its number of distinct call ids.

    The detail is stored in buckets of the call id, so the summary groups it without another
    shuffle.
    """
    if stored is None:
        stored = DETAIL_TABLE
        store_by_key(detail_of(spark, base), "calls_ivr_id", DETAIL_TABLE)
    detail = detail_of(spark, base, stored)
    combined = summary.call_summary(detail, repeats.repeat_calls(detail.where(F.col("calls_ivr_id").isNotNull())))
    tables = {
        stored: (detail, "calls_ivr_id"),
        "ivr_detail_masiva": (replace_table(features.mass_outage_flag(detail), "ivr_detail_masiva"), "calls_ivr_id"),
        "ivr_detail_info_phone": (replace_table(features.info_by_phone_flag(detail), "ivr_detail_info_phone"), "calls_ivr_id"),
        "ivr_detail_info_dni": (replace_table(features.info_by_dni_flag(detail), "ivr_detail_info_dni"), "calls_ivr_id"),
        "ivr_summary": (replace_table(combined, "ivr_summary"), "ivr_id"),
    }
    sizes = [
        rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"), F.count_distinct(id).alias("calls")) for name, (rows, id) in tables.items()
    ]
    return reduce(DataFrame.unionByName, sizes)

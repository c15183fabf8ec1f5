"""Per-row and per-call features of the detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ivrlake.functions import lookup_flag, masiva_flag, round_half_away, vdn_group
from ivrlake.functions.columns import LOOKUP_BY_DNI_STEP, LOOKUP_BY_PHONE_STEP
from ivrlake.operators.skew import number_within_groups

CALL_GROUP = "_call_group"


def vdn_aggregation(detail: DataFrame) -> DataFrame:
    """Entry-line group of every detail row: FRONT, TECH, ABSORPTION or RESTO."""
    return detail.select(
        "calls_ivr_id", "calls_vdn_label", vdn_group("calls_vdn_label").alias("calls_vdn_aggregation")
    )


def _first_by_call(detail: DataFrame, pick: list[str]) -> DataFrame:
    """Per call group (id rounded half away from zero; NULL ids form one group),
    the ``pick`` columns of the row that sorts first on them, NULL first.

    ``min`` over a struct compares field by field with NULL lowest and keeps
    structs whose fields are NULL, unlike ``min`` or ``min_by`` on a bare
    column. It is a partial aggregate, so the NULL group of orphan rows is
    combined map-side before the shuffle.
    """
    best = F.min(F.struct(*pick, "calls_ivr_id")).alias("_best")
    grouped = detail.groupBy(round_half_away("calls_ivr_id").alias(CALL_GROUP)).agg(best)
    return grouped.select(F.col("_best.calls_ivr_id").alias("calls_ivr_id"), *[F.col(f"_best.{c}").alias(c) for c in pick])


def first_document(detail: DataFrame) -> DataFrame:
    """Per call, the document type and number of the row whose number sorts first
    (ties: the smallest type)."""
    picked = _first_by_call(detail, ["document_identification", "document_type"])
    return picked.select("calls_ivr_id", "document_type", "document_identification")


def first_customer_phone(detail: DataFrame) -> DataFrame:
    """Per call, the step's customer phone that sorts first (NULL beats any value)."""
    return _first_by_call(detail, ["customer_phone"])


def first_billing_account(detail: DataFrame) -> DataFrame:
    """Per call, the billing account that sorts first (NULL beats any value)."""
    return _first_by_call(detail, ["billing_account_id"])


def mass_outage_flag(detail: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Flag rows that passed the mass-outage module and number each call's rows.

    ``rn`` runs 1..n per call group in ascending (module_sequece,
    step_sequence, module_name), NULL first. The NULL-id group gathers every
    orphan row, so numbering goes through the hot-key path when it is large.
    """
    rows = detail.select(
        "calls_ivr_id", "module_name", masiva_flag("module_name").alias("masiva_ig"),
        "module_sequece", "step_sequence", round_half_away("calls_ivr_id").alias(CALL_GROUP),
    )
    order = [F.col(c).asc_nulls_first() for c in ("module_sequece", "step_sequence", "module_name")]
    numbered = number_within_groups(rows, [CALL_GROUP], order, out="rn", threshold=hot_rows)
    return numbered.select("calls_ivr_id", "module_name", "masiva_ig", "rn")


def info_by_phone_flag(detail: DataFrame) -> DataFrame:
    """1 for rows with a successful customer lookup by phone number, else 0."""
    return detail.select(
        "calls_ivr_id", "step_name", "customer_phone",
        lookup_flag("step_name", "step_result", LOOKUP_BY_PHONE_STEP).alias("info_by_phone_lg"),
    )


def info_by_dni_flag(detail: DataFrame) -> DataFrame:
    """1 for rows with a successful customer lookup by national id document, else 0."""
    return detail.select(
        "calls_ivr_id", "step_name", "document_type", "document_identification",
        lookup_flag("step_name", "step_result", LOOKUP_BY_DNI_STEP).alias("info_by_dni_lg"),
    )

"""Every job with a reference query returns exactly the reference's rows."""

from __future__ import annotations

import pytest

from ivrlake.plans import ivr_jobs as ivr
from ivrlake.plans import reference_sql as R
from ivrlake.plans import school_jobs as school
from ivrlake.plans import school_reference_sql as SR
from tests.conftest import assert_same_rows, duckdb_rows, table_dir

CASES = [
    ("build_ivr_detail", ivr.build_ivr_detail, R.BUILD_IVR_DETAIL_SQL),
    ("enrich_calls", ivr.enrich_calls, R.ENRICH_CALLS_SQL),
    ("vdn_aggregation", ivr.vdn_aggregation, R.VDN_AGGREGATION_SQL),
    ("vdn_aggregation_in_place", ivr.vdn_aggregation_in_place, R.VDN_AGGREGATION_SQL),
    ("first_document", ivr.first_document, R.FIRST_DOCUMENT_SQL),
    ("first_customer_phone", ivr.first_customer_phone, R.FIRST_CUSTOMER_PHONE_SQL),
    ("first_billing_account", ivr.first_billing_account, R.FIRST_BILLING_ACCOUNT_SQL),
    ("mass_outage_flag", ivr.mass_outage_flag, R.MASS_OUTAGE_FLAG_SQL),
    ("info_by_phone_flag", ivr.info_by_phone_flag, R.INFO_BY_PHONE_FLAG_SQL),
    ("info_by_dni_flag", ivr.info_by_dni_flag, R.INFO_BY_DNI_FLAG_SQL),
    ("neighbour_calls", ivr.neighbour_calls, R.NEIGHBOUR_CALLS_SQL),
    ("repeat_calls", ivr.repeat_calls, R.REPEAT_CALLS_SQL),
    ("repeat_calls_clock_hours", ivr.repeat_calls_clock_hours, R.REPEAT_CALLS_CLOCK_HOURS_SQL),
    ("repeat_call_episodes", ivr.repeat_call_episodes, R.REPEAT_CALL_EPISODES_SQL),
    ("repeat_call_rate_by_day", ivr.repeat_call_rate_by_day, R.REPEAT_CALL_RATE_BY_DAY_SQL),
    ("repeat_call_rate_by_vdn", ivr.repeat_call_rate_by_vdn, R.REPEAT_CALL_RATE_BY_VDN_SQL),
    ("build_ivr_summary", ivr.build_ivr_summary, R.BUILD_IVR_SUMMARY_SQL),
    ("build_ivr_summary_per_call", ivr.build_ivr_summary_per_call, R.BUILD_IVR_SUMMARY_PER_CALL_SQL),
    ("clean_integer_calls", ivr.clean_integer_calls, R.CLEAN_INTEGER_CALLS_SQL),
    ("outage_calls_by_day", ivr.outage_calls_by_day, R.OUTAGE_CALLS_BY_DAY_SQL),
    ("customer_lookup_rate_by_day", ivr.customer_lookup_rate_by_day, R.CUSTOMER_LOOKUP_RATE_BY_DAY_SQL),
    ("calls_by_segment_language", ivr.calls_by_segment_language, R.CALLS_BY_SEGMENT_LANGUAGE_SQL),
    ("hot_callers_by_day", ivr.hot_callers_by_day, R.HOT_CALLERS_BY_DAY_SQL),
    ("calls_per_customer_document", ivr.calls_per_customer_document, R.CALLS_PER_CUSTOMER_DOCUMENT_SQL),
    ("ivr_input_audit", ivr.ivr_input_audit, R.IVR_INPUT_AUDIT_SQL),
    ("module_funnel", ivr.module_funnel, R.MODULE_FUNNEL_SQL),
    ("transfer_rate_by_day", ivr.transfer_rate_by_day, R.TRANSFER_RATE_BY_DAY_SQL),
    ("step_failures_by_reason", ivr.step_failures_by_reason, R.STEP_FAILURES_BY_REASON_SQL),
    ("calls_by_hour_of_day", ivr.calls_by_hour_of_day, R.CALLS_BY_HOUR_OF_DAY_SQL),
    ("cluster_detail_by_day", ivr.cluster_detail_by_day, R.CLUSTER_DETAIL_BY_DAY_SQL),
    ("peak_concurrent_calls_by_day", ivr.peak_concurrent_calls_by_day, R.PEAK_CONCURRENT_CALLS_BY_DAY_SQL),
    ("outage_periods", ivr.outage_periods, R.OUTAGE_PERIODS_SQL),
    ("resolve_call_customers", ivr.resolve_call_customers, R.RESOLVE_CALL_CUSTOMERS_SQL),
    ("incomplete_calls", ivr.incomplete_calls, R.INCOMPLETE_CALLS_SQL),
    ("refresh_ivr_tables", ivr.refresh_ivr_tables, R.REFRESH_IVR_TABLES_SQL),
    ("bootcamp_overview", school.bootcamp_overview, SR.BOOTCAMP_OVERVIEW_SQL),
    ("conform_alumno", school.conform_alumno, SR.CONFORM_ALUMNO_SQL),
    ("conform_bootcamp", school.conform_bootcamp, SR.CONFORM_BOOTCAMP_SQL),
    ("conform_profesor", school.conform_profesor, SR.CONFORM_PROFESOR_SQL),
    ("conform_modulo", school.conform_modulo, SR.CONFORM_MODULO_SQL),
    ("conform_bootcamp_alumno", school.conform_bootcamp_alumno, SR.CONFORM_BOOTCAMP_ALUMNO_SQL),
    ("conform_bootcamp_modulo", school.conform_bootcamp_modulo, SR.CONFORM_BOOTCAMP_MODULO_SQL),
    ("cluster_bootcamp_by_start", school.cluster_bootcamp_by_start, SR.CLUSTER_BOOTCAMP_BY_START_SQL),
    ("cluster_modulo_by_start", school.cluster_modulo_by_start, SR.CLUSTER_MODULO_BY_START_SQL),
    ("modulo_by_start_range", school.modulo_by_start_range, SR.MODULO_BY_START_RANGE_SQL),
    ("pk_violations_alumno", school.pk_violations_alumno, SR.PK_VIOLATIONS_ALUMNO_SQL),
    ("pk_violations_profesor", school.pk_violations_profesor, SR.PK_VIOLATIONS_PROFESOR_SQL),
    ("pk_violations_bootcamp", school.pk_violations_bootcamp, SR.PK_VIOLATIONS_BOOTCAMP_SQL),
    ("pk_violations_modulo", school.pk_violations_modulo, SR.PK_VIOLATIONS_MODULO_SQL),
    ("pk_violations_bootcamp_alumno", school.pk_violations_bootcamp_alumno, SR.PK_VIOLATIONS_BOOTCAMP_ALUMNO_SQL),
    ("pk_violations_bootcamp_modulo", school.pk_violations_bootcamp_modulo, SR.PK_VIOLATIONS_BOOTCAMP_MODULO_SQL),
    ("unique_email_alumno", school.unique_email_alumno, SR.UNIQUE_EMAIL_ALUMNO_SQL),
    ("unique_email_profesor", school.unique_email_profesor, SR.UNIQUE_EMAIL_PROFESOR_SQL),
    ("duplicate_enrolment_pairs", school.duplicate_enrolment_pairs, SR.DUPLICATE_ENROLMENT_PAIRS_SQL),
    ("duplicate_syllabus_pairs", school.duplicate_syllabus_pairs, SR.DUPLICATE_SYLLABUS_PAIRS_SQL),
    ("null_email_alumno", school.null_email_alumno, SR.NULL_EMAIL_ALUMNO_SQL),
    ("null_email_profesor", school.null_email_profesor, SR.NULL_EMAIL_PROFESOR_SQL),
    ("fk_modulo_profesor", school.fk_modulo_profesor, SR.FK_MODULO_PROFESOR_SQL),
    ("fk_enrolment_bootcamp", school.fk_enrolment_bootcamp, SR.FK_ENROLMENT_BOOTCAMP_SQL),
    ("fk_enrolment_alumno", school.fk_enrolment_alumno, SR.FK_ENROLMENT_ALUMNO_SQL),
    ("fk_syllabus_bootcamp", school.fk_syllabus_bootcamp, SR.FK_SYLLABUS_BOOTCAMP_SQL),
    ("fk_syllabus_modulo", school.fk_syllabus_modulo, SR.FK_SYLLABUS_MODULO_SQL),
    ("audit_school_tables", school.audit_school_tables, SR.AUDIT_SCHOOL_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, scale, name, job, sql):
    base = table_dir(scale)
    df = job(spark, base)
    expected = duckdb_rows(base, sql)
    assert_same_rows(df.collect(), expected, f"{name}@{scale}")

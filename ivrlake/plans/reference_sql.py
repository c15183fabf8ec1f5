"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the raw input tables, registered as
views under their own names. The test suite runs them in DuckDB and compares
their rows with the Spark jobs'. They are written for clarity, not speed: the
summary, for instance, deduplicates each feature and joins, rather than
expanding sets. Times are read in UTC explicitly (``AT TIME ZONE 'UTC'``).
"""

ENRICHED_CALLS_SQL = """
SELECT ivr_id, phone_number, ivr_result, vdn_label,
       start_date, strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') AS start_date_id,
       end_date, strftime(end_date AT TIME ZONE 'UTC', '%Y%m%d') AS end_date_id,
       (epoch_us(end_date) - epoch_us(start_date)) // 1000000 AS total_duration,
       customer_segment, ivr_language, steps_module, module_aggregation
FROM ivr_calls
"""

_DETAIL_CTES = f"""
enriched AS ({ENRICHED_CALLS_SQL}),
detail AS (
  SELECT c.ivr_id AS calls_ivr_id, c.phone_number AS calls_phone_number,
         c.ivr_result AS calls_ivr_result, c.vdn_label AS calls_vdn_label,
         c.start_date AS calls_start_date, c.start_date_id AS calls_start_date_id,
         c.end_date AS calls_end_date, c.end_date_id AS calls_end_date_id,
         c.total_duration AS calls_total_duration, c.customer_segment AS calls_customer_segment,
         c.ivr_language AS calls_ivr_language, c.steps_module AS calls_steps_module,
         c.module_aggregation AS calls_module_aggregation, c.module_aggregation AS module_aggregation,
         m.module_sequece, m.module_name, m.module_duration, m.module_result,
         s.step_sequence, s.step_name, s.step_result, s.step_description_error,
         s.document_type, s.document_identification, s.customer_phone, s.billing_account_id
  FROM enriched c
  FULL JOIN ivr_modules m ON c.ivr_id = m.ivr_id
  FULL JOIN ivr_steps s ON m.ivr_id = s.ivr_id AND m.module_sequece = s.module_sequece
)
"""

_VDN = """CASE WHEN starts_with(calls_vdn_label, 'ATC') THEN 'FRONT'
            WHEN starts_with(calls_vdn_label, 'TECH') THEN 'TECH'
            WHEN calls_vdn_label = 'ABSORPTION' THEN 'ABSORPTION'
            ELSE 'RESTO' END"""
_MASIVA = "CAST(CASE WHEN module_name = 'AVERIA_MASIVA' THEN 1 ELSE 0 END AS BIGINT)"
_BY_PHONE = "CAST(CASE WHEN step_name = 'CUSTOMERINFOBYPHONE.TX' AND upper(step_result) = 'OK' THEN 1 ELSE 0 END AS BIGINT)"
_BY_DNI = "CAST(CASE WHEN step_name = 'CUSTOMERINFOBYDNI.TX' AND upper(step_result) = 'OK' THEN 1 ELSE 0 END AS BIGINT)"

# Eligible calls with neighbours and both flags, as (elapsed | clock) hours.
_NEIGHBOURS_CTES = """
triples AS (
  SELECT DISTINCT ivr_id AS calls_ivr_id, phone_number AS calls_phone_number, start_date AS calls_start_date
  FROM ivr_calls WHERE phone_number <> 'UNKNOWN'
),
neighbours AS (
  SELECT *,
         lag(calls_start_date) OVER w AS previous_date,
         lead(calls_start_date) OVER w AS next_date
  FROM triples
  WINDOW w AS (PARTITION BY calls_phone_number ORDER BY calls_start_date, calls_ivr_id)
),
flagged AS (
  SELECT *,
    CAST(CASE WHEN previous_date IS NOT NULL
              AND (epoch_us(calls_start_date) - epoch_us(previous_date)) // 3600000000 <= 24 THEN 1 ELSE 0 END AS BIGINT)
      AS previous_call_within_24hrs,
    CAST(CASE WHEN next_date IS NOT NULL
              AND (epoch_us(next_date) - epoch_us(calls_start_date)) // 3600000000 <= 24 THEN 1 ELSE 0 END AS BIGINT)
      AS next_call_within_24hrs
  FROM neighbours
)
"""

BUILD_IVR_DETAIL_SQL = f"WITH {_DETAIL_CTES} SELECT * FROM detail"
ENRICH_CALLS_SQL = ENRICHED_CALLS_SQL

VDN_AGGREGATION_SQL = f"""
WITH {_DETAIL_CTES}
SELECT calls_ivr_id, calls_vdn_label, {_VDN} AS calls_vdn_aggregation FROM detail
"""


def _first_sql(pick: str, order: str) -> str:
    return f"""
WITH {_DETAIL_CTES},
ranked AS (
  SELECT calls_ivr_id, {pick},
         row_number() OVER (PARTITION BY round(calls_ivr_id)
                            ORDER BY {order}, calls_ivr_id NULLS FIRST) AS rn
  FROM detail
)
SELECT calls_ivr_id, {pick} FROM ranked WHERE rn = 1
"""


FIRST_DOCUMENT_SQL = _first_sql(
    "document_type, document_identification", "document_identification NULLS FIRST, document_type NULLS FIRST"
)
FIRST_CUSTOMER_PHONE_SQL = _first_sql("customer_phone", "customer_phone NULLS FIRST")
FIRST_BILLING_ACCOUNT_SQL = _first_sql("billing_account_id", "billing_account_id NULLS FIRST")

MASS_OUTAGE_FLAG_SQL = f"""
WITH {_DETAIL_CTES}
SELECT calls_ivr_id, module_name, {_MASIVA} AS masiva_ig,
       row_number() OVER (PARTITION BY round(calls_ivr_id)
                          ORDER BY module_sequece NULLS FIRST, step_sequence NULLS FIRST, module_name NULLS FIRST) AS rn
FROM detail
"""

INFO_BY_PHONE_FLAG_SQL = f"""
WITH {_DETAIL_CTES}
SELECT calls_ivr_id, step_name, customer_phone, {_BY_PHONE} AS info_by_phone_lg FROM detail
"""

INFO_BY_DNI_FLAG_SQL = f"""
WITH {_DETAIL_CTES}
SELECT calls_ivr_id, step_name, document_type, document_identification, {_BY_DNI} AS info_by_dni_lg FROM detail
"""

NEIGHBOUR_CALLS_SQL = f"""
WITH {_NEIGHBOURS_CTES}
SELECT calls_ivr_id, calls_phone_number, calls_start_date, previous_date, next_date FROM neighbours
"""

REPEAT_CALLS_SQL = f"""
WITH {_NEIGHBOURS_CTES}
SELECT calls_ivr_id, previous_call_within_24hrs, next_call_within_24hrs FROM flagged
"""

REPEAT_CALLS_CLOCK_HOURS_SQL = f"""
WITH {_NEIGHBOURS_CTES},
hours AS (
  SELECT calls_ivr_id, previous_date, next_date,
         (epoch_us(date_trunc('hour', calls_start_date AT TIME ZONE 'UTC'))
          - epoch_us(date_trunc('hour', previous_date AT TIME ZONE 'UTC'))) // 3600000000 AS h_prev,
         (epoch_us(date_trunc('hour', next_date AT TIME ZONE 'UTC'))
          - epoch_us(date_trunc('hour', calls_start_date AT TIME ZONE 'UTC'))) // 3600000000 AS h_next
  FROM neighbours
)
SELECT calls_ivr_id,
       CAST(CASE WHEN previous_date IS NOT NULL AND h_prev <= 24 THEN 1 ELSE 0 END AS BIGINT) AS previous_call_within_24hrs,
       CAST(CASE WHEN next_date IS NOT NULL AND h_next <= 24 THEN 1 ELSE 0 END AS BIGINT) AS next_call_within_24hrs
FROM hours
"""

REPEAT_CALL_EPISODES_SQL = f"""
WITH {_NEIGHBOURS_CTES},
numbered AS (
  SELECT *, sum(CASE WHEN previous_call_within_24hrs = 0 THEN 1 ELSE 0 END)
              OVER (PARTITION BY calls_phone_number ORDER BY calls_start_date, calls_ivr_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM flagged
)
SELECT calls_phone_number AS phone_number, min(calls_start_date) AS episode_start,
       max(calls_start_date) AS episode_end,
       arg_min(calls_ivr_id, (calls_start_date, calls_ivr_id)) AS first_ivr_id, count(*) AS calls
FROM numbered GROUP BY calls_phone_number, episode
"""

REPEAT_CALL_RATE_BY_DAY_SQL = f"""
WITH {_NEIGHBOURS_CTES}
SELECT strftime(calls_start_date AT TIME ZONE 'UTC', '%Y%m%d') AS start_date_id,
       count(*) AS eligible_calls, CAST(sum(previous_call_within_24hrs) AS BIGINT) AS repeat_calls,
       sum(previous_call_within_24hrs) / count(*) AS repeat_rate
FROM flagged GROUP BY 1
"""

REPEAT_CALL_RATE_BY_VDN_SQL = f"""
WITH {_NEIGHBOURS_CTES},
labels AS (
  SELECT DISTINCT ivr_id AS calls_ivr_id, phone_number AS calls_phone_number, start_date AS calls_start_date,
         {_VDN.replace('calls_vdn_label', 'vdn_label')} AS calls_vdn_aggregation
  FROM ivr_calls WHERE phone_number <> 'UNKNOWN'
)
SELECT l.calls_vdn_aggregation, count(*) AS eligible_calls,
       CAST(sum(f.next_call_within_24hrs) AS BIGINT) AS followed_calls,
       sum(f.next_call_within_24hrs) / count(*) AS followed_rate
FROM flagged f JOIN labels l USING (calls_ivr_id, calls_phone_number, calls_start_date)
GROUP BY 1
"""

_SUMMARY_SELECT = """
  calls_ivr_id AS ivr_id, calls_phone_number AS phone_number, calls_ivr_result AS ivr_result,
  calls_start_date AS start_date, calls_end_date AS end_date, calls_total_duration AS total_duration,
  calls_customer_segment AS customer_segment, calls_ivr_language AS ivr_language,
  calls_steps_module AS steps_module, calls_module_aggregation AS module_aggregation
"""

BUILD_IVR_SUMMARY_SQL = f"""
WITH {_DETAIL_CTES}, {_NEIGHBOURS_CTES},
attrs AS (SELECT DISTINCT {_SUMMARY_SELECT} FROM detail WHERE calls_ivr_id IS NOT NULL),
vdn AS (SELECT DISTINCT calls_ivr_id AS ivr_id, {_VDN} AS vdn_aggregation FROM detail),
doc AS (SELECT DISTINCT calls_ivr_id AS ivr_id, document_type, document_identification FROM detail),
phone AS (SELECT DISTINCT calls_ivr_id AS ivr_id, customer_phone FROM detail),
bill AS (SELECT DISTINCT calls_ivr_id AS ivr_id, billing_account_id FROM detail),
mas AS (SELECT DISTINCT calls_ivr_id AS ivr_id, {_MASIVA} AS masiva_lg FROM detail),
byp AS (SELECT DISTINCT calls_ivr_id AS ivr_id, {_BY_PHONE} AS info_by_phone_lg FROM detail),
byd AS (SELECT DISTINCT calls_ivr_id AS ivr_id, {_BY_DNI} AS info_by_dni_lg FROM detail),
rep AS (SELECT DISTINCT calls_ivr_id AS ivr_id, previous_call_within_24hrs, next_call_within_24hrs FROM flagged)
SELECT DISTINCT a.ivr_id, a.phone_number, a.ivr_result, vdn.vdn_aggregation, a.start_date, a.end_date,
       a.total_duration, a.customer_segment, a.ivr_language, a.steps_module, a.module_aggregation,
       doc.document_type, doc.document_identification, phone.customer_phone, bill.billing_account_id,
       mas.masiva_lg, byp.info_by_phone_lg, byd.info_by_dni_lg,
       rep.previous_call_within_24hrs, rep.next_call_within_24hrs
FROM attrs a
JOIN vdn ON vdn.ivr_id = a.ivr_id
JOIN doc ON doc.ivr_id = a.ivr_id
JOIN phone ON phone.ivr_id = a.ivr_id
JOIN bill ON bill.ivr_id = a.ivr_id
JOIN mas ON mas.ivr_id = a.ivr_id
JOIN byp ON byp.ivr_id = a.ivr_id
JOIN byd ON byd.ivr_id = a.ivr_id
LEFT JOIN rep ON rep.ivr_id = a.ivr_id
UNION ALL
SELECT CAST(NULL AS DOUBLE), NULL, NULL, NULL, CAST(NULL AS TIMESTAMPTZ), CAST(NULL AS TIMESTAMPTZ),
       CAST(NULL AS BIGINT), NULL, NULL, CAST(NULL AS BIGINT), NULL, NULL, NULL, NULL, NULL,
       CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)
WHERE EXISTS (SELECT 1 FROM detail WHERE calls_ivr_id IS NULL)
"""

BUILD_IVR_SUMMARY_PER_CALL_SQL = f"""
WITH {_DETAIL_CTES}, {_NEIGHBOURS_CTES},
rows AS (
  SELECT {_SUMMARY_SELECT}, calls_vdn_label, {_VDN} AS vdn_aggregation,
         document_type, document_identification, customer_phone, billing_account_id,
         {_MASIVA} AS masiva_lg, {_BY_PHONE} AS info_by_phone_lg, {_BY_DNI} AS info_by_dni_lg
  FROM detail WHERE calls_ivr_id IS NOT NULL
),
latest AS (
  SELECT * FROM (
    SELECT ivr_id, phone_number, ivr_result, vdn_aggregation, start_date, end_date, total_duration,
           customer_segment, ivr_language, steps_module, module_aggregation,
           row_number() OVER (PARTITION BY ivr_id ORDER BY end_date DESC NULLS LAST,
             phone_number NULLS FIRST, ivr_result NULLS FIRST, calls_vdn_label NULLS FIRST,
             start_date NULLS FIRST, end_date NULLS FIRST, total_duration NULLS FIRST,
             customer_segment NULLS FIRST, ivr_language NULLS FIRST, steps_module NULLS FIRST,
             module_aggregation NULLS FIRST) AS rn
    FROM rows) WHERE rn = 1
),
flags AS (
  SELECT ivr_id, max(masiva_lg) AS masiva_lg, max(info_by_phone_lg) AS info_by_phone_lg,
         max(info_by_dni_lg) AS info_by_dni_lg
  FROM rows GROUP BY ivr_id
),
doc AS (
  SELECT g, document_type, document_identification FROM (
    SELECT round(ivr_id) AS g, document_type, document_identification,
           row_number() OVER (PARTITION BY round(ivr_id)
             ORDER BY document_identification NULLS FIRST, document_type NULLS FIRST, ivr_id) AS rn
    FROM rows) WHERE rn = 1
),
phone AS (
  SELECT g, customer_phone FROM (
    SELECT round(ivr_id) AS g, customer_phone,
           row_number() OVER (PARTITION BY round(ivr_id) ORDER BY customer_phone NULLS FIRST, ivr_id) AS rn
    FROM rows) WHERE rn = 1
),
bill AS (
  SELECT g, billing_account_id FROM (
    SELECT round(ivr_id) AS g, billing_account_id,
           row_number() OVER (PARTITION BY round(ivr_id) ORDER BY billing_account_id NULLS FIRST, ivr_id) AS rn
    FROM rows) WHERE rn = 1
),
rep AS (
  SELECT calls_ivr_id AS ivr_id, max(previous_call_within_24hrs) AS previous_call_within_24hrs,
         max(next_call_within_24hrs) AS next_call_within_24hrs
  FROM flagged GROUP BY 1
)
SELECT l.ivr_id, l.phone_number, l.ivr_result, l.vdn_aggregation, l.start_date, l.end_date, l.total_duration,
       l.customer_segment, l.ivr_language, l.steps_module, l.module_aggregation,
       doc.document_type, doc.document_identification, phone.customer_phone, bill.billing_account_id,
       f.masiva_lg, f.info_by_phone_lg, f.info_by_dni_lg,
       rep.previous_call_within_24hrs, rep.next_call_within_24hrs
FROM latest l
JOIN flags f ON f.ivr_id = l.ivr_id
JOIN doc ON doc.g = round(l.ivr_id)
JOIN phone ON phone.g = round(l.ivr_id)
JOIN bill ON bill.g = round(l.ivr_id)
LEFT JOIN rep ON rep.ivr_id = l.ivr_id
"""

CLEAN_INTEGER_CALLS_SQL = f"""
WITH enriched AS ({ENRICHED_CALLS_SQL})
SELECT ivr_id, phone_number, ivr_result, vdn_label, start_date, start_date_id, end_date, end_date_id,
       coalesce(total_duration, -999999) AS total_duration, customer_segment, ivr_language,
       coalesce(steps_module, -999999) AS steps_module, module_aggregation
FROM enriched
"""

OUTAGE_CALLS_BY_DAY_SQL = f"""
WITH {_DETAIL_CTES},
per_call AS (
  SELECT calls_start_date_id, calls_ivr_id, max({_MASIVA}) AS outage
  FROM detail WHERE calls_ivr_id IS NOT NULL GROUP BY 1, 2
)
SELECT calls_start_date_id, count(*) AS calls, CAST(sum(outage) AS BIGINT) AS outage_calls,
       sum(outage) / count(*) AS outage_share
FROM per_call GROUP BY 1
"""

CUSTOMER_LOOKUP_RATE_BY_DAY_SQL = f"""
WITH {_DETAIL_CTES},
per_call AS (
  SELECT calls_start_date_id, calls_ivr_id, max({_BY_PHONE}) AS p, max({_BY_DNI}) AS d
  FROM detail WHERE calls_ivr_id IS NOT NULL GROUP BY 1, 2
)
SELECT calls_start_date_id, count(*) AS calls, CAST(sum(p) AS BIGINT) AS phone_lookups,
       CAST(sum(d) AS BIGINT) AS dni_lookups, CAST(sum(greatest(p, d)) AS BIGINT) AS identified,
       sum(greatest(p, d)) / count(*) AS identified_share
FROM per_call GROUP BY 1
"""

CALLS_BY_SEGMENT_LANGUAGE_SQL = f"""
WITH enriched AS (SELECT DISTINCT * FROM ({ENRICHED_CALLS_SQL}))
SELECT start_date_id, customer_segment, ivr_language, count(DISTINCT ivr_id) AS calls,
       avg(total_duration) AS mean_duration
FROM enriched GROUP BY 1, 2, 3
"""

HOT_CALLERS_BY_DAY_SQL = """
WITH per_number AS (
  SELECT start_date_id, phone_number, count(*) AS calls FROM (
    SELECT DISTINCT strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') AS start_date_id, phone_number, ivr_id
    FROM ivr_calls WHERE phone_number <> 'UNKNOWN') GROUP BY 1, 2
),
ranked AS (
  SELECT start_date_id, CAST(row_number() OVER (PARTITION BY start_date_id ORDER BY calls DESC, phone_number) AS INTEGER) AS rank,
         phone_number, calls
  FROM per_number
)
SELECT * FROM ranked WHERE rank <= 10
"""

CALLS_PER_CUSTOMER_DOCUMENT_SQL = f"""
WITH {_DETAIL_CTES},
ranked AS (
  SELECT round(calls_ivr_id) AS g, document_identification,
         min(calls_start_date) OVER (PARTITION BY round(calls_ivr_id)) AS first_start,
         max(calls_start_date) OVER (PARTITION BY round(calls_ivr_id)) AS last_start,
         row_number() OVER (PARTITION BY round(calls_ivr_id)
           ORDER BY document_identification NULLS FIRST, document_type NULLS FIRST, calls_ivr_id NULLS FIRST) AS rn
  FROM detail
)
SELECT document_identification, count(*) AS calls, min(first_start) AS first_call, max(last_start) AS last_call
FROM ranked WHERE rn = 1 AND document_identification IS NOT NULL AND document_identification <> 'UNKNOWN'
GROUP BY 1
"""

IVR_INPUT_AUDIT_SQL = """
SELECT 'calls_repeated' AS "check", CAST((SELECT count(*) FROM ivr_calls) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ivr_calls)) AS BIGINT) AS rows
UNION ALL SELECT 'calls_conflicting', (SELECT count(*) FROM (SELECT ivr_id FROM (SELECT DISTINCT * FROM ivr_calls) GROUP BY ivr_id HAVING count(*) > 1))
UNION ALL SELECT 'calls_no_end', (SELECT count(*) FROM ivr_calls WHERE end_date IS NULL)
UNION ALL SELECT 'calls_negative', (SELECT count(*) FROM ivr_calls WHERE end_date < start_date)
UNION ALL SELECT 'calls_no_module', (SELECT count(DISTINCT c.ivr_id) FROM ivr_calls c WHERE NOT EXISTS (SELECT 1 FROM ivr_modules m WHERE m.ivr_id = c.ivr_id))
UNION ALL SELECT 'modules_repeated', CAST((SELECT count(*) FROM ivr_modules) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ivr_modules)) AS BIGINT)
UNION ALL SELECT 'modules_no_call', (SELECT count(*) FROM ivr_modules m WHERE NOT EXISTS (SELECT 1 FROM ivr_calls c WHERE c.ivr_id = m.ivr_id))
UNION ALL SELECT 'modules_no_step', (SELECT count(*) FROM ivr_modules m WHERE NOT EXISTS (SELECT 1 FROM ivr_steps s WHERE s.ivr_id = m.ivr_id AND s.module_sequece = m.module_sequece))
UNION ALL SELECT 'steps_repeated', CAST((SELECT count(*) FROM ivr_steps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ivr_steps)) AS BIGINT)
UNION ALL SELECT 'steps_no_module', (SELECT count(*) FROM ivr_steps s WHERE NOT EXISTS (SELECT 1 FROM ivr_modules m WHERE m.ivr_id = s.ivr_id AND m.module_sequece = s.module_sequece))
"""

CLUSTER_DETAIL_BY_DAY_SQL = BUILD_IVR_DETAIL_SQL

MODULE_FUNNEL_SQL = """
WITH visits AS (
  SELECT DISTINCT m.ivr_id, m.module_sequece, m.module_name
  FROM ivr_modules m WHERE m.ivr_id IN (SELECT ivr_id FROM ivr_calls)
),
flagged AS (
  SELECT *, CAST(module_sequece = max(module_sequece) OVER (PARTITION BY ivr_id) AS BIGINT) AS is_last FROM visits
)
SELECT module_sequece, module_name, count(*) AS reached_calls, CAST(sum(is_last) AS BIGINT) AS last_module_calls,
       sum(is_last) / count(*) AS exit_share
FROM flagged GROUP BY 1, 2
"""

TRANSFER_RATE_BY_DAY_SQL = """
WITH per_call AS (
  SELECT strftime(start_date AT TIME ZONE 'UTC', '%Y%m%d') AS start_date_id,
         CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT' WHEN starts_with(vdn_label, 'TECH') THEN 'TECH'
              WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END AS vdn_aggregation,
         ivr_id, max(CASE WHEN ivr_result = 'TRANSFERRED' THEN 1 ELSE 0 END) AS t
  FROM ivr_calls GROUP BY 1, 2, 3
)
SELECT start_date_id, vdn_aggregation, count(*) AS calls, CAST(sum(t) AS BIGINT) AS transferred_calls,
       sum(t) / count(*) AS transfer_share
FROM per_call GROUP BY 1, 2
"""

STEP_FAILURES_BY_REASON_SQL = """
WITH rows AS (
  SELECT DISTINCT ivr_id, module_sequece, step_sequence, step_name, step_result, step_description_error
  FROM ivr_steps
)
SELECT step_name, step_description_error, count(*) AS failed_steps, count(DISTINCT ivr_id) AS calls
FROM rows WHERE coalesce(upper(trim(step_result)) = 'OK', false) = false
GROUP BY 1, 2
"""

CALLS_BY_HOUR_OF_DAY_SQL = f"""
WITH enriched AS (SELECT DISTINCT * FROM ({ENRICHED_CALLS_SQL}))
SELECT CAST(hour(start_date AT TIME ZONE 'UTC') AS INTEGER) AS start_hour,
       CASE WHEN starts_with(vdn_label, 'ATC') THEN 'FRONT' WHEN starts_with(vdn_label, 'TECH') THEN 'TECH'
            WHEN vdn_label = 'ABSORPTION' THEN 'ABSORPTION' ELSE 'RESTO' END AS vdn_aggregation,
       count(DISTINCT ivr_id) AS calls, avg(total_duration) AS mean_duration
FROM enriched GROUP BY 1, 2
"""

PEAK_CONCURRENT_CALLS_BY_DAY_SQL = """
WITH picked AS (
  SELECT start_date AT TIME ZONE 'UTC' AS s, end_date AT TIME ZONE 'UTC' AS e,
         row_number() OVER (PARTITION BY ivr_id ORDER BY end_date DESC NULLS LAST, start_date) AS rn
  FROM ivr_calls
),
live AS (SELECT s, e FROM picked WHERE rn = 1 AND e > s),
moments AS (  -- the number of calls grows only when one starts; a day may begin with its peak
  SELECT s AS t FROM live
  UNION SELECT unnest(generate_series(date_trunc('day', s) + INTERVAL 1 DAY, e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) FROM live
),
counted AS (SELECT t, count(*) AS n FROM moments JOIN live ON s <= t AND t < e GROUP BY t),
ranked AS (SELECT *, row_number() OVER (PARTITION BY date_trunc('day', t) ORDER BY n DESC, t) AS rn FROM counted)
SELECT strftime(t, '%Y%m%d') AS date_id, n AS peak_calls, t AS peak_at FROM ranked WHERE rn = 1
"""

OUTAGE_PERIODS_SQL = """
WITH hit AS (SELECT DISTINCT ivr_id FROM ivr_modules WHERE module_name = 'AVERIA_MASIVA'),
starts AS (
  SELECT ivr_id, phone_number, date_trunc('hour', start_date AT TIME ZONE 'UTC') AS hour, ivr_id IN (SELECT ivr_id FROM hit) AS affected
  FROM ivr_calls
),
outage AS (
  SELECT hour FROM starts GROUP BY hour
  HAVING count(DISTINCT ivr_id) FILTER (affected) / count(DISTINCT ivr_id) >= 0.2::DOUBLE
),
periods AS (
  SELECT min(hour) AS period_start, max(hour) + INTERVAL 1 HOUR AS period_end
  FROM (SELECT hour, hour - INTERVAL 1 HOUR * row_number() OVER (ORDER BY hour) AS run FROM outage) GROUP BY run
)
SELECT period_start, period_end, count(DISTINCT ivr_id) AS calls, count(DISTINCT ivr_id) FILTER (affected) AS affected_calls,
       count(DISTINCT phone_number) FILTER (affected AND phone_number <> 'UNKNOWN') AS affected_numbers
FROM periods JOIN starts ON hour >= period_start AND hour < period_end GROUP BY 1, 2
"""

RESOLVE_CALL_CUSTOMERS_SQL = """
WITH own AS (
  SELECT ivr_id, min(document_identification) AS doc FROM ivr_steps WHERE document_identification <> 'UNKNOWN' GROUP BY 1
),
each AS (
  SELECT c.ivr_id, c.number, own.doc
  FROM (SELECT ivr_id, min(phone_number) FILTER (phone_number <> 'UNKNOWN') AS number FROM ivr_calls GROUP BY 1) c
  LEFT JOIN own USING (ivr_id)
),
usual AS (
  SELECT number, doc, row_number() OVER (PARTITION BY number ORDER BY count(*) DESC, doc) AS rn
  FROM each WHERE doc IS NOT NULL AND number IS NOT NULL GROUP BY number, doc
)
SELECT e.ivr_id, coalesce(e.doc, u.doc) AS document_identification,
       CASE WHEN e.doc IS NOT NULL THEN 'call' WHEN u.doc IS NOT NULL THEN 'number' END AS source
FROM each e LEFT JOIN usual u ON u.number = e.number AND u.rn = 1
"""

INCOMPLETE_CALLS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY ivr_id ORDER BY end_date DESC NULLS LAST, phone_number NULLS FIRST, ivr_result NULLS FIRST,
    vdn_label NULLS FIRST, start_date NULLS FIRST, customer_segment NULLS FIRST, ivr_language NULLS FIRST, steps_module NULLS FIRST,
    module_aggregation NULLS FIRST) AS rn
  FROM ivr_calls
),
steps AS (SELECT ivr_id, count(*) AS n FROM (SELECT DISTINCT ivr_id, module_sequece, step_sequence FROM ivr_steps) GROUP BY 1),
modules AS (
  SELECT ivr_id, string_agg(coalesce(module_name, 'NONE'), ',' ORDER BY module_sequece) AS names
  FROM (SELECT DISTINCT ivr_id, module_sequece, module_name FROM ivr_modules) GROUP BY 1
)
SELECT l.ivr_id, l.steps_module AS reported_steps, coalesce(s.n, 0) AS delivered_steps,
       l.module_aggregation AS reported_modules, m.names AS delivered_modules
FROM latest l LEFT JOIN steps s USING (ivr_id) LEFT JOIN modules m USING (ivr_id)
WHERE l.rn = 1 AND (l.steps_module <> coalesce(s.n, 0) OR l.module_aggregation IS DISTINCT FROM m.names)
"""


def _size(name: str, rows: str, id: str = "calls_ivr_id") -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT {id}) AS calls FROM ({rows})"


REFRESH_IVR_TABLES_SQL = " UNION ALL ".join([
    _size("ivr_detail", BUILD_IVR_DETAIL_SQL), _size("ivr_detail_masiva", MASS_OUTAGE_FLAG_SQL),
    _size("ivr_detail_info_phone", INFO_BY_PHONE_FLAG_SQL), _size("ivr_detail_info_dni", INFO_BY_DNI_FLAG_SQL),
    _size("ivr_summary", BUILD_IVR_SUMMARY_SQL, "ivr_id"),
])

"""DuckDB reference SQL for the recruiting queries, over views named after the raw datasets.

The tests compare each query with the constant of the same name, using a UTC session time zone.
"""


def _id(field: str) -> str:
    return f"try_cast(trunc(try_cast(doc ->> '{field}' AS DECIMAL(38,15))) AS BIGINT)"


def _parse_timestamp_sql(text: str) -> str:
    has_date_prefix = f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {has_date_prefix} THEN try_cast({text} AS TIMESTAMPTZ) END"


def _latest_per_key_sql(rows: str, key: str) -> str:
    return f"""
    SELECT * EXCLUDE (run_date, record_id) FROM {rows}
    WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key.split(", "))}
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY run_date DESC, record_id DESC) = 1"""


_CREATED = _parse_timestamp_sql("doc ->> 'created'")

# Shared CTEs that parse each entity's records and deduplicate them to the latest version per key.
WITH_RECORDS = rf"""
WITH records AS (
    SELECT entity, run_date, record_id, if(json_valid(payload), payload, NULL)::JSON AS doc
    FROM recruiting_records),
vacancy_records AS (
    SELECT {_id("id")} AS vacancy_id, doc ->> 'position' AS position,
           doc ->> 'account_division' AS division, doc ->> 'money' AS money,
           (doc ->> 'priority')::INT AS priority, (doc ->> 'hidden')::BOOLEAN AS hidden,
           doc ->> 'state' AS current_state, {_CREATED} AS created,
           doc ->> 'agreement_top' AS agreement_top, doc ->> 'recruiter' AS recruiter,
           run_date, record_id
    FROM records WHERE entity = 'vacancy'),
applicant_records AS (
    SELECT {_id("id")} AS applicant_id,
           regexp_replace(
               concat(doc ->> 'first_name', ' ', doc ->> 'last_name', ' ', doc ->> 'middle_name'),
               '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS full_name,
           doc ->> 'money' AS expected_money, doc ->> 'phone' AS phone, run_date, record_id
    FROM records WHERE entity = 'applicant'),
vacancy_log_records AS (
    SELECT {_id("vac_id")} AS vacancy_id, doc ->> 'state' AS state, {_CREATED} AS changed_at,
           doc ->> 'account_vacancy_close_reason' AS account_vacancy_close_reason,
           run_date, record_id
    FROM records WHERE entity = 'vacancy_log'),
applicant_log_records AS (
    SELECT {_id("vacancy")} AS vacancy_id, {_id("applicant_id")} AS applicant_id,
           {_CREATED} AS changed_at, doc ->> 'type' AS type, doc ->> 'status' AS status,
           run_date, record_id
    FROM records WHERE entity = 'applicant_log'),
vacancies AS ({_latest_per_key_sql("vacancy_records", "vacancy_id")}),
applicants AS ({_latest_per_key_sql("applicant_records", "applicant_id")}),
changes AS ({_latest_per_key_sql("vacancy_log_records", "vacancy_id, changed_at")}),
hiring_events AS ({_latest_per_key_sql("applicant_log_records", "vacancy_id, applicant_id, changed_at")})
"""

RECRUITING_DAILY_LOAD = f"""{WITH_RECORDS},
checked AS (
    SELECT 'vacancy' AS entity, [vacancy_id] AS ids, NULL::TIMESTAMPTZ AS changed_at, true AS fits
    FROM vacancy_records
    UNION ALL SELECT 'applicant', [applicant_id], NULL, true FROM applicant_records
    UNION ALL SELECT 'vacancy_log', [vacancy_id], changed_at,
                     changed_at IS NOT NULL AND vacancy_id IN (SELECT vacancy_id FROM vacancies)
              FROM vacancy_log_records
    UNION ALL SELECT 'applicant_log', [vacancy_id, applicant_id], changed_at,
                     changed_at IS NOT NULL
                     AND applicant_id IN (SELECT applicant_id FROM applicants)
              FROM applicant_log_records)
SELECT entity, count(*) AS records_read, count(*) FILTER (NOT has_ids) AS dropped_records,
       count(*) FILTER (has_ids AND NOT fits) AS rejected_records,
       count(DISTINCT (ids, changed_at)) FILTER (has_ids AND fits) AS stored_rows
FROM (SELECT *, list_count(ids) = len(ids) AS has_ids FROM checked) GROUP BY entity
"""

VACANCIES_LOAD = f"{WITH_RECORDS} SELECT * FROM vacancies"

APPLICANTS_LOAD = f"{WITH_RECORDS} SELECT * FROM applicants"

VACANCY_LOGS_LOAD = (
    f"{WITH_RECORDS} SELECT * FROM changes SEMI JOIN vacancies USING (vacancy_id)"
)

APPLICANT_LOGS_LOAD = f"""{WITH_RECORDS}
SELECT * FROM hiring_events SEMI JOIN applicants USING (applicant_id)
"""

RECRUITING_FUNNEL = f"""{WITH_RECORDS},
starts AS (
    SELECT vacancy_id, applicant_id, min(changed_at) AS started_at,
           date_trunc('month', started_at AT TIME ZONE 'UTC')::DATE AS cohort_month
    FROM hiring_events GROUP BY 1, 2),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM starts GROUP BY 1),
reached AS (
    SELECT vacancy_id, applicant_id, status, min(changed_at) AS reached_at
    FROM hiring_events WHERE status IS NOT NULL GROUP BY ALL)
SELECT cohort_month, status, count(*) AS applications, count(*) / cohort_size AS cohort_share,
       avg(epoch_us(reached_at) - epoch_us(started_at)) / 86400e6 AS avg_days
FROM reached JOIN starts USING (vacancy_id, applicant_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, status, cohort_size
"""

VACANCY_TIME_IN_STATE = f"""{WITH_RECORDS}
SELECT vacancy_id, state, count(*) AS times_entered, min(changed_at) AS first_entered,
       (sum(epoch_us(left_at) - epoch_us(changed_at)) // 1000000)::BIGINT AS total_seconds
FROM (SELECT *, lead(changed_at, 1, TIMESTAMPTZ '2025-03-19 00:00:00+00')
                OVER (PARTITION BY vacancy_id ORDER BY changed_at) AS left_at
      FROM changes WHERE state IS NOT NULL AND changed_at < TIMESTAMPTZ '2025-03-19 00:00:00+00')
GROUP BY ALL
"""

RECRUITER_TIME_TO_HIRE = f"""{WITH_RECORDS}
SELECT division, recruiter, count(*) AS vacancies, sum(applicant_count)::BIGINT AS applications,
       count(filled_at) AS filled_vacancies,
       avg(epoch_us(filled_at) - epoch_us(created)) / 86400e6 AS avg_days_to_hire
FROM (SELECT vacancy_id, division, recruiter, created,
             count(DISTINCT applicant_id) AS applicant_count,
             min(changed_at) FILTER (status = 'Hired') AS filled_at
      FROM vacancies LEFT JOIN hiring_events USING (vacancy_id) GROUP BY ALL)
GROUP BY ALL
"""

TEMPORAL_FIELD_CHECK = f"""{WITH_RECORDS},
fields AS (
    SELECT entity, field_name, doc ->> field_name AS value, {_parse_timestamp_sql("value")} AS instant
    FROM (SELECT entity, doc, unnest(json_keys(doc)) AS field_name FROM records)
    WHERE regexp_matches(field_name, 'date|created|changed'))
SELECT entity, field_name, count(value) AS value_count,
       count(value) - count(instant) AS unreadable_count, unreadable_count = 0 AS converted,
       if(converted, min(instant), NULL) AS earliest, if(converted, max(instant), NULL) AS latest
FROM fields GROUP BY entity, field_name
"""

"""DuckDB reference queries for the loan file ingestion jobs."""

from loanrisk.plans.shared_sql import (
    INDICATORS,
    WITH,
    as_double,
    as_int,
    as_month,
    line_field_sql,
)
from loanrisk.schemas import LOAN_FILE_LAYOUT, PERIOD_COLUMN

_PARSERS = {"int": as_int, "double": as_double, "string": as_month}
_TYPED_VALUES = " UNION ALL ".join(
    f"""SELECT file_name, '{name}' AS field_name, {line_field_sql(position)} AS text,
        {_PARSERS[dtype]("text")} IS NOT NULL AS readable FROM split_lines"""
    for position, name, dtype in LOAN_FILE_LAYOUT
    if dtype != "string" or name == PERIOD_COLUMN
)

PARSE_LOAN_LINES = f"{WITH} FROM typed_lines"

CAST_REJECTS = f"""{WITH},
typed_values AS ({_TYPED_VALUES}),
commonest AS (
    SELECT DISTINCT ON (file_name, field_name) file_name, field_name, text AS top_rejected_value
    FROM typed_values WHERE NOT readable AND text IS NOT NULL
    GROUP BY file_name, field_name, text ORDER BY count(*) DESC, text
)
SELECT file_name, field_name,
    count(*) FILTER (readable) AS valid_count,
    count(*) FILTER (text IS NULL) AS empty_count,
    count(text) FILTER (NOT readable) AS rejected_count,
    top_rejected_value
FROM typed_values LEFT JOIN commonest USING (file_name, field_name)
GROUP BY ALL
"""

QUARANTINE_LOAN_LINES = f"""{WITH}
SELECT line_id, file_name,
    CASE WHEN len(fields) < 40 THEN 'too_few_fields' WHEN {line_field_sql(1)} IS NULL THEN 'no_loan_id'
        WHEN {as_month(line_field_sql(2))} IS NULL THEN 'bad_period' END AS reason,
    CAST(len(fields) AS INT) AS field_count, line_text
FROM split_lines WHERE reason IS NOT NULL
"""

PREPARE_MODELING_BASE = f"""{WITH}
SELECT line_records.* EXCLUDE (line_id, ead, lgd), {INDICATORS}
FROM line_records LEFT JOIN macro_months USING (reporting_month)
"""

UPSERT_LOAN_DELIVERIES = f"""{WITH}
SELECT loan_id, reporting_month,
    CASE WHEN merged.line_id IS NULL THEN 'kept' WHEN standing.record_id IS NULL THEN 'inserted'
        ELSE 'updated' END AS change_type,
    coalesce(merged.line_id, merged.record_id) AS source_id,
    merged.servicer_name, merged.current_actual_upb, merged.current_loan_delinquency
FROM merged LEFT JOIN standing USING (loan_id, reporting_month)
"""

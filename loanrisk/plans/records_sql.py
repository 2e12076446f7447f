"""DuckDB reference queries for the record-level panel reports."""

from loanrisk.plans.shared_sql import WITH
from loanrisk.schemas import BAND_FEATURES, EVENT_FIELDS

LOAN_RISK_STATES = f"""{WITH}
SELECT record_id, loan_id, reporting_date, reporting_month, is_seriously_delinquent, risk_state
FROM records
"""

LOAN_BANDS = f"{WITH} SELECT record_id, {', '.join(BAND_FEATURES)} FROM records"

DEDUPE_LOAN_MONTHS = f"""{WITH},
versions AS (
    SELECT loan_id, reporting_month, count(*) AS row_count,
        count(DISTINCT record_id) AS version_count
    FROM keyed GROUP BY ALL
)
SELECT loan_id, reporting_month, record_id, servicer_name, current_actual_upb,
    current_loan_delinquency, row_count, version_count
FROM standing JOIN versions USING (loan_id, reporting_month)
"""

LATEST_PER_LOAN = f"""{WITH}
SELECT loan_id, record_id, reporting_month, servicer_name, current_actual_upb, risk_state,
    (SELECT count(*) FROM standing WHERE standing.loan_id = latest.loan_id) AS months_observed
FROM latest
"""

PANEL_INTEGRITY_AUDIT = f"""{WITH},
verdicts AS (
    SELECT r.*,
        record_id IN (SELECT record_id FROM keyed) AS is_keyed,
        record_id IN (SELECT record_id FROM standing) AS stands,
        (SELECT max(reporting_date) FROM standing s
         WHERE s.loan_id = r.loan_id AND s.reporting_date < r.reporting_date) AS previous_date
    FROM records r
)
SELECT servicer_name, count(*) AS row_count,
    count(*) - count(DISTINCT record_id) AS repeated_rows,
    count(DISTINCT record_id) FILTER (NOT is_keyed) AS unkeyed_records,
    count(DISTINCT record_id) FILTER (is_keyed AND NOT stands) AS superseded_records,
    count(DISTINCT record_id) FILTER (stands) AS standing_records,
    count(DISTINCT record_id)
        FILTER (stands AND date_diff('month', previous_date, reporting_date) > 1)
        AS after_gap_records,
    count(DISTINCT record_id)
        FILTER (stands AND delivered_on >= reporting_date + INTERVAL 2 MONTH) AS late_records
FROM verdicts GROUP BY servicer_name
"""

EXPORT_SCORING_EVENTS = f"""{WITH}
SELECT {", ".join(EVENT_FIELDS)}
FROM (SELECT *, strftime(reporting_date, '%Y-%m-%d 00:00:00') AS event_time FROM latest)
"""

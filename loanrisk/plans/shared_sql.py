"""Shared DuckDB SQL fragments for the reference queries that define each report's expected output.

Each ``<module>_sql`` file reimplements its sibling module's reports in simple SQL that is not
meant to scale. Tests compare the Spark results against them. The queries expect one view per table.
"""

from loanrisk.schemas import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LOAN_FILE_LAYOUT,
    NUMERIC_FEATURES,
)


def as_int(text: str) -> str:
    """Return SQL that parses text as a 32-bit integer, or null if invalid."""
    pattern = " *[+-]?[0-9]+ *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS INT) END"


def as_double(text: str) -> str:
    """Return SQL that parses text as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST({text} AS DOUBLE)"
    is_valid = f"regexp_full_match({text}, '{pattern}') AND isfinite({parsed})"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def as_month(text: str) -> str:
    """Return SQL that parses MMyyyy text as the first day of the month, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({text}, '[0-9]{{6}}') AND right({text}, 4) <> '0000'
        THEN TRY_CAST(right({text}, 4) || '-' || left({text}, 2) || '-01' AS DATE) END"""


def as_strict_timestamp(text: str, fmt: str) -> str:
    """Return SQL that parses text as a timestamp, or null unless it round-trips through ``fmt``."""
    parsed = f"try_strptime({text}, '{fmt}')"
    is_valid = f"strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def label(date: str) -> str:
    """Return SQL that formats a date as yyyy-MM."""
    return f"strftime({date}, '%Y-%m')"


def lgd(ltv: str) -> str:
    """Return SQL that maps loan-to-value (LTV) to loss given default (LGD)."""
    return f"""CAST(CASE WHEN {ltv} > 97 THEN 0.6 WHEN {ltv} > 90 THEN 0.5 WHEN {ltv} > 80 THEN 0.4
        WHEN {ltv} > 60 THEN 0.3 WHEN {ltv} IS NOT NULL THEN 0.2 ELSE 0.35 END AS DOUBLE)"""


def pd_band(pd: str) -> str:
    """Return SQL that maps a probability of default (PD) to its band."""
    return f"""CASE WHEN {pd} >= 0.15 THEN 'E: 15%+' WHEN {pd} >= 0.07 THEN 'D: 7%-15%'
        WHEN {pd} >= 0.03 THEN 'C: 3%-7%' WHEN {pd} >= 0.01 THEN 'B: 1%-3%' ELSE 'A: <1%' END"""


def pd(shocks: dict[str, str] | None = None) -> str:
    """Return SQL that computes a row's PD from the sum of all model terms.

    ``shocks`` maps macro indicators to SQL fragments such as '* 0.9'.
    """
    feature_exprs = {"intercept": "1"}
    for name in NUMERIC_FEATURES:
        feature_exprs[name] = (
            f"coalesce({name}, term.fill_value) {(shocks or {}).get(name, '')}"
        )
    for name in CATEGORICAL_FEATURES:
        category = f"CASE WHEN {name} IN ('NA', 'N/A', 'Unknown', '') THEN 'Missing' ELSE {name} END"
        feature_exprs[name] = f"CAST(term.category = {category} AS DOUBLE)"
    log_odds = " + ".join(
        f"coalesce(list_sum([term.weight * ({expr}) FOR term IN {name}_terms]), 0)"
        for name, expr in feature_exprs.items()
    )
    return f"1 / (1 + exp(-({log_odds})))"


def scored_rows_sql(relation: str) -> str:
    """Return a query that adds PD and expected loss to ``relation``.

    The relation must contain the loan features and ``reporting_month``.
    """
    return f"""
    SELECT *, {pd_band("pd")} AS pd_band, CAST(pd > 0.5 AS INT) AS prediction,
        pd * lgd * ead AS expected_loss
    FROM (
        SELECT *, {pd()} AS pd
        FROM {relation} LEFT JOIN macro_months USING (reporting_month), model
    )"""


def derived_columns_sql(relation: str) -> str:
    """Return a query that adds row-level derived columns to a relation with the 26 loan fields."""
    return f"""
    SELECT *,
        CAST(coalesce(current_loan_delinquency, 0) >= 3 AS INT) AS is_seriously_delinquent,
        {as_month("monthly_reporting_period")} AS reporting_date,
        {label("reporting_date")} AS reporting_month,
        {BANDS},
        CASE WHEN current_loan_delinquency BETWEEN 0 AND 2
                THEN ['Current', '30 DPD', '60 DPD'][current_loan_delinquency + 1]
            WHEN current_loan_delinquency IS NULL THEN 'Missing' ELSE '90+ DPD' END AS risk_state,
        {EXPOSURE}
    FROM {relation}"""


def event_columns_sql(relation: str) -> str:
    """Return a query that adds the event timestamp, month and exposure to ``relation``.

    The relation must contain the 25 event fields.
    """
    return f"""
    SELECT *, {as_strict_timestamp("event_time", "%Y-%m-%d %H:%M:%S")} AS event_timestamp,
        {label("event_timestamp")} AS reporting_month, {EXPOSURE}
    FROM {relation}"""


def edges(relation: str) -> str:
    """Return a query that adds the loan's next month and state to each deduplicated record."""
    return f"""
    SELECT a.*, a.risk_state AS from_state, b.risk_state AS to_state,
        a.reporting_month AS from_month, b.reporting_month AS to_month
    FROM {relation} a ASOF JOIN {relation} b
        ON a.loan_id = b.loan_id AND a.reporting_date < b.reporting_date"""


def line_field_sql(position: int) -> str:
    """Return SQL for a raw line's field at a zero-based position, or null if empty or missing."""
    return f"nullif(fields[{position + 1}], '')"


def _typed_field_sql(position: int, dtype: str) -> str:
    return {"string": str, "int": as_int, "double": as_double}[dtype](
        line_field_sql(position)
    )


BANDS = """
    CASE WHEN borrower_credit_score >= 760 THEN 'Excellent'
        WHEN borrower_credit_score >= 720 THEN 'Very Good'
        WHEN borrower_credit_score >= 680 THEN 'Good'
        WHEN borrower_credit_score >= 620 THEN 'Fair'
        WHEN borrower_credit_score >= 0 THEN 'Poor' ELSE 'Missing' END AS credit_score_band,
    CASE WHEN original_ltv > 97 THEN '>97' WHEN original_ltv > 90 THEN '91-97'
        WHEN original_ltv > 80 THEN '81-90' WHEN original_ltv > 60 THEN '61-80'
        WHEN original_ltv <= 60 THEN '<=60' ELSE 'Missing' END AS ltv_band,
    CASE WHEN dti > 45 THEN '46+' WHEN dti > 35 THEN '36-45' WHEN dti > 20 THEN '21-35'
        WHEN dti <= 20 THEN '<=20' ELSE 'Missing' END AS dti_band,
    CASE WHEN loan_age > 60 THEN '60+ months' WHEN loan_age > 36 THEN '37-60 months'
        WHEN loan_age > 12 THEN '13-36 months' WHEN loan_age <= 12 THEN '0-12 months'
        ELSE 'Missing' END AS loan_age_band,
    CASE WHEN current_actual_upb >= 500000 THEN '500K+'
        WHEN current_actual_upb >= 250000 THEN '250K-499K'
        WHEN current_actual_upb >= 100000 THEN '100K-249K'
        WHEN current_actual_upb < 100000 THEN '<100K' ELSE 'Missing' END AS upb_band"""
EXPOSURE = f"coalesce(current_actual_upb, original_upb, 0) AS ead, {lgd('original_ltv')} AS lgd"
INDICATORS = (
    "house_price_index, mortgage_rate_30yr, unemployment_rate, cpi, fed_funds_rate"
)
INDICATOR_MEANS = """
    avg(value) FILTER (series_id = 'CSUSHPISA') AS house_price_index,
    avg(value) FILTER (series_id = 'MORTGAGE30US') AS mortgage_rate_30yr,
    avg(value) FILTER (series_id = 'UNRATE') AS unemployment_rate,
    avg(value) FILTER (series_id = 'CPIAUCSL') AS cpi,
    avg(value) FILTER (series_id = 'FEDFUNDS') AS fed_funds_rate"""
SHOCKS = {
    "house_price_index": "* house_price_factor",
    "mortgage_rate_30yr": "+ mortgage_rate_shift",
    "unemployment_rate": "+ unemployment_shift",
    "cpi": "* cpi_factor",
    "fed_funds_rate": "+ fed_funds_shift",
}
_TERM_LISTS = ", ".join(
    f"list(term) FILTER (feature = '{name}') AS {name}_terms"
    for name in ("intercept", *FEATURES)
)
SCENARIO_LGD = "CASE scenario WHEN 'baseline' THEN lgd ELSE least(lgd + 0.1, 0.75) END"


def stressed_rows_sql(relation: str) -> str:
    """Return a query that rescores rows under each scenario, adding ``stressed_<name>`` columns."""
    return f"""
    SELECT *, {pd(SHOCKS)} AS stressed_pd, {SCENARIO_LGD} AS stressed_lgd,
        stressed_pd * stressed_lgd * ead AS stressed_loss
    FROM {relation}, stress_scenarios"""


# CTEs shared by the reference queries. DuckDB evaluates only the ones a query references.
WITH = f"""
WITH RECURSIVE
states(state) AS (VALUES ('Current'), ('30 DPD'), ('60 DPD'), ('90+ DPD'), ('Missing')),
records AS ({derived_columns_sql("loan_months")}),
keyed AS (FROM records WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL),
standing AS (SELECT DISTINCT ON (loan_id, reporting_date) * FROM keyed ORDER BY record_id DESC),
latest AS (SELECT DISTINCT ON (loan_id) * FROM standing ORDER BY reporting_date DESC),
edges AS ({edges("standing")}),
split_lines AS (
    SELECT *, string_split(line_text, '|') AS fields FROM loan_file_lines
    WHERE replace(line_text, ' ', '') <> ''
),
typed_lines AS (
    SELECT line_id,
        {", ".join(f"{_typed_field_sql(pos, dtype)} AS {name}" for pos, name, dtype in LOAN_FILE_LAYOUT)}
    FROM split_lines
),
line_records AS ({derived_columns_sql("typed_lines")}),
delivery AS (
    SELECT DISTINCT ON (loan_id, reporting_date) * FROM line_records
    WHERE loan_id IS NOT NULL AND reporting_date IS NOT NULL
        AND line_id IN (SELECT line_id FROM split_lines WHERE len(fields) >= 40)
    ORDER BY line_id DESC
),
merged AS (
    FROM delivery UNION ALL BY NAME
    FROM standing ANTI JOIN delivery USING (loan_id, reporting_date)
),
observations AS (
    SELECT series_id, CAST({as_strict_timestamp("observation_date", "%Y-%m-%d")} AS DATE) AS day,
        {as_double("observed_value")} AS value
    FROM macro_observations WHERE day IS NOT NULL
),
all_macro_months AS (
    SELECT {label("day")} AS reporting_month, {INDICATOR_MEANS} FROM observations GROUP BY 1
),
macro_months AS (FROM all_macro_months WHERE reporting_month LIKE '2025-%'),
model AS (SELECT {_TERM_LISTS} FROM pd_model_terms term),
scored_records AS ({scored_rows_sql("records")}),
scored_standing AS ({scored_rows_sql("standing")}),
scored_latest AS ({scored_rows_sql("latest")}),
arrivals AS ({event_columns_sql("loan_arrivals")}),
scored_arrivals AS ({scored_rows_sql("arrivals")}),
new_loans AS (
    SELECT DISTINCT ON (loan_id) * FROM arrivals ANTI JOIN keyed USING (loan_id)
    WHERE loan_id IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY event_timestamp, arrival_id
)"""

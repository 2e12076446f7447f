"""DuckDB reference queries for the macro reports."""

from loanrisk import schemas
from loanrisk.plans.shared_sql import INDICATOR_MEANS, INDICATORS, WITH

_QUARTER_LABEL = (
    "strftime(quarter, '%Y') || '-Q' || quarter(quarter) AS reporting_quarter"
)

_GROWTH_CTES = """
quarters AS (
    SELECT series_id, date_trunc('quarter', day) AS quarter, avg(value) AS value
    FROM observations WHERE value IS NOT NULL GROUP BY ALL
),
growth AS (
    SELECT q.*,
        round(q.value / nullif(previous.value, 0) - 1, 10) AS quarterly_growth,
        round(q.value / nullif(last_year.value, 0) - 1, 10) AS yearly_growth
    FROM quarters q
    LEFT JOIN quarters previous
        ON previous.series_id = q.series_id AND previous.quarter = q.quarter - INTERVAL 3 MONTH
    LEFT JOIN quarters last_year
        ON last_year.series_id = q.series_id AND last_year.quarter = q.quarter - INTERVAL 1 YEAR
)"""

_AS_OF_JOINS = " ".join(f"""ASOF LEFT JOIN (
        SELECT reporting_month AS {name}_month, {name}
        FROM all_macro_months WHERE {name} IS NOT NULL
    ) ON reporting_month >= {name}_month""" for name in schemas.MACRO_INDICATORS)
_FORWARD_FILL_FLAGS = ", ".join(
    f"{name}_month < reporting_month" for name in schemas.MACRO_INDICATORS
)

MACRO_ALIGNED_BY_DATE = f"""{WITH}
SELECT day AS observation_date, {INDICATOR_MEANS} FROM observations GROUP BY day
"""

MACRO_MONTHLY = f"{WITH} FROM macro_months"

MACRO_GROWTH = f"""{WITH}, {_GROWTH_CTES}
SELECT series_id, {_QUARTER_LABEL}, value AS quarter_mean, quarterly_growth, yearly_growth
FROM growth
"""

MODELING_BASE_MONTHLY = f"""{WITH}
SELECT records.* EXCLUDE (delivered_on, ead, lgd), {INDICATORS}
FROM records LEFT JOIN macro_months USING (reporting_month)
"""

MODELING_BASE_QUARTERLY = f"""{WITH}, {_GROWTH_CTES},
conditions AS (
    SELECT quarter, {INDICATOR_MEANS},
        max(quarterly_growth) FILTER (series_id = 'GDP') AS gdp_growth
    FROM growth GROUP BY quarter
)
SELECT record_id, loan_id, {_QUARTER_LABEL}, {INDICATORS}, gdp_growth
FROM (SELECT *, date_trunc('quarter', reporting_date) AS quarter FROM records)
LEFT JOIN conditions USING (quarter)
"""

MODELING_BASE_ASOF = f"""{WITH}
SELECT record_id, loan_id, reporting_month, {INDICATORS},
    CAST(len([1 FOR carried IN [{_FORWARD_FILL_FLAGS}] IF carried]) AS INT) AS carried_count
FROM records {_AS_OF_JOINS}
"""

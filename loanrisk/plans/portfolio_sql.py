"""DuckDB reference queries for the portfolio reports."""

from loanrisk.plans.shared_sql import WITH, label
from loanrisk.schemas import NUMERIC_LOAN_FIELDS

_RATE_AGGREGATES = (
    "count(*) AS loan_records, avg(is_seriously_delinquent) AS serious_delinquency_rate"
)
_FIELD_VALUE = " ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_LOAN_FIELDS)

PROFILE_PORTFOLIO = f"""{WITH}
SELECT 'monthly_portfolio_summary' AS profile, reporting_month,
    CAST(NULL AS TEXT) AS group_value, {_RATE_AGGREGATES}
FROM records GROUP BY reporting_month
UNION ALL
SELECT 'credit_score_band_delinquency', NULL, credit_score_band, {_RATE_AGGREGATES}
FROM records GROUP BY credit_score_band
UNION ALL
SELECT 'ltv_band_delinquency', NULL, ltv_band, {_RATE_AGGREGATES} FROM records GROUP BY ltv_band
UNION ALL
SELECT 'delinquency_counts', NULL, CAST(current_loan_delinquency AS TEXT), count(*), NULL
FROM records GROUP BY current_loan_delinquency
UNION ALL
SELECT 'risk_state_by_month', reporting_month, risk_state, count(*), NULL
FROM records GROUP BY reporting_month, risk_state
UNION ALL
SELECT 'portfolio_by_state', NULL, property_state, count(*), NULL
FROM records GROUP BY property_state
"""

MONTHLY_PORTFOLIO_SUMMARY = f"""{WITH}
SELECT reporting_month, count(*) AS loan_records, sum(current_actual_upb) AS total_current_upb,
    sum(borrower_credit_score) / count(borrower_credit_score) AS average_credit_score,
    sum(original_ltv) / count(original_ltv) AS average_original_ltv,
    count(*) FILTER (current_loan_delinquency >= 3) / count(*) AS serious_delinquency_rate
FROM records GROUP BY ALL
"""

DELINQUENCY_COUNTS = f"""{WITH}
SELECT current_loan_delinquency, count(*) AS count FROM records GROUP BY ALL
"""

RISK_STATE_BY_MONTH = f"""{WITH}
SELECT reporting_month, risk_state, count(*) AS count FROM records GROUP BY ALL
"""

PORTFOLIO_BY_STATE = (
    f"{WITH} SELECT property_state, count(*) AS count FROM records GROUP BY ALL"
)

CREDIT_SCORE_BAND_DELINQUENCY = (
    f"{WITH} SELECT credit_score_band, {_RATE_AGGREGATES} FROM records GROUP BY 1"
)

LTV_BAND_DELINQUENCY = (
    f"{WITH} SELECT ltv_band, {_RATE_AGGREGATES} FROM records GROUP BY 1"
)

RISK_STATE_BY_MONTH_WIDE = f"""{WITH}
SELECT reporting_month,
    count(*) FILTER (risk_state = 'Current') AS current_count,
    count(*) FILTER (risk_state = '30 DPD') AS dpd_30_count,
    count(*) FILTER (risk_state = '60 DPD') AS dpd_60_count,
    count(*) FILTER (risk_state = '90+ DPD') AS dpd_90_plus_count,
    count(*) FILTER (risk_state = 'Missing') AS missing_count
FROM records WHERE reporting_month IS NOT NULL GROUP BY ALL
"""

RISK_LAYER_DELINQUENCY = f"""{WITH}
SELECT coalesce(score, 'All') AS credit_score_band, coalesce(ltv, 'All') AS ltv_band,
    coalesce(debt, 'All') AS dti_band, count(*) AS loan_records,
    count(DISTINCT loan_id) AS loan_count, avg(is_seriously_delinquent) AS serious_delinquency_rate
FROM (SELECT *, credit_score_band AS score, ltv_band AS ltv, dti_band AS debt FROM records)
GROUP BY CUBE (score, ltv, debt) HAVING count(*) > 0
"""

CUSTOM_BAND_EXPOSURE = f"""{WITH},
matches AS (
    SELECT rule_id, ead, is_seriously_delinquent, CASE field_name {_FIELD_VALUE} END AS value
    FROM band_rules, records
    WHERE CASE closed_side
        WHEN 'left'
            THEN value >= coalesce(lower_bound, '-inf') AND value < coalesce(upper_bound, 'inf')
        ELSE value > coalesce(lower_bound, '-inf') AND value <= coalesce(upper_bound, 'inf') END
)
SELECT rule_id, band_set, band_label, count(value) AS loan_records,
    coalesce(sum(ead), 0) AS total_ead, avg(is_seriously_delinquent) AS serious_delinquency_rate
FROM band_rules LEFT JOIN matches USING (rule_id) GROUP BY ALL
"""

EXPOSURE_CONCENTRATION = f"""{WITH},
holdings AS (
    SELECT reporting_month, ead,
        unnest(['servicer_name', 'seller_name', 'property_state']) AS dimension,
        unnest([servicer_name, seller_name, property_state]) AS holder
    FROM standing WHERE ead > 0
),
holders AS (
    SELECT reporting_month, dimension, sum(ead) AS held,
        sum(ead) / sum(sum(ead)) OVER (PARTITION BY reporting_month, dimension) AS share
    FROM holdings GROUP BY reporting_month, dimension, holder
)
SELECT reporting_month, dimension, count(*) AS holder_count, sum(held) AS total_ead,
    max(share) AS top_share, list_sum(max(share, 5)) AS top_five_share,
    sum(share * share) AS herfindahl_index
FROM holders GROUP BY ALL
"""

BALANCE_ROLLFORWARD = f"""{WITH},
before AS (
    SELECT loan_id, {label("reporting_date + INTERVAL 1 MONTH")} AS reporting_month, ead AS was
    FROM standing
)
SELECT reporting_month, coalesce(sum(was), 0) AS opening_ead,
    count(*) FILTER (was IS NULL) AS entered_loans,
    coalesce(sum(ead) FILTER (was IS NULL), 0) AS entered_ead,
    count(*) FILTER (ead IS NULL) AS exited_loans,
    coalesce(sum(was) FILTER (ead IS NULL), 0) AS exited_ead,
    coalesce(sum(ead - was), 0) AS continuing_change, sum(ead) AS closing_ead
FROM standing FULL JOIN before USING (loan_id, reporting_month)
GROUP BY ALL HAVING count(ead) > 0
"""

PAYOFF_SPEEDS = f"""{WITH},
market AS (FROM all_macro_months WHERE mortgage_rate_30yr IS NOT NULL),
pairs AS (
    SELECT a.reporting_month, a.ead, b.ead = 0 AS paid_off,
        round(a.current_interest_rate - mortgage_rate_30yr, 6) AS gap
    FROM standing a
    JOIN standing b
        ON a.loan_id = b.loan_id AND b.reporting_date = a.reporting_date + INTERVAL 1 MONTH
    ASOF LEFT JOIN market ON a.reporting_month >= market.reporting_month
    WHERE a.ead > 0 AND a.risk_state <> '90+ DPD'
)
SELECT reporting_month,
    CASE WHEN gap > 1 THEN '>1' WHEN gap > 0 THEN '0 to 1' WHEN gap > -1 THEN '-1 to 0'
        WHEN gap > -2 THEN '-2 to -1' WHEN gap <= -2 THEN '<=-2' ELSE 'Missing'
        END AS rate_incentive,
    count(*) AS loan_count, sum(ead) AS total_ead, count(*) FILTER (paid_off) AS paid_off_loans,
    coalesce(sum(ead) FILTER (paid_off), 0) AS paid_off_ead,
    paid_off_ead / total_ead AS monthly_rate, 1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM pairs GROUP BY 1, 2
"""

PORTFOLIO_GROWTH = f"""{WITH},
entrants AS (
    SELECT reporting_month AS entry_month, count(*) AS new_loans, sum(ead) AS new_ead
    FROM new_loans GROUP BY ALL
),
book AS (SELECT '' AS since, ead FROM latest UNION ALL SELECT reporting_month, ead FROM new_loans),
growth AS (
    SELECT entry_month, count(ead) AS loans_before, coalesce(sum(ead), 0) AS ead_before,
        new_loans, new_ead
    FROM entrants LEFT JOIN book ON since < entry_month GROUP BY ALL
)
SELECT *, loans_before + new_loans AS loans_after, ead_before + new_ead AS ead_after,
    new_ead / nullif(ead_before, 0) AS growth_rate
FROM growth
"""

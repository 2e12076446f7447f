"""DuckDB reference queries for the risk migration jobs and reports."""

from loanrisk.plans.shared_sql import WITH, as_month, edges


def _transition_matrix_sql(relation: str, segment_cols: str = "") -> str:
    return f"""
    SELECT {segment_cols} from_state, to_state, count(*) AS transition_count,
        CAST(sum(count(*)) OVER (PARTITION BY {segment_cols} from_state) AS BIGINT) AS from_state_total,
        transition_count / from_state_total AS transition_probability
    FROM {relation} GROUP BY {segment_cols} from_state, to_state"""


def _consecutive_month_join_sql(relation: str) -> str:
    return f"""{relation} a JOIN {relation} b
        ON a.loan_id = b.loan_id AND b.reporting_date = a.reporting_date + INTERVAL 1 MONTH"""


_EDGE_COLUMNS = "loan_id, from_month, to_month, from_state, to_state"

BUILD_TRANSITION_MATRIX = f"{WITH} {_transition_matrix_sql('edges')}"

TRANSITION_EDGES = f"{WITH} SELECT {_EDGE_COLUMNS} FROM edges"

TRANSITION_MATRIX_PIVOT = f"""{WITH}
SELECT from_state,
    max(transition_probability) FILTER (to_state = 'Current') AS to_current,
    max(transition_probability) FILTER (to_state = '30 DPD') AS to_30_dpd,
    max(transition_probability) FILTER (to_state = '60 DPD') AS to_60_dpd,
    max(transition_probability) FILTER (to_state = '90+ DPD') AS to_90_plus_dpd,
    max(transition_probability) FILTER (to_state = 'Missing') AS to_missing
FROM ({_transition_matrix_sql("edges")}) GROUP BY from_state
"""

TRANSITION_MATRIX_BY_HORIZON = f"""{WITH},
pairs AS (
    SELECT CAST(date_diff('month', a.reporting_date, b.reporting_date) AS INT) AS horizon_months,
        a.risk_state AS from_state, b.risk_state AS to_state
    FROM standing a JOIN standing b USING (loan_id) WHERE horizon_months IN (1, 3, 12)
)
{_transition_matrix_sql("pairs", "horizon_months,")}
"""

TRANSITION_MATRIX_BY_CREDIT_BAND = (
    f"{WITH} {_transition_matrix_sql('edges', 'credit_score_band,')}"
)

SERVICER_ROLL_RATES = f"""{WITH},
pairs AS (
    SELECT a.servicer_name, a.reporting_month AS from_month, a.ead,
        a.current_loan_delinquency AS was, b.current_loan_delinquency AS now
    FROM {_consecutive_month_join_sql("standing")} WHERE was >= 0 AND now >= 0
)
SELECT servicer_name, from_month, count(*) AS loan_count, sum(ead) AS total_ead,
    sum(ead * CAST(now > was AS INT)) / nullif(sum(ead), 0) AS roll_rate,
    sum(ead * CAST(now = 0 AS INT)) FILTER (was > 0) / nullif(sum(ead) FILTER (was > 0), 0)
        AS cure_rate
FROM pairs GROUP BY ALL
"""

PD_BAND_MIGRATION = f"""{WITH},
ratings AS (SELECT loan_id, reporting_date, pd_band, ead FROM scored_standing)
SELECT a.pd_band AS from_band, b.pd_band AS to_band, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.pd_band) AS transition_probability,
    sum(a.ead) AS total_ead
FROM {_consecutive_month_join_sql("ratings")} GROUP BY a.pd_band, b.pd_band
"""

MIGRATION_BACKTEST = f"""{WITH},
pairs AS (
    SELECT b.reporting_month AS to_month, a.risk_state AS from_state, b.risk_state AS to_state
    FROM {_consecutive_month_join_sql("standing")}
),
shares AS (
    SELECT from_state, state, avg(CAST(to_state = state AS INT)) AS share
    FROM pairs, states WHERE to_month <= '2025-06' GROUP BY ALL
)
SELECT to_month, state AS to_state, count(*) FILTER (pairs.to_state = state) AS actual_loans,
    sum(coalesce(share, CAST(from_state = state AS DOUBLE))) AS predicted_loans
FROM pairs CROSS JOIN states LEFT JOIN shares USING (from_state, state)
WHERE to_month > '2025-06' GROUP BY to_month, state
"""

REFRESH_TRANSITION_COUNTS = f"""{WITH},
before AS (SELECT {_EDGE_COLUMNS}, true AS was FROM edges),
after AS (SELECT {_EDGE_COLUMNS}, true AS now FROM ({edges("merged")}))
SELECT from_state, to_state, count(was) AS count_before,
    count(*) FILTER (now IS NULL) AS retracted_count, count(*) FILTER (was IS NULL) AS added_count,
    count(now) AS count_after,
    count(now) / nullif(sum(count(now)) OVER (PARTITION BY from_state), 0) AS transition_probability
FROM before FULL JOIN after USING ({_EDGE_COLUMNS}) GROUP BY from_state, to_state
"""

DELINQUENCY_SPELLS = f"""{WITH},
behind AS (
    SELECT loan_id, reporting_date, current_loan_delinquency
    FROM standing WHERE current_loan_delinquency >= 1
),
starts AS (
    SELECT loan_id, reporting_date AS start FROM behind
    EXCEPT SELECT loan_id, CAST(reporting_date + INTERVAL 1 MONTH AS DATE) FROM behind
),
spells AS (
    SELECT b.loan_id, start, max(reporting_date) AS finish, CAST(count(*) AS INT) AS spell_months,
        max(current_loan_delinquency) AS worst_delinquency
    FROM behind b ASOF JOIN starts s ON b.loan_id = s.loan_id AND reporting_date >= start
    GROUP BY ALL
)
SELECT s.loan_id,
    CAST(row_number() OVER (PARTITION BY s.loan_id ORDER BY start) AS INT) AS spell_number,
    strftime(start, '%Y-%m') AS start_month, strftime(finish, '%Y-%m') AS end_month,
    spell_months, worst_delinquency,
    CASE WHEN next.current_loan_delinquency = 0 THEN 'cured'
        WHEN finish = latest.reporting_date THEN 'open' ELSE 'unknown' END AS outcome
FROM spells s JOIN latest USING (loan_id)
LEFT JOIN standing next
    ON next.loan_id = s.loan_id AND next.reporting_date = finish + INTERVAL 1 MONTH
"""

VINTAGE_DELINQUENCY_CURVES = f"""{WITH},
aged AS (FROM standing WHERE loan_age >= 0),
loans AS (
    SELECT loan_id,
        CAST(last(year({as_month("origination_date")}) ORDER BY reporting_date) AS INT)
            AS vintage_year,
        list(loan_age) AS ages, min(loan_age) FILTER (is_seriously_delinquent = 1) AS serious_age
    FROM aged GROUP BY loan_id
),
points AS (SELECT DISTINCT vintage_year, unnest(ages) AS loan_age FROM loans)
SELECT vintage_year, loan_age, count(*) AS vintage_loans,
    count(*) FILTER (list_contains(ages, loan_age)) AS observed_loans,
    count(*) FILTER (serious_age <= loan_age) AS ever_serious_loans,
    ever_serious_loans / vintage_loans AS cumulative_rate
FROM points JOIN loans USING (vintage_year) GROUP BY vintage_year, loan_age
"""

DELINQUENCY_SURVIVAL = f"""{WITH},
loans AS (
    SELECT first(credit_score_band ORDER BY reporting_date) AS credit_score_band,
        first(loan_age ORDER BY reporting_date) AS entry_age,
        first(loan_age ORDER BY reporting_date) FILTER (is_seriously_delinquent = 1) AS default_age,
        coalesce(default_age, last(loan_age ORDER BY reporting_date)) AS exit_age
    FROM standing WHERE loan_age IS NOT NULL GROUP BY loan_id HAVING exit_age > entry_age
),
points AS (SELECT DISTINCT credit_score_band, default_age AS loan_age FROM loans),
hazards AS (
    SELECT credit_score_band, loan_age, count(*) AS loans_at_risk,
        count(*) FILTER (default_age = loan_age) AS default_count,
        default_count / loans_at_risk AS hazard
    FROM points JOIN loans USING (credit_score_band)
    WHERE entry_age < loan_age AND exit_age >= loan_age GROUP BY credit_score_band, loan_age
)
SELECT *, product(1 - hazard) OVER (PARTITION BY credit_score_band ORDER BY loan_age) AS survival
FROM hazards
"""

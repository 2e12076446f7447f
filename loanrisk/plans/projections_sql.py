"""DuckDB reference queries for the projections, iterating the Markov chain with recursive CTEs."""

from loanrisk.plans.shared_sql import WITH, label


def _transition_steps_cte(segment: str = "''", absorbing: bool = False) -> str:
    """Build the ``steps`` CTE: all 25 one-month transition probabilities for each segment."""
    segments_sql = (
        "SELECT ''" if segment == "''" else f"SELECT DISTINCT {segment} FROM edges"
    )
    return f"""
    observed AS (
        SELECT {segment} AS segment, from_state AS origin, state AS target,
            avg(CAST(to_state = state AS INT)) AS share
        FROM edges, states WHERE NOT ({absorbing} AND from_state = '90+ DPD') GROUP BY ALL
    ),
    steps AS MATERIALIZED (
        SELECT segment, origin, target, coalesce(share, CAST(origin = target AS DOUBLE)) AS chance
        FROM ({segments_sql}) s(segment) CROSS JOIN states a(origin) CROSS JOIN states b(target)
        LEFT JOIN observed USING (segment, origin, target)
    )"""


def _default_probability_cte(horizon_months: int) -> str:
    """Build the ``reach`` CTE: the probability of being in default after n steps from each state."""
    return f"""
    reach(segment, state, n, cumulative_pd) AS (
        SELECT DISTINCT segment, origin, 0, CAST(origin = '90+ DPD' AS DOUBLE) FROM steps
        UNION ALL
        SELECT steps.segment, origin, n + 1, sum(chance * cumulative_pd)
        FROM steps JOIN reach ON reach.segment = steps.segment AND state = target
        WHERE n < {horizon_months} GROUP BY ALL
    )"""


PROJECT_PORTFOLIO_STATES = f"""{WITH}, {_transition_steps_cte()},
holdings(months_ahead, risk_state, expected_loans, expected_ead) AS (
    SELECT 0, state, CAST(count(ead) AS DOUBLE), coalesce(sum(ead), 0)
    FROM states LEFT JOIN latest ON risk_state = state GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_loans * chance), sum(expected_ead * chance)
    FROM holdings JOIN steps ON origin = risk_state WHERE months_ahead < 24 GROUP BY ALL
)
FROM holdings
"""

PROJECT_NEW_LOAN_STATES = f"""{WITH}, {_transition_steps_cte()},
entrants AS MATERIALIZED (
    SELECT date_trunc('month', event_timestamp) AS month, count(*) AS loans, sum(ead) AS ead
    FROM new_loans GROUP BY ALL
),
cohorts(month, state, loans, ead) AS (
    SELECT CAST(month AS TIMESTAMP), 'Current', CAST(loans AS DOUBLE), ead FROM entrants
    UNION ALL
    SELECT month + INTERVAL 1 MONTH, target, sum(loans * chance), sum(ead * chance)
    FROM cohorts JOIN steps ON origin = state
    WHERE month < (SELECT max(month) + INTERVAL 12 MONTH FROM entrants) GROUP BY ALL
)
SELECT {label("month")} AS projection_month, states.state AS risk_state,
    coalesce(sum(loans) FILTER (cohorts.state = states.state), 0) AS expected_loans,
    coalesce(sum(ead) FILTER (cohorts.state = states.state), 0) AS expected_ead
FROM cohorts, states GROUP BY ALL
"""

DEFAULT_TERM_STRUCTURE = f"""{WITH}, {_transition_steps_cte("credit_score_band", absorbing=True)}, {_default_probability_cte(60)}
SELECT segment AS credit_score_band, state AS start_state, n AS months_ahead, cumulative_pd
FROM reach WHERE n > 0 AND state <> '90+ DPD'
"""

MIGRATION_EXPECTED_LOSS = f"""{WITH}, {_transition_steps_cte(absorbing=True)}, {_default_probability_cte(36)}
SELECT loan_id, risk_state, n AS horizon_months, cumulative_pd AS horizon_pd, lgd, ead,
    cumulative_pd * lgd * ead AS expected_loss
FROM latest JOIN reach
    ON state = risk_state AND n = greatest(0, least(36, coalesce(remaining_months_to_maturity, 36)))
"""

PORTFOLIO_RUNOFF = f"""{WITH},
speed AS (
    SELECT coalesce(sum(a.ead) FILTER (b.ead = 0) / sum(a.ead), 0) AS s
    FROM standing a JOIN standing b
        ON a.loan_id = b.loan_id AND b.reporting_date = a.reporting_date + INTERVAL 1 MONTH
    WHERE a.ead > 0 AND a.risk_state <> '90+ DPD'
),
loans AS (
    SELECT ead, greatest(coalesce(remaining_months_to_maturity, original_loan_term, 360), 1) AS n,
        greatest(coalesce(current_interest_rate, original_interest_rate, 0), 0) / 1200 AS r
    FROM latest WHERE ead > 0
),
flows AS (
    SELECT k, r, s, ead * pow(1 - s, k - 1) AS scale, pow(1 + r, n) AS growth,
        scale * if(r > 0, (growth - pow(1 + r, k - 1)) / (growth - 1), (n - k + 1) / n) AS opening,
        scale * if(r > 0, (growth - pow(1 + r, k)) / (growth - 1), (n - k) / n) AS remaining
    FROM speed, loans, generate_series(1, n) payments(k)
)
SELECT CAST(k AS INT) AS months_ahead, sum(opening) AS opening_ead, sum(opening * r) AS interest,
    sum(opening - remaining) AS scheduled_principal, sum(remaining * s) AS payoff_ead,
    sum(remaining * (1 - s)) AS closing_ead
FROM flows GROUP BY k
"""

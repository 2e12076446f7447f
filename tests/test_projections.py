"""Tests for the long-run mix and multi-period stress projection against reference calculations."""

import numpy as np
import pytest

from loanrisk.functions.bands import RISK_STATES
from loanrisk.plans import projections
from loanrisk.plans.shared_sql import scored_rows_sql, stressed_rows_sql
from tests.compare import query
from tests.tables import make_arrival, make_loan_history, write_inputs

CURRENT = RISK_STATES.index("Current")
DEFAULTED = RISK_STATES.index("90+ DPD")
DELINQUENCY_DEPTH = np.array([0, 1, 2, 3, 0])

OPEN_LOAN_TRANSITIONS_SQL = """
SELECT a.credit_score_band, a.risk_state, b.risk_state, a.ead, b.ead
FROM standing a JOIN standing b
    ON a.loan_id = b.loan_id AND b.reporting_date = a.reporting_date + INTERVAL 1 MONTH
WHERE a.ead > 0 AND a.risk_state <> '90+ DPD'
"""
STRESSED_BOOK_SQL = f""",
book AS (FROM scored_latest UNION ALL BY NAME {scored_rows_sql("new_loans")})
SELECT scenario,
    CASE WHEN borrower_credit_score >= 0 THEN ['Poor', 'Fair', 'Good', 'Very Good', 'Excellent']
        [1 + len([1 FOR cut IN [620, 680, 720, 760] IF borrower_credit_score >= cut])]
        ELSE 'Missing' END,
    risk_state, 12 * year(event_timestamp) + month(event_timestamp),
    [1, ead, ead * lgd, ead * stressed_lgd], ln(stressed_pd / (1 - stressed_pd) * (1 - pd) / pd)
FROM ({stressed_rows_sql("book")}) WHERE ead > 0
"""


def estimate_transition_matrix(state_pairs) -> np.ndarray:
    counts = np.zeros((5, 5))
    for from_state, to_state in state_pairs:
        counts[RISK_STATES.index(from_state), RISK_STATES.index(to_state)] += 1
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def long_run_shares(spark, input_dir) -> list[float]:
    mix = {
        row.risk_state: row
        for row in projections.long_run_state_mix(spark, input_dir).collect()
    }
    return [mix[state].long_run_share for state in RISK_STATES]


@pytest.mark.parametrize(
    ("loans", "expected"),
    [
        pytest.param([[0, 1, 0, 1]], [1 / 2, 1 / 2, 0, 0, 0], id="cycle of two"),
        pytest.param([[0, 1, 2, 0]], [1 / 3, 1 / 3, 1 / 3, 0, 0], id="cycle of three"),
        pytest.param([[0, 0, 3], [0]], [0, 0, 0, 1, 0], id="one trap"),
        pytest.param(
            [[1, 3], [1, None], [1], [0]], [1 / 4, 0, 0, 3 / 8, 3 / 8], id="three traps"
        ),
    ],
)
def test_long_run_mix_handles_periodic_and_absorbing_chains(
    spark, tmp_path, loans, expected
):
    rows = [
        row
        for n, statuses in enumerate(loans)
        for row in make_loan_history(str(n), statuses, 100 * n)
    ]
    shares = long_run_shares(spark, write_inputs(tmp_path, loan_months=rows))
    assert shares == pytest.approx(expected, rel=1e-12, abs=0)


def test_long_run_mix_matches_high_power_of_transition_matrix(spark, odd_dir):
    matrix = estimate_transition_matrix(
        query(odd_dir, "SELECT from_state, to_state FROM edges")
    )
    steady_state = np.linalg.matrix_power(matrix, 2_000)[CURRENT]
    assert long_run_shares(spark, odd_dir) == pytest.approx(steady_state, rel=1e-9)


def project_segment(loans, transitions, feed_months, horizon_months, ramp_months):
    """Yield holdings, monthly inflow and cumulative loss for each month, starting at month 0."""
    holdings = np.zeros((4, 5))
    inflow = np.zeros(4)
    cumulative_loss = 0.0
    for state, amounts, _ in loans:
        if state is None:
            inflow += np.array(amounts) / feed_months
        else:
            holdings[:, RISK_STATES.index(state)] += amounts
    log_odds_shift = np.mean([loan[2] for loan in loans])
    ead_before, ead_after = np.array([row[2:] for row in transitions]).T
    retention = np.array(
        [
            np.mean(ead_after > 0),
            *[np.clip(ead_after.sum() / ead_before.sum(), 0, 1)] * 3,
        ]
    )

    for month in range(1, horizon_months + 2):
        yield holdings, inflow, cumulative_loss
        severity = min(month / ramp_months, 1)
        is_downgrade = DELINQUENCY_DEPTH[None, :] > DELINQUENCY_DEPTH[:, None]
        weights = estimate_transition_matrix(row[:2] for row in transitions) * np.exp(
            is_downgrade * severity * log_odds_shift
        )
        next_holdings = holdings @ (weights / weights.sum(axis=1, keepdims=True))
        base_loss, stressed_loss = (next_holdings - holdings)[2:, DEFAULTED]
        cumulative_loss += (1 - severity) * base_loss + severity * stressed_loss
        holdings = np.where(
            np.arange(5) == DEFAULTED, next_holdings, next_holdings * retention[:, None]
        )
        holdings[:, CURRENT] += inflow


def test_new_loan_projection_handles_max_timestamp(spark, tmp_path):
    arrivals = [
        make_arrival(1, "b", "2025-04-01 09:00:00"),
        make_arrival(2, "c", "9999-12-31 23:59:59"),
    ]
    source = write_inputs(
        tmp_path,
        loan_months=make_loan_history("a", [0, 1, 2, 0]),
        loan_arrivals=arrivals,
    )
    projection = projections.project_new_loan_states(spark, source).toPandas()
    assert len(projection) == 5 * (12 * (10_000 - 2025) + 9)
    # Loans cycle through three states, so a loan that is current in April is current every October.
    states_by_month = (
        projection[projection.expected_loans > 0]
        .groupby("projection_month")
        .risk_state.agg(set)
    )
    assert states_by_month["5000-10"] == {"Current"} and states_by_month["9999-11"] == {
        "30 DPD"
    }
    assert states_by_month["10000-12"] == {"Current", "60 DPD"}

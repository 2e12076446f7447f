"""Tests for the stress report, reverse stress testing, stress model training and tail losses."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from loanrisk.stress.tail import compute_tail_losses
from tests.compare import query
from tests.tables import make_record, write_inputs


def write_single_loan_inputs(input_dir, unemployment_weight, **fields):
    """Write inputs for one loan with a PD of 0.5 at 4% unemployment and an LGD of 0.3."""
    return write_inputs(
        input_dir,
        loan_months=[make_record(1, "a", "012025", **fields)],
        pd_model_terms=[
            ("intercept", "", -4 * unemployment_weight, 0.0),
            ("unemployment_rate", "", unemployment_weight, 4.0),
        ],
        stress_scenarios=[("baseline", 1, 0, 0, 1, 0), ("adverse", 1, 0, 1, 1, 0)],
    )


def exact_loss_distribution(loan_groups) -> np.ndarray:
    """Return the probability of each integer loss for groups of (loan count, PD, loss amount)."""
    support_size = sum(count * amount for count, _, amount in loan_groups) + 1
    roots_of_unity = np.exp(-2j * np.pi * np.fft.rfftfreq(support_size))
    normal = NormalDist()
    spectrum = 0
    for factor in np.arange(-6, 6, 0.02):
        weighted_spectrum = normal.pdf(factor) * 0.02
        for count, pd, amount in loan_groups:
            conditional_pd = normal.cdf(
                (normal.inv_cdf(pd) - 0.15**0.5 * factor) / 0.85**0.5
            )
            weighted_spectrum = (
                weighted_spectrum
                * (1 - conditional_pd + conditional_pd * roots_of_unity**amount)
                ** count
            )
        spectrum = spectrum + weighted_spectrum
    return np.fft.irfft(spectrum, support_size)


def test_tail_losses_match_exact_distribution(spark):
    portfolios = {
        "one safe loan": [(1, 0.0005, 10)],
        "one risky loan": [(1, 0.5, 10)],
        "all but lost": [(5, 0.999, 3), (2, 0.8, 7)],
        "rare defaults": [(300, 0.0002, 4)],
        "one giant": [(400, 0.02, 1), (1, 0.003, 60)],
        "mixed": [(30, 0.01, 9), (20, 0.2, 2), (10, 0.6, 5)],
        "large": [(3000, 0.01, 1), (1000, 0.08, 3)],
    }
    rows = [
        (name, math.log(pd / (1 - pd)), 0.5, 2.0 * amount, pd * amount)
        for name, loan_groups in portfolios.items()
        for count, pd, amount in [*loan_groups, (1, 0.5, 0), (1, 0.5, -4)]
        for _ in range(count)
    ]
    stressed_df = spark.createDataFrame(
        rows, ["scenario", "log_odds", "lgd", "ead", "expected_loss"]
    )
    tail_losses = {row[:2]: row for row in compute_tail_losses(stressed_df).collect()}
    assert len(tail_losses) == 3 * len(portfolios)
    for name, loan_groups in portfolios.items():
        loss_cdf = np.cumsum(exact_loss_distribution(loan_groups))
        tolerance = {"rel": 0.02, "abs": max(amount for *_, amount in loan_groups)}
        for confidence_per_mille in (950, 990, 999):
            row = tail_losses[name, confidence_per_mille]
            tail_probs = np.diff(
                np.maximum(loss_cdf - confidence_per_mille / 1000, 0), prepend=0
            )
            assert row.loan_count == sum(count for count, *_ in loan_groups)
            assert row.total_expected_loss == pytest.approx(
                sum(map(math.prod, loan_groups))
            )
            assert row.value_at_risk == pytest.approx(
                np.argmax(tail_probs > 0), **tolerance
            )
            shortfall = tail_probs @ np.arange(len(tail_probs)) / tail_probs.sum()
            assert row.expected_shortfall == pytest.approx(shortfall, **tolerance)

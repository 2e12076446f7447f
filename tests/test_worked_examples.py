"""Tests that compare reports on small portfolios with hand-calculated results."""

import math
from datetime import date

import pytest

from loanrisk.plans import catalog
from tests.compare import assert_same_rows
from tests.tables import (
    make_arrival,
    make_loan_history,
    make_loan_line,
    make_line_rows,
    make_record,
    write_inputs,
)

APRIL = "2025-04-01 09:00:00"
JUNE = "2025-06-01 09:00:00"
# A current loan is equally likely to stay current or become delinquent; a delinquent loan defaults.
MARKOV_CHAIN_RECORDS = [
    *make_loan_history("a", [0, 0, 1, 3], current_actual_upb=100.0),
    *make_loan_history(
        "b", [0], 10, current_actual_upb=800.0, remaining_months_to_maturity=3
    ),
]
# Default odds are 1:19 (1:4 for channel 'B'). One point of unemployment raises 1:19 to 1:9.
MODEL_TABLES = {
    "pd_model_terms": [
        ("intercept", "", -math.log(19), 0.0),
        ("channel", "B", math.log(19 / 4), 0.0),
        ("unemployment_rate", "", math.log(19 / 9), 0.0),
    ],
    "stress_scenarios": [("adverse", 0.5, 0, 1, 1, 0)],
}


@pytest.fixture
def check(spark, tmp_path):
    def assert_report_matches(report_name, expected, filter_expr="true", **tables):
        result_df = catalog()[report_name](spark, write_inputs(tmp_path, **tables))
        assert_same_rows(result_df.filter(filter_expr).collect(), expected)

    return assert_report_matches


def make_record_with_balance(
    record_id, loan_id, period, balance, months_delinquent=0, **fields
):
    return make_record(
        record_id,
        loan_id,
        period,
        months_delinquent,
        current_actual_upb=balance,
        **fields,
    )


def make_history_with_ages(loan_id, first_record_id, first_age, statuses, **fields):
    rows = make_loan_history(loan_id, statuses, first_record_id, **fields)
    return [row | {"loan_age": age} for age, row in enumerate(rows, first_age)]


def test_cast_rejects(check):
    lines = make_line_rows(
        [
            *(make_loan_line(dti=text) for text in ("30", "", "x", "N/A", "x", "N/A")),
            " ",
        ]
    )
    expected = [("delivery.csv", "dti", 1, 1, 4, "N/A")]
    check("cast_rejects", expected, "field_name = 'dti'", loan_file_lines=lines)


def test_dedupe_loan_months(check):
    original = make_record_with_balance(1, "a", "012025", 5.0, 2)
    corrected = make_record_with_balance(7, "a", "012025", None, None)
    rows = [
        corrected,
        original,
        original,
        make_record(8, "a", "132025"),
        make_record(9, None, "012025"),
    ]
    expected = [("a", "2025-01", 7, "First Servicer", None, None, 3, 2)]
    check("dedupe_loan_months", expected, loan_months=rows)


def test_panel_integrity_audit(check):
    superseded = make_record(1, "a", "012025", servicer_name="Old")
    rows = [
        superseded,
        superseded,
        make_record(
            2, "a", "012025", servicer_name=None, delivered_on=date(2025, 3, 1)
        ),
        make_record(
            3, "a", "032025", servicer_name=None, delivered_on=date(2025, 4, 30)
        ),
        make_record(4, "a", "", servicer_name="Old"),
    ]
    expected = [("Old", 3, 1, 1, 1, 0, 0, 0), (None, 2, 0, 0, 0, 2, 1, 1)]
    check("panel_integrity_audit", expected, loan_months=rows)


def test_macro_growth(check):
    gdp_by_month = {
        "2024-01": "90",
        "2024-03": " 110 ",
        "2024-04": "125",
        "2024-10": ".",
    }
    gdp_by_month["2025-01"] = "150"
    expected = [
        ("GDP", "2024-Q1", 100.0, None, None),
        ("GDP", "2024-Q2", 125.0, 0.25, None),
        ("GDP", "2025-Q1", 150.0, None, 0.5),
    ]
    rows = [("GDP", f"{month}-01", value) for month, value in gdp_by_month.items()]
    check("macro_growth", expected, macro_observations=rows)


def test_risk_layer_delinquency(check):
    rows = [
        *make_loan_history("a", [0, 3]),
        make_record(3, "a", "032025", None, dti=None),
        make_record(4, None, "", 5),
    ]
    expected = [
        ("All", "All", "All", 4, 1, 0.5),
        ("All", "All", "21-35", 3, 1, 2 / 3),
        ("All", "All", "Missing", 1, 1, 0.0),
    ]
    dti_rollup_filter = "credit_score_band = 'All' AND ltv_band = 'All'"
    check("risk_layer_delinquency", expected, dti_rollup_filter, loan_months=rows)


@pytest.mark.parametrize("rules_per_pass", [50_000, 1_500])
def test_thousands_of_custom_bands(check, monkeypatch, rules_per_pass):
    monkeypatch.setattr(
        "loanrisk.operators.custom_bands.RULES_PER_PASS", rules_per_pass
    )
    rules = [
        (n, "s", "current_actual_upb", "", n, n + 2.0, "right") for n in range(2_500)
    ]
    rows = [
        make_record_with_balance(1, "a", "012025", 7.0, 3),
        make_record_with_balance(2, "b", "012025", 7.5),
    ]
    expected = [
        (5, "s", "", 1, 7.0, 1.0),
        (6, "s", "", 2, 14.5, 0.5),
        (7, "s", "", 1, 7.5, 0.0),
    ]
    check(
        "custom_band_exposure",
        expected,
        "loan_records > 0",
        loan_months=rows,
        band_rules=rules,
    )


def test_exposure_concentration(check):
    balances = {
        "OH": 50.0,
        "CA": 10.0,
        "TX": 10.0,
        "NY": 10.0,
        "WA": 10.0,
        None: 10.0,
        "FL": -9.0,
    }
    rows = [
        make_record_with_balance(n, str(n), "012025", balance, property_state=state)
        for n, (state, balance) in enumerate(balances.items())
    ]
    expected = [
        ("2025-01", "property_state", 6, 100.0, 0.5, 0.9, 0.3),
        ("2025-01", "seller_name", 1, 100.0, 1.0, 1.0, 1.0),
        ("2025-01", "servicer_name", 1, 100.0, 1.0, 1.0, 1.0),
    ]
    check("exposure_concentration", expected, loan_months=rows)


def test_balance_rollforward(check):
    rows = [
        make_record_with_balance(1, "stays", "012025", 100.0),
        make_record_with_balance(2, "stays", "022025", 90.0),
        make_record_with_balance(3, "returns", "012025", 20.0),
        make_record_with_balance(4, "returns", "032025", 15.0),
    ]
    expected = [
        ("2025-01", 0.0, 2, 120.0, 0, 0.0, 0.0, 120.0),
        ("2025-02", 120.0, 0, 0.0, 1, 20.0, -10.0, 90.0),
        ("2025-03", 90.0, 1, 15.0, 1, 90.0, 0.0, 15.0),
    ]
    check("balance_rollforward", expected, loan_months=rows)


PAYOFF_RECORDS = [
    make_record_with_balance(1, "repaid", "012025", 100.0),
    make_record_with_balance(2, "repaid", "022025", 0.0),
    make_record_with_balance(3, "written off", "012025", 500.0, 4),
    make_record_with_balance(4, "written off", "022025", 0.0, 5),
    make_record_with_balance(5, "open", "012025", 300.0),
    make_record_with_balance(
        6,
        "open",
        "022025",
        210.0,
        current_interest_rate=120.0,
        remaining_months_to_maturity=2,
    ),
]


def test_payoff_speeds(check):
    market_rates = [("MORTGAGE30US", "2024-12-05", "7")]
    expected = [("2025-01", "-2 to -1", 2, 400.0, 1, 100.0, 0.25, 1 - 0.75**12)]
    check(
        "payoff_speeds",
        expected,
        loan_months=PAYOFF_RECORDS,
        macro_observations=market_rates,
    )


def test_portfolio_runoff(check):
    # Two payments of 121 amortize 210 at 10% a month; 25% of the balance prepays after the first.
    expected = [(1, 210.0, 21.0, 100.0, 27.5, 82.5), (2, 82.5, 8.25, 82.5, 0.0, 0.0)]
    check("portfolio_runoff", expected, loan_months=PAYOFF_RECORDS)


def test_lgd_backtest(check):
    closures = [
        (1, "a", "", "write_off", 100.0, 90.0),
        (2, "a", None, "write_off", 100.0, 45.0),
        (3, "b", "012025", "write_off", 100.0, None),
        (4, "unknown", "012025", "write_off", 0.0, 5.0),
        (5, "revised", "012025", "write_off", 100.0, 5.0),
        (6, "revised", "012025", "payoff", 100.0, 0.0),
    ]
    expected = [
        ("61-80", 0.3, 0.4, 2, 1, 100.0, 45.0, 0.45),
        ("Missing", 0.35, 0.45, 1, 0, 0.0, 0.0, None),
    ]
    check(
        "lgd_backtest",
        expected,
        loan_months=MARKOV_CHAIN_RECORDS,
        loan_closures=closures,
    )


def test_servicer_roll_rates(check):
    rows = [
        *make_loan_history("worsens", [0, 1], 1, current_actual_upb=10.0),
        *make_loan_history("cures", [2, 0], 11, current_actual_upb=30.0),
        *make_loan_history("improves", [2, 1], 21, current_actual_upb=60.0),
        *make_loan_history("unknown", [0, None], 31),
        *make_loan_history("gap", [0, "-", 1], 41),
    ]
    expected = [("First Servicer", "2025-01", 3, 100.0, 0.1, 1 / 3)]
    check("servicer_roll_rates", expected, loan_months=rows)


def test_migration_backtest(check):
    holdout_rows = [
        *make_loan_history("c", ["-"] * 5 + [0, 0], 20),
        *make_loan_history("d", ["-"] * 5 + [2, 0], 40),
    ]
    expected = [
        ("2025-07", "Current", 2, 0.5),
        ("2025-07", "30 DPD", 0, 0.5),
        ("2025-07", "60 DPD", 0, 1.0),
        ("2025-07", "90+ DPD", 0, 0.0),
        ("2025-07", "Missing", 0, 0.0),
    ]
    check(
        "migration_backtest", expected, loan_months=MARKOV_CHAIN_RECORDS + holdout_rows
    )


def test_vintage_delinquency_curves(check):
    rows = [
        *make_history_with_ages("cures", 1, 0, [0, 3, 0]),
        *make_history_with_ages("young", 11, -1, [3, 0]),
    ]
    rows += make_history_with_ages("undated", 21, 0, [3], origination_date="")
    expected = [
        (2023, 0, 2, 2, 0, 0.0),
        (2023, 1, 2, 1, 1, 0.5),
        (2023, 2, 2, 1, 1, 0.5),
    ]
    check("vintage_delinquency_curves", expected, loan_months=rows)


def test_delinquency_survival(check):
    rows = [
        *make_history_with_ages("early", 1, 0, [0, 3]),
        *make_history_with_ages("leaves", 11, 0, [0, 0]),
        *make_history_with_ages("late", 21, 0, [0, 0, 0, 3]),
        *make_history_with_ages("joins", 31, 1, [0, 0, 0]),
        *make_history_with_ages("already serious", 41, 0, [3, 4]),
    ]
    expected = [
        ("Very Good", 1, 3, 1, 1 / 3, 2 / 3),
        ("Very Good", 3, 2, 1, 1 / 2, 1 / 3),
    ]
    check("delinquency_survival", expected, loan_months=rows)


def test_project_portfolio_states(check):
    expected = [
        (2, "Current", 0.25, 200.0),
        (2, "30 DPD", 0.25, 200.0),
        (2, "90+ DPD", 1.5, 500.0),
    ]
    nonempty_states_filter = "months_ahead = 2 AND expected_loans > 0"
    check(
        "project_portfolio_states",
        expected,
        nonempty_states_filter,
        loan_months=MARKOV_CHAIN_RECORDS,
    )


def test_project_new_loan_states(check):
    arrivals = [
        make_arrival(1, "new", APRIL, current_actual_upb=80.0),
        make_arrival(2, "new", JUNE),
        make_arrival(3, "newer", JUNE, current_actual_upb=5.0),
        make_arrival(4, "a", APRIL),
    ]
    expected = [
        ("2025-06", "Current", 1.25, 25.0),
        ("2025-06", "30 DPD", 0.25, 20.0),
        ("2025-06", "90+ DPD", 0.5, 40.0),
    ]
    nonempty_states_filter = "projection_month = '2025-06' AND expected_loans > 0"
    check(
        "project_new_loan_states",
        expected,
        nonempty_states_filter,
        loan_months=MARKOV_CHAIN_RECORDS,
        loan_arrivals=arrivals,
    )


def test_default_term_structure(check):
    expected = [
        ("Very Good", "Current", n, pd)
        for n, pd in enumerate([0.0, 0.5, 0.75], start=1)
    ]
    short_horizon_filter = "start_state = 'Current' AND months_ahead <= 3"
    check(
        "default_term_structure",
        expected,
        short_horizon_filter,
        loan_months=MARKOV_CHAIN_RECORDS,
    )


def test_migration_expected_loss(check):
    expected = [
        ("a", "90+ DPD", 36, 1.0, 0.3, 100.0, 30.0),
        ("b", "Current", 3, 0.75, 0.3, 800.0, 180.0),
    ]
    check("migration_expected_loss", expected, loan_months=MARKOV_CHAIN_RECORDS)


def test_arrival_population_drift(check):
    rows = make_loan_history("a", [0]) + make_loan_history("b", [0], 2, channel="B")
    arrivals = [
        make_arrival(n, str(n), APRIL, channel=code) for n, code in enumerate("RBBB")
    ]
    stability_index = 0.25 * math.log(3)
    expected = [
        ("2025-04", "C: 3%-7%", 1, 0.25, 0.5, stability_index),
        ("2025-04", "E: 15%+", 3, 0.75, 0.5, stability_index),
    ]
    tables = {"loan_months": rows, "loan_arrivals": arrivals, **MODEL_TABLES}
    check("arrival_population_drift", expected, "arrival_count > 0", **tables)


def test_arrival_band_audit(check):
    ltv_mismatch = make_arrival(1, "a", APRIL, original_ltv=80.5)
    arrivals = [
        ltv_mismatch,
        ltv_mismatch,
        make_arrival(2, "b", APRIL, dti_band=None),
        make_arrival(3, "c", APRIL),
    ]
    expected = [
        ("ltv_band", "61-80", "81-90", 2, 400_000.0),
        ("dti_band", None, "21-35", 1, 200_000.0),
    ]
    check("arrival_band_audit", expected, loan_arrivals=arrivals)

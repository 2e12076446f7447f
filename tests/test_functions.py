"""Boundary-value tests for bands, risk states, loss factors and parsers."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanrisk.functions import bands, loss, months, parsing
from tests.compare import evaluate
from tests.tables import make_dataframe, make_record

BAND_CASES = {
    "credit score": (
        bands.CREDIT_SCORE_BANDS,
        {
            "Missing": [None, -1],
            "Poor": [0, 619],
            "Fair": [620, 679],
            "Good": [680, 719],
            "Very Good": [720, 759],
            "Excellent": [760, 9999],
        },
    ),
    "ltv": (
        bands.LTV_BANDS,
        {
            "Missing": [None],
            "<=60": [-1, 60],
            "61-80": [60.5, 80],
            "81-90": [80.5, 90],
            "91-97": [90.5, 97],
            ">97": [97.5],
        },
    ),
    "dti": (
        bands.DTI_BANDS,
        {
            "Missing": [None],
            "<=20": [-3, 20],
            "21-35": [20.5, 35],
            "36-45": [35.5, 45],
            "46+": [45.5],
        },
    ),
    "age": (
        bands.LOAN_AGE_BANDS,
        {
            "Missing": [None],
            "0-12 months": [-1, 12],
            "13-36 months": [13, 36],
            "37-60 months": [37, 60],
            "60+ months": [61],
        },
    ),
    "balance": (
        bands.UPB_BANDS,
        {
            "Missing": [None],
            "<100K": [-5, 99_999.99],
            "100K-249K": [100_000, 249_999.99],
            "250K-499K": [250_000, 499_999.99],
            "500K+": [500_000],
        },
    ),
    "pd": (
        bands.PD_BANDS,
        {
            "A: <1%": [0, 0.0099],
            "B: 1%-3%": [0.01, 0.0299],
            "C: 3%-7%": [0.03, 0.0699],
            "D: 7%-15%": [0.07, 0.1499],
            "E: 15%+": [0.15, 1, None],
        },
    ),
    "pd with a band for unknown": (
        replace(bands.PD_BANDS, missing="Missing"),
        {"Missing": [None]},
    ),
    "loss given default": (
        loss.LGD_BY_LTV,
        {
            0.35: [None],
            0.2: [60],
            0.3: [60.5, 80],
            0.4: [80.5, 90],
            0.5: [90.5, 97],
            0.6: [97.5],
        },
    ),
}


def assert_maps(spark, expression, dtype, expected: dict):
    assert dict(zip(expected, evaluate(spark, expression, dtype, expected))) == expected


@pytest.mark.parametrize("case", BAND_CASES)
def test_band_boundaries(spark, case):
    band_table, values_by_label = BAND_CASES[case]
    expected = {
        value: label for label, values in values_by_label.items() for value in values
    }
    assert_maps(spark, band_table.band("value"), "double", expected)


def test_band_table_rejects_descending_bounds_and_invalid_closed_side():
    with pytest.raises(ValueError, match="must rise"):
        bands.BandTable({2: "b", 1: "a"}, "c", "left")
    with pytest.raises(ValueError, match="'left' or 'right'"):
        bands.BandTable({1: "a"}, "b", "both")


def test_negative_status_maps_to_90_plus_dpd_but_is_not_flagged_serious(spark):
    statuses = [None, -1, 0, 1, 2, 3, 40]
    states = ["Missing", "90+ DPD", "Current", "30 DPD", "60 DPD", "90+ DPD", "90+ DPD"]
    assert evaluate(spark, bands.risk_state("value"), "int", statuses) == states
    assert evaluate(
        spark, bands.serious_delinquency_flag("value"), "int", statuses
    ) == [0, 0, 0, 0, 0, 1, 1]


def test_only_exact_placeholders_normalize_to_missing(spark):
    expected = dict.fromkeys(["NA", "N/A", "Unknown", ""], "Missing")
    expected |= {code: code for code in ["unknown", "r", "R ", "Missing", None]}
    assert_maps(spark, bands.normalize_code("value"), "string", expected)
    null_as_missing_expr = bands.normalize_code("value", null_as_missing=True)
    assert_maps(spark, null_as_missing_expr, "string", expected | {None: "Missing"})


def test_exposure_falls_back_only_on_null(spark):
    balances = [(5.0, 9.0), (0.0, 9.0), (-2.0, 9.0), (None, 9.0), (None, None)]
    rows = [
        make_record(1, "1", "012025", current_actual_upb=current, original_upb=original)
        for current, original in balances
    ]
    exposures = make_dataframe(spark, "loan_months", rows).select(
        loss.exposure_at_default()
    )
    assert [row[0] for row in exposures.collect()] == [5.0, 0.0, -2.0, 9.0, 0.0]


@given(st.lists(st.floats(0, loss.STRESS_LGD_CAP), min_size=20))
def test_stressed_lgd_is_between_base_lgd_and_cap(spark, base_lgds):
    stressed_lgds = evaluate(spark, loss.stressed_lgd("value"), "double", base_lgds)
    for base, stressed in zip(base_lgds, stressed_lgds):
        assert base <= stressed <= loss.STRESS_LGD_CAP


# The malformed strings below are synthetic test data.
def test_parse_int(spark):
    expected = {"03": 3, " 1 ": 1, "+7": 7, "-2147483648": -(2**31)}
    invalid = ["2147483648", "XX", "7O5", "1.0", "1e2", "", " ", "\t4", "４", None]
    assert_maps(
        spark, parsing.parse_int("value"), "string", expected | dict.fromkeys(invalid)
    )


def test_parse_double(spark):
    expected = {"1.5E5": 150_000.0, " -2. ": -2.0, ".5": 0.5, "+7": 7.0}
    expected |= dict.fromkeys(
        ["80%", "1,000", "NaN", "Infinity", "1e999", "1d", "0x1", ".", ""]
    )
    assert_maps(spark, parsing.parse_double("value"), "string", expected)


@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20))
def test_parse_double_round_trips_finite_floats(spark, numbers):
    assert (
        evaluate(spark, parsing.parse_double("value"), "string", map(repr, numbers))
        == numbers
    )


def test_parse_date_and_timestamp(spark):
    dates = dict.fromkeys(["2025-02-29", "2025-3-01", "2025-03", "2025-03-01 ", ""])
    dates["2024-02-29"] = date(2024, 2, 29)
    assert_maps(spark, parsing.parse_date("value"), "string", dates)

    timestamps = dict.fromkeys(
        ["2025-04-01T09:00:00", "2025-04-01 24:00:00", "2025-04-01 23:59:60"]
    )
    timestamps["2025-03-09 02:30:00"] = datetime(2025, 3, 9, 2, 30)
    assert_maps(spark, parsing.parse_utc_timestamp("value"), "string", timestamps)


def test_period_parsing_and_formatting(spark):
    month = months.period_to_month("value")
    invalid = dict.fromkeys(
        ["132025", "002025", "32025", "2025-03", "012025\n", "+12025", ""]
    )
    labels = {"012025": "2025-01", "122024": "2024-12", "070001": "0001-07"}
    assert_maps(spark, months.format_month(month), "string", labels | invalid)

    quarters = {"032025": "2025-Q1", "042025": "2025-Q2", "122025": "2025-Q4"}
    assert_maps(
        spark,
        months.format_quarter(months.month_to_quarter(month)),
        "string",
        quarters | invalid,
    )


def test_parse_month_index():
    assert (
        months.parse_month_index("2025-01") - months.parse_month_index("2024-12") == 1
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        months.parse_month_index("2025-13")

"""Schemas and column names for the input files, stored tables and model features."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame


class LoanField(NamedTuple):
    position: int
    name: str
    dtype: str


LOAN_FILE_WIDTH = 108

# Fields parsed from each line of a loan file, by zero-based position.
LOAN_FILE_LAYOUT = (
    LoanField(1, "loan_id", "string"),
    LoanField(2, "monthly_reporting_period", "string"),
    LoanField(3, "channel", "string"),
    LoanField(4, "seller_name", "string"),
    LoanField(5, "servicer_name", "string"),
    LoanField(7, "current_interest_rate", "double"),
    LoanField(8, "original_interest_rate", "double"),
    LoanField(9, "original_upb", "double"),
    LoanField(11, "current_actual_upb", "double"),
    LoanField(12, "original_loan_term", "int"),
    LoanField(13, "origination_date", "string"),
    LoanField(14, "first_payment_date", "string"),
    LoanField(15, "loan_age", "int"),
    LoanField(17, "remaining_months_to_maturity", "int"),
    LoanField(18, "maturity_date", "string"),
    LoanField(19, "original_ltv", "double"),
    LoanField(20, "original_cltv", "double"),
    LoanField(21, "number_of_borrowers", "int"),
    LoanField(22, "dti", "double"),
    LoanField(23, "borrower_credit_score", "int"),
    LoanField(25, "first_time_homebuyer_flag", "string"),
    LoanField(26, "loan_purpose", "string"),
    LoanField(27, "property_type", "string"),
    LoanField(29, "occupancy_status", "string"),
    LoanField(30, "property_state", "string"),
    LoanField(39, "current_loan_delinquency", "int"),
)
LOAN_FIELDS = {field.name: field.dtype for field in LOAN_FILE_LAYOUT}
NUMERIC_LOAN_FIELDS = tuple(
    name for name, dtype in LOAN_FIELDS.items() if dtype != "string"
)

PERIOD_COLUMN = "monthly_reporting_period"
DELINQUENCY_COLUMN = "current_loan_delinquency"
LABEL_COLUMN = "is_seriously_delinquent"

# Source series ID for each macro indicator.
MACRO_SERIES = {
    "house_price_index": "CSUSHPISA",
    "mortgage_rate_30yr": "MORTGAGE30US",
    "unemployment_rate": "UNRATE",
    "cpi": "CPIAUCSL",
    "fed_funds_rate": "FEDFUNDS",
}
MACRO_INDICATORS = tuple(MACRO_SERIES)
GDP_SERIES = "GDP"
MODELING_YEAR = 2025

# PD model features, in feature vector order.
NUMERIC_LOAN_FEATURES = (
    "current_interest_rate",
    "original_interest_rate",
    "original_upb",
    "current_actual_upb",
    "original_loan_term",
    "loan_age",
    "remaining_months_to_maturity",
    "original_ltv",
    "original_cltv",
    "number_of_borrowers",
    "dti",
    "borrower_credit_score",
)
NUMERIC_FEATURES = NUMERIC_LOAN_FEATURES + MACRO_INDICATORS
CODE_FEATURES = (
    "channel",
    "first_time_homebuyer_flag",
    "loan_purpose",
    "property_type",
    "occupancy_status",
    "property_state",
)
BAND_FEATURES = (
    "credit_score_band",
    "ltv_band",
    "dti_band",
    "loan_age_band",
    "upb_band",
)
CATEGORICAL_FEATURES = CODE_FEATURES + BAND_FEATURES
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

# The 25 fields of a loan arrival event.
EVENT_FIELDS = {
    "loan_id": "string",
    "event_time": "string",
    **dict.fromkeys(CATEGORICAL_FEATURES, "string"),
    **{name: LOAN_FIELDS[name] for name in NUMERIC_LOAN_FEATURES},
}


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


EVENT_SCHEMA = _to_ddl(EVENT_FIELDS)
PANEL_SCHEMA = f"record_id bigint, delivered_on date, {_to_ddl(LOAN_FIELDS)}"
LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
MODEL_TERMS_SCHEMA = "feature string, category string, weight double, fill_value double"

TABLE_SCHEMAS = {
    "loan_months": PANEL_SCHEMA,
    "loan_file_lines": LINES_SCHEMA,
    "loan_arrivals": f"arrival_id bigint, received_at timestamp_ntz, {EVENT_SCHEMA}",
    "arrival_json_lines": LINES_SCHEMA,
    "loan_closures": (
        "closure_id bigint, loan_id string, closure_period string, closure_reason string, "
        "closing_upb double, realised_loss double"
    ),
    "macro_observations": "series_id string, observation_date string, observed_value string",
    "pd_model_terms": MODEL_TERMS_SCHEMA,
    "stress_scenarios": (
        "scenario string, house_price_factor double, mortgage_rate_shift double, "
        "unemployment_shift double, cpi_factor double, fed_funds_shift double"
    ),
    "band_rules": (
        "rule_id bigint, band_set string, field_name string, band_label string, "
        "lower_bound double, upper_bound double, closed_side string"
    ),
}


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source_name: str = "the input"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing from ``df``."""
    actual_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in actual_cols]:
        raise ValueError(
            f"in {source_name}, these columns are absent: {', '.join(missing_cols)}"
        )

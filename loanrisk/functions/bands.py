"""Numeric banding, delinquency states and categorical code normalization."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnull, lit, when

from loanrisk.functions.columns import ColumnOrName, as_column
from loanrisk.schemas import DELINQUENCY_COLUMN

MISSING = "Missing"

# Delinquency states in order of increasing severity, followed by the state for an unknown status.
CURRENT = "Current"
DPD_30 = "30 DPD"
DPD_60 = "60 DPD"
DEFAULTED = "90+ DPD"
RISK_STATES = (CURRENT, DPD_30, DPD_60, DEFAULTED, MISSING)
STATE_SLUGS = dict(
    zip(RISK_STATES, ("current", "30_dpd", "60_dpd", "90_plus_dpd", "missing"))
)
SERIOUS_DELINQUENCY_THRESHOLD = 3

# Placeholders that upstream feeds use for missing values.
PLACEHOLDER_CODES = ("NA", "N/A", "Unknown", "")


@dataclass(frozen=True)
class BandTable:
    """Maps numeric values to labeled intervals.

    ``labels`` maps each band's upper bound to its label, in ascending order, and ``top`` labels
    values beyond the last band. ``closed`` specifies which side of each interval is inclusive.
    """

    labels: Mapping[float, str | float]
    top: str | float
    closed: Literal["left", "right"]
    missing: str | float = MISSING

    def __post_init__(self) -> None:
        if list(self.labels) != sorted(self.labels):
            raise ValueError("band limits must rise")
        if self.closed not in ("left", "right"):
            raise ValueError("closed must be 'left' or 'right'")

    @property
    def all_labels(self) -> tuple:
        """The interval labels, from lowest to highest."""
        return (*self.labels.values(), self.top)

    def band(self, value: ColumnOrName) -> Column:
        """Return the band label for a value."""
        value = as_column(value)
        within_bound = operator.lt if self.closed == "left" else operator.le
        band_expr = when(isnull(value), self.missing)
        for upper_bound, label in self.labels.items():
            band_expr = band_expr.when(within_bound(value, upper_bound), label)
        return band_expr.otherwise(self.top)


# Standard bands used by the portfolio reports and the default model.
CREDIT_SCORE_BANDS = BandTable(
    {0: MISSING, 620: "Poor", 680: "Fair", 720: "Good", 760: "Very Good"},
    "Excellent",
    "left",
)
LTV_BANDS = BandTable(
    {60: "<=60", 80: "61-80", 90: "81-90", 97: "91-97"}, ">97", "right"
)
DTI_BANDS = BandTable({20: "<=20", 35: "21-35", 45: "36-45"}, "46+", "right")
LOAN_AGE_BANDS = BandTable(
    {12: "0-12 months", 36: "13-36 months", 60: "37-60 months"}, "60+ months", "right"
)
UPB_BANDS = BandTable(
    {100_000: "<100K", 250_000: "100K-249K", 500_000: "250K-499K"}, "500K+", "left"
)
# Loans with a null PD are assigned to the highest-risk band.
PD_BANDS = BandTable(
    {0.01: "A: <1%", 0.03: "B: 1%-3%", 0.07: "C: 3%-7%", 0.15: "D: 7%-15%"},
    top="E: 15%+",
    closed="left",
    missing="E: 15%+",
)

_LOAN_BANDS = {
    "credit_score_band": (CREDIT_SCORE_BANDS, "borrower_credit_score"),
    "ltv_band": (LTV_BANDS, "original_ltv"),
    "dti_band": (DTI_BANDS, "dti"),
    "loan_age_band": (LOAN_AGE_BANDS, "loan_age"),
    "upb_band": (UPB_BANDS, "current_actual_upb"),
}


def build_band_columns(*names: str) -> dict[str, Column]:
    """Build the named standard loan band columns, or all five if no names are given."""
    selected_bands = {name: _LOAN_BANDS[name] for name in names} or _LOAN_BANDS
    return {
        name: table.band(source_col)
        for name, (table, source_col) in selected_bands.items()
    }


def risk_state(delinquency_status: ColumnOrName = DELINQUENCY_COLUMN) -> Column:
    """Map a delinquency status to a risk state. Non-null values other than 0-2 map to 90+ DPD."""
    status = as_column(delinquency_status)
    state_expr = when(isnull(status), MISSING)
    for missed_payments, state in enumerate((CURRENT, DPD_30, DPD_60)):
        state_expr = state_expr.when(status == missed_payments, state)
    return state_expr.otherwise(DEFAULTED)


def serious_delinquency_flag(
    delinquency_status: ColumnOrName = DELINQUENCY_COLUMN,
) -> Column:
    """Return 1 if a loan is three or more payments past due, else 0 (including a null status)."""
    is_serious = as_column(delinquency_status) >= SERIOUS_DELINQUENCY_THRESHOLD
    return coalesce(is_serious.cast("int"), lit(0))


def normalize_code(code: ColumnOrName, null_as_missing: bool = False) -> Column:
    """Replace placeholder codes with 'Missing'. Nulls are preserved unless ``null_as_missing``."""
    code = as_column(code)
    normalized = when(code.isin(*PLACEHOLDER_CODES), MISSING).otherwise(code)
    return coalesce(normalized, lit(MISSING)) if null_as_missing else normalized

"""Descriptive profiles of the panel, computed over all rows including duplicates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    when,
    zeroifnull,
)

from loanrisk.functions import months
from loanrisk.functions.bands import RISK_STATES, risk_state, serious_delinquency_flag
from loanrisk.functions.columns import nested_literal
from loanrisk.operators.panel import with_bands, with_month
from loanrisk.schemas import DELINQUENCY_COLUMN, LABEL_COLUMN, PERIOD_COLUMN

RISK_LAYERS = ("credit_score_band", "ltv_band", "dti_band")


class Profile(NamedTuple):
    """The grouping columns and output measures of a profile."""

    groups: tuple[str, ...]
    measures: tuple[str, ...]


# Additive partial aggregates, and the measures derived from them.
_SUBTOTAL_EXPRS = (
    "count(*) AS records",
    "sum(current_actual_upb) AS balance",
    "sum(borrower_credit_score) AS score_sum",
    "count(borrower_credit_score) AS scores",
    "sum(original_ltv) AS ltv_sum",
    "count(original_ltv) AS ltvs",
)
_MEASURES = {
    "loan_records": "sum(records)",
    "total_current_upb": "sum(balance)",
    "average_credit_score": "try_divide(sum(score_sum), sum(scores))",
    "average_original_ltv": "try_divide(sum(ltv_sum), sum(ltvs))",
    "serious_delinquency_rate": f"sum(records * {LABEL_COLUMN}) / sum(records)",
}
_RATE_MEASURES = ("loan_records", "serious_delinquency_rate")
PROFILES = {
    "delinquency_counts": Profile((DELINQUENCY_COLUMN,), ("count",)),
    "risk_state_by_month": Profile(("reporting_month", "risk_state"), ("count",)),
    "portfolio_by_state": Profile(("property_state",), ("count",)),
    "credit_score_band_delinquency": Profile(("credit_score_band",), _RATE_MEASURES),
    "ltv_band_delinquency": Profile(("ltv_band",), _RATE_MEASURES),
    "monthly_portfolio_summary": Profile(("reporting_month",), tuple(_MEASURES)),
}


def compute_profile_cells(
    records: DataFrame, names: Sequence[str] = tuple(PROFILES)
) -> DataFrame:
    """Aggregate the named profiles in a single scan of the panel using grouping sets."""
    grouping_sets = [PROFILES[name].groups for name in names]
    dimensions = list(
        dict.fromkeys(column for group_cols in grouping_sets for column in group_cols)
    )

    def compute_grouping_id(group_cols: Sequence[str]) -> int:
        """Return a bitmask with one bit per dimension, set if it is not in ``group_cols``."""
        return int(
            "".join("0" if column in group_cols else "1" for column in dimensions), 2
        )

    name_by_id = {
        compute_grouping_id(group_cols): name
        for name, group_cols in zip(names, grouping_sets)
    }
    profile = nested_literal(name_by_id, "map<string, string>")[
        grouping_id().cast("string")
    ]
    measures = (expr(agg_expr).alias(name) for name, agg_expr in _MEASURES.items())
    return (
        _compute_subtotals(records, dimensions)
        .groupingSets(grouping_sets, *dimensions)
        .agg(profile.alias("profile"), *measures)
        .withColumn("count", col("loan_records"))
    )


def select_profile(cells: DataFrame, name: str) -> DataFrame:
    """Select one profile's rows and columns from the output of ``compute_profile_cells``."""
    group_cols, measures = PROFILES[name]
    return cells.filter(col("profile") == name).select(*group_cols, *measures)


def stack_profiles(cells: DataFrame) -> DataFrame:
    """Project all profiles from ``compute_profile_cells`` onto a common schema."""
    dimensions = {column for profile in PROFILES.values() for column in profile.groups}
    string_cols = (
        col(column).cast("string")
        for column in sorted(dimensions - {"reporting_month"})
    )
    rate_col = "serious_delinquency_rate"
    rate_profiles = [
        name for name, profile in PROFILES.items() if rate_col in profile.measures
    ]
    return cells.select(
        "profile",
        "reporting_month",
        coalesce(*string_cols).alias("group_value"),
        "loan_records",
        when(col("profile").isin(rate_profiles), col(rate_col)).alias(rate_col),
    )


def pivot_states_by_month(records: DataFrame) -> DataFrame:
    """Count records per valid month, with one column for each risk state."""
    prefixes = ("current", "dpd_30", "dpd_60", "dpd_90_plus", "missing")
    # Pre-aggregate on the raw values so the pivot only processes a few hundred rows.
    counts = with_month(records.groupBy(PERIOD_COLUMN, DELINQUENCY_COLUMN).count())
    pivoted = (
        counts.withColumn("state", risk_state())
        .groupBy("month")
        .pivot("state", list(RISK_STATES))
        .sum("count")
    )
    return pivoted.dropna(subset="month").select(
        months.reporting_month(),
        *(
            zeroifnull(state).alias(f"{prefix}_count")
            for state, prefix in zip(RISK_STATES, prefixes)
        ),
    )


def aggregate_risk_layers(
    records: DataFrame, layers: Sequence[str] = RISK_LAYERS
) -> DataFrame:
    """Compute record count, loan count and delinquency rate per band combination, with subtotals."""
    per_loan = (
        with_bands(records, *layers)
        .groupBy("loan_id", *layers)
        .agg(
            count("*").alias("records"),
            F.sum(serious_delinquency_flag()).alias("serious"),
        )
    )
    cube = per_loan.cube(*layers).agg(
        F.sum("records").alias("loan_records"),
        count_distinct("loan_id").alias("loan_count"),
        (F.sum("serious") / F.sum("records")).alias("serious_delinquency_rate"),
    )
    return cube.fillna("All", list(layers))


def _compute_subtotals(records: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pre-aggregate the panel by all dimensions to avoid processing each record per profile."""
    source_cols = {
        "reporting_month": PERIOD_COLUMN,
        "risk_state": DELINQUENCY_COLUMN,
        LABEL_COLUMN: DELINQUENCY_COLUMN,
    }
    derived_cols = {
        "reporting_month": months.format_month(months.period_to_month(PERIOD_COLUMN)),
        "risk_state": risk_state(),
        LABEL_COLUMN: serious_delinquency_flag(),
    }
    required_cols = (*dimensions, LABEL_COLUMN)
    group_cols = sorted({source_cols.get(name, name) for name in required_cols})
    totals = with_bands(records).groupBy(group_cols).agg(*map(expr, _SUBTOTAL_EXPRS))
    return totals.withColumns(
        {name: derived_cols[name] for name in required_cols if name in derived_cols}
    )

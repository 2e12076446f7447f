"""Risk state migration, computed from deduplicated loan-month records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lead, try_divide, when

from loanrisk.functions import months
from loanrisk.functions.bands import RISK_STATES, STATE_SLUGS, risk_state
from loanrisk.functions.columns import sum_where
from loanrisk.functions.loss import exposure_at_default
from loanrisk.operators.panel import loan_history_window
from loanrisk.schemas import DELINQUENCY_COLUMN

HORIZONS = (1, 3, 12)
STATE_PAIR = ("from_state", "to_state")


def link_to_next(loan_months: DataFrame, state: Column | None = None) -> DataFrame:
    """Add ``from_state``, plus ``to_month`` and ``to_state`` from the loan's next record.

    The last two are null on a loan's latest record. ``state`` defaults to the risk state.
    """
    loan_states = loan_months.withColumn(
        "from_state", risk_state() if state is None else state
    )
    return loan_states.withColumns(
        {
            "to_month": lead("month").over(loan_history_window()),
            "to_state": lead("from_state").over(loan_history_window()),
        }
    )


def transitions(
    loan_months: DataFrame, state: Column | None = None, max_months: int | None = None
) -> DataFrame:
    """Return transitions between consecutive records, at most ``max_months`` apart if given."""
    month_gap = col("to_month") - col("month")
    is_in_range = (
        month_gap.isNotNull() if max_months is None else month_gap <= max_months
    )
    return link_to_next(loan_months, state).filter(is_in_range)


def build_edge_list(loan_transitions: DataFrame) -> DataFrame:
    """Format transitions for output as loan ID plus source and target months and states."""
    return loan_transitions.select(
        "loan_id",
        months.format_month("month").alias("from_month"),
        months.format_month("to_month").alias("to_month"),
        *STATE_PAIR,
    )


def compute_transition_matrix(
    loan_transitions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and probability of each observed state pair, overall or per segment."""
    counts = loan_transitions.groupBy(*by, *STATE_PAIR).agg(
        count("*").alias("transition_count")
    )
    return with_probabilities(counts, by)


def with_probabilities(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the total count per source state and each transition's share of that total."""
    total = F.sum("transition_count").over(Window.partitionBy(*by, "from_state"))
    return counts.withColumn("from_state_total", total).withColumn(
        "transition_probability", col("transition_count") / col("from_state_total")
    )


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one column per target state. Unobserved pairs are null."""
    pivoted = (
        matrix.groupBy("from_state")
        .pivot("to_state", list(RISK_STATES))
        .max("transition_probability")
    )
    return pivoted.withColumnsRenamed(
        {state: f"to_{slug}" for state, slug in STATE_SLUGS.items()}
    )


def build_horizon_pairs(
    loan_months: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Pair each record's state with the loan's state exactly ``horizon_months`` later, if any."""
    future_states = loan_months.withColumn("from_state", risk_state()).select(
        "from_state",
        *(
            first("from_state")
            .over(loan_history_window().rangeBetween(horizon, horizon))
            .alias(str(horizon))
            for horizon in horizons
        ),
    )
    pairs = future_states.unpivot("from_state", None, "horizon_months", "to_state")
    return pairs.dropna(subset="to_state").withColumn(
        "horizon_months", col("horizon_months").cast("int")
    )


def compute_roll_rates(loan_months: DataFrame, by: str = "servicer_name") -> DataFrame:
    """Compute exposure-weighted roll and cure rates by group and month."""
    valid_records = loan_months.filter(col(DELINQUENCY_COLUMN) >= 0).withColumn(
        "ead", exposure_at_default()
    )
    from_state = col("from_state")
    to_state = col("to_state")
    delinquent_ead = sum_where(from_state > 0, "ead")
    cured_ead = sum_where((from_state > 0) & (to_state == 0), "ead")
    rates = (
        transitions(valid_records, state=col(DELINQUENCY_COLUMN), max_months=1)
        .groupBy(by, "month")
        .agg(
            count("*").alias("loan_count"),
            F.sum("ead").alias("total_ead"),
            try_divide(sum_where(to_state > from_state, "ead"), F.sum("ead")).alias(
                "roll_rate"
            ),
            try_divide(cured_ead, delinquent_ead).alias("cure_rate"),
        )
    )
    return rates.withColumn("month", months.format_month()).withColumnRenamed(
        "month", "from_month"
    )


def compute_rating_migration(scored_loan_months: DataFrame) -> DataFrame:
    """Compute month-over-month transition counts, probabilities and exposure between PD bands."""
    band_transitions = transitions(
        scored_loan_months, state=col("pd_band"), max_months=1
    )
    totals = band_transitions.groupBy(
        col("from_state").alias("from_band"), col("to_state").alias("to_band")
    ).agg(count("*").alias("transition_count"), F.sum("ead").alias("total_ead"))
    from_band_total = F.sum("transition_count").over(Window.partitionBy("from_band"))
    return totals.select(
        "from_band",
        "to_band",
        "transition_count",
        (col("transition_count") / from_band_total).alias("transition_probability"),
        "total_ead",
    )


def backtest(loan_months: DataFrame, fit_through: str) -> DataFrame:
    """Fit the matrix through ``fit_through`` and compare later predicted and actual state counts."""
    group_cols = ["to_month", "from_state"]
    # Pivot and unpivot so that every group has a row for each target state.
    counts = (
        transitions(loan_months, max_months=1)
        .groupBy(*group_cols)
        .pivot("to_state", list(RISK_STATES))
        .count()
        .fillna(0)
        .unpivot(group_cols, list(RISK_STATES), "to_state", "loans")
    )
    is_training = col("to_month") <= months.parse_month_index(fit_through)
    train_count = F.sum(when(is_training, col("loans")))
    fitted_prob = try_divide(
        train_count.over(Window.partitionBy(*STATE_PAIR)),
        train_count.over(Window.partitionBy("from_state")),
    )
    identity_prob = (col("from_state") == col("to_state")).cast("double")
    from_state_total = F.sum("loans").over(Window.partitionBy(*group_cols))
    return (
        counts.withColumn(
            "predicted", from_state_total * coalesce(fitted_prob, identity_prob)
        )
        .filter(~is_training)
        .groupBy(months.format_month("to_month").alias("to_month"), "to_state")
        .agg(
            F.sum("loans").alias("actual_loans"),
            F.sum("predicted").alias("predicted_loans"),
        )
    )

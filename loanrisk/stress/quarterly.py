"""Quarterly projection of a growing portfolio under macro scenarios.

Each scenario and credit score band is modelled as a separate monthly Markov chain:

* Migration starts from the band's observed transition matrix. The odds of moving to a worse state
  are multiplied by the odds ratio that the default model gives the band under the scenario.
  A band with no observed transitions uses the identity matrix.
* The scenario, including its increase in loss given default (LGD), ramps up linearly over
  ``ramp_months``.
* '90+ DPD' is the absorbing default state. The loss is booked in the month a balance enters it,
  so loans that are already in default add no loss.
* All other loans and balances run off at the observed month-over-month rates.
* New loans are originated as 'Current' at the feed's typical monthly volume. This is a
  volume-weighted mean over its months, so that an outlier date does not count as a full month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from loanrisk.functions import markov
from loanrisk.functions.bands import (
    CURRENT,
    DEFAULTED,
    MISSING,
    RISK_STATES,
    risk_state,
)
from loanrisk.functions.columns import nested_literal, sum_where
from loanrisk.functions.loss import exposure_at_default
from loanrisk.operators.migration import STATE_PAIR, link_to_next
from loanrisk.operators.panel import loan_history_window, with_bands

SEGMENT_COLUMN = "credit_score_band"

# Projected measures, each a vector indexed by state: loan count, exposure, and exposure times
# baseline and stressed LGD.
_MEASURES = {
    "loans": "1D",
    "ead": "ead",
    "plain_loss": "ead * base_lgd",
    "stressed_loss": "ead * lgd",
}
_LOANS, _EAD, _PLAIN_LOSS, _STRESSED_LOSS = range(len(_MEASURES))
_DEFAULTED_INDEX = RISK_STATES.index(DEFAULTED)


def estimate_segment_dynamics(panel_df: DataFrame) -> DataFrame:
    """Estimate each band's one-month transition matrix and retention rates from its open loans."""
    banded_df = with_bands(panel_df, SEGMENT_COLUMN).withColumn(
        "ead", exposure_at_default()
    )
    transitions_df = (
        link_to_next(banded_df)
        .withColumn("next_ead", lead("ead").over(loan_history_window()))
        .filter(f"to_month = month + 1 AND ead > 0 AND from_state != '{DEFAULTED}'")
    )
    transition_totals_df = transitions_df.groupBy(SEGMENT_COLUMN, *STATE_PAIR).agg(
        count("*").alias("loans"),
        count_if(col("next_ead") > 0).alias("next_loans"),
        F.sum("ead").alias("ead"),
        F.sum("next_ead").alias("next_ead"),
    )
    segments_df = transition_totals_df.groupBy(SEGMENT_COLUMN).agg(
        collect_list(struct(*STATE_PAIR, "loans")).alias("cells"),
        expr("sum(next_loans) / sum(loans)").alias("loans_kept"),
        expr("greatest(least(sum(next_ead) / sum(ead), 1), 0)").alias("ead_kept"),
    )
    return segments_df.withColumn(
        "matrix", markov.estimate_transition_matrix(col("cells"))
    ).drop("cells")


def project_under_stress(
    stressed_df: DataFrame, dynamics_df: DataFrame, quarters: int, ramp_months: int
) -> DataFrame:
    """Project holdings, originations and losses by scenario, quarter ahead and risk state.

    ``stressed_df`` is the portfolio, including new loans, under all scenarios. Originations are
    reported in the 'Current' row and losses in the '90+ DPD' row, so every measure is additive
    across states.
    """
    if ramp_months < 1:
        raise ValueError("a scenario needs at least one month to phase in")
    segments_df = (
        _opening_positions(stressed_df)
        .join(dynamics_df, SEGMENT_COLUMN, "left")
        .withColumn("matrix", coalesce("matrix", markov.identity_matrix()))
        .fillna(1.0, ["loans_kept", "ead_kept"])
    )
    initial_position = struct(col("opening").alias("holdings"), lit(0.0).alias("loss"))
    trajectory = markov.compute_trajectory(
        initial_position,
        markov.step_sequence(3 * quarters),
        lambda position, month: _project_next_month(position, month / ramp_months),
    )
    quarter_ends = posexplode(F.filter(trajectory, lambda _, month: month % 3 == 0))
    states = posexplode(markov.state_names()).alias("place", "risk_state")
    state = col("risk_state")
    state_index = col("place")
    holdings = col("position.holdings")
    is_origination_row = (state == CURRENT) & (col("quarter_ahead") > 0)
    totals_df = (
        segments_df.select(
            "scenario", "inflow", quarter_ends.alias("quarter_ahead", "position")
        )
        .select("*", states)
        .groupBy("scenario", "quarter_ahead", state)
        .agg(
            F.sum(holdings[_LOANS][state_index]).alias("expected_loans"),
            F.sum(holdings[_EAD][state_index]).alias("expected_ead"),
            sum_where(is_origination_row, col("inflow")[_LOANS] * 3).alias(
                "originated_loans"
            ),
            sum_where(is_origination_row, col("inflow")[_EAD] * 3).alias(
                "originated_ead"
            ),
            sum_where(state == DEFAULTED, "position.loss").alias("cumulative_loss"),
        )
    )
    previous_cumulative_loss = lag("cumulative_loss", default=0.0).over(
        Window.partitionBy("scenario", state).orderBy("quarter_ahead")
    )
    return totals_df.withColumn(
        "quarter_loss", col("cumulative_loss") - previous_cumulative_loss
    )


def _opening_positions(stressed_df: DataFrame) -> DataFrame:
    """Compute ``opening``, monthly ``inflow`` and ``log_odds_shift`` per scenario and band."""
    is_new = col("is_new")
    # Recompute the band: an invalid input band would have no transition matrix, and so no losses.
    grouped_df = (
        with_bands(stressed_df.filter("ead > 0"), SEGMENT_COLUMN)
        .groupBy(
            "scenario",
            SEGMENT_COLUMN,
            when(~is_new, risk_state()).alias("state"),
            when(is_new, col("month")).alias("entry_month"),
        )
        .agg(
            *(
                expr(f"sum({expression})").alias(name)
                for name, expression in _MEASURES.items()
            ),
            expr("sum(log_odds - base_log_odds)").alias("shift"),
        )
    )
    scenario_window = Window.partitionBy("scenario")
    new_loans = when(isnotnull("entry_month"), col("loans"))
    monthly_volume = F.sum(new_loans).over(
        Window.partitionBy("scenario", "entry_month")
    )
    effective_months = F.sum(new_loans).over(scenario_window) ** 2 / F.sum(
        "weighted"
    ).over(scenario_window)
    opening_holdings = (
        array(*(sum_where(col("state") == state, name) for state in RISK_STATES))
        for name in _MEASURES
    )
    monthly_inflows = (
        sum_where(isnull("state"), expr(f"{name} / feed_months")) for name in _MEASURES
    )
    return (
        grouped_df.withColumn("weighted", new_loans * monthly_volume)
        .withColumn("feed_months", effective_months)
        .groupBy("scenario", SEGMENT_COLUMN)
        .agg(
            array(*opening_holdings).alias("opening"),
            array(*monthly_inflows).alias("inflow"),
            expr("sum(shift) / sum(loans)").alias("log_odds_shift"),
        )
    )


def _project_next_month(position: Column, ramp_progress: Column) -> Column:
    """Advance the holdings and cumulative loss by one month."""
    severity = least(ramp_progress, lit(1.0))
    holdings = position["holdings"]
    migrated = markov.multiply(
        holdings, _stressed_transition_matrix(exp(severity * col("log_odds_shift")))
    )

    def apply_runoff_and_inflow(amounts: Column, measure: Column) -> Column:
        retention_rate = when(measure == _LOANS, col("loans_kept")).otherwise(
            col("ead_kept")
        )
        retention_by_state = markov.build_state_vector(
            lambda state: when(state == DEFAULTED, 1.0).otherwise(retention_rate)
        )
        inflow = markov.one_hot_vector(CURRENT, col("inflow")[measure])
        return markov.add(
            markov.multiply_elementwise(amounts, retention_by_state), inflow
        )

    def with_cumulative_loss(next_holdings: Column) -> Column:
        baseline_loss, stressed_loss = (
            next_holdings[measure][_DEFAULTED_INDEX]
            - holdings[measure][_DEFAULTED_INDEX]
            for measure in (_PLAIN_LOSS, _STRESSED_LOSS)
        )
        loss = (
            position["loss"]
            + baseline_loss
            + severity * (stressed_loss - baseline_loss)
        )
        return struct(next_holdings.alias("holdings"), loss.alias("loss"))

    # Wrap the new holdings in a single-element array so they are evaluated only once.
    return transform(
        array(transform(migrated, apply_runoff_and_inflow)), with_cumulative_loss
    )[0]


def _stressed_transition_matrix(odds_ratio: Column) -> Column:
    """Return the segment's transition matrix with all downgrade odds scaled by ``odds_ratio``."""
    risk_rank = {
        state: 0 if state == MISSING else index
        for index, state in enumerate(RISK_STATES)
    }
    downgrade_mask = [
        [risk_rank[to_state] > risk_rank[from_state] for to_state in RISK_STATES]
        for from_state in RISK_STATES
    ]

    def scale_downgrades(probabilities: Column, row_mask: Column) -> Column:
        factors = transform(
            row_mask, lambda is_downgrade: when(is_downgrade, odds_ratio).otherwise(1.0)
        )
        return markov.multiply_elementwise(probabilities, factors)

    return markov.normalize_transition_counts(
        zip_with(
            "matrix",
            nested_literal(downgrade_mask, "array<array<boolean>>"),
            scale_downgrades,
        )
    )

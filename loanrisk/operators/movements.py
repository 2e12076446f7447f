"""Month-over-month portfolio movements: roll-forwards and payoff rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    try_divide,
    zeroifnull,
)

from loanrisk.functions import months
from loanrisk.functions.bands import DEFAULTED, BandTable
from loanrisk.functions.columns import sum_where
from loanrisk.functions.loss import exposure_at_default
from loanrisk.operators.macro import with_last_known_indicators
from loanrisk.operators.migration import transitions
from loanrisk.operators.panel import loan_history_window

# Loan interest rate minus the market rate, in percentage points.
RATE_INCENTIVE_BANDS = BandTable(
    {-2: "<=-2", -1: "-2 to -1", 0: "-1 to 0", 1: "0 to 1"}, ">1", "right"
)
_RATE_DECIMALS = 6


def compute_exposure_rollforward(loan_months: DataFrame) -> DataFrame:
    """Attribute each month's change in exposure to entering, exiting and continuing loans."""
    records = loan_months.withColumn("ead", exposure_at_default())
    return _roll_forward(
        records, "ead", {"continuing_change": _change_from_previous("ead")}
    )


def compute_loss_rollforward(scored_loan_months: DataFrame) -> DataFrame:
    """Attribute each month's change in expected loss to entries, exits, exposure, LGD and PD.

    For continuing loans, factor changes are applied sequentially (exposure, LGD, then PD), so the
    effects sum to the loan's total change.
    """
    effects = {
        "exposure_effect": _change_from_previous("ead")
        * _previous_value("lgd")
        * _previous_value("pd"),
        "lgd_effect": col("ead") * _change_from_previous("lgd") * _previous_value("pd"),
        "pd_effect": col("ead") * col("lgd") * _change_from_previous("pd"),
    }
    records = scored_loan_months.withColumnRenamed("expected_loss", "loss")
    return _roll_forward(records, "loss", effects)


def compute_payoff_rates(loan_months: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the share of exposure paid off by the next month, per month and rate incentive.

    Loans already 90+ days past due are excluded because their balance is cleared by write-off.
    """
    incentive = col("current_interest_rate") - col("mortgage_rate_30yr")
    totals = (
        with_last_known_indicators(
            _get_payoff_eligible_records(loan_months), observations
        )
        .withColumn("incentive", F.round(incentive, _RATE_DECIMALS))
        .groupBy(
            "month", RATE_INCENTIVE_BANDS.band("incentive").alias("rate_incentive")
        )
        .agg(
            count("*").alias("loan_count"),
            F.sum("ead").alias("total_ead"),
            count_if("paid_off").alias("paid_off_loans"),
            sum_where(col("paid_off"), "ead").alias("paid_off_ead"),
        )
    )
    monthly_rate = col("paid_off_ead") / col("total_ead")
    return totals.select(
        months.reporting_month(),
        "*",
        monthly_rate.alias("monthly_rate"),
        (1 - (1 - monthly_rate) ** 12).alias("annual_rate"),
    ).drop("month")


def overall_payoff_rate(loan_months: DataFrame) -> Column:
    """Return the monthly payoff rate across all months and incentives, or 0 if no loans qualify."""
    rate = try_divide(sum_where(col("paid_off"), "ead"), F.sum("ead"))
    return _get_payoff_eligible_records(loan_months).agg(zeroifnull(rate)).scalar()


def _get_payoff_eligible_records(loan_months: DataFrame) -> DataFrame:
    """Return the records eligible for payoff by the next month, with a ``paid_off`` flag."""
    records = loan_months.withColumn("ead", exposure_at_default())
    records = records.withColumn(
        "paid_off", lead("ead").over(loan_history_window()) == 0
    )
    is_eligible = (col("ead") > 0) & (col("from_state") != DEFAULTED)
    return transitions(records, max_months=1).filter(is_eligible)


def _roll_forward(
    records: DataFrame, amount_col: str, effects: Mapping[str, Column]
) -> DataFrame:
    """Reconcile monthly opening and closing amounts, applying ``effects`` to continuing loans."""
    month = col("month")
    is_entry = col("entered")
    is_exit = col("leaves")
    flagged = records.withColumns(
        {
            "entered": ~_previous_value("month").eqNullSafe(month - 1),
            "leaves": ~lead(month).over(loan_history_window()).eqNullSafe(month + 1),
            **effects,
        }
    )
    monthly_totals = flagged.groupBy(month).agg(
        F.sum(amount_col).alias(f"closing_{amount_col}"),
        count_if(is_entry).alias("entered_loans"),
        sum_where(is_entry, amount_col).alias(f"entered_{amount_col}"),
        count_if(is_exit).alias("leaving_loans"),
        sum_where(is_exit, amount_col).alias("leaving_amount"),
        *(sum_where(~is_entry, name).alias(name) for name in effects),
    )

    def get_prev_month_total(name: str) -> Column:
        """Return the previous calendar month's value from the monthly totals, or 0 if missing."""
        return zeroifnull(F.sum(name).over(Window.orderBy(month).rangeBetween(-1, -1)))

    return monthly_totals.select(
        months.reporting_month(),
        get_prev_month_total(f"closing_{amount_col}").alias(f"opening_{amount_col}"),
        "entered_loans",
        f"entered_{amount_col}",
        get_prev_month_total("leaving_loans").alias("exited_loans"),
        get_prev_month_total("leaving_amount").alias(f"exited_{amount_col}"),
        *effects,
        f"closing_{amount_col}",
    )


def _previous_value(name: str) -> Column:
    return lag(name).over(loan_history_window())


def _change_from_previous(name: str) -> Column:
    return col(name) - _previous_value(name)

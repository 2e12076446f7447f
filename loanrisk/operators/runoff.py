"""Cash flow projections for the current portfolio through maturity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    sequence,
    when,
)

from loanrisk.functions.loss import exposure_at_default

DEFAULT_TERM_MONTHS = 360

_MONTHS_PER_CENTURY = 1200


def build_runoff_schedule(loans: DataFrame, payoff_rate: Column) -> DataFrame:
    """Project monthly balances, interest, principal and prepayments for level-payment loans.

    After each payment, ``payoff_rate`` of the balance is prepaid. Cash flows are proportional to
    the balance, so loans with the same rate and remaining term are pooled, and prepayments are
    applied by scaling the monthly totals.
    """
    term = coalesce(
        "remaining_months_to_maturity", "original_loan_term", lit(DEFAULT_TERM_MONTHS)
    )
    annual_rate_pct = coalesce("current_interest_rate", "original_interest_rate")
    pools = (
        loans.filter(exposure_at_default() > 0)
        .groupBy(
            greatest(term, lit(1)).alias("payments"),
            (greatest(annual_rate_pct, lit(0.0)) / 1200).alias("rate"),
        )
        .agg(F.sum(exposure_at_default()).alias("ead"))
    )
    # Generate months in 100-year chunks so that a mistyped term cannot create a huge array.
    chunk_start = col("first")
    month = col("months_ahead")
    chunk_end = chunk_start + least(
        col("payments") - chunk_start, lit(_MONTHS_PER_CENTURY - 1)
    )
    schedule = (
        pools.withColumn(
            "first", explode(sequence(lit(1), "payments", lit(_MONTHS_PER_CENTURY)))
        )
        .withColumn("months_ahead", explode(sequence(chunk_start, chunk_end)))
        .withColumns(
            {
                "before": _remaining_balance(month - 1),
                "after": _remaining_balance(month),
            }
        )
        .groupBy(month)
        .agg(
            F.sum("before").alias("before"),
            expr("sum(before * rate)").alias("interest"),
            expr("sum(before - after)").alias("principal"),
            F.sum("after").alias("after"),
        )
        .withColumn("payoff_rate", payoff_rate)
    )
    return schedule.withColumn(
        "left_over", (1 - col("payoff_rate")) ** (month - 1)
    ).selectExpr(
        "months_ahead",
        "left_over * before AS opening_ead",
        "left_over * interest AS interest",
        "left_over * principal AS scheduled_principal",
        "left_over * after * payoff_rate AS payoff_ead",
        "left_over * after * (1 - payoff_rate) AS closing_ead",
    )


def _remaining_balance(payments_made: Column) -> Column:
    """Return the outstanding balance as the present value of the remaining payments."""
    total_payments = col("payments")
    log_growth = log1p("rate")
    balance_factor = expm1((payments_made - total_payments) * log_growth) / expm1(
        -total_payments * log_growth
    )
    return col("ead") * when(log_growth > 0, balance_factor).otherwise(
        (total_payments - payments_made) / total_payments
    )

"""Reverse stress test: find the shock at which expected loss reaches a given level.

Naive root finding would scan the loans for every candidate shock. One scan is enough: loans are
grouped into narrow log-odds bins, and a few sums per bin give the bin's loss under any shock. If a
loan's odds are ``1 + u`` times those of its bin's centre, and the shocked PD of the centre is
``p``, then

    shocked PD of the loan = p (1 + u) / (1 + p u) = p * sum over k of (-p)**k (1 + u) u**k

Only ``p`` depends on the shock. With ``|u| < 0.032``, eleven terms reach double precision.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expm1,
    expr,
    greatest,
    least,
    lit,
    rint,
    sort_array,
    struct,
    transform,
    when,
)

from loanrisk.functions import markov
from loanrisk.functions.columns import logistic

LOSS_PERCENTS = (125, 150, 200, 300, 500)

_BINS_PER_UNIT = 16
_SERIES_TERMS = 11
_BISECTION_STEPS = 52
# Beyond these log odds a PD is exactly 0 or 1 in double precision, which bounds the number of bins.
_SATURATED_LOG_ODDS = 750.0


def find_breaking_shocks(
    loans_df: DataFrame,
    log_odds_per_unit: float,
    loss_percents: Sequence[int] = LOSS_PERCENTS,
    max_shock: float = 20.0,
) -> DataFrame:
    """Find the smallest ``shock`` that reaches each percentage of the current expected loss.

    One unit of shock adds ``log_odds_per_unit`` to the log odds of every loan with positive
    exposure. The shock is null if the target cannot be reached within ``max_shock``.
    """

    def compute_expected_loss(shock: Column) -> Column:
        def compute_bin_loss(bin_stats: Column) -> Column:
            shocked_pd = logistic(bin_stats["centre"] + shock * log_odds_per_unit)
            series = aggregate(
                bin_stats["moments"],
                lit(0.0),
                lambda acc, moment: moment - shocked_pd * acc,
            )
            return shocked_pd * series

        return markov.total(transform("bins", compute_bin_loss))

    target_loss = col("target_loss")

    def tighten_upper_bound(upper_bound: Column, step: Column) -> Column:
        midpoint = upper_bound - max_shock / F.pow(2.0, step)
        return when(compute_expected_loss(midpoint) >= target_loss, midpoint).otherwise(
            upper_bound
        )

    low, high = lit(0.0), lit(float(max_shock))
    shock = when(compute_expected_loss(low) >= target_loss, low).when(
        compute_expected_loss(high) >= target_loss,
        aggregate(markov.step_sequence(_BISECTION_STEPS), high, tighten_upper_bound),
    )
    return (
        _compute_bin_moments(
            loans_df, _SATURATED_LOG_ODDS + abs(log_odds_per_unit) * max_shock
        )
        .withColumn("loss_percent", explode(lit(list(loss_percents))))
        .withColumn(
            "target_loss", compute_expected_loss(low) * col("loss_percent") / 100
        )
        .select("loss_percent", target_loss, shock.alias("shock"))
    )


def _compute_bin_moments(loans_df: DataFrame, log_odds_limit: float) -> DataFrame:
    """Return one row whose ``bins`` array has each centre and its moments, highest order first."""
    log_odds = greatest(least("log_odds", lit(log_odds_limit)), lit(-log_odds_limit))
    centre = rint(log_odds * _BINS_PER_UNIT) / _BINS_PER_UNIT
    binned_loans_df = loans_df.filter("ead > 0").select(
        centre.alias("centre"), expm1(log_odds - centre).alias("u"), "lgd", "ead"
    )
    moments = (
        f"sum(lgd * ead * (1 + u) * pow(u, {k}))"
        for k in reversed(range(_SERIES_TERMS))
    )
    bins_df = binned_loans_df.groupBy("centre").agg(
        array(*map(expr, moments)).alias("moments")
    )
    return bins_df.agg(
        sort_array(collect_list(struct("centre", "moments"))).alias("bins")
    )

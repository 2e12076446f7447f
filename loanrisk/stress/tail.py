"""Portfolio tail losses under the Vasicek single-factor Gaussian model.

No simulation is used, so the loans are scanned once and the results are deterministic:

1. Loans are aggregated into a bounded number of narrow log-odds bins.
2. Defaults are conditionally independent at each point on a grid of the systematic factor. The
   first three cumulants of the loss are then sums over the bins.
3. The conditional loss is approximated by a shifted and scaled Poisson count with those cumulants.
   The approximation is close for a handful of loans as well as for billions.
4. The probability-weighted outcomes of all grid points form the loss distribution.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    isnull,
    least,
    lit,
    log,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from loanrisk.functions import normal
from loanrisk.functions.columns import nested_literal

ASSET_CORRELATION = 0.15
CONFIDENCE_LEVELS_PER_MILLE = (950, 990, 999)

_BINS_PER_UNIT = 20
_SATURATED_LOG_ODDS = 40.0
_FACTOR_STEP = 0.0125
_FACTOR_STEPS = 440
# Outcomes are default counts up to this limit. For means above _MAX_POISSON_MEAN, they are grid
# points of a skew-adjusted normal approximation instead.
_OUTCOME_STEPS = 60
_MAX_POISSON_MEAN = 25.0
_OUTCOME_STEP = 0.2
_NEGLIGIBLE_PROBABILITY = 1e-14


def compute_tail_losses(
    stressed_df: DataFrame,
    correlation: float = ASSET_CORRELATION,
    levels_per_mille: Sequence[int] = CONFIDENCE_LEVELS_PER_MILLE,
) -> DataFrame:
    """Compute value at risk and expected shortfall per scenario for loans with positive EAD."""
    if not (
        0 <= correlation < 1 and all(0 < level < 1000 for level in levels_per_mille)
    ):
        raise ValueError(
            "the correlation must be from 0 to below 1, and each level 1 to 999"
        )
    outcomes_df = _expand_loss_outcomes(
        _cumulants_by_factor(_bin_loans(stressed_df), correlation)
    )
    # Each scenario has at most 54,000 outcomes, regardless of the number of loans.
    scenario_window = Window.partitionBy("scenario")
    exceedance_window = scenario_window.orderBy(desc("loss"), "factor", "outcome")
    exceedance_window = exceedance_window.rowsBetween(Window.unboundedPreceding, -1)
    distribution_df = outcomes_df.withColumn(
        "chance", col("weight") / F.sum("weight").over(scenario_window)
    )
    distribution_df = distribution_df.withColumn(
        "beyond", zeroifnull(F.sum("chance").over(exceedance_window))
    )
    levels_df = distribution_df.withColumn(
        "per_mille", explode(nested_literal([*{*levels_per_mille}], "array<int>"))
    )
    tail_mass = least("chance", 1 - col("per_mille") / 1000 - col("beyond"))
    shortfall = F.sum(tail_mass * col("loss")) / F.sum(tail_mass)
    # Enforce monotonicity: when the whole tail is a single loss value, rounding could give a higher
    # confidence level a lower shortfall.
    monotonic_shortfall = F.max("expected_shortfall").over(
        scenario_window.orderBy("per_mille")
    )
    return (
        levels_df.filter(tail_mass > 0)
        .groupBy("scenario", "per_mille", "loan_count", "total_expected_loss")
        .agg(
            F.min("loss").alias("value_at_risk"),
            greatest(shortfall, F.min("loss")).alias("expected_shortfall"),
        )
        .withColumn("expected_shortfall", monotonic_shortfall)
    )


def _bin_loans(stressed_df: DataFrame) -> DataFrame:
    loss_amount = col("lgd") * col("ead")
    log_odds_limit = lit(_SATURATED_LOG_ODDS)
    log_odds = greatest(least("log_odds", log_odds_limit), -log_odds_limit)
    bins_df = (
        stressed_df.filter("ead > 0")
        .groupBy("scenario", rint(log_odds * _BINS_PER_UNIT))
        .agg(
            count("*").alias("loan_count"),
            F.sum("expected_loss").alias("total_expected_loss"),
            try_divide(F.sum(loss_amount * log_odds), F.sum(loss_amount)).alias(
                "log_odds"
            ),
            *(
                F.sum(loss_amount**power).alias(f"amount_{power}")
                for power in (1, 2, 3)
            ),
        )
        .withColumn("most", col("amount_1"))
    )
    total_columns = ("loan_count", "total_expected_loss", "most")
    return bins_df.withColumns(
        {
            **{
                name: F.sum(name).over(Window.partitionBy("scenario"))
                for name in total_columns
            },
            "threshold": normal.normal_quantile_from_log_odds(col("log_odds")),
        }
    )


def _cumulants_by_factor(bins_df: DataFrame, correlation: float) -> DataFrame:
    idiosyncratic_threshold = col("threshold") - math.sqrt(correlation) * col("factor")
    pd = col("pd")
    return (
        bins_df.withColumn("factor", _explode_range(-_FACTOR_STEPS, _FACTOR_STEPS))
        .withColumn("factor", col("factor") * _FACTOR_STEP)
        .withColumn("own_part", idiosyncratic_threshold / math.sqrt(1 - correlation))
        .withColumn("pd", normal.normal_cdf(col("own_part")))
        .groupBy("scenario", "loan_count", "total_expected_loss", "most", "factor")
        .agg(
            F.sum(col("amount_1") * pd).alias("mean"),
            F.sum(col("amount_2") * pd * (1 - pd)).alias("variance"),
            F.sum(col("amount_3") * pd * (1 - pd) * (1 - 2 * pd)).alias("third"),
        )
    )


def _expand_loss_outcomes(cumulants_df: DataFrame) -> DataFrame:
    scale = col("unit")
    poisson_mean = col("count")
    outcome = col("outcome")
    is_poisson = poisson_mean.between(_NEGLIGIBLE_PROBABILITY, _MAX_POISSON_MEAN)
    log_factorials = nested_literal(
        [math.lgamma(n + 1) for n in range(_OUTCOME_STEPS + 1)], "array<double>"
    )
    z_score = (outcome - _OUTCOME_STEPS / 2) * _OUTCOME_STEP
    probability = when(
        is_poisson,
        exp(outcome * log(poisson_mean) - poisson_mean - log_factorials[outcome]),
    )
    probability = probability.otherwise(normal.normal_pdf(z_score) * _OUTCOME_STEP)
    deviation = when(is_poisson, scale * (outcome - poisson_mean)).when(
        isnull(poisson_mean) | (poisson_mean > _MAX_POISSON_MEAN),
        sqrt("variance") * z_score + scale * (z_score * z_score - 1) / 6,
    )
    loss = least(greatest(col("mean") + zeroifnull(deviation), lit(0.0)), "most")
    return (
        cumulants_df.withColumn("unit", zeroifnull(try_divide("third", "variance")))
        .withColumn("count", try_divide("variance", scale * scale))
        .withColumn("outcome", _explode_range(0, _OUTCOME_STEPS))
        .withColumns(
            {"loss": loss, "weight": probability * normal.normal_pdf(col("factor"))}
        )
        .filter(col("weight") > _NEGLIGIBLE_PROBABILITY)
    )


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))

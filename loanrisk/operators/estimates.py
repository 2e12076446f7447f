"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    grouping_id,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from loanrisk.functions import months
from loanrisk.functions.columns import nested_literal
from loanrisk.operators.panel import keyed_records

QUANTILE_FEATURES = (
    "current_actual_upb",
    "borrower_credit_score",
    "original_ltv",
    "dti",
)
PERCENTILES = (5, 25, 50, 75, 95)
LOSS_PER_MILLES = (500, 900, 990, 999)

# Sketches keep the 2**14 smallest hashes: exact up to that many loans, about 0.8% error above it.
_SKETCH_SIZE_LOG2 = 14
# A quantile's rank error is at most the number of values divided by the accuracy.
_FEATURE_ACCURACY = 1_000
_LOSS_ACCURACY = 10_000


def estimate_distinct_loans(records: DataFrame) -> DataFrame:
    """Estimate distinct loans per servicer and month, with totals that count each loan once.

    Totals are unions of the servicer-month sketches. Theta sketch estimates are unaffected by
    row order or duplicates.
    """
    sketches = (
        keyed_records(records)
        .groupBy("servicer_name", "month")
        .agg(
            count("*").alias("records"),
            theta_sketch_agg(xxhash64("loan_id"), _SKETCH_SIZE_LOG2).alias("loans"),
        )
    )
    grains = nested_literal(
        ["servicer_month", "servicer", "month", "total"], "array<string>"
    )
    merged_sketch = theta_union_agg("loans", _SKETCH_SIZE_LOG2)
    cube = sketches.cube("servicer_name", "month").agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("records").alias("loan_records"),
        theta_sketch_estimate(merged_sketch).alias("approx_loans"),
    )
    return cube.select(
        "grain",
        "servicer_name",
        months.reporting_month(),
        "loan_records",
        "approx_loans",
    )


def estimate_feature_quantiles(
    records: DataFrame,
    by: str = "servicer_name",
    features: Sequence[str] = QUANTILE_FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of numeric fields per group."""
    fractions = [percentile / 100 for percentile in percentiles]

    def build_summary(name: str) -> Column:
        quantiles = percentile_approx(
            col(name).cast("double"), fractions, _FEATURE_ACCURACY
        )
        return struct(count(name).alias("value_count"), quantiles.alias("quantiles"))

    by_percentile = map_from_arrays(lit(list(percentiles)), "summary.quantiles")
    return (
        records.groupBy(by)
        .agg(*(build_summary(name).alias(name) for name in features))
        .unpivot(by, list(features), "feature", "summary")
        .select("*", explode(by_percentile).alias("percentile", "approx_value"))
        .select(by, "feature", "percentile", "summary.value_count", "approx_value")
    )


def estimate_loss_quantiles(
    stressed: DataFrame, per_milles: Sequence[int] = LOSS_PER_MILLES
) -> DataFrame:
    """Estimate quantiles of loan-level expected loss per scenario."""
    fractions = [per_mille / 1000 for per_mille in per_milles]
    summaries = stressed.groupBy("scenario").agg(
        count("*").alias("loan_count"),
        percentile_approx("expected_loss", fractions, _LOSS_ACCURACY).alias("losses"),
    )
    quantiles = explode(map_from_arrays(lit(list(per_milles)), "losses"))
    return summaries.select("*", quantiles.alias("per_mille", "approx_loss")).select(
        "scenario", "per_mille", "loan_count", "approx_loss"
    )

"""Model validation metrics, computed exactly over records that have a label and a ``pd``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    try_divide,
)

from loanrisk.functions import months
from loanrisk.functions.bands import PD_BANDS
from loanrisk.functions.columns import sum_where
from loanrisk.schemas import LABEL_COLUMN

# Confusion matrix cells as (label, prediction) pairs.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}

# Shares are clipped to this minimum before taking the logarithm.
_MIN_SHARE = 0.0001


def compute_confusion_counts(scored: DataFrame) -> DataFrame:
    """Count the records for each observed (label, prediction) pair."""
    return scored.groupBy(LABEL_COLUMN, "prediction").agg(count("*").alias("row_count"))


def compute_classification_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Return a single row with the four confusion counts, accuracy, precision and recall.

    Precision is 0 for a class that is never predicted; recall is 0 for a class that never occurs.
    """
    label = col(LABEL_COLUMN)
    prediction = col("prediction")
    counts = confusion_counts.agg(
        *(
            sum_where((label == actual) & (prediction == predicted), "row_count").alias(
                name
            )
            for name, (actual, predicted) in OUTCOMES.items()
        )
    )
    return counts.selectExpr(
        "*",
        "tp + fp + tn + fn AS row_count",
        "zeroifnull(try_divide(tp, tp + fp)) AS serious_precision",
        "zeroifnull(try_divide(tn, tn + fn)) AS other_precision",
        "zeroifnull(try_divide(tp, tp + fn)) AS serious_recall",
    ).selectExpr(
        "*",
        "try_divide(tp + tn, row_count) AS accuracy",
        "try_divide((tp + fn) * serious_precision + (tn + fp) * other_precision, row_count)"
        " AS weighted_precision",
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and observed serious delinquency rates per month and PD band."""
    error = col("pd") - col(LABEL_COLUMN)
    calibration = scored.groupBy("month", "pd_band").agg(
        count("*").alias("loan_records"),
        F.sum(LABEL_COLUMN).alias("serious_records"),
        avg("pd").alias("avg_pd"),
        avg(LABEL_COLUMN).alias("observed_rate"),
        avg(error * error).alias("brier_score"),
    )
    return calibration.select(months.reporting_month(), "*").drop("month")


def compute_population_stability(panel: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Compute the monthly population stability index (PSI) of scored arrivals against the scored panel."""
    # The baseline has one row per band, so it is small enough to broadcast.
    baseline = _compute_band_shares(panel).select(
        "pd_band", col("share").alias("panel_share")
    )
    joined = _compute_band_shares(arrivals, "month").join(
        broadcast(baseline), "pd_band"
    )
    actual, expected = (
        greatest(name, lit(_MIN_SHARE)) for name in ("share", "panel_share")
    )
    divergence = (actual - expected) * log(actual / expected)
    return joined.select(
        months.reporting_month(),
        "pd_band",
        col("rows").alias("arrival_count"),
        col("share").alias("arrival_share"),
        "panel_share",
        F.sum(divergence).over(Window.partitionBy("month")).alias("stability_index"),
    )


def _compute_band_shares(scored: DataFrame, *by: str) -> DataFrame:
    """Compute ``rows`` and ``share`` for every PD band, including empty bands."""
    counts = (
        count_if(col("pd_band") == band).alias(band) for band in PD_BANDS.all_labels
    )
    totals = scored.groupBy(*by).agg(count("*").alias("all_rows"), *counts)
    bands = totals.unpivot([*by, "all_rows"], None, "pd_band", "rows")
    return bands.withColumn("share", try_divide("rows", "all_rows"))

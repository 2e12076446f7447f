"""Predict which performing loans will become seriously delinquent within a forecast horizon."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from loanrisk.functions import months
from loanrisk.functions.bands import (
    SERIOUS_DELINQUENCY_THRESHOLD,
    serious_delinquency_flag,
)
from loanrisk.functions.columns import logistic
from loanrisk.models.features import FeatureEncoder, training_vectors
from loanrisk.models.ridge import RidgeDesign
from loanrisk.models.sampling import TEST, TRAIN
from loanrisk.operators.macro import with_last_known_indicators
from loanrisk.operators.panel import loan_history_window, with_bands
from loanrisk.schemas import DELINQUENCY_COLUMN, FEATURES, NUMERIC_FEATURES
from loanrisk.session import short_methods
from loanrisk.sources.scratch import materialize

SCORE = "score"


def score_forward_defaults(
    panel: DataFrame,
    observations: DataFrame,
    train_through: str,
    test_through: str,
    horizon_months: int = 6,
) -> DataFrame:
    """Score every performing record with a model fitted on the months through ``train_through``.

    ``side`` is the record's split by month: 'train', 'test' or 'score'. ``outcome`` flags whether
    the loan became seriously delinquent within the horizon, and is null in the 'score' split.
    """
    month = col("month")
    split = (
        when(month <= months.parse_month_index(train_through), TRAIN)
        .when(month <= months.parse_month_index(test_through), TEST)
        .otherwise(SCORE)
    )
    horizon_window = loan_history_window().rangeBetween(1, horizon_months)
    outcome = when(
        split != SCORE,
        zeroifnull(F.max(serious_delinquency_flag()).over(horizon_window)),
    )
    status_features = _build_status_features()
    performing = panel.withColumns(
        {"side": split, "outcome": outcome, **status_features}
    ).filter(col(DELINQUENCY_COLUMN).between(0, SERIOUS_DELINQUENCY_THRESHOLD - 1))
    records = with_bands(with_last_known_indicators(performing, observations))
    records = records.select(
        "loan_id", month, "side", "outcome", *status_features, *FEATURES
    )
    with short_methods(records.sparkSession):
        scored = _with_fitted_pd(
            materialize(records, "forward-features"), list(status_features)
        )
        output_df = scored.select(
            "loan_id", months.reporting_month(), "side", "outcome", "pd"
        )
        return materialize(output_df, "forward-scores")


def _build_status_features() -> dict[str, Column]:
    """Build delinquency indicators from the current record and the two preceding months."""
    delinquency = col(DELINQUENCY_COLUMN)
    recently_delinquent = (
        F.max(delinquency).over(loan_history_window().rangeBetween(-2, -1)) > 0
    )
    return {
        "one_behind": _indicator(delinquency == 1),
        "two_behind": _indicator(delinquency == 2),
        "recently_cured": _indicator((delinquency == 0) & recently_delinquent),
    }


def _with_fitted_pd(records: DataFrame, status_cols: list[str]) -> DataFrame:
    """Add ``pd`` from a logistic ridge regression on the status indicators and all 28 features."""
    train_df = records.filter(col("side") == TRAIN)
    encoder = FeatureEncoder.fit(train_df, (*NUMERIC_FEATURES, "outcome"))
    if not 0 < (positive_rate := encoder.means["outcome"]) < 1:
        # The regression needs both classes, so fall back to a Laplace-smoothed base rate.
        smoothed_rate = (positive_rate * encoder.row_count + 1) / (
            encoder.row_count + 2
        )
        return records.withColumn("pd", lit(smoothed_rate))
    design = RidgeDesign(encoder, status_cols)
    regression = LogisticRegression(labelCol="outcome", **design.penalty())
    model = regression.fit(training_vectors(design.encode(train_df), "outcome"))
    # Send only the weights to executors: the model's session may not be serializable.
    scored = design.with_scores(
        records, {"log_odds": [model.intercept, *model.coefficients]}
    )
    return scored.withColumn("pd", logistic("log_odds"))


def _indicator(condition: Column) -> Column:
    return when(condition, 1.0).otherwise(0.0)

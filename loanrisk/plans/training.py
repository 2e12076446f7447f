"""Training jobs for the probability of default (PD) and risk migration models."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanrisk.functions.columns import logistic
from loanrisk.models.default_model import (
    DefaultModel,
    fit_default_model,
    fit_one_hot_terms,
)
from loanrisk.models.features import TrainingOptions, build_model_inputs
from loanrisk.models.forward_default import score_forward_defaults
from loanrisk.models.mllib_export import to_mllib_model
from loanrisk.models.next_state import next_state_chances
from loanrisk.models.sampling import SAMPLE_FRACTION, TRAIN, assign_split
from loanrisk.models.scorecard import Scorecard
from loanrisk.models.training_run import MODEL_FOLDER, train_and_publish
from loanrisk.operators import arrivals, losses, macro, panel
from loanrisk.plans.shared import (
    Scorer,
    read_loan_histories,
    macro_months,
    read_panel_features,
    read_wide_deduplicated_panel,
)
from loanrisk.schemas import DELINQUENCY_COLUMN, FEATURES, LABEL_COLUMN
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source, open_inputs
from loanrisk.sources.scratch import materialize, resolve_output_dir


def train_pd_model(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    sample_fraction: float = SAMPLE_FRACTION,
    drop_unknown_status: bool = False,
    null_as_missing: bool = False,
) -> DataFrame:
    """Sample and split the panel, fit and evaluate the PD model, and return its metrics.

    Writes ``model`` for use by any scoring job; ``model_metrics`` and ``sample_counts`` as JSON;
    and ``confusion_matrix``, ``predictions_sample`` and ``model_coefficients`` as CSV. Raises
    ``MissingClassError`` if the training set has only one class. By default, an unknown status is
    treated as not delinquent and a null category as an unseen category.
    """
    inputs = open_inputs(spark, source)
    features_df = build_model_inputs(
        panel.with_month(inputs.panel_with_row_keys()), macro_months(inputs)
    )
    output_path = resolve_output_dir(spark, output_dir, "training")
    options = TrainingOptions(drop_unknown_status, null_as_missing)
    return train_and_publish(
        features_df, "row_key", output_path, sample_fraction, options=options
    )


def export_portable_model(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Export the PD model as an MLlib pipeline and score the arrivals with the exported model.

    Any Spark application can load ``portable_model`` with ``PipelineModel.load`` and apply it to
    the 28 raw features in a batch or streaming DataFrame. The scored arrivals are deduplicated.
    """
    scorer = Scorer.load(spark, source)
    model_dir = join(resolve_output_dir(spark, output_dir, "export"), "portable_model")
    to_mllib_model(scorer.scorecard).write().overwrite().save(model_dir)
    events_df = arrivals.with_event_time(scorer.inputs.arrivals())
    scored_df = PipelineModel.load(model_dir).transform(
        macro.with_indicators(events_df, scorer.macro_months)
    )
    pd_col = vector_to_array(col("probability"))[1].alias("pd")
    return scored_df.select(
        "arrival_id", "loan_id", pd_col, col("prediction").cast("int")
    ).distinct()


def pd_model_coefficients(spark: SparkSession, source: Source) -> DataFrame:
    """Fit the PD model on the full panel and return its intercept and coefficients.

    Coefficients apply to the unscaled features. Several features are nearly collinear, so their
    coefficients should not be interpreted in isolation.
    """
    return fit_default_model(
        read_panel_features(open_inputs(spark, source))
    ).coefficients


def pd_model_roundtrip(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Fit the PD model on the full panel, save it, and score with the reloaded ``model``.

    ``pd_before_save`` comes from the in-memory model, to verify that the round trip is lossless.
    """
    features_df = read_panel_features(open_inputs(spark, source))
    model_dir = join(resolve_output_dir(spark, output_dir, "training"), MODEL_FOLDER)
    model = fit_default_model(features_df)
    model.save(model_dir)
    features_df = model.scorecard().with_log_odds(features_df, "fitted_log_odds")
    scored_df = DefaultModel.load(spark, model_dir).scorecard().score(features_df)
    return losses.with_expected_loss(scored_df).select(
        "record_id",
        "loan_id",
        LABEL_COLUMN,
        "ead",
        "lgd",
        logistic("fitted_log_odds").alias("pd_before_save"),
        "pd",
        "prediction",
        "pd_band",
        "expected_loss",
    )


def pd_model_loan_holdout(spark: SparkSession, source: Source) -> DataFrame:
    """Return PDs from a model that avoids leakage with a loan-level split and one-hot encoding.

    Records with an unknown delinquency status are excluded because they have no reliable label.
    """
    inputs = open_inputs(spark, source)
    known_status_df = read_wide_deduplicated_panel(spark, inputs).dropna(
        subset=DELINQUENCY_COLUMN
    )
    output_cols = ("record_id", "loan_id", LABEL_COLUMN, "side")
    features_df = build_model_inputs(known_status_df, macro_months(inputs)).withColumn(
        "side", assign_split("loan_id")
    )
    features_df = materialize(
        features_df.select(*output_cols, *FEATURES), "holdout-features"
    )
    terms = fit_one_hot_terms(features_df.filter(col("side") == TRAIN))
    return Scorecard.from_terms(terms).score(features_df).select(*output_cols, "pd")


def forward_pd_model(
    spark: SparkSession,
    source: Source,
    train_through: str = "2024-12",
    test_through: str = "2025-06",
) -> DataFrame:
    """Predict each performing record's probability of serious delinquency within six months.

    This is an early-warning model, whereas the main PD model describes current status. It is
    tested out of time, and no feature uses data from after the record's reporting month.
    """
    history_df = read_loan_histories(spark, source)
    macro_df = open_inputs(spark, source).macro_observations()
    return score_forward_defaults(history_df, macro_df, train_through, test_through)


def next_state_model(
    spark: SparkSession, source: Source, train_through: str = "2025-09"
) -> DataFrame:
    """Predict loan-level next-state probabilities for transitions after the training period.

    Uses loan features and macro indicators to refine the transition matrix, which assigns the same
    probabilities to all loans in a risk state.
    """
    macro_df = open_inputs(spark, source).macro_observations()
    return next_state_chances(
        read_loan_histories(spark, source), macro_df, train_through
    )

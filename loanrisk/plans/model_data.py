"""Preprocessing steps for model training, each exposed as a standalone report."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.models import features, sampling
from loanrisk.operators import panel
from loanrisk.plans.shared import read_panel_features, read_raw_panel
from loanrisk.schemas import CODE_FEATURES, LABEL_COLUMN, PERIOD_COLUMN
from loanrisk.sources.inputs import Source, open_inputs


def normalize_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's label and six code features, with placeholders normalized to 'Missing'.

    Data providers use 'NA', 'N/A', 'Unknown' and '' interchangeably, which a model would treat as
    four categories. Nulls and all other values are unchanged.
    """
    normalized = features.normalize_categories(
        read_raw_panel(spark, source), CODE_FEATURES
    )
    return panel.with_label(normalized).select(
        "record_id", *CODE_FEATURES, LABEL_COLUMN
    )


def label_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the label distribution and the number of rows with an unknown delinquency status.

    Run this before training: ``class_count`` must be 2, and an unknown status is labelled 0.
    """
    return sampling.summarize_labels(read_raw_panel(spark, source))


def training_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a reproducible 10% sample of the records.

    Rows are sampled independently, regardless of loan, month or label.
    """
    sample = sampling.sample_rows(
        open_inputs(spark, source).panel_with_row_keys(), "row_key"
    )
    return panel.with_label(sample).select(
        "record_id", "loan_id", PERIOD_COLUMN, LABEL_COLUMN
    )


def split_by_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic 75/25 train/test split by loan.

    A loan's monthly records are correlated, so a row-level split would leak data and overstate
    model performance. The assignment depends only on loan_id.
    """
    return sampling.split_loans(read_raw_panel(spark, source))


def index_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Index the values of the eleven categorical features by frequency.

    These are the category indexes used by the PD model. Each feature's last row has a null category
    and is the bucket for null and unseen values.
    """
    return features.category_indexes(panel.with_bands(read_raw_panel(spark, source)))


def impute_numeric_means(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean used to impute nulls in each of the seventeen numeric features.

    Includes null counts to show how much of each feature is imputed. An all-null feature gets a
    fill value of 0.
    """
    return features.compute_numeric_means(
        read_panel_features(open_inputs(spark, source))
    )


def feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's 28-element feature vector and label.

    Intended for training other model types. Means and category indexes are fitted on the full panel.
    """
    records = read_panel_features(open_inputs(spark, source))
    encoder = features.FeatureEncoder.fit(records)
    return encoder.encode(records).select("record_id", LABEL_COLUMN, "features")

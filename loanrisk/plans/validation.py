"""Validation reports for the saved PD model on the panel and on new loans.

All panel rows are included, even duplicates, and an unknown status is treated as not delinquent.
"""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import arrivals, discrimination, evaluation
from loanrisk.plans.shared import Scorer
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.sources.sinks import write_json


def confusion_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual serious delinquency.

    A record is predicted to be delinquent if its PD exceeds 0.5.
    """
    return evaluation.compute_confusion_counts(Scorer.load(spark, source).whole_panel())


def classification_metrics(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Return accuracy, precision and recall, and write them to ``classification_metrics`` as JSON.

    Delinquency is rare, so accuracy alone overstates performance. Precision and recall for the
    delinquent class show how well the model detects it.
    """
    metrics_df = evaluation.compute_classification_metrics(
        confusion_matrix(spark, source)
    ).select(
        "row_count",
        "accuracy",
        "weighted_precision",
        "serious_precision",
        "serious_recall",
    )
    output_path = resolve_output_dir(spark, output_dir, "validation")
    return write_json(metrics_df, join(output_path, "classification_metrics"))


def auc_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the model's exact ROC AUC over the full panel.

    AUC is the probability that a delinquent record has a higher PD than a non-delinquent one. PDs
    are compared to nine decimal places, and ties count as 0.5.
    """
    scored_df = Scorer.load(spark, source).whole_panel()
    return discrimination.compute_rank_statistics(scored_df).drop("ks_statistic")


def auc_by_servicer(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the ROC AUC and Kolmogorov-Smirnov statistic for each servicer's portfolio.

    Identifies portfolios where the model discriminates poorly. Both metrics are null for a
    portfolio with only one class.
    """
    scored_df = Scorer.load(spark, source).whole_panel()
    return discrimination.compute_rank_statistics(scored_df, by=["servicer_name"])


def pd_calibration(spark: SparkSession, source: Source) -> DataFrame:
    """Compare predicted and observed serious delinquency rates by month and PD band.

    A model can rank well and still be miscalibrated, which would bias every expected loss.
    """
    return evaluation.compute_calibration(Scorer.load(spark, source).whole_panel())


def pd_decile_gains(spark: SparkSession, source: Source) -> DataFrame:
    """Build the gains table for serious delinquency by PD decile.

    Shows the share of delinquencies captured by targeting only the highest-risk records.
    """
    return discrimination.build_gains_table(Scorer.load(spark, source).whole_panel())


def arrival_population_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure drift in the PD band distribution of each month's new loans relative to the panel.

    ``stability_index`` is the population stability index (PSI). By convention, a value above 0.25
    means that new loans differ substantially from the panel.
    """
    scorer = Scorer.load(spark, source)
    events_df = scorer.events(
        arrivals.filter_valid_time_events(scorer.inputs.arrivals())
    )
    return evaluation.compute_population_stability(scorer.whole_panel(), events_df)

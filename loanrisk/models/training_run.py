"""End-to-end training run: sample, split, fit, save, reload, evaluate and report."""

import logging
from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanrisk.functions.loss import LGD_METHOD
from loanrisk.models.default_model import (
    DefaultModel,
    MissingClassError,
    fit_default_model,
)
from loanrisk.models.features import TrainingOptions
from loanrisk.models.sampling import (
    SAMPLE_FRACTION,
    TEST,
    TRAIN,
    sample_rows,
    assign_split,
)
from loanrisk.operators.discrimination import compute_rank_statistics
from loanrisk.operators.evaluation import (
    OUTCOMES,
    compute_classification_metrics,
    compute_confusion_counts,
)
from loanrisk.operators.losses import get_top_losses, with_expected_loss
from loanrisk.schemas import FEATURES, LABEL_COLUMN
from loanrisk.session import run_concurrently
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.scratch import materialize
from loanrisk.sources.sinks import write_csv_report, write_figures, write_json

MODEL_FOLDER = "model"
MODEL_TYPE = "Unpenalised logistic regression on 17 numeric and 11 indexed features"
WHOLE_SAMPLE = "sample"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Sample:
    """A materialized sample with its split in ``side``, and row counts by (split, label)."""

    rows: DataFrame
    counts: Counter[tuple[str, int]]

    def part(self, split: str) -> DataFrame:
        return (
            self.rows
            if split == WHOLE_SAMPLE
            else self.rows.filter(col("side") == split)
        )

    def size(self, split: str) -> int:
        return self.counts[split, 0] + self.counts[split, 1]

    def labelled(self, label: int) -> int:
        return self.counts[TRAIN, label] + self.counts[TEST, label]

    def has_both_classes(self, split: str) -> bool:
        return self.counts[split, 0] > 0 and self.counts[split, 1] > 0


def train_and_publish(
    records: DataFrame,
    row_key: str,
    output_dir: DirectoryPath,
    fraction: float = SAMPLE_FRACTION,
    may_enlarge: bool = False,
    options: TrainingOptions = TrainingOptions(),
) -> DataFrame:
    """Train on a sample of records that have the label and the 28 features; return the metrics.

    Rows are sampled and split by the hash of ``row_key``. With ``may_enlarge``, the sample
    fraction is doubled until the training split has both classes. The saved model is reloaded
    for evaluation.
    """
    spark = records.sparkSession
    model_dir = join(output_dir, MODEL_FOLDER)
    sample = _draw_valid_sample(options.rows(records), row_key, fraction, may_enlarge)
    counts = {
        "rows": sample.counts.total(),
        "serious_rows": sample.labelled(1),
        "other_rows": sample.labelled(0),
    }
    fitted_model, _ = run_concurrently(
        spark,
        partial(fit_default_model, sample.part(TRAIN)),
        partial(write_figures, spark, join(output_dir, "sample_counts"), **counts),
    )
    replace(fitted_model, terms=options.terms(fitted_model.terms)).save(model_dir)
    model = DefaultModel.load(spark, model_dir)
    log.info(
        "saved model: %s",
        dict(model.coefficients.select("feature", "coefficient").collect()),
    )
    return _publish_reports(model, sample, output_dir)


def _draw_valid_sample(
    records: DataFrame, row_key: str, fraction: float, may_enlarge: bool
) -> _Sample:
    if not 0 < fraction <= 1:
        raise ValueError(
            f"the sample fraction must be above 0 and at most 1, not {fraction}"
        )
    sample = _draw_sample(records, row_key, fraction)
    if sample.has_both_classes(TRAIN):
        return sample
    message = (
        f"a sample of {fraction:.0%} has {sample.counts[TRAIN, 1]} seriously delinquent and "
        f"{sample.counts[TRAIN, 0]} other training rows, but training needs both classes"
    )
    if not may_enlarge or fraction == 1:
        raise MissingClassError(message)
    log.warning("%s; doubling it", message)
    return _draw_valid_sample(records, row_key, min(2 * fraction, 1.0), may_enlarge)


def _draw_sample(records: DataFrame, row_key: str, fraction: float) -> _Sample:
    sampled_df = sample_rows(records, row_key, fraction).select(
        "record_id",
        "loan_id",
        "month",
        assign_split(row_key).alias("side"),
        LABEL_COLUMN,
        *FEATURES,
    )
    materialized_df = materialize(sampled_df, "sample")
    counts = materialized_df.groupBy("side", LABEL_COLUMN).count().collect()
    return _Sample(
        materialized_df, Counter({(split, label): n for split, label, n in counts})
    )


def _publish_reports(
    model: DefaultModel, sample: _Sample, output_dir: DirectoryPath
) -> DataFrame:
    # An ROC curve needs both classes, so fall back to the whole sample if the test split lacks one.
    eval_split = TEST if sample.has_both_classes(TEST) else WHOLE_SAMPLE
    scored = with_expected_loss(model.scorecard().score(sample.part(eval_split)))
    scored = materialize(scored.drop(*FEATURES), "evaluation")
    confusion = compute_confusion_counts(scored)
    metrics = compute_classification_metrics(confusion).select(
        lit(MODEL_TYPE).alias("model_type"),
        lit(LABEL_COLUMN).alias("label"),
        lit(sample.size(TRAIN)).cast("bigint").alias("train_rows"),
        lit(sample.size(TEST)).cast("bigint").alias("test_rows"),
        lit(eval_split).alias("eval_split"),
        *OUTCOMES,
        compute_rank_statistics(scored)
        .select("area_under_curve")
        .scalar()
        .alias("area_under_curve"),
        "accuracy",
        "weighted_precision",
        lit(LGD_METHOD).alias("lgd_method"),
    )
    reports = {
        "confusion_matrix": (confusion, [LABEL_COLUMN, "prediction"]),
        "predictions_sample": (get_top_losses(scored), ["loss_rank"]),
        "model_coefficients": (model.coefficients, ["feature_position"]),
    }
    stored_metrics, *_ = run_concurrently(
        scored.sparkSession,
        partial(write_json, metrics, join(output_dir, "model_metrics")),
        *(
            partial(write_csv_report, report, join(output_dir, name), order_by)
            for name, (report, order_by) in reports.items()
        ),
    )
    return stored_metrics

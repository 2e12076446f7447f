"""Main entry point: the end-to-end pipeline from raw files to scored new loans."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanrisk.models.default_model import DefaultModel
from loanrisk.models.training_run import MODEL_FOLDER, train_and_publish
from loanrisk.operators import macro
from loanrisk.plans import preparation, transitions
from loanrisk.plans.shared import Scorer
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Inputs, Source, open_inputs
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.streaming import intake, windows

log = logging.getLogger(__name__)


def _run_prepare_stage(inputs: Inputs, folder: str) -> DataFrame:
    return preparation.prepare_modeling_base(inputs.spark, inputs, folder)


def _run_migration_stage(inputs: Inputs, folder: str) -> DataFrame:
    modeling_base = inputs.spark.read.parquet(join(folder, preparation.MODELING_BASE))
    return transitions.publish_migration(modeling_base, folder)


def _run_training_stage(inputs: Inputs, folder: str) -> DataFrame:
    modeling_base = inputs.spark.read.parquet(join(folder, preparation.MODELING_BASE))
    return train_and_publish(
        macro.parse_month_labels(modeling_base), "record_id", folder, may_enlarge=True
    )


def _run_streaming_stage(inputs: Inputs, folder: str) -> DataFrame:
    spark = inputs.spark
    model = DefaultModel.load(spark, join(folder, MODEL_FOLDER))
    macro_months = macro.parse_month_labels(
        spark.read.parquet(join(folder, preparation.MACRO_MONTHS))
    )
    scored = Scorer(inputs, model.scorecard(), macro_months).events(
        intake.accepted_events(inputs.event_line_stream())
    )
    # Totals must not mix models: a new model starts a new stream, and the same model resumes.
    stream_dir = join(folder, "new_loan_totals", f"model-{model.fingerprint()}")
    totals = windows.publish_snapshots(
        scored, stream_dir, join(stream_dir, "_checkpoint")
    )
    return windows.roll_up_bands(totals)


STAGES = {
    "prepare": _run_prepare_stage,
    "migrate": _run_migration_stage,
    "train": _run_training_stage,
    "stream": _run_streaming_stage,
}


def run_end_to_end(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    stages: Sequence[str] = tuple(STAGES),
) -> DataFrame:
    """Prepare the modelling base, build the transition matrix, train the model and score the feed.

    Each stage reads upstream outputs from ``output_dir``, so stages can be run separately.
    The run stops at the first failure. Returns the last stage's result, which for 'stream' is the
    per-minute totals of new loans.
    """
    if not stages or not set(stages) <= set(STAGES):
        raise ValueError(
            f"stages must be one or more of {', '.join(STAGES)}, not {list(stages)}"
        )
    inputs = open_inputs(spark, source)
    folder = resolve_output_dir(spark, output_dir, "end-to-end")
    for name, run_stage in STAGES.items():
        if name in stages:
            log.info("running stage %s", name)
            result = run_stage(inputs, folder)
    return result

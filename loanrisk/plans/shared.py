"""Input, output and scoring helpers shared by jobs and reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from loanrisk.models.features import build_model_inputs
from loanrisk.models.mllib_import import extract_scorecard_terms
from loanrisk.models.scorecard import Scorecard
from loanrisk.operators import arrivals, macro, panel
from loanrisk.operators.losses import with_expected_loss
from loanrisk.operators.ordering import (
    repartition_by_row_count,
    compute_partition_count,
)
from loanrisk.sources.filesystem import DirectoryPath, exists, join
from loanrisk.sources.inputs import Inputs, Source, open_inputs
from loanrisk.sources.scratch import materialize, resolve_output_dir
from loanrisk.sources.sinks import write_csv_report


def read_raw_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Read all panel rows, including duplicates and corrections."""
    return open_inputs(spark, source).panel()


def standing_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Read the panel, deduplicated to one record per loan and month."""
    return panel.standing_records(read_raw_panel(spark, source))


def read_wide_deduplicated_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Read the same records as ``standing_panel``, optimized for jobs that use most columns."""
    inputs = open_inputs(spark, source)
    if inputs.panel_is_bucketed():
        return panel.standing_records(inputs.panel())
    return panel.deduplicate_wide_records(inputs.panel())


def read_loan_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Read the wide deduplicated panel for per-loan windows, keeping partition sizes bounded."""
    inputs = open_inputs(spark, source)
    deduplicated = read_wide_deduplicated_panel(spark, inputs)
    if (
        inputs.panel_is_bucketed()
        or (num_partitions := compute_partition_count(inputs.panel())) == 1
    ):
        return deduplicated
    return deduplicated.repartition(num_partitions, "loan_id")


def read_panel_partitioned_by_loan(inputs: Inputs) -> DataFrame:
    """Read all panel rows into partitions small enough to sort full records by loan."""
    records = inputs.panel()
    return (
        records
        if inputs.panel_is_bucketed()
        else repartition_by_row_count(records, ["loan_id"])
    )


def read_current_portfolio(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest deduplicated record for each loan."""
    return panel.latest_records(
        read_panel_partitioned_by_loan(open_inputs(spark, source))
    )


def read_combined_portfolio(inputs: Inputs) -> DataFrame:
    """Return one row for each loan in the panel or the origination feed."""
    return arrivals.build_combined_portfolio(
        read_panel_partitioned_by_loan(inputs),
        repartition_by_row_count(inputs.arrivals(), ["loan_id"]),
    )


def macro_months(inputs: Inputs) -> DataFrame:
    """Return the monthly means of the macro indicators for the modelling year."""
    return macro.compute_monthly_means(inputs.macro_observations(), inputs.year)


def read_panel_features(inputs: Inputs) -> DataFrame:
    """Return every panel row with its label and all 28 features."""
    return build_model_inputs(panel.with_month(inputs.panel()), macro_months(inputs))


def publish_report(
    report: DataFrame,
    output_dir: DirectoryPath | None,
    name: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Materialize an aggregated report, write it to ``name`` as a single CSV, and return it."""
    materialized = materialize(report, name)
    output_path = resolve_output_dir(report.sparkSession, output_dir, "report")
    write_csv_report(materialized, join(output_path, name), order_by)
    return materialized


@dataclass(frozen=True)
class Scorer:
    """Computes loan-level PD and expected loss from a saved model and monthly macro indicators."""

    inputs: Inputs
    scorecard: Scorecard
    macro_months: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: Source) -> Self:
        """Load a scorer for an input directory from a scorecard terms table or saved MLlib model."""
        inputs = open_inputs(spark, source)
        if inputs.model_dir and exists(spark, join(inputs.model_dir, "stages")):
            terms = extract_scorecard_terms(
                spark, PipelineModel.load(join(inputs.model_dir))
            )
        else:
            terms = inputs.model_terms()
        return cls(inputs, Scorecard.from_terms(terms), macro_months(inputs))

    def records(self, records: DataFrame) -> DataFrame:
        """Score panel records that have a ``month`` column."""
        return with_expected_loss(
            self.scorecard.score(build_model_inputs(records, self.macro_months))
        )

    def events(self, events: DataFrame) -> DataFrame:
        """Score batch or streaming events that have a ``month`` column, using their supplied bands."""
        features = macro.with_indicators(events, self.macro_months)
        return with_expected_loss(self.scorecard.score(features))

    def whole_panel(self) -> DataFrame:
        """Score every row of the panel."""
        return self.records(panel.with_month(self.inputs.panel()))

    def standing_panel(self) -> DataFrame:
        """Score and deduplicate the panel, scoring first to keep features out of the shuffle."""
        return panel.standing(self.records(panel.keyed_records(self.inputs.panel())))

    def portfolio(self) -> DataFrame:
        """Score the latest record for each loan."""
        return self.records(
            panel.latest_records(read_panel_partitioned_by_loan(self.inputs))
        )

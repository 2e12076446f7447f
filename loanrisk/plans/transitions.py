"""Jobs and reports for loan transitions between risk states.

A transition links a deduplicated record to the same loan's next record in chronological order.
Transitions can span reporting gaps unless a report states otherwise.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count_if, expr, lit

from loanrisk.functions.bands import RISK_STATES
from loanrisk.operators import histories, migration, panel
from loanrisk.operators.deliveries import Delivery
from loanrisk.operators.ledger import MigrationLedger
from loanrisk.operators.migration import STATE_PAIR
from loanrisk.operators.small_tables import create_local_df
from loanrisk.plans.shared import Scorer, read_raw_panel, standing_panel
from loanrisk.session import run_concurrently
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source, open_inputs
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.sources.sinks import write_csv, write_csv_report


def build_transition_matrix(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Count and write risk state transitions, and return the matrix in long format.

    The matrix shows how often loans become delinquent and cure, and underlies all projections.
    Writes ``transitions``, ``transition_matrix_long`` and ``transition_matrix_wide`` as CSV.
    """
    output_path = resolve_output_dir(spark, output_dir, "migration")
    return publish_migration(read_raw_panel(spark, source), output_path)


def publish_migration(panel_df: DataFrame, output_path: DirectoryPath) -> DataFrame:
    """Write the ``build_transition_matrix`` outputs for any panel and return the long matrix."""
    spark = panel_df.sparkSession
    state_pairs = list(product(RISK_STATES, repeat=2))
    edges_df = migration.build_edge_list(
        migration.transitions(panel.standing_records(panel_df))
    )
    # Collect the transition counts as observed metrics during the write to avoid a second pass.
    count_exprs = (
        count_if(expr(f"from_state = '{src}' AND to_state = '{dst}'"))
        for src, dst in state_pairs
    )
    observed_df = edges_df.observe(
        observation := Observation(), array(*count_exprs).alias("counts")
    )
    write_csv(observed_df, join(output_path, "transitions"))
    count_rows = [
        (*pair, count)
        for pair, count in zip(state_pairs, observation.get["counts"])
        if count
    ]
    schema = "from_state string, to_state string, transition_count bigint"
    matrix_df = migration.with_probabilities(create_local_df(spark, count_rows, schema))
    wide_df = migration.pivot_matrix(matrix_df)
    run_concurrently(
        spark,
        lambda: write_csv_report(
            matrix_df, join(output_path, "transition_matrix_long"), STATE_PAIR
        ),
        lambda: write_csv_report(
            wide_df, join(output_path, "transition_matrix_wide"), ["from_state"]
        ),
    )
    return matrix_df


def transition_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's transitions from one observed month and risk state to the next.

    This is the loan-level detail behind the matrix: a loan with n months has n - 1 rows.
    """
    return migration.build_edge_list(
        migration.transitions(standing_panel(spark, source))
    )


def transition_matrix_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transition matrix pivoted to one column per target state.

    Intended for display and heat maps. An unobserved state pair is null, not 0.
    """
    transitions_df = migration.transitions(standing_panel(spark, source))
    return migration.pivot_matrix(migration.compute_transition_matrix(transitions_df))


def transition_matrix_by_horizon(
    spark: SparkSession, source: Source, horizons: Sequence[int] = migration.HORIZONS
) -> DataFrame:
    """Compute a transition matrix for each horizon (1, 3 and 12 months by default).

    Each record is paired with the one exactly that many calendar months later, regardless of any
    records in between, so a reporting gap is never treated as a single step.
    """
    pairs_df = migration.build_horizon_pairs(standing_panel(spark, source), horizons)
    return migration.compute_transition_matrix(pairs_df, by=["horizon_months"])


def transition_matrix_by_credit_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a transition matrix per credit score band, using the earlier record's band.

    Shows how much faster low-score borrowers become delinquent than the portfolio matrix suggests.
    """
    transitions_df = migration.transitions(standing_panel(spark, source))
    banded_df = panel.with_bands(transitions_df, "credit_score_band")
    return migration.compute_transition_matrix(banded_df, by=["credit_score_band"])


def servicer_roll_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute balance-weighted roll and cure rates by servicer and month.

    Compares servicers' collections performance. Includes only consecutive months with a known
    status, attributed to the earlier month's servicer.
    """
    return migration.compute_roll_rates(standing_panel(spark, source))


def pd_band_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the month-over-month migration of loans and exposure between PD bands.

    Measures the stability of the saved model's ratings. Excludes transitions across reporting gaps.
    """
    return migration.compute_rating_migration(
        Scorer.load(spark, source).standing_panel()
    )


def migration_backtest(
    spark: SparkSession, source: Source, fit_through: str = "2025-06"
) -> DataFrame:
    """Compare actual state counts with those predicted by a matrix fitted on earlier months.

    Validates the matrix out of time. Includes only transitions between consecutive months.
    """
    return migration.backtest(standing_panel(spark, source), fit_through)


def refresh_transition_counts(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Incrementally update stored transitions from the delivered loan files and report the changes.

    The first run initializes ``transition_links`` and ``transition_counts`` from the input panel.
    After that, only loans in the delivery are recomputed. Applying a delivery is idempotent.
    """
    inputs = open_inputs(spark, source)
    ledger = MigrationLedger.at(spark, resolve_output_dir(spark, output_dir, "ledger"))
    if ledger.counts.latest_version() is None:
        ledger.apply(
            panel.standing_records(inputs.panel()), precedence=lit(0), version=0
        )

    delivery = Delivery.of(inputs.loan_lines())
    version = ledger.counts.version_labelled(delivery.name)
    if version is None:
        version = ledger.counts.latest_version() + 1
        ledger.apply(delivery.records, lit(version), version, delivery.name)
    return ledger.change_report(version)


def delinquency_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return each loan's continuous delinquency spells with their duration, severity and outcome.

    A spell is 'cured' if the next month is current, 'open' if the loan has no later record, and
    'unknown' otherwise.
    """
    return histories.find_delinquency_spells(standing_panel(spark, source))


def vintage_delinquency_curves(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cumulative serious delinquency rate by origination year and loan age.

    Compares vintages at the same age. A loan still counts after it cures or exits the panel.
    """
    return histories.compute_vintage_curves(standing_panel(spark, source))


def delinquency_survival(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the probability of avoiding serious delinquency, by credit score band and loan age.

    Uses the Kaplan-Meier estimator to account for left-truncated and right-censored loan histories.
    """
    return histories.compute_survival_curves(standing_panel(spark, source))

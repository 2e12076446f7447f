"""Streaming jobs and audits for the new loan and performance record feeds.

Each job processes the files that have landed since its checkpoint, oldest first, then stops and
returns its cumulative result. The checkpoint is stored in ``checkpoint_dir``, or with the job's
output by default. Rerun a job with the same directories to resume it. A scoring job raises an
error if it is resumed with a different model from the one it started with.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from loanrisk.functions import months
from loanrisk.operators import arrivals, macro
from loanrisk.operators.arrivals import WATERMARK_DELAY_SECONDS, WINDOW_SECONDS
from loanrisk.operators.fingerprint import fingerprint
from loanrisk.plans.shared import Scorer, macro_months
from loanrisk.schemas import DELINQUENCY_COLUMN, MACRO_INDICATORS, PERIOD_COLUMN
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source, open_inputs
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.streaming import intake, messages, performance, windows
from loanrisk.streaming.runner import append_to_table, pin_model


class _StreamPaths(NamedTuple):
    output: str
    checkpoint: str


def stream_json_intake(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Append the feed's valid JSON lines to ``accepted_events`` and the rest to ``quarantine``.

    A line is valid if it is one complete object with a valid event time. Malformed lines never fail
    the job, and each line is written to exactly one of the two tables.
    """
    paths = _resolve_stream_paths(spark, "intake", output_dir, checkpoint_dir)
    return intake.run_ingestion(open_inputs(spark, source).event_line_stream(), *paths)


def stream_growth_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Score new loans from the JSON feed and aggregate them by minute and PD band.

    Tracks the exposure and expected loss added by portfolio growth. All valid events are counted,
    however late. After each batch the full result is written to ``batch_<n>`` as one CSV.
    """
    scorer = Scorer.load(spark, source)
    events = intake.accepted_events(scorer.inputs.event_line_stream())
    paths = _resolve_scoring_paths(scorer, "growth", output_dir, checkpoint_dir)
    return windows.publish_snapshots(scorer.events(events), *paths, window_seconds)


def stream_growth_totals(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Score and aggregate typed arrivals in the same way as ``stream_growth_scoring``.

    The totals match those of an uninterrupted run, regardless of restarts.
    """
    scorer = Scorer.load(spark, source)
    paths = _resolve_scoring_paths(scorer, "growth-totals", output_dir, checkpoint_dir)
    return windows.publish_snapshots(
        _read_scored_arrivals(scorer), *paths, window_seconds
    )


def stream_enriched_arrivals(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Append each arrival's event time, month and macro indicators to ``enriched_arrivals``.

    For consumers with their own model. Arrivals without a valid event time are kept, with nulls.
    """
    inputs = open_inputs(spark, source)
    events = arrivals.with_event_time(inputs.stream("loan_arrivals"))
    enriched = macro.with_indicators(events, macro_months(inputs)).select(
        "arrival_id",
        "loan_id",
        "event_timestamp",
        months.reporting_month(),
        *MACRO_INDICATORS
    )
    paths = _resolve_stream_paths(spark, "enrichment", output_dir, checkpoint_dir)
    return append_to_table(
        enriched, join(paths.output, "enriched_arrivals"), paths.checkpoint
    )


def stream_scored_arrivals(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Append each arrival's PD, band and expected loss to ``scored_arrivals``.

    The scoring code is shared with batch jobs, so identical features give identical scores. The
    five band features are used as received, not recomputed.
    """
    scorer = Scorer.load(spark, source)
    events = scorer.events(
        arrivals.with_event_time(scorer.inputs.stream("loan_arrivals"))
    )
    score_cols = ("pd", "pd_band", "lgd", "ead", "expected_loss")
    scored = events.select(
        "arrival_id", "loan_id", months.reporting_month(), *score_cols
    )
    paths = _resolve_scoring_paths(scorer, "scoring", output_dir, checkpoint_dir)
    return append_to_table(
        scored, join(paths.output, "scored_arrivals"), paths.checkpoint
    )


def stream_closed_windows(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
    window_seconds: int = WINDOW_SECONDS,
    wait_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Append final per-minute totals to ``closed_windows`` after a one-minute watermark delay.

    For consumers that cannot handle updates. Closed windows are emitted once and evicted, so state
    stays small. The number of late events dropped is written to ``late_events``.
    """
    scorer = Scorer.load(spark, source)
    window_args = (window_seconds, wait_seconds)
    paths = _resolve_scoring_paths(scorer, "closed-windows", output_dir, checkpoint_dir)
    return windows.publish_closed_windows(
        _read_scored_arrivals(scorer), *paths, *window_args
    )


def stream_window_upserts(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
    window_seconds: int = WINDOW_SECONDS,
    wait_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Upsert per-minute totals into ``live_windows``, dropping late events.

    For dashboards: new windows appear immediately, and each batch writes only the changed rows.
    An event is late if it is received a minute or more after its window ends.
    """
    scorer = Scorer.load(spark, source)
    window_args = (window_seconds, wait_seconds)
    paths = _resolve_scoring_paths(scorer, "live-windows", output_dir, checkpoint_dir)
    return windows.publish_live_table(
        _read_scored_arrivals(scorer), *paths, *window_args
    )


def stream_new_loan_register(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Maintain one row per new loan in ``loan_register``, handling duplicates and amendments.

    Each row holds the time and exposure of the loan's first and last event. Messages are
    deduplicated, and an out-of-order message can still become the first event.
    """
    events = arrivals.filter_valid_time_events(
        open_inputs(spark, source).stream("loan_arrivals")
    )
    paths = _resolve_stream_paths(spark, "register", output_dir, checkpoint_dir)
    return messages.run_loan_register(events, *paths)


def stream_scenario_losses(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Track the daily and cumulative loss that new loans add in each scenario.

    Keeps the stress test up to date between full runs. Messages are deduplicated and aggregated by
    event date.
    """
    scorer = Scorer.load(spark, source)
    paths = _resolve_scoring_paths(
        scorer, "scenario-losses", output_dir, checkpoint_dir
    )
    return messages.run_scenario_tracker(
        _read_scored_arrivals(scorer),
        scorer.scorecard,
        scorer.inputs.scenarios(),
        *paths
    )


def stream_transition_counts(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    checkpoint_dir: DirectoryPath | None = None,
) -> DataFrame:
    """Maintain monthly transition counts, handling late, duplicate and corrected records.

    After every batch, ``transition_counts`` matches a full recompute over all records so far: a
    correction or a backfilled month retracts the transitions that it replaces.
    """
    required_cols = ("record_id", "loan_id", PERIOD_COLUMN, DELINQUENCY_COLUMN)
    statuses = open_inputs(spark, source).stream("loan_months", required_cols)
    paths = _resolve_stream_paths(spark, "migration-counts", output_dir, checkpoint_dir)
    return performance.run_migration_counts(statuses, *paths)


def late_arrival_audit(
    spark: SparkSession,
    source: Source,
    window_seconds: int = WINDOW_SECONDS,
    wait_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Report the daily event count and exposure that a one-minute watermark delay could drop.

    Use it to tune the watermark delay of ``stream_closed_windows``. Messages are deduplicated.
    """
    events = open_inputs(spark, source).arrivals()
    return arrivals.audit_late_events(events, window_seconds, wait_seconds)


def arrival_band_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report arrivals whose bands are missing or inconsistent with their numeric fields.

    Streaming jobs score with the bands as received, so these events get a different PD than the
    same loan would in the panel. Duplicate rows are counted, as they are in the streaming totals.
    """
    return arrivals.find_band_mismatches(open_inputs(spark, source).arrivals())


def _resolve_stream_paths(
    spark: SparkSession,
    job: str,
    output_dir: DirectoryPath | None,
    checkpoint_dir: DirectoryPath | None,
) -> _StreamPaths:
    output_path = resolve_output_dir(spark, output_dir, job)
    return _StreamPaths(
        output_path, join(checkpoint_dir or join(output_path, "_checkpoints", job))
    )


def _resolve_scoring_paths(
    scorer: Scorer,
    job: str,
    output_dir: DirectoryPath | None,
    checkpoint_dir: DirectoryPath | None,
) -> _StreamPaths:
    spark = scorer.inputs.spark
    paths = _resolve_stream_paths(spark, job, output_dir, checkpoint_dir)
    pin_model(spark, paths.checkpoint, fingerprint(scorer.scorecard.terms))
    return paths


def _read_scored_arrivals(scorer: Scorer) -> DataFrame:
    """Read the typed arrivals stream and score the events that have a valid event time."""
    return scorer.events(
        arrivals.filter_valid_time_events(scorer.inputs.stream("loan_arrivals"))
    )

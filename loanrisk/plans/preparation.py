"""Loan file ingestion jobs: parsing, validation, the modelling base and the monthly upsert."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from loanrisk.functions.parsing import is_blank
from loanrisk.operators import deliveries, ingest, macro, panel
from loanrisk.operators.deliveries import Delivery
from loanrisk.plans.shared import macro_months
from loanrisk.schemas import LOAN_FIELDS, LOAN_FILE_WIDTH
from loanrisk.session import run_concurrently
from loanrisk.sources.filesystem import DirectoryPath, is_write_complete, join
from loanrisk.sources.inputs import CLEANED_PANEL, Source, merged_panel, open_inputs
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.sources.sinks import write_csv_report, write_figures, write_table

MACRO_MONTHS = "macro_months.parquet"
MODELING_BASE = "modeling_base.parquet"

log = logging.getLogger(__name__)


def parse_loan_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each non-blank input line into 26 typed fields.

    Empty, missing or unparseable values become null, so a malformed line never fails the load.
    """
    return ingest.parse_lines(open_inputs(spark, source).loan_lines()).drop("file_name")


def cast_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid, empty and rejected values per input file and typed field.

    Parsing silently converts invalid values to null. This report shows where that happens and the
    most frequent rejected value.
    """
    return ingest.build_reject_report(open_inputs(spark, source).loan_lines())


def quarantine_loan_lines(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Quarantine and return the input lines that cannot be loaded into the panel.

    A line is rejected if it is truncated or lacks a loan ID or a valid month. Its raw text is kept
    so the data provider can fix it. Writes ``accepted_records.parquet``, ``quarantine`` and
    ``line_counts``.
    """
    output_path = resolve_output_dir(spark, output_dir, "quarantine")
    lines = open_inputs(spark, source).loan_lines()
    line_metrics = Observation()
    rejected_metrics = Observation()
    observed_lines = lines.observe(
        line_metrics,
        count("*").alias("lines"),
        count_if(is_blank("line_text")).alias("blank"),
    )
    rejected = ingest.get_rejected_lines(observed_lines).observe(
        rejected_metrics, count("*").alias("lines")
    )
    accepted = ingest.accepted_records(lines)
    _, quarantined = run_concurrently(
        spark,
        lambda: write_table(accepted, join(output_path, "accepted_records.parquet")),
        lambda: write_table(rejected, join(output_path, "quarantine")),
    )
    skipped_count = line_metrics.get["blank"]
    rejected_count = rejected_metrics.get["lines"]
    write_figures(
        spark,
        join(output_path, "line_counts"),
        accepted=line_metrics.get["lines"] - rejected_count - skipped_count,
        refused=rejected_count,
        skipped=skipped_count,
    )
    return quarantined


def prepare_modeling_base(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Build and return the modelling base table from the loan files and macro series.

    Writes ``cleaned_panel.parquet``, ``macro_months.parquet``, ``macro_months_csv``,
    ``modeling_base.parquet`` (partitioned by month) and ``input_counts``. The raw text is parsed
    only once. Each record's line position in the delivery is stored as ``record_id``, so downstream
    jobs can tell which of two records is the correction.
    """
    inputs = open_inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir, "preparation")
    line_metrics = Observation()
    record_metrics = Observation()
    lines = inputs.loan_lines().observe(
        line_metrics,
        count("*").alias("lines"),
        count_if(ingest.field_count() == LOAN_FILE_WIDTH).alias(
            "rows_with_all_columns"
        ),
    )
    records = ingest.parse_lines(lines).select(
        col("line_id").alias("record_id"), *LOAN_FIELDS
    )
    # This observe() also splits the whole-stage codegen output, which is otherwise too large to compile.
    records = records.observe(record_metrics, count("*").alias("rows"))

    def write_macro_months() -> DataFrame:
        stored_indicators = write_table(
            macro.labelled(macro_months(inputs)), join(output_path, MACRO_MONTHS)
        )
        write_csv_report(
            stored_indicators,
            join(output_path, "macro_months_csv"),
            ["reporting_month"],
        )
        return stored_indicators

    # Write the cleaned panel without a shuffle so task retries do not inflate the observed metrics.
    cleaned, indicators = run_concurrently(
        spark,
        lambda: write_table(
            panel.clean_panel(records), join(output_path, CLEANED_PANEL)
        ),
        write_macro_months,
    )
    # Rebalance by month to avoid writing one file per task and month.
    base = macro.with_indicators(cleaned, indicators, on="reporting_month")
    base = base.hint("rebalance", "reporting_month")
    stored_base = write_table(
        base, join(output_path, MODELING_BASE), partition_by=["reporting_month"]
    )
    write_figures(
        spark,
        join(output_path, "input_counts"),
        **line_metrics.get,
        **record_metrics.get,
        columns=LOAN_FILE_WIDTH,
        columns_used=len(LOAN_FIELDS),
    )
    return stored_base.drop("record_id")


def upsert_loan_deliveries(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    delivered_on: str = "",
) -> DataFrame:
    """Upsert the delivered loan files into the stored panel and return each record's change type.

    The first run initializes ``merged_panel`` from the deduplicated input panel. Incoming records
    are then upserted by loan and month, and rejected lines are written to ``quarantine``.
    Deliveries are identified by content, so the load is idempotent and can be rerun after a
    failure. ``delivered_on`` (yyyy-MM-dd) is stored as the records' delivery date; if it is omitted,
    the date is unknown.
    """
    delivery_date = date.fromisoformat(delivered_on) if delivered_on else None
    inputs = open_inputs(spark, source)
    output_path = resolve_output_dir(spark, output_dir, "load")
    target_table = merged_panel(spark, output_path)

    def initialize_panel() -> int:
        max_record_id = None
        if target_table.latest_version() is None:
            initial_records = panel.deduplicate_wide_records(inputs.panel())
            initial_records = initial_records.withColumn("source_id", col("record_id"))
            id_metrics = Observation()
            target_table.load(
                initial_records.observe(
                    id_metrics, F.max("record_id").alias("greatest")
                ),
                version=0,
            )
            max_record_id = id_metrics.get["greatest"]
        return deliveries.get_next_record_id(target_table, max_record_id)

    def ingest_delivery() -> Delivery:
        incoming = Delivery.of(inputs.loan_lines())
        quarantine_path = join(output_path, "quarantine", f"delivery={incoming.name}")
        if not is_write_complete(spark, quarantine_path):
            write_table(incoming.refused, quarantine_path)
        return incoming

    first_record_id, delivery = run_concurrently(
        spark, initialize_panel, ingest_delivery
    )
    version = target_table.version_labelled(delivery.name)
    if version is None:
        version = target_table.latest_version() + 1
        target_table.upsert(
            delivery.as_landed(first_record_id, delivery_date), version, delivery.name
        )
    else:
        log.info("delivery %s was already merged as version %d", delivery.name, version)
    return deliveries.build_merge_report(target_table, version)

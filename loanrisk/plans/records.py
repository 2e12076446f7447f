"""Record-level reports and exports for the stored panel."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.operators import panel
from loanrisk.plans.shared import read_current_portfolio, read_raw_panel, standing_panel
from loanrisk.schemas import BAND_FEATURES, LABEL_COLUMN
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source
from loanrisk.sources.scratch import resolve_output_dir
from loanrisk.sources.sinks import write_bucketed, write_json


def loan_risk_states(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's reporting date and month, serious delinquency flag and risk state.

    Returns one row per panel row. A period that is not a valid MMyyyy yields a null date and month.
    """
    return panel.clean_panel(read_raw_panel(spark, source)).select(
        "record_id",
        "loan_id",
        "reporting_date",
        "reporting_month",
        LABEL_COLUMN,
        "risk_state",
    )


def loan_bands(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's credit score, LTV, DTI, age and balance bands.

    The bands are used as report segments and as PD model features. Nulls map to 'Missing'.
    """
    return panel.with_bands(read_raw_panel(spark, source)).select(
        "record_id", *BAND_FEATURES
    )


def dedupe_loan_months(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate to one record per loan and month, with source row and version counts.

    Shows which version was retained when a month was duplicated or corrected. The retained record
    is used as is, including its nulls.
    """
    return panel.deduplicate_with_version_counts(read_raw_panel(spark, source))


def latest_per_loan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current portfolio: the latest record for each loan.

    A late-arriving correction to an earlier month does not supersede a later month. Loans with a
    zero balance are included.
    """
    return panel.get_latest_with_history_length(read_raw_panel(spark, source))


def panel_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Audit whether each servicer delivers one on-time record per loan and month.

    Classifies each servicer's rows as duplicate, missing a key, superseded or retained, and counts
    the retained records that follow a reporting gap or arrived two or more months late.
    """
    return panel.audit_integrity(read_raw_panel(spark, source))


def bucket_panel(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    table: str = "standing_panel",
    buckets: int = 0,
) -> DataFrame:
    """Write the deduplicated panel to a catalog table bucketed by loan.

    Most reports start by shuffling the panel by loan. Reading this table avoids that shuffle, so
    its cost is paid once for a day's reports. The bucket count defaults to the number of shuffle
    partitions. Duplicates and superseded records are removed first, so no single loan skews a bucket.
    """
    path = join(resolve_output_dir(spark, output_dir, "export"), table)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = standing_panel(spark, source).drop("month")
    return write_bucketed(records, table, path, "loan_id", buckets)


def export_scoring_events(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Write the current portfolio to ``scoring_events`` in the feed's JSON format and read it back.

    Lets existing loans use the same scoring service as new ones. Each loan's latest record becomes
    one event, timestamped at the start of its reporting month.
    """
    events = panel.to_scoring_events(read_current_portfolio(spark, source))
    return write_json(
        events, join(resolve_output_dir(spark, output_dir, "export"), "scoring_events")
    )

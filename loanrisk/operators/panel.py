"""The loan-month panel: derived columns, deduplication and integrity checks.

A record is *keyed* if it has a loan ID and a valid month. Deduplication keeps the record with the
highest ``record_id`` per loan and month, called the *standing* record. This leaves at most one
record per loan and calendar month, which bounds the size of every per-loan window.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    lag,
    lit,
    size,
    struct,
)

from loanrisk.functions import months
from loanrisk.functions.bands import (
    build_band_columns,
    risk_state,
    serious_delinquency_flag,
)
from loanrisk.operators.ordering import first_per_key, deduplicate_mostly_unique_keys
from loanrisk.schemas import (
    DELINQUENCY_COLUMN,
    EVENT_FIELDS,
    LABEL_COLUMN,
    PERIOD_COLUMN,
)

LOAN_MONTH_KEY = ("loan_id", "month")
STATUS_FIELDS = ("servicer_name", "current_actual_upb", DELINQUENCY_COLUMN)


def loan_history_window() -> WindowSpec:
    """Return a window over deduplicated records, partitioned by loan and ordered by month."""
    return Window.partitionBy("loan_id").orderBy("month")


def with_month(records: DataFrame) -> DataFrame:
    """Add ``month``, null where the reporting period is not valid."""
    return records.withColumn("month", months.period_to_month(PERIOD_COLUMN))


def collect_distinct_months(records: DataFrame) -> list[int]:
    """Collect the distinct ``month`` values to the driver. There are at most 120,000."""
    return records.agg(collect_set("month")).first()[0]


def with_bands(records: DataFrame, *names: str) -> DataFrame:
    """Add the named standard band columns, or all five if no names are given."""
    return records.withColumns(build_band_columns(*names))


def with_label(records: DataFrame) -> DataFrame:
    """Add the serious delinquency flag."""
    return records.withColumn(LABEL_COLUMN, serious_delinquency_flag())


def clean_panel(records: DataFrame) -> DataFrame:
    """Add the serious delinquency flag, reporting date and month, all five bands and risk state."""
    derived_cols = {
        LABEL_COLUMN: serious_delinquency_flag(),
        "reporting_date": months.month_start_date("month"),
        "reporting_month": months.format_month(),
        **build_band_columns(),
        "risk_state": risk_state(),
    }
    return with_month(records).withColumns(derived_cols).drop("month")


def keyed_records(records: DataFrame) -> DataFrame:
    """Filter to records with a loan ID and a valid reporting period, and add ``month``."""
    valid_records = records.filter(
        col("loan_id").isNotNull() & months.is_valid_period(PERIOD_COLUMN)
    )
    return valid_records.withColumn(
        "month", months.valid_period_to_month(PERIOD_COLUMN)
    )


def standing(valid_records: DataFrame) -> DataFrame:
    """Deduplicate keyed records by loan and month, keeping the highest ``record_id``."""
    return first_per_key(valid_records, LOAN_MONTH_KEY, [desc("record_id")])


def latest(valid_records: DataFrame) -> DataFrame:
    """Return each loan's latest keyed record by month, breaking ties by highest ``record_id``."""
    return first_per_key(valid_records, ["loan_id"], [desc("month"), desc("record_id")])


def standing_records(records: DataFrame) -> DataFrame:
    """Drop records with invalid keys from a raw panel and deduplicate by loan and month."""
    return standing(keyed_records(records))


def deduplicate_wide_records(records: DataFrame) -> DataFrame:
    """Deduplicate wide rows like ``standing_records``, skipping the shuffle for most unique keys."""
    return deduplicate_mostly_unique_keys(
        keyed_records(records), LOAN_MONTH_KEY, [desc("record_id")]
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return the current portfolio from a raw panel: the latest keyed record for each loan."""
    return latest(keyed_records(records))


def deduplicate_with_version_counts(records: DataFrame) -> DataFrame:
    """Deduplicate by loan and month, adding each key's input row count and version count."""
    versions = (
        keyed_records(records)
        .groupBy(*LOAN_MONTH_KEY, "record_id", *STATUS_FIELDS)
        .count()
    )
    deduplicated = versions.groupBy(*LOAN_MONTH_KEY).agg(
        F.max(struct("record_id", *STATUS_FIELDS)).alias("standing"),
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
    )
    return deduplicated.select(
        "loan_id", months.reporting_month(), "standing.*", "row_count", "version_count"
    )


def get_latest_with_history_length(records: DataFrame) -> DataFrame:
    """Return each loan's latest record and its number of distinct reporting months."""
    per_loan = (
        keyed_records(records)
        .groupBy("loan_id")
        .agg(
            F.max(struct("month", "record_id", *STATUS_FIELDS)).alias("latest"),
            size(collect_set("month")).cast("bigint").alias("months_observed"),
        )
    )
    return per_loan.select("loan_id", "latest.*", "months_observed").select(
        "loan_id",
        "record_id",
        months.reporting_month(),
        "servicer_name",
        "current_actual_upb",
        risk_state().alias("risk_state"),
        "months_observed",
    )


def audit_integrity(records: DataFrame) -> DataFrame:
    """Count duplicate rows and unkeyed, superseded, standing, after-gap and late records by servicer."""
    has_valid_key = col("loan_id").isNotNull() & months.is_valid_period(
        PERIOD_COLUMN
    ).eqNullSafe(True)
    raw_counts = (
        records.groupBy("record_id", "servicer_name", has_valid_key.alias("keyed"))
        .count()
        .groupBy("servicer_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_if("keyed").alias("keyed_records"),
            count_if(~col("keyed")).alias("unkeyed_records"),
        )
    )
    month = col("month")
    deduplicated_counts = (
        standing_records(records)
        .withColumn(
            "months_since_previous", month - lag(month).over(loan_history_window())
        )
        .groupBy(col("servicer_name").alias("standing_servicer"))
        .agg(
            count("*").alias("standing_records"),
            count_if(col("months_since_previous") > 1).alias("after_gap_records"),
            count_if(months.date_to_month("delivered_on") - month >= 2).alias(
                "late_records"
            ),
        )
    )
    join_condition = col("servicer_name").eqNullSafe(col("standing_servicer"))
    return (
        raw_counts.join(deduplicated_counts, join_condition, "left")
        .fillna(0)
        .selectExpr(
            "servicer_name",
            "row_count",
            "row_count - keyed_records - unkeyed_records AS repeated_rows",
            "unkeyed_records",
            "keyed_records - standing_records AS superseded_records",
            "standing_records",
            "after_gap_records",
            "late_records",
        )
    )


def to_scoring_events(loans: DataFrame) -> DataFrame:
    """Convert keyed records to the new-loan event schema, timestamped at the start of the month."""
    event_time = concat(months.format_month(), lit("-01 00:00:00"))
    return with_bands(loans).withColumn("event_time", event_time).select(*EVENT_FIELDS)

"""Upserts of delivered loan files into the stored panel."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from loanrisk.functions import months
from loanrisk.operators.fingerprint import fingerprint
from loanrisk.operators.ingest import accepted_records, get_rejected_lines
from loanrisk.operators.key_filter import hash_keys, split_by_hashes
from loanrisk.operators.panel import (
    LOAN_MONTH_KEY,
    STATUS_FIELDS,
    collect_distinct_months,
    standing,
)
from loanrisk.schemas import LOAN_FIELDS, PERIOD_COLUMN
from loanrisk.session import run_concurrently
from loanrisk.sources.keyed_table import KeyedTable
from loanrisk.sources.scratch import materialize


@dataclass(frozen=True)
class Delivery:
    """A delivery's lines, split once into deduplicated records and rejected lines.

    ``name`` is a fingerprint of both, including their file names, so it also reflects which
    duplicate is kept. It excludes line ids, which vary with how the input files are split.
    """

    records: DataFrame
    refused: DataFrame
    name: str

    @classmethod
    def of(cls, lines: DataFrame) -> Self:
        """Build a delivery by validating, deduplicating and fingerprinting its lines."""
        records, rejected = run_concurrently(
            lines.sparkSession,
            lambda: materialize(deduplicate_delivery(lines), "delivered"),
            lambda: materialize(get_rejected_lines(lines), "refused"),
        )
        # xxhash64 skips nulls, so also hash a null indicator for each field.
        record_hashes = records.select(
            xxhash64("file_name", *LOAN_FIELDS, *map(isnull, LOAN_FIELDS))
        )
        all_hashes = record_hashes.union(
            rejected.select(xxhash64("file_name", "line_text"))
        )
        return cls(records, rejected, fingerprint(all_hashes.toDF("row_hash")))

    def as_landed(self, first_record_id: int, delivered_on: date | None) -> DataFrame:
        """Assign new unique record ids and the delivery date, keeping line_id as ``source_id``."""
        metadata_columns = {
            "source_id": col("record_id"),
            "record_id": monotonically_increasing_id() + first_record_id,
            "delivered_on": lit(delivered_on).cast("date"),
        }
        return self.records.withColumns(metadata_columns)


def deduplicate_delivery(lines: DataFrame) -> DataFrame:
    """Deduplicate a delivery to one record per loan and month, using line_id as ``record_id``."""
    records = accepted_records(lines).withColumnRenamed("line_id", "record_id")
    return standing(
        records.withColumn("month", months.valid_period_to_month(PERIOD_COLUMN))
    )


def build_merge_report(panel: KeyedTable, version: int) -> DataFrame:
    """Return the panel as of ``version``, marking each record as inserted, updated or kept.

    Only records that the delivery may have replaced are joined; the rest bypass the shuffle.
    """
    record = struct("source_id", *STATUS_FIELDS)
    previous = panel.read(version - 1).select(*LOAN_MONTH_KEY, record.alias("stored"))
    delivered = panel.read_changes(version).select(
        *LOAN_MONTH_KEY, record.alias("delivered")
    )
    is_affected_month = col("month").isin(collect_distinct_months(delivered))
    delivered_hashes = hash_keys(delivered, LOAN_MONTH_KEY)
    candidates, unmatched = split_by_hashes(
        previous.filter(is_affected_month), LOAN_MONTH_KEY, delivered_hashes
    )
    joined = candidates.join(delivered, list(LOAN_MONTH_KEY), "full")
    unchanged = unmatched.unionByName(previous.filter(~is_affected_month))
    merged = joined.unionByName(unchanged, allowMissingColumns=True)
    change_type = (
        when(isnull("stored"), "inserted")
        .when(isnull("delivered"), "kept")
        .otherwise("updated")
    )
    return merged.withColumn("winner", coalesce("delivered", "stored")).select(
        "loan_id",
        months.reporting_month(),
        change_type.alias("change_type"),
        "winner.*",
    )


def get_next_record_id(panel: KeyedTable, max_record_id: int | None = None) -> int:
    """Return an id above all stored ids, whose maximum is in the latest non-empty version.

    A caller that has just written the panel can pass ``max_record_id`` to avoid reading it.
    """
    if max_record_id is not None:
        return max_record_id + 1
    all_versions = panel.read_versions()
    for version in range(panel.latest_version(), -1, -1):
        max_record_id = (
            all_versions.filter(col("version") == version)
            .agg(F.max("record_id"))
            .first()[0]
        )
        if max_record_id is not None:
            return max_record_id + 1
    return 0

"""Incrementally update migration counts from a stream of performance records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanrisk.operators.ledger import MigrationLedger
from loanrisk.operators.panel import standing_records
from loanrisk.sources.filesystem import DirectoryPath
from loanrisk.streaming.runner import run_available_now


def run_migration_counts(
    records_df: DataFrame, output_dir: DirectoryPath, checkpoint_dir: DirectoryPath
) -> DataFrame:
    """Apply each batch to the ledger in ``output_dir``, and return its monthly counts.

    Late records are always accepted. Loan histories are stored in the ledger table rather than in
    streaming state, so they need no watermark and persist across restarts.
    """
    spark = records_df.sparkSession
    ledger = MigrationLedger.at(spark, output_dir)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.apply(
            standing_records(batch_df), precedence=col("record_id"), version=batch_id
        )

    run_available_now(
        spark, records_df.writeStream.foreachBatch(apply_batch), checkpoint_dir
    )
    if ledger.counts.latest_version() is None:
        apply_batch(spark.createDataFrame([], records_df.schema), 0)
    return ledger.monthly_counts()

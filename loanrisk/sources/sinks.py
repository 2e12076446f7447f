"""Writers for tables and reports. Each overwrites any existing output at the target path."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from loanrisk.functions.columns import ColumnOrName
from loanrisk.sources.filesystem import to_absolute_uri

# Use standard CSV quoting, preserve whitespace and format timestamps in UTC.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
# Regardless of session config, remove stale partitions on overwrite and emit a _SUCCESS marker
# to distinguish completed writes from failed ones.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

log = logging.getLogger(__name__)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: int | str
) -> DataFrame:
    """Write Parquet in parallel with the given writer ``options`` and return the stored rows."""
    _create_writer(rows).options(**options).partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(rows.columns) if partition_by else stored_df


def write_bucketed(
    rows: DataFrame, table_name: str, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Write and return a catalog table bucketed by ``key``, with one sorted file per bucket."""
    writer = (
        _create_writer(rows.repartition(num_buckets, key))
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    # The catalog would resolve a relative path against its warehouse directory.
    writer.saveAsTable(
        table_name, format="parquet", path=to_absolute_uri(rows.sparkSession, path)
    )
    return rows.sparkSession.table(table_name)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with headers in parallel. Use for results that scale with portfolio size."""
    _create_writer(rows).options(**_CSV_OPTIONS).csv(path)


def write_csv_report(
    report: DataFrame, path: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write a single sorted CSV file with a header. Use only for aggregated results."""
    write_csv(report.repartition(1).sortWithinPartitions(*order_by), path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv`` or ``write_csv_report``."""
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine=True).csv(path)


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON lines in parallel and return the stored rows."""
    _create_writer(rows).json(path)
    return rows.sparkSession.read.schema(rows.schema).json(path)


def write_figures(spark: SparkSession, path: str, **figures: int) -> None:
    """Log job metrics and write them alongside the job's output as a single JSON object."""
    log.info("%s: %s", path, figures)
    _create_writer(
        spark.range(1, numPartitions=1).select(lit(json.dumps(figures)))
    ).text(path)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").options(**_WRITE_OPTIONS)

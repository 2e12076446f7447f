"""Readers for raw source files. Each returns rows in the matching landing table's schema."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    raise_error,
    shiftleft,
    struct,
)
from pyspark.sql.streaming import DataStreamReader

from loanrisk.sources.filesystem import DirectoryPath, join

DATE_HEADER = "observation_date"
MAX_BROADCAST_FILES = 200_000

_FILE_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
# A line_id is a block number followed by the 33-bit row counter of monotonically_increasing_id().
_ROW_BITS = 33
_BLOCKS_PER_DELIVERY = 2**29


def read_loan_files(spark: SparkSession, directory: DirectoryPath) -> DataFrame:
    """Read the lines of all loan files in a directory as line_id, file_name, line_text.

    ``line_id`` increases with file path, then with line position. It is derived from the input
    split's start offset, so assigning IDs does not shuffle the lines and large files are still
    read in parallel.
    """
    text_df = _scan(spark, directory, "text")
    lines_df = text_df.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        (monotonically_increasing_id() % 2**_ROW_BITS).alias("row_in_task"),
        _line_text(),
    )
    offsets_df = _compute_file_block_offsets(spark, directory)
    if len(text_df.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets_df = broadcast(offsets_df)
    block_index = expr("first_block + split_start div block_size")
    line_id = shiftleft(block_index, _ROW_BITS) + col("row_in_task")
    return lines_df.join(offsets_df, "path").select(
        line_id.alias("line_id"), "file_name", "line_text"
    )


def read_macro_files(spark: SparkSession, directory: DirectoryPath) -> DataFrame:
    """Read one CSV per series into string columns: series_id, observation_date, observed_value.

    The series ID comes from the value column's header. Files are read together with an explicit
    schema, so the '.' placeholder for unpublished values cannot change a column's type. A missing
    header fails the job, since that series would otherwise be silently dropped.
    """
    raw_df = (
        spark.read.schema("observation_date string, observed_value string")
        .options(recursiveFileLookup=True, escape='"')
        .csv(join(directory))
        .withColumn("path", col("_metadata.file_path"))
    )
    is_header = col("observation_date").eqNullSafe(DATE_HEADER)
    value_header = coalesce(first("observed_value"), lit("")).alias("heading")
    headers_df = raw_df.filter(is_header).groupBy("path").agg(value_header)
    header_error = raise_error(
        concat(lit(f"no header '{DATE_HEADER},<series>' in "), "path")
    )
    series_id = coalesce("heading", header_error).alias("series_id")
    observations_df = raw_df.filter(~is_header).join(headers_df, "path", "left")
    return observations_df.select(series_id, "observation_date", "observed_value")


def stream_event_files(reader: DataStreamReader, directory: DirectoryPath) -> DataFrame:
    """Stream lines from JSON files in a directory. Raw files have no IDs, so line_id is null."""
    lines_df = reader.options(**_FILE_OPTIONS).text(join(directory))
    return lines_df.select(
        lit(None).cast("bigint").alias("line_id"),
        col("_metadata.file_name").alias("file_name"),
        _line_text(),
    )


def get_oldest_and_newest_files(
    spark: SparkSession, directory: DirectoryPath
) -> set[str]:
    """Return the paths of the oldest and newest files by modification time, if any exist."""
    sort_key = struct("modificationTime", "path")
    paths_df = _scan(spark, directory, "binaryFile").agg(
        F.min(sort_key).path, F.max(sort_key).path
    )
    return set(paths_df.first()) - {None}


def _line_text() -> Column:
    """Strip the trailing CR left by a CRLF line ending, preserving other carriage returns."""
    stripped_line = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return stripped_line.alias("line_text")


def _compute_file_block_offsets(
    spark: SparkSession, directory: DirectoryPath
) -> DataFrame:
    """Compute each file's starting block, numbering equal-sized blocks across files in path order.

    Uses only the file listing (one row per file) and does not read file contents.
    """
    sizes_df = _scan(spark, directory, "binaryFile").selectExpr(
        "_metadata.file_path AS path",
        "length",
        f"sum(length) OVER () div {_BLOCKS_PER_DELIVERY} + 1 AS block_size",
    )
    block_count = expr("length div block_size + 1")
    first_block = F.sum(block_count).over(Window.orderBy("path")) - block_count
    return sizes_df.select("path", "block_size", first_block.alias("first_block"))


def _scan(spark: SparkSession, directory: DirectoryPath, file_format: str) -> DataFrame:
    return spark.read.format(file_format).options(**_FILE_OPTIONS).load(join(directory))

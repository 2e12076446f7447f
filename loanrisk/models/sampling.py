"""Deterministic sampling, train/test splits and pre-training label checks.

Sampling is based on a hash of a key and a seed. Unlike a random number generator, this does not
depend on input partitioning, so results are stable across task retries and cluster sizes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from loanrisk.functions.bands import serious_delinquency_flag
from loanrisk.functions.columns import ColumnOrName
from loanrisk.schemas import DELINQUENCY_COLUMN, LABEL_COLUMN

SEED = 50
SAMPLE_FRACTION = 0.1
TRAIN_FRACTION = 0.75
TRAIN, TEST = "train", "test"

_RANDOM_BITS = 53


def sample_rows(
    df: DataFrame,
    key: ColumnOrName,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Keep each key's rows with probability ``fraction``. A larger fraction yields a superset."""
    return df.filter(_hash_to_uniform(key, seed, "sample") < fraction)


def assign_split(
    key: ColumnOrName, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign 'train' or 'test' from the key and seed alone, independently of ``sample_rows``."""
    return when(_hash_to_uniform(key, seed, "split") < train_fraction, TRAIN).otherwise(
        TEST
    )


def split_loans(records: DataFrame) -> DataFrame:
    """Return each loan's split, row count and number of seriously delinquent rows."""
    loans = (
        records.filter(col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(
            count("*").alias("row_count"),
            F.sum(serious_delinquency_flag()).alias("serious_rows"),
        )
    )
    return loans.select(
        "loan_id", assign_split("loan_id").alias("side"), "row_count", "serious_rows"
    )


def summarize_labels(records: DataFrame) -> DataFrame:
    """Count the rows, loans and rows with unknown delinquency status for each label value."""
    label_counts = (
        records.groupBy(serious_delinquency_flag().alias(LABEL_COLUMN), "loan_id")
        .agg(
            count("*").alias("rows"),
            count_if(isnull(DELINQUENCY_COLUMN)).alias("unknown"),
        )
        .groupBy(LABEL_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            count("loan_id").alias("loan_count"),
            F.sum("unknown").alias("unknown_status_rows"),
        )
    )
    global_window = Window.partitionBy()
    total_rows = F.sum("row_count").over(global_window)
    return label_counts.select(
        LABEL_COLUMN,
        "row_count",
        (col("row_count") / total_rows).alias("row_share"),
        "loan_count",
        "unknown_status_rows",
        total_rows.alias("total_rows"),
        count("*").over(global_window).cast("int").alias("class_count"),
    )


def _hash_to_uniform(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    key_hash = xxhash64(lit(f"{salt}:{seed}"), key)
    return shiftrightunsigned(key_hash, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)

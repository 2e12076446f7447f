"""Streaming jobs that count each message exactly once, despite late or duplicate delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from loanrisk.functions.loss import exposure_at_default
from loanrisk.functions.parsing import to_utc_date
from loanrisk.models.scorecard import Scorecard
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.keyed_table import KeyedTable
from loanrisk.streaming.runner import upsert_batches
from loanrisk.stress.shocks import FACTORS, scenario_losses

_SCENARIO_DAY_KEY = ("scenario", "event_date")
_NUM_SALT_BUCKETS = 4096


def deduplicate_messages(messages_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate messages using streaming state, emitting each in the first batch it appears in.

    A single ``dropDuplicates`` would shuffle all duplicates of a message to one task. To avoid
    skew, deduplicate on salted keys first, so at most one row per salt reaches the second pass.
    """
    salted_df = messages_df.withColumn("salt", spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        salted_df.dropDuplicates([*keys, "salt"])
        .drop("salt")
        .dropDuplicates(list(keys))
    )


def run_loan_register(
    events_df: DataFrame, output_dir: DirectoryPath, checkpoint_dir: DirectoryPath
) -> DataFrame:
    """Maintain each loan's first and last arrival event in ``loan_register``; return the table."""

    def aggregate_by_loan(df: DataFrame) -> DataFrame:
        return df.groupBy("loan_id").agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("message_count").alias("message_count"),
        )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        event = struct("event_timestamp", "arrival_id", "ead")
        initial_aggregates = {"first": event, "last": event, "message_count": lit(1)}
        return aggregate_by_loan(batch_df.withColumns(initial_aggregates))

    messages_df = events_df.filter(col("loan_id").isNotNull()).select(
        "arrival_id", "loan_id", "event_timestamp", exposure_at_default().alias("ead")
    )
    deduplicated_df = deduplicate_messages(messages_df, ["arrival_id", "loan_id"])
    path = join(output_dir, "loan_register")
    table = KeyedTable(
        events_df.sparkSession, path, ["loan_id"], combine=aggregate_by_loan
    )
    return upsert_batches(
        deduplicated_df, table, checkpoint_dir, aggregate_batch
    ).selectExpr(
        "loan_id",
        "first.event_timestamp AS first_event_time",
        "first.ead AS first_ead",
        "last.event_timestamp AS last_event_time",
        "last.ead AS last_ead",
        "message_count",
    )


def run_scenario_tracker(
    scored_df: DataFrame,
    scorecard: Scorecard,
    scenarios_df: DataFrame,
    output_dir: DirectoryPath,
    checkpoint_dir: DirectoryPath,
) -> DataFrame:
    """Maintain the expected loss from new loans per scenario and day in ``scenario_losses``.

    Returns the table with a running total of expected loss for each scenario.
    """
    metrics = {
        "event_count": lit(1),
        "total_ead": col("ead"),
        "total_expected_loss": col("expected_loss"),
    }

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(*_SCENARIO_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )

    def compute_batch_losses(batch_df: DataFrame) -> DataFrame:
        return aggregate_by_day(
            scenario_losses(batch_df, scorecard, scenarios_df).withColumns(metrics)
        )

    event_date = to_utc_date("event_timestamp").alias("event_date")
    messages_df = scored_df.select(
        "arrival_id", event_date, "log_odds", "lgd", "ead", *FACTORS
    )
    deduplicated_df = deduplicate_messages(messages_df, ["arrival_id"])
    path = join(output_dir, "scenario_losses")
    table = KeyedTable(
        scored_df.sparkSession, path, _SCENARIO_DAY_KEY, combine=aggregate_by_day
    )
    daily_df = upsert_batches(
        deduplicated_df, table, checkpoint_dir, compute_batch_losses
    )
    window = Window.partitionBy("scenario").orderBy("event_date")
    return daily_df.withColumn(
        "cumulative_expected_loss", F.sum("total_expected_loss").over(window)
    )

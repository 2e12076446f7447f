"""Aggregates of scored new loans by time window and PD band, published in three ways.

* ``publish_snapshots`` includes all late events and rewrites the full result.
* ``publish_closed_windows`` writes a window once the watermark passes it, then evicts its state.
* ``publish_live_table`` upserts the rows changed by each batch.

Spark partially aggregates events before the shuffle, so a burst in one minute is not a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    isnull,
    unix_seconds,
    unix_timestamp,
    when,
    zeroifnull,
)

from loanrisk.functions.columns import sum_where
from loanrisk.functions.loss import build_loss_aggregates
from loanrisk.operators.arrivals import (
    WATERMARK_DELAY_SECONDS,
    WINDOW_SECONDS,
    window_deadline,
)
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.keyed_table import KeyedTable
from loanrisk.sources.scratch import materialize
from loanrisk.sources.sinks import (
    read_csv,
    write_csv_report,
    write_figures,
    write_table,
)
from loanrisk.streaming.runner import (
    last_committed_batch,
    run_available_now,
    upsert_batches,
)

WINDOW_KEY = ("window_start", "pd_band")
_EVENT_COUNT_AGGREGATIONS = {"events": F.sum, "newest": F.max, "new_loan_count": F.sum}


def aggregate_by_window(
    scored_df: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute count, mean PD, exposure and expected loss per window and band (batch or stream)."""
    window = F.window("event_timestamp", f"{window_seconds} seconds")
    totals_df = scored_df.groupBy(window, "pd_band").agg(
        *build_loss_aggregates("new_loan_count")
    )
    bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    return totals_df.select(*bounds, "*").drop("window")


def roll_up_bands(totals_df: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_by_window`` across PD bands to one row per window."""
    return totals_df.groupBy("window_start", "window_end").agg(
        F.sum("new_loan_count").alias("new_loan_count"),
        F.sum("total_ead").alias("total_ead"),
        expr("sum(avg_pd * new_loan_count) / sum(new_loan_count)").alias("avg_pd"),
        F.sum("total_expected_loss").alias("total_expected_loss"),
    )


def publish_snapshots(
    scored_df: DataFrame,
    output_dir: DirectoryPath,
    checkpoint_dir: DirectoryPath,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Write a CSV snapshot of all totals to ``batch_<n>`` after each batch; return the latest."""
    spark = scored_df.sparkSession
    totals_df = aggregate_by_window(scored_df, window_seconds)

    def write_snapshot(snapshot_df: DataFrame, batch_id: int) -> None:
        write_csv_report(snapshot_df, join(output_dir, f"batch_{batch_id}"), WINDOW_KEY)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_snapshot)
    run_available_now(spark, writer, checkpoint_dir)
    last_batch_id = last_committed_batch(spark, checkpoint_dir)
    if last_batch_id is None:
        return spark.createDataFrame([], totals_df.schema)
    return read_csv(spark, join(output_dir, f"batch_{last_batch_id}"), totals_df.schema)


def publish_closed_windows(
    scored_df: DataFrame,
    output_dir: DirectoryPath,
    checkpoint_dir: DirectoryPath,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Append each window to ``closed_windows`` once the watermark passes its end.

    ``late_events`` reports how many events were published, are pending, or were dropped as late.
    Spark's dropped-row metric is measured after partial aggregation, so it counts groups. To count
    events, a second branch bypasses the watermark and updates ``event_tally`` in each batch.
    """
    spark = scored_df.sparkSession
    path = join(output_dir, "closed_windows")
    counts_table = KeyedTable(spark, join(output_dir, "event_tally"), ["deadline"])
    watermarked_df = scored_df.withWatermark(
        "event_timestamp", f"{delay_seconds} seconds"
    )
    totals_df = aggregate_by_window(watermarked_df, window_seconds)
    event_times_df = scored_df.select(
        window_deadline(window_seconds, delay_seconds).alias("deadline"),
        unix_seconds("event_timestamp").alias("newest"),
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = batch_df.groupBy(*totals_df.columns, "deadline").agg(
            count("deadline").alias("events"), F.max("newest").alias("newest")
        )
        aggregated_df = materialize(aggregated_df, "window-batch")
        closed_df = aggregated_df.filter("deadline IS NULL").select(totals_df.columns)
        write_table(closed_df, join(path, f"batch_id={batch_id}"))
        counts_df = aggregated_df.select("deadline", *_EVENT_COUNT_AGGREGATIONS)
        if batch_id:
            counts_df = counts_df.unionByName(counts_table.read(batch_id - 1))
        counts_table.replace(_merge_closed_windows(counts_df), batch_id)

    combined_df = totals_df.unionByName(event_times_df, allowMissingColumns=True)
    run_available_now(
        spark, combined_df.writeStream.foreachBatch(publish_batch), checkpoint_dir
    )
    last_batch_id = last_committed_batch(spark, checkpoint_dir)
    if last_batch_id is None:
        return spark.createDataFrame([], totals_df.schema)
    write_figures(
        spark,
        join(output_dir, "late_events"),
        **_collect_event_metrics(counts_table.read(last_batch_id)),
    )
    published_df = spark.read.schema(totals_df.schema).parquet(path)
    return published_df.filter(col("batch_id") <= last_batch_id).drop("batch_id")


def _merge_closed_windows(counts_df: DataFrame) -> DataFrame:
    """Aggregate counts to one row per open window and one null-deadline row for all closed ones."""
    is_open = col("deadline") > counts_df.agg(F.max("newest")).scalar()
    grouped = counts_df.withColumn("deadline", when(is_open, col("deadline"))).groupBy(
        "deadline"
    )
    return grouped.agg(
        *(
            agg_fn(name).alias(name)
            for name, agg_fn in _EVENT_COUNT_AGGREGATIONS.items()
        )
    )


def _collect_event_metrics(counts_df: DataFrame) -> dict[str, int]:
    published_count = zeroifnull(F.sum("new_loan_count"))
    metrics_df = counts_df.agg(
        published_count.alias("published_events"),
        sum_where(isnotnull("deadline"), "events").alias("waiting_events"),
        (sum_where(isnull("deadline"), "events") - published_count).alias(
            "dropped_late_events"
        ),
    )
    return metrics_df.first().asDict()


def publish_live_table(
    scored_df: DataFrame,
    output_dir: DirectoryPath,
    checkpoint_dir: DirectoryPath,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Upsert the totals that each batch changes into ``live_windows``, and return that table.

    Late events are filtered by arrival time rather than by a watermark, so the result is
    independent of batch boundaries. State is one row per window and band, regardless of volume.
    """
    is_on_time = unix_timestamp("received_at") < window_deadline(
        window_seconds, delay_seconds
    )
    totals_df = aggregate_by_window(scored_df.filter(is_on_time), window_seconds)
    table = KeyedTable(
        scored_df.sparkSession, join(output_dir, "live_windows"), WINDOW_KEY
    )
    return upsert_batches(totals_df, table, checkpoint_dir)

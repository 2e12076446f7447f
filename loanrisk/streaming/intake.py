"""Ingest JSON events from the feed and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from loanrisk.operators.arrivals import parse_event_lines
from loanrisk.schemas import EVENT_FIELDS
from loanrisk.sources.filesystem import DirectoryPath, exists, join
from loanrisk.sources.sinks import write_table
from loanrisk.streaming.runner import run_available_now

_ACCEPTED_COLUMNS = ("line_id", *EVENT_FIELDS, "event_timestamp")


def accepted_events(lines_df: DataFrame) -> DataFrame:
    """Parse lines into events, keeping only well-formed JSON objects with a valid event time."""
    return parse_event_lines(lines_df).filter(isnull("refusal"))


def run_ingestion(
    lines_df: DataFrame, output_dir: DirectoryPath, checkpoint_dir: DirectoryPath
) -> DataFrame:
    """Append events to ``accepted_events`` and invalid lines to ``quarantine``; return the events.

    Each batch writes its own partition in both tables and overwrites it on retry, so every line
    appears exactly once across the two tables, even after a restart.
    """
    spark = lines_df.sparkSession
    accepted_path = join(output_dir, "accepted_events")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_id={batch_id}"
        reason = col("refusal")
        batch_df.persist()
        try:
            accepted_df = batch_df.filter(reason.isNull()).select(*_ACCEPTED_COLUMNS)
            write_table(accepted_df, join(accepted_path, partition))
            rejected_df = batch_df.filter(reason.isNotNull()).select(
                "line_id", "file_name", reason.alias("reason"), "line_text"
            )
            write_table(rejected_df, join(output_dir, "quarantine", partition))
        finally:
            batch_df.unpersist()

    # Keep the raw text only for rejected lines, which halves the cached batch's memory usage.
    parsed_df = parse_event_lines(lines_df).withColumn(
        "line_text", when(col("refusal").isNotNull(), col("line_text"))
    )
    run_available_now(
        spark, parsed_df.writeStream.foreachBatch(write_batch), checkpoint_dir
    )
    schema = parsed_df.select(*_ACCEPTED_COLUMNS).schema
    if not exists(spark, accepted_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(accepted_path).drop("batch_id")

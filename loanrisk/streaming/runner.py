"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanrisk.sources.filesystem import (
    DirectoryPath,
    join,
    list_directory,
    resolve_hadoop_path,
)
from loanrisk.sources.keyed_table import KeyedTable
from loanrisk.sources.scratch import is_local_master

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: DirectoryPath
) -> None:
    """Resume from the checkpoint, process all available input, then stop."""
    writer = writer.option("checkpointLocation", join(checkpoint_dir)).trigger(
        availableNow=True
    )
    with _override_settings(spark, _state_store_settings(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def last_committed_batch(
    spark: SparkSession, checkpoint_dir: DirectoryPath
) -> int | None:
    """Return the last committed batch ID. Later batch outputs do not belong to this checkpoint."""
    commit_files = list_directory(spark, join(checkpoint_dir, "commits"))
    return max((int(name) for name in commit_files if name.isdigit()), default=None)


def pin_model(
    spark: SparkSession, checkpoint_dir: DirectoryPath, model_name: str
) -> None:
    """Pin a checkpoint to a model, raising ValueError if it is already pinned to another."""
    marker_dir = join(checkpoint_dir, "model")
    if other_models := set(list_directory(spark, marker_dir)) - {model_name}:
        raise ValueError(
            f"the checkpoint {checkpoint_dir} holds results of model {other_models.pop()}, not of "
            f"{model_name}; give the new model its own output and checkpoint folders"
        )
    filesystem, marker_path = resolve_hadoop_path(spark, join(marker_dir, model_name))
    filesystem.createNewFile(marker_path)


def append_to_table(
    stream_df: DataFrame, path: str, checkpoint_dir: DirectoryPath
) -> DataFrame:
    """Append a stream to a Parquet table exactly once, and return the whole table."""
    spark = stream_df.sparkSession
    run_available_now(
        spark,
        stream_df.writeStream.format("parquet").option("path", path),
        checkpoint_dir,
    )
    return spark.read.schema(stream_df.schema).parquet(path)


def upsert_batches(
    updates_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: DirectoryPath,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Transform and upsert each micro-batch using its ID as the version, then return the table."""
    spark = updates_df.sparkSession

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(transform_batch(batch_df), batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_available_now(spark, writer, checkpoint_dir)
    if table.latest_version() is None:
        return transform_batch(spark.createDataFrame([], updates_df.schema))
    return table.read()


def _state_store_settings(spark: SparkSession) -> dict[str, str]:
    if is_local_master(spark):
        # Cap state partitions: each commits files in every batch, and they are never coalesced.
        cores = spark.sparkContext.defaultParallelism
        return {
            _SHUFFLE_PARTITIONS_CONF: str(
                min(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))
            )
        }
    # Per-message state outgrows the heap, so use RocksDB unless a provider is already configured.
    return {
        _STATE_STORE_CONF: spark.conf.get(_STATE_STORE_CONF, None) or _ROCKSDB_PROVIDER
    }


@contextmanager
def _override_settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A query retains the settings it started with."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

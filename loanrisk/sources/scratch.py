"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanrisk.sources.filesystem import DirectoryPath, join, resolve_hadoop_path
from loanrisk.sources.sinks import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_PART = 300_000

_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)


def is_local_master(spark: SparkSession) -> bool:
    """Return whether the session has a local master."""
    return spark.sparkContext.master.startswith("local")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path accessible to all executors."""
    return join(_get_scratch_root(spark), "loanrisk", f"{purpose}-{uuid.uuid4().hex}")


def resolve_output_dir(
    spark: SparkSession, chosen: DirectoryPath | None, purpose: str
) -> str:
    """Return ``chosen`` if provided, otherwise a new scratch directory path."""
    return new_scratch_dir(spark, purpose) if chosen is None else join(chosen)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so it is computed once and survives executor loss.

    The data is written to a dedicated scratch directory that is deleted on application exit.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession, purpose)
    stored_df = write_table(rows, scratch_dir)
    _remove_at_exit(rows.sparkSession, scratch_dir)
    return stored_df


def materialize_in_partitions(
    rows: DataFrame, purpose: str, read_schema: StructType | None = None
) -> DataFrame:
    """Like ``materialize``, but limit each read partition to ``ROWS_PER_PART`` rows.

    Spark sizes partitions by bytes on disk, which can expand 20x when decompressed, so read one
    file per task instead. The result uses a copy of the session to avoid affecting other reads.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark, purpose)
    write_table(rows, scratch_dir, maxRecordsPerFile=ROWS_PER_PART)
    _remove_at_exit(spark, scratch_dir)
    read_session = spark.newSession()
    settings = spark.conf.getAll | dict.fromkeys(_SPLIT_SETTINGS, "128m")
    for name, value in settings.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    return read_session.read.schema(read_schema or rows.schema).parquet(scratch_dir)


def _remove_at_exit(spark: SparkSession, own_folder: str) -> None:
    filesystem, hadoop_path = resolve_hadoop_path(spark, own_folder)
    filesystem.deleteOnExit(hadoop_path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanrisk-"))
    return sc.getCheckpointDir()

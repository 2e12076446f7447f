"""Rules for input rows, intermediate tables and joins that the corpus operators share."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loanrisk.operators.ordering import first_per_key
from loanrisk.sources.filesystem import to_absolute_uri, resolve_hadoop_path
from loanrisk.sources.scratch import new_scratch_dir
from loanrisk.sources.sinks import write_table

MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("folders_in_scope")


def select_texts(documents: DataFrame) -> DataFrame:
    """The ``doc_id`` and ``text`` of every row. Other columns are dropped, so none can clash."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


def deduplicate_by_key(rows: DataFrame, key: str, *values: str) -> DataFrame:
    """The rows that have a key; of those that share one, that with the greatest ``values``.

    Keys are nearly always unique. They are checked first, so that the values are shuffled only
    if there is something to resolve.
    """
    keyed = rows.filter(col(key).isNotNull())
    if not keyed.groupBy(key).count().filter("count > 1").count():
        return keyed
    return first_per_key(keyed, [key], [desc(name) for name in values])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session's shuffles start with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark free the shuffle files of the enclosed writes as soon as each has ended."""
    before = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, before)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute the rows into a table in the shared folder, and free the shuffles that led to it."""
    with releasing_shuffles(rows.sparkSession):
        return write_table(rows, _create_temp_dir(rows.sparkSession, purpose))


def keeping_only_result[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a step store its result, and then remove the tables that it stored on the way."""

    @wraps(step)
    def run(*arguments: P.args, **options: P.kwargs) -> DataFrame:
        outer_scope = _scoped_temp_dirs.set(made_by_step := [])
        try:
            rows = step(*arguments, **options)
        finally:
            _scoped_temp_dirs.reset(outer_scope)
        result = materialize(rows, step.__name__.strip("_"))
        for own_folder in made_by_step:
            filesystem, location = resolve_hadoop_path(rows.sparkSession, own_folder)
            filesystem.delete(location, True)
        return result

    return run


def materialize_bucketed(rows: DataFrame, key: str, purpose: str) -> DataFrame:
    """Store few large rows so that neither the write nor a later join on ``key`` shuffles them."""
    spark = rows.sparkSession
    name = f"{purpose}_{uuid.uuid4().hex}"
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    writer = rows.write.bucketBy(min(get_shuffle_partitions(spark), most), key)
    writer.saveAsTable(
        name, format="parquet", path=_create_temp_dir(spark, purpose), mode="overwrite"
    )
    # Only a catalog can describe buckets. The DataFrame remembers them once the entry is gone.
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return stored


def join_aggregates(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Join rows with figures that were aggregated by their key, however common a key is.

    Spark splits the hot partitions of a join, but not if one side is aggregated in the same stage.
    So the figures are stored first.
    """
    return rows.join(materialize(per_key, f"per-{key}"), key)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Mark stored rows of a few numbers for broadcast if they are few; else a join shuffles."""
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys


def filter_referenced_documents(
    rows: DataFrame, pairs: DataFrame, *sides: str
) -> DataFrame:
    """The rows whose ``doc_id`` stands in any of the given columns of a stored table.

    A bitmap of the ids, folded to a fixed size, keeps most other rows out of the join's shuffle.
    """
    mentions = pairs.select(explode(array(*sides)).alias("doc_id")).distinct()
    cell = pmod(shiftright("doc_id", 6), lit(MAX_BROADCAST_ROWS))
    bit = expr("shiftleft(1L, int(doc_id & 63))")
    bitmap = mentions.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits"))
    is_set = (cell == bitmap["cell"]) & (bit.bitwiseAND(bitmap["bits"]) != 0)
    return rows.join(broadcast(bitmap), is_set, "left_semi").join(
        mentions, "doc_id", "left_semi"
    )


def sample_by_id(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, drawn by a hash of ``doc_id``, so the same however they are split."""
    draw = xxhash64("doc_id")
    # Thinning first keeps every task from sending ``most`` rows of its own to the limit.
    thinned = rows.filter(pmod(draw, lit(max(rows.count(), 1))) < most)
    return thinned.orderBy(draw, *rows.columns).limit(most)


def _create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder in the shared space, which is gone by the time the application ends."""
    folder = to_absolute_uri(spark, new_scratch_dir(spark, purpose))
    filesystem, location = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(location)
    filesystem.deleteOnExit(location)
    _scoped_temp_dirs.get([]).append(folder)
    return folder

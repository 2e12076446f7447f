"""Order-dependent operators that preserve parallelism on skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from loanrisk.functions.columns import ColumnOrName, sum_where
from loanrisk.operators.key_filter import (
    estimate_false_positive_rate,
    hash_keys,
    split_by_hashes,
)
from loanrisk.sources.scratch import materialize

ROWS_PER_TASK = 500_000

_DRAWS_PER_TASK = 200


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark plans this as a window group limit on both sides of the shuffle. Each task emits one row
    per key, so even a hot key with a third of all rows costs no more than any other.
    """
    row_num = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("place_in_key", row_num)
        .filter("place_in_key = 1")
        .drop("place_in_key")
    )


def compute_partition_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the partition count for ``ROWS_PER_TASK`` rows each: 1, or at least one per core."""
    min_partitions = math.ceil(
        (rows.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    return (
        max(min_partitions, rows.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else 1
    )


def repartition_by_row_count(
    rows: DataFrame,
    keys: Sequence[str],
    row_count: int | None = None,
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Repartition file-backed rows by key into partitions of about ``ROWS_PER_TASK`` rows.

    ``first_per_key`` sorts each partition, and one sized by compressed bytes may hold many millions
    of rows. Hot keys, which would fill over half a partition, are salted by row position to spread
    them across all partitions.

    Computing ``row_count`` and ``hot_key_hashes`` takes one scan each, unless the caller provides
    them.
    """
    if (num_partitions := compute_partition_count(rows, row_count)) == 1:
        return rows
    if hot_key_hashes is None:
        samples_per_task = min(_DRAWS_PER_TASK, ROWS_PER_TASK)
        sampled_keys = hash_keys(rows, keys).sample(
            samples_per_task / ROWS_PER_TASK, seed=0
        )
        hot_keys = (
            sampled_keys.groupBy("key_hash")
            .count()
            .filter(col("count") > samples_per_task / 2)
        )
        hot_key_hashes = [row.key_hash for row in hot_keys.collect()]
    shuffle_key = xxhash64(*keys)
    if hot_key_hashes:
        shuffle_key = when(
            shuffle_key.isin(hot_key_hashes), monotonically_increasing_id()
        ).otherwise(shuffle_key)
    with_partition_id = rows.withColumn(
        "own_task", pmod(shuffle_key, lit(num_partitions)).cast("int")
    )
    return with_partition_id.repartitionById(num_partitions, "own_task").drop(
        "own_task"
    )


def deduplicate_mostly_unique_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate like ``first_per_key``, optimized for wide rows that are cheap to rescan.

    A key-only scan finds the duplicate keys and the partition count needed to rank their rows.
    The remaining rows skip both the sort and the shuffle.
    """
    observation, count = Observation(), col("count")
    key_counts = hash_keys(rows, keys).groupBy("key_hash").count()
    key_counts = key_counts.observe(
        observation,
        count_if(count == 1).alias("single_rows"),
        count_if(count > 1).alias("repeated_keys"),
        sum_where(count > 1, count).alias("repeated_rows"),
        collect_set(when(count > ROWS_PER_TASK / 2, col("key_hash"))).alias("common"),
    )
    # Spark drops observed metrics upstream of an empty shuffle, so materialize this stage instead.
    duplicate_keys = materialize(key_counts.filter(count > 1), "repeated-keys")
    possible_duplicates, unique_rows = split_by_hashes(rows, keys, duplicate_keys)

    metrics = observation.get
    false_positives = round(
        metrics["single_rows"] * estimate_false_positive_rate(metrics["repeated_keys"])
    )
    repartitioned = repartition_by_row_count(
        possible_duplicates,
        keys,
        metrics["repeated_rows"] + false_positives,
        metrics["common"],
    )
    return unique_rows.unionByName(first_per_key(repartitioned, keys, order_by))


def running_totals(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    slice_by: Column | None = None,
) -> DataFrame:
    """Compute running sums and maxima over groups that may be too large for one task.

    Every column in ``sums`` and ``maxima`` gets ``<name>_before``, aggregated over the group's
    preceding rows. Those in ``sums`` also get ``<name>_total``, aggregated over the whole group.

    Sort keys must be unique. Rows are split into ordered slices, and each slice is aggregated
    independently, then offset by the totals of the preceding slices. Pass ``slice_by`` to number
    the slices if a known split keeps them small; otherwise range partitioning balances them.
    """
    rows = _with_slice_keys(rows, order_by, group_by, slice_by)
    group_window = Window.partitionBy(*(f"slice_key.{name}" for name in group_by))
    preceding_slices = _preceding_rows_window(group_window.orderBy("slice_key.slice"))
    preceding_rows = _preceding_rows_window(
        Window.partitionBy("slice_key").orderBy(*order_by)
    )

    agg_fns = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
    slice_totals = rows.groupBy("slice_key").agg(*agg_exprs)
    offsets = slice_totals.select(
        "slice_key",
        *(
            agg_fn(name).over(preceding_slices).alias(f"{name}_before")
            for name, agg_fn in agg_fns.items()
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    in_slice_cols = {
        f"{name}_in_slice": agg_fn(name).over(preceding_rows)
        for name, agg_fn in agg_fns.items()
    }
    running_cols = {}
    for name in sums:
        running_cols[f"{name}_before"] = zeroifnull(f"{name}_before") + zeroifnull(
            f"{name}_in_slice"
        )
    for name in maxima:
        running_cols[f"{name}_before"] = greatest(f"{name}_before", f"{name}_in_slice")
    # Apply the window first so the join can reuse its sort order.
    joined = rows.withColumns(in_slice_cols).join(offsets, "slice_key")
    return joined.withColumns(running_cols).drop("slice_key", *in_slice_cols)


def _with_slice_keys(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_by: Sequence[str],
    slice_by: Column | None,
) -> DataFrame:
    # A struct key makes the join null-safe and lets the window and the join share one shuffle.
    if slice_by is not None:
        slice_key = struct(*group_by, slice_by.alias("slice"))
        # Adding the key before repartitioning would shuffle it too, and force another shuffle for the totals.
        return rows.repartition(slice_key).withColumn("slice_key", slice_key)
    # Range boundaries are sampled, so materialize to give every consumer the same slices.
    range_partitioned = rows.repartitionByRange(*group_by, *order_by)
    materialized = materialize(
        range_partitioned.withColumn("slice", spark_partition_id()), "slices"
    )
    return materialized.withColumn("slice_key", struct(*group_by, "slice")).drop(
        "slice"
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

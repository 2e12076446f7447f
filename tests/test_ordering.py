"""Tests for running totals and first-row-per-key selection on groups that span partitions."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, every, expr, lit, spark_partition_id

from loanrisk.operators.ordering import first_per_key, running_totals
from loanrisk.operators.small_tables import create_local_df
from tests.compare import assert_same_rows

GROUPED_AMOUNTS = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "other", None]), st.integers(-9, 9))
)


def brute_force_totals(rows):
    for position, group, _ in rows:
        group_rows = [(index, value) for index, key, value in rows if key == group]
        preceding = [value for index, value in group_rows if index < position]
        yield position, sum(preceding), sum(value for _, value in group_rows), max(
            preceding, default=None
        )


@given(amounts=GROUPED_AMOUNTS, known_cut=st.booleans())
def test_running_totals_match_brute_force(spark, amounts, known_cut):
    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    rows = [(position, *pair) for position, pair in enumerate(amounts)]
    df = create_local_df(
        uncoalesced_session, rows, "place int, group string, amount bigint"
    )
    totals_df = running_totals(
        df.withColumn("peak", col("amount")),
        ["place"],
        ["group"],
        sums=["amount"],
        maxima=["peak"],
        slice_by=expr("place div 3") if known_cut else None,
    )
    actual = totals_df.select(
        "place", "amount_before", "amount_total", "peak_before"
    ).collect()
    assert_same_rows(actual, brute_force_totals(rows))


def test_single_group_is_distributed_across_partitions(spark):
    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    df = uncoalesced_session.range(8_000).withColumn("one", lit(1))
    totals_df = running_totals(df, ["id"], sums=["one"]).withColumn(
        "task", spark_partition_id()
    )
    partition_stats_df = totals_df.groupBy("task").agg(
        count("*"), every(expr("one_before = id"))
    )
    partition_sizes, totals_correct = zip(
        *(row[1:] for row in partition_stats_df.collect())
    )
    assert all(totals_correct)
    assert sum(partition_sizes) == 8_000
    assert max(partition_sizes) < 4_000


def test_first_per_key_deduplicates_ties_and_keeps_null_key(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), (None, 5), (None, 4)]
    df = create_local_df(spark, rows, "key string, version int")
    latest_df = first_per_key(df, ["key"], [desc("version")])
    assert_same_rows(latest_df.collect(), [("a", 2), (None, 5)])

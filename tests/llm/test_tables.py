"""Tests for the intermediate table and join helpers shared by the operators."""

import posixpath

from pyspark.sql.functions import col

from loanrisk.llm import tables
from loanrisk.sources.filesystem import exists


def test_step_cleans_up_only_its_own_intermediate_tables(spark):
    input_df = tables.materialize(spark.range(3), "given")
    intermediate_dirs = []

    @tables.keeping_only_result
    def double_ids(df):
        doubled_df = tables.materialize(df.select(col("id") * 2).toDF("id"), "doubled")
        intermediate_dirs.extend(map(posixpath.dirname, doubled_df.inputFiles()))
        return doubled_df

    assert sorted(double_ids(input_df).collect()) == [(0,), (2,), (4,)]
    assert intermediate_dirs and not any(
        exists(spark, path) for path in intermediate_dirs
    )
    assert input_df.count() == 3


def test_filter_referenced_documents_handles_bitmap_collisions(spark):
    bitmap_bits = 64 * tables.MAX_BROADCAST_ROWS
    docs_df = spark.createDataFrame(
        [(-1,), (5,), (5 + bitmap_bits,), (6,), (63,)], "doc_id long"
    )
    pairs_df = spark.createDataFrame([(5, -1), (5, 63)], "left long, right long")
    referenced_df = tables.filter_referenced_documents(
        docs_df, pairs_df, "left", "right"
    )
    assert sorted(referenced_df.collect()) == [(-1,), (5,), (63,)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        tables.sample_by_id(
            spark.range(5000, numPartitions=num_partitions).toDF("doc_id"), 100
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 < len(samples[0]) <= 100

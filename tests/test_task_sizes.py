"""Tests that task count grows with panel size while rows per task stay bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from loanrisk.operators import ordering
from loanrisk.plans import catalog
from loanrisk.sources import scratch
from tests.tables import make_loan_history, write_inputs


def count_rows_per_task(df) -> list[int]:
    partition_ids_df = df.select(spark_partition_id().alias("task"))
    return [
        row_count for _, row_count in partition_ids_df.groupBy("task").count().collect()
    ]


def test_materialize_in_partitions_preserves_rows_and_session_config(
    spark, monkeypatch
):
    monkeypatch.setattr(scratch, "ROWS_PER_PART", 40)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    materialized_df = scratch.materialize_in_partitions(
        session.range(1_000, numPartitions=1), "numbers"
    )
    assert count_rows_per_task(materialized_df) == [40] * 25
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1_000))
    assert (
        materialized_df.sparkSession.conf.get("spark.sql.session.timeZone")
        == "Asia/Tokyo"
    )
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_partitions_stay_balanced_as_skewed_input_grows(spark, monkeypatch, count):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1_000)
    df = spark.range(count, numPartitions=1).selectExpr("id", "id * (id % 2) AS key")
    df = ordering.repartition_by_row_count(df, ["key"])
    partition_assignments = df.withColumn("task", spark_partition_id()).toPandas()
    assert sorted(partition_assignments.id) == list(range(count))
    assert partition_assignments.task.value_counts().max() < 1_200
    assert ordering.first_per_key(df, ["key"], ["id"]).count() == count // 2 + 1


@pytest.fixture(scope="module")
def one_file_dir(tmp_path_factory, odd_rows):
    """Write a 600-row panel to a single file, with every record appearing twice."""
    rows = [
        row
        for loan_id in range(100)
        for row in make_loan_history(str(loan_id), [0, 0, 1], 3 * loan_id)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("one_file"), **odd_rows | {"loan_months": rows * 2}
    )

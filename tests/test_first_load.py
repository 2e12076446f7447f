"""Tests that the initial load derives row counts and record IDs without extra scans."""

import re

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from loanrisk.operators import key_filter, ordering
from loanrisk.plans import preparation
from loanrisk.sources import keyed_table, scratch
from loanrisk.sources.inputs import merged_panel
from loanrisk.sources.keyed_table import KeyedTable, Partitioning
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.tables import (
    make_loan_history,
    make_loan_line,
    make_line_rows,
    make_record,
    write_inputs,
)


@pytest.mark.parametrize("rows_per_task", [50, ordering.ROWS_PER_TASK])
def test_deduplication_scans_once_for_keys_and_once_per_split(
    spark, monkeypatch, rows_per_task
):
    rows_read = spark.sparkContext.accumulator(0)

    def read_and_count(i):
        rows_read.add(1)
        return i % 300, i

    monkeypatch.setattr(ordering, "ROWS_PER_TASK", rows_per_task)
    df = (
        spark.sparkContext.range(400, numSlices=2)
        .map(read_and_count)
        .toDF("key int, version int")
    )
    latest_df = ordering.deduplicate_mostly_unique_keys(df, ["key"], [desc("version")])
    assert dict(latest_df.collect()) == {i % 300: i for i in range(400)}
    assert rows_read.value == 3 * 400


def test_panel_is_not_rescanned_for_scalar_aggregates(spark, tmp_path, monkeypatch):
    files_read = []
    dataframe_cls = type(spark.range(0))

    def track_input_files(action):
        def wrapper(df):
            files_read.extend(df.inputFiles())
            return action(df)

        return wrapper

    panel = [row for i in range(50) for row in make_loan_history(str(i), [0, 1], 2 * i)]
    input_dir = write_inputs(
        tmp_path,
        loan_months=panel + panel[:5],
        loan_file_lines=make_line_rows([make_loan_line()]),
    )
    monkeypatch.setattr(keyed_table, "_MIN_ROWS_PER_FILE", 2)
    for name in ("collect", "count"):
        monkeypatch.setattr(
            dataframe_cls, name, track_input_files(getattr(dataframe_cls, name))
        )
    preparation.upsert_loan_deliveries(spark, input_dir)
    assert not re.findall("loan_months|bulk-load|-full", " ".join(files_read))


@pytest.mark.parametrize("words", [1, 64, key_filter.BITMAP_WORDS])
def test_ranking_avoids_skew_with_hot_key_and_saturated_bitmap(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 1_000)
    partition_sizes = []
    first_per_key = ordering.first_per_key

    def first_per_key_spy(df, *args):
        partition_ids = df.select(spark_partition_id().alias("task"))
        partition_sizes.extend(
            size for _, size in partition_ids.groupBy("task").count().collect()
        )
        return first_per_key(df, *args)

    monkeypatch.setattr(ordering, "first_per_key", first_per_key_spy)
    key_expr = (
        "CASE WHEN id < 10000 THEN -1 WHEN id < 16000 THEN id div 2 ELSE id END AS key"
    )
    skewed_df = spark.range(50_000, numPartitions=1).selectExpr("id", key_expr)
    assert (
        ordering.deduplicate_mostly_unique_keys(skewed_df, ["key"], ["id"]).count()
        == 37_001
    )
    assert max(partition_sizes) < 1_200


@pytest.mark.parametrize(
    "rows",
    [[], [("a", 1), (None, 2)], [(None, 1), (None, 2), ("", 3), ("", 3)]],
    ids=["empty", "no repeats", "only repeats"],
)
def test_deduplication_handles_edge_cases(spark, rows):
    df = spark.createDataFrame(rows, "key string, version int")
    latest_df = ordering.deduplicate_mostly_unique_keys(df, ["key"], [desc("version")])
    assert_same_rows(latest_df.collect(), dict(rows).items())


@pytest.mark.parametrize(
    ("panel", "first_new_id"),
    [
        ([], 0),
        ([make_record(7, None, "012025"), make_record(8, "a", None)], 0),
        ([make_record(None, "a", "012025")], 0),
        ([make_record(0, "a", "012025")] * 2, 1),
        (
            [
                make_record(4, "a", "012025"),
                make_record(6, "a", "012025"),
                make_record(9, None, "012025"),
            ],
            7,
        ),
    ],
    ids=["empty", "no keys", "no ids", "copies", "correction"],
)
def test_new_ids_start_after_max_deduplicated_record_id(
    spark, tmp_path, panel, first_new_id
):
    input_dir = write_inputs(
        tmp_path / "in",
        loan_months=panel,
        loan_file_lines=make_line_rows([make_loan_line(loan_id="b")]),
    )
    job = preparation.upsert_loan_deliveries
    assert_matches_sql(
        job(spark, input_dir, tmp_path / "out"), get_reference_sql(job), input_dir
    )
    (inserted_row,) = merged_panel(spark, tmp_path / "out").read_changes(1).collect()
    assert inserted_row.record_id == first_new_id


@pytest.mark.parametrize(("month", "files"), [("id % 10", 10), ("id div 80", 20)])
def test_months_are_repartitioned_only_to_avoid_small_files(
    spark, tmp_path, monkeypatch, month, files
):
    monkeypatch.setattr(scratch, "ROWS_PER_PART", 40)
    monkeypatch.setattr(keyed_table, "_MIN_ROWS_PER_FILE", 20)
    partitioning = Partitioning("month", "id bigint, month bigint")
    table = KeyedTable(spark, str(tmp_path), ["id", "month"], partitioning=partitioning)
    df = spark.range(800, numPartitions=1).withColumn("month", expr(month))
    written_df = table.load(df, version=0)
    assert_same_rows(written_df.collect(), df.collect())
    assert len(written_df.inputFiles()) == files

"""Tests that rows with unique or unmatched keys skip the shuffle without changing results."""

import pytest
from pyspark.sql.functions import desc

from loanrisk.operators import key_filter, ordering
from loanrisk.plans import preparation
from loanrisk.sources import keyed_table
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql


@pytest.mark.parametrize("words", [1, key_filter.BITMAP_WORDS])
def test_deduplication_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(key_filter, "BITMAP_WORDS", words)
    rows = [(str(i % 300), i) for i in range(400)] + [("0", 300), (None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "key string, version int")
    latest_df = ordering.deduplicate_mostly_unique_keys(df, ["key"], [desc("version")])
    assert_same_rows(latest_df.collect(), dict(rows).items())


def test_split_by_hashes_separates_unmatched_rows(spark):
    hashes = key_filter.hash_keys(spark.range(10), ["id"])
    matched_df, unmatched_df = key_filter.split_by_hashes(
        spark.range(1_000), ["id"], hashes
    )
    assert sorted(row.id for row in matched_df.collect()) == list(range(10))
    assert unmatched_df.count() == 990


def test_initial_load_writes_large_month_partitions_without_shuffle(
    spark, odd_dir, monkeypatch, capsys
):
    plans, write_table = [], keyed_table.write_table

    def explain_and_write(df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return write_table(df, *args)

    monkeypatch.setattr(keyed_table, "write_table", explain_and_write)
    monkeypatch.setattr(keyed_table, "_MIN_ROWS_PER_FILE", 2)
    job = preparation.upsert_loan_deliveries
    assert_matches_sql(job(spark, odd_dir), get_reference_sql(job), odd_dir)
    assert "Exchange" not in plans[0]

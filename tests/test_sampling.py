"""Tests that samples and splits have the expected size and are independent of input layout."""

from collections import Counter

from loanrisk.plans import model_data
from tests.compare import query
from tests.scores import is_within_binomial_tolerance
from tests.tables import write_inputs


def test_samples_ten_percent_of_each_label_and_period(spark, sample_dir):
    sample = model_data.training_sample(spark, sample_dir).collect()
    for column in ("is_seriously_delinquent", "monthly_reporting_period"):
        sample_counts = Counter(row[column] for row in sample)
        for value, row_count in query(
            sample_dir, f"SELECT {column}, count(*) FROM records GROUP BY 1"
        ):
            assert is_within_binomial_tolerance(sample_counts[value], row_count, 0.1)


def test_duplicate_rows_are_sampled_independently(spark, odd_dir, odd_rows):
    input_counts = Counter(row["record_id"] for row in odd_rows["loan_months"])
    sample_counts = Counter(
        row.record_id for row in model_data.training_sample(spark, odd_dir).collect()
    )
    ((most_common_id, row_count),) = input_counts.most_common(1)
    assert sample_counts <= input_counts
    assert 0 < sample_counts[most_common_id] < row_count
    assert is_within_binomial_tolerance(sample_counts[most_common_id], row_count, 0.1)


def test_sample_is_independent_of_file_splits(spark, large_dir):
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500k")
    default_counts, small_split_counts = (
        Counter(
            model_data.training_sample(session, large_dir).select("record_id").collect()
        )
        for session in (spark, small_split_session)
    )
    assert default_counts == small_split_counts


def test_split_assigns_75_percent_of_loans_to_training(spark, sample_dir):
    loans = model_data.split_by_loan(spark, sample_dir).collect()
    for group in (loans, [loan for loan in loans if loan.serious_rows]):
        assert is_within_binomial_tolerance(
            sum(loan.side == "train" for loan in group), len(group), 0.75
        )


def test_loan_split_assignment_is_independent_of_other_rows(
    spark, odd_dir, odd_rows, tmp_path
):
    loans = model_data.split_by_loan(spark, odd_dir).collect()
    counts_sql = (
        "SELECT loan_id, count(*), sum(is_seriously_delinquent) FROM records GROUP BY 1"
    )
    expected = {row for row in query(odd_dir, counts_sql) if row[0] is not None}
    assert {
        (loan.loan_id, loan.row_count, loan.serious_rows) for loan in loans
    } == expected

    subset_dir = write_inputs(tmp_path, loan_months=odd_rows["loan_months"][::-20])
    assignments = (
        model_data.split_by_loan(spark, subset_dir).select("loan_id", "side").collect()
    )
    assert set(assignments) <= {loan[:2] for loan in loans}

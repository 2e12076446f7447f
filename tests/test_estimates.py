"""Tests that approximate aggregates stay within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from loanrisk.operators import estimates
from loanrisk.plans import portfolio
from loanrisk.plans.shared_sql import stressed_rows_sql
from tests.compare import assert_same_rows, query

EXACT_LOAN_COUNTS_SQL = """
SELECT ['servicer_month', 'servicer', 'month', 'total']
        [1 + grouping(servicer_name, reporting_month)],
    servicer_name, reporting_month, count(*), count(DISTINCT loan_id)
FROM keyed GROUP BY CUBE (servicer_name, reporting_month)
"""
SORTED_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT servicer_name, '{name}', list_sort(list(CAST({name} AS DOUBLE)))
    FROM records WHERE {name} IS NOT NULL GROUP BY servicer_name"""
    for name in estimates.QUANTILE_FEATURES
)
SORTED_LOSSES_SQL = f"""
SELECT scenario, list_sort(list(stressed_loss)) FROM ({stressed_rows_sql("scored_latest")}) GROUP BY scenario
"""


@pytest.fixture(params=["odd_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_count_is_exact_at_low_cardinality(spark, odd_dir):
    counts_df = portfolio.approx_distinct_loans(spark, odd_dir)
    assert_same_rows(counts_df.collect(), query(odd_dir, EXACT_LOAN_COUNTS_SQL))


def test_high_cardinality_count_is_within_tolerance_and_ignores_duplicates(spark):
    def estimate_counts(num_copies):
        df = spark.range(100_000 * num_copies, numPartitions=3 + num_copies).selectExpr(
            "string(id % 100000) AS loan_id",
            "'012025' AS monthly_reporting_period",
            "if(id % 4 = 0, 'small', 'big') AS servicer_name",
        )
        rows = estimates.estimate_distinct_loans(df).collect()
        return {row[:3]: row.approx_loans for row in rows}

    baseline_counts = estimate_counts(1)
    assert baseline_counts["total", None, None] == pytest.approx(100_000, rel=0.03)
    assert baseline_counts["servicer", "small", None] == pytest.approx(25_000, rel=0.03)
    assert estimate_counts(3) == baseline_counts


def test_feature_percentiles_are_within_rank_tolerance(spark, folder):
    values_by_group = {row[:2]: row[2] for row in query(folder, SORTED_FEATURES_SQL)}
    rows = portfolio.approx_feature_quantiles(spark, folder).collect()
    assert (
        len(rows)
        == len({row[:3] for row in rows})
        == len(values_by_group) * len(estimates.PERCENTILES)
    )
    for servicer, feature, percentile, count, value in rows:
        sorted_values = values_by_group[servicer, feature]
        first_rank = bisect_left(sorted_values, value) + 1
        last_rank = bisect_right(sorted_values, value)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values)
        assert first_rank <= last_rank
        assert (
            first_rank - tolerance <= count * percentile / 100 <= last_rank + tolerance
        )

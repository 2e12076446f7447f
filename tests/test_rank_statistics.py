"""Tests for the values and shuffle behavior of ROC AUC and the Kolmogorov-Smirnov statistic."""

import re

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from loanrisk.operators import discrimination
from loanrisk.operators.small_tables import create_local_df
from loanrisk.plans import validation
from loanrisk.schemas import LABEL_COLUMN
from tests.compare import assert_same_rows

SCORED_SCHEMA = f"servicer string, pd double, {LABEL_COLUMN} int"
# These PDs often tie, and about six distinct values fall into each score bucket.
SCORED_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "", None]),
        st.integers(0, 30).map(lambda n: n / 100_000),
        st.sampled_from([0, 0, 0, 1]),
    ),
    min_size=60,
)


def brute_force_statistics(rows):
    for name in {row[0] for row in rows}:
        group_rows = [
            (pd or 0.0, label) for servicer, pd, label in rows if servicer == name
        ]
        positives, negatives = (
            [pd for pd, label in group_rows if label == target] for target in (1, 0)
        )
        if not (positives and negatives):
            yield name, len(positives), len(negatives), None, None
            continue
        u_statistic = sum(
            (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
        )
        cdf_diffs = (
            sum(pd <= cutoff for pd in positives) / len(positives)
            - sum(pd <= cutoff for pd in negatives) / len(negatives)
            for cutoff, _ in group_rows
        )
        yield name, len(positives), len(negatives), u_statistic / len(positives) / len(
            negatives
        ), max(map(abs, cdf_diffs))


@given(rows=SCORED_ROWS)
@example(rows=[])
@example(rows=[("good", 0.1, 0), ("good", 0.2, 0), ("bad", 0.1, 1)])
@example(rows=[(None, None, 1), (None, 0.0, 0), (None, 1.0, 0), (None, 1.0, 1)] * 2)
def test_rank_statistics_match_brute_force(spark, rows):
    scored_df = create_local_df(spark, rows, SCORED_SCHEMA)
    actual = discrimination.compute_rank_statistics(
        scored_df, by=["servicer"]
    ).collect()
    assert_same_rows(actual, brute_force_statistics(rows))


@pytest.fixture
def shuffled_joins(spark):
    """Return a session without AQE or auto-broadcast, for static plans with large-panel joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_slices_and_their_totals_share_one_shuffle(shuffled_joins, odd_dir, capsys):
    validation.auc_by_servicer(shuffled_joins, odd_dir).explain("formatted")
    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*slice.*REPARTITION_BY_COL"
    )
    (columns,) = re.findall(exchange_pattern, capsys.readouterr().out)
    assert "slice_key" not in columns


def test_consecutive_negatives_are_collapsed_before_ranking(spark, monkeypatch):
    row_counts = []
    original_running_totals = discrimination.running_totals

    def running_totals_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(discrimination, "running_totals", running_totals_spy)
    rows = [(None, n / 10**9, int(n in (100, 700))) for n in range(1_000)]
    scored_df = create_local_df(spark, rows, SCORED_SCHEMA)
    actual = discrimination.compute_rank_statistics(
        scored_df, by=["servicer"]
    ).collect()
    assert_same_rows(actual, brute_force_statistics(rows))
    assert row_counts == [5]


def test_offset_join_requires_no_extra_row_sort(shuffled_joins, odd_dir, capsys):
    validation.auc_by_servicer(shuffled_joins, odd_dir).explain()
    row_sort, offset_sort = re.findall(r"Sort \[slice_key.*", capsys.readouterr().out)
    assert "score" in row_sort
    assert "score" not in offset_sort


def test_tied_scores_are_aggregated_before_first_shuffle(shuffled_joins, capsys):
    scored_df = shuffled_joins.range(9).selectExpr(
        "id % 2 AS servicer", "id / 9 AS pd", f"int(id > 6) AS {LABEL_COLUMN}"
    )
    discrimination.compute_rank_statistics(scored_df, by=["servicer"]).explain()
    plan_above_source = capsys.readouterr().out.partition("Range (")[0]
    assert f"partial_sum({LABEL_COLUMN}" in plan_above_source.rpartition("Exchange")[2]

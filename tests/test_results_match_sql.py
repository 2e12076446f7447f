"""Tests that every job and report with a reference SQL query matches that query's result."""

import importlib
import os
import pkgutil
import warnings
from functools import partial

import pytest

from loanrisk import plans
from loanrisk.session import run_concurrently
from tests.compare import assert_matches_sql, get_reference_sql

PLANS = {
    name: plan for name, plan in plans.catalog().items() if get_reference_sql(plan)
}


def check(spark, name, folder):
    try:
        assert_matches_sql(
            PLANS[name](spark, str(folder)), get_reference_sql(PLANS[name]), folder
        )
    except AssertionError as error:
        error.add_note(f"on the tables in {folder}")
        raise


def test_every_reference_query_has_matching_job():
    modules = [module.name for module in pkgutil.iter_modules(plans.__path__)]
    query_names = {
        name.lower()
        for module in modules
        if module.endswith("_sql")
        for name, value in vars(
            importlib.import_module(f"loanrisk.plans.{module}")
        ).items()
        if name[0].isupper() and name != "WITH" and "WITH RECURSIVE" in str(value)
    }
    assert query_names == set(PLANS)


@pytest.fixture(scope="module")
def folders(request, odd_dir, empty_dir):
    if "TEST_DATA_DIR" in os.environ:
        return request.getfixturevalue("sample_dir"), odd_dir, empty_dir
    warnings.warn(
        "TEST_DATA_DIR is not set, so only the odd and empty tables are compared"
    )
    return odd_dir, empty_dir


@pytest.mark.parametrize("name", PLANS)
def test_matches_sql_on_sample_edge_case_and_empty_tables(spark, name, folders):
    run_concurrently(
        spark, *(partial(check, spark.newSession(), name, folder) for folder in folders)
    )


@pytest.mark.parametrize("name", ["custom_band_exposure", "feature_vectors"])
def test_matches_sql_when_config_tables_are_too_large_to_inline(
    spark, name, odd_dir, no_inlining
):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stream_growth_scoring",
        "stream_window_upserts",
        "stream_scenario_losses",
        "late_arrival_audit",
    ],
)
def test_matches_sql_in_non_default_session_time_zone(spark, name, odd_dir):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    check(pacific_session, name, odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "auc_by_servicer",
        "pd_decile_gains",
        "servicer_watchlist",
        "index_categories",
        "late_arrival_audit",
    ],
)
def test_matches_sql_when_ordered_groups_span_many_partitions(spark, name, odd_dir):
    uncoalesced_session = spark.newSession()
    uncoalesced_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    uncoalesced_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    check(uncoalesced_session, name, odd_dir)

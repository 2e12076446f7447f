"""Tests for the physical plan properties that let reports scale to very large panels."""

import inspect
import re

import pytest

from loanrisk.operators import deliveries
from loanrisk.plans import catalog, records
from loanrisk.plans.shared import Scorer
from loanrisk.schemas import NUMERIC_LOAN_FIELDS
from loanrisk.sources.inputs import Inputs
from loanrisk.streaming import intake, windows
from tests.compare import assert_matches_sql, get_reference_sql

# Exclude jobs that write files or fit models: they run eagerly, before returning a plan to inspect.
REPORTS = {
    name: plan
    for name, plan in catalog().items()
    if "output_dir" not in inspect.signature(plan).parameters
    and not plan.__module__.endswith("training")
}
# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
MAX_COMPILED_METHOD_SIZE = 8_000


@pytest.fixture
def explained(spark, odd_dir, capsys):
    def explain(
        name: str, mode: str = "formatted", session=spark, source=odd_dir
    ) -> str:
        REPORTS[name](session, source).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE disabled, so plans and codegen are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def max_method_size(generated_code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_oversized_methods(
    fixed_plans, explained, name
):
    plan = explained(name, "codegen", fixed_plans)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert max_method_size(plan) <= MAX_COMPILED_METHOD_SIZE


def test_widest_job_stages_stay_within_jit_method_size_limit(
    fixed_plans, sample_dir, capsys
):
    scorer = Scorer.load(fixed_plans, sample_dir)
    events_df = intake.accepted_events(scorer.inputs.table("arrival_json_lines"))
    for stage_df in (
        deliveries.deduplicate_delivery(scorer.inputs.loan_lines()),
        windows.aggregate_by_window(scorer.events(events_df)),
        REPORTS["record_expected_loss"](fixed_plans, sample_dir),
    ):
        stage_df.explain("codegen")
        assert max_method_size(capsys.readouterr().out) <= MAX_COMPILED_METHOD_SIZE


def test_transitions_use_column_pruning_and_predicate_pushdown(explained):
    plan = explained("transition_edges")
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 4
    assert re.search(r"PushedFilters: .*IsNotNull\(loan_id\)", plan)


def test_each_numeric_field_is_validated_and_cast_once(spark, explained):
    untruncated_session = spark.newSession()
    untruncated_session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plan = explained("parse_loan_lines", session=untruncated_session)
    assert plan.count("split(") == 1
    assert plan.count("RLIKE") == plan.count("try_cast") == len(NUMERIC_LOAN_FIELDS)


def test_modeling_year_filter_is_pushed_down_to_scan(explained):
    assert "StringStartsWith(observation_date,2025-)" in explained("macro_monthly")


@pytest.mark.parametrize("name", ["transition_edges", "portfolio_growth"])
def test_partial_deduplication_runs_before_shuffle(explained, name):
    plan = explained(name, "simple")
    assert re.search(
        r"Exchange hashpartitioning\(loan_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    "name", ["record_expected_loss", "modeling_base_asof", "modeling_base_quarterly"]
)
def test_indicator_enrichment_and_scoring_do_not_shuffle_panel(explained, name):
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", explained(name))
    assert shuffle_inputs
    assert not any("record_id" in columns for columns in shuffle_inputs)


@pytest.fixture(scope="module")
def bucketed(spark, odd_dir, tmp_path_factory):
    records.bucket_panel(
        spark, odd_dir, tmp_path_factory.mktemp("bucketed"), table="by_loan"
    )
    return Inputs(spark, odd_dir, panel_table="by_loan")


@pytest.mark.parametrize("name", ["transition_edges", "pd_band_migration"])
def test_bucketed_panel_matches_sql_without_shuffle_on_loan_id(
    spark, explained, odd_dir, bucketed, name
):
    assert "hashpartitioning(loan_id" not in explained(name, "simple", source=bucketed)
    assert_matches_sql(
        REPORTS[name](spark, bucketed), get_reference_sql(REPORTS[name]), odd_dir
    )

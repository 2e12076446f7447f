"""Reports that project the portfolio forward using observed risk state transitions.

Each monthly step redistributes the amount in each state according to the transition matrix. A state
with no observed outgoing transitions is absorbing. Balances amortise only in the run-off report,
which does not model transitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanrisk.functions.bands import DEFAULTED
from loanrisk.operators import arrivals, movements, panel, projection, runoff
from loanrisk.plans.shared import read_current_portfolio, read_raw_panel, standing_panel
from loanrisk.sources.inputs import Source, open_inputs


def project_portfolio_states(
    spark: SparkSession, source: Source, horizon_months: int = 24
) -> DataFrame:
    """Project the current portfolio's expected loan count and exposure by month and risk state.

    Shows how delinquency develops with no new originations. Month 0 is each loan's latest record.
    """
    chain = projection.fit_chains(standing_panel(spark, source))
    return projection.project_holdings(chain, horizon_months)


def project_new_loan_states(spark: SparkSession, source: Source) -> DataFrame:
    """Project the expected risk states of new originations as each monthly cohort enters.

    Shows the delinquency attributable to growth. Loans start as 'Current' and are projected until
    twelve months after the last cohort enters.
    """
    chain, portfolio = projection.fit_chain_with_portfolio(
        standing_panel(spark, source), ["loan_id"]
    )
    new_loans = arrivals.new_loans(open_inputs(spark, source).arrivals(), portfolio)
    return projection.project_entrants(
        chain, arrivals.aggregate_new_loans_by_month(new_loans)
    )


def default_term_structure(
    spark: SparkSession, source: Source, horizon_months: int = 60
) -> DataFrame:
    """Compute the cumulative probability of reaching 90+ DPD by credit score band and start state.

    Derives a PD for every horizon from each band's one-month transition matrix. Default is an
    absorbing state.
    """
    group_cols = ["credit_score_band"]
    chains = projection.fit_chains(
        panel.with_bands(standing_panel(spark, source), *group_cols), group_cols
    )
    curves = projection.compute_default_curves(
        chains.filter("transition_count > 0"), horizon_months, group_cols
    )
    return curves.filter(
        (col("months_ahead") > 0) & (col("start_state") != DEFAULTED)
    ).select(*group_cols, "start_state", "months_ahead", "cumulative_pd")


def long_run_state_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the portfolio's long-run risk state distribution under the observed transition rates.

    A long-run share above the current share means that the state is expected to grow.
    """
    return projection.compute_long_run_distribution(
        projection.fit_chains(standing_panel(spark, source))
    )


def migration_expected_loss(
    spark: SparkSession, source: Source, horizon_months: int = 36
) -> DataFrame:
    """Compute each loan's expected loss over the horizon using PDs from the transition matrix.

    Gives a multi-year estimate without a trained model. The horizon is capped at the loan's maturity.
    """
    return projection.compute_horizon_losses(
        standing_panel(spark, source), horizon_months
    )


def portfolio_runoff(spark: SparkSession, source: Source) -> DataFrame:
    """Project monthly interest, scheduled principal and payoffs until all current loans mature.

    Scheduled principal and payoffs are the balance that new originations must replace. Assumes
    level payments, the payoff rate observed in the panel, and no defaults.
    """
    records = read_raw_panel(spark, source)
    payoff_rate = movements.overall_payoff_rate(panel.standing_records(records))
    return runoff.build_runoff_schedule(
        read_current_portfolio(spark, source), payoff_rate
    )

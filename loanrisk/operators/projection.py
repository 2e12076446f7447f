"""Markov chain projections based on observed monthly risk state transitions.

The panel is aggregated to one row per segment that holds its transition matrix and its current
holdings. Each step of the chain is then evaluated with array expressions on that row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    zip_with,
)

from loanrisk.functions import markov, months
from loanrisk.functions.bands import CURRENT, DEFAULTED, RISK_STATES, risk_state
from loanrisk.functions.columns import ColumnOrName, sum_where
from loanrisk.functions.loss import (
    expected_loss,
    exposure_at_default,
    loss_given_default,
)
from loanrisk.operators.migration import STATE_PAIR, link_to_next
from loanrisk.schemas import DELINQUENCY_COLUMN
from loanrisk.sources.scratch import materialize

_NEGLIGIBLE_SHARE = 1e-9
_MONTHS_PER_DECADE = 120


def fit_chains(deduped_panel: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per segment with its ``transition_count``, ``matrix`` and current holdings.

    ``loans`` and ``ead`` are vectors indexed by state. They come from each loan's latest record,
    which has no outgoing transition, so one pass yields both the matrix and the initial state.
    """
    return _build_chains(_aggregate_state_pairs(deduped_panel, by), by)


def fit_chain_with_portfolio(
    deduped_panel: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the portfolio-wide chain and ``columns`` of each loan's latest record in one pass."""
    latest = when(isnull("to_month"), struct(*columns)).alias("latest")
    totals = materialize(
        _aggregate_state_pairs(deduped_panel, [latest]), "latest-records"
    )
    pairs = (
        totals.groupBy(*STATE_PAIR)
        .sum("loans", "ead")
        .toDF(*STATE_PAIR, "loans", "ead")
    )
    return _build_chains(pairs, ()), totals.filter("to_state IS NULL").select(
        "latest.*"
    )


def _aggregate_state_pairs(
    deduped_panel: DataFrame, by: Sequence[ColumnOrName]
) -> DataFrame:
    return (
        link_to_next(deduped_panel.withColumn("ead", exposure_at_default()))
        .groupBy(*by, *STATE_PAIR)
        .agg(count("*").alias("loans"), F.sum("ead").alias("ead"))
    )


def _build_chains(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    cells = col("cells")

    def build_initial_vector(measure: str) -> Column:
        return markov.build_state_vector(
            lambda state: markov.get_transition_measure(cells, measure, state, None)
        )

    segments = pairs.groupBy(*by).agg(
        sum_where(col("to_state").isNotNull(), "loans").alias("transition_count"),
        collect_list(struct(*STATE_PAIR, "loans", "ead")).alias("cells"),
    )
    return segments.select(
        *by,
        "transition_count",
        markov.estimate_transition_matrix(cells).alias("matrix"),
        build_initial_vector("loans").alias("loans"),
        build_initial_vector("ead").alias("ead"),
    )


def project_holdings(chain: DataFrame, horizon_months: int) -> DataFrame:
    """Project the current portfolio's expected loan count and exposure by state and month ahead."""
    trajectory = markov.compute_trajectory(
        array("loans", "ead"),
        markov.step_sequence(horizon_months),
        lambda holdings, _: markov.multiply(holdings, col("matrix")),
    )
    steps = chain.select(posexplode(trajectory).alias("months_ahead", "holdings"))
    return _explode_by_state(steps, "months_ahead")


def project_entrants(
    chain: DataFrame, entrants: DataFrame, run_off_months: int = 12
) -> DataFrame:
    """Project expected holdings by state and month for new loans, which start as 'Current'.

    ``entrants`` has one row per ``entry_month``. The projection extends ``run_off_months`` past the
    last entry month. The timeline is split into decades, one per row. Matrix powers propagate all
    earlier cohorts to the start of each decade, so the decades can be computed in parallel.
    """
    first_month, last_month = (
        agg_fn("entry_month").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    start = col("start")
    entry_month = col("entry_month")
    squares = col("squares")
    entry_decade_start = entry_month - (entry_month - first_month) % _MONTHS_PER_DECADE
    cohorts = (
        entrants.dropna(subset="entry_month")
        .withColumns({"start": entry_decade_start, "last": last_month + run_off_months})
        .withColumn("start", explode(sequence(start, "last", lit(_MONTHS_PER_DECADE))))
        .repartition("start")
    )
    squares_subquery = chain.select(markov.squares(col("matrix"))).scalar()

    def to_current_state_vectors(amounts: Column) -> Column:
        amounts = coalesce(amounts, array(lit(0.0), lit(0.0)))
        return transform(amounts, lambda amount: markov.one_hot_vector(CURRENT, amount))

    def advance_month(holdings: Column, month: Column) -> Column:
        migrated = markov.multiply(holdings, squares[0])
        return zip_with(
            migrated, to_current_state_vectors(col("entries")[month]), markov.add
        )

    amounts = array("new_loans", "new_ead")
    propagated = markov.propagate_vectors(
        to_current_state_vectors(amounts), squares, start - 1 - entry_month
    )
    opening_holdings = aggregate(
        collect_list("carried"),
        to_current_state_vectors(lit(None)),
        lambda acc, cohort: zip_with(acc, cohort, markov.add),
    )
    entries = collect_list(when(entry_month >= start, struct(entry_month, amounts)))
    decades = (
        cohorts.withColumn("squares", squares_subquery)
        .withColumn("carried", when(entry_month < start, propagated))
        .groupBy(start, "last")
        .agg(
            opening_holdings.alias("opening"),
            map_from_entries(entries).alias("entries"),
            first(squares).alias("squares"),
        )
    )
    month_range = sequence(start, least(start + _MONTHS_PER_DECADE - 1, "last"))
    trajectory = markov.compute_trajectory(col("opening"), month_range, advance_month)
    monthly = decades.select(
        start, posexplode(trajectory).alias("step", "holdings")
    ).filter("step > 0")
    month = months.format_month(expr("start + step - 1"))
    return _explode_by_state(
        monthly.withColumn("projection_month", month), "projection_month"
    )


def compute_default_curves(
    chains: DataFrame, horizon_months: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative PD ('90+ DPD') per start state for 0 to ``horizon_months`` steps."""
    absorbing_chains = chains.withColumn(
        "matrix", markov.make_state_absorbing(col("matrix"), DEFAULTED)
    )
    powers = markov.compute_trajectory(
        markov.identity_matrix(),
        markov.step_sequence(horizon_months),
        lambda power, _: markov.multiply(power, col("matrix")),
    )
    default_index = RISK_STATES.index(DEFAULTED)
    cumulative_pds = transform("power", lambda row: least(row[default_index], lit(1.0)))
    pd_by_start_state = explode(map_from_arrays(markov.state_names(), cumulative_pds))
    return absorbing_chains.select(
        *by, posexplode(powers).alias("months_ahead", "power")
    ).select(
        *by, "months_ahead", pd_by_start_state.alias("start_state", "cumulative_pd")
    )


def compute_long_run_distribution(chain: DataFrame) -> DataFrame:
    """Compute each state's current share of loans and its long-run average share."""
    with_limiting_matrix = chain.select(
        markov.shares(col("loans")).alias("now"),
        markov.compute_limiting_matrix(col("matrix")).alias("limit"),
    )
    state_shares = arrays_zip(
        markov.state_names(), "now", markov.multiply(array("now"), col("limit"))[0]
    )
    share = col("long_run_share")
    return with_limiting_matrix.select(
        inline(state_shares).alias("risk_state", "current_share", "long_run_share")
    ).withColumn(
        "long_run_share", when(share < _NEGLIGIBLE_SHARE, 0.0).otherwise(share)
    )


def compute_horizon_losses(deduped_panel: DataFrame, horizon_months: int) -> DataFrame:
    """Compute each loan's expected loss from the chain's PD, capping the horizon at maturity."""
    numeric_cols = (
        "current_actual_upb",
        "original_upb",
        "original_ltv",
        "remaining_months_to_maturity",
    )
    chain, loans = fit_chain_with_portfolio(
        deduped_panel, ["loan_id", DELINQUENCY_COLUMN, *numeric_cols]
    )
    # The curves are small enough to broadcast: one row per state and month of the horizon.
    join_keys = ["horizon_months", "risk_state"]
    curves = compute_default_curves(chain, horizon_months).toDF(
        *join_keys, "horizon_pd"
    )
    # least() skips nulls, so a null remaining term falls back to the full horizon.
    loan_horizon = greatest(
        least("remaining_months_to_maturity", lit(horizon_months)), lit(0)
    )
    exposures = loans.select(
        "loan_id",
        risk_state().alias("risk_state"),
        loan_horizon.alias("horizon_months"),
        loss_given_default().alias("lgd"),
        exposure_at_default().alias("ead"),
    )
    return exposures.join(broadcast(curves), join_keys).select(
        "loan_id",
        "risk_state",
        "horizon_months",
        "horizon_pd",
        "lgd",
        "ead",
        expected_loss(pd="horizon_pd").alias("expected_loss"),
    )


def _explode_by_state(steps: DataFrame, key: str) -> DataFrame:
    holdings = col("holdings")
    amounts = inline(arrays_zip(markov.state_names(), holdings[0], holdings[1]))
    return steps.select(
        key, amounts.alias("risk_state", "expected_loans", "expected_ead")
    )

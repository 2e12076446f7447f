"""Reports on portfolio composition, exposure and growth."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loanrisk.operators import (
    arrivals,
    concentration,
    custom_bands,
    estimates,
    movements,
    profiles,
)
from loanrisk.operators.panel import clean_panel
from loanrisk.plans.shared import (
    read_combined_portfolio,
    publish_report,
    read_raw_panel,
    standing_panel,
)
from loanrisk.schemas import LABEL_COLUMN
from loanrisk.session import run_concurrently
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.inputs import Source, open_inputs
from loanrisk.sources.scratch import materialize, resolve_output_dir
from loanrisk.sources.sinks import write_csv_report

PORTFOLIO_VIEW = "mortgage_portfolio"

# Defines the output columns and aggregations of the monthly summary.
_MONTHLY_SUMMARY = f"""
SELECT reporting_month,
    count(*) AS loan_records,
    sum(current_actual_upb) AS total_current_upb,
    avg(borrower_credit_score) AS average_credit_score,
    avg(original_ltv) AS average_original_ltv,
    avg({LABEL_COLUMN}) AS serious_delinquency_rate
FROM {PORTFOLIO_VIEW}
GROUP BY reporting_month
"""


def profile_portfolio(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Write the six portfolio profiles, one CSV per directory, and return their union.

    Intended for exploratory analysis before training. All rows are counted, including duplicates,
    and all six profiles are computed in a single pass over the panel.
    """
    output_path = resolve_output_dir(spark, output_dir, "profiles")
    aggregates = materialize(
        profiles.compute_profile_cells(read_raw_panel(spark, source)), "profiles"
    )

    def write_profile(name: str) -> None:
        group_cols = profiles.PROFILES[name].groups
        sort_cols = (
            [desc("count"), *group_cols] if name == "portfolio_by_state" else group_cols
        )
        write_csv_report(
            profiles.select_profile(aggregates, name),
            join(output_path, name),
            sort_cols,
        )

    run_concurrently(
        spark, *(partial(write_profile, name) for name in profiles.PROFILES)
    )
    return profiles.stack_profiles(aggregates)


def monthly_portfolio_summary(
    spark: SparkSession, source: Source, output_dir: DirectoryPath | None = None
) -> DataFrame:
    """Summarize record count, balance, credit quality and serious delinquency by month in Spark SQL.

    Registers the cleaned panel as the temp view ``mortgage_portfolio`` for further queries, and
    writes the result to ``monthly_portfolio_summary`` as a single CSV.
    """
    clean_panel(read_raw_panel(spark, source)).createOrReplaceTempView(PORTFOLIO_VIEW)
    summary = spark.sql(_MONTHLY_SUMMARY)
    return publish_report(
        summary, output_dir, "monthly_portfolio_summary", ["reporting_month"]
    )


def delinquency_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count records by number of payments past due."""
    return _compute_profile(spark, source, "delinquency_counts")


def risk_state_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Count records by month and risk state."""
    return _compute_profile(spark, source, "risk_state_by_month")


def portfolio_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count records by property state."""
    return _compute_profile(spark, source, "portfolio_by_state")


def credit_score_band_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record count and serious delinquency rate by credit score band."""
    return _compute_profile(spark, source, "credit_score_band_delinquency")


def ltv_band_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record count and serious delinquency rate by LTV band."""
    return _compute_profile(spark, source, "ltv_band_delinquency")


def risk_state_by_month_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot monthly record counts to one column per risk state for the trend report.

    All five state columns are always present, with 0 for a state that has no rows.
    """
    return profiles.pivot_states_by_month(read_raw_panel(spark, source))


def risk_layer_delinquency(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate serious delinquency over a cube of credit score, LTV and DTI bands.

    Shows whether risk factors compound. Subtotal rows use 'All' for rolled-up dimensions.
    """
    return profiles.aggregate_risk_layers(read_raw_panel(spark, source))


def custom_band_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the record count, exposure and serious delinquency rate per user-defined band.

    Lets a risk team try different band boundaries without changing code. A record may match zero or
    more rules in ``band_rules``.
    """
    inputs = open_inputs(spark, source)
    return custom_bands.aggregate_by_rule(inputs.panel(), inputs.table("band_rules"))


def exposure_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly exposure concentration by servicer, seller and property state.

    Returns the largest share, the combined top-five share and the Herfindahl index, computed over
    deduplicated records with positive exposure.
    """
    return concentration.compute_holder_concentration(standing_panel(spark, source))


def balance_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Break down each month's exposure change by entering, exiting and continuing loans.

    Closing exposure equals opening exposure plus entries, minus exits, plus the change in
    continuing loans. A loan that skips a month counts as an exit followed by a new entry.
    """
    return movements.compute_exposure_rollforward(standing_panel(spark, source))


def payoff_speeds(spark: SparkSession, source: Source) -> DataFrame:
    """Compute payoff rates by month and rate incentive (loan rate minus market rate).

    Shows the exposure that new originations must replace. ``monthly_rate`` is the share of exposure
    with a zero balance one month later, and ``annual_rate`` compounds it over twelve months.
    """
    observations = open_inputs(spark, source).macro_observations()
    return movements.compute_payoff_rates(standing_panel(spark, source), observations)


def approx_distinct_loans(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct loan counts per servicer and month, per servicer, per month and overall.

    A low-cost summary of each servicer's portfolio. Record counts are exact; loan counts are
    typically within 1%.
    """
    return estimates.estimate_distinct_loans(read_raw_panel(spark, source))


def approx_feature_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of balance, credit score, LTV and DTI for each servicer.

    Used to compare servicer portfolios. Each result is an observed value within 0.1% of the target
    rank.
    """
    return estimates.estimate_feature_quantiles(read_raw_panel(spark, source))


def portfolio_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return loan counts and exposure before and after each month's new originations.

    The baseline is the latest record of each loan in the panel. A loan that appears only in the
    origination feed is added once, using the month and exposure of its first event.
    """
    inputs = open_inputs(spark, source)
    return arrivals.compute_monthly_growth(read_combined_portfolio(inputs))


def _compute_profile(spark: SparkSession, source: Source, name: str) -> DataFrame:
    aggregates = profiles.compute_profile_cells(read_raw_panel(spark, source), [name])
    return profiles.select_profile(aggregates, name)

"""Reports that aggregate macroeconomic series and join them to loan records."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.functions import months
from loanrisk.operators import macro, panel
from loanrisk.plans.shared import macro_months
from loanrisk.schemas import MACRO_INDICATORS
from loanrisk.sources.inputs import Source, open_inputs


def macro_aligned_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the five indicators into columns, with one row per observation date of any series.

    Shows date coverage across series with different frequencies. Multiple values for the same
    series and date are averaged; gaps are not forward-filled.
    """
    return macro.pivot_by_date(open_inputs(spark, source).macro_observations())


def macro_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly averages of the five indicators for the modelling year.

    These are the macro features of the default model. Unparseable dates and values are skipped, and
    an indicator without values in a month is null.
    """
    return macro.labelled(macro_months(open_inputs(spark, source)))


def macro_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return each series' quarterly mean with quarter-over-quarter and year-over-year growth.

    Gives GDP growth, inflation and house price change across all years. Growth is null where the
    comparison quarter has no value.
    """
    return macro.quarterly_growth(
        open_inputs(spark, source).macro_observations()
    ).select(
        "series_id",
        months.format_quarter().alias("reporting_quarter"),
        "quarter_mean",
        "quarterly_growth",
        "yearly_growth",
    )


def modeling_base_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the stored panel and join each record to its monthly indicators.

    Builds the same modelling base that ``prepare_modeling_base`` builds from raw files, using
    records that are already loaded.
    """
    inputs = open_inputs(spark, source)
    cleaned = panel.clean_panel(inputs.panel().drop("delivered_on"))
    return macro.with_indicators(
        cleaned, macro_monthly(spark, inputs), on="reporting_month"
    )


def modeling_base_quarterly(spark: SparkSession, source: Source) -> DataFrame:
    """Join each record to its quarterly indicator means and GDP growth.

    For models that need GDP, which is only published quarterly. No records are added or dropped.
    """
    inputs = open_inputs(spark, source)
    records = panel.with_month(inputs.panel())
    quarter = months.format_quarter().alias("reporting_quarter")
    return macro.with_quarterly_indicators(records, inputs.macro_observations()).select(
        "record_id", "loan_id", quarter, *MACRO_INDICATORS, "gdp_growth"
    )


def modeling_base_asof(spark: SparkSession, source: Source) -> DataFrame:
    """As-of join each record to the last known value of each indicator, forward-filling gaps.

    Values from later months are never used. ``carried_count`` is how many of the five indicators
    were forward-filled from an earlier month.
    """
    inputs = open_inputs(spark, source)
    records = macro.with_last_known_indicators(
        panel.with_month(inputs.panel()), inputs.macro_observations()
    )
    return records.select(
        "record_id",
        "loan_id",
        months.reporting_month(),
        *MACRO_INDICATORS,
        "carried_count"
    )

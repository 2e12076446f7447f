"""Resampling of macroeconomic series and joins to loan records.

The series are stored in long format (series_id, observation_date, observed_value), so aligning any
number of them takes one aggregation. Broadcast tables have at most one row per calendar month or
quarter, regardless of the number of observations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    first,
    lead,
    least,
    sequence,
    struct,
    try_divide,
    when,
)

from loanrisk.functions import months
from loanrisk.functions.columns import sum_columns
from loanrisk.functions.parsing import parse_date, parse_double
from loanrisk.schemas import GDP_SERIES, MACRO_INDICATORS, MACRO_SERIES

_GROWTH_DECIMALS = 10


def pivot_by_date(
    observations: DataFrame, series: Mapping[str, str] = MACRO_SERIES
) -> DataFrame:
    """Pivot to one row per date present in any series and one column per entry of ``series``."""
    return (
        _parse_observations(observations)
        .groupBy("observation_date")
        .agg(*_build_mean_aggregates("value", series))
    )


def compute_monthly_means(
    observations: DataFrame,
    year: int | None = None,
    series: Mapping[str, str] = MACRO_SERIES,
) -> DataFrame:
    """Compute the mean of each series per ``month``, optionally filtered to one year."""
    if year is not None:
        # A prefix filter on the raw string is pushed down to the scan; a parsed-date filter is not.
        observations = observations.filter(
            col("observation_date").startswith(f"{year:04d}-")
        )
    month = months.date_to_month("observation_date").alias("month")
    return (
        _parse_observations(observations)
        .groupBy(month)
        .agg(*_build_mean_aggregates("value", series))
    )


def labelled(monthly_indicators: DataFrame) -> DataFrame:
    """Replace the ``month`` index with the ``reporting_month`` label used in published output."""
    return monthly_indicators.select(months.reporting_month(), "*").drop("month")


def parse_month_labels(labelled_indicators: DataFrame) -> DataFrame:
    """Convert ``reporting_month`` back to a ``month`` index. Inverse of ``labelled``."""
    month = months.label_to_month("reporting_month")
    return labelled_indicators.withColumn("month", month).drop("reporting_month")


def quarterly_growth(observations: DataFrame) -> DataFrame:
    """Compute each series' quarterly mean, with quarter-over-quarter and year-over-year growth.

    Growth is null when the base quarter has no value; gaps are not filled.
    """
    quarter = months.month_to_quarter(months.date_to_month("observation_date")).alias(
        "quarter"
    )
    means = (
        _parse_observations(observations)
        .groupBy("series_id", quarter)
        .agg(avg("value").alias("quarter_mean"))
        .dropna(subset="quarter_mean")
    )

    def compute_growth(lag: int) -> Column:
        lag_window = (
            Window.partitionBy("series_id").orderBy("quarter").rangeBetween(-lag, -lag)
        )
        ratio = try_divide("quarter_mean", first("quarter_mean").over(lag_window))
        return F.round(ratio - 1, _GROWTH_DECIMALS)

    return means.withColumns(
        {"quarterly_growth": compute_growth(1), "yearly_growth": compute_growth(4)}
    )


def with_indicators(
    records: DataFrame, indicators: DataFrame, on: str = "month"
) -> DataFrame:
    """Left join the broadcast indicators for each record's period, preserving the row count."""
    lookup = broadcast(indicators.withColumnRenamed(on, "macro_key"))
    return records.join(lookup, col(on) == col("macro_key"), "left").drop("macro_key")


def with_quarterly_indicators(records: DataFrame, observations: DataFrame) -> DataFrame:
    """Add each record's ``quarter``, that quarter's mean indicators and its GDP growth."""
    quarterly_indicators = (
        quarterly_growth(observations)
        .groupBy("quarter")
        .agg(
            *_build_mean_aggregates("quarter_mean", MACRO_SERIES),
            *_build_mean_aggregates("quarterly_growth", {"gdp_growth": GDP_SERIES}),
        )
    )
    records_with_quarter = records.withColumn(
        "quarter", months.month_to_quarter("month")
    )
    return with_indicators(records_with_quarter, quarterly_indicators, on="quarter")


def forward_fill_indicators(monthly_indicators: DataFrame) -> DataFrame:
    """Forward-fill each indicator over a contiguous monthly calendar.

    ``carried_count`` is the number of values filled from an earlier month. The calendar ends one
    month after the last observation; that final row also applies to all later months.
    """
    indicator_cols = [
        name for name in MACRO_INDICATORS if name in monthly_indicators.columns
    ]
    month_window = Window.orderBy("month")
    month = col("month")
    fill_end_month = coalesce(lead(month).over(month_window) - 1, month + 1)
    calendar = monthly_indicators.select(
        sequence(month, fill_end_month).alias("covered"),
        *(
            F.max(when(col(name).isNotNull(), struct(month, col(name).alias("value"))))
            .over(month_window)
            .alias(name)
            for name in indicator_cols
        ),
    ).withColumn("month", explode("covered"))
    fill_flags = (
        when(col(f"{name}.month") < month, 1).otherwise(0) for name in indicator_cols
    )
    return calendar.select(
        month,
        *(col(f"{name}.value").alias(name) for name in indicator_cols),
        sum_columns(fill_flags).alias("carried_count"),
    )


def join_as_of(
    records: DataFrame, calendar: DataFrame, month_col: str = "month"
) -> DataFrame:
    """As-of join records to a ``forward_fill_indicators`` calendar on ``month_col``."""
    calendar = calendar.withColumnRenamed("month", "calendar_month")
    last_month = calendar.agg(F.max("calendar_month")).scalar()
    join_key = when(col(month_col).isNotNull(), least(month_col, last_month))
    keyed = records.withColumn("calendar_month", join_key)
    return with_indicators(keyed, calendar, on="calendar_month").drop("calendar_month")


def with_last_known_indicators(
    records: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add each indicator's latest value as of the record's month, and ``carried_count``."""
    calendar = forward_fill_indicators(compute_monthly_means(observations))
    return join_as_of(records, calendar).fillna({"carried_count": 0})


def _parse_observations(observations: DataFrame) -> DataFrame:
    parsed = observations.select(
        "series_id",
        parse_date("observation_date").alias("observation_date"),
        parse_double("observed_value").alias("value"),
    )
    return parsed.filter(col("observation_date").isNotNull())


def _build_mean_aggregates(value_col: str, series: Mapping[str, str]) -> list[Column]:
    """Build a conditional mean of ``value_col`` for each alias and series ID in ``series``."""
    series_id = col("series_id")
    value = col(value_col)
    return [
        avg(when(series_id == target_id, value)).alias(name)
        for name, target_id in series.items()
    ]

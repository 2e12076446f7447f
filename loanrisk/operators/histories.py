"""Loan history analysis: delinquency spells, vintage curves and survival curves."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    max_by,
    min_by,
    product,
    row_number,
    when,
)

from loanrisk.functions import months
from loanrisk.functions.bands import CREDIT_SCORE_BANDS, serious_delinquency_flag
from loanrisk.operators.migration import link_to_next
from loanrisk.operators.panel import loan_history_window
from loanrisk.schemas import DELINQUENCY_COLUMN


def find_delinquency_spells(loan_months: DataFrame) -> DataFrame:
    """Find each loan's runs of consecutive delinquent months, with length, severity and outcome."""
    month = col("month")
    next_month = col("to_month")
    outcome = (
        when(next_month.isNull(), "open")
        .when((next_month == month + 1) & (col("to_state") == 0), "cured")
        .otherwise("unknown")
    )
    delinquent = link_to_next(loan_months, col(DELINQUENCY_COLUMN)).filter(
        "from_state >= 1"
    )
    # Gaps and islands: month minus row number is constant across consecutive months.
    spells = (
        delinquent.withColumn("run", month - row_number().over(loan_history_window()))
        .groupBy("loan_id", "run")
        .agg(
            F.min(month).alias("month"),
            F.max(month).alias("last_month"),
            count("*").cast("int").alias("spell_months"),
            F.max("from_state").alias("worst_delinquency"),
            max_by(outcome, month).alias("outcome"),
        )
    )
    return spells.select(
        "loan_id",
        row_number().over(loan_history_window()).alias("spell_number"),
        months.format_month("month").alias("start_month"),
        months.format_month("last_month").alias("end_month"),
        "spell_months",
        "worst_delinquency",
        "outcome",
    )


def compute_vintage_curves(loan_months: DataFrame) -> DataFrame:
    """Compute the cumulative serious delinquency rate by origination year and loan age."""
    age = col("loan_age")
    loans = (
        loan_months.filter(age >= 0)
        .groupBy("loan_id")
        .agg(
            max_by("origination_date", "month").alias("origination_date"),
            collect_set(age).alias("ages"),
            F.min(age).alias("first_age"),
            F.min(when(serious_delinquency_flag() == 1, age)).alias(
                "first_serious_age"
            ),
        )
        .withColumn(
            "vintage_year",
            months.month_to_year(months.period_to_month("origination_date")),
        )
        .dropna(subset="vintage_year")
    )
    counts_by_age = (
        loans.withColumn("loan_age", explode("ages"))
        .groupBy("vintage_year", age)
        .agg(
            count("*").alias("observed_loans"),
            count_if(age == col("first_age")).alias("first_seen"),
            count_if(age == col("first_serious_age")).alias("first_serious"),
        )
    )
    vintage_window = Window.partitionBy("vintage_year")
    curves = counts_by_age.select(
        "vintage_year",
        age,
        F.sum("first_seen").over(vintage_window).alias("vintage_loans"),
        "observed_loans",
        F.sum("first_serious")
        .over(vintage_window.orderBy(age))
        .alias("ever_serious_loans"),
    )
    return curves.withColumn(
        "cumulative_rate", expr("ever_serious_loans / vintage_loans")
    )


def compute_survival_curves(loan_months: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier survival to serious delinquency by credit score band and loan age.

    A loan is at risk only from the age at which it was first observed (left truncation), so loans
    acquired mid-life do not inflate survival at early ages.
    """
    serious_month = when(serious_delinquency_flag() == 1, col("month"))
    loans = (
        loan_months.dropna(subset="loan_age")
        .groupBy("loan_id")
        .agg(
            min_by("borrower_credit_score", "month").alias("score"),
            min_by("loan_age", "month").alias("entry_age"),
            min_by("loan_age", serious_month).alias("default_age"),
            max_by("loan_age", "month").alias("last_age"),
        )
        .withColumn("exit_age", coalesce("default_age", "last_age"))
        .filter("exit_age > entry_age")
    )
    entry_and_exit = expr(
        "stack(2, entry_age, 1, false, exit_age, -1, default_age IS NOT NULL)"
    ).alias("loan_age", "joined", "defaulted")
    counts_by_age = (
        loans.select(
            CREDIT_SCORE_BANDS.band("score").alias("credit_score_band"), entry_and_exit
        )
        .groupBy("credit_score_band", "loan_age")
        .agg(
            F.sum("joined").alias("joined"),
            count_if("defaulted").alias("default_count"),
        )
    )
    age_window = Window.partitionBy("credit_score_band").orderBy("loan_age")
    at_risk = F.sum("joined").over(
        age_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_by_age.withColumn("loans_at_risk", at_risk)
        .select("credit_score_band", "loan_age", "loans_at_risk", "default_count")
        .filter("default_count > 0")
        .withColumn("hazard", expr("default_count / loans_at_risk"))
        .withColumn("survival", product(1 - col("hazard")).over(age_window))
    )

"""Expected loss calculation and loss ranking reports for scored loans."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, try_divide

from loanrisk.functions import months
from loanrisk.functions.loss import (
    expected_loss,
    exposure_at_default,
    loss_given_default,
    build_loss_aggregates,
)
from loanrisk.operators.ordering import running_totals
from loanrisk.schemas import LABEL_COLUMN

DEFAULT_TOP_N = 10_000


def with_expected_loss(scored: DataFrame) -> DataFrame:
    """Add ``lgd``, ``ead`` and ``expected_loss`` to records or events that have a ``pd``."""
    loss_inputs = scored.withColumns(
        {"lgd": loss_given_default(), "ead": exposure_at_default()}
    )
    return loss_inputs.withColumn("expected_loss", expected_loss())


def aggregate_loss_by_band(losses: DataFrame) -> DataFrame:
    """Aggregate loan count, exposure and expected loss by month and PD band."""
    totals = losses.groupBy("month", "pd_band").agg(*build_loss_aggregates())
    loss_rate = try_divide("total_expected_loss", "total_ead").alias("loss_rate")
    return totals.select(months.reporting_month(), "*", loss_rate).drop("month")


def get_top_losses(losses: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the ``top_n`` records with the highest expected loss, ranked from 1."""
    top_losses = _with_rounded_loss(losses).orderBy(_loss_rank_order()).limit(top_n)
    return top_losses.select(
        row_number().over(Window.orderBy(_loss_rank_order())).alias("loss_rank"),
        "loan_id",
        months.reporting_month(),
        LABEL_COLUMN,
        "prediction",
        "pd",
        "pd_band",
        "expected_loss",
    )


def build_watchlist(
    losses: DataFrame, by: str = "servicer_name", share: float = 0.5
) -> DataFrame:
    """Return each group's riskiest loans that together cover ``share`` of its expected loss."""
    # Filter on exposure: a predicate on the loss would be pushed down and score every loan twice.
    exposures = _with_rounded_loss(losses.filter("ead > 0"))
    has_loss = col("expected_loss") > 0
    candidates = exposures.select(
        "loan_id", by, "record_id", "expected_loss", "rounded_loss"
    ).withColumn("loans", has_loss.cast("int"))
    ranked = running_totals(
        candidates, _loss_rank_order(), [by], sums=["loans", "expected_loss"]
    )
    preceding_loss = col("expected_loss_before")
    total_loss = col("expected_loss_total")
    return ranked.filter(has_loss & (preceding_loss < total_loss * share)).select(
        "loan_id",
        by,
        (col("loans_before") + 1).alias("loss_rank"),
        "expected_loss",
        ((preceding_loss + col("expected_loss")) / total_loss).alias(
            "cumulative_share"
        ),
    )


def _with_rounded_loss(losses: DataFrame) -> DataFrame:
    """Add the loss rounded to cents, so floating-point noise does not affect the ranking."""
    return losses.withColumn("rounded_loss", F.round("expected_loss", 2))


def _loss_rank_order() -> list[Column]:
    return [desc("rounded_loss"), asc("record_id")]

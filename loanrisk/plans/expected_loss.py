"""Reports on probability of default and expected loss under the saved model."""

from pyspark.sql import DataFrame, SparkSession

from loanrisk.functions import loss, months
from loanrisk.operators import losses, movements, panel, write_offs
from loanrisk.plans.shared import (
    Scorer,
    read_panel_partitioned_by_loan,
    publish_report,
    read_raw_panel,
)
from loanrisk.sources.filesystem import DirectoryPath
from loanrisk.sources.inputs import Source, open_inputs


def score_loan_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the probability of default, prediction and PD band for each record.

    Uses the input directory's model unless another is specified. Null numeric features are imputed
    with the model's fill values and unseen categories contribute zero, so every record gets a PD.
    """
    scored = Scorer.load(spark, source).whole_panel()
    return scored.select("record_id", "loan_id", "pd", "prediction", "pd_band")


def exposure_and_lgd(spark: SparkSession, source: Source) -> DataFrame:
    """Every record's exposure at default and its plain and stressed loss given default.

    These are the two factors of expected loss that need no model. Neither is ever null.
    """
    records = read_raw_panel(spark, source).withColumn("lgd", loss.loss_given_default())
    return records.select(
        "record_id",
        "loan_id",
        loss.exposure_at_default().alias("ead"),
        "lgd",
        loss.stressed_lgd().alias("stressed_lgd"),
    )


def lgd_backtest(spark: SparkSession, source: Source) -> DataFrame:
    """The plain and stressed loss given default of each LTV band, against that of its write-offs.

    Tells whether the lookup is prudent. A loan's last closure notice stands, and a loan that the
    panel does not know has no LTV.
    """
    inputs = open_inputs(spark, source)
    closures = write_offs.get_latest_closures(inputs.table("loan_closures"))
    return write_offs.realised_lgd(
        closures, panel.latest_records(read_panel_partitioned_by_loan(inputs))
    )


def record_expected_loss(spark: SparkSession, source: Source) -> DataFrame:
    """Return each record's expected loss along with its PD, LGD and EAD.

    This is the loan-level detail behind the loss reports, computed as PD * LGD * EAD. Rows are not
    deduplicated.
    """
    scored = Scorer.load(spark, source).whole_panel()
    score_cols = ("pd", "pd_band", "lgd", "ead", "expected_loss")
    return scored.select("record_id", "loan_id", months.reporting_month(), *score_cols)


def expected_loss_by_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly exposure and expected loss by PD band, counting each loan once per month.

    Shows where the loss is concentrated. ``loss_rate`` is the loss per unit of exposure.
    """
    return losses.aggregate_loss_by_band(Scorer.load(spark, source).standing_panel())


def expected_loss_rollforward(spark: SparkSession, source: Source) -> DataFrame:
    """Break down the month-over-month change in the portfolio's expected loss.

    Closing loss equals opening loss, plus the loss on entering loans, minus the loss on exiting
    loans, plus the effects of changes in exposure, LGD and PD.
    """
    return movements.compute_loss_rollforward(
        Scorer.load(spark, source).standing_panel()
    )


def top_expected_losses(
    spark: SparkSession,
    source: Source,
    output_dir: DirectoryPath | None = None,
    rows: int = losses.DEFAULT_TOP_N,
) -> DataFrame:
    """Return the top loan months by expected loss (10,000 by default) and write them to one CSV.

    An extract for manual review. Deduplicated records are ranked by loss rounded to cents, with
    record_id as the tiebreaker, so the result is deterministic.
    """
    top_losses = losses.get_top_losses(
        Scorer.load(spark, source).standing_panel(), rows
    )
    return publish_report(top_losses, output_dir, "top_expected_losses", ["loss_rank"])


def servicer_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the riskiest loans that together account for half of each servicer's expected loss.

    Helps servicers prioritise reviews. Uses each loan's latest record and includes the loan that
    crosses the 50% threshold.
    """
    return losses.build_watchlist(Scorer.load(spark, source).portfolio())

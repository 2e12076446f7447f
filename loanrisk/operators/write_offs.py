"""Realised losses on written-off loans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, try_divide

from loanrisk.functions.bands import LTV_BANDS
from loanrisk.functions.columns import sum_where
from loanrisk.functions.loss import loss_given_default, stressed_lgd
from loanrisk.operators.ordering import first_per_key

WRITE_OFF = "write_off"


def get_latest_closures(closures: DataFrame) -> DataFrame:
    """Return the closure record with the highest ``closure_id`` for each loan."""
    return first_per_key(
        closures.dropna(subset="loan_id"), ["loan_id"], [desc("closure_id")]
    )


def realised_lgd(closures: DataFrame, loans: DataFrame) -> DataFrame:
    """Per LTV band, the assumed loss given default next to that of the settled write-offs.

    Both inputs have one row per loan. A write-off is settled once it has a positive balance and a
    loss; gains and losses above the balance count as they are.
    """
    write_offs = closures.filter(col("closure_reason") == WRITE_OFF)
    is_settled = (col("closing_upb") > 0) & col("realised_loss").isNotNull()
    lgd = loss_given_default()
    return (
        write_offs.join(loans.select("loan_id", "original_ltv"), "loan_id", "left")
        .groupBy(
            LTV_BANDS.band("original_ltv").alias("ltv_band"),
            lgd.alias("lgd"),
            stressed_lgd(lgd).alias("stressed_lgd"),
        )
        .agg(
            count("*").alias("write_off_count"),
            count_if(is_settled).alias("settled_count"),
            sum_where(is_settled, "closing_upb").alias("total_closing_upb"),
            sum_where(is_settled, "realised_loss").alias("total_realised_loss"),
        )
        .withColumn(
            "realised_lgd", try_divide("total_realised_loss", "total_closing_upb")
        )
    )

"""Concentration of portfolio exposure among its largest holders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from loanrisk.functions import months
from loanrisk.functions.loss import exposure_at_default
from loanrisk.sources.scratch import materialize

HOLDER_DIMENSIONS = ("servicer_name", "seller_name", "property_state")


def compute_holder_concentration(
    loan_months: DataFrame, dimensions: Sequence[str] = HOLDER_DIMENSIONS
) -> DataFrame:
    """Compute the top holders' exposure shares and the Herfindahl index per month and dimension."""
    keys = ["month", "dimension"]
    holders = (
        loan_months.withColumn("ead", exposure_at_default())
        .filter("ead > 0")
        .unpivot(["month", "ead"], list(dimensions), "dimension", "holder")
        .groupBy(*keys, "holder")
        .agg(F.sum("ead").alias("ead"))
    )
    holders = materialize(holders.drop("holder"), "holders")
    # Rank separately from the totals so that each task shuffles only its local top five.
    rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("ead")))
    ranked = holders.select(*keys, col("ead").alias("top_ead"), rank.alias("rank"))
    total_ead = F.sum("ead")
    return (
        holders.unionByName(ranked.filter("rank <= 5"), allowMissingColumns=True)
        .groupBy(months.reporting_month(), "dimension")
        .agg(
            count("ead").alias("holder_count"),
            total_ead.alias("total_ead"),
            (F.max("ead") / total_ead).alias("top_share"),
            (F.sum("top_ead") / total_ead).alias("top_five_share"),
            (F.sum(F.pow("ead", 2)) / total_ead**2).alias("herfindahl_index"),
        )
    )

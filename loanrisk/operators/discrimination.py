"""Model discrimination metrics: exact ROC AUC, the Kolmogorov-Smirnov (KS) statistic and gains.

Records are ranked by *score*, the PD scaled by 10**9 and rounded. Scores are grouped into *buckets*
of width 2**16 (the ``stretch`` column), so any dataset has at most 15,259 buckets with at most
65,536 distinct scores each. These bounds make a global sort of the records unnecessary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    sequence,
    shiftright,
    try_divide,
    zeroifnull,
)

from loanrisk.operators.ordering import running_totals
from loanrisk.schemas import LABEL_COLUMN
from loanrisk.sources.scratch import materialize

_SCORE_UNITS = 10**9
_STRETCH_BITS = 16
_DECILES = 10


def compute_rank_statistics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC AUC and the Kolmogorov-Smirnov statistic, overall or per group.

    A positive record outranks every negative with a lower score, and ties count as half, so
    running totals over the distinct scores replace a pairwise comparison.
    """
    label = col(LABEL_COLUMN)
    score_counts = scored.groupBy(*by, _quantized_score()).agg(
        F.sum(label).alias("positives"), F.sum(1 - label).alias("negatives")
    )
    merged_counts = _merge_negative_runs(score_counts, by)
    cumulative = running_totals(
        merged_counts,
        ["score"],
        by,
        ["positives", "negatives"],
        slice_by=_score_bucket(),
    )
    concordant_pairs = expr("positives * (negatives_before + negatives / 2)")
    cdf_gap = expr(
        "try_divide(positives_before + positives, positives_total)"
        " - try_divide(negatives_before + negatives, negatives_total)"
    )
    total_pairs = F.max("positives_total").cast("double") * F.max("negatives_total")
    return cumulative.groupBy(*by).agg(
        zeroifnull(F.sum("positives")).alias("positive_rows"),
        zeroifnull(F.sum("negatives")).alias("negative_rows"),
        try_divide(F.sum(concordant_pairs), total_pairs).alias("area_under_curve"),
        F.max(F.abs(cdf_gap)).alias("ks_statistic"),
    )


def build_gains_table(scored: DataFrame) -> DataFrame:
    """Summarise serious delinquency per decile, ranking by PD descending, then record_id ascending."""
    overlap_start = greatest("start", _decile_start_rank("tenth"))
    overlap_end = least(expr("start + rows"), _decile_start_rank("tenth + 1"))
    deciles = (
        _build_ranked_runs(scored)
        .withColumn("tenth", explode(sequence(*_decile_range())))
        .withColumn("inside", overlap_end - overlap_start)
        .filter("inside > 0")
        .groupBy((col("tenth") + 1).cast("int").alias("decile"))
        .agg(
            F.sum("inside").alias("loan_records"),
            F.min("min_pd").alias("min_pd"),
            F.max("max_pd").alias("max_pd"),
            # A run that spans deciles consists of duplicates, which all have the same label.
            F.sum(least("serious", "inside")).alias("serious_records"),
        )
    )
    serious_count = F.sum("serious_records")
    cumulative = serious_count.over(Window.orderBy("decile"))
    total = serious_count.over(Window.partitionBy())
    return deciles.withColumn("cumulative_capture", try_divide(cumulative, total))


def _merge_negative_runs(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Within each bucket, merge consecutive scores that have no positive records into one row.

    Each positive record ranks entirely above or below such a run, and the gap between the two
    classes' CDFs peaks at one of its ends, so merging changes neither AUC nor KS.
    """
    bucket_window = Window.partitionBy(*by, "stretch").orderBy("score")
    cumulative_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        score_counts.repartition(*by, _score_bucket())
        .withColumn("stretch", _score_bucket())
        .withColumn("positives_so_far", F.sum("positives").over(cumulative_window))
        .groupBy(*by, "stretch", "positives_so_far", col("positives") > 0)
        .agg(
            F.min("score").alias("score"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
        .select(score_counts.columns)
    )


def _build_ranked_runs(scored: DataFrame) -> DataFrame:
    """Return the ranking as runs of ``rows`` records beginning at the zero-based rank ``start``.

    A bucket within a single decile becomes one run, positioned using a histogram. Only buckets that
    cross a decile boundary (at most nine) are expanded to one run per record and its duplicates.
    """
    records = scored.select(
        _quantized_score(), "record_id", "pd", LABEL_COLUMN
    ).withColumn("stretch", _score_bucket())
    aggregations = [
        count("*").alias("rows"),
        F.sum(LABEL_COLUMN).alias("serious"),
        F.min("pd").alias("min_pd"),
        F.max("pd").alias("max_pd"),
    ]
    rank_columns = {
        "start": F.sum("rows").over(Window.orderBy(desc("stretch"))) - col("rows"),
        "all_rows": F.sum("rows").over(Window.partitionBy()),
    }
    histogram = records.groupBy("stretch").agg(*aggregations).withColumns(rank_columns)
    histogram = materialize(histogram, "score-histogram")

    first_decile, last_decile = _decile_range()
    boundary_buckets = histogram.filter(first_decile != last_decile).select(
        "stretch", *rank_columns
    )
    boundary_records = records.join(broadcast(boundary_buckets), "stretch")
    record_groups = boundary_records.groupBy(
        *boundary_buckets.columns, "score", "record_id"
    ).agg(*aggregations)
    ranked = running_totals(
        record_groups, [desc("score"), "record_id"], ["stretch"], sums=["rows"]
    )
    record_runs = ranked.withColumn("start", expr("start + rows_before"))
    bucket_runs = histogram.filter(first_decile == last_decile)
    return bucket_runs.union(record_runs.select(histogram.columns))


def _decile_range() -> tuple[Column, Column]:
    """Return the zero-based deciles of a run's first and last records."""
    return (
        expr(f"{_DECILES} * start div all_rows"),
        expr(f"{_DECILES} * (start + rows - 1) div all_rows"),
    )


def _decile_start_rank(decile_expr: str) -> Column:
    """Return the first rank in a zero-based decile."""
    return expr(f"(({decile_expr}) * all_rows + {_DECILES - 1}) div {_DECILES}")


def _quantized_score() -> Column:
    # Keep this non-nullable: the null check on a nullable join key would score each record twice.
    return zeroifnull(floor(col("pd") * _SCORE_UNITS + 0.5)).alias("score")


def _score_bucket() -> Column:
    return shiftright("score", _STRETCH_BITS)

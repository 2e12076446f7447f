"""DuckDB reference queries for the model validation reports."""

from loanrisk.plans.shared_sql import WITH

_LABELLED = """
labelled AS (
    SELECT record_id, servicer_name, reporting_month, pd, pd_band, prediction,
        round(pd, 9) AS score, is_seriously_delinquent AS y
    FROM scored_records
)"""


def _rank_statistics_sql(group_expr: str) -> str:
    """Return SQL for the Mann-Whitney ROC AUC (using mid-ranks) and the KS statistic."""
    return f"""
    SELECT grp, count(*) FILTER (y = 1) AS positive_rows, count(*) FILTER (y = 0) AS negative_rows,
        (sum(mid_rank * y) - positive_rows * (positive_rows + 1) / 2)
            / nullif(positive_rows * negative_rows, 0) AS area_under_curve,
        max(abs(positive_share - negative_share)) AS ks_statistic
    FROM (
        SELECT {group_expr} AS grp, y, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank,
            sum(y) OVER up / nullif(sum(y) OVER whole, 0) AS positive_share,
            sum(1 - y) OVER up / nullif(sum(1 - y) OVER whole, 0) AS negative_share
        FROM labelled
        WINDOW whole AS (PARTITION BY {group_expr}), up AS (PARTITION BY {group_expr} ORDER BY score)
    )"""


CONFUSION_MATRIX = f"""{WITH}
SELECT is_seriously_delinquent, prediction, count(*) AS row_count FROM scored_records GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""{WITH}, {_LABELLED}
SELECT count(*) AS row_count, avg(CAST(prediction = y AS INT)) AS accuracy,
    avg(y) * coalesce(avg(y) FILTER (prediction = 1), 0)
        + avg(1 - y) * coalesce(avg(1 - y) FILTER (prediction = 0), 0) AS weighted_precision,
    coalesce(avg(y) FILTER (prediction = 1), 0) AS serious_precision,
    coalesce(avg(prediction) FILTER (y = 1), 0) AS serious_recall
FROM labelled
"""

AUC_EXACT = f"""{WITH}, {_LABELLED}
SELECT positive_rows, negative_rows, area_under_curve
FROM ({_rank_statistics_sql("true")} GROUP BY ROLLUP (grp)) WHERE grp IS NULL
"""

AUC_BY_SERVICER = f"""{WITH}, {_LABELLED}
SELECT * RENAME (grp AS servicer_name) FROM ({_rank_statistics_sql("servicer_name")} GROUP BY grp)
"""

PD_CALIBRATION = f"""{WITH}, {_LABELLED}
SELECT reporting_month, pd_band, count(*) AS loan_records,
    count(*) FILTER (y = 1) AS serious_records, avg(pd) AS avg_pd, avg(y) AS observed_rate,
    avg((pd - y) * (pd - y)) AS brier_score
FROM labelled GROUP BY ALL
"""

PD_DECILE_GAINS = f"""{WITH}, {_LABELLED},
ranked AS (
    SELECT pd, y, 10 * (row_number() OVER (ORDER BY score DESC, record_id) - 1) // count(*) OVER ()
        AS tenth
    FROM labelled
)
SELECT CAST(tenth + 1 AS INT) AS decile, count(*) AS loan_records, min(pd) AS min_pd,
    max(pd) AS max_pd, count(*) FILTER (y = 1) AS serious_records,
    sum(sum(y)) OVER (ORDER BY tenth) / nullif(sum(sum(y)) OVER (), 0) AS cumulative_capture
FROM ranked GROUP BY tenth
"""

ARRIVAL_POPULATION_DRIFT = f"""{WITH},
bands(band) AS (VALUES ('A: <1%'), ('B: 1%-3%'), ('C: 3%-7%'), ('D: 7%-15%'), ('E: 15%+')),
usual AS (
    SELECT band, avg(CAST(pd_band = band AS INT)) AS panel_share
    FROM scored_records, bands GROUP BY band
),
monthly AS (
    SELECT reporting_month, band, count(*) FILTER (pd_band = band) AS arrival_count,
        avg(CAST(pd_band = band AS INT)) AS arrival_share
    FROM scored_arrivals, bands WHERE reporting_month IS NOT NULL GROUP BY ALL
),
floored AS (
    SELECT *, greatest(arrival_share, 0.0001) AS a, greatest(panel_share, 0.0001) AS p
    FROM monthly LEFT JOIN usual USING (band)
)
SELECT reporting_month, band AS pd_band, arrival_count, arrival_share, panel_share,
    sum((a - p) * ln(a / p)) OVER (PARTITION BY reporting_month) AS stability_index
FROM floored
"""

"""DuckDB reference queries for the PD and expected loss reports."""

from loanrisk.plans.shared_sql import WITH, label

SCORE_LOAN_RECORDS = f"""{WITH}
SELECT record_id, loan_id, pd, prediction, pd_band FROM scored_records
"""

EXPOSURE_AND_LGD = f"""{WITH}
SELECT record_id, loan_id, ead, lgd, least(lgd + 0.1, 0.75) AS stressed_lgd FROM records
"""

LGD_BACKTEST = f"""{WITH},
closures AS (
    SELECT DISTINCT ON (loan_id) *, closing_upb > 0 AND realised_loss IS NOT NULL AS settled
    FROM loan_closures WHERE loan_id IS NOT NULL ORDER BY closure_id DESC
)
SELECT coalesce(ltv_band, 'Missing') AS ltv_band, coalesce(latest.lgd, 0.35) AS lgd,
    least(coalesce(latest.lgd, 0.35) + 0.1, 0.75) AS stressed_lgd,
    count(*) AS write_off_count, count(*) FILTER (settled) AS settled_count,
    coalesce(sum(closing_upb) FILTER (settled), 0) AS total_closing_upb,
    coalesce(sum(realised_loss) FILTER (settled), 0) AS total_realised_loss,
    sum(realised_loss) FILTER (settled) / sum(closing_upb) FILTER (settled) AS realised_lgd
FROM closures LEFT JOIN latest USING (loan_id) WHERE closure_reason = 'write_off' GROUP BY 1, 2, 3
"""

RECORD_EXPECTED_LOSS = f"""{WITH}
SELECT record_id, loan_id, reporting_month, pd, pd_band, lgd, ead, expected_loss FROM scored_records
"""

EXPECTED_LOSS_BY_BAND = f"""{WITH}
SELECT reporting_month, pd_band, count(*) AS loan_count, avg(pd) AS avg_pd, sum(ead) AS total_ead,
    sum(expected_loss) AS total_expected_loss,
    sum(expected_loss) / nullif(sum(ead), 0) AS loss_rate
FROM scored_standing GROUP BY ALL
"""

EXPECTED_LOSS_ROLLFORWARD = f"""{WITH},
now AS (SELECT loan_id, reporting_date, reporting_month, pd, lgd, ead FROM scored_standing),
before AS (
    SELECT loan_id, {label("reporting_date + INTERVAL 1 MONTH")} AS reporting_month,
        pd AS old_pd, lgd AS old_lgd, pd * lgd * ead AS old_loss
    FROM now
)
SELECT reporting_month, coalesce(sum(old_loss), 0) AS opening_loss,
    count(*) FILTER (old_loss IS NULL) AS entered_loans,
    coalesce(sum(pd * lgd * ead) FILTER (old_loss IS NULL), 0) AS entered_loss,
    count(*) FILTER (ead IS NULL) AS exited_loans,
    coalesce(sum(old_loss) FILTER (ead IS NULL), 0) AS exited_loss,
    coalesce(sum(old_pd * old_lgd * ead - old_loss), 0) AS exposure_effect,
    coalesce(sum(old_pd * lgd * ead - old_pd * old_lgd * ead), 0) AS lgd_effect,
    coalesce(sum(pd * lgd * ead - old_pd * lgd * ead), 0) AS pd_effect,
    sum(pd * lgd * ead) AS closing_loss
FROM now FULL JOIN before USING (loan_id, reporting_month)
GROUP BY ALL HAVING count(ead) > 0
"""

TOP_EXPECTED_LOSSES = f"""{WITH}
SELECT CAST(row_number() OVER (ORDER BY round(expected_loss, 2) DESC, record_id) AS INT)
        AS loss_rank,
    loan_id, reporting_month, is_seriously_delinquent, prediction, pd, pd_band, expected_loss
FROM scored_standing QUALIFY loss_rank <= 10000
"""

SERVICER_WATCHLIST = f"""{WITH}
SELECT loan_id, servicer_name, row_number() OVER riskiest AS loss_rank, expected_loss,
    sum(expected_loss) OVER riskiest / sum(expected_loss) OVER book AS cumulative_share
FROM scored_latest WHERE expected_loss > 0
WINDOW book AS (PARTITION BY servicer_name),
    riskiest AS (PARTITION BY servicer_name ORDER BY round(expected_loss, 2) DESC, record_id)
QUALIFY sum(expected_loss) OVER riskiest - expected_loss < sum(expected_loss) OVER book / 2
"""

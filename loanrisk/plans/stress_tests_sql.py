"""DuckDB reference queries for the stress tests. Every loan is rescored for each scenario."""

from loanrisk.plans.shared_sql import (
    SCENARIO_LGD,
    SHOCKS,
    WITH,
    as_month,
    label,
    lgd,
    pd,
    pd_band,
    scored_rows_sql,
    stressed_rows_sql,
)

_WITH_STRESSED = f"{WITH}, stressed AS ({stressed_rows_sql('scored_latest')})"

_LOSS_BY_CAUSE = {
    "none": "expected_loss",
    **{name: f"{pd({name: shock})} * lgd * ead" for name, shock in SHOCKS.items()},
    "lgd": f"pd * {SCENARIO_LGD} * ead",
    "all": "stressed_loss",
}

_COMPARISON_AGGREGATES = """
    count(*) AS loan_count, sum(ead) AS total_ead, avg(stressed_pd) AS avg_pd,
    sum(stressed_loss) AS total_expected_loss, sum(expected_loss) AS baseline_expected_loss,
    sum(stressed_loss - expected_loss) AS loss_increase,
    sum(stressed_loss) / nullif(sum(expected_loss), 0) AS loss_ratio"""

STRESS_TEST_REPORT = f"{_WITH_STRESSED} SELECT scenario, {_COMPARISON_AGGREGATES} FROM stressed GROUP BY 1"

STRESS_LOSS_BREAKDOWN = f"""{_WITH_STRESSED}
SELECT scenario, property_state, {_COMPARISON_AGGREGATES} FROM stressed GROUP BY 1, 2
"""

SCENARIO_MACRO = f"""{WITH}
SELECT scenario, reporting_month,
    {", ".join(f"{name} {shock} AS {name}" for name, shock in SHOCKS.items())}
FROM stress_scenarios, macro_months
"""

SCENARIO_LOAN_LOSSES = f"""{_WITH_STRESSED}
SELECT scenario, loan_id, stressed_pd AS pd, {pd_band("stressed_pd")} AS pd_band,
    stressed_lgd AS lgd, ead, stressed_loss AS expected_loss
FROM stressed
"""

SCENARIO_BAND_SHIFT = f"""{_WITH_STRESSED}
SELECT scenario, pd_band AS from_band, {pd_band("stressed_pd")} AS to_band, count(*) AS loan_count,
    sum(ead) AS total_ead,
    count(*) / sum(count(*)) OVER (PARTITION BY scenario, pd_band) AS band_share
FROM stressed GROUP BY 1, 2, 3
"""

STRESS_LOSS_ATTRIBUTION = _WITH_STRESSED + " UNION ALL ".join(
    f"""
    SELECT scenario, '{loss_driver}' AS driver, sum({loss_expr}) AS total_expected_loss,
        total_expected_loss / nullif(sum(expected_loss), 0) AS loss_ratio
    FROM stressed GROUP BY scenario"""
    for loss_driver, loss_expr in _LOSS_BY_CAUSE.items()
)

INDEXED_LTV_LGD = f"""{WITH},
prices AS (
    SELECT reporting_month AS month, house_price_index AS price
    FROM all_macro_months WHERE house_price_index IS NOT NULL
),
loans AS (SELECT *, {label(as_month("origination_date"))} AS origination_month FROM latest)
SELECT scenario, loan_id, ead,
    original_ltv * ead * at_start.price / nullif(original_upb * now.price * house_price_factor, 0)
        AS indexed_ltv,
    {lgd("round(indexed_ltv, 6)")} AS indexed_lgd
FROM loans
ASOF LEFT JOIN prices at_start ON origination_month >= at_start.month
ASOF LEFT JOIN prices now ON reporting_month >= now.month
CROSS JOIN stress_scenarios
"""

GROWN_PORTFOLIO_STRESS = f"""{_WITH_STRESSED},
scored_new AS ({scored_rows_sql("new_loans")}),
book AS (
    SELECT scenario, 'existing' AS part, ead, stressed_pd, stressed_loss FROM stressed
    UNION ALL
    SELECT scenario, 'new', ead, stressed_pd, stressed_loss FROM ({stressed_rows_sql("scored_new")})
)
SELECT scenario, coalesce(part, 'combined') AS segment, count(*) AS loan_count,
    sum(ead) AS total_ead, avg(stressed_pd) AS avg_pd, sum(stressed_loss) AS total_expected_loss,
    2 * sum(stressed_loss) / nullif(sum(sum(stressed_loss)) OVER (PARTITION BY scenario), 0)
        AS loss_share
FROM book GROUP BY scenario, ROLLUP (part)
"""

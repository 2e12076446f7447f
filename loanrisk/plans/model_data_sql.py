"""DuckDB reference queries for the model preprocessing steps."""

from loanrisk.plans.shared_sql import WITH
from loanrisk.schemas import CATEGORICAL_FEATURES, CODE_FEATURES, NUMERIC_FEATURES

_NORMALIZED_CODES = ", ".join(
    f"CASE WHEN {name} IN ('NA', 'N/A', 'Unknown', '') THEN 'Missing' ELSE {name} END AS {name}"
    for name in CODE_FEATURES
)
_CATEGORY_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, {name} AS category, count(*) AS row_count
    FROM inputs WHERE {name} IS NOT NULL GROUP BY {name}
    UNION ALL SELECT '{name}', NULL, count(*) FROM inputs WHERE {name} IS NULL"""
    for name in CATEGORICAL_FEATURES
)
_MEANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS feature, count({name}) AS known_count,
        count(*) FILTER ({name} IS NULL) AS null_count, coalesce(avg({name}), 0) AS fill_value
    FROM inputs""" for name in NUMERIC_FEATURES
)
_FEATURE_VECTOR = ", ".join(
    [f"coalesce({name}, avg({name}) OVER (), 0)" for name in NUMERIC_FEATURES]
    + [
        f"""(SELECT category_index FROM indexes
            WHERE feature = '{name}' AND category IS NOT DISTINCT FROM {name})"""
        for name in CATEGORICAL_FEATURES
    ]
)
_WITH_INPUTS = f"""{WITH},
inputs AS (
    SELECT * REPLACE ({_NORMALIZED_CODES}) FROM records LEFT JOIN macro_months USING (reporting_month)
),
indexes AS (
    SELECT feature, category,
        CAST(row_number() OVER (
            PARTITION BY feature ORDER BY category IS NULL, row_count DESC, category
        ) - 1 AS INT) AS category_index,
        row_count
    FROM ({_CATEGORY_COUNTS})
)"""

NORMALIZE_CATEGORIES = f"""{_WITH_INPUTS}
SELECT record_id, {", ".join(CODE_FEATURES)}, is_seriously_delinquent FROM inputs
"""

LABEL_DISTRIBUTION = f"""{WITH}
SELECT is_seriously_delinquent, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM records) AS row_share, count(DISTINCT loan_id) AS loan_count,
    count(*) FILTER (current_loan_delinquency IS NULL) AS unknown_status_rows,
    (SELECT count(*) FROM records) AS total_rows, CAST(count(*) OVER () AS INT) AS class_count
FROM records GROUP BY is_seriously_delinquent
"""

INDEX_CATEGORIES = f"{_WITH_INPUTS} FROM indexes"

IMPUTE_NUMERIC_MEANS = f"{_WITH_INPUTS} {_MEANS}"

FEATURE_VECTORS = f"""{_WITH_INPUTS}
SELECT record_id, is_seriously_delinquent, [{_FEATURE_VECTOR}] AS features FROM inputs
"""

"""DuckDB reference queries for the final results of the streaming jobs."""

from loanrisk.plans.shared_sql import (
    BANDS,
    INDICATORS,
    WITH,
    scored_rows_sql,
    stressed_rows_sql,
    event_columns_sql,
)
from loanrisk.schemas import BAND_FEATURES, EVENT_FIELDS


def _json_field_sql(name: str, dtype: str) -> str:
    text_expr = f"(line_text ->> '{name}')"
    if dtype == "string":
        return f"{text_expr} AS {name}"
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if dtype == "double" else "")
    cast_expr = f"TRY_CAST({text_expr} AS {dtype})"
    return f"CASE WHEN json_type(line_text, '{name}') IN ({json_types}) THEN {cast_expr} END AS {name}"


def _window_totals_sql(events: str) -> str:
    return f"""
    SELECT date_trunc('minute', event_timestamp) AS window_start,
        date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS window_end, pd_band,
        count(*) AS new_loan_count, avg(pd) AS avg_pd, sum(ead) AS total_ead,
        sum(expected_loss) AS total_expected_loss
    FROM {events} GROUP BY ALL"""


_WITH_JSON_EVENTS = f"""{WITH},
json_lines AS MATERIALIZED (FROM arrival_json_lines WHERE json_valid(line_text)),
json_fields AS (
    SELECT line_id, {", ".join(_json_field_sql(*field) for field in EVENT_FIELDS.items())}
    FROM json_lines
),
json_events AS (FROM ({event_columns_sql("json_fields")}) WHERE event_timestamp IS NOT NULL)"""

STREAM_JSON_INTAKE = f"""{_WITH_JSON_EVENTS}
SELECT line_id, {", ".join(EVENT_FIELDS)}, event_timestamp FROM json_events
"""

STREAM_GROWTH_SCORING = f"""{_WITH_JSON_EVENTS},
scored_events AS ({scored_rows_sql("json_events")})
{_window_totals_sql("scored_events")}
"""

STREAM_GROWTH_TOTALS = f"""{WITH}
{_window_totals_sql("scored_arrivals WHERE event_timestamp IS NOT NULL")}
"""

STREAM_ENRICHED_ARRIVALS = f"""{WITH}
SELECT arrival_id, loan_id, event_timestamp, reporting_month, {INDICATORS} FROM scored_arrivals
"""

STREAM_SCORED_ARRIVALS = f"""{WITH}
SELECT arrival_id, loan_id, reporting_month, pd, pd_band, lgd, ead, expected_loss
FROM scored_arrivals
"""

STREAM_WINDOW_UPSERTS = f"""{WITH},
in_time AS (
    FROM scored_arrivals
    WHERE received_at < date_trunc('minute', event_timestamp) + INTERVAL 2 MINUTE
)
{_window_totals_sql("in_time")}
"""

STREAM_NEW_LOAN_REGISTER = f"""{WITH}
SELECT loan_id,
    min(event_timestamp) AS first_event_time,
    first(ead ORDER BY event_timestamp, arrival_id) AS first_ead,
    max(event_timestamp) AS last_event_time,
    last(ead ORDER BY event_timestamp, arrival_id) AS last_ead,
    count(DISTINCT arrival_id) AS message_count
FROM arrivals WHERE loan_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY loan_id
"""

STREAM_SCENARIO_LOSSES = f"""{WITH},
messages AS (SELECT DISTINCT * FROM arrivals WHERE event_timestamp IS NOT NULL),
scored_messages AS ({scored_rows_sql("messages")}),
daily AS (
    SELECT scenario, CAST(event_timestamp AS DATE) AS event_date, count(*) AS event_count,
        sum(ead) AS total_ead, sum(stressed_loss) AS total_expected_loss
    FROM ({stressed_rows_sql("scored_messages")}) GROUP BY ALL
)
SELECT *, sum(total_expected_loss) OVER (PARTITION BY scenario ORDER BY event_date)
    AS cumulative_expected_loss
FROM daily
"""

STREAM_TRANSITION_COUNTS = f"""{WITH}
SELECT to_month, from_state, to_state, count(*) AS transition_count FROM edges GROUP BY ALL
"""

_BAND_PAIRS = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, sent.{name} AS sent_band, {name} AS derived_band, ead FROM banded"
    for name in BAND_FEATURES
)

ARRIVAL_BAND_AUDIT = f"""{WITH},
banded AS (SELECT sent, ead, {BANDS} FROM arrivals sent)
SELECT feature, sent_band, derived_band, count(*) AS event_count, sum(ead) AS total_ead
FROM ({_BAND_PAIRS}) WHERE sent_band IS NULL OR sent_band <> derived_band GROUP BY ALL
"""

LATE_ARRIVAL_AUDIT = f"""{WITH},
messages AS (
    SELECT *,
        max(event_timestamp) OVER (
            ORDER BY received_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS newest,
        newest >= date_trunc('minute', event_timestamp) + INTERVAL 2 MINUTE AS is_late
    FROM (SELECT DISTINCT * FROM arrivals)
)
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS event_count,
    count(*) - count(event_timestamp) AS invalid_time_count,
    count(*) FILTER (is_late) AS late_count,
    coalesce(sum(ead) FILTER (is_late), 0) AS late_ead,
    max(greatest(date_diff('second', event_timestamp, newest), 0))
        FILTER (event_timestamp IS NOT NULL) AS max_lag_seconds
FROM messages GROUP BY ALL
"""

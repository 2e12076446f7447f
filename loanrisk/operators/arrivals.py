"""Operators for the new-loan event feed. Row-level operators support both batch and streaming."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat,
    count,
    count_if,
    desc,
    from_json,
    greatest,
    inline,
    json_array_length,
    lit,
    pmod,
    struct,
    to_date,
    unix_seconds,
    when,
    zeroifnull,
)

from loanrisk.functions import months
from loanrisk.functions.bands import build_band_columns
from loanrisk.functions.columns import sum_where
from loanrisk.functions.loss import exposure_at_default
from loanrisk.functions.parsing import (
    finite_or_null,
    is_blank,
    parse_utc_timestamp,
    to_utc_date,
)
from loanrisk.operators.ordering import first_per_key, running_totals
from loanrisk.operators.panel import keyed_records, with_bands
from loanrisk.schemas import EVENT_FIELDS, EVENT_SCHEMA

WINDOW_SECONDS = 60
WATERMARK_DELAY_SECONDS = 60
ARRIVAL_ORDER = ("received_at", "arrival_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines, adding the 25 event fields, ``event_timestamp``, ``month`` and ``refusal``.

    ``refusal`` is the rejection reason, or null for a complete JSON object with a valid event time.
    A value of the wrong type becomes null without affecting the event's other fields.
    """
    # Spark does not push filters below a generator, so each line is parsed only once.
    event = inline(array(from_json("line_text", EVENT_SCHEMA, _STRICT_JSON_OPTIONS)))
    finite_doubles = {
        name: finite_or_null(name)
        for name, dtype in EVENT_FIELDS.items()
        if dtype == "double"
    }
    events = with_event_time(lines.select("*", event).withColumns(finite_doubles))
    # from_json ignores trailing content after the first object; wrap the line in an array to detect it.
    as_array = concat(lit("["), "line_text", lit(",0]"))
    is_single_object = (json_array_length(as_array) == 2) & col("line_text").rlike(
        r"^\s*+\{"
    )
    rejection_reason = (
        when(
            is_single_object,
            when(col("event_timestamp").isNull(), "invalid_event_time"),
        )
        .when(is_blank("line_text"), "blank_line")
        .otherwise("not_a_json_object")
    )
    return events.withColumn("refusal", rejection_reason)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_timestamp`` and its ``month``, both null where ``event_time`` is invalid."""
    timestamped = events.withColumn(
        "event_timestamp", parse_utc_timestamp("event_time")
    )
    return timestamped.withColumn(
        "month", months.date_to_month(to_utc_date("event_timestamp"))
    )


def filter_valid_time_events(events: DataFrame) -> DataFrame:
    """Return events with a valid event time, adding ``event_timestamp`` and ``month``."""
    return with_event_time(events).filter(col("event_timestamp").isNotNull())


def window_deadline(window_seconds: int, delay_seconds: int) -> Column:
    """Return the end of an event's window plus the watermark delay, in epoch seconds."""
    event_seconds = unix_seconds("event_timestamp")
    return (
        event_seconds
        - pmod(event_seconds, window_seconds)
        + (window_seconds + delay_seconds)
    )


def build_combined_portfolio(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return one row per loan in the panel or feed, with the model's loan features and ``is_new``.

    Panel loans use their latest record; all others use their first event. A single ranking over
    the union of both inputs avoids a join and a second scan of either.
    """
    valid_events = filter_valid_time_events(arrivals).dropna(subset="loan_id")
    candidates = with_bands(keyed_records(records)).unionByName(
        valid_events, allowMissingColumns=True
    )
    panel_then_first_event = [asc_nulls_first("event_timestamp"), "arrival_id"]
    latest_record_first = [desc("month"), desc("record_id")]
    portfolio = first_per_key(
        candidates, ["loan_id"], panel_then_first_event + latest_record_first
    )
    return portfolio.withColumn("is_new", col("event_timestamp").isNotNull())


def new_loans(arrivals: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return only the new loans of ``build_combined_portfolio``, given the existing portfolio."""
    valid_events = filter_valid_time_events(arrivals).dropna(subset="loan_id")
    first_events = first_per_key(
        valid_events, ["loan_id"], ["event_timestamp", "arrival_id"]
    )
    return first_events.join(portfolio, "loan_id", "left_anti").withColumn(
        "is_new", lit(True)
    )


def aggregate_new_loans_by_month(portfolio: DataFrame) -> DataFrame:
    """Aggregate a combined portfolio's loans and exposure by ``entry_month`` (null for existing loans)."""
    entry_month = when(col("is_new"), col("month")).alias("entry_month")
    return portfolio.groupBy(entry_month).agg(
        count("*").alias("new_loans"), F.sum(exposure_at_default()).alias("new_ead")
    )


def compute_monthly_growth(portfolio: DataFrame) -> DataFrame:
    """Compute the portfolio size before and after each month's new loans."""
    # The unpartitioned window sees only one row per month. Existing loans (null month) sort first.
    prior_months = Window.orderBy("entry_month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    growth = aggregate_new_loans_by_month(portfolio).select(
        months.format_month("entry_month").alias("entry_month"),
        zeroifnull(F.sum("new_loans").over(prior_months)).alias("loans_before"),
        zeroifnull(F.sum("new_ead").over(prior_months)).alias("ead_before"),
        "new_loans",
        "new_ead",
    )
    return growth.dropna(subset="entry_month").selectExpr(
        "*",
        "loans_before + new_loans AS loans_after",
        "ead_before + new_ead AS ead_after",
        "try_divide(new_ead, ead_before) AS growth_rate",
    )


def find_band_mismatches(events: DataFrame) -> DataFrame:
    """Aggregate events and exposure where the sent band differs from the one derived from raw values."""
    band_pairs = (
        struct(col(name).alias("sent_band"), band.alias("derived_band")).alias(name)
        for name, band in build_band_columns().items()
    )
    return (
        events.select(exposure_at_default().alias("ead"), *band_pairs)
        .unpivot("ead", None, "feature", "pair")
        .filter("pair.sent_band IS DISTINCT FROM pair.derived_band")
        .groupBy("feature", "pair.sent_band", "pair.derived_band")
        .agg(count("*").alias("event_count"), F.sum("ead").alias("total_ead"))
    )


def audit_late_events(
    arrivals: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
) -> DataFrame:
    """Summarise events that arrived after their window would have closed, by received date.

    Lateness depends on the maximum event time of all earlier arrivals. This running maximum over
    the whole feed is computed in parallel slices.
    """
    events = (
        with_event_time(arrivals)
        .select(*ARRIVAL_ORDER, "event_timestamp", exposure_at_default().alias("ead"))
        .distinct()
    )
    with_running_max = running_totals(events, ARRIVAL_ORDER, maxima=["event_timestamp"])
    event_time = unix_seconds("event_timestamp")
    max_prior_time = unix_seconds("event_timestamp_before")
    is_late = max_prior_time >= window_deadline(window_seconds, delay_seconds)
    return with_running_max.groupBy(to_date("received_at").alias("received_date")).agg(
        count("*").alias("event_count"),
        count_if(event_time.isNull()).alias("invalid_time_count"),
        count_if(is_late).alias("late_count"),
        sum_where(is_late, "ead").alias("late_ead"),
        F.max(greatest(max_prior_time, event_time) - event_time).alias(
            "max_lag_seconds"
        ),
    )

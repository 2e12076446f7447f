"""Aggregation by user-defined band rules. Rules may overlap, leave gaps or match nothing."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, xxhash64

from loanrisk.functions.bands import serious_delinquency_flag
from loanrisk.functions.loss import exposure_at_default
from loanrisk.operators.small_tables import create_local_df
from loanrisk.schemas import NUMERIC_LOAN_FIELDS

# Approximate number of rules whose bounds go into one query plan. More rules take extra passes.
RULES_PER_PASS = 50_000

_RULE_INTERVALS_SCHEMA = (
    "rule_id bigint, field_name string, first_interval int, last_interval int"
)
_RULE_TOTALS_SCHEMA = "rule_id bigint, loan_records bigint, total_ead double, serious_delinquency_rate double"


def aggregate_by_rule(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the record count, exposure and serious delinquency rate for each rule.

    The rule bounds split each field into intervals. Records are bucketed by binary search, and
    each rule sums the intervals it covers. This avoids a range join between records and rules.
    """
    valid_rules = rules.filter(col("field_name").isin(*NUMERIC_LOAN_FIELDS))
    valid_rules = valid_rules.drop("band_set", "band_label")
    num_passes = valid_rules.count() // RULES_PER_PASS + 1
    pass_index = pmod(xxhash64("rule_id"), lit(num_passes))
    pass_totals = (
        _compute_rule_totals(records, valid_rules.filter(pass_index == i).collect())
        for i in range(num_passes)
    )
    rule_labels = rules.select("rule_id", "band_set", "band_label")
    rule_totals = rule_labels.join(
        reduce(DataFrame.union, pass_totals), "rule_id", "left"
    )
    return rule_totals.fillna(0, ["loan_records", "total_ead"])


def _compute_rule_totals(records: DataFrame, rules: Sequence[Row]) -> DataFrame:
    if not rules:
        return create_local_df(records.sparkSession, [], _RULE_TOTALS_SCHEMA)
    boundaries = {rule.field_name: {-math.inf, 0.0, math.inf} for rule in rules}
    for rule in rules:
        boundaries[rule.field_name].update(_to_half_open_interval(rule))
    splits = {field: sorted(points) for field, points in boundaries.items()}
    rule_intervals = []
    for rule in rules:
        start, end = (
            bisect_left(splits[rule.field_name], bound)
            for bound in _to_half_open_interval(rule)
        )
        if start < end:
            rule_intervals.append((rule.rule_id, rule.field_name, start, end - 1))
    return (
        create_local_df(records.sparkSession, rule_intervals, _RULE_INTERVALS_SCHEMA)
        .withColumn("interval", explode(sequence("first_interval", "last_interval")))
        .join(
            _aggregate_by_interval(records, splits).hint("merge"),
            ["field_name", "interval"],
        )
        .groupBy("rule_id")
        .agg(
            F.sum("records").alias("loan_records"),
            F.sum("ead").alias("total_ead"),
            (F.sum("serious") / F.sum("records")).alias("serious_delinquency_rate"),
        )
    )


def _to_half_open_interval(rule: Row) -> tuple[float, float]:
    """Convert a rule's bounds to a half-open interval ``[lower, upper)``."""

    def normalize_bound(bound: float | None, default: float) -> float:
        if bound is None:
            return default
        return bound if rule.closed_side == "left" else math.nextafter(bound, math.inf)

    return normalize_bound(rule.lower_bound, -math.inf), normalize_bound(
        rule.upper_bound, math.inf
    )


def _aggregate_by_interval(
    records: DataFrame, splits: dict[str, list[float]]
) -> DataFrame:
    values = records.select(
        exposure_at_default().alias("ead"),
        serious_delinquency_flag().alias("serious"),
        # Adding 0.0 casts to double and turns -0.0, which sorts below zero, into 0.0.
        *((col(field) + 0.0).alias(f"raw_{field}") for field in splits),
    )
    bucketed = Bucketizer(
        splitsArray=list(splits.values()),
        inputCols=[f"raw_{field}" for field in splits],
        outputCols=list(splits),
        handleInvalid="keep",
    ).transform(values)
    return (
        bucketed.unpivot(["ead", "serious"], list(splits), "field_name", "interval")
        .groupBy("field_name", col("interval").cast("int").alias("interval"))
        .agg(
            count("*").alias("records"),
            F.sum("ead").alias("ead"),
            F.sum("serious").alias("serious"),
        )
    )

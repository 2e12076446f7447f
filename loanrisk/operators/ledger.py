"""Persisted transitions and their counts, updated incrementally for new and corrected records."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    max_by,
    struct,
    try_divide,
    zeroifnull,
)

from loanrisk.functions import months
from loanrisk.functions.bands import risk_state
from loanrisk.operators.migration import STATE_PAIR, link_to_next
from loanrisk.operators.panel import LOAN_MONTH_KEY, collect_distinct_months
from loanrisk.sources.filesystem import DirectoryPath, join
from loanrisk.sources.keyed_table import KeyedTable, Partitioning
from loanrisk.sources.scratch import materialize

_LINK_COLUMNS = ("to_month", *STATE_PAIR)
_LINK_TYPE = "struct<to_month: int, from_state: string, to_state: string>"
_LINKS_PARTITIONING = Partitioning(
    "month",
    "loan_id string, month int, precedence bigint, to_month int, from_state string, "
    f"to_state string, replaced {_LINK_TYPE}",
)
_COUNT_COLUMNS = ("count_before", "retracted_count", "added_count")


@dataclass(frozen=True)
class MigrationLedger:
    """Incremental transition store with three tables: links, a loan index and monthly counts.

    ``links`` holds each deduplicated record's state with the month and state of the loan's next
    record, partitioned by month. ``loans`` holds each loan's latest record and reported months.
    Appending a new month only needs that index; a correction or backfill also reads the links for
    its own month and the loan's previous and next reported months. An update upserts only the
    changed links and applies the deltas to ``counts``. Writing the counts commits the update.
    """

    links: KeyedTable
    loans: KeyedTable
    counts: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: DirectoryPath) -> Self:
        """Return the new or existing ledger located under ``base_dir``."""
        links_path = join(base_dir, "transition_links")
        return cls(
            KeyedTable(
                spark, links_path, LOAN_MONTH_KEY, partitioning=_LINKS_PARTITIONING
            ),
            KeyedTable(
                spark, join(base_dir, "linked_loans"), ["loan_id"], compact_after=4
            ),
            KeyedTable(spark, join(base_dir, "transition_counts"), _LINK_COLUMNS),
        )

    def apply(
        self,
        records: DataFrame,
        precedence: Column,
        version: int,
        label: str | None = None,
    ) -> None:
        """Upsert deduplicated loan-month records, replacing those with lower ``precedence``.

        The update depends only on versions before ``version``, so it is idempotent.
        """
        incoming = records.select(
            *LOAN_MONTH_KEY,
            precedence.cast("bigint").alias("precedence"),
            risk_state().alias("from_state"),
        )
        prev_version = self.counts.latest_version(before=version)
        if prev_version is None:
            links = link_to_next(incoming, col("from_state"))
            changes = links.withColumn("replaced", lit(None).cast(_LINK_TYPE))
        else:
            incoming = materialize(incoming, "incoming")
            loan_index = self.loans.read(prev_version).join(
                incoming, "loan_id", "left_semi"
            )
            loan_index = materialize(loan_index, "known-loans")
            changes = _compute_link_changes(
                self._links_around(incoming, loan_index, prev_version), incoming
            )

        changes = self.links.upsert(changes, version)
        entries = _build_index_entries(changes)
        deltas = _compute_count_deltas(changes)
        if prev_version is not None:
            prev_counts = self._live_counts(prev_version).withColumnRenamed(
                "count_after", "count_before"
            )
            deltas = deltas.unionByName(prev_counts, allowMissingColumns=True)
            entries = entries.unionByName(loan_index)
        self.loans.upsert(_merge_index_entries(entries), version)
        self.counts.replace(
            _aggregate_count_deltas(deltas, *_LINK_COLUMNS), version, label
        )

    def transitions(self) -> DataFrame:
        """Return all transitions as of the last committed update."""
        links = self.links.read(self.counts.latest_version())
        return links.filter(col("to_month").isNotNull()).select(
            *LOAN_MONTH_KEY, *_LINK_COLUMNS
        )

    def monthly_counts(self) -> DataFrame:
        """Return transition counts by target month and state pair."""
        return self._live_counts().select(
            months.format_month("to_month").alias("to_month"),
            *STATE_PAIR,
            col("count_after").alias("transition_count"),
        )

    def change_report(self, version: int) -> DataFrame:
        """Return the count changes in ``version`` and the resulting transition matrix."""
        pair_counts = _aggregate_count_deltas(self.counts.read(version), *STATE_PAIR)
        from_state_total = F.sum("count_after").over(Window.partitionBy("from_state"))
        return pair_counts.withColumn(
            "transition_probability", try_divide("count_after", from_state_total)
        )

    def _live_counts(self, as_of: int | None = None) -> DataFrame:
        return (
            self.counts.read(as_of)
            .filter("count_after > 0")
            .select(*_LINK_COLUMNS, "count_after")
        )

    def _links_around(
        self, incoming: DataFrame, loan_index: DataFrame, version: int
    ) -> DataFrame:
        """Read the stored links that the incoming records replace, follow or precede."""
        month = col("month")
        lookup_months = array(
            array_max(F.filter("months", lambda m: m < month)),
            month,
            array_min(F.filter("months", lambda m: m > month)),
        )
        revisions = incoming.join(loan_index, "loan_id").filter(
            month <= col("newest.month")
        )
        lookup_keys = revisions.select("loan_id", explode(lookup_months).alias("month"))
        stored_links = self.links.read_versions(version).filter(
            month.isin(collect_distinct_months(lookup_keys))
        )
        stored_links = stored_links.drop("replaced").join(
            lookup_keys, list(LOAN_MONTH_KEY), "left_semi"
        )
        latest_links = loan_index.select(
            "loan_id", "newest.*", lit(version).alias("version")
        )
        return stored_links.unionByName(latest_links, allowMissingColumns=True)


def _build_index_entries(links: DataFrame) -> DataFrame:
    latest_record = struct("month", "precedence", "from_state").alias("newest")
    return links.select("loan_id", array("month").alias("months"), latest_record)


def _merge_index_entries(entries: DataFrame) -> DataFrame:
    all_months = array_distinct(flatten(collect_list("months"))).alias("months")
    by_loan = entries.repartition("loan_id").groupBy("loan_id")
    return by_loan.agg(all_months, F.max("newest").alias("newest"))


def _compute_link_changes(stored_links: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new and updated links, with each link's previous value in ``replaced``."""
    # Both inputs have at most a few rows per loan-month, so one shuffle by loan will not skew.
    histories = (
        stored_links.unionByName(incoming, allowMissingColumns=True)
        .repartition("loan_id")
        .groupBy(*LOAN_MONTH_KEY)
        .agg(
            F.max("precedence").alias("precedence"),
            max_by("from_state", "precedence").alias("from_state"),
            max_by("precedence", "version").alias("stored_precedence"),
            max_by(struct(*_LINK_COLUMNS), "version").alias("replaced"),
        )
    )
    is_same_record = col("precedence").eqNullSafe(col("stored_precedence"))
    # A link whose target was not loaded only serves as another link's target, so do not update it.
    is_target_loaded = expr(
        "replaced.to_month IS NULL OR to_month <= replaced.to_month"
    )
    relinked = link_to_next(histories, col("from_state")).filter(is_target_loaded)
    return relinked.filter(_is_link_changed() | ~is_same_record).drop(
        "stored_precedence"
    )


def _is_link_changed() -> Column:
    return ~struct(*_LINK_COLUMNS).eqNullSafe(col("replaced"))


def _compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Return one delta row per transition added or retracted by the changed links."""
    return (
        changes.filter(_is_link_changed())
        .select(struct(*_LINK_COLUMNS).cast(_LINK_TYPE).alias("added"), "replaced")
        .unpivot([], None, "side", "link")
        .filter("link.to_month IS NOT NULL")
        .selectExpr(
            "link.*",
            "0 AS count_before",
            "int(side = 'replaced') AS retracted_count",
            "int(side = 'added') AS added_count",
        )
    )


def _aggregate_count_deltas(deltas: DataFrame, *by: str) -> DataFrame:
    totals = (zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
    count_after = expr("count_before - retracted_count + added_count")
    return deltas.groupBy(*by).agg(*totals).withColumn("count_after", count_after)

"""A versioned, merge-on-read Parquet table that supports upserts without a full rewrite."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_set,
    count,
    desc,
    lit,
    size,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from loanrisk.sources.filesystem import is_write_complete, join, list_directory
from loanrisk.sources.scratch import materialize_in_partitions
from loanrisk.sources.sinks import write_table

_FOLDER_NAME = re.compile(r"(\d+)-(changes|full)(?:-(\w+))?")
_MIN_ROWS_PER_FILE = 10_000


class _TablePart(NamedTuple):
    version: int
    is_full: bool
    label: str | None
    path: str


class Partitioning(NamedTuple):
    """The key column used to partition each version, and the table's schema."""

    column: str
    schema: str


@dataclass(frozen=True)
class KeyedTable:
    """A table that stores each upsert as a versioned delta directory and merges them on read.

    The cost of an upsert therefore scales with its row count. Earlier directories are immutable,
    only committed writes are visible, and rewriting a version replaces only that version, so a
    failed load or micro-batch is safe to retry.

    Each upsert must have unique, non-null keys. By default, reads return the latest row per key.
    ``combine`` overrides this with an aggregation, for tables with additive changes.
    With ``partitioning`` set, filters on the partition column use partition pruning.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame] | None = None
    compact_after: int = 32
    partitioning: Partitioning | None = None

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version (below ``before``, if given), or None."""
        parts = self._live_parts(None if before is None else before - 1)
        return parts[0].version if parts else None

    def version_labelled(self, label: str) -> int | None:
        """Return the committed version with this label, if any."""
        for part in self._parts():
            if part.label == label and is_write_complete(self.spark, part.path):
                return part.version
        return None

    def upsert(
        self, changes_df: DataFrame, version: int, label: str | None = None
    ) -> DataFrame:
        """Write the changed rows as ``version`` and return the stored rows."""
        if version < (self.latest_version() or 0):
            raise ValueError(
                f"the table at {self.path} is already past version {version}"
            )
        previous_parts = self._live_parts(version - 1)
        if len(previous_parts) > self.compact_after:
            self.replace(
                self.read(previous_parts[0].version), previous_parts[0].version
            )
        return self._write(changes_df, version, "changes", label)

    def replace(
        self, rows: DataFrame, version: int, label: str | None = None
    ) -> DataFrame:
        """Write a full snapshot as ``version``, which becomes the base for subsequent reads."""
        return self._write(rows, version, "full", label)

    def load(self, rows: DataFrame, version: int) -> DataFrame:
        """Bulk load a full snapshot of a partitioned table, shuffling only to avoid small files."""
        observation = Observation()
        column = self.partitioning.column
        partition_count = size(collect_set(column)).alias("folders")
        observed_df = rows.observe(
            observation, count("*").alias("rows"), partition_count
        )
        staged_df = materialize_in_partitions(observed_df, "bulk-load")
        # At worst each task writes to every partition. Count files only if that bound is too high.
        max_files = len(staged_df.inputFiles()) * observation.get["folders"]
        rows_per_file = observation.get["rows"] / max(max_files, 1)
        if rows_per_file < _MIN_ROWS_PER_FILE:
            layout_df = staged_df.select(spark_partition_id().alias("part"), column)
            (rows_per_file,) = (
                layout_df.groupBy("part", column).count().agg(avg("count")).first()
            )
        needs_rebalance = (rows_per_file or 0) < _MIN_ROWS_PER_FILE
        return self._write(staged_df, version, "full", None, gather=needs_rebalance)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return one row per key, at the latest version or as of an earlier one."""
        parts = self._live_parts(as_of)
        if len(parts) <= 1:
            return self._scan(parts).drop("version")
        if self.combine:
            return self.combine(self._scan(parts))
        # The oldest part holds most of the data and is not shuffled as long as deltas are small.
        changes_df = self._scan(parts[:-1])
        unchanged_df = self._scan(parts[-1:]).join(
            changes_df, list(self.keys), "left_anti"
        )
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        latest_df = (
            changes_df.withColumn("age", row_number).filter("age = 1").drop("age")
        )
        return latest_df.unionByName(unchanged_df).drop("version")

    def read_versions(self, as_of: int | None = None) -> DataFrame:
        """Return the rows that ``read`` merges, with their ``version``; at most a few per key."""
        return self._scan(self._live_parts(as_of))

    def read_changes(self, version: int) -> DataFrame:
        """Return the rows written by a single upsert, with their ``version``."""
        parts = (
            part
            for part in self._parts()
            if part.version == version and not part.is_full
        )
        return self._scan(
            [part for part in parts if is_write_complete(self.spark, part.path)]
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        label: str | None,
        gather: bool = True,
    ) -> DataFrame:
        dir_name = f"{version:010d}-{kind}" + (f"-{label}" if label else "")
        partition_by = []
        if self.partitioning:
            column, schema = self.partitioning
            rows = rows.select(StructType.fromDDL(schema).names)
            rows = rows.hint("rebalance", column) if gather else rows
            partition_by = [column]
        versioned_df = rows.withColumn("version", lit(version).cast("bigint"))
        return write_table(versioned_df, join(self.path, dir_name), partition_by).drop(
            "version"
        )

    def _scan(self, parts: list[_TablePart]) -> DataFrame:
        if not parts:
            raise FileNotFoundError(f"no complete version of the table at {self.path}")
        if not self.partitioning:
            return self.spark.read.parquet(*(part.path for part in parts))
        # Partition discovery needs a single root path, and an empty version has no schema to infer.
        reader = self.spark.read.schema(f"{self.partitioning.schema}, version bigint")
        return reduce(
            DataFrame.unionByName, (reader.parquet(part.path) for part in parts)
        )

    def _parts(self) -> list[_TablePart]:
        """List all version directories, including uncommitted ones, newest first."""
        dir_names = reversed(list_directory(self.spark, self.path))
        return [
            _TablePart(
                int(match[1]), match[2] == "full", match[3], join(self.path, match[0])
            )
            for match in map(_FOLDER_NAME.fullmatch, dir_names)
            if match
        ]

    def _live_parts(self, as_of: int | None) -> list[_TablePart]:
        """List committed version directories from ``as_of`` back to the last full snapshot."""
        live_parts = []
        for part in self._parts():
            if (as_of is None or part.version <= as_of) and is_write_complete(
                self.spark, part.path
            ):
                live_parts.append(part)
                if part.is_full:
                    break
        return live_parts

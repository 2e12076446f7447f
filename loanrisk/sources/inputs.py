"""Access to the input tables used by jobs and reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from loanrisk.schemas import (
    MODELING_YEAR,
    PANEL_SCHEMA,
    PERIOD_COLUMN,
    TABLE_SCHEMAS,
    require_columns,
)
from loanrisk.sources import raw_files
from loanrisk.sources.filesystem import DirectoryPath, exists, join
from loanrisk.sources.keyed_table import KeyedTable, Partitioning

LOAN_FILES_DIR = "loan_files"
MACRO_FILES_DIR = "macro_series"
EVENT_FILES_DIR = "incoming"
CLEANED_PANEL = "cleaned_panel.parquet"

_SCHEMA_INFERENCE_ERROR = "UNABLE_TO_INFER_SCHEMA"
_FILE_POSITION_COLUMNS = ("_metadata.file_name", "_metadata.row_index")


@dataclass(frozen=True)
class Inputs:
    """A directory of ``<table>.parquet`` files or subdirectories, and its read settings.

    Raw files can replace their landing tables: ``loan_files/`` for loan_file_lines,
    ``macro_series/`` for macro_observations and ``incoming/`` for arrival_json_lines.

    Attributes:
        model_dir: Directory of a trained model that overrides the one in the input directory.
        panel_dir: Output directory of the monthly load or the preparation job, whose panel is
            read instead of loan_months.
        panel_table: Catalog table to read instead of loan_months.
        year: Year of monthly macro data to join to loans, or None for all years.
        files_per_batch: Maximum number of files per micro-batch, processed oldest first.
    """

    spark: SparkSession
    folder: DirectoryPath
    model_dir: DirectoryPath | None = None
    panel_dir: DirectoryPath | None = None
    panel_table: str | None = None
    year: int | None = MODELING_YEAR
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.panel_dir and self.panel_table:
            raise ValueError("give either panel_dir or panel_table, not both")

    def panel(self) -> DataFrame:
        """Read the monthly performance records."""
        if self.panel_table:
            return self.spark.table(self.panel_table)
        if self.panel_dir:
            return _read_saved_panel(self.spark, self.panel_dir)
        return self.table("loan_months")

    def panel_is_bucketed(self) -> bool:
        """Return whether the panel is bucketed by loan_id, so per-loan work needs no shuffle."""
        columns = (
            self.spark.catalog.listColumns(self.panel_table) if self.panel_table else []
        )
        return [column.name for column in columns if column.isBucket] == ["loan_id"]

    def panel_with_row_keys(self) -> DataFrame:
        """Read the panel with a ``row_key`` for sampling that is independent of file splits.

        loan_months contains exact duplicates, which are distinguished by file name and row index.
        """
        key_columns = (
            ("loan_id", PERIOD_COLUMN)
            if self.panel_dir or self.panel_table
            else _FILE_POSITION_COLUMNS
        )
        return self.panel().withColumn("row_key", xxhash64("record_id", *key_columns))

    def arrivals(self) -> DataFrame:
        """Read the new-loan arrival events."""
        return self.table("loan_arrivals")

    def scenarios(self) -> DataFrame:
        """Read the macro shocks for each stress scenario."""
        return self.table("stress_scenarios")

    def model_terms(self) -> DataFrame:
        """Read the terms of the saved probability of default (PD) model."""
        return Inputs(self.spark, self.model_dir or self.folder).table("pd_model_terms")

    def loan_lines(self) -> DataFrame:
        """Read the lines of the raw loan files."""
        if raw_dir := self._subfolder(LOAN_FILES_DIR):
            return raw_files.read_loan_files(self.spark, raw_dir)
        return self.table("loan_file_lines")

    def macro_observations(self) -> DataFrame:
        """Read the published values of all macro series as strings."""
        if raw_dir := self._subfolder(MACRO_FILES_DIR):
            return raw_files.read_macro_files(self.spark, raw_dir)
        return self.table("macro_observations")

    def event_line_stream(self) -> DataFrame:
        """Stream JSON lines from the new-loan feed."""
        if raw_dir := self._subfolder(EVENT_FILES_DIR):
            return raw_files.stream_event_files(self._stream_reader(), raw_dir)
        return self.stream("arrival_json_lines")

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Fail on missing columns and drop extra ones."""
        path = join(self.folder, f"{name}.parquet")
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        stored_df = self._as_stored(path, schema)
        require_columns(stored_df, schema.names, path)
        return stored_df.to(schema)

    def stream(self, name: str, columns: Sequence[str] = ()) -> DataFrame:
        """Stream a table's existing and new files, optionally selecting a subset of columns.

        Fails if the oldest or newest existing file is missing a required column.
        """
        path = join(self.folder, f"{name}.parquet")
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        required_columns = list(columns or schema.names)
        for file in raw_files.get_oldest_and_newest_files(self.spark, path):
            require_columns(self.spark.read.parquet(file), required_columns, file)
        # The file source rejects a single-file path but accepts a glob that matches one file.
        pattern = join(self.folder, f"{{{name}.parquet}}")
        return (
            self._stream_reader()
            .schema(schema)
            .parquet(pattern)
            .select(required_columns)
        )

    def _as_stored(self, path: str, schema: StructType) -> DataFrame:
        try:
            # With an explicit schema, the reader would silently fill missing columns with nulls.
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != _SCHEMA_INFERENCE_ERROR:
                raise
            return self.spark.read.schema(schema).parquet(path)

    def _stream_reader(self) -> DataStreamReader:
        if self.files_per_batch:
            return self.spark.readStream.option(
                "maxFilesPerTrigger", self.files_per_batch
            )
        return self.spark.readStream

    def _subfolder(self, name: str) -> str | None:
        path = join(self.folder, name)
        return path if exists(self.spark, path) else None


Source = DirectoryPath | Inputs


def open_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Create ``Inputs`` from a directory path, or return an existing instance unchanged."""
    return source if isinstance(source, Inputs) else Inputs(spark, source)


def merged_panel(spark: SparkSession, directory: DirectoryPath) -> KeyedTable:
    """Return the panel table that deliveries are upserted into, keyed by loan and month."""
    by_month = Partitioning("month", f"{PANEL_SCHEMA}, source_id bigint, month int")
    path = join(directory, "merged_panel")
    return KeyedTable(spark, path, ("loan_id", "month"), partitioning=by_month)


def _read_saved_panel(spark: SparkSession, directory: DirectoryPath) -> DataFrame:
    """Read the merged panel, falling back to the cleaned panel, where ``delivered_on`` is null."""
    merged_table = merged_panel(spark, directory)
    if merged_table.latest_version() is not None:
        return merged_table.read().drop("source_id", "month")
    return spark.read.schema(PANEL_SCHEMA).parquet(join(directory, CLEANED_PANEL))

"""Running NumPy code on the Arrow batches of a DataFrame, a bounded amount at a time."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from importlib import resources
from pathlib import Path
from typing import Any, Self
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanrisk.llm.arrays import sizes_to_offsets, iter_runs
from loanrisk.sources.filesystem import resolve_hadoop_path
from loanrisk.sources.scratch import new_scratch_dir

Batches = Iterable[pa.RecordBatch]
Columns = dict[str, Any]

CHUNK_BYTES = 1 << 20
_ROW_BYTES = 32
_BATCH_BYTES = 2 * CHUNK_BYTES
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_initialized_contexts: WeakSet[SparkContext] = WeakSet()


@dataclass(frozen=True)
class Texts:
    """The UTF-8 bytes of some texts laid end to end, and where each text begins."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """A view of a string or binary column, in which null is the empty text."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        """The number of bytes in each text."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """The texts as a binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def map_batches(
    rows: DataFrame,
    function: Callable[..., Iterable[Columns]],
    schema: str,
    *arguments: Any,
) -> DataFrame:
    """Apply ``function(batches, *arguments)``, which yields columns by name, to each partition."""
    _ensure_library_distributed(rows.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def as_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in function((batch for batch in batches if len(batch)), *arguments):
            if len(batch := pa.RecordBatch.from_pydict(columns, schema=fields)):
                yield batch
        _release_free_memory()

    as_batches.__name__ = function.__name__
    return rows.mapInArrow(as_batches, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that applies ``function`` to texts, a few megabytes at a time."""
    _ensure_library_distributed(spark)

    def in_chunks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            parts = rebatch_by_size(
                pa.table({"text": texts}).to_batches(), _BATCH_BYTES * 3 // 2
            )
            yield pa.concat_arrays([function(part["text"]) for part in parts])
        _release_free_memory()

    return arrow_udf(in_chunks, result_type)


def rebatch_by_size(
    batches: Batches, size: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes in one column. No row is cut."""
    pending, seen, current = [], 0, 0
    for batch in batches:
        before = seen + sizes_to_offsets(Texts.of(batch[by]).sizes + _ROW_BYTES)
        for number, extent in iter_runs(before[:-1] // size):
            if pending and number != current:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch[extent])
            current = number
        seen = before[-1]
    if pending:
        yield _concat_batches(pending)


def rebatch_by_group(
    batches: Batches, starts_of: Callable[[pa.RecordBatch], np.ndarray]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The same rows in batches that cut no run of related rows, each with its runs' offsets."""

    def with_offsets(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return rows, np.append(starts_of(rows), len(rows))

    pending = []
    for batch in batches:
        if last := starts_of(batch).max(initial=0):
            yield with_offsets(_concat_batches([*pending, batch[:last]]))
            pending = []
        pending.append(batch[last:])
    if pending:
        yield with_offsets(_concat_batches(pending))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column from its flat values and their offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The flat values of a list column and their offsets; a null list is an empty one."""
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)


def _release_free_memory() -> None:
    """Workers are reused, and each would otherwise keep the peak of every task that it has run."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(
        c_library := ctypes.CDLL(None), "malloc_trim"
    ):
        c_library.malloc_trim(0)


def _ensure_library_distributed(spark: SparkSession) -> None:
    # Spark's batches of 10,000 rows are huge if rows are documents, and are held several times
    # over outside the heap. So they are limited by size, unless the user has chosen a limit.
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(_BATCH_BYTES))
    if spark.sparkContext not in _initialized_contexts:
        _distribute_library(spark)
        _initialized_contexts.add(spark.sparkContext)


def _distribute_library(spark: SparkSession) -> None:
    """Send this library to the executors, so that it need not be installed there."""
    package = Path(str(resources.files("loanrisk")))
    # A library that is no folder came as an archive with --py-files, and is there already.
    if package.is_dir():
        with zipfile.ZipFile(content := io.BytesIO(), "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        filesystem, location = resolve_hadoop_path(
            spark, new_scratch_dir(spark, "library") + ".zip"
        )
        stream = filesystem.create(location, False)
        stream.write(content.getvalue())
        stream.close()
        filesystem.deleteOnExit(location)
        spark.sparkContext.addPyFile(filesystem.makeQualified(location).toString())

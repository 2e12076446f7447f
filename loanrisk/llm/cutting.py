"""Utilities for merging spans and removing them from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list

from loanrisk.llm.arrays import (
    merge_intervals,
    sizes_to_offsets,
    find_parent_indices,
    offsets_to_parent_indices,
)
from loanrisk.llm.batches import Texts, flatten_list_array, to_list_array

SPANS_TYPE = "array<struct<start: int, end: int>>"


def with_spans(texts: DataFrame, spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Add each document's spans as ``starts`` and ``ends`` arrays, plus any ``extra_aggs``."""
    span_aggs = [collect_list(name).alias(f"{name}s") for name in ("start", "end")]
    # Partial aggregation does not shrink collect_list data, so shuffle the raw spans instead.
    spans_by_doc = (
        spans.repartition("doc_id").groupBy("doc_id").agg(*span_aggs, *extra_aggs)
    )
    return texts.join(spans_by_doc, "doc_id", "left")


def merge_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each row's spans from ``with_spans`` and return row indices, starts and ends."""
    (starts, offsets), (ends, _) = flatten_list_array(
        batch["starts"]
    ), flatten_list_array(batch["ends"])
    row_prefixes = offsets_to_parent_indices(offsets) << 32
    starts, ends = merge_intervals(row_prefixes + starts, row_prefixes + ends)
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def build_span_lists(
    count: int, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build an Arrow array of ``count`` span lists. Spans must be sorted by row index."""
    bounds = [starts.astype(np.int32), ends.astype(np.int32)]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(spans, np.searchsorted(row_indices, np.arange(count + 1)))


def remove_byte_ranges(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Texts:
    """Return the texts without the given byte ranges, which must be sorted and disjoint."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    sizes = texts.sizes
    np.subtract.at(sizes, find_parent_indices(texts.offsets, starts), ends - starts)
    return Texts(texts.data[keep_mask], sizes_to_offsets(sizes))

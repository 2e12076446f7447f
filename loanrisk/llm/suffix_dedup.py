"""Exact substring deduplication using a distributed, sparse suffix array.

Shuffling every suffix would move fifty times the corpus size. Instead, each window of ``min_bytes``
bytes is keyed by its *anchor* (minimizer): the suffix starting inside it whose 16-byte prefix has
the lowest hash. Identical windows select the same anchor, so no duplicate is missed. Adjacent
windows usually share an anchor too, and are shuffled together as one *segment* of text.

1. The anchors are range-partitioned into evenly sized buckets using sampled splitters.
2. Each bucket is sorted by multikey quicksort: first the anchors, then every suffix of the
   segments that have a candidate match in another document.
3. A splitter may fall between anchors with the same prefix, which spreads a very common passage
   over many buckets. Their first occurrences are compared across bucket boundaries.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from loanrisk.llm import arrays, cutting
from loanrisk.llm.batches import Batches, Columns, Texts, rebatch_by_size, map_batches
from loanrisk.llm.multikey_sort import rank_strings
from loanrisk.llm.tables import (
    deduplicate_by_key,
    get_shuffle_partitions,
    materialize,
    select_texts,
)

PREFIX_BYTES = 16
# These limits cap the sample at 128 MB of text and the broadcast splitters at 20 MB.
MAX_BUCKETS = 1 << 20
MAX_EXCERPTS = 1 << 20

_KEY_TYPE = f"S{PREFIX_BYTES + 4}"
_EXCERPTS_PER_BUCKET = 32
_WINDOWS_PER_EXCERPT = 78
_SCAN_BYTES = 1 << 15
_SHUFFLE_BLOCK_BYTES = 1 << 22
_SHUFFLE_BLOCK_DTYPES = (np.uint8, np.uint16, np.uint16, np.int64, np.int32)
_MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "undecided": pa.binary(),
    }
)


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 50, bucket_bytes: int = 1 << 22
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal byte ranges removed) and ``kept`` (the
    remaining bytes; binary, since a span may split a character). Substrings are matched against
    the original input and never cross documents; duplicates within a single document are kept.
    ``bucket_bytes`` is the amount of text whose suffixes are sorted in memory at once, and has no
    effect on the result.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped,
    and duplicate ids resolve to the lexicographically greatest text. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts = deduplicate_by_key(select_texts(documents), "doc_id", "text")
    texts_with_spans = cutting.with_spans(
        texts, _find_repeated_ranges(texts, min_bytes, bucket_bytes)
    )
    schema = f"doc_id long, n_bytes long, spans {cutting.SPANS_TYPE}, kept binary"
    return map_batches(texts_with_spans, _cut, schema)


def _find_repeated_ranges(texts: DataFrame, width: int, bucket_bytes: int) -> DataFrame:
    if not PREFIX_BYTES <= width <= 10_000:
        raise ValueError(f"min_bytes must lie between {PREFIX_BYTES} and 10000")
    splitters = texts.sparkSession.sparkContext.broadcast(
        _sample_bucket_boundaries(texts, width, bucket_bytes)
    )

    def find_matches(blocks: pa.Table) -> pa.Table:
        bucket = blocks["bucket"][0].as_py()
        bounds = splitters.value[max(bucket - 1, 0) : bucket + 1]
        return _search_bucket(
            _Segments.unpack(blocks["parcel"].to_pylist()), bounds, width
        )

    blocks = map_batches(texts, _parcels, "bucket int, parcel binary", width, splitters)
    schema = "doc_id long, start int, end int, undecided binary"
    matches = materialize(
        blocks.groupBy("bucket").applyInArrow(find_matches, schema), "repeats"
    )

    boundary_candidates = matches.filter("undecided IS NOT NULL")
    first_ids = boundary_candidates.groupBy("undecided").agg(
        F.min("doc_id").alias("first_id")
    )
    boundary_duplicates = (
        boundary_candidates.join(first_ids, "undecided")
        .filter("doc_id > first_id")
        .drop("first_id")
    )
    return (
        matches.filter("undecided IS NULL")
        .unionByName(boundary_duplicates)
        .drop("undecided")
    )


def _sample_bucket_boundaries(
    texts: DataFrame, width: int, bucket_bytes: int
) -> np.ndarray:
    """Sample excerpts at a fixed stride and return sort keys that partition the anchors evenly."""
    size = octet_length("text").cast("long")
    total_bytes = texts.agg(F.sum(size)).first()[0] or 0
    n_buckets = min(
        max(total_bytes // bucket_bytes, get_shuffle_partitions(texts.sparkSession)),
        MAX_BUCKETS,
    )
    stride = total_bytes // min(n_buckets * _EXCERPTS_PER_BUCKET, MAX_EXCERPTS) + 1
    start = pmod(xxhash64("doc_id"), lit(stride)) + 1
    sampled_texts = texts.withColumn("text", col("text").cast("binary")).filter(
        start <= size
    )
    sampled_texts = sampled_texts.select(
        "text", sequence(start, size, lit(stride)).alias("places")
    )
    length = lit(width + _WINDOWS_PER_EXCERPT)
    excerpts = transform(
        "places", lambda pos: substring("text", pos.cast("int"), length)
    )
    keys = map_batches(
        sampled_texts.select(explode(excerpts).alias("text")),
        _keys,
        "key binary",
        width,
    )
    sample = np.sort(
        np.frombuffer(b"".join(row.key for row in keys.collect()), _KEY_TYPE)
    )
    return (
        sample[np.arange(1, n_buckets) * len(sample) // n_buckets]
        if len(sample)
        else sample
    )


def _keys(batches: Batches, width: int) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        texts = Texts.of(batch["text"])
        for _, _, anchors in _find_segments(texts, width):
            yield {"key": [_build_sort_keys(texts.data, anchors, anchors).tobytes()]}


def _build_sort_keys(
    data: np.ndarray, anchors: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Build sort keys from each anchor's prefix, salted with a position hash to break ties."""
    prefixes = sliding_window_view(data, PREFIX_BYTES)[anchors]
    salts = (
        arrays.mix64(positions.view(np.uint64))
        .astype(np.uint32)
        .view(np.uint8)
        .reshape(-1, 4)
    )
    return np.hstack([prefixes, salts]).view(_KEY_TYPE).ravel()


def _find_segments(texts: Texts, width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the starts, sizes and anchors of all segments, a few megabytes of text at a time."""
    n_windows = len(texts.data) - width + 1
    # Split at each document's start, and where windows begin to extend past its end.
    boundaries = np.sort(np.concatenate([texts.offsets, texts.offsets - width + 1]))
    for block_start in range(0, n_windows, _SHUFFLE_BLOCK_BYTES):
        block_end = min(block_start + _SHUFFLE_BLOCK_BYTES, n_windows)
        scans = [
            _scan(
                texts.data,
                scan_start,
                min(scan_start + _SCAN_BYTES, block_end),
                boundaries,
                width,
            )
            for scan_start in range(block_start, block_end, _SCAN_BYTES)
        ]
        starts, anchors = map(np.concatenate, zip(*scans))
        sizes = np.diff(starts, append=block_end) + width - 1
        in_bounds = (
            starts + sizes
            <= texts.offsets[arrays.find_parent_indices(texts.offsets, starts) + 1]
        )
        yield starts[in_bounds], sizes[in_bounds], anchors[in_bounds]


def _scan(
    data: np.ndarray, start: int, end: int, boundaries: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment starts and their anchors for the windows in ``[start, end)``."""
    prefixes_per_window = width - PREFIX_BYTES + 1
    n_prefixes = end - start + prefixes_per_window - 1
    half_hashes = arrays.sliding_uint64(data[start : end + width - 1]) * np.uint64(
        arrays.GOLDEN_RATIO_64
    )
    min_hashes = (
        half_hashes[:n_prefixes] >> 29 ^ half_hashes[8 : n_prefixes + 8]
    ) * np.uint64(arrays.GOLDEN_RATIO_64)
    min_hashes &= 0xFFFFFFFF00000000
    min_hashes |= np.arange(n_prefixes, dtype=np.uint64)
    covered = 1
    while covered < prefixes_per_window:
        step = min(covered, prefixes_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    is_segment_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
    is_segment_start[
        boundaries[slice(*np.searchsorted(boundaries, [start, end]))] - start
    ] = True
    segment_starts = np.flatnonzero(is_segment_start)
    return start + segment_starts, start + (
        min_hashes[segment_starts] & 0xFFFFFFFF
    ).astype(np.int64)


def _parcels(batches: Batches, width: int, splitters: Broadcast) -> Iterator[Columns]:
    """Pack a partition's segments into shuffle blocks, grouped by bucket."""
    max_segment_size = 2 * width - PREFIX_BYTES
    byte_offsets = np.arange(max_segment_size, dtype=np.uint16)
    for batch in rebatch_by_size(batches, _SHUFFLE_BLOCK_BYTES * 15 // 16):
        texts = Texts.of(batch["text"])
        sliding_view = sliding_window_view(
            np.pad(texts.data, (0, max_segment_size)), max_segment_size
        )
        for starts, sizes, anchors in _find_segments(texts, width):
            row_indices = arrays.find_parent_indices(texts.offsets, starts)
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            positions = starts - texts.offsets[row_indices]
            keys = _build_sort_keys(
                texts.data, anchors, doc_ids * 1_000_003 + positions
            )
            buckets = np.searchsorted(splitters.value, keys)
            order = np.argsort(buckets, kind="stable")
            sizes = sizes.astype(np.uint16)
            anchor_offsets = (anchors - starts).astype(np.uint16)
            fields, blocks = (
                sizes,
                anchor_offsets,
                doc_ids,
                positions.astype(np.int32),
            ), {}
            for bucket, run in arrays.iter_runs(buckets[order]):
                indices = order[run]
                content = sliding_view[starts[indices]][
                    byte_offsets < sizes[indices, None]
                ]
                blocks[bucket] = arrays.pack(
                    content, *(field[indices] for field in fields)
                )
            yield {"bucket": list(blocks), "parcel": list(blocks.values())}


@dataclass(frozen=True)
class _Segments:
    """Slices of ``data``, each with an anchor index into it, a document id and a document offset."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def unpack(cls, blocks: list[bytes]) -> Self:
        fields = zip(
            *(arrays.unpack(block, *_SHUFFLE_BLOCK_DTYPES) for block in blocks)
        )
        data, sizes, anchor_offsets, doc_ids, positions = map(np.concatenate, fields)
        starts = arrays.sizes_to_offsets(sizes)[:-1]
        return cls(
            data,
            starts,
            sizes.astype(np.int64),
            starts + anchor_offsets,
            doc_ids,
            positions,
        )

    def __getitem__(self, index: np.ndarray) -> Self:
        fields = (self.starts, self.sizes, self.anchors, self.doc_ids, self.positions)
        return type(self)(self.data, *(field[index] for field in fields))

    def windows(self, width: int) -> Self:
        """Expand each segment into its sliding windows of ``width`` bytes."""
        counts = self.sizes - width + 1
        expanded = self[np.repeat(np.arange(len(counts)), counts)]
        offsets = arrays.ranges(np.zeros_like(counts), counts)
        sizes = np.full(len(offsets), width)
        return replace(
            expanded,
            starts=expanded.starts + offsets,
            sizes=sizes,
            positions=expanded.positions + offsets,
        )

    def is_later_copy(self) -> np.ndarray:
        """Flag segments identical to another segment in this set with a smaller document id."""
        ranks = rank_strings(self.data, self.starts, self.sizes)
        return self.doc_ids > _reduce_by_rank(np.minimum, ranks, self.doc_ids)

    def is_at(self, splitters: np.ndarray) -> np.ndarray:
        """Flag segments whose anchor shares a splitter's prefix, and so may match in other buckets."""
        uint64_view = arrays.sliding_uint64(self.data)
        on_boundary = np.zeros(len(self.starts), bool)
        for key in splitters.view(np.uint8).reshape(-1, splitters.itemsize):
            first_half, second_half = key[:PREFIX_BYTES].view("<u8")
            on_boundary |= (uint64_view[self.anchors] == first_half) & (
                uint64_view[self.anchors + 8] == second_half
            )
        return on_boundary

    def has_neighbour(self, width: int) -> np.ndarray:
        """Flag segments that match another document around the anchor, and so may share a window.

        A window contains its anchor's prefix, with at least half of its other bytes on one side.
        """
        context_size = (width - PREFIX_BYTES) // 2
        right_indices = np.flatnonzero(
            self.anchors + PREFIX_BYTES + context_size <= self.starts + self.sizes
        )
        left_indices = np.flatnonzero(self.anchors - context_size >= self.starts)
        has_match = np.zeros(len(self.starts), bool)
        for indices, shift in ((right_indices, 0), (left_indices, context_size)):
            ranks = rank_strings(
                self.data, self.anchors[indices] - shift, PREFIX_BYTES + context_size
            )
            doc_ids = self.doc_ids[indices]
            has_match[indices] |= _reduce_by_rank(
                np.minimum, ranks, doc_ids
            ) < _reduce_by_rank(np.maximum, ranks, doc_ids)
        return has_match

    def findings(self, with_bytes: bool = False) -> pa.Table:
        content = pa.nulls(len(self.starts), pa.binary())
        if with_bytes:
            data = self.data[arrays.ranges(self.starts, self.sizes)]
            content = Texts(data, arrays.sizes_to_offsets(self.sizes)).to_arrow()
        columns = [self.doc_ids, self.positions, self.positions + self.sizes, content]
        return pa.table(columns, names=_MATCH_SCHEMA.names).cast(_MATCH_SCHEMA)


def _reduce_by_rank(
    reducer: np.ufunc, ranks: np.ndarray, values: np.ndarray
) -> np.ndarray:
    reduced = np.empty_like(values)
    reduced[ranks] = values
    reducer.at(reduced, ranks, values)
    return reduced[ranks]


def _search_bucket(segments: _Segments, bounds: np.ndarray, width: int) -> pa.Table:
    """Return the duplicates within a bucket, plus the first occurrences on its boundaries."""

    def filter_candidates(candidates: _Segments) -> _Segments:
        return candidates[candidates.has_neighbour(width) | candidates.is_at(bounds)]

    segments = filter_candidates(segments)
    is_duplicate_segment = segments.is_later_copy()
    windows = filter_candidates(segments[~is_duplicate_segment]).windows(width)
    is_duplicate_window = windows.is_later_copy()
    boundary_candidates = windows[
        ~is_duplicate_window & windows.is_at(bounds)
    ].findings(with_bytes=True)
    return pa.concat_tables(
        [
            segments[is_duplicate_segment].findings(),
            windows[is_duplicate_window].findings(),
            boundary_candidates,
        ]
    )


def _cut(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        texts = Texts.of(batch["text"])
        row_indices, starts, ends = cutting.merge_spans(batch)
        text_offsets = texts.offsets[row_indices]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": texts.sizes,
            "spans": cutting.build_span_lists(len(batch), row_indices, starts, ends),
            "kept": cutting.remove_byte_ranges(
                texts, text_offsets + starts, text_offsets + ends
            ).to_arrow(),
        }

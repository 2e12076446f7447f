"""Detect benchmark text in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A *seed* is a hash of the words selected by a mask, so it is unaffected by changes to the words the
mask skips. Documents and benchmark items are joined on their seeds, and each hit is verified by
comparing the surrounding words. A size-capped Bloom filter of the benchmark seeds removes nearly
all non-matching document seeds before the join.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, struct, xxhash64

from loanrisk.llm import arrays
from loanrisk.llm.batches import Batches, Columns, Texts, rebatch_by_size, map_batches
from loanrisk.llm.tables import broadcast_if_small, materialize, select_texts
from loanrisk.llm.words import tokenize_texts

OVERLAP_WORDS = 13
MAX_SUBSTITUTIONS = 2
MIN_ITEM_WORDS = 8
# For any two substitutions in a 13-word window, at least one mask fits on the other 11 words.
SEED_MASKS = ("#######", "###-#--###", "##--###-#-#")

_CONTEXT_RADIUS = OVERLAP_WORDS - 1
_CONTEXT_OFFSETS = np.arange(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
_HITS_PER_BATCH = 20_000
# The Bloom filter uses about one 64-bit word per seed, clamped to between 512 kB and 32 MB.
_BLOOM_FILTER_BITS = range(16, 23)
_PROBE_SHIFTS = (40, 46, 52, 58)


def find_benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the document word range (``start``, ``end``) per overlap.

    An overlap is 13 consecutive words that match a benchmark item with at most 2 substitutions.
    There are no false negatives. Items of 8 to 10 words must match in full, and shorter items are
    skipped as too short to indicate contamination. Matching ignores case, punctuation and
    whitespace, and texts are never truncated.

    Null and empty texts never match. Rows in both inputs are searched regardless of their id, and
    duplicate rows produce a single result. Other columns are ignored. Either input may be empty.
    """
    hits = _find_verified_hits(select_texts(documents), benchmark)
    by_alignment = hits.groupBy("doc_id", "item_id", "shift")
    return by_alignment.agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    ).drop("shift")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows matched by ``find_benchmark_overlaps`` and return the rest unchanged."""
    # Key rows by id and text hash, since ids alone may be null or duplicated.
    text = col("text").cast("string")
    row_key = struct(
        col("doc_id").cast("long").alias("id"), xxhash64(text).alias("digest")
    )
    hits = _find_verified_hits(documents.select(row_key.alias("name"), text), benchmark)
    contaminated = materialize(hits.select("name").distinct(), "contaminated")
    return documents.join(
        broadcast_if_small(contaminated), row_key == contaminated["name"], "anti"
    )


def _find_verified_hits(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return the verified overlap around each seed hit, keyed by the first column of ``texts``."""
    key_col, key_type = texts.dtypes[0]
    items = benchmark.select(col("item_id").cast("long"), col("text").cast("string"))
    seed_fields = "seed long, position int, n_words int, context binary"
    item_seeds = map_batches(items, _seeds, f"item_id long, {seed_fields}")
    item_seeds = materialize(
        item_seeds.filter(col("n_words") >= MIN_ITEM_WORDS), "benchmark-seeds"
    )
    bloom = texts.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    doc_seeds = map_batches(
        texts, _seeds, f"{key_col} {key_type}, {seed_fields}", bloom
    )

    hits = doc_seeds.alias("own").join(item_seeds.alias("item"), "seed")
    hits = hits.select(
        key_col,
        "item_id",
        "own.position",
        (col("own.position") - col("item.position")).alias("shift"),
        "item.n_words",
        "own.context",
        col("item.context").alias("item_context"),
    )
    schema = f"{key_col} {key_type}, item_id long, shift int, start int, end int"
    return map_batches(hits, _compare_contexts, schema)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    index_bits = min(
        max(seeds.count().bit_length(), _BLOOM_FILTER_BITS[0]), _BLOOM_FILTER_BITS[-1]
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    by_cell = seeds.groupBy(pmod("seed", lit(1 << index_bits)).alias("cell"))
    cell_masks = by_cell.agg(bit_or(expr(bitmask_sql)).alias("bits")).toArrow()
    bloom = np.zeros(1 << index_bits, np.int64)
    bloom[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bloom


def _probe_bloom_filter(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    cells = bloom.take(seeds & len(bloom) - 1)
    indices = np.flatnonzero(cells != 0)
    for shift in _PROBE_SHIFTS:
        indices = indices[cells[indices] >> (seeds[indices] >> shift & 63) & 1 == 1]
    return indices


def _seeds(batches: Batches, bloom: Broadcast | None = None) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        words = tokenize_texts(
            Texts.of(normalized), string.whitespace + string.punctuation
        )
        context_hashes = np.pad(words.hashes.astype(np.uint32) | 1, _CONTEXT_RADIUS)
        for mask in SEED_MASKS:
            seeds = _hash_spaced_seeds(words.hashes, mask)
            candidates = (
                np.arange(len(seeds))
                if bloom is None
                else _probe_bloom_filter(seeds, bloom.value)
            )
            for positions in np.split(
                candidates, range(_HITS_PER_BATCH, len(candidates), _HITS_PER_BATCH)
            ):
                row_indices = arrays.find_parent_indices(words.offsets, positions)
                seed_fits = positions + len(mask) <= words.offsets[row_indices + 1]
                positions = positions[seed_fits]
                row_indices = row_indices[seed_fits]
                text_starts = words.offsets[row_indices]
                text_ends = words.offsets[row_indices + 1]
                context_indices = positions[:, None] + _CONTEXT_OFFSETS
                in_bounds = (context_indices >= text_starts[:, None]) & (
                    context_indices < text_ends[:, None]
                )
                yield {
                    batch.column_names[0]: batch.column(0).take(row_indices),
                    "seed": seeds[positions],
                    "position": positions - text_starts,
                    "n_words": text_ends - text_starts,
                    "context": _to_binary_array(
                        context_hashes[context_indices + _CONTEXT_RADIUS] * in_bounds
                    ),
                }


def _hash_spaced_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    num_seeds = max(len(word_hashes) - len(mask) + 1, 0)
    seeds = np.full(num_seeds, SEED_MASKS.index(mask), np.uint64)
    for offset in (i for i, symbol in enumerate(mask) if symbol == "#"):
        seeds *= arrays.GOLDEN_RATIO_64
        seeds += word_hashes[offset : offset + num_seeds]
    return seeds.view(np.int64)


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return Texts(matrix.reshape(-1).view(np.uint8), offsets).to_arrow()


def _compare_contexts(batches: Batches) -> Iterator[Columns]:
    """Verify seed hits and yield their matched word ranges.

    A range spans the matches in all windows that contain the hit's first word and have enough
    matching words.
    """
    for batch in batches:
        doc_context, item_context = (
            Texts.of(batch[name]).data.view(np.uint32).reshape(len(batch), -1)
            for name in ("context", "item_context")
        )
        matches = (doc_context == item_context) & (item_context != 0)
        prefix_sums = np.pad(matches.cumsum(axis=1), ((0, 0), (1, 0)))
        min_matches = np.minimum(
            batch["n_words"].to_numpy(), OVERLAP_WORDS - MAX_SUBSTITUTIONS
        )
        valid_windows = (
            prefix_sums[:, OVERLAP_WORDS:] - prefix_sums[:, :-OVERLAP_WORDS]
            >= min_matches[:, None]
        )
        first_window, last_window = _find_mask_bounds(valid_windows)
        indices = _CONTEXT_OFFSETS + _CONTEXT_RADIUS
        matches &= (indices >= first_window[:, None]) & (
            indices <= last_window[:, None] + _CONTEXT_RADIUS
        )
        first_match, last_match = (
            _find_mask_bounds(matches) + batch["position"].to_numpy() - _CONTEXT_RADIUS
        )
        verified = valid_windows.any(axis=1)
        columns = dict(zip(batch.column_names, batch.filter(verified).columns))
        yield {
            **columns,
            "start": first_match[verified],
            "end": last_match[verified] + 1,
        }


def _find_mask_bounds(mask: np.ndarray) -> np.ndarray:
    """Return the column indices of the first and last True value in each row."""
    return np.stack(
        [mask.argmax(axis=1), mask.shape[1] - 1 - mask[:, ::-1].argmax(axis=1)]
    )

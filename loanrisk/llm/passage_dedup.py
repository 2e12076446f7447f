"""Near-duplicate passage removal using compact windows (Peng, Wang and Deng, 2023).

A text has as many passages as words, but adjacent passages usually share the same MinHash. In the
Cartesian tree over a text's shingle hashes, each node represents all passages that lie within its
subtree and contain it: a *compact window*. Only nodes at least one passage wide are built.

1. An interval join over the windows of several hash functions (a *band*) gives the ranges of
   passages that agree on all of them, producing one signature per range.
2. Each range is paired with the first occurrence of its signature in the corpus. A passage that
   occurs a million times therefore produces a million candidates, not half a trillion.
3. The exact Jaccard similarity is computed for all aligned passages around each candidate.
4. The first occurrence may fail verification while later ones are exact duplicates of each other.
   Passages with a previously seen signature in every band are therefore matched by a hash of their
   words. Passages that are already removed still serve as sources.
5. Each *unresolved* passage (one that could still have words removed) generates *probes*: a few
   rare shingles, at least one of which any source must contain. Its ranges are verified against
   earlier documents that share their signature and contain a probe, one per distinct text, in
   growing samples until the passage is removed or all candidates have been checked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from loanrisk.llm import arrays, cutting, tables
from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    rebatch_by_size,
    flatten_list_array,
    map_batches,
    to_list_array,
)
from loanrisk.llm.tables import materialize
from loanrisk.llm.words import shingles, tokenize_texts
from loanrisk.operators.key_filter import hash_keys, split_by_hashes

_RESULT = f"doc_id long, n_words long, spans {cutting.SPANS_TYPE}, source_ids array<long>, text string"
_DIGESTS = "digest long, doc_id long, start int"
_HELD = f"{_DIGESTS}, context long, min_shingles int"
_PROBES = f"{_DIGESTS}, end int, max_shingles int"
_RANGE_LISTS = (
    "doc_id long, ranges array<struct<signature: long, anchor: int, shingles: int>>"
)
_HOLDER_KEY = ("digest", "min_shingles")
_WORD_BYTES = 4
_LOW_HALF = 0xFFFFFFFF
_SCRAMBLE = 0x9E3779B1
_UNSCRAMBLE = pow(_SCRAMBLE, -1, 2**32)
# Whether a range is the only, the first or a later occurrence of its signature within a batch.
_ALONE, _FIRST, _LATER = range(3)
# Per-round growth factor for the sample of a shingle's postings, and the postings per join key.
_GROWTH = 16
_BLOCK_HOLDERS = 64
_SHINGLES_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class PassageDedupConfig:
    """Similarity threshold and MinHash LSH parameters for passage deduplication.

    A pair of passages with similarity ``s`` shares a signature with probability
    ``1 - (1 - s ** hashes_per_band) ** bands``: 100% for exact duplicates, and 95% at the threshold
    with the default settings. Longer duplicates have many such chances to match.
    """

    passage_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 3
    hashes_per_band: int = 2

    def __post_init__(self) -> None:
        if min(self.width, self.shingle_words, self.bands, self.hashes_per_band) < 1:
            raise ValueError(
                "a passage must hold a shingle, and a signature needs a hash"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.passage_words - self.shingle_words + 1

    @property
    def margin(self) -> int:
        """The number of words that are compared on either side of a shared signature."""
        return 2 * self.passage_words


def remove_repeated_passages(
    documents: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages that are near-duplicates of one in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``n_words``, ``spans`` (the maximal word ranges removed), ``source_ids``
    (enough source documents to account for every removal) and the remaining ``text``. Words are
    split on ASCII whitespace and compared with A-Z lowercased. A span begins and ends with a
    shared shingle.

    Null texts are treated as empty, texts shorter than a passage are unchanged, and long texts are
    searched in full. Duplicates within a document are kept. Rows with a null id are dropped, and
    rows that share an id are deduplicated by keeping the greatest text. Other columns are ignored.
    Empty input produces empty output.
    """
    texts = tables.deduplicate_by_key(tables.select_texts(documents), "doc_id", "text")
    spans = _find_verified_spans(texts, rule)
    source_ids = array_sort(collect_set("source_id")).alias("source_ids")
    return map_batches(cutting.with_spans(texts, spans, source_ids), _cut, _RESULT)


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, root and end of each Cartesian subtree at least ``width`` wide, in order.

    The root is the position of the minimum hash. The trees of all texts are built together, level
    by level. Ties are broken by scrambled position, which keeps the tree shallow for a text that
    repeats one word.
    """
    text_starts = offsets[:-1]
    starts = offsets[:-1]
    ends = offsets[1:]
    positions = arrays.ranges(np.zeros_like(starts), ends - starts).view(np.uint64)
    keys = np.append(
        hashes >> 32 << 32 | positions * _SCRAMBLE & _LOW_HALF, np.uint64(0)
    )
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := ends - starts >= width).any():
        text_starts = text_starts[is_wide]
        starts = starts[is_wide]
        ends = ends[is_wide]
        min_keys = np.minimum.reduceat(keys, _interleave(starts, ends))[::2]
        roots = text_starts + (min_keys * _UNSCRAMBLE & _LOW_HALF).view(np.int64)
        levels.append(np.stack([starts, roots, ends]))
        text_starts = np.repeat(text_starts, 2)
        starts = _interleave(starts, roots + 1)
        ends = _interleave(roots, ends)
    windows = np.hstack(levels)
    return tuple(windows[:, np.argsort(windows[1])])


def _interleave(even: np.ndarray, odd: np.ndarray) -> np.ndarray:
    return np.column_stack([even, odd]).ravel()


def _compute_band_signatures(
    shingle_hashes: np.ndarray, offsets: np.ndarray, band: int, rule: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage range's signature and anchor (a shingle that all its passages contain)."""
    seeds = range(band * rule.hashes_per_band, (band + 1) * rule.hashes_per_band)
    trees = [
        find_compact_windows(arrays.mix64(shingle_hashes, seed), offsets, rule.width)
        for seed in seeds
    ]
    # A tree's windows partition the passages, so only the first passage of each is needed.
    first_passages = [
        np.maximum(starts, roots - rule.width + 1) for starts, roots, _ in trees
    ]
    range_starts = np.sort(np.concatenate(first_passages))
    range_starts = range_starts[arrays.find_run_starts(range_starts)]
    signatures = np.zeros(len(range_starts), np.uint64)
    for (_, roots, _), window_starts in zip(trees, first_passages):
        anchors = roots[arrays.find_parent_indices(window_starts, range_starts)]
        signatures = arrays.mix64(signatures ^ shingle_hashes[anchors], band)
    return signatures.view(np.int64), anchors


def _find_shingle_recurrences(
    shingle_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return two positions from each shingle's run of nearby repeats.

    These are the first occurrence, and the last one that is a passage before the end of the run.
    """
    bits = len(shingle_hashes).bit_length()
    indices = np.arange(len(shingle_hashes), dtype=np.uint64)
    salted = (
        shingle_hashes
        + arrays.offsets_to_parent_indices(offsets).view(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    keys = np.sort(salted >> bits << bits | indices)
    repeat_indices = np.flatnonzero(np.diff(keys) < width)
    run_starts, run_lasts = arrays.merge_intervals(repeat_indices, repeat_indices + 1)
    tail_starts = np.maximum(
        arrays.find_parent_indices(keys, keys[run_lasts] - (width - 1)), run_starts
    )
    positions = (keys & (1 << bits) - 1).view(np.int64)
    run_sizes = run_lasts - run_starts + 1
    recurrences = np.tile(indices.view(np.int64), (2, 1))
    run_positions = positions[arrays.ranges(run_starts, run_sizes)]
    recurrences[:, run_positions] = np.repeat(
        [positions[run_starts], positions[tail_starts]], run_sizes, axis=1
    )
    return recurrences


def _add_recurrence_anchors(
    signatures: np.ndarray, anchors: np.ndarray, recurrences: np.ndarray
) -> np.ndarray:
    """Return the ranges in text order, adding anchors where the anchor shingle repeats.

    A tree picks arbitrarily among equal shingles, so its anchor alone would not align two
    repetitive texts.
    """
    sides, tied_indices = (recurrences[:, anchors] != anchors).nonzero()
    extra_ranges = np.unique(
        [signatures[tied_indices], recurrences[sides, anchors[tied_indices]]], axis=1
    )
    ranges = np.hstack([[signatures, anchors], extra_ranges])
    return ranges[:, np.argsort(ranges[1], kind="stable")]


def _signatures(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    for rows in rebatch_by_size(batches):
        rows = rows.sort_by("doc_id")
        words = tokenize_texts(Texts.of(rows["text"]))
        shingle_hashes, offsets = shingles(
            words.hashes, words.offsets, rule.shingle_words
        )
        recurrences = _find_shingle_recurrences(shingle_hashes, offsets, rule.width)
        for band in range(rule.bands):
            ranges = _compute_band_signatures(shingle_hashes, offsets, band, rule)
            signatures, anchors = _add_recurrence_anchors(*ranges, recurrences)
            _, first_indices, counts = np.unique(
                signatures, return_index=True, return_counts=True
            )
            occurrence = np.full(len(signatures), _LATER, np.int8)
            occurrence[first_indices] = np.where(counts > 1, _FIRST, _ALONE)
            row_indices = arrays.find_parent_indices(offsets, anchors)
            yield {
                "signature": signatures,
                "doc_id": rows["doc_id"].take(row_indices),
                "anchor": (anchors - offsets[row_indices]).astype(np.int32),
                "standing": occurrence,
            }


def _find_shared_ranges(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the ranges with a duplicated signature; ``follows`` flags all but the first."""
    schema = "signature long, doc_id long, anchor int, standing byte"
    ranges = map_batches(texts, _signatures, schema, rule)
    occurrence = col("standing")
    # A range that is not first in its batch cannot be first in the corpus. Salt these ranges to
    # avoid skew: a hot signature then sends only one row per batch to the task that finds the first.
    salt = when(occurrence == _LATER, F.hash("doc_id", "anchor"))
    window = Window.partitionBy("signature", salt).orderBy("doc_id", "anchor")
    ranges = ranges.withColumns(
        {
            "follows": (occurrence == _LATER) | lag("doc_id").over(window).isNotNull(),
            "is_followed": (occurrence == _FIRST)
            | lead("doc_id").over(window).isNotNull(),
        }
    )
    return materialize(ranges.filter("follows OR is_followed"), "shared-signatures")


def _build_candidates(pairs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Build word ranges around ``own`` and ``source`` anchor pairs, with the shift between them."""
    alignments = pairs.filter("own.doc_id > source.doc_id").groupBy(
        "own.doc_id",
        col("source.doc_id").alias("source_id"),
        (col("source.anchor") - col("own.anchor")).alias("shift"),
    )
    candidates = alignments.agg(
        (F.min("own.anchor") - rule.margin).alias("start"),
        (F.max("own.anchor") + rule.margin).alias("end"),
    )
    start = greatest("start", -col("shift"), lit(0))
    return materialize(candidates.withColumn("start", start), "passage-candidates")


@tables.keeping_only_result
def _find_verified_spans(texts: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    shared_ranges = _find_shared_ranges(texts, rule)
    later_ranges = shared_ranges.filter("follows")
    first_ranges = shared_ranges.filter("NOT follows")
    candidates = _build_candidates(
        later_ranges.alias("own").join(first_ranges.alias("source"), "signature"), rule
    )
    candidate_texts = tables.filter_referenced_documents(
        texts, candidates, "doc_id", "source_id"
    )
    words = materialize(
        map_batches(candidate_texts, _hash_words, "doc_id long, words binary"), "words"
    )
    similar_spans = materialize(
        _similar_spans(candidates, words, words, rule), "similar-spans"
    )
    exact_spans = materialize(
        _find_exact_duplicate_spans(later_ranges, similar_spans, words, rule),
        "equal-spans",
    )
    return _add_secondary_source_spans(
        later_ranges, similar_spans.unionByName(exact_spans), words, rule
    )


def _similar_spans(
    candidates: DataFrame,
    texts: DataFrame,
    sources: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    def slice_words(start: Column) -> Column:
        size = (col("end") - col("start")) * _WORD_BYTES
        return substring("words", start * _WORD_BYTES + 1, size)

    pairs = candidates.join(
        sources.selectExpr("doc_id AS source_id", "words"), "source_id"
    )
    pairs = pairs.withColumn("source", slice_words(col("start") + col("shift"))).drop(
        "words"
    )
    pairs = pairs.join(texts.select("doc_id", "words"), "doc_id")
    pairs = pairs.withColumn("words", slice_words(col("start")))
    schema = "doc_id long, source_id long, start int, end int"
    return map_batches(pairs, _compare, schema, rule)


def _find_exact_duplicate_spans(
    later_ranges: DataFrame,
    similar_spans: DataFrame,
    words: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Find passages not fully covered by ``similar_spans`` that exactly match an earlier one."""
    anchored_texts = cutting.with_spans(
        _with_list_columns(words, later_ranges, "anchor"), similar_spans
    )
    digests = materialize(
        map_batches(anchored_texts, _passage_digests, _DIGESTS, rule), "digests"
    )
    return (
        _find_duplicate_digests(digests)
        .drop("count")
        .withColumn("end", col("start") + rule.passage_words)
    )


def _add_secondary_source_spans(
    later_ranges: DataFrame,
    spans: DataFrame,
    words: DataFrame,
    rule: PassageDedupConfig,
) -> DataFrame:
    """Extend ``spans`` with matches against occurrences of a signature other than the first."""
    signature_stats = later_ranges.groupBy("signature").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("spread")
    )
    cross_doc_ranges = tables.join_aggregates(
        later_ranges, signature_stats.filter("spread"), "signature"
    )
    anchored_texts = cutting.with_spans(
        _with_list_columns(words, cross_doc_ranges, "anchor", "signature"), spans
    )
    anchored_texts = materialize(anchored_texts, "anchored-words")
    all_postings = materialize(
        map_batches(anchored_texts, _held_shingles, _HELD, rule), "held-shingles"
    )
    repeated_shingles = _find_duplicate_digests(all_postings).withColumnRenamed(
        "start", "repeat"
    )
    texts = _with_list_columns(anchored_texts, repeated_shingles, "repeat", "count")
    sample_size = _GROWTH
    while True:
        texts = materialize(
            map_batches(texts, _open_texts, texts.schema.toDDL(), rule), "open-texts"
        )
        if texts.isEmpty():
            return spans
        probes, postings = _build_probes_and_postings(texts, all_postings, rule)
        doc_pairs = materialize(
            _find_candidate_sources(probes, postings, sample_size), "partners"
        )
        sources = _prefilter_by_keys(
            anchored_texts, doc_pairs.selectExpr("source_id AS doc_id")
        )
        candidates = _build_source_candidates(doc_pairs, texts, sources, rule)
        new_spans = _similar_spans(candidates, texts, sources, rule)
        spans = spans.unionByName(materialize(new_spans, "further-spans"))
        if (pending_probes := probes.filter(col("holders") > sample_size)).isEmpty():
            return spans
        texts = texts.drop("starts", "ends").join(pending_probes, "doc_id", "left_semi")
        texts = cutting.with_spans(texts, spans)
        sample_size = sample_size * _GROWTH


def _prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to rows matching ``keys`` without a shuffle, allowing a few false positives."""
    return split_by_hashes(rows, keys.columns, hash_keys(keys, keys.columns))[0]


def _build_probes_and_postings(
    texts: DataFrame, all_postings: DataFrame, rule: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the probes for ``texts`` and each probe's earliest posting per distinct context.

    Both are keyed by shingle and source passage size, with the key's posting count in ``holders``.
    A probe is therefore never joined to postings that have too many shingles to be similar.
    """
    probes = materialize(map_batches(texts, _probes, _PROBES, rule), "probes")
    all_postings = all_postings.withColumn(
        "all_distinct", col("min_shingles") == rule.width
    )
    allowed_flags = explode(array(lit(False), col("max_shingles") >= rule.width))
    all_postings = _prefilter_by_keys(
        all_postings, probes.select("digest", allowed_flags.alias("all_distinct"))
    )
    by_context = all_postings.groupBy(*_HOLDER_KEY, "context")
    postings = materialize(
        by_context.agg(F.min("doc_id").alias("source_id")).drop("context"), "holders"
    )
    aggregates = F.count("*").alias("holders"), F.min("source_id").alias("first_id")
    totals = materialize(
        postings.groupBy(*_HOLDER_KEY).agg(*aggregates), "holder-totals"
    )
    probes = probes.join(totals, "digest").filter("min_shingles <= max_shingles")
    probes = materialize(probes.filter("first_id < doc_id"), "keyed-probes")
    return probes, postings.join(totals, [*_HOLDER_KEY])


def _find_candidate_sources(
    probes: DataFrame, postings: DataFrame, sample_size: int
) -> DataFrame:
    """Pair texts with earlier documents containing their probes, about ``sample_size`` per key.

    New removals change the probes, so each sample includes all previous ones. Blocks distribute a
    hot shingle across many tasks.
    """

    def to_block_id(rank: Column) -> Column:
        return floor(rank / _BLOCK_HOLDERS)

    max_rank = least("holders", lit(sample_size)) - 1
    replicated_probes = probes.withColumn(
        "block", explode(sequence(lit(0), to_block_id(max_rank)))
    )
    # Rank by document hash, so that a document's shingles are sampled together and yield one pair.
    rank = floor(pmod(xxhash64("source_id"), lit(2**32)) / 2**32 * col("holders"))
    sampled_postings = postings.filter(rank < sample_size).withColumn(
        "block", to_block_id(rank)
    )
    matches = replicated_probes.join(sampled_postings, [*_HOLDER_KEY, "block"]).filter(
        "doc_id > source_id"
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return matches.groupBy("doc_id", "source_id").agg(*bounds)


def _build_source_candidates(
    doc_pairs: DataFrame, texts: DataFrame, sources: DataFrame, rule: PassageDedupConfig
) -> DataFrame:
    """Like ``_build_candidates``, but align unresolved ranges near a probe with its source's ranges."""
    lower = col("start") - rule.margin
    upper = col("end") + rule.margin
    nearby_ranges = F.filter(
        "ranges", lambda r: r["anchor"].between(lower, upper)
    ).alias("own")
    unresolved_ranges = map_batches(texts, _open_ranges, _RANGE_LISTS, rule).join(
        doc_pairs, "doc_id"
    )
    sources = map_batches(sources, _distinct_ranges, _RANGE_LISTS, rule).toDF(
        "source_id", "source"
    )
    pairs = unresolved_ranges.select("doc_id", "source_id", nearby_ranges).join(
        sources, "source_id"
    )
    schema = "doc_id long, source_id long, shift int, start int, end int"
    return map_batches(pairs, _alignments, schema, rule)


def _with_list_columns(texts: DataFrame, rows: DataFrame, *names: str) -> DataFrame:
    """Inner join ``texts`` with their ``rows``, sorted and collected into one list per named column."""
    sorted_rows = sort_array(collect_list(struct(*names))).alias("rows")
    rows_by_doc = rows.repartition("doc_id").groupBy("doc_id").agg(sorted_rows)
    list_columns = [col(f"rows.{name}").alias(f"{name}s") for name in names]
    return texts.join(rows_by_doc.select("doc_id", *list_columns), "doc_id")


def _find_duplicate_digests(digests: DataFrame) -> DataFrame:
    """Return occurrences whose digest appears in an earlier document, with the digest's row ``count``.

    Rows with a null start serve only as sources.
    """
    digest_stats = digests.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"),
        F.max(when(col("start").isNotNull(), col("doc_id"))).alias("last_id"),
        F.count("*").alias("count"),
    )
    occurrences = digests.filter("start IS NOT NULL")
    duplicates = tables.join_aggregates(
        occurrences, digest_stats.filter("source_id < last_id"), "digest"
    )
    return duplicates.filter("doc_id > source_id").select(
        "doc_id", "source_id", "start", "count"
    )


@dataclass(frozen=True)
class _HashedWordBatch:
    """Rows with their hashed ``words`` concatenated. Positions are word offsets into the batch."""

    rows: pa.RecordBatch
    hashes: np.ndarray
    offsets: np.ndarray
    rule: PassageDedupConfig

    @classmethod
    def each(cls, batches: Batches, rule: PassageDedupConfig) -> Iterator[Self]:
        for rows in rebatch_by_size(batches, by="words"):
            words = Texts.of(rows["words"])
            hashes = arrays.mix64(words.data.view(np.uint32).astype(np.uint64))
            yield cls(rows, hashes, words.offsets // _WORD_BYTES, rule)

    def digests(self, words: int) -> np.ndarray:
        """Return the hash of the n-gram of length ``words`` at each position."""
        return shingles(self.hashes, self.offsets[[0, -1]], words)[0]

    def positions(self, column: str) -> np.ndarray:
        """Convert a list column of per-document word positions to batch positions."""
        doc_positions, offsets = flatten_list_array(self.rows[column])
        return doc_positions + self.offsets[arrays.offsets_to_parent_indices(offsets)]

    def passages(self, min_anchors: int) -> np.ndarray:
        """Return the start positions of passages that contain at least ``min_anchors`` anchors."""
        counts = np.maximum(np.diff(self.offsets) - self.rule.passage_words + 1, 0)
        starts = arrays.ranges(self.offsets[:-1], counts)
        anchors = self.positions("anchors")
        prefix_sums = arrays.sizes_to_offsets(
            np.bincount(anchors, minlength=len(self.hashes))
        )
        return starts[
            prefix_sums[starts + self.rule.width] - prefix_sums[starts] >= min_anchors
        ]

    def stays(self) -> np.ndarray:
        """Return a mask of the words that are outside all removed spans."""
        row_indices, span_starts, span_ends = cutting.merge_spans(self.rows)
        keep_mask = np.ones(len(self.hashes), bool)
        keep_mask[
            arrays.ranges(
                self.offsets[row_indices] + span_starts, span_ends - span_starts
            )
        ] = False
        return keep_mask

    def is_open(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return whether each range contains a word that has not been removed."""
        prefix_sums = arrays.sizes_to_offsets(self.stays())
        return prefix_sums[ends] > prefix_sums[starts]

    def within(self, passages: np.ndarray) -> np.ndarray:
        """Return the positions of all shingles in the given passages."""
        starts, ends = arrays.merge_intervals(passages, passages + self.rule.width)
        return arrays.ranges(starts, ends - starts)

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each batch position to its ``doc_id`` and its position within that document."""
        row_indices = arrays.find_parent_indices(self.offsets, positions)
        return (
            self.rows["doc_id"].to_numpy()[row_indices],
            positions - self.offsets[row_indices],
        )

    def around(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of the first and last passages that contain each anchor."""
        row_indices = arrays.find_parent_indices(self.offsets, anchors)
        first_starts = np.maximum(
            anchors - self.rule.width + 1, self.offsets[row_indices]
        )
        return first_starts, np.minimum(
            anchors, self.offsets[row_indices + 1] - self.rule.passage_words
        )

    def distinct_shingles(self, subset: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count distinct shingles in the passage at each position, using only positions in ``subset``."""
        shingle_hashes = self.digests(self.rule.shingle_words)
        count = len(self.hashes)
        bits = count.bit_length()
        positions = np.arange(len(shingle_hashes), dtype=np.uint64)
        keys = np.sort((shingle_hashes >> bits << bits | positions)[subset])
        return _count_distinct_shingles(keys, count, self.rule.width)

    def keys(self, positions: np.ndarray) -> np.ndarray:
        """Return the shingle hash at each position, salted with its row index."""
        row_indices = arrays.find_parent_indices(self.offsets, positions).view(
            np.uint64
        )
        return (
            self.digests(self.rule.shingle_words)[positions]
            + row_indices * arrays.GOLDEN_RATIO_64
        )

    def surroundings(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a hash of the passages containing each position, and their minimum distinct shingle count."""
        passage_hashes, (first_starts, last_starts) = self.digests(
            self.rule.passage_words
        ), self.around(positions)
        digests = np.zeros(len(positions), np.uint64)
        for starts in (first_starts, last_starts):
            digests = arrays.mix64(
                digests + passage_hashes[starts] + (positions - starts).view(np.uint64)
            )
        min_shingles = np.minimum.reduceat(
            self.distinct_shingles(), _interleave(first_starts, last_starts + 1)
        )
        return digests, min_shingles[::2]

    def uncut_passages(self) -> np.ndarray:
        """Return the start positions of passages that contain an anchor and are not fully removed."""
        starts = self.passages(1)
        return starts[self.is_open(starts, starts + self.rule.passage_words)]

    @cached_property
    def holder_counts(self) -> np.ndarray:
        """The document frequency of each shingle in ``uncut_passages``; 0 if no earlier text has it."""
        positions = self.within(self.uncut_passages())
        repeat_positions = self.positions("repeats")
        keys, key_ids = np.unique(
            self.keys(np.append(positions, repeat_positions)), return_inverse=True
        )
        counts_by_key = np.zeros(len(keys), np.int64)
        counts = np.zeros(len(self.hashes), np.int64)
        counts_by_key[key_ids[len(positions) :]] = flatten_list_array(
            self.rows["counts"]
        )[0]
        counts[positions] = counts_by_key[key_ids[: len(positions)]]
        return counts

    def open_limits(self) -> np.ndarray:
        """Return a source's maximum distinct shingle count for each unresolved passage; 0 otherwise.

        A passage is unresolved if a source with all its repeated shingles could remove more words.
        """
        rule = self.rule
        repeated = np.flatnonzero(self.holder_counts)
        starts = self.uncut_passages()
        sizes = self.distinct_shingles(self.within(starts))
        overlap = self.distinct_shingles(repeated)
        limits = _compute_size_limits(overlap, sizes, rule)
        starts = starts[limits[starts] > 0]
        ends = (
            repeated[np.searchsorted(repeated, starts + rule.width) - 1]
            + rule.shingle_words
        )
        starts = starts[self.is_open(repeated[np.searchsorted(repeated, starts)], ends)]
        unresolved_limits = np.zeros_like(limits)
        unresolved_limits[starts] = limits[starts]
        return unresolved_limits

    def range_lists(self, indices: np.ndarray, shingle_counts: np.ndarray) -> Columns:
        """Group the ranges at the batch-level ``indices`` into one list per row, with shingle counts."""
        anchors, offsets = flatten_list_array(self.rows["anchors"])
        fields = (
            flatten_list_array(self.rows["signatures"])[0],
            anchors,
            shingle_counts.astype(np.int32),
        )
        ranges = pa.StructArray.from_arrays(
            [field[indices] for field in fields], ["signature", "anchor", "shingles"]
        )
        lists = to_list_array(ranges, np.searchsorted(indices, offsets))
        return {"doc_id": self.rows["doc_id"], "ranges": lists}

    def digest_rows(
        self, words: int, targets: np.ndarray, sources: np.ndarray
    ) -> Iterator[Columns]:
        """Yield a row per position in ``targets``, then the smallest id per digest of ``sources``."""
        digests, (doc_ids, starts) = self.digests(words).view(np.int64), self.located(
            targets
        )
        yield {"digest": digests[targets], "doc_id": doc_ids, "start": starts}
        doc_ids, _ = self.located(sources)
        order = np.argsort(doc_ids, kind="stable")
        unique_digests, first_indices = np.unique(
            digests[sources[order]], return_index=True
        )
        yield {
            "digest": unique_digests,
            "doc_id": doc_ids[order[first_indices]],
            "start": pa.nulls(len(unique_digests)),
        }


def _passage_digests(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Hash passages with at least as many ``anchors`` as bands. Removed ones serve only as sources."""
    for batch in _HashedWordBatch.each(batches, rule):
        starts = batch.passages(rule.bands)
        has_remaining_words = batch.is_open(starts, starts + rule.passage_words)
        yield from batch.digest_rows(
            rule.passage_words,
            starts[has_remaining_words],
            starts[~has_remaining_words],
        )


def _held_shingles(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Yield one posting per text and distinct shingle in passages that contain an anchor.

    Shingles found only in fully removed passages serve only as sources. ``context`` is a hash of
    the passages around the shingle, and ``min_shingles`` is their minimum distinct shingle count.
    """
    for batch in _HashedWordBatch.each(batches, rule):
        positions = batch.within(batch.passages(1))
        is_target = np.zeros(len(batch.hashes), bool)
        is_target[batch.within(batch.uncut_passages())] = True
        (contexts, min_shingles), (doc_ids, doc_positions) = batch.surroundings(
            positions
        ), batch.located(positions)
        order, group_starts = _group_indices_by_key(batch.keys(positions))
        target_starts = np.maximum.reduceat(
            np.where(is_target[positions], doc_positions, -1)[order], group_starts
        )
        yield {
            "digest": batch.digests(rule.shingle_words).view(np.int64)[
                positions[order[group_starts]]
            ],
            "doc_id": doc_ids[order[group_starts]],
            "start": pa.array(target_starts, pa.int32(), mask=target_starts < 0),
            "context": np.add.reduceat(contexts[order], group_starts).view(np.int64),
            "min_shingles": np.minimum.reduceat(min_shingles[order], group_starts),
        }


def _group_indices_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys``, and the start of each group of equal keys."""
    order = np.argsort(keys)
    return order, arrays.find_run_starts(keys[order])


def _open_texts(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Yield the rows that have an unresolved passage."""
    for batch in _HashedWordBatch.each(batches, rule):
        starts = np.flatnonzero(batch.open_limits())
        rows = batch.rows.take(
            np.unique(arrays.find_parent_indices(batch.offsets, starts))
        )
        yield dict(zip(rows.column_names, rows.columns))


def _open_ranges(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Yield the ranges of unresolved passages, with the maximum distinct ``shingles`` of a source."""
    for batch in _HashedWordBatch.each(batches, rule):
        first_starts, last_starts = batch.around(batch.positions("anchors"))
        max_shingles = np.maximum.reduceat(
            batch.open_limits(), _interleave(first_starts, last_starts + 1)
        )[::2]
        yield batch.range_lists(np.flatnonzero(max_shingles), max_shingles)


def _distinct_ranges(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Yield each text's first range per signature and context, with its minimum distinct ``shingles``."""
    for batch in _HashedWordBatch.each(batches, rule):
        anchors, (signatures, _) = batch.positions("anchors"), flatten_list_array(
            batch.rows["signatures"]
        )
        contexts, min_shingles = batch.surroundings(anchors)
        keys = batch.keys(anchors) + contexts + signatures.view(np.uint64)
        yield batch.range_lists(
            np.sort(np.unique(keys, return_index=True)[1]), min_shingles
        )


def _alignments(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Join ``own`` and ``source`` ranges on signature, yielding each shift and the word range around it."""

    def flatten_and_sort(range_lists: pa.Array) -> tuple[np.ndarray, ...]:
        row_indices = range_lists.value_parent_indices().to_numpy()
        signatures, anchors, sizes = (
            field.to_numpy() for field in range_lists.flatten().flatten()
        )
        keys = (
            signatures.view(np.uint64)
            + row_indices.view(np.uint64) * arrays.GOLDEN_RATIO_64
        )
        order = np.argsort(keys)
        return keys[order], row_indices[order], anchors[order], sizes[order]

    for rows in batches:
        keys, row_indices, anchors, max_shingles = flatten_and_sort(rows["own"])
        source_keys, _, source_anchors, min_shingles = flatten_and_sort(rows["source"])
        match_starts = np.searchsorted(source_keys, keys)
        counts = np.searchsorted(source_keys, keys, "right") - match_starts
        pairs = np.stack(
            [
                np.repeat(np.arange(len(keys)), counts),
                arrays.ranges(match_starts, counts),
            ]
        )
        own_indices, source_indices = pairs[
            :, max_shingles[pairs[0]] >= min_shingles[pairs[1]]
        ]
        shifts = source_anchors[source_indices] - anchors[own_indices]
        order, group_starts = _group_indices_by_key(
            (row_indices[own_indices] << 32) + shifts
        )
        own_indices = own_indices[order]
        shifts = shifts[order[group_starts]]
        row_indices, anchors = (
            row_indices[own_indices[group_starts]],
            anchors[own_indices],
        )
        starts = np.minimum.reduceat(anchors, group_starts) - rule.margin
        yield {
            "doc_id": rows["doc_id"].take(row_indices),
            "source_id": rows["source_id"].take(row_indices),
            "shift": shifts,
            "start": np.maximum(starts, np.maximum(-shifts, 0)),
            "end": np.maximum.reduceat(anchors, group_starts) + rule.margin,
        }


def _probes(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    """Yield probe shingles, one of which a source must contain to remove more of an unresolved passage.

    ``start`` and ``end`` bound the passages that selected the probe, and ``max_shingles`` is the
    maximum distinct shingle count of a similar passage.
    """
    for batch in _HashedWordBatch.each(batches, rule):
        starts = np.flatnonzero(batch.open_limits())
        doc_frequencies = batch.holder_counts
        keep_mask = batch.stays()
        digests, shingle_ids = np.unique(
            batch.digests(rule.shingle_words), return_inverse=True
        )
        chunk_size = max(_SHINGLES_AT_ONCE // rule.width, 1)
        for chunk in np.split(starts, range(chunk_size, len(starts), chunk_size)):
            passages, positions, limits = _select_probe_shingles(
                chunk, shingle_ids, doc_frequencies, keep_mask, rule
            )
            doc_ids, doc_positions = batch.located(passages)
            row_indices = arrays.find_parent_indices(batch.offsets, passages)
            order, group_starts = _group_indices_by_key(
                row_indices * len(digests) + shingle_ids[positions]
            )
            yield {
                "digest": digests.view(np.int64)[
                    shingle_ids[positions[order[group_starts]]]
                ],
                "doc_id": doc_ids[order[group_starts]],
                "start": np.minimum.reduceat(doc_positions[order], group_starts),
                "end": np.maximum.reduceat(doc_positions[order], group_starts)
                + rule.passage_words,
                "max_shingles": np.maximum.reduceat(limits[order], group_starts),
            }


def _compute_size_limits(
    overlap: np.ndarray, sizes: np.ndarray, rule: PassageDedupConfig
) -> np.ndarray:
    """Return the maximum size of a similar set sharing ``overlap`` shingles, or 0 if none exists."""
    limits = 100 * overlap // max(rule.min_percent, 1) + overlap - sizes
    return np.where(limits >= overlap, limits, 0)


def _select_probe_shingles(
    starts: np.ndarray,
    shingle_ids: np.ndarray,
    counts: np.ndarray,
    keep_mask: np.ndarray,
    rule: PassageDedupConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage start, position and size limit of each probe.

    A source with none of a passage's rarest shingles cannot meet the threshold (prefix filtering).
    Spans also begin and end with shared shingles, so a source that removes a word must have a
    shingle that covers it or lies closer to the passage's edge. Neither set misses a source, so
    each passage uses the one with the lower total document frequency.
    """
    positions = starts[:, None] + np.arange(rule.width)
    order = np.argsort(
        counts[positions] * len(shingle_ids) + shingle_ids[positions], kind="stable"
    )
    sorted_positions = np.take_along_axis(positions, order, 1)
    doc_frequencies = counts[sorted_positions]
    is_first = np.diff(shingle_ids[sorted_positions], prepend=-1) != 0
    sizes = is_first.sum(1, keepdims=True)
    prefix_limits = _compute_size_limits(
        sizes - is_first.cumsum(1) + 1, sizes, rule
    ) * (is_first & (doc_frequencies > 0))

    word_indices = np.arange(rule.passage_words)
    is_kept = keep_mask[starts[:, None] + word_indices]
    in_left_half = word_indices < rule.passage_words // 2
    left_bound = np.where(is_kept & in_left_half, word_indices, -1).max(
        1, keepdims=True
    )
    right_bound = np.where(
        is_kept & ~in_left_half, word_indices, rule.passage_words
    ).min(1, keepdims=True)
    is_edge = ((order <= left_bound) | (order + rule.shingle_words > right_bound)) & (
        doc_frequencies > 0
    )

    # Passages with fewer distinct shingles are uncommon, so their probes are costed separately.
    limits = np.zeros_like(prefix_limits)
    for group_limits in (
        prefix_limits * (prefix_limits >= sizes),
        prefix_limits * (prefix_limits < sizes),
    ):
        edge_limits = is_edge * group_limits.max(1, keepdims=True)
        costs = [
            doc_frequencies.sum(1, where=probes > 0, keepdims=True)
            for probes in (group_limits, edge_limits)
        ]
        limits = np.maximum(
            limits, np.where(costs[0] <= costs[1], group_limits, edge_limits)
        )
    selected = limits.nonzero()
    return starts[selected[0]], sorted_positions[selected], limits[selected]


def _hash_words(batches: Batches) -> Iterator[Columns]:
    for rows in rebatch_by_size(batches):
        words = tokenize_texts(Texts.of(rows["text"]))
        packed_hashes = Texts(
            words.hashes.astype(np.uint32).view(np.uint8), words.offsets * _WORD_BYTES
        )
        yield {"doc_id": rows["doc_id"], "words": packed_hashes.to_arrow()}


def _compare(batches: Batches, rule: PassageDedupConfig) -> Iterator[Columns]:
    for rows in rebatch_by_size(batches, by="words"):
        sides = Texts.of(rows["words"]), Texts.of(rows["source"])
        sizes = np.minimum(sides[0].sizes, sides[1].sizes) // _WORD_BYTES
        (own_shingles, offsets), (source_shingles, _) = (
            _extract_leading_shingles(side, sizes, rule) for side in sides
        )
        run_starts, run_lasts = _find_similar_runs(
            own_shingles, source_shingles, offsets, rule
        )
        row_indices = arrays.find_parent_indices(offsets, run_starts)
        base_offsets = rows["start"].to_numpy()[row_indices] - offsets[row_indices]
        yield {
            "doc_id": rows["doc_id"].take(row_indices),
            "source_id": rows["source_id"].take(row_indices),
            "start": base_offsets + run_starts,
            "end": base_offsets + run_lasts + rule.shingle_words,
        }


def _extract_leading_shingles(
    excerpts: Texts, sizes: np.ndarray, rule: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    positions = arrays.ranges(excerpts.offsets[:-1] // _WORD_BYTES, sizes)
    hashes = arrays.mix64(excerpts.data.view(np.uint32)[positions].astype(np.uint64))
    return shingles(hashes, arrays.sizes_to_offsets(sizes), rule.shingle_words)


def _find_similar_runs(
    own: np.ndarray, source: np.ndarray, offsets: np.ndarray, rule: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shared shingle of each run of similar passages in aligned excerpts."""
    count, width = len(own), rule.width
    bits = count.bit_length()
    positions = np.arange(count, dtype=np.uint64)
    # Sorting by these keys groups the occurrences of each shingle in text order.
    own = own >> bits << bits | positions
    source = np.sort(source >> bits << bits | positions)
    count_distinct = partial(_count_distinct_shingles, count=count, width=width)
    union = count_distinct(np.sort(np.concatenate([own, source])))
    overlap = count_distinct(np.sort(own)) + count_distinct(source) - union
    passages = arrays.ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    similar_passages = passages[(100 * overlap >= rule.min_percent * union)[passages]]
    run_starts, run_lasts = arrays.merge_intervals(
        similar_passages, similar_passages + width - 1
    )

    own = np.sort(own)
    has_nearby_match = np.searchsorted(source, own + width) > np.searchsorted(
        source, own - width, "right"
    )
    shared = np.sort(own[has_nearby_match] & (1 << bits) - 1).view(np.int64)
    return (
        shared[np.searchsorted(shared, run_starts)],
        shared[arrays.find_parent_indices(shared, run_lasts)],
    )


def _count_distinct_shingles(keys: np.ndarray, count: int, width: int) -> np.ndarray:
    """Count the distinct shingles in each of ``count`` passages from sorted (shingle, position) keys."""
    positions = (keys & (1 << count.bit_length()) - 1).view(np.int64)
    gaps = np.minimum(np.diff(keys, prepend=np.uint64(0)), width).view(np.int64)
    increments = np.bincount(np.maximum(positions - gaps + 1, 0), minlength=count + 1)
    return np.cumsum(increments - np.bincount(positions + 1, minlength=count + 1))


def _cut(batches: Batches) -> Iterator[Columns]:
    for rows in rebatch_by_size(batches):
        texts = Texts.of(rows["text"])
        words = tokenize_texts(texts)
        row_indices, starts, ends = cutting.merge_spans(rows)
        offsets = words.offsets[row_indices]
        remaining_texts = cutting.remove_byte_ranges(
            texts, words.starts[offsets + starts], words.ends[offsets + ends - 1]
        )
        yield {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(words.offsets),
            "spans": cutting.build_span_lists(len(rows), row_indices, starts, ends),
            "source_ids": rows["source_ids"].fill_null([]),
            "text": remaining_texts.to_arrow().cast(pa.string()),
        }

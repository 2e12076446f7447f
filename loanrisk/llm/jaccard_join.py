"""Exact Jaccard self-join on word shingles, with prefix filtering under several global orderings.

Two sets can meet the threshold only if their prefixes overlap under *any* shingle ordering shared
by all documents. Candidates are generated from an inverted index of the first ordering's prefixes,
filtered by prefix overlap in the other orderings, and then verified on their full sets. Each
ordering ranks shingles by ascending frequency using its own count sketch of the corpus, which keeps
boilerplate out of the prefixes.

Clustering avoids enumerating all pairs within a group. Identical sets are collapsed into one
representative document. Each document is then compared with the *hub* of each of its prefix
shingles: the document in that posting list with the fewest rarer shingles, and therefore the
closest to the centre of a group of near-duplicates. This connects most of each group. A final pass
checks the remaining candidates whose documents are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from loanrisk.llm import arrays, tables
from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    rebatch_by_size,
    map_batches,
    to_list_array,
)
from loanrisk.llm.components import connected_components
from loanrisk.llm.tables import join_aggregates, materialize
from loanrisk.llm.words import shingles, tokenize_texts
from loanrisk.operators.ordering import first_per_key

_HUB_SORT_COLUMNS = ("position", "doc_id")
_LEVEL_BITS = 16
_SKETCH_SLICES = 256
_BLOCK_POSTINGS = 256


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity threshold and candidate filtering settings for the Jaccard join.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text becomes a single shingle.
        min_percent: Minimum Jaccard similarity, in percent, for two documents to be linked.
        orders: Number of global orderings used for prefix filtering.
        sketch_bits: Each ordering uses a sketch of ``2 ** sketch_bits`` cells, broadcast at two
            bytes per cell. Like ``orders``, this affects performance but never the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    orders: int = 3
    sketch_bits: int = 21

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent <= 100 and min(self.shingle_words, self.orders) > 0
        ):
            raise ValueError(
                "min_percent must be 1 to 100, and shingle_words and orders positive"
            )
        if not _LEVEL_BITS <= self.sketch_bits <= 26:
            raise ValueError(f"sketch_bits must be {_LEVEL_BITS} to 26")


@tables.keeping_only_result
def near_duplicate_groups(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared by
    their 64-bit hashes. Null or blank texts have no shingles and are never linked. Rows with a null
    id are dropped, and duplicate ids keep the greatest text. Other columns are ignored. Empty input
    returns an empty result.
    """
    texts, profiles, duplicates, postings = _index(documents, rule)

    def find_links(candidates: DataFrame) -> DataFrame:
        verified = _verify_candidates(
            _apply_prefix_filters(candidates, profiles, rule), texts, rule
        )
        return materialize(verified.select("left", "right"), "links")

    components = connected_components(
        find_links(_generate_hub_candidates(postings, rule))
    )
    cross_component_links = find_links(
        _generate_cross_component_candidates(postings, components, rule)
    )
    if not cross_component_links.isEmpty():
        components = connected_components(components.union(cross_component_links))

    members = profiles.join(duplicates, "doc_id", "left")
    members = members.withColumn("node", coalesce("original_id", "doc_id"))
    component_id = coalesce("root", "node").alias("component_id")
    return members.join(components, "node", "left").select(
        "doc_id", "n_shingles", component_id
    )


@tables.keeping_only_result
def near_duplicate_links(
    documents: DataFrame, rule: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return near-duplicate pairs as ids ``left`` < ``right`` with their Jaccard ``similarity``.

    Documents with identical shingle sets are represented by the smallest id. The representative
    gets one row per duplicate, with similarity 1, and one row per other set it is linked to. Output
    can be quadratic in the size of a near-duplicate group, so prefer ``near_duplicate_groups``
    unless the pairs are needed. Nulls, blank texts and duplicate ids are handled as in that function.
    """
    texts, profiles, duplicates, postings = _index(documents, rule)
    empty_components = documents.sparkSession.range(0).selectExpr(
        "id AS node", "id AS root"
    )
    candidates = _generate_hub_candidates(postings, rule).union(
        _generate_cross_component_candidates(postings, empty_components, rule)
    )
    links = _verify_candidates(
        _apply_prefix_filters(candidates.distinct(), profiles, rule), texts, rule
    )
    return links.union(duplicates.select("original_id", "doc_id", lit(1.0)))


def _index(documents: DataFrame, rule: JaccardConfig) -> tuple[DataFrame, ...]:
    """Return the texts, their profiles, the duplicate sets, and the representatives' postings."""
    texts = tables.deduplicate_by_key(tables.select_texts(documents), "doc_id", "text")
    profiles = _build_document_profiles(texts, rule)
    duplicates = _find_duplicate_sets(profiles)
    representatives = profiles.join(
        tables.broadcast_if_small(duplicates), "doc_id", "anti"
    )
    return texts, profiles, duplicates, _find_shared_postings(representatives)


def _build_document_profiles(texts: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Compute each document's shingle count, shingle set digest and prefix under each ordering."""
    levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_frequency_levels(texts, rule)
    )
    extra_prefix_fields = "".join(
        f", prefix_{order} array<int>" for order in range(1, rule.orders)
    )
    schema = f"doc_id long, n_shingles long, digest binary, prefix_0 array<long>{extra_prefix_fields}"
    return materialize(map_batches(texts, _describe, schema, rule, levels), "prefixes")


def _estimate_frequency_levels(texts: DataFrame, rule: JaccardConfig) -> np.ndarray:
    """Return the quantized frequency rank of every sketch cell in each ordering."""
    schema = "slice int, counts binary"
    partial_counts = map_batches(texts, _count_shingles, schema, rule)
    totals = np.zeros(
        (_SKETCH_SLICES, (rule.orders << rule.sketch_bits) // _SKETCH_SLICES), int
    )
    for row in map_batches(
        partial_counts.repartition("slice"), _add_counts, schema
    ).collect():
        (totals[row.slice],) = arrays.unpack(row.counts, np.int64)
    levels = np.empty((rule.orders, 1 << rule.sketch_bits), np.uint16)
    cells = np.arange(levels.shape[1])
    for cell_levels, counts in zip(levels, totals.reshape(levels.shape)):
        cells_by_frequency = np.sort(counts << rule.sketch_bits | cells) & cells[-1]
        cell_levels[cells_by_frequency] = cells >> (rule.sketch_bits - _LEVEL_BITS)
    return levels


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Map each duplicate document to the smallest id that has the same shingle set."""
    digests = profiles.filter("n_shingles > 0").select("doc_id", "digest")
    original_id = F.min("doc_id").alias("original_id")
    groups = digests.groupBy("digest").agg(original_id, count("*").alias("n"))
    duplicates = join_aggregates(digests, groups.filter("n > 1"), "digest").filter(
        "doc_id > original_id"
    )
    return materialize(duplicates.select("doc_id", "original_id"), "copies")


def _find_shared_postings(profiles: DataFrame) -> DataFrame:
    """Return the first ordering's prefix postings for tokens shared by multiple documents."""
    prefix_tokens = posexplode("prefix_0").alias("position", "token")
    postings = profiles.select("doc_id", "n_shingles", prefix_tokens)
    shared_tokens = postings.groupBy("token").count().filter("count > 1").drop("count")
    return materialize(join_aggregates(postings, shared_tokens, "token"), "postings")


def _generate_hub_candidates(postings: DataFrame, rule: JaccardConfig) -> DataFrame:
    hubs = materialize(first_per_key(postings, ["token"], _HUB_SORT_COLUMNS), "hubs")
    pairs = hubs.alias("a").join(postings.alias("b"), "token")
    return _apply_positional_filter(pairs.filter("a.doc_id != b.doc_id"), rule)


def _generate_cross_component_candidates(
    postings: DataFrame, components: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Generate candidate pairs across components, excluding the hub pairs already checked.

    Only postings outside a token's largest component act as queries in the salted join. Queries
    flagged ``is_early`` are joined with all postings of the token. The rest only need to be joined
    with the early postings of the largest component.
    """
    cross_postings = _find_cross_component_postings(postings, components, rule)
    joins_all = col("meets_all")
    num_salts = ceil(
        when(joins_all, col("holders")).otherwise(col("early")) / _BLOCK_POSTINGS
    )
    queries = cross_postings.filter("root != largest").withColumn(
        "meets_all", col("is_early")
    )
    queries = queries.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    early_postings = cross_postings.filter("root = largest AND is_early").withColumn(
        "meets_all", lit(False)
    )
    targets = cross_postings.withColumn("meets_all", lit(True)).union(early_postings)
    targets = targets.withColumn("salt", pmod(xxhash64("doc_id"), num_salts))
    pairs = queries.alias("a").join(targets.alias("b"), ["token", "meets_all", "salt"])
    return _apply_positional_filter(pairs.filter("a.root != b.root"), rule)


def _find_cross_component_postings(
    postings: DataFrame, components: DataFrame, rule: JaccardConfig
) -> DataFrame:
    """Return the non-hub postings of tokens that could still connect two components.

    A posting ``is_early`` if enough shingles remain from its position to meet the threshold against
    a set of equal size. This always holds for the smaller of two linked sets at their first shared
    token.
    """
    size = col("n_shingles")
    is_early = col("is_early")
    labels = {
        "root": coalesce("root", "doc_id"),
        "is_early": _meets_jaccard_threshold(size - col("position"), size, size, rule),
    }
    labelled = postings.join(components, col("doc_id") == col("node"), "left")
    labelled = materialize(
        labelled.withColumns(labels).drop("node"), "labelled-postings"
    )
    component_stats = labelled.groupBy("token", "root").agg(
        count("*").alias("holders"),
        count_if(is_early).alias("early"),
        F.min(struct(*_HUB_SORT_COLUMNS, is_early)).alias("hub"),
    )
    token_stats = component_stats.groupBy("token").agg(
        count("*").alias("parts"),
        max_by("root", "holders").alias("largest"),
        F.sum("holders").alias("holders"),
        (F.sum("early") - F.min("hub").is_early.cast("int")).alias("early"),
        F.min("hub").doc_id.alias("hub_id"),
    )
    token_stats = token_stats.filter("parts > 1 AND holders > 2 AND early > 0")
    return materialize(
        join_aggregates(labelled, token_stats, "token").filter("doc_id != hub_id"),
        "mixed-postings",
    )


def _apply_positional_filter(pairs: DataFrame, rule: JaccardConfig) -> DataFrame:
    """Keep distinct pairs that could meet the threshold if the joined token is their first match."""
    sizes = col("a.n_shingles"), col("b.n_shingles")
    max_overlap = least(sizes[0] - col("a.position"), sizes[1] - col("b.position"))
    id_cols = ("a.doc_id", "b.doc_id")
    candidates = pairs.filter(_meets_jaccard_threshold(max_overlap, *sizes, rule))
    return candidates.select(
        least(*id_cols).alias("left"), greatest(*id_cols).alias("right")
    ).distinct()


def _apply_prefix_filters(
    pairs: DataFrame, profiles: DataFrame, rule: JaccardConfig
) -> DataFrame:
    prefix_cols = [f"prefix_{order}" for order in range(1, rule.orders)]
    pairs = _join_pair_documents(pairs, profiles.select("doc_id", *prefix_cols))
    for prefix_col in prefix_cols:
        pairs = pairs.filter(arrays_overlap(f"a.{prefix_col}", f"b.{prefix_col}"))
    return materialize(pairs.select("left", "right"), "candidates")


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, rule: JaccardConfig
) -> DataFrame:
    if pairs.isEmpty():
        return pairs.withColumn("similarity", lit(None).cast("double"))
    candidate_texts = tables.filter_referenced_documents(texts, pairs, "left", "right")
    shingle_sets = materialize(
        map_batches(candidate_texts, _list_sets, "doc_id long, set array<long>", rule),
        "sets",
    )
    overlap = F.size(array_intersect("a.set", "b.set")).cast("long")
    left_size = F.size("a.set").cast("long")
    right_size = F.size("b.set")
    verified = _join_pair_documents(pairs, shingle_sets).filter(
        _meets_jaccard_threshold(overlap, left_size, right_size, rule)
    )
    similarity = overlap / (left_size + right_size - overlap)
    return verified.select("left", "right", similarity.alias("similarity"))


def _join_pair_documents(pairs: DataFrame, doc_features: DataFrame) -> DataFrame:
    pairs = pairs.join(doc_features.alias("a"), col("left") == col("a.doc_id"))
    return pairs.join(doc_features.alias("b"), col("right") == col("b.doc_id"))


def _meets_jaccard_threshold(
    overlap: Column, left_size: Column, right_size: Column, rule: JaccardConfig
) -> Column:
    return (
        overlap * (100 + rule.min_percent)
        >= (left_size + right_size) * rule.min_percent
    )


def _build_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = tokenize_texts(texts)
    word_counts = np.diff(words.offsets)
    pad_sizes = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_sizes), 0)
    values, offsets = shingles(
        padded, arrays.sizes_to_offsets(word_counts + pad_sizes), width
    )
    _sort_segments(values, offsets)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], arrays.sizes_to_offsets(is_first)[offsets]


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def _get_sketch_indices(hashes: np.ndarray, rule: JaccardConfig) -> np.ndarray:
    return (hashes >> (64 - rule.sketch_bits)).view(np.int64)


def _count_shingles(batches: Batches, rule: JaccardConfig) -> Iterator[Columns]:
    sketches = np.zeros((rule.orders, 1 << rule.sketch_bits), np.uint32)
    for batch in rebatch_by_size(batches):
        values, _ = _build_shingle_sets(Texts.of(batch["text"]), rule.shingle_words)
        for order, sketch in enumerate(sketches):
            np.add.at(
                sketch,
                _get_sketch_indices(arrays.mix64(values, order), rule),
                np.uint32(1),
            )
    if sketches.any():
        slices = [
            arrays.pack(counts.astype(int))
            for counts in sketches.reshape(_SKETCH_SLICES, -1)
        ]
        yield {"slice": range(_SKETCH_SLICES), "counts": slices}


def _add_counts(batches: Batches) -> Iterator[Columns]:
    totals = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = (
                totals.get(slice_id, 0) + arrays.unpack(counts.as_py(), np.int64)[0]
            )
    yield {"slice": list(totals), "counts": list(map(arrays.pack, totals.values()))}


def _describe(
    batches: Batches, rule: JaccardConfig, levels: Broadcast
) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        values, offsets = _build_shingle_sets(
            Texts.of(batch["text"]), rule.shingle_words
        )
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(values, offsets[1:-1])
        ]
        columns = {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        prefix_sizes = np.minimum(sizes * (100 - rule.min_percent) // 100 + 1, sizes)
        prefix_indices = arrays.ranges(offsets[:-1], prefix_sizes)
        for order, cell_levels in enumerate(levels.value):
            hashes = arrays.mix64(values, order)
            sort_keys = cell_levels[_get_sketch_indices(hashes, rule)].astype(
                np.uint64
            ) << (64 - _LEVEL_BITS)
            sort_keys |= hashes << _LEVEL_BITS >> _LEVEL_BITS
            _sort_segments(sort_keys, offsets)
            prefixes = sort_keys[prefix_indices].astype(np.int32 if order else np.int64)
            columns[f"prefix_{order}"] = to_list_array(
                prefixes, arrays.sizes_to_offsets(prefix_sizes)
            )
        yield columns


def _list_sets(batches: Batches, rule: JaccardConfig) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        values, offsets = _build_shingle_sets(
            Texts.of(batch["text"]), rule.shingle_words
        )
        yield {
            "doc_id": batch["doc_id"],
            "set": to_list_array(values.view(np.int64), offsets),
        }

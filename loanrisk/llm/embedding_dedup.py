"""Cluster near-duplicate embeddings using cross-polytope LSH and exact cosine similarity.

Identical vectors are collapsed into one representative, weighted by their count. In each hash
table, a representative is indexed in its home bucket and probes a few buckets as a query, where it
is compared with the indexed vectors that have a greater id. Only ids are shuffled until a bucket is
known to contain such a candidate pair. Oversized buckets are split into tiles of bounded size, each
evaluated with one matrix multiplication. A tile emits link counts and a spanning forest instead of
all its pairs, and counts a pair only if it did not collide in an earlier table.

A large cluster of near-duplicates would still need a quadratic number of tiles. However, vectors
within half the threshold angle of the same pivot are all linked to each other. Link counts within
such a *clique* are derived from its size, and its members are only compared with non-members.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    mode,
    pmod,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from loanrisk.llm import arrays
from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    flatten_list_array,
    map_batches,
    rebatch_by_group,
)
from loanrisk.llm.components import connected_components, find_component_roots
from loanrisk.llm.cross_polytope import CrossPolytopeHash
from loanrisk.llm.tables import (
    join_aggregates,
    keeping_only_result,
    deduplicate_by_key,
    materialize,
)

_TILE_SIZE = 256
_TILE_KEY_COLUMNS = ("table", "bucket", "tile")
_ROUNDING_TOLERANCE = 1e-9


@keeping_only_result
def near_duplicate_vectors(
    embeddings: DataFrame, min_cosine: float = 0.9, recall: float = 0.99
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag one vector to keep per cluster.

    Takes ``vec_id`` and ``embedding`` columns and returns ``vec_id``, ``n_links``, ``component_id``
    and ``kept``.

    A candidate pair is linked if its double-precision cosine similarity is at least ``min_cosine``.
    ``recall`` is the probability of finding a pair exactly at that threshold. It is higher for more
    similar pairs, and identical vectors are always found. ``component_id`` is the smallest id in
    the component, and that vector is flagged as ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked.
    Vectors of different dimensions are never linked to each other. Rows with a null id are dropped,
    and duplicate ids keep the greatest vector. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
        )
    df = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    df = deduplicate_by_key(df, "vec_id", "embedding")
    valid_vectors = materialize(
        map_batches(df, _usable_vectors, "vec_id long, vector binary"), "vectors"
    )
    valid_vectors = valid_vectors.withColumn("digest", unhex(sha2("vector", 256)))
    digest_groups = valid_vectors.groupBy("digest").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")
    )
    members = join_aggregates(valid_vectors, digest_groups, "digest").select(
        "vec_id", "node", "weight"
    )
    members = materialize(members, "copies")

    representatives = (
        members.filter("vec_id = node")
        .drop("node")
        .join(valid_vectors.drop("digest"), "vec_id")
    )
    partial_links = _compute_partial_links(
        representatives, _tune_lsh(valid_vectors, min_cosine, recall), min_cosine
    )
    link_counts = partial_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(
        partial_links.filter("node != root").select("node", "root")
    )

    linked_nodes = materialize(
        link_counts.join(components, "node", "left"), "linked-vectors"
    )
    assignments = members.join(linked_nodes, "node", "left")
    component_id = coalesce("root", "node", "vec_id")
    return df.join(assignments, "vec_id", "left").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _usable_vectors(batches: Batches) -> Iterator[Columns]:
    """Yield finite, non-zero vectors, scaled by a power of two so that squaring cannot overflow."""
    for batch in batches:
        values, offsets = flatten_list_array(batch["embedding"])
        non_empty = np.flatnonzero(np.diff(offsets))
        max_abs = np.zeros(len(batch))
        max_abs[non_empty] = np.maximum.reduceat(np.abs(values), offsets[non_empty])
        scaled = np.ldexp(
            values, -np.frexp(max_abs)[1][arrays.offsets_to_parent_indices(offsets)]
        )
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        vectors = Texts(scaled.view(np.uint8), offsets * scaled.itemsize).to_arrow()
        yield {
            "vec_id": batch["vec_id"].filter(is_valid),
            "vector": vectors.filter(is_valid),
        }


def _tune_lsh(
    vectors: DataFrame, min_cosine: float, recall: float
) -> CrossPolytopeHash:
    count, modal_byte_length = vectors.agg(
        F.count("*"), mode(length("vector"), True)
    ).first()
    return CrossPolytopeHash.tuned(
        count, (modal_byte_length or 8) // 8, min_cosine, recall
    )


def _compute_partial_links(
    vectors: DataFrame, family: CrossPolytopeHash, min_cosine: float
) -> DataFrame:
    """Return each vector's weighted link count and local component root per tile or clique."""
    schema = "table short, bucket long, vec_id long, at_home boolean"
    probes = materialize(map_batches(vectors, _visits, schema, family), "visits")
    has_pair = F.min("vec_id") < F.max(when(col("at_home"), col("vec_id")))
    candidate_buckets = (
        probes.groupBy("bucket").agg(has_pair.alias("has_pair")).filter("has_pair")
    )
    probes = materialize(
        join_aggregates(probes, candidate_buckets.select("bucket"), "bucket"),
        "shared-visits",
    )

    cliques = _find_cliques(probes, vectors, min_cosine)
    members = cliques.drop("weight")
    tiled = _with_tile_grid(probes, members).join(
        vectors.join(members, "vec_id", "left"), "vec_id"
    )
    tiled = tiled.select(
        "table", "bucket", "clique", *vectors.columns, inline(_assign_tiles())
    )
    sorted_tiles = tiled.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "vec_id"
    )
    schema = "node long, links long, root long"
    tile_links = map_batches(sorted_tiles, _compare, schema, family, min_cosine)

    clique_sizes = cliques.groupBy("clique").agg(F.sum("weight").alias("size"))
    clique_links = join_aggregates(cliques, clique_sizes, "clique").selectExpr(
        "vec_id", "size - weight", "clique"
    )
    return materialize(tile_links.union(clique_links), "vector-links")


def _find_cliques(
    probes: DataFrame, vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Assign vectors indexed in oversized buckets to cliques.

    A bucket's pivot is its indexed vector with the smallest id. Each vector joins the clique of
    the smallest such pivot within half the threshold angle, if there is one.
    """
    indexed = probes.filter("at_home")
    pivot = when(F.count("*") > _TILE_SIZE, F.min("vec_id")).alias("pivot")
    pairs = join_aggregates(
        indexed, indexed.groupBy("bucket").agg(pivot).dropna(), "bucket"
    )
    pairs = pairs.select("vec_id", "pivot").distinct().join(vectors, "vec_id")
    pairs = pairs.join(
        vectors.selectExpr("vec_id AS pivot", "vector AS centre"), "pivot"
    )
    min_pivot_cosine = math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    near_pivot = map_batches(
        pairs, _near_pivot, "vec_id long, weight long, pivot long", min_pivot_cosine
    )
    return materialize(
        near_pivot.groupBy("vec_id", "weight").agg(F.min("pivot").alias("clique")),
        "cliques",
    )


def _near_pivot(batches: Batches, min_cosine: float) -> Iterator[Columns]:
    for batch in _split_by_dimension(batches):
        vectors = _to_matrix(batch)
        pivots = _to_matrix(batch, "centre")
        norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(pivots, axis=1)
        near_pivot = batch.filter(np.vecdot(vectors, pivots) / norms >= min_cosine)
        yield dict(zip(near_pivot.column_names, near_pivot.columns))


def _with_tile_grid(probes: DataFrame, clique_members: DataFrame) -> DataFrame:
    """Add the dimensions (``rows``, ``columns``) of each bucket's tile grid.

    The leading rows and columns are reserved for the bucket's largest clique, its ``core``.
    """
    # The null-clique group counts all of a bucket's probes, so the max count is the bucket total.
    combined = probes.unionByName(
        probes.join(clique_members, "vec_id"), allowMissingColumns=True
    )
    clique_counts = combined.groupBy("bucket", "clique").agg(
        F.count("*").alias("visitors"), count_if("at_home").alias("residents")
    )
    largest_clique = F.max(
        when(isnotnull("clique"), struct("visitors", "clique", "residents"))
    )

    def count_blocks(count_col: str, axis: str) -> list[Column]:
        core_size = zeroifnull(largest_clique[count_col])
        core_blocks, other_blocks = (
            ceil(count / _TILE_SIZE)
            for count in (core_size, F.max(count_col) - core_size)
        )
        return [
            core_blocks.alias(f"core_{axis}"),
            (core_blocks + other_blocks).alias(axis),
        ]

    grids = clique_counts.groupBy("bucket").agg(
        largest_clique.clique.alias("core"),
        *count_blocks("visitors", "rows"),
        *count_blocks("residents", "columns"),
    )
    return join_aggregates(probes, grids, "bucket")


def _assign_tiles() -> Column:
    """Replicate each query across a row of tiles and each indexed vector down a column.

    ``seeks`` flags queries and ``waits`` flags indexed vectors. Tiles that would compare the core
    clique with itself are skipped.
    """
    in_core = expr("(clique = core) IS TRUE")
    num_columns = col("columns")

    def assign_block(axis: str) -> Column:
        core_blocks = col(f"core_{axis}")
        id_hash = xxhash64("vec_id")
        start = when(in_core, 0).otherwise(core_blocks)
        count = when(in_core, core_blocks)
        return start + pmod(
            id_hash, greatest(count.otherwise(col(axis) - core_blocks), lit(1))
        )

    def get_target_blocks(axis: str, condition: Column) -> Column:
        start = when(in_core, col(f"core_{axis}")).otherwise(0)
        end = col(axis)
        return when(condition & (start < end), sequence(start, end - 1)).otherwise(
            array()
        )

    row = assign_block("rows")
    column = assign_block("columns")
    row_tiles = transform(
        get_target_blocks("columns", lit(True)), lambda j: row * num_columns + j
    )
    column_tiles = transform(
        get_target_blocks("rows", col("at_home")), lambda i: i * num_columns + column
    )
    return transform(
        array_union(row_tiles, column_tiles),
        lambda tile: struct(
            tile.alias("tile"),
            (floor(tile / num_columns) == row).alias("seeks"),
            (col("at_home") & (tile % num_columns == column)).alias("waits"),
        ),
    )


def _visits(batches: Batches, family: CrossPolytopeHash) -> Iterator[Columns]:
    for batch in _split_by_dimension(batches):
        for table in range(family.tables):
            buckets = family.buckets(_to_matrix(batch), table)
            num_probes = buckets.shape[1]
            yield {
                "table": np.full(buckets.size, table),
                "bucket": buckets.ravel(),
                "vec_id": np.repeat(batch["vec_id"].to_numpy(), num_probes),
                "at_home": np.arange(buckets.size) % num_probes == 0,
            }


def _compare(
    batches: Batches, family: CrossPolytopeHash, min_cosine: float
) -> Iterator[Columns]:
    for batch, _ in rebatch_by_group(batches, _find_tile_starts):
        group_keys = (
            Texts.of(batch["vector"]).sizes * family.tables + batch["table"].to_numpy()
        )
        for rows in (batch.filter(group_keys == key) for key in np.unique(group_keys)):
            queries, neighbours = _find_similar_pairs(rows, min_cosine)
            queries, neighbours = _drop_previously_compared_pairs(
                rows, queries, neighbours, family
            )
            ids = rows["vec_id"].to_numpy()
            weights = rows["weight"].to_numpy()
            link_counts = np.zeros(len(rows), np.int64)
            np.add.at(link_counts, queries, weights[neighbours])
            np.add.at(link_counts, neighbours, weights[queries])
            roots = ids[find_component_roots(len(rows), queries, neighbours)]
            has_links = link_counts > 0
            yield {
                "node": ids[has_links],
                "links": link_counts[has_links],
                "root": roots[has_links],
            }


def _find_tile_starts(rows: pa.RecordBatch) -> np.ndarray:
    return np.unique(
        np.concatenate(
            [
                arrays.find_run_starts(rows[name].to_numpy())
                for name in _TILE_KEY_COLUMNS
            ]
        )
    )


def _find_similar_pairs(rows: pa.RecordBatch, min_cosine: float) -> np.ndarray:
    """Return the row indices of (query, indexed vector) pairs that meet ``min_cosine``.

    The indexed vector must come after the query. Pairs within the same clique are excluded.
    """
    vectors = _to_matrix(rows)
    norms = np.linalg.norm(vectors, axis=1)
    tile_starts = _find_tile_starts(rows)

    def split_by_tile(flag_col: str) -> list[np.ndarray]:
        row_indices = np.flatnonzero(rows[flag_col].to_numpy(zero_copy_only=False))
        return np.split(row_indices, np.searchsorted(row_indices, tile_starts))

    pairs = []
    for queries, indexed in zip(split_by_tile("seeks"), split_by_tile("waits")):
        cosines = vectors[queries] @ vectors[indexed].T
        cosines /= norms[queries, None] * norms[indexed]
        left, right = ((cosines >= min_cosine) & (queries[:, None] < indexed)).nonzero()
        pairs.append((queries[left], indexed[right]))
    pairs = np.hstack(pairs)
    same_clique = pc.equal(*(rows["clique"].take(side) for side in pairs)).fill_null(
        False
    )
    return pairs[:, ~same_clique.to_numpy(zero_copy_only=False)]


def _drop_previously_compared_pairs(
    rows: pa.RecordBatch,
    queries: np.ndarray,
    neighbours: np.ndarray,
    family: CrossPolytopeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that already collided in an earlier hash table."""
    vectors = _to_matrix(rows)
    for table in range(rows["table"][0].as_py()):
        if not len(queries):
            break
        is_paired = np.zeros(len(rows), bool)
        is_paired[queries] = is_paired[neighbours] = True
        buckets = family.buckets(vectors[is_paired], table)
        index_map = np.cumsum(is_paired) - 1
        for probe in buckets.T:
            no_collision = (
                probe[index_map[queries]] != buckets[index_map[neighbours], 0]
            )
            queries = queries[no_collision]
            neighbours = neighbours[no_collision]
    return queries, neighbours


def _split_by_dimension(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = Texts.of(batch["vector"]).sizes
        yield from (batch.filter(sizes == size) for size in np.unique(sizes))


def _to_matrix(rows: pa.RecordBatch, column: str = "vector") -> np.ndarray:
    return Texts.of(rows[column]).data.view(np.float64).reshape(len(rows), -1)

"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnull, lit, struct

from loanrisk.llm.batches import Batches, Columns, map_batches
from loanrisk.llm.tables import materialize

_BATCHES_PER_CONTRACTION = 50
_EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows mapping each node to the smallest id in its component.

    ``edges`` must be a materialized DataFrame with two id columns. Root nodes get no output row.

    Each iteration replaces an edge's smaller endpoint with that endpoint's smallest neighbour,
    repartitions by the larger endpoint, and contracts the edges within each task into stars. Edges
    are never partitioned by root, so a giant component does not cause skew.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, edges.count() // _EDGES_PER_TASK)

    def contract_to_stars(df: DataFrame) -> DataFrame:
        stars = map_batches(
            df.coalesce(num_partitions), _contract, "node long, root long"
        )
        return materialize(stars, "stars")

    stars = contract_to_stars(edges.toDF("node", "root"))
    while not (
        unconverged := materialize(
            _find_unconverged_nodes(stars).coalesce(num_partitions), "unsettled"
        )
    ).isEmpty():
        relinked = stars.join(unconverged, "root", "left")
        relinked = relinked.select("node", coalesce("parent", "root").alias("root"))
        stars = contract_to_stars(
            relinked.repartition("node").sortWithinPartitions("node")
        )
    return stars


def find_component_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of the ``count`` nodes of an in-memory graph."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the smallest root of each node that has several roots or is both child and root."""
    endpoints = array(
        struct(col("node").alias("root"), col("root").alias("parent")),
        struct("root", lit(None).cast("long").alias("parent")),
    )
    role_count = F.count("parent") + F.max(isnull("parent").cast("int"))
    nodes = stars.select(inline(endpoints)).groupBy("root")
    nodes = nodes.agg(F.min("parent").alias("parent"), role_count.alias("roles"))
    return nodes.filter("roles > 1").drop("roles")


def _contract(batches: Batches) -> Iterator[Columns]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.concat_batches(batch_group)
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
        yield {"node": nodes[roots != nodes], "root": roots[roots != nodes]}

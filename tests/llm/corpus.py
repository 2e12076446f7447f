"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ze lö né".split()
# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block",
    "component_id",
    "count",
    "ids",
    "label",
    "position",
    "root",
    "score",
    "shard",
    "spans",
    "start",
    "token",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "\x00\x00",
    "naïve 東京 🙂 text here",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of IDs, texts and ``CONFLICTING_COLUMNS`` in up to three partitions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Coalesce to at most three partitions and add the ``CONFLICTING_COLUMNS``."""
    return df.coalesce(3).withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def smallest_linked(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

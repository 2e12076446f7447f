"""Store a tokenized corpus as ORC files that training jobs can read in parallel or by document.

``<folder>/tokens`` holds one file per shard, in ascending ``doc_id`` order within and across the
files. ORC stores the token ids with its integer run-length encoding, in stripes that can be read
in parallel. Row indexes and Bloom filters on ``doc_id`` let a lookup skip all other rows.
``<folder>/manifest`` has one row per shard, with the total token count of the preceding shards.
It is written last, so its presence marks the output as complete.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    rebatch_by_size,
    map_batches,
    to_list_array,
)
from loanrisk.llm.tables import broadcast_if_small, releasing_shuffles, select_texts
from loanrisk.llm.tokenizer import BytePairTokenizer, pretokenize, gather_token_ids
from loanrisk.sources.filesystem import DirectoryPath, join

_TOKENS_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, first_id long, last_id long, n_documents long, n_tokens long, start long"
_ORC_OPTIONS = {
    "compression": "zstd",
    # This file version supports RLE v2, the more compact integer run-length encoding.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are whole documents, so a stripe fills up in far fewer rows than ORC expects.
    "orc.rows.between.memory.checks": "100",
}
_CHUNK_BYTES = 1 << 22
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


def write_token_files(
    documents: DataFrame,
    folder: DirectoryPath,
    tokenizer: BytePairTokenizer,
    end_id: int = 0,
    stripe_bytes: int = 1 << 24,
) -> None:
    """Tokenize each full text, append ``end_id`` and write to a folder with no existing output.

    A null or empty text encodes to just ``end_id``. Every row is written: null ``doc_id`` values
    sort first, and duplicate ids are ordered by text hash. Other columns are ignored. Empty input
    produces files with no rows.
    """
    spark = documents.sparkSession
    # The last sort key is only a salt that lets duplicate rows spread across shards.
    sorted_df = select_texts(documents).withColumn("origin", spark_partition_id())
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_df = sorted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    encoder = spark.sparkContext.broadcast(_CachingEncoder(tokenizer))
    tokens = map_batches(sorted_df, _encode_shard, _TOKENS_SCHEMA, encoder, end_id)
    writer = tokens.withColumn("shard", spark_partition_id()).write.options(
        **_ORC_OPTIONS
    )
    with releasing_shuffles(spark):
        writer.option("orc.stripe.size", stripe_bytes).orc(join(folder, "tokens"))

    shards = _read_tokens(spark, folder).groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards.withColumn("start", start).write.orc(join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: DirectoryPath, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

    The ``doc_ids`` filter, like any later filter on that column, is pushed down to the ORC
    metadata, so only row groups that may contain a match are read.
    """
    tokens = _read_tokens(spark, folder)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(*doc_ids))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).orc(join(folder, "manifest"))
    joined_df = tokens.join(
        broadcast_if_small(manifest.select("shard", "start")), "shard"
    )
    start = (col("start") + col("offset")).alias("start")
    return joined_df.select("doc_id", start, "n_tokens", "ids")


def _read_tokens(spark: SparkSession, folder: DirectoryPath) -> DataFrame:
    return spark.read.schema(f"{_TOKENS_SCHEMA}, shard int").orc(join(folder, "tokens"))


class _CachingEncoder:
    """A text encoder with a bounded, per-worker cache of token ids by word."""

    def __init__(self, tokenizer: BytePairTokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = pretokenize(texts)
        dict_encoded = words.to_arrow().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_word = list(map(self._known.get, unique_words))
        cache_misses = [index for index, ids in enumerate(ids_by_word) if ids is None]
        remaining_capacity = _MAX_CACHED_WORDS - len(self._known)
        for index, ids in zip(
            cache_misses,
            self._tokenizer.encode_words([unique_words[i] for i in cache_misses]),
        ):
            ids_by_word[index] = ids
            if (
                remaining_capacity
                and len(unique_words[index]) <= _MAX_CACHED_WORD_BYTES
            ):
                self._known[unique_words[index]] = ids
                remaining_capacity -= 1
        return gather_token_ids(
            pa.array(ids_by_word, pa.large_binary()), dict_encoded.indices, word_offsets
        )


def _encode_shard(
    batches: Batches, encoder: Broadcast, end_id: int
) -> Iterator[Columns]:
    tokens_written = 0
    for batch in rebatch_by_size(batches, _CHUNK_BYTES):
        ids, offsets = encoder.value.encode(Texts.of(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield {
            "doc_id": batch["doc_id"],
            "offset": tokens_written + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": to_list_array(ids, offsets),
        }
        tokens_written += len(ids)

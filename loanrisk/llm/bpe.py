"""BPE encoding via a sharded lookup table of distinct words, and decoding via a vocabulary join.

One row per word would shuffle several times the corpus size, and frequent words would skew a few
tasks. Instead, texts are pretokenized in *blocks* of a few megabytes. Each block is
dictionary-encoded: it stores its distinct words once, plus a dictionary index per word position.

1. Materialize the blocks, bucketed by block id.
2. Shuffle their words to the lookup table shards. Each shard caches its encodings, so a word is
   encoded only once across the corpus. A word is shuffled at most once per block.
3. Join the token ids back to the blocks, which are not shuffled, and gather them in word order.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat,
    get,
    greatest,
    ifnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    struct,
    transform,
)

from loanrisk.llm.arrays import sizes_to_offsets, pack, iter_runs, unpack
from loanrisk.llm.batches import (
    Batches,
    Columns,
    Texts,
    rebatch_by_size,
    map_batches,
    to_list_array,
    rebatch_by_group,
)
from loanrisk.llm.tables import (
    get_shuffle_partitions,
    materialize_bucketed,
    select_texts,
)
from loanrisk.llm.tokenizer import BytePairTokenizer, pretokenize, gather_token_ids
from loanrisk.llm.words import hash_ranges

_BLOCK_SCHEMA = "doc_ids array<long>, positions binary, words binary"
_STRIP_SIZE = 8


def encode(
    documents: DataFrame, tokenizer: BytePairTokenizer, block_bytes: int = 1 << 23
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the ``tokenizers`` library.

    No special tokens are added, and no truncation or padding is applied. Null or empty text yields
    an empty array. Rows with null or duplicate document ids are still encoded. Other columns are
    ignored, and empty input yields empty output. ``block_bytes`` does not affect the result.
    """
    spark = documents.sparkSession
    blocks = map_batches(
        select_texts(documents), _split_into_blocks, _BLOCK_SCHEMA, block_bytes
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = materialize_bucketed(blocks, "block", "word_blocks")
    shards = max(blocks.count(), 2 * get_shuffle_partitions(spark))

    sharded_words = map_batches(
        blocks.select("block", "words"),
        _by_shard,
        "shard int, block long, words binary",
        shards,
    )
    sharded_ids = map_batches(
        sharded_words.repartition("shard").sortWithinPartitions("shard"),
        _look_up_in_word_table,
        "shard int, block long, ids binary",
        spark.sparkContext.broadcast(tokenizer),
    )
    ids_by_block = sharded_ids.groupBy("block").agg(
        collect_list(struct("shard", "ids")).alias("ids")
    )
    joined = blocks.join(ids_by_block.hint("merge"), "block", "left")
    return map_batches(joined, _lay_out, "doc_id long, ids array<int>", shards)


def decode(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Token ids are joined to the vocabulary table, which is about the size of the tokenizer file.
    It is broadcast, so each document's pieces stay contiguous and ordered without a shuffle.

    Null and unknown ids are skipped, null arrays are treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Each row is decoded independently. Other columns are ignored.
    """
    pieces = tokenizer.pieces()
    vocab_table = pa.table(
        {"id": pa.array(pieces, pa.int32()), "piece": list(pieces.values())}
    )
    vocabulary = broadcast(encoded.sparkSession.createDataFrame(vocab_table))
    # Each row holds a strip (slice) of ids, joined once per id: extra rows cost more than joins.
    ids = col("ids")
    starts = sequence(lit(1), greatest(size(ids), lit(1)), lit(_STRIP_SIZE))
    strips = posexplode(
        transform(starts, lambda start: F.slice(ids, start, _STRIP_SIZE))
    )
    df = encoded.select(col("doc_id").cast("long"), ids.cast("array<int>"))
    df = df.select("doc_id", strips.alias("strip", "ids"))
    piece_cols = [f"piece_{index}" for index in range(_STRIP_SIZE)]
    for index, piece_col in enumerate(piece_cols):
        df = df.withColumn("id", get(ids, index))
        df = df.join(vocabulary.toDF("id", piece_col), "id", "left")
    strip_bytes = concat(
        *(ifnull(piece_col, lit(b"")) for piece_col in piece_cols)
    ).alias("pieces")
    decoded_strips = df.select("doc_id", "strip", "ids", strip_bytes)
    return map_batches(
        decoded_strips, _concatenate, "doc_id long, ids array<int>, text string"
    )


def _split_into_blocks(batches: Batches, block_bytes: int) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches, block_bytes):
        words, doc_offsets = pretokenize(Texts.of(batch["text"]))
        dict_encoded = words.to_arrow().dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        # Assign the smallest indices to the most frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(indices), kind="stable")
        remapped_indices = np.argsort(frequency_order).astype(np.int32)[indices]
        yield {
            "doc_ids": to_list_array(batch["doc_id"], np.array([0, len(batch)])),
            "positions": [pack(remapped_indices, doc_offsets)],
            "words": [_pack_values(dict_encoded.dictionary.take(frequency_order))],
        }


def _by_shard(batches: Batches, shards: int) -> Iterator[Columns]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            words = _unpack_values(packed.as_py())
            shard_ids = _assign_shards(words, shards)
            order = np.argsort(shard_ids, kind="stable")
            sorted_words = words.to_arrow().take(order)
            parts = {
                shard: _pack_values(sorted_words[span])
                for shard, span in iter_runs(shard_ids[order])
            }
            yield {
                "shard": [*parts],
                "block": [block_id] * len(parts),
                "words": [*parts.values()],
            }


def _look_up_in_word_table(batches: Batches, tokenizer: Broadcast) -> Iterator[Columns]:
    current_shard, cache = None, {}
    for batch in rebatch_by_size(batches, by="words"):
        packed_ids = []
        for shard, packed_words in zip(
            batch["shard"].to_pylist(), batch["words"].to_pylist()
        ):
            if shard != current_shard:
                current_shard, cache = shard, {}
            words = (
                _unpack_values(packed_words)
                .to_arrow()
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            uncached_words = [word for word in words if word not in cache]
            cache.update(
                zip(uncached_words, tokenizer.value.encode_words(uncached_words))
            )
            packed_ids.append(
                _pack_values(pa.array([cache[word] for word in words], pa.binary()))
            )
        yield {"shard": batch["shard"], "block": batch["block"], "ids": packed_ids}


def _lay_out(batches: Batches, shards: int) -> Iterator[Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            shard_results = sorted(
                block["ids"] or [], key=lambda result: result["shard"]
            )
            parts = [
                _unpack_values(result["ids"]).to_arrow() for result in shard_results
            ]
            ids_in_shard_order = pa.chunked_array(
                parts, pa.large_binary()
            ).combine_chunks()
            order = np.argsort(
                _assign_shards(_unpack_values(block["words"]), shards), kind="stable"
            )
            ids_by_word = ids_in_shard_order.take(np.argsort(order))
            ids_and_offsets = gather_token_ids(
                ids_by_word, *unpack(block["positions"], np.int32, np.int64)
            )
            yield {"doc_id": block["doc_ids"], "ids": to_list_array(*ids_and_offsets)}


def _concatenate(batches: Batches) -> Iterator[Columns]:
    def find_document_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["strip"].to_numpy() == 0)

    for batch, doc_offsets in rebatch_by_group(batches, find_document_starts):
        pieces = Texts.of(batch["pieces"])
        id_offsets = sizes_to_offsets(
            batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        texts = Texts(pieces.data, pieces.offsets[doc_offsets]).to_arrow().to_pylist()
        yield {
            "doc_id": batch["doc_id"].take(doc_offsets[:-1]),
            "ids": to_list_array(batch["ids"].flatten(), id_offsets[doc_offsets]),
            "text": [text.decode(errors="replace") for text in texts],
        }


def _assign_shards(words: Texts, shards: int) -> np.ndarray:
    return hash_ranges(words.data, words.offsets[:-1], words.sizes) % shards


def _pack_values(column: pa.Array) -> bytes:
    values = Texts.of(column)
    return pack(values.data, values.sizes.astype(np.int32))


def _unpack_values(packed: bytes) -> Texts:
    data, sizes = unpack(packed, np.uint8, np.int32)
    return Texts(data, sizes_to_offsets(sizes))

"""A single-hash Bloom filter that keeps rows out of a shuffle when their key cannot match."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from loanrisk.sources.scratch import materialize

BITMAP_WORDS = 2**20


def hash_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash each row's key columns into a single ``key_hash`` column."""
    return rows.select(xxhash64(*keys).alias("key_hash"))


def split_by_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against ``hash_keys`` output.

    The hashes are aggregated into a fixed-size bitmap, which is broadcast. False positives
    increase with the number of hashes, but there are no false negatives.
    """
    build_hash = col("key_hash")
    probe_hash = xxhash64(*keys)
    words = hashes.groupBy(_word_index(build_hash).alias("word")).agg(
        bit_or(_bit_mask(build_hash)).alias("bits")
    )
    bitmap = broadcast(materialize(words, "key-bitmap"))
    is_bit_set = (_word_index(probe_hash) == bitmap["word"]) & (
        _bit_mask(probe_hash).bitwiseAND(bitmap["bits"]) != 0
    )
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


def estimate_false_positive_rate(distinct_hash_count: int) -> float:
    """Estimate the share of non-matching keys that ``split_by_hashes`` returns as possible matches."""
    return 1 - math.exp(-distinct_hash_count / (64 * BITMAP_WORDS))


def _word_index(key_hash: Column) -> Column:
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )

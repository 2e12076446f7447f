"""Vectorized 64-bit hashing of words and word shingles for batches of texts."""

import string
from dataclasses import dataclass

import numpy as np
import xxhash

from loanrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    mix64,
    sizes_to_offsets,
    ranges,
)
from loanrisk.llm.batches import Texts

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class TokenizedTexts:
    """Word hashes and byte ranges for a batch of texts, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def tokenize_texts(texts: Texts, separators: str = string.whitespace) -> TokenizedTexts:
    """Split texts on ASCII ``separators`` and hash the words, lowercasing only A-Z."""
    normalization_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    normalized = np.frombuffer(
        texts.data.tobytes().translate(normalization_table), np.uint8
    )
    in_word = normalized != _SPACE
    continues_word = np.zeros(len(normalized) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = hash_ranges(normalized, starts, ends - starts)
    return TokenizedTexts(hashes, starts, ends, np.searchsorted(starts, texts.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of all bytes in each range."""
    blocks = sliding_uint64(data)
    prefixes = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    hashes = mix64(sizes.astype(np.uint64) * GOLDEN_RATIO_64 ^ prefixes)
    pending_indices = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending_indices] - offset
        block = (
            blocks[starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
        pending_indices = pending_indices[remaining_bytes > 8]
    for index in pending_indices:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] :][: sizes[index]])
    return hashes


def shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles within each text, and per-text offsets."""
    rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for position in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += hashes[position : position + len(rolling_hashes)]
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return mix64(rolling_hashes[ranges(offsets[:-1], counts)]), sizes_to_offsets(counts)

"""Passage features for the quality classifier, computed from the text alone."""

import string

import numpy as np

from loanrisk.llm import arrays
from loanrisk.llm.batches import Texts
from loanrisk.llm.words import TokenizedTexts, shingles, tokenize_texts

PASSAGE_WORDS = 48

# ASCII character classes. All other bytes share one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_LENGTH_BINS = 16
_WORD_BUCKETS = 64
_PHRASE_WORDS = 4
# Down-weight vocabulary features, which vary between texts for reasons unrelated to quality.
_VOCABULARY_WEIGHT = 0.1

FEATURE_COUNT = _NUM_CHARACTER_CLASSES**2 + _WORD_LENGTH_BINS + _WORD_BUCKETS + 4


def extract_passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words; a text without words
    is a single passage. Features are the square roots of these proportions: character class bigram,
    word length and hashed word frequencies; words that repeat the previous word or any earlier word
    in the passage; phrases seen earlier in the text; and length relative to a full passage.
    """
    words = tokenize_texts(texts)
    word_counts = np.diff(words.offsets)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    offsets = arrays.sizes_to_offsets(passage_counts)
    text_indices = arrays.offsets_to_parent_indices(offsets)
    num_passages = offsets[-1]
    ordinals = np.arange(num_passages) - offsets[text_indices]
    first_words = (
        words.offsets[text_indices]
        + ordinals * word_counts[text_indices] // passage_counts[text_indices]
    )
    first_bytes = texts.offsets[text_indices]
    first_bytes[ordinals > 0] = words.starts[first_words[ordinals > 0]]

    def compute_frequencies(
        values: np.ndarray, num_bins: int, starts: np.ndarray
    ) -> np.ndarray:
        sizes = np.diff(starts, append=len(values))
        flat_indices = np.repeat(np.arange(num_passages) * num_bins, sizes) + values
        counts = np.bincount(flat_indices, minlength=num_passages * num_bins).reshape(
            num_passages, num_bins
        )
        return counts / np.maximum(sizes, 1)[:, None]

    passage_offsets = np.append(first_words, len(words.hashes))
    lengths = np.minimum(words.ends - words.starts, _WORD_LENGTH_BINS)
    buckets = (words.hashes % _WORD_BUCKETS).view(np.int64)
    columns = [
        compute_frequencies(
            _encode_class_bigrams(texts), _NUM_CHARACTER_CLASSES**2, first_bytes
        ),
        compute_frequencies(lengths - 1, _WORD_LENGTH_BINS, first_words)
        * _VOCABULARY_WEIGHT,
        compute_frequencies(buckets, _WORD_BUCKETS, first_words) * _VOCABULARY_WEIGHT,
        compute_frequencies(_repeats_previous_word(words), 2, first_words)[:, 1:],
        compute_frequencies(
            _is_repeated_hash(words.hashes, passage_offsets), 2, first_words
        )[:, 1:],
        compute_frequencies(_starts_repeated_phrase(words), 2, first_words)[:, 1:],
        np.diff(passage_offsets)[:, None] / PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(columns, dtype=np.float32)), offsets


def _encode_class_bigrams(texts: Texts) -> np.ndarray:
    class_ids = np.frombuffer(texts.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8)
    previous = np.insert(class_ids, 0, 0)
    previous[texts.offsets] = _BYTE_TO_CLASS[ord("\n")]
    return previous[:-1] * _NUM_CHARACTER_CLASSES + class_ids


def _repeats_previous_word(words: TokenizedTexts) -> np.ndarray:
    previous = np.insert(words.hashes, 0, 0)
    previous[words.offsets] = 0
    return previous[:-1] == words.hashes


def _starts_repeated_phrase(words: TokenizedTexts) -> np.ndarray:
    phrases, offsets = shingles(words.hashes, words.offsets, _PHRASE_WORDS)
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[arrays.ranges(words.offsets[:-1], np.diff(offsets))] = (
        _is_repeated_hash(phrases, offsets)
    )
    return is_repeated


def _is_repeated_hash(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each hash occurs earlier in the same sequence."""
    bits = len(hashes).bit_length()
    salted = (
        hashes
        + arrays.offsets_to_parent_indices(offsets).view(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    keys = np.sort(salted >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[keys[1:][keys[1:] >> bits == keys[:-1] >> bits] & (1 << bits) - 1] = (
        True
    )
    return is_repeated

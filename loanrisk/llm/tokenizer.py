"""A byte-level BPE tokenizer, with pre-tokenization for encoding texts word by word."""

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from loanrisk.llm.arrays import sizes_to_offsets
from loanrisk.llm.batches import Texts

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Byte-level vocabularies map these bytes to themselves, and the others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTER_TO_BYTE = dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=0x100)
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_WORDS_PER_CALL = 1024


@dataclass(frozen=True)
class BytePairTokenizer:
    """A byte-level BPE tokenizer, defined in the JSON format of ``tokenizers``."""

    definition: str

    @classmethod
    def from_file(cls, path: str | os.PathLike | None = None) -> Self:
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``. Only the driver reads it.

        Raises ``ValueError`` if a word's token ids could depend on adjacent words.
        """
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        definition = Path(path).read_text(encoding="utf-8")
        if not _supports_per_word_encoding(json.loads(definition)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(definition)

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from each token id to its bytes."""
        vocabulary = self._library.get_vocab(with_added_tokens=False)
        added_tokens = self._library.get_added_tokens_decoder()
        return {
            **{
                i: p.translate(_CHARACTER_TO_BYTE).encode("latin-1")
                for p, i in vocabulary.items()
            },
            **{i: token.content.encode() for i, token in added_tokens.items()},
        }

    def encode_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        encoded = []
        for batch in batched(words, _WORDS_PER_CALL):
            boundaries = sizes_to_offsets(np.fromiter(map(len, batch), np.int64))
            (encoding,) = self._library.encode_batch_fast(
                [_group_words_into_phrases(b"".join(batch), boundaries)],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, np.int32)
            # Encoding is lossless, so cumulative token sizes line up with the word boundaries.
            splits = (
                4
                * np.searchsorted(sizes_to_offsets(self._piece_sizes[ids]), boundaries)
            ).tolist()
            packed_ids = ids.tobytes()
            encoded += [packed_ids[start:end] for start, end in zip(splits, splits[1:])]
        return encoded

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _piece_sizes(self) -> np.ndarray:
        pieces = self.pieces()
        return np.array(
            [len(pieces.get(token_id, b"")) for token_id in range(max(pieces) + 1)]
        )


def pretokenize(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Split texts losslessly, returning the words and the index of each text's first word.

    Splits occur only where the tokenizer's own regex always ends a match, in any Unicode version:
    before whitespace that follows non-whitespace, after a single newline, and between an ASCII
    letter and a period or comma.
    """
    data = np.pad(texts.data, 2, constant_values=ord(" "))
    before_previous = data[:-4]
    previous = data[1:-3]
    current = data[2:-2]
    following = data[3:-1]
    after_non_space = previous > ord(" ")
    for byte in _UNICODE_SPACE_BYTES:
        after_non_space &= before_previous != byte
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[:-1] = after_non_space & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[:-1] |= _is_letter(previous) & (
        (current == ord(".")) | (current == ord(","))
    )
    is_boundary[1:] |= after_non_space & (current == ord("\n")) & _is_letter(following)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Texts(texts.data, boundaries), np.searchsorted(boundaries, texts.offsets)


def gather_token_ids(
    ids_by_word: pa.Array, word_indices: np.ndarray | pa.Array, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``word_indices`` in ``ids_by_word`` and return the token ids and per-text offsets."""
    ids = Texts.of(ids_by_word.take(word_indices))
    return ids.data.view(np.int32), ids.offsets[word_offsets] // 4


def _group_words_into_phrases(joined: bytes, boundaries: np.ndarray) -> list[str]:
    """Merge words wherever the tokenizer would split them again, as fewer strings encode faster."""
    words, _ = pretokenize(Texts(np.frombuffer(joined, np.uint8), boundaries[[0, -1]]))
    splits = boundaries[~np.isin(boundaries, words.offsets[1:-1])].tolist()
    return [joined[start:end].decode() for start, end in zip(splits, splits[1:])]


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - ord("a") < 26


def _supports_per_word_encoding(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    contents = pa.array([token["content"] for token in added_tokens], pa.string())
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            chr(code) in model["vocab"]
            for code in (*_PRINTABLE_BYTES, *_CHARACTER_TO_BYTE)
        )
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
        and len(pretokenize(Texts.of(contents))[0].sizes) == len(added_tokens)
    )

"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Regex patterns with checksums detect the standard formats. A character-level tagger also scans the
full text and adds what they miss, such as obfuscated addresses, phone numbers without a country
code and mistyped card numbers. It never removes a pattern match. A predicted span is accepted if
it matches a known format or its mean character probability is at least ``MIN_CONFIDENCE``.
"""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanrisk.llm import arrays
from loanrisk.llm.batches import Texts, make_text_udf
from loanrisk.llm.pii_patterns import (
    PII_TYPES,
    Span,
    sort_spans,
    find_pattern_spans,
    find_plausible_spans,
    expand_to_word_boundaries,
)
from loanrisk.llm.tagger import CharacterTagger, encode_symbols

MIN_CONFIDENCE = 0.9

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, learned: boolean>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "learned": pa.bool_(),
        }
    )
)


def with_pii_spans(documents: DataFrame, tagger: CharacterTagger) -> DataFrame:
    """Add a ``spans`` column (``kind``, ``start``, ``end``, ``learned``) of the PII in ``text``.

    Offsets are in code points, and spans are sorted by start, then kind. Null or empty text has no
    spans, and long text is not truncated. Rows are processed independently, so null and duplicate
    ids have no effect. An existing ``spans`` column is replaced and all others are preserved.
    Empty input returns an empty DataFrame.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _detect_pii_spans(texts, tagger)], _ARROW_SPANS_TYPE
        )

    spans_udf = make_text_udf(documents.sparkSession, detect_spans, _SPANS_TYPE)
    return documents.withColumn("spans", spans_udf(col("text").cast("string")))


def mask_pii(documents: DataFrame, tagger: CharacterTagger) -> DataFrame:
    """Replace each span that ``with_pii_spans`` detects in ``text`` with a type placeholder.

    Overlapping spans are merged into one placeholder, such as ``<EMAIL>``. Null text stays null.
    """

    def mask_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(*result) for result in _detect_pii_spans(texts, tagger)],
            pa.string(),
        )

    mask_udf = make_text_udf(documents.sparkSession, mask_texts, "string")
    return documents.withColumn("text", mask_udf(col("text").cast("string")))


def _detect_pii_spans(
    column: pa.Array, tagger: CharacterTagger
) -> Iterator[tuple[str | None, list[Span]]]:
    symbols = encode_symbols(Texts.of(column))
    all_tags = tagger.tag(symbols)
    offsets = symbols.offsets.tolist()
    texts = column.to_pylist()
    accepted_by_row = [set() for _ in texts]
    candidates = []
    for row, (text, start, end) in enumerate(zip(texts, offsets, offsets[1:])):
        for kind, span_start, span_end in _tags_to_ranges(all_tags[start:end]):
            if plausible_spans := find_plausible_spans(
                text, span_start, span_end, kind
            ):
                accepted_by_row[row].update(plausible_spans)
            elif stripped := text[span_start:span_end].strip():
                span_start = text.index(stripped, span_start)
                span_start, span_end = expand_to_word_boundaries(
                    text, span_start, span_start + len(stripped)
                )
                # A plain word is never an address or number, even if an undertrained tagger is confident.
                if not text[span_start:span_end].isalpha():
                    candidates.append(
                        (row, Span(kind, span_start, span_end, learned=True))
                    )

    starts = np.array([offsets[row] + span.start for row, span in candidates], np.int64)
    ends = np.array([offsets[row] + span.end for row, span in candidates], np.int64)
    is_confident = tagger.confidences(symbols, starts, ends) >= MIN_CONFIDENCE
    for row, span in compress(candidates, is_confident):
        accepted_by_row[row].add(span)

    for text, tagger_spans in zip(texts, accepted_by_row):
        spans = find_pattern_spans(text or "")
        matched_positions = {
            pos for span in spans for pos in range(span.start, span.end)
        }
        spans += [
            span
            for span in tagger_spans
            if not matched_positions.issuperset(range(span.start, span.end))
        ]
        yield text, sort_spans(spans)


def _tags_to_ranges(tags: np.ndarray) -> Iterator[tuple[str, int, int]]:
    for is_tagged, run in arrays.iter_runs(tags > 0):
        if is_tagged:
            yield PII_TYPES[np.bincount(tags[run]).argmax() - 1], run.start, run.stop


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]]) if spans else text

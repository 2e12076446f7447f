"""Train the PII tagger on manually labelled spans or weak labels."""

import random
import re
import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from loanrisk.llm.batches import Batches, Columns, Texts, rebatch_by_size, map_batches
from loanrisk.llm.pii_patterns import PII_TYPES, Span, find_pattern_spans
from loanrisk.llm.tables import sample_by_id, select_texts
from loanrisk.llm.tagger import PADDING_SYMBOL, CharacterTagger, encode_symbols

# Templates for each PII type, with hard negatives under None. Placeholders: # is a digit, N is a
# number up to 255, W is a word from the document and H is eight hexadecimal digits.
PII_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.N@W#.W.org",
        "W_W@W.net",
        "W[at]W[dot]com",
        "W [at] W [dot] org",
        "W(at)W.de",
    ),
    "ip": ("N.N.N.N", "N[.]N[.]N[.]N"),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
    ),
    None: (
        "####",
        "#.#.",
        "##.##",
        "#,###",
        "####-##-##",
        "##:##",
        "HH",
        '"HHHHH"',
        "[W]",
        "(N)",
    ),
}

_LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)
# A long number may be a mistyped card number, so it must not become a negative example.
_LONG_NUMBER_PATTERN = re.compile(r"\b[0-9]{12,19}\b")
_SYNTHETIC_VALUES_PER_TEXT = 3
_TRAINING_WINDOW_SIZE = 72
_BACKGROUND_WINDOWS_PER_TEXT = 1


def generate_weak_labels(documents: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate training rows (``text``, ``spans``) from a bounded sample of unlabelled documents.

    Pattern matches are used directly as labels. Synthetic values from ``PII_TEMPLATES`` are inserted
    between words, so the tagger learns formats that the patterns miss in the context of this corpus.
    """
    return map_batches(
        sample_by_id(select_texts(documents), max_documents), _label, _LABELLED_SCHEMA
    )


def train_tagger(
    labelled_df: DataFrame, max_windows: int = 12_000, steps: int = 300, seed: int = 0
) -> CharacterTagger:
    """Fit a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Spark extracts windows around the spans and from background text. At most ``max_windows`` are
    sampled by hash and used for in-memory training. With empty input, the tagger detects nothing.
    """
    windows = map_batches(
        labelled_df.select("text", "spans"), _windows, "symbols binary, tags binary"
    )
    rows = windows.orderBy(xxhash64("symbols", "tags")).limit(max_windows).collect()
    symbols, tags = (
        np.frombuffer(b"".join(row[name] for row in rows), np.uint8).reshape(
            -1, _TRAINING_WINDOW_SIZE
        )
        for name in windows.columns
    )
    return CharacterTagger.fit(symbols, tags, len(PII_TYPES), steps, seed)


def _label(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        texts, spans = zip(
            *(_inject_synthetic_pii(text or "") for text in batch["text"].to_pylist())
        )
        yield {
            "text": texts,
            "spans": [[span[:3] for span in row_spans] for row_spans in spans],
        }


def _inject_synthetic_pii(text: str) -> tuple[str, list[Span]]:
    rng = random.Random(text)
    spans = [
        Span("card", *match.span()) for match in _LONG_NUMBER_PATTERN.finditer(text)
    ] + find_pattern_spans(text)
    words = [word for word in text.split() if word.isalpha() and len(word) < 20] or [
        "name"
    ]
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "W": lambda: rng.choice(words),
        "H": lambda: rng.randbytes(4).hex(),
    }
    for kind in rng.choices(list(PII_TEMPLATES), k=_SYNTHETIC_VALUES_PER_TEXT):
        value = "".join(
            generators[c]() if c in generators else c
            for c in rng.choice(PII_TEMPLATES[kind])
        )
        position = text.find(" ", rng.randint(0, len(text))) + 1
        if any(span.start < position < span.end for span in spans):
            continue
        inserted = value + rng.choice((" ", " ", ", ", ". "))
        text, shift = text[:position] + inserted + text[position:], len(inserted)
        spans = [
            (
                Span(span.kind, span.start + shift, span.end + shift)
                if span.start >= position
                else span
            )
            for span in spans
        ]
        if kind:
            spans.append(Span(kind, position, position + len(value)))
    return text, spans


def _windows(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_size(batches):
        texts = encode_symbols(Texts.of(batch["text"]))
        columns = {"symbols": [], "tags": []}
        for symbols, spans in zip(
            np.split(texts.data, texts.offsets[1:-1]), batch["spans"]
        ):
            spans, rng = spans.as_py() or [], random.Random(symbols.tobytes())
            tags = np.zeros_like(symbols)
            for span in spans:
                tags[span["start"] : span["end"]] = PII_TYPES.index(span["kind"]) + 1
            centres = [(span["start"] + span["end"]) // 2 for span in spans]
            centres += [
                rng.randint(0, len(symbols))
                for _ in range(_BACKGROUND_WINDOWS_PER_TEXT)
            ]
            # Non-PII numbers are the hardest negative examples.
            if len(
                non_pii_digits := np.flatnonzero((symbols == ord("0")) & (tags == 0))
            ):
                centres.append(rng.choice(non_pii_digits))
            for centre in centres:
                start = max(
                    centre
                    - rng.randint(
                        _TRAINING_WINDOW_SIZE // 4, _TRAINING_WINDOW_SIZE * 3 // 4
                    ),
                    0,
                )
                for name, values, pad_value in (
                    ("symbols", symbols, PADDING_SYMBOL),
                    ("tags", tags, 0),
                ):
                    window = values[start : start + _TRAINING_WINDOW_SIZE].tobytes()
                    columns[name].append(
                        window.ljust(_TRAINING_WINDOW_SIZE, bytes([pad_value]))
                    )
        yield columns

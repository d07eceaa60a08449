"""Detect credentials in text, including inside URL, Unicode, base64 and compressed layers. Requires no shuffle."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfward.llm.batches import chunked_udf, whole_text
from shelfward.llm.frames import wrap_in_struct
from shelfward.llm.layers import Layer, decode_layers

PLACEHOLDER = "[REDACTED]"
OPAQUE = "opaque"
# Decoded output per text is limited to BUDGET_BYTES plus BUDGET_FACTOR times the input size.
BUDGET_BYTES = 1 << 25
BUDGET_FACTOR = 16


class Detector(NamedTuple):
    """A detection rule that reports matches of ``pattern`` whose ``group`` is at least ``min_length`` bytes long."""

    kind: str
    pattern: bytes
    group: int = 0
    min_length: int = 1


DETECTORS = (
    Detector(
        "assign",
        rb"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Detector("access", rb"AKIA[A-Z0-9]+", min_length=18),
    Detector("hex", rb"[0-9a-f]{16,}"),
)


class Secret(NamedTuple):
    """A detected secret, with its span in code points (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: tuple[str, ...]


_SECRETS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encodings": pa.list_(pa.string()),
        }
    )
)


def scan_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    budget_bytes: int = BUDGET_BYTES,
) -> DataFrame:
    """Return ``(doc_id, secrets)`` for every row by applying ``find_secrets`` to its full text.

    Null or empty text has no secrets. Null and duplicate ids are passed through. Empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, detectors, budget_bytes) for text in texts.to_pylist()],
            _SECRETS,
        )

    return documents.select(
        "doc_id",
        chunked_udf(scan_batch, from_arrow_type(_SECRETS))(whole_text()).alias(
            "secrets"
        ),
    )


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    detectors: Sequence[Detector] = DETECTORS,
    budget_bytes: int = BUDGET_BYTES,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single ``placeholder``.

    Other columns, null texts and texts without secrets are unchanged.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for secret in find_secrets(text, detectors, budget_bytes):
            if secret.start >= cursor:
                parts += (text[cursor : secret.start], placeholder)
            cursor = max(cursor, secret.end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redact_udf = chunked_udf(
        lambda texts: pa.array(map(redact_text, texts.to_pylist()), pa.string()),
        "string",
    )
    wrapped_df = wrap_in_struct(documents, redacted=redact_udf(whole_text()))
    return wrapped_df.select(
        F.col("row").withField("text", F.coalesce("redacted", "row.text")).alias("row")
    ).select("row.*")


def find_secrets(
    text: str,
    detectors: Sequence[Detector] = DETECTORS,
    budget_bytes: int = BUDGET_BYTES,
) -> list[Secret]:
    """Find secrets in a text and all its decoded layers, sorted by start, detector and end.

    A secret in an inner layer is reported at the position of its encoded form. A span found in several layers
    is reported once, for the outermost. Content that exceeds the decoding budget, such as a decompression bomb,
    is reported in full with the kind ``opaque``, so unscanned content is always flagged.
    """
    raw_bytes = text.encode()
    matches = {}
    for layer in decode_layers(
        raw_bytes, budget_bytes + BUDGET_FACTOR * len(raw_bytes)
    ):
        for detector_idx, kind, (start, end) in _iter_matches(layer, detectors):
            matches.setdefault((start, detector_idx, end), (kind, layer.encodings))
    if not matches:
        return []
    char_offsets = np.flatnonzero(np.frombuffer(raw_bytes, np.uint8) & 0xC0 != 0x80)
    return [
        Secret(
            kind,
            int(char_offsets.searchsorted(start, "right")) - 1,
            int(char_offsets.searchsorted(end)),
            encodings,
        )
        for (start, _, end), (kind, encodings) in sorted(matches.items())
    ]


def _iter_matches(
    layer: Layer, detectors: Sequence[Detector]
) -> Iterator[tuple[int, str, tuple[int, int]]]:
    if layer.beyond_budget:
        yield len(detectors), OPAQUE, layer.origin(0, len(layer.data))
        return
    for detector_idx, detector in enumerate(detectors):
        for match in re.finditer(detector.pattern, layer.data):
            if len(match[detector.group]) >= detector.min_length:
                yield detector_idx, detector.kind, layer.origin(*match.span())

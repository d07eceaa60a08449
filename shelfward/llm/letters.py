"""Conversion of texts to arrays of lowercase letters, the only input the classifiers use."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfward.llm.batches import lengths_to_offsets

WORD_SEPARATOR = ord(" ")
BLOCK_SIZE = 1 << 18

# Matches up to the next whitespace or ASCII non-letter. Splitting there keeps words and combining marks intact.
_REST_OF_WORD = r"[^\s\x00-@\[-`{-\x7f]*"


class Letters(NamedTuple):
    """Normalized code points for a batch of texts.

    Text ``i`` is ``points[offsets[i]:offsets[i + 1]]``, with one separator before, between and after its words.
    """

    points: np.ndarray
    offsets: np.ndarray


class Block(NamedTuple):
    """The ``letters`` of the texts at indices ``rows``. The first ``repeated`` points overlap the previous block."""

    rows: np.ndarray
    letters: Letters
    repeated: int = 0


def iter_letter_blocks(texts: pa.Array, overlap: int = 1) -> Iterator[Block]:
    """Yield ``extract_letters`` output in blocks, batching short texts and splitting long ones at word boundaries.

    The classifiers need about 100 bytes of memory per letter, so they aggregate their results block by block.
    Consecutive blocks of a text share up to ``overlap`` code points, the last being the separator between them.
    """
    is_long = pc.binary_length(texts).to_numpy() > BLOCK_SIZE
    if not is_long.all():
        yield Block(np.flatnonzero(~is_long), extract_letters(texts.filter(~is_long)))
    for row in np.flatnonzero(is_long):
        prev_tail = np.zeros(0, np.uint32)
        for match in re.finditer(
            f"(?s).{{1,{BLOCK_SIZE}}}{_REST_OF_WORD}", texts[row].as_py()
        ):
            code_points = np.append(
                prev_tail[:-1], extract_letters(pa.array([match[0]])).points
            )
            yield Block(
                np.array([row]),
                Letters(code_points, np.array([0, len(code_points)])),
                len(prev_tail),
            )
            prev_tail = code_points[-overlap:]


def extract_letters(texts: pa.Array) -> Letters:
    """Extract lowercased letters and combining marks from non-null texts.

    Each run of other characters is collapsed into a single word separator.
    """
    padded = [f" {unicodedata.normalize('NFC', text)} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    starts = lengths_to_offsets([len(text) for text in padded])[:-1]

    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup_table[unique_code_points] = [
        _normalize_char(chr(code_point)) for code_point in unique_code_points
    ]
    code_points = lookup_table.take(code_points)

    keep_mask = code_points != WORD_SEPARATOR
    keep_mask[1:] |= code_points[:-1] != WORD_SEPARATOR
    keep_mask[starts] = True
    keep_indices = np.flatnonzero(keep_mask)
    return Letters(
        code_points.take(keep_indices),
        np.append(keep_indices.searchsorted(starts), len(keep_indices)),
    )


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_SEPARATOR
    )

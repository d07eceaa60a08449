"""Text fingerprints for substring deduplication: MinHash LSH bands of paragraphs and winnowing hashes of word spans."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

from shelfward.llm.batches import build_list_array, lengths_to_offsets, mix64

SKETCH_TYPE = """struct<
    paragraphs: array<struct<start: long, end: long, node: long, bands: array<long>>>,
    stretches: array<struct<start: long, end: long, anchor: long, digest: long>>>"""
RUNS_TYPE = "array<struct<start: long, digest: long>>"
SHINGLE_SETS_TYPE = "array<struct<node: long, payload: array<long>>>"

_COLUMN_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class Passages:
    """Splits, fingerprints and compares texts. Words are split on ASCII whitespace and lowercased.

    Paragraphs are delimited by ``separator``, which must be whitespace, and need at least ``min_words`` words
    to be compared. Two are near-duplicates if the Jaccard similarity of their shingles of ``shingle_words``
    words is at least ``threshold``. A pair exactly at the threshold shares an LSH band with probability
    ``recall``, and the probability increases with similarity.

    A run is an n-gram of ``min_words`` words. Its anchor is the minimum hash over its windows of
    ``window_words`` words, so identical runs have the same anchor regardless of position (Schleimer, Wilkerson
    and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). A stretch is a span of
    consecutive runs that share an anchor, about eight with the default settings.
    """

    min_words: int = 50
    window_words: int = 36
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    separator: str = "\n"

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and self.min_words / 2 <= self.window_words <= self.min_words
        ):
            raise ValueError(
                "shingles need from one to min_words words, and windows from half to all of that"
            )
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.separator.encode().isspace()
        ):
            raise ValueError(
                "threshold and recall must be probabilities, and the separator white space"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH ``(bands, rows)`` with the most rows per band that still meet ``recall``, minimizing false positives."""

        def required_bands(rows: int) -> int:
            miss_probability = 1 - self.threshold**rows
            return (
                math.ceil(math.log(1 - self.recall, miss_probability))
                if miss_probability
                else 1
            )

        rows = 1
        while (rows + 1) * required_bands(rows + 1) <= self.max_hashes:
            rows += 1
        return required_bands(rows), rows

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_TYPE`` for each text. Offsets are in words, and identical paragraphs share a ``node``."""
        spans = []
        node_ids = []
        signatures = []
        stretches = []
        for text in texts.to_pylist():
            words, paragraphs = self._words(text)
            spans.append(paragraphs)
            node_ids += (
                xxh3_64_intdigest(words[start:end]) for start, end in paragraphs
            )
            signatures += (
                self._signature(self._runs(words[a:b], self.shingle_words))
                for a, b in paragraphs
            )
            stretches.append(self._stretches(words))

        bands, rows = self.banding
        banded = np.array(signatures, np.uint64).reshape(-1, bands, rows)
        keys = (banded * self._multipliers[: bands * rows].reshape(bands, rows)).sum(
            axis=2
        )
        starts, ends = np.array([*chain(*spans)], np.int64).reshape(-1, 2).T
        paragraphs = pa.StructArray.from_arrays(
            [
                starts,
                ends,
                _to_int64(node_ids),
                build_list_array(_to_int64(keys.ravel()), [bands] * len(keys)),
            ],
            ["start", "end", "node", "bands"],
        )
        all_stretches = pa.StructArray.from_arrays(
            [*np.hstack(stretches)], ["start", "end", "anchor", "digest"]
        )
        return pa.StructArray.from_arrays(
            [
                build_list_array(paragraphs, [*map(len, spans)]),
                build_list_array(all_stretches, [arr.shape[1] for arr in stretches]),
            ],
            ["paragraphs", "stretches"],
        )

    def runs_within(self, texts: pa.Array, spans: pa.Array) -> pa.Array:
        """Return a ``RUNS_TYPE`` for each text, listing the runs contained in any of its ``(start, end)`` word spans."""
        starts, digests = [], []
        for text, text_spans in zip(texts, spans):
            runs = self._runs(self._words(text.as_py())[0], self.min_words)
            in_span = np.zeros(len(runs), bool)
            for start, end in zip(
                *(bounds.to_numpy() for bounds in text_spans.values.flatten())
            ):
                in_span[start : end - self.min_words + 1] = True
            starts.append(np.flatnonzero(in_span))
            digests.append(_to_int64(runs[in_span]))
        runs = pa.StructArray.from_arrays(
            [np.concat(starts), np.concat(digests)], ["start", "digest"]
        )
        return build_list_array(runs, [*map(len, starts)])

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return a ``SHINGLE_SETS_TYPE`` for each text, with the distinct 64-bit shingle hashes of each paragraph."""
        paragraph_counts, node_ids, sets = [], [], []
        for text in texts.to_pylist():
            words, paragraphs = self._words(text)
            paragraph_counts.append(len(paragraphs))
            node_ids += (
                xxh3_64_intdigest(words[start:end]) for start, end in paragraphs
            )
            sets += (
                _to_int64(np.unique(self._runs(words[start:end], self.shingle_words)))
                for start, end in paragraphs
            )
        columns = [_to_int64(node_ids), pa.array(sets, pa.list_(pa.int64()))]
        return build_list_array(
            pa.StructArray.from_arrays(columns, ["node", "payload"]), paragraph_counts
        )

    def similar(self, sets: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the shingle set pairs whose exact Jaccard similarity meets the threshold."""
        sizes = np.diff(sets.offsets.to_numpy())
        shingles = sets.flatten().dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(shingles) > 1
        shared = is_shared[shingles]
        rows = np.repeat(np.arange(len(sets)), sizes)[shared]
        columns = (is_shared.cumsum() - 1)[shingles[shared]]
        intersection_sizes = np.zeros((len(sets), len(sets)))
        num_shared = is_shared.sum()
        for batch_start in range(0, num_shared, _COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, num_shared - batch_start)),
                np.float32,
            )
            in_batch = (columns >= batch_start) & (
                columns < batch_start + _COLUMN_BATCH_SIZE
            )
            incidence[rows[in_batch], columns[in_batch] - batch_start] = 1
            intersection_sizes += incidence @ incidence.T
        return (
            intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)
            >= self.threshold
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        count = max(self.min_words, math.prod(self.banding))
        return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1

    def _words(self, text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
        """Return the word hashes and the spans of paragraphs with at least ``min_words`` words."""
        paragraphs = [
            part.split()
            for part in text.lower().encode().split(self.separator.encode())
        ]
        hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(paragraphs)), np.uint64
        )
        spans = pairwise(
            lengths_to_offsets([len(words) for words in paragraphs]).tolist()
        )
        return hashes, [
            (start, end) for start, end in spans if end - start >= self.min_words
        ]

    def _runs(self, words: np.ndarray, length: int) -> np.ndarray:
        return np.correlate(words, self._multipliers[:length])

    def _signature(self, shingles: np.ndarray) -> np.ndarray:
        multipliers = self._multipliers[: math.prod(self.banding), None]
        offsets = range(0, len(shingles), _COLUMN_BATCH_SIZE)
        return np.minimum.reduce(
            [
                (multipliers * shingles[i : i + _COLUMN_BATCH_SIZE]).min(axis=1)
                for i in offsets
            ]
        )

    def _stretches(self, words: np.ndarray) -> np.ndarray:
        """Return a four-row array with the start, end, anchor and content digest of each stretch."""
        if len(words) < self.min_words:
            return np.zeros((4, 0), np.int64)
        hashes = self._runs(words, self.window_words)
        max_offset = self.min_words - self.window_words
        min_indices = sliding_window_view(hashes, max_offset + 1).argmin(
            axis=1
        ) + np.arange(len(hashes) - max_offset)
        bounds = np.concat(
            [
                [0],
                np.flatnonzero(min_indices[1:] != min_indices[:-1]) + 1,
                [len(min_indices)],
            ]
        )
        first = bounds[:-1]
        anchor = min_indices[bounds[:-1]]
        last = bounds[1:] - 1 + max_offset
        # These three windows cover the stretch, so their hashes and distances identify its full content.
        distances = ((anchor - first) << 32 | (last - anchor)).view(np.uint64)
        digests = (
            mix64(mix64(hashes[first] + distances) + hashes[anchor]) + hashes[last]
        )
        return np.array(
            [
                first,
                last + self.window_words,
                _to_int64(hashes[anchor]),
                _to_int64(digests),
            ]
        )


def _to_int64(hashes: np.ndarray | list[int]) -> np.ndarray:
    return np.asarray(hashes, np.uint64).view(np.int64)

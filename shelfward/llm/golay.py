"""Locality-sensitive hashing of 64-bit fingerprints with the Golay code: similar fingerprints share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. A word and its one-bit neighbours decode to at most six distinct codewords, and two words within
distance 2 have a common neighbour and therefore a common codeword (Berkovich and
El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000).

Each fingerprint is split into three segments. The layouts below cover every distribution of the allowed bit
differences across them. Each layout combines the keys of several segments to reduce false positives.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

from shelfward.llm.batches import mix64

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0xC75
_WORD_BITS, _CHECK_BITS = 23, 11
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Layouts by maximum Hamming distance. Each gives the bit differences tolerated per segment; None means unlimited.
# At distance 3, either one segment matches exactly and the next differs by at most two bits, or each differs by one.
_LAYOUTS = {
    2: ((0, 1, None), (None, 0, 1), (1, None, 0)),
    3: ((0, 2, None), (None, 0, 2), (2, None, 0), (1, 1, 1)),
    5: ((2, 2, None), (None, 2, 2), (2, None, 2)),
}


class GolayKeys:
    """Generates bucket keys such that fingerprints within Hamming distance ``max_distance`` share at least one."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= max(_LAYOUTS):
            raise ValueError(f"the distance must be between 0 and {max(_LAYOUTS)} bits")
        self._layouts = _LAYOUTS[
            min(distance for distance in _LAYOUTS if distance >= max_distance)
        ]
        error_positions = (
            bits
            for count in range(4)
            for bits in combinations(range(_WORD_BITS), count)
        )
        error_patterns = np.array(
            [sum(1 << bit for bit in bits) for bits in error_positions]
        )
        self._checks = _remainders(
            np.arange(1 << (_WORD_BITS - _CHECK_BITS)) << _CHECK_BITS
        )
        self._errors = error_patterns[np.argsort(_remainders(error_patterns))]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each 23-bit word."""
        syndromes = self._checks[words >> _CHECK_BITS] ^ (
            words & ((1 << _CHECK_BITS) - 1)
        )
        return (words ^ self._errors[syndromes]) >> _CHECK_BITS

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all keys for the signed 64-bit fingerprints as parallel ``(keys, fingerprints)`` arrays."""
        all_keys, source_fingerprints = [], []
        for layout_id, layout in enumerate(self._layouts):
            row_indices = np.arange(len(fingerprints))
            keys = np.full(len(fingerprints), layout_id)
            for (offset, width), tolerance in zip(_SEGMENTS, layout):
                if tolerance is not None:
                    candidates, valid_mask = self._segment_keys(
                        (fingerprints >> offset) & ((1 << width) - 1), width, tolerance
                    )
                    key_indices, candidate_indices = np.nonzero(valid_mask[row_indices])
                    row_indices = row_indices[key_indices]
                    keys = (
                        mix64(keys[key_indices].view(np.uint64)).view(np.int64)
                        + candidates[row_indices, candidate_indices]
                    )
            all_keys.append(keys)
            source_fingerprints.append(fingerprints[row_indices])
        return np.concatenate(all_keys), np.concatenate(source_fingerprints)

    def _segment_keys(
        self, segments: np.ndarray, width: int, tolerance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return one row of candidate keys per segment, and a mask of the valid candidates."""
        if tolerance == 0:
            return segments[:, None], np.ones((len(segments), 1), bool)
        codewords = np.sort(
            self.decode(segments[:, None] ^ np.append(0, 1 << np.arange(width)))
        )
        valid_mask = np.diff(codewords, prepend=-1) > 0
        if tolerance == 1:
            # One-bit neighbours each have the other's codeword as a candidate, so the smaller of the two is enough.
            valid_mask &= codewords <= self.decode(segments)[:, None]
        return codewords, valid_mask


def _remainders(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (_GENERATOR << (bit - _CHECK_BITS))
    return words

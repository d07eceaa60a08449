"""Byte-level transducer for SentencePiece normalisation rules, such as NFKC or case folding."""

from __future__ import annotations

import numpy as np


class CharacterMap:
    """Normalises text from left to right by applying the longest matching rule.

    A model stores its rules as a double-array trie, followed by null-terminated replacement strings.
    The arc for a byte is at index ``state ^ byte`` and is valid only if its label equals that byte.
    """

    def __init__(self, precompiled_charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4:trie_end], "<u4").astype(np.int64)
        labels = units & 0x800000FF
        is_final = (units & 0x100) > 0
        targets = np.arange(len(units)) ^ (
            (units >> 10) << np.where(units & 0x200, 8, 0)
        )
        self._arcs = list(zip(labels.tolist(), targets.tolist(), is_final.tolist()))
        self._root = int(targets[0])
        self._replacements = precompiled_charsmap[trie_end:]
        self._replacement_starts = (units & 0x7FFFFFFF).tolist()

        # Prefilter on two-byte prefixes, so the trie is traversed only at the few offsets where a rule could match.
        self._may_begin = np.zeros((256, 256), bool)
        all_bytes = np.arange(256)
        for byte in np.flatnonzero(labels[self._root ^ all_bytes] == all_bytes):
            arc = self._root ^ byte
            self._may_begin[byte] = is_final[arc] | (
                labels[targets[arc] ^ all_bytes] == all_bytes
            )

    def __call__(self, text: str) -> str:
        data = text.encode()
        padded = np.frombuffer(data + b"\0", np.uint8)
        output, consumed = bytearray(), 0
        for start in map(int, np.flatnonzero(self._may_begin[padded[:-1], padded[1:]])):
            if start >= consumed and (rule := self._longest_rule(data, start)):
                end, replacement = rule
                output += data[consumed:start] + replacement
                consumed = end
        return (output + data[consumed:]).decode()

    def _longest_rule(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement of the longest rule matching at ``start``, or None."""
        state, rule = self._root, None
        for pos in range(start, len(data)):
            label, state, is_final = self._arcs[state ^ data[pos]]
            if label != data[pos]:
                break
            if is_final:
                offset = self._replacement_starts[state]
                rule = (
                    pos + 1,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rule

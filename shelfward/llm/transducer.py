"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are composed. The normaliser rewrites characters and spaces. The lexicon is a trie that reads
the characters of a piece, emits its id and returns to its root, with a byte-fallback arc for out-of-vocabulary
characters. The grammar assigns each piece a weight given the previous piece. A text is encoded as its
shortest path in the tropical semiring, that is, the path with the minimum sum of weights.

For a unigram model, a piece's weight is its negated score. The scores of a BPE model are merge ranks, so their
sum is meaningless. However, a sequence is the BPE tokenization if and only if every adjacent pair is the BPE
tokenization of its own characters (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA",
2024). Such pairs get weight zero and all others infinity, so the only finite path is the BPE tokenization.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from math import inf
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfward.llm.batches import build_list_array, lengths_to_offsets
from shelfward.llm.character_map import CharacterMap
from shelfward.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Piece,
    PieceModel,
)
from shelfward.llm.tokens import WordTokenCache

_MAX_GRAMMAR_ARCS = 1 << 18
_WORD_SORT_BATCH_SIZE = 1 << 16
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """A transducer that encodes non-null texts as lists of token ids."""

    def __init__(self, model_bytes: bytes) -> None:
        self._model = model = PieceModel.parse(model_bytes)
        self._rewritten = (
            CharacterMap(model.character_map) if model.character_map else str
        )
        normal_pieces = [
            (piece_id, piece)
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == NORMAL
        ]
        self._ids = {
            _surface_form(piece): piece_id for piece_id, piece in normal_pieces
        }
        self._scores = {_surface_form(piece): piece.score for _, piece in normal_pieces}
        self._byte_ids = {
            _parse_byte_piece(piece): piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.kind == BYTE
        }
        # Trie of reversed pieces. A state maps a character to the next state, and None to the piece read so far.
        self._root: dict = {}
        for piece in self._ids:
            state = self._root
            for character in reversed(piece):
                state = state.setdefault(character, {})
            state[None] = piece
        for character, state in self._root.items():
            state.setdefault(None, character)
        # SentencePiece gives an out-of-vocabulary character the minimum piece score minus 10.
        self._fallback_score = min(self._scores.values(), default=0) - 10
        # The grammar has an arc for every pair of pieces, so arc weights are computed lazily and cached.
        self._weight = lru_cache(_MAX_GRAMMAR_ARCS)(
            self._bpe_weight if model.model_type == BPE else self._unigram_weight
        )
        self._memo = WordTokenCache(
            self._encode_words, words_per_call=_WORD_SORT_BATCH_SIZE
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._memo(_words(self._normalised(texts)))

    def shortest_paths(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Yield the token ids on the shortest path through each word's lattice, whose states are character positions.

        The best path to a position depends only on the prefix before it, so sorted words share most of the work.
        """
        root, weight = self._root, self._weight
        previous_word = ""
        distances = [0.0]
        backpointers = [""]
        for word in words:
            prefix_length = len(commonprefix((previous_word, word)))
            del distances[prefix_length + 1 :], backpointers[prefix_length + 1 :]
            for start in range(prefix_length, len(word)):
                state = root.get(word[start]) or {None: word[start]}
                best_distance = inf
                best_piece = ""
                # Weights are non-negative, so stop early at a distance of zero.
                while state and best_distance:
                    if piece := state.get(None):
                        distance = distances[start] + weight(backpointers[start], piece)
                        if distance < best_distance:
                            best_distance, best_piece = distance, piece
                    state = start and state.get(word[start - 1])
                    start -= 1
                distances.append(best_distance)
                backpointers.append(best_piece)
            yield self._output(backpointers)
            previous_word = word

    def _output(self, backpointers: list[str]) -> list[int]:
        ids, end = [], len(backpointers) - 1
        while piece := backpointers[end]:
            ids += (
                [self._ids[piece]]
                if piece in self._ids
                else map(self._byte_ids.get, reversed(piece.encode()))
            )
            end -= len(piece)
        return ids[::-1]

    def _normalised(self, texts: pa.Array) -> list[bytes]:
        prefix = " " * self._model.dummy_prefix
        normalised = []
        for original in texts.to_pylist():
            text = self._rewritten(original)
            if self._model.squeeze_spaces:
                text = (prefix + re.sub(" +", " ", text.lstrip(" "))).rstrip(
                    " " + SPACE_MARK
                )
            elif original:
                text = prefix + text
            normalised.append(text.replace(SPACE_MARK, " ").encode())
        return normalised

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        sort_order = sorted(range(len(words)), key=words.__getitem__)
        paths = list(self.shortest_paths(map(words.__getitem__, sort_order)))
        return build_list_array(
            np.fromiter(chain(*paths), np.int32), [*map(len, paths)]
        ).take(np.argsort(sort_order))

    def _unigram_weight(self, previous_piece: str, piece: str) -> float:
        return -self._scores.get(piece, self._fallback_score)

    def _bpe_weight(self, previous_piece: str, piece: str) -> float:
        symbols = list(previous_piece + piece)
        while True:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=-inf)
            if best_score == -inf:
                return (
                    0.0
                    if symbols
                    == ([previous_piece, piece] if previous_piece else [piece])
                    else inf
                )
            merge_index = scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


class Decoder:
    """The inverse transducer, from lists of token ids to texts. Each id has one arc, so there is only one path."""

    def __init__(self, model_bytes: bytes) -> None:
        model = PieceModel.parse(model_bytes)

        def piece_to_bytes(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([_parse_byte_piece(piece)])
            return {
                NORMAL: _surface_form(piece).encode(),
                UNKNOWN: model.unknown_surface,
            }.get(piece.kind, b"")

        # At the start of a text, a piece emits its initial form, which omits the space that the normaliser added.
        has_prefix = model.dummy_prefix or model.squeeze_spaces
        default_forms = [piece_to_bytes(piece) for piece in model.pieces]
        initial_forms = [
            piece_to_bytes(piece)[has_prefix and piece.text.startswith(SPACE_MARK) :]
            for piece in model.pieces
        ]
        self._surfaces = pa.array(default_forms + initial_forms, pa.binary())
        self._begins_text = np.array(
            [*map(bool, initial_forms if model.squeeze_spaces else default_forms)]
        )
        self._kinds = np.array([piece.kind for piece in model.pieces])

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)),
            ids,
            np.argmax(self._kinds == UNKNOWN),
        )
        offsets = lengths_to_offsets(lengths)
        cumulative_nonempty = lengths_to_offsets(self._begins_text[ids])
        is_initial = cumulative_nonempty[:-1] == np.repeat(
            cumulative_nonempty[offsets[:-1]], lengths
        )
        surfaces = self._surfaces.take(ids + is_initial * len(self._kinds))
        # A control piece emits nothing, but the bytes on either side of it must not combine into one character.
        boundaries = np.union1d(offsets, np.flatnonzero(self._kinds[ids] == CONTROL))
        segments = [
            *map(
                _decode_utf8,
                pc.binary_join(
                    build_list_array(surfaces, np.diff(boundaries)), b""
                ).to_pylist(),
            )
        ]
        texts = [
            "".join(segments[start:end])
            for start, end in pairwise(boundaries.searchsorted(offsets))
        ]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )


def _words(texts: list[bytes]) -> pa.ListArray:
    """Split texts before each run of spaces. No piece spans such a boundary, so words can be encoded independently."""
    data = b"".join(texts)
    offsets = lengths_to_offsets([*map(len, texts)])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return build_list_array(words, np.diff(boundaries.searchsorted(offsets)))


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _surface_form(piece: Piece) -> str:
    return piece.text.replace(SPACE_MARK, " ")


def _parse_byte_piece(piece: Piece) -> int:
    return int(piece.text.strip("<>"), 16)

"""Full-text tokenization with per-word caching of token ids."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfward.errors import InputError
from shelfward.llm.batches import build_list_array

# The word cache is scanned once per chunk, so larger chunks amortize that cost.
CHUNK_BYTES = 1 << 22
WORD_CACHE_SIZE = 1 << 19
MAX_VOCABULARY_BYTES = 1 << 26


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise InputError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file and check that it is small enough to broadcast. Executors do not need the file."""
    try:
        with open(path, "rb") as file:
            content = file.read(MAX_VOCABULARY_BYTES + 1)
    except OSError as error:
        raise InputError(
            f"cannot read the tokenizer {path}: {error.strerror}"
        ) from error
    if len(content) > MAX_VOCABULARY_BYTES:
        raise InputError(
            f"the tokenizer {path} has more than {MAX_VOCABULARY_BYTES} bytes"
        )
    return content


class WordTokenCache:
    """Maps lists of words to lists of token ids, calling ``encode`` only on cache misses.

    Caches the first ``capacity`` distinct words, which in practice include the frequent ones.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        capacity: int = WORD_CACHE_SIZE,
        words_per_call: int = 256,
    ) -> None:
        self._encode = encode
        self._capacity = capacity
        self._step = words_per_call
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, word_lists: pa.ListArray) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.flatten().cast(pa.string())]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:]
        batches = (
            new_words[start : start + self._step].to_pylist()
            for start in range(0, len(new_words), self._step)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        self._words, self._ids = (
            dict_encoded.dictionary[: self._capacity],
            ids[: self._capacity],
        )
        ids_per_word = ids.take(dict_encoded.indices[num_cached:])
        word_offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )


class TextEncoder:
    """Encodes non-null texts to token ids using a ``tokenizers`` definition, without adding special tokens.

    ``by_word`` is several times faster, but is correct only for a tokenizer that drops whitespace and encodes
    each word independently.
    """

    def __init__(self, definition: bytes, by_word: bool) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordTokenCache(self._word_ids) if by_word else None

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._memo:
            return self._memo(pc.ascii_split_whitespace(texts))
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return build_list_array(np.fromiter(chain(*ids), np.int32), [*map(len, ids)])

    def _word_ids(self, words: list[str]) -> pa.ListArray:
        # Encoding one joined string and splitting by offset is twice as fast as passing a list of words.
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in words])
        word_indices = word_ends.searchsorted(
            [start for start, _ in encoding.offsets], "right"
        )
        return build_list_array(
            np.array(encoding.ids, np.int32),
            np.bincount(word_indices, minlength=len(words)),
        )

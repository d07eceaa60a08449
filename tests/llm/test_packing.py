"""Tests for token splitting against the reference tokenizer, and bin packing against exhaustive search."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfward.errors import InputError
from shelfward.llm import plans
from shelfward.llm.packing import (
    assemble_sequences,
    minimum_slack_bins,
    pack_pieces,
    tokenize_and_split,
)
from shelfward.llm.tokens import (
    TextEncoder,
    WordTokenCache,
    read_vocabulary,
    vocabulary_file,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_data_folder, sort_rows, collect_sorted_rows, table

FRAGMENTS = ["It", "'s", "ΟΔΟΣ", "İ", "e", "\u0301", " ", "\n", "\xa0", "\x1c", "\x0b"]
FRAGMENTS += ["42", "?!", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def word_file():
    return vocabulary_file(plans.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def encoders(word_file):
    return [
        TextEncoder(read_vocabulary(word_file), by_word) for by_word in (True, False)
    ]


def expected_pieces(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def get_validated_sequence_lengths(packed_pieces):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_pieces, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*pieces)
        assert offsets == (0, *accumulate(lengths[:-1]))
    return [sum(pieces[-1]) for pieces in sequences.values()]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    per_word_ids, full_text_ids = (
        encode(pa.array(texts)).to_pylist() for encode in encoders
    )
    assert per_word_ids == full_text_ids


def test_full_cache_keeps_existing_entries_and_reencodes_misses():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words)
        return pa.array([[*word.encode()] for word in words], pa.list_(pa.int32()))

    cache = WordTokenCache(encode, capacity=1)
    for _ in range(2):
        assert cache(pa.array([["a", "bc", "a"], []])).to_pylist() == [
            [97, 98, 99, 97],
            [],
        ]
    assert encoded_words == ["a", "bc", "bc"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=25))
def test_each_bin_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for contents, repeats in minimum_slack_bins(Counter(lengths), 30):
        for _ in range(repeats):
            *other_lengths, longest = sorted(remaining.elements())
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length for total in subset_sums if total + length <= 30
                }
            assert contents <= remaining and sum(contents.elements()) == max(
                subset_sums
            )
            remaining -= contents
    assert not remaining


def test_packing_plan_stays_small_for_large_corpus():
    counts = {length: 10**12 // length + length**2 for length in range(1, 513)}
    bins = list(minimum_slack_bins(counts, 512))
    assert len(bins) < 2000
    assert (
        sum(repeats for _, repeats in bins)
        < 1.0001 * sum(map(math.prod, counts.items())) / 512
    )


def test_finds_optimal_packing_that_best_fit_misses(spark, as_if_large):
    # Best fit would put a 5 and a 4, or two 4s, together and so need more than a thousand sequences.
    pieces_df = table(
        spark,
        "length int, rank string, offset string",
        [(n, "x", "old") for n in (5, 4, 4, 3, 2, 2)] * 500,
    )
    packed_df = pack_pieces(pieces_df, capacity=10)
    assert get_validated_sequence_lengths(packed_df) == [10] * 1000
    assert packed_df.columns == ["length", "rank", "sequence_id", "offset"]


def test_rejects_invalid_piece_lengths_and_missing_tokenizer(spark):
    with pytest.raises(InputError, match="3 pieces"):
        pack_pieces(
            table(spark, "length int", [(None,), (0,), (11,), (10,)]), capacity=10
        )
    with pytest.raises(InputError, match="cannot read the tokenizer"):
        tokenize_and_split(make_documents_df(spark, []), vocabulary_file("absent.json"))


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b"),
        *2 * [(3, "same")],
        (4, " the" * 63),
        (5, " the" * 64),
    ]
    rows.append((6, generate_text(1, 30_000)))
    tokenizer_file = vocabulary_file("byte_bpe_50k.json")
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), tokenizer_file, capacity=64),
        capacity=64,
    )
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected_pieces(tokenizer_file, rows, 64))
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert (
            sequences[sequence_id][4 * offset :].startswith(ids)
            and len(sequences[sequence_id]) <= 4 * 64
        )
    assert (
        pack_pieces(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_file)
        ).count()
        == 0
    )


def test_packed_sequences_fits_all_tokens_into_fewest_sequences(spark, word_file):
    data_dir = get_data_folder("sf0.01")
    rows = collect_sorted_rows(
        pq.read_table(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    packed_table = plans.packed_sequences(spark, data_dir).toArrow()
    expected = sort_rows(
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(word_file, rows, 4096)
    )
    assert (
        collect_sorted_rows(
            packed_table, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    lengths = get_validated_sequence_lengths(packed_table)
    assert max(lengths) == 4096 and len(lengths) == math.ceil(sum(lengths) / 4096)

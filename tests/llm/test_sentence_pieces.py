"""Tests that compare the transducer with the SentencePiece library."""

import struct
import unicodedata
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shelfward.errors import InputError
from shelfward.llm import plans
from shelfward.llm.character_map import CharacterMap
from shelfward.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from shelfward.llm.sentence_pieces import SentencePieces, encode_documents
from shelfward.llm.tokens import read_vocabulary, vocabulary_file
from shelfward.llm.transducer import Decoder, Encoder
from tests.llm.support import make_documents_df, generate_text
from tests.support import (
    get_data_folder,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    table,
)

FRAGMENTS = [
    "a",
    "b",
    "ab",
    "c",
    "the",
    "tion",
    " ",
    "   ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    "\0",
    "====",
    "日本",
    "🫠",
    "<s>",
]
FRAGMENTS += [
    "ﬁ",
    "Ａ",
    "㍿",
    "e",
    "\u0301",
    "\u0323",
    "\u00a8",
    "\u00a0",
    "\u200b",
    "\x01",
    "ｶﾞ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=15).map(
        "".join
    ),
    min_size=1,
)


def build_unigram_model(byte_fallback=True):
    """Build a serialized unigram model that collapses repeated spaces and has no ties in path cost."""

    def encode_field(field_number, payload):
        return bytes([8 * field_number + 2, len(payload)]) + payload

    rng = Random(1)
    pieces = [
        ("<unk>", UNKNOWN),
        ("<s>", CONTROL),
        *((f"<0x{byte:02X}>", BYTE) for byte in range(256)),
    ]
    pieces += [
        (text, NORMAL)
        for text in (
            "▁",
            "a",
            "b",
            "t",
            "ab",
            "▁a",
            "▁ab",
            "bc",
            "abc",
            "the",
            "he",
            "▁t",
        )
    ]
    entries = (
        encode_field(1, text.encode())
        + struct.pack("<BfBB", 0x15, -rng.uniform(1, 9), 0x18, piece_type)
        for text, piece_type in pieces
    )
    return b"".join(encode_field(1, entry) for entry in entries) + encode_field(
        2, bytes([0x98, 0x02, byte_fallback])
    )


def build_normaliser_spec(rules, marks_spaces, squeezes_spaces):
    """Serialize a built-in SentencePiece normalization rule set so it can be appended to a model file."""
    whitespace_options = bytes(
        [0x1A, 6, 0x18, marks_spaces, 0x20, squeezes_spaces, 0x28, marks_spaces]
    )
    return (
        SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
        + whitespace_options
    )


@pytest.fixture(scope="module")
def model_file():
    return vocabulary_file(plans.PIECE_MODEL)


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "bpe nmt_nfkc", "unigram nfkc_cf"]
)
def machines(request, model_file):
    model_type, *rules = request.param.split()
    model_proto = (
        read_vocabulary(model_file) if model_type == "bpe" else build_unigram_model()
    )
    if rules:
        model_proto += build_normaliser_spec(
            *rules, marks_spaces=True, squeezes_spaces=model_type == "unigram"
        )
    return (
        Encoder(model_proto),
        Decoder(model_proto),
        SentencePieceProcessor(model_proto=model_proto),
    )


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(machines, texts):
    encode, decode, reference = machines
    ids = encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert decode(ids).to_pylist() == [
        reference.decode(sequence) for sequence in ids.to_pylist()
    ]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nfkc_cf"])
def test_normalization_matches_sentencepiece_for_all_characters(rules):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    normalize = CharacterMap(
        PieceModel.parse(
            build_unigram_model() + build_normaliser_spec(rules, True, True)
        ).character_map
    )
    reference = SentencePieceNormalizer(
        model_proto=build_normaliser_spec(
            rules, marks_spaces=False, squeezes_spaces=False
        )
    )
    for variant in (text, unicodedata.normalize("NFD", text)):
        assert [*normalize(variant)] == [*reference.normalize(variant)]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_file):
    rng = Random(1)
    reference = SentencePieceProcessor(model_file=model_file)
    sequences = [
        [rng.randrange(rng.choice([3, 259, 400, 32_000])) for _ in range(i % 7)]
        for i in range(2000)
    ]
    expected = [reference.decode(ids) for ids in sequences] + [None, " ⁇ " * 3]
    ids_df = table(
        spark,
        "number int, ids array<int>",
        enumerate([*sequences, None, [None, -1, 32_000]]),
    )
    decoded = SentencePieces(spark, model_file).decode(F.col("ids"))
    assert collect_sorted_rows(ids_df.select("number", decoded)) == [
        *enumerate(expected)
    ]


def test_encodes_edge_case_rows_without_truncation_or_shuffle(spark, model_file):
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        *2 * [(3, "a▁b")],
        (4, generate_text(1, 100_000)),
        (5, "=" * 30_000),
    ]
    reference = SentencePieceProcessor(model_file=model_file)
    encoded_df = encode_documents(make_documents_df(spark, rows), model_file)
    assert collect_sorted_rows(encoded_df) == sort_rows(
        (doc_id, reference.encode(text or ""), doc_id != 3) for doc_id, text in rows
    )
    assert "Exchange" not in get_final_plan(
        encode_documents(make_documents_df(spark, rows[:1]), model_file)
    )
    assert encode_documents(make_documents_df(spark, []), model_file).count() == 0


@pytest.mark.parametrize(
    "content",
    [build_unigram_model(byte_fallback=False), b"", b'{"not": "a model"}', b"\x08\x01"],
)
def test_rejects_unsupported_or_malformed_model_file(spark, tmp_path, content):
    (tmp_path / "own.model").write_bytes(content)
    with pytest.raises(InputError, match="cannot use"):
        SentencePieces(spark, str(tmp_path / "own.model"))


def test_document_pieces_plan_matches_sentencepiece_and_round_trips(spark, model_file):
    folder = get_data_folder("sf0.01")
    reference = SentencePieceProcessor(model_file=model_file)
    rows = collect_sorted_rows(
        pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text"
    )
    encoded = ((doc_id, reference.encode(text)) for doc_id, text in rows)
    assert collect_sorted_rows(plans.document_pieces(spark, folder)) == [
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded
    ]

"""SentencePiece encoding and decoding of columns. The model is broadcast, and no shuffle is required."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from shelfward.errors import InputError
from shelfward.llm import tokens
from shelfward.llm.batches import chunked_udf, iter_chunks, cache_per_worker, whole_text
from shelfward.llm.piece_model import PieceModel
from shelfward.llm.transducer import Decoder, Encoder


class SentencePieces:
    """Column functions whose output matches the SentencePiece library for ``model_file``."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        model_bytes = tokens.read_vocabulary(model_file)
        try:
            PieceModel.parse(model_bytes)
        except (ValueError, TypeError, KeyError) as error:
            raise InputError(f"cannot use {model_file}: {error}") from error
        self._machines = cache_per_worker(
            spark, lambda model: (Encoder(model), Decoder(model)), model_bytes
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text returns an empty array."""
        get_codec = self._machines
        return chunked_udf(
            lambda texts: get_codec()[0](texts), "array<int>", tokens.CHUNK_BYTES
        )(whole_text(text))

    def encode_and_verify(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and a ``round_trip`` flag that is true if they decode back to the text."""
        get_codec = self._machines

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            encode, decode = get_codec()
            ids = encode(texts)
            decoded = pa.concat_arrays([*map(decode, iter_chunks(ids))])
            return pa.StructArray.from_arrays(
                [ids, pc.equal(decoded, texts)], ["ids", "round_trip"]
            )

        return_type = "struct<ids: array<int>, round_trip: boolean>"
        return chunked_udf(encode_and_verify_batch, return_type, tokens.CHUNK_BYTES)(
            whole_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array returns null.

        Control ids produce no output. Null or unknown ids decode to the model's unknown piece, and invalid
        UTF-8 bytes decode to U+FFFD.
        """
        get_codec = self._machines
        return chunked_udf(lambda id_lists: get_codec()[1](id_lists), "string")(ids)


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Return ``(doc_id, ids, round_trip)`` for every row: its token ids and whether they decode back to its text.

    Null text is treated as empty. If the model applies no normalization, only text containing ``▁`` fails
    the round trip, because that marker decodes to a space. Null and duplicate ids are passed through. Empty
    input returns no rows.
    """
    encoded = SentencePieces(documents.sparkSession, model_file).encode_and_verify(
        "text"
    )
    return documents.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )

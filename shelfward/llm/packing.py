"""Pack documents into as few training sequences as possible using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing is planned from a histogram of piece lengths, which
has at most ``capacity`` entries regardless of corpus size. Spark then ranks the pieces within each length,
and the rank determines a piece's slot in the plan. Packing is global, which avoids half-empty sequences at
shard boundaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.llm import tokens
from shelfward.llm.batches import chunked_udf, cache_per_worker, whole_text
from shelfward.llm.frames import shuffle_partitions
from shelfward.scale.scratch import stored

MAX_SEQUENCE_LENGTH = 4096
EOS_TOKEN_ID = 1

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = EOS_TOKEN_ID,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result only if it exceeds ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``. ``ids`` holds little-endian unsigned 32-bit integers, and
    ``start`` is the piece's token offset in the document. Null or empty text produces one piece containing
    only ``eos_id``. Every row produces its own pieces, even if its id is null or duplicated.
    See ``TextEncoder`` for ``by_word``.
    """
    build_encoder = partial(tokens.TextEncoder, by_word=by_word)
    get_encoder = cache_per_worker(
        documents.sparkSession, build_encoder, tokens.read_vocabulary(tokenizer_file)
    )
    eos_bytes = np.array(eos_id, _TOKEN_ID_DTYPE).tobytes()
    bytes_per_piece = capacity * _TOKEN_ID_DTYPE.itemsize

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = (
            ids.values.to_numpy().astype(_TOKEN_ID_DTYPE).tobytes() + eos_bytes
            for ids in get_encoder()(texts)
        )
        pieces = [
            [ids[i : i + bytes_per_piece] for i in range(0, len(ids), bytes_per_piece)]
            for ids in encoded
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    pieces = chunked_udf(encode_and_split, "array<binary>", tokens.CHUNK_BYTES)(
        whole_text()
    )
    return documents.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    Only ``length`` is required, and it must be between 1 and ``capacity``. Other columns are passed through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Pieces of equal length are assigned by
    row hash, and each duplicate row gets its own slot. Empty input produces empty output.
    """
    spark = pieces.sparkSession
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("long")
    )
    df = stored(df.withColumn("draw", F.xxhash64("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise InputError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    slots_df = spark.createDataFrame(_plan_slots(length_counts, capacity))
    packed_df = (
        _rank_within_length(df)
        .join(F.broadcast(slots_df), "length")
        .filter("rank >= first_rank AND rank < end_rank")
    )
    return packed_df.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_placement_manifest(
    documents: DataFrame, tokenizer_file: str, by_word: bool = False
) -> DataFrame:
    """Pack ``tokenize_and_split`` output, replacing the ids with an ``ids_crc32`` checksum to avoid shuffling them."""
    pieces = tokenize_and_split(documents, tokenizer_file, by_word=by_word)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_and_split`` pieces into ``(sequence_id, ids, doc_ids, offsets)`` training rows."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def minimum_slack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns and their repeat counts that together pack ``length_counts[length]`` pieces of each length.

    Each bin takes the longest remaining piece and the combination of others that minimizes slack (Fleszar and
    Hindi, "New heuristics for one-dimensional bin-packing", 2002). A pattern repeats while enough pieces remain,
    which at least halves the count of one of its lengths, so the number of patterns depends only on ``capacity``.
    """
    remaining = dict(length_counts)
    lengths = sorted(length_counts)
    while lengths:
        pattern = _find_fullest_bin(remaining, lengths, capacity)
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                lengths.pop(bisect_right(lengths, length) - 1)
        yield pattern, num_bins


def _find_fullest_bin(
    remaining: Mapping[int, int], lengths: list[int], capacity: int
) -> Counter:
    """Find the fullest bin containing the longest piece by solving subset sum with an integer bitset.

    Long pieces are tried first, which saves short ones for small gaps.
    """
    longest = lengths[-1]
    free_space = capacity - longest
    reachable_sums = 1
    mask = (2 << free_space) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(
            min(remaining[length] - (length == longest), free_space // length)
        ):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & mask
        if reachable_sums >> free_space:
            break

    pattern = Counter([longest])
    target_sum = reachable_sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        if not (prev_sums >> target_sum) & 1:
            pattern[length] += 1
            target_sum -= length
    return pattern


def _plan_slots(length_counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Map rank ranges within each length to consecutive sequences, ``per_sequence`` pieces at a time."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in minimum_slack_bins(length_counts, capacity):
        offset = 0
        for length, count in pattern.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * num_bins,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _rank_within_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, salting the window partitions to avoid skew."""
    salted = df.withColumn(
        "cell", F.pmod("draw", F.lit(shuffle_partitions(df.sparkSession)))
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("cell")
    ) - F.col("count")
    offsets = (
        salted.groupBy("length", "cell")
        .count()
        .select("length", "cell", rank_offset.alias("before"))
    )
    row_num = F.row_number().over(Window.partitionBy("length", "cell").orderBy("draw"))
    return salted.join(offsets, ["length", "cell"]).select(
        "row", "length", (F.col("before") + row_num - 1).alias("rank")
    )

"""Corpus operators configured with production settings, run against a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.llm.exact_dedup import find_exact_duplicates
from shelfward.llm.language_id import fit_language_model, identify_languages
from shelfward.llm.license_scan import scan_licenses
from shelfward.llm.packing import build_placement_manifest
from shelfward.llm.secret_scan import DETECTORS, scan_secrets
from shelfward.llm.sentence_pieces import encode_documents
from shelfward.llm.simhash import find_near_duplicates
from shelfward.llm.substring_dedup import remove_repeated_passages
from shelfward.llm.tokens import vocabulary_file
from shelfward.llm.top_k import quantize, top_k
from shelfward.llm.toxicity import (
    estimate_class_prior,
    fit_toxicity_model,
    score_toxicity,
)
from shelfward.sources.tables import parquet_table

# This tokenizer drops whitespace, so it can be applied word by word.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, plus the removed spans and their total size."""
    deduplicated_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduplicated_df.selectExpr(
        "doc_id",
        "size(removed) AS n_removed",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "removed",
        "text",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document matches or references, and their most restrictive category."""
    return scan_licenses(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The quarter marked ``held_out`` is excluded from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    languages = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return languages.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the manifest that packs document segments into 4096-token sequences."""
    return build_placement_manifest(
        _read_documents(spark, data_dir),
        vocabulary_file(WORD_TOKENIZER, tokenizer_dir),
        by_word=True,
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The third marked ``held_out`` is excluded from training.

    Non-toxic labels are used only to estimate the class prior.
    """
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = parquet_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity_model(
        documents.filter(~held_out),
        labels.filter("toxic = 1"),
        estimate_class_prior(labels),
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded_df = encode_documents(
        _read_documents(spark, data_dir), vocabulary_file(PIECE_MODEL, tokenizer_dir)
    )
    return encoded_df.select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product neighbors of every 100th embedding, with components quantized to 1/1024."""
    embeddings = parquet_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 1024).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of plaintext secrets, plus the spans of all secrets."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_by_kind(detector.kind) for detector in DETECTORS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(_read_documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)

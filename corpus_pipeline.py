"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage processes the full output of the previous stage. Its result is checkpointed to shared storage as
Parquet, so losing an executor recomputes at most part of one stage. ``run`` returns the placement manifest;
``export`` writes the packed sequences and is resumable.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.llm.exact_dedup import drop_exact_duplicates
from shelfward.llm.frames import checkpoint_and_release_shuffles
from shelfward.llm.language_id import fit_language_model, filter_by_language
from shelfward.llm.packing import (
    assemble_sequences,
    pack_pieces,
    build_placement_manifest,
    tokenize_and_split,
)
from shelfward.llm.plans import WORD_TOKENIZER
from shelfward.llm.secret_scan import redact_secrets
from shelfward.llm.simhash import drop_near_duplicates
from shelfward.llm.tokens import vocabulary_file
from shelfward.sources.publishing import VersionedFolder
from shelfward.sources.tables import parquet_table

log = logging.getLogger(__name__)


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely than not to be in one of the corpus's labelled languages.

    Drops rows whose text is null or has no letters. The filter ignores a document's own label, which may be null.
    """
    return filter_by_language(docs, fit_language_model(docs))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id (nulls last) in each connected SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's placement in 4096-token sequences. Null or empty text yields only an end token."""
    return build_placement_manifest(docs, vocabulary_file(WORD_TOKENIZER), by_word=True)


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents as in ``packed``, but return one row per sequence with its token ids."""
    return assemble_sequences(
        pack_pieces(
            tokenize_and_split(docs, vocabulary_file(WORD_TOKENIZER), by_word=True)
        )
    )


STAGES = [
    ("language_id", in_known_languages),
    ("exact_dedup", without_exact_copies),
    ("simhash_near_dedup", without_near_copies),
    ("secret_scan", without_secrets),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = parquet_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def export(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Publish each cleaning stage to ``output_dir/<stage>``, then publish and return ``output_dir/sequences``.

    A rerun after a failure resumes at the first unpublished stage. A published stage is recomputed only if
    its input path has changed, so documents modified in place require a new ``output_dir``.
    """
    docs = parquet_table(spark, sf_dir, "documents")
    source_path = sf_dir
    for name, stage in [*STAGES[:-1], ("sequences", as_sequences)]:
        folder = VersionedFolder(spark, f"{output_dir}/{name}")
        if folder.notes().get("source") != source_path:
            with folder.next_version() as version:
                stage(spark, docs, sf_dir).write.parquet(version.path)
                version.notes.update(
                    source=source_path, rows=spark.read.parquet(version.path).count()
                )
        published = folder.current()
        log.info("%s: %d rows in %s", name, published.notes["rows"], published.path)
        docs = spark.read.parquet(published.path)
        source_path = published.path
    return docs

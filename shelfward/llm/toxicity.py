"""Toxicity scoring with positive-unlabelled (PU) learning. Unlabelled documents are not assumed to be non-toxic.

The features are hashed words and word stems. Spark selects those that are much more common in toxic texts,
the classifier is fitted on a bounded sample, and scoring is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.llm.batches import (
    chunked_udf,
    iter_chunks,
    build_list_array,
    mix64,
    whole_text,
)
from shelfward.llm.frames import checkpoint_and_release_shuffles
from shelfward.llm.letters import WORD_SEPARATOR, Letters, iter_letter_blocks
from shelfward.llm.pu_learning import SparseRows, fit_weights, sigmoid

THRESHOLD = 0.7
MAX_POSITIVES = 5000
MAX_UNLABELLED = 20_000
MAX_FEATURES = 2048

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
_POSITION_MULTIPLIERS = mix64(np.arange(1, 65, dtype=np.uint64)) | 1
_PREFILTER_BITS = 18
# Feature selection thresholds: minimum lift in toxic texts, and minimum log-likelihood ratio against chance.
_MIN_LIFT, _MIN_EVIDENCE = 2, 3
# Length normalisation pivot: much shorter texts are scored by feature count, much longer ones by feature rate.
_REFERENCE_WORD_COUNT = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the sorted hashes of the features that indicate toxicity, their weights and an intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def estimate_class_prior(labels: DataFrame) -> float:
    """Estimate the fraction of toxic documents from the ``(doc_id, toxic)`` labels of a random sample.

    The estimate is Laplace-smoothed, so it is never exactly 0 or 1. A document is toxic if any of its
    labels is 1. Rows with a null in either column are ignored.
    """
    per_document = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return per_document.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(*) + 2)"
    ).first()[0]


def fit_toxicity_model(
    documents: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_positives: int = MAX_POSITIVES,
    max_unlabelled: int = MAX_UNLABELLED,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a classifier with the ``doc_id`` values in ``confirmed_toxic`` as positives and the whole corpus as unlabelled.

    ``prior`` is the toxic fraction of the corpus, and the positives should be representative of that class.
    Training uses a hash-based sample of at most ``max_positives`` positives and ``max_unlabelled`` corpus
    documents, each vectorised without truncation into at most ``max_features`` features. Null, duplicate and
    unknown confirmed ids are ignored. With no positives, every text's score is the prior.
    """
    if not 0 < prior < 1:
        raise InputError("the class prior must lie between 0 and 1")
    texts = documents.select("doc_id", whole_text().alias("text"))
    positive_ids = (
        _sample_by_hash(
            confirmed_toxic.select("doc_id").dropna().distinct(), max_positives
        )
        .orderBy("draw")
        .limit(max_positives)
    )
    positives = texts.join(F.broadcast(positive_ids), "doc_id").withColumn(
        "positive", F.lit(True)
    )
    sample = checkpoint_and_release_shuffles(
        positives.unionByName(
            _sample_by_hash(texts, max_unlabelled).withColumn("positive", F.lit(False))
        )
    )
    features = _select_features(sample, max_features)

    def vectorise(texts: pa.Array) -> pa.Array:
        matrix = _feature_matrix(texts, features)
        entries = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
        lengths = np.bincount(matrix.rows, minlength=matrix.size)
        return build_list_array(
            pa.StructArray.from_arrays(entries, ["column", "value"]), lengths
        )

    def collect_vectors(condition: str, max_rows: int) -> pa.Table:
        vector = chunked_udf(vectorise, "array<struct<column: int, value: float>>")(
            "text"
        )
        return (
            checkpoint_and_release_shuffles(
                sample.filter(condition).select("draw", vector.alias("vector"))
            )
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()
        )

    toxic = collect_vectors("positive", max_positives)
    unlabelled = collect_vectors("NOT positive", max_unlabelled)
    vectors = pa.concat_tables([toxic, unlabelled])["vector"].combine_chunks()
    entries = (pc.list_parent_indices(vectors), *vectors.flatten().flatten())
    examples = SparseRows(len(vectors), *(part.to_numpy() for part in entries))
    return ToxicityModel(
        features,
        *fit_weights(
            examples, len(features), np.arange(len(vectors)) < len(toxic), prior
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, scoring each text independently and without truncation.

    ``predicted`` is 1 when the score is at least ``threshold``. A null or empty text gets the model's lowest
    score. Null and duplicate ids are passed through, and an empty input gives an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _feature_matrix(texts, model.features).times(model.weights)
                + model.intercept
            )
        )

    scored = documents.select(
        "doc_id", chunked_udf(score_batch, "double")(whole_text()).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` rows (all rows of a smaller input), adding the hash as ``draw``."""
    return df.withColumn("draw", F.xxhash64("*")).filter(
        F.pmod("draw", F.lit(df.count() or 1)) < sample_size
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_positive in (True, False):
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["positive"], is_positive)),
                    1 << 21,
                ):
                    features, counts = np.unique_counts(
                        _distinct_features_per_text(texts)
                    )
                    columns = [
                        features.view(np.int64),
                        counts * is_positive,
                        counts * (not is_positive),
                    ]
                    yield pa.record_batch(columns, ["feature", "toxic", "unlabelled"])

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "unlabelled")]
    partial_counts = sample.select("text", "positive").mapInArrow(
        count_document_frequencies, "feature long, toxic long, unlabelled long"
    )
    counts = checkpoint_and_release_shuffles(
        partial_counts.groupBy("feature").agg(*sum_exprs)
    )
    totals = counts.agg(*sum_exprs).first()
    if not (totals.toxic and totals.unlabelled):
        return np.zeros(0, np.uint64)
    observed = F.col("toxic")
    expected = F.greatest("unlabelled", F.lit(1)) * (totals.toxic / totals.unlabelled)
    log_likelihood_ratio = observed * F.log(observed / expected) - (observed - expected)
    candidates = counts.filter(
        (observed >= _MIN_LIFT * expected) & (log_likelihood_ratio > _MIN_EVIDENCE)
    )
    top_features = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
        .toArrow()
    )
    return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _distinct_features_per_text(texts: pa.Array) -> np.ndarray:
    """Return the word and stem hashes of all texts, deduplicated within each text."""
    distinct_hashes = [np.zeros(0, np.uint64)] * len(texts)
    for block in iter_letter_blocks(texts):
        hashes, offsets, _ = _hash_words_and_stems(block.letters)
        for row, row_hashes in zip(block.rows, np.split(hashes, offsets[1:-1])):
            distinct_hashes[row] = np.unique_counts(
                np.append(distinct_hashes[row], row_hashes)
            ).values
    return np.concat(distinct_hashes)


def _hash_words_and_stems(
    letters: Letters,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems (proper prefixes), each text's offset into them, and its word count."""
    code_points, offsets = letters
    is_separator = code_points == WORD_SEPARATOR
    separator_indices = np.flatnonzero(is_separator)
    lengths = np.diff(separator_indices, prepend=-1)
    previous_separator = np.repeat(separator_indices - lengths, lengths)
    positions = np.arange(len(code_points)) - previous_separator
    prefix_sums = np.cumsum(_POSITION_MULTIPLIERS.take(positions & 63) * code_points)
    is_stem_end = (
        (positions >= _SHORTEST_STEM)
        & (positions <= _LONGEST_STEM)
        & ~is_separator
        & ~np.roll(is_separator, -1)
    )
    end_indices = np.flatnonzero(is_stem_end | (is_separator & (positions > 1)))
    hashes = prefix_sums.take(end_indices) - prefix_sums.take(
        previous_separator.take(end_indices)
    )
    return (
        hashes,
        end_indices.searchsorted(offsets),
        np.diff(separator_indices.searchsorted(offsets)) - 1,
    )


def _feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build log-scaled term frequencies, length-normalised so that chance matches do not inflate a long text's score."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[features >> (64 - _PREFILTER_BITS)] = True
    word_counts = np.zeros(len(texts), int)
    occurrences = []
    for block in iter_letter_blocks(texts):
        hashes, offsets, block_word_counts = _hash_words_and_stems(block.letters)
        word_counts[block.rows] += block_word_counts
        candidates = np.flatnonzero(
            prefilter.take((hashes >> (64 - _PREFILTER_BITS)).view(np.int64))
        )
        columns = features.searchsorted(hashes[candidates], "right") - 1
        flat_indices = (
            block.rows[offsets.searchsorted(candidates, "right") - 1] * len(features)
            + columns
        )
        occurrences.append(flat_indices[features[columns] == hashes[candidates]])
    flat_indices, counts = np.unique_counts(np.concat(occurrences))
    rows, columns = np.divmod(flat_indices, len(features) or 1)
    return SparseRows(
        len(texts),
        rows,
        columns,
        np.log2(1 + counts * 2 / (1 + word_counts[rows] / _REFERENCE_WORD_COUNT)),
    )

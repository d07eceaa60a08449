"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text, pre-aggregating within each task before the shuffle.
Scoring needs no shuffle: the log-probability matrix is broadcast and multiplied with each batch of texts,
represented as a sparse n-gram matrix.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.errors import InputError
from shelfward.llm.batches import chunked_udf, iter_chunks, whole_text
from shelfward.llm.letters import WORD_SEPARATOR, Block, iter_letter_blocks

UNDETERMINED = "und"
MIN_SCORE = 0.5
SMOOTHING = 0.1
# The broadcast matrix takes one megabyte per language.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
# Zero-weight sentinel bucket, after the hash buckets, for n-grams that extend past the end of a text.
_NO_NGRAM = 1 << _BUCKET_BITS


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with a log-prior and a row of n-gram bucket log-probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray


def fit_language_model(
    train_df: DataFrame,
    smoothing: float = SMOOTHING,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``, including duplicate rows.

    Returns an empty model if no rows are labelled. Raises ``InputError`` if there are more than
    ``max_languages`` distinct labels.
    """
    train_df = train_df.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    docs_per_language = dict(
        train_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise InputError(f"lang has more than {max_languages} different values")
    languages = tuple(docs_per_language)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_language = defaultdict(lambda: np.zeros(_NO_NGRAM + 1, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                for texts in iter_chunks(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                ):
                    for buckets in chain.from_iterable(
                        map(_ngram_buckets, _blocks(texts))
                    ):
                        counts_by_language[language] += np.bincount(
                            buckets, minlength=_NO_NGRAM + 1
                        )
        for language, counts in counts_by_language.items():
            seen = np.flatnonzero(counts[:_NO_NGRAM])
            yield pa.record_batch(
                {
                    "cell": languages.index(language) * _NO_NGRAM + seen,
                    "grams": counts[seen],
                }
            )

    partial_counts_df = train_df.mapInArrow(count_ngrams, "cell long, grams long")
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("grams").alias("grams")).toArrow()
    )
    ngram_counts = np.zeros((len(languages), _NO_NGRAM))
    ngram_counts.put(totals["cell"].to_numpy(), totals["grams"].to_numpy())
    doc_counts = np.array(list(docs_per_language.values()), float)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        _log_probabilities(ngram_counts, smoothing),
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its full, untruncated text.

    ``score`` is the posterior probability of the most likely language, multiplied by the fraction of letters
    that are common in any trained language, so text in an unseen script scores near 0. Ties are broken by
    language name, ascending. Null text and text without letters get ``und`` with score 0, as does all text if
    the model is empty. Null and duplicate ids are passed through. Empty input produces empty output.
    """
    return documents.select(
        "doc_id", _predict_language(documents.sparkSession, model).alias("best")
    ).select("doc_id", "best.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: tuple[str, ...] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents whose predicted language is in ``wanted`` and whose score is at least ``min_score``.

    ``wanted`` defaults to all trained languages. An empty model cannot classify text, so it only drops
    documents that contain no letters.
    """
    if not model.languages:
        return documents.filter(whole_text().rlike(r"\p{L}"))
    prediction = _predict_language(documents.sparkSession, model)
    allowed_languages = list(model.languages if wanted is None else wanted)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _blocks(texts: pa.Array) -> Iterator[Block]:
    return iter_letter_blocks(texts, overlap=_MAX_NGRAM_LENGTH - 1)


def _ngram_buckets(block: Block) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the hash bucket of the n-gram starting at each position.

    N-grams that extend past the end of a text or were counted in the previous block map to ``_NO_NGRAM``.
    """
    letters = block.letters
    code_points = np.pad(letters.points, (0, _MAX_NGRAM_LENGTH))
    size = len(letters.points)
    hashes = np.zeros(size, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[offset : offset + size]
        ) * np.uint32(0x9E3779B1)
        buckets = (hashes >> (32 - _BUCKET_BITS)).astype(np.intp)
        for from_end in range(1, offset + 1):
            buckets[
                np.maximum(letters.offsets[1:] - from_end, letters.offsets[:-1])
            ] = _NO_NGRAM
        buckets[: max(0, block.repeated - offset)] = _NO_NGRAM
        yield buckets


def _log_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    # Skip n-grams unseen in training: they carry no evidence, and smoothing them would favour the rarest language.
    seen = np.flatnonzero(counts.any(axis=0))
    smoothed = counts[:, seen] + smoothing
    log_probs = np.zeros((len(counts), _NO_NGRAM + 1), np.float32)
    log_probs[:, seen] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    return log_probs


def _letter_counts(block: Block, is_common: np.ndarray) -> np.ndarray:
    """Count the common letters and the total letters in each text.

    A letter is common if its bucket has above-uniform probability in at least one language.
    """
    is_letter = block.letters.points != WORD_SEPARATOR
    is_letter[: block.repeated] = False
    common_mask = is_letter & is_common.take(next(_ngram_buckets(block)))
    return np.array(
        [
            np.add.reduceat(mask, block.letters.offsets[:-1], dtype=int)
            for mask in (common_mask, is_letter)
        ]
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    languages = np.array(model.languages)
    log_priors = model.log_priors
    log_probs_bc = spark.sparkContext.broadcast(model.log_probabilities)
    max_log_probs = model.log_probabilities.max(axis=0)
    is_common = (max_log_probs != 0) & (max_log_probs > -np.log(_NO_NGRAM))

    def predict(texts: pa.Array) -> pa.Array:
        log_likelihoods = np.zeros((len(languages), len(texts)))
        letter_counts = np.zeros((2, len(texts)), int)
        for block in _blocks(texts):
            starts = block.letters.offsets[:-1]
            letter_counts[:, block.rows] += _letter_counts(block, is_common)
            for buckets in _ngram_buckets(block):
                sums = [
                    np.add.reduceat(row.take(buckets), starts, dtype=float)
                    for row in log_probs_bc.value
                ]
                log_likelihoods[:, block.rows] += sums
        num_common, num_letters = letter_counts
        # Each n-gram length covers the whole text, so average over lengths to avoid overcounting the evidence.
        log_joint = log_priors[:, None] + log_likelihoods / _MAX_NGRAM_LENGTH
        scores = (
            num_common
            / num_letters.clip(min=1)
            / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        )
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letters, languages[log_joint.argmax(axis=0)], UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [predictions, np.where(has_letters, scores, 0.0)], ["lang_pred", "score"]
        )

    return chunked_udf(predict, "struct<lang_pred: string, score: double>")(
        whole_text()
    )

"""Passage-level deduplication using MinHash LSH banding of paragraphs.

Identical paragraphs are deduplicated first. Candidates that share a band are verified by exact Jaccard
similarity, and only the first occurrence in each connected component of similar paragraphs is kept.

Paragraph matching misses passages embedded in a paragraph or spanning several short ones. To find those, each
text is also split into overlapping segments (``stretches``), which are removed if they occur in a document with
a smaller id. Word n-grams (runs) are compared only where segments partially match, such as at passage boundaries.
"""

from __future__ import annotations

import re
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfward.llm.batches import chunked_udf, whole_text
from shelfward.llm.buckets import with_component_min, find_similar_components
from shelfward.llm.frames import (
    document_key,
    deduplicate_by_key,
    checkpoint_and_release_shuffles,
)
from shelfward.llm.passages import RUNS_TYPE, SHINGLE_SETS_TYPE, SKETCH_TYPE, Passages
from shelfward.scale.joins import lookup_join

SLICE_SIZE = 128

_WORD = re.compile(r"[^ \t-\r]+")
_IS_LATER_OCCURRENCE = "source_id IS NOT NULL AND NOT key.doc_id <=> source_id"
_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "source_id": pa.int64()}
)
_DEDUPLICATED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "removed": pa.list_(_SPAN_TYPE)}
)


def remove_repeated_passages(
    documents: DataFrame, passages: Passages = Passages(), slice_size: int = SLICE_SIZE
) -> DataFrame:
    """Return ``(doc_id, text, removed)`` for every row, removing passages that occur earlier from its full text.

    ``removed`` lists the deleted ``(start, end, source_id)`` spans, in code points of the original text, where
    ``source_id`` is a document with an earlier occurrence. Similar paragraphs are removed in full. So is every run
    of ``min_words`` words found in an earlier document, from its first word to its last. Shorter runs are kept.

    Occurrences are ordered by id (nulls last), then by position. Null and empty texts are unchanged.
    Duplicate rows count as one document and get the same result. Different texts that share an id are
    deduplicated against each other only at paragraph level. Empty input returns no rows.
    """
    documents = documents.select("doc_id", "text", document_key().alias("key"))
    sketch_udf = chunked_udf(passages.sketch, SKETCH_TYPE)
    sketches = checkpoint_and_release_shuffles(
        documents.select("key", sketch_udf(whole_text()).alias("sketch")).select(
            "key", "sketch.*"
        )
    )
    duplicate_spans = _find_duplicate_runs(documents, sketches, passages).union(
        _find_duplicate_paragraphs(documents, sketches, passages, slice_size)
    )
    duplicate_spans = checkpoint_and_release_shuffles(
        duplicate_spans.groupBy("key").agg(
            F.collect_set(F.struct("start", "end", "source_id")).alias("cuts")
        )
    )

    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_DEDUPLICATED_TEXT_TYPE)
    )
    deduplicated = remove_spans_udf(
        F.when(F.col("cuts").isNotNull(), whole_text()), F.sort_array("cuts")
    )
    return documents.join(duplicate_spans, "key", "left").select(
        "doc_id",
        F.coalesce(deduplicated["text"], "text").alias("text"),
        F.coalesce(deduplicated["removed"], F.array()).alias("removed"),
    )


def _find_duplicate_paragraphs(
    documents: DataFrame, sketches: DataFrame, passages: Passages, slice_size: int
) -> DataFrame:
    paragraphs = sketches.select("key", F.inline("paragraphs")).withColumn(
        "place", F.struct("key", "start")
    )
    nodes = checkpoint_and_release_shuffles(
        paragraphs.groupBy("node").agg(
            F.min("place").alias("own"), F.first("bands").alias("bands")
        )
    )

    def with_shingles(candidates: DataFrame) -> DataFrame:
        nodes_by_document = nodes.join(candidates, "node", "semi").groupBy(
            F.col("own.key").alias("key")
        )
        texts = lookup_join(
            documents,
            nodes_by_document.agg(F.collect_list("node").alias("wanted")),
            "key",
            "inner",
        )
        shingle_sets = texts.select(
            "wanted",
            F.inline(
                chunked_udf(passages.shingle_sets, SHINGLE_SETS_TYPE)(whole_text())
            ),
        )
        return deduplicate_by_key(
            shingle_sets.where("array_contains(wanted, node)").drop("wanted"),
            "node",
            F.col("node"),
        )

    keyed_df = nodes.select(F.explode("bands").alias("key"), "node")
    components = find_similar_components(
        keyed_df,
        with_shingles,
        passages.similar,
        slice_size,
        partial(_filter_candidates, passages.threshold),
    )
    first_occurrences = with_component_min(nodes.drop("bands"), components)
    duplicates = lookup_join(paragraphs, first_occurrences, "node", "inner").where(
        "place <> least"
    )
    return duplicates.select(
        "key", "start", "end", F.col("least.key.doc_id").alias("source_id")
    )


def _filter_candidates(threshold: float, paragraphs: DataFrame) -> DataFrame:
    """Keep paragraphs that share enough shingles with other groups to possibly reach the similarity threshold.

    This prunes buckets that are oversized only because all their paragraphs contain the same passage.
    """
    shingles = paragraphs.select(
        "node",
        "label",
        F.size("payload").alias("own"),
        F.explode("payload").alias("shingle"),
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("label") != F.max("label")).alias("shared"))
        .where("shared")
    )
    overlap_counts = (
        lookup_join(shingles, shared_shingles, "shingle", "inner")
        .groupBy("node", "label", "own")
        .count()
    )
    return overlap_counts.where(F.col("count") / F.col("own") >= threshold)


def _find_duplicate_runs(
    documents: DataFrame, sketches: DataFrame, passages: Passages
) -> DataFrame:
    """Return spans that together cover exactly the word runs also found in a document with a smaller id.

    Identical runs fall in segments with the same anchor. An exact duplicate of an earlier segment is removed in
    full. If an anchor has differing segments, runs are compared using only the first occurrence of each.
    """
    segments = sketches.select("key", F.inline("stretches"))
    anchors = segments.groupBy("anchor").agg(
        F.min("key.doc_id").alias("source_id"),
        F.count("*").alias("uses"),
        (F.min("digest") != F.max("digest")).alias("varied"),
    )
    anchors = checkpoint_and_release_shuffles(
        anchors.where("uses > 1 AND source_id IS NOT NULL").drop("uses")
    )
    candidates = checkpoint_and_release_shuffles(
        segments.join(anchors, "anchor").drop("anchor")
    )
    variants = checkpoint_and_release_shuffles(
        _with_source_id(candidates.where("varied").drop("source_id"))
    )

    first_occurrences = (
        variants.where(~F.expr(_IS_LATER_OCCURRENCE))
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    runs_in_spans = F.arrow_udf(passages.runs_within, RUNS_TYPE)(whole_text(), "spans")
    runs = checkpoint_and_release_shuffles(
        lookup_join(documents, first_occurrences, "key", "inner").select(
            "key", F.inline(runs_in_spans)
        )
    )
    runs = _with_source_id(runs).withColumn("end", F.col("start") + passages.min_words)
    span_dfs = (
        df.select("key", "start", "end", "source_id")
        for df in (candidates.where("NOT varied"), variants, runs)
    )
    return reduce(DataFrame.union, span_dfs).where(_IS_LATER_OCCURRENCE)


def _with_source_id(spans: DataFrame) -> DataFrame:
    """Add ``source_id``, the smallest document id among spans with the same ``digest``."""
    return lookup_join(
        spans,
        spans.groupBy("digest").agg(F.min("key.doc_id").alias("source_id")),
        "digest",
        "inner",
    )


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    rows = (
        _remove_spans(text.as_py(), spans.as_py()) if text.is_valid else None
        for text, spans in zip(texts, cuts)
    )
    return pa.array(rows, _DEDUPLICATED_TEXT_TYPE)


def _remove_spans(text: str, cuts: list[dict]) -> dict:
    """Remove sorted word spans from text. Overlapping or adjacent spans are merged, keeping the first ``source_id``."""
    merged = []
    for span in cuts:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    word_offsets = [match.span() for match in _WORD.finditer(text)]
    removed = [
        span
        | {
            "start": word_offsets[span["start"]][0],
            "end": word_offsets[span["end"] - 1][1],
        }
        for span in merged
    ]
    retained_ranges = zip(
        [0, *(span["end"] for span in removed)],
        [*(span["start"] for span in removed), len(text)],
    )
    return {
        "text": "".join(text[start:end] for start, end in retained_ranges),
        "removed": removed,
    }

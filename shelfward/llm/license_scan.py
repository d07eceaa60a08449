"""License detection by digest lookup on canonicalized text, using only built-in Spark functions.

Canonicalization follows the SPDX matching guidelines: case, punctuation, whitespace, comment and list
markers, copyright lines and spelling variants are ignored. Everything else is significant, so a license with
an added or missing word never matches the original. Only digests are shuffled, not the texts.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfward.llm import known_licenses
from shelfward.llm.batches import whole_text
from shelfward.scale.joins import lookup_join
from shelfward.scale.scratch import stored

# About 10 MB. Larger lookup tables fall back to a shuffle join, with the same result.
MAX_BROADCAST_DIGESTS = 100_000

# Maps spelling variants, or their stems, to a canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright statement or list item marker at the start of a line, after any comment markers.
_IGNORED = (
    r"(?m)^[^\p{L}\p{N}\n©]*+(?:"
    r"(?:copyright\W{0,3}(?:\d{4}|c\)|©|year\W|yyyy)|c\)\h*\d{4}|©).{0,200}?(?=all rights reserved|$)"
    r"|(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\h))"
)


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``(license, category, text, canonical_sha256)`` for common licenses.

    Short licenses, standard headers and one-line notices include their text. Long licenses have only a digest.
    """

    def to_dataframe(entries: Iterable[tuple[str, str, list[str]]]) -> DataFrame:
        records = json.dumps(
            [dict(zip(("license", "category", "text"), entry)) for entry in entries]
        )
        parsed = F.from_json(
            F.lit(records),
            "array<struct<license: string, category: string, text: array<string>>>",
        )
        return (
            spark.range(1, numPartitions=1)
            .select(F.inline(parsed))
            .withColumn("text", F.explode("text"))
        )

    prefixes = F.explode(
        F.from_json(
            F.lit(json.dumps(known_licenses.notice_prefixes())), "array<string>"
        )
    )
    notices = to_dataframe(known_licenses.license_names()).withColumn(
        "opening", prefixes
    )
    notices = notices.withColumn("text", F.concat_ws(" ", "opening", "text")).drop(
        "opening"
    )
    texts = notices.unionByName(to_dataframe(known_licenses.license_texts()))
    digests = to_dataframe(
        (name, category, [digest])
        for name, category, digest in known_licenses.LONG_LICENSE_DIGESTS
    )
    return texts.unionByName(
        digests.withColumnRenamed("text", "canonical_sha256"), allowMissingColumns=True
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(license, category, text)`` from a folder of files named by license, such as the SPDX license list.

    The category is null for licenses that are not built in.
    """
    name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts = spark.read.text(folder, wholetext=True).select(
        name.alias("license"), F.col("value").alias("text")
    )
    return texts.join(
        builtin_licenses(spark).select("license", "category").distinct(),
        "license",
        "left",
    )


def scan_licenses(
    documents: DataFrame, licenses_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(doc_id, canonical_sha256, licenses, category, whole_text)`` for every document.

    The full text is matched against the ``(license, category, text)`` rows of ``licenses_df``, which defaults
    to the built-in licenses. On a match, ``whole_text`` is true. Otherwise each full paragraph and line is
    looked up to find embedded notices. ``licenses`` is the sorted list of matches, and ``category`` is their
    strictest category. A category missing from ``CATEGORIES`` is treated as the strictest. Instead of text,
    a row of ``licenses_df`` may provide a ``canonical_sha256`` as returned by this function.

    Texts are never truncated. Null, empty or unmatched text gets an empty list and a null category. Rows are
    deduplicated by id (including null) and canonical text. Empty input produces empty output.
    """
    lookup_df = _build_license_lookup(
        builtin_licenses(documents.sparkSession) if licenses_df is None else licenses_df
    )
    text = F.col("canonical")
    paragraphs = F.when(text.contains("\n\n"), F.split(text, r"\n\n+")).otherwise(
        F.array()
    )
    part_digests = F.transform(F.concat(paragraphs, F.split(text, r"\n")), _digest)
    hashed_df = _with_canonical(documents.select("doc_id", "text")).select(
        "doc_id", _digest(text).alias("own"), text
    )
    keys_df = hashed_df.select(
        "doc_id",
        "own",
        F.explode(F.array_prepend(part_digests, F.col("own"))).alias("digest"),
    )
    if lookup_df.count() <= MAX_BROADCAST_DIGESTS:
        lookup_df = F.broadcast(lookup_df)

    is_whole_text = F.col("digest") == F.col("own")
    matches_df = (
        lookup_join(keys_df, lookup_df, "digest")
        .filter(is_whole_text | F.col("match").isNotNull())
        .groupBy("doc_id", "own")
        .agg(
            F.collect_set(F.when(is_whole_text, F.col("match"))).alias("entire"),
            F.collect_set("match").alias("any"),
        )
    )
    is_license = F.size("entire") > 0
    matches = F.when(is_license, F.col("entire")).otherwise(F.col("any"))
    return matches_df.select(
        "doc_id",
        F.col("own").alias("canonical_sha256"),
        F.array_sort(F.array_distinct(matches["license"])).alias("licenses"),
        F.array_max(matches)["category"].alias("category"),
        is_license.alias("whole_text"),
    )


def _build_license_lookup(licenses_df: DataFrame) -> DataFrame:
    """Build a lookup table from ``digest`` to license ``match``, excluding entries with empty canonical text."""
    categories = F.lit(list(known_licenses.CATEGORIES))
    strictness = F.coalesce(
        F.nullifzero(F.array_position(categories, F.col("category"))),
        F.size(categories) + 1,
    )
    precomputed = (
        F.col("canonical_sha256")
        if "canonical_sha256" in licenses_df.columns
        else F.lit(None)
    )
    valid_df = licenses_df.filter("license IS NOT NULL").select(
        "license", "category", "text", precomputed.alias("given")
    )
    digest = F.coalesce("given", _digest(F.col("canonical")))
    match = F.struct(strictness.alias("strictness"), "category", "license")
    lookup_df = stored(
        _with_canonical(valid_df)
        .select(digest.alias("digest"), match.alias("match"))
        .distinct()
    )
    return lookup_df.filter(F.col("digest") != _digest(F.lit("")))


def _with_canonical(rows: DataFrame) -> DataFrame:
    """Add a ``canonical`` column: normalized ``text``, reduced to significant letters, digits and newlines."""
    text = F.col("canonical")
    normalized = text
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(replacement))
    # Searching is several times faster than replacing, even when there is nothing to replace.
    has_variant = reduce(or_, map(text.contains, EQUIVALENT_SPELLINGS))
    return rows.withColumn(
        "canonical", F.regexp_replace(F.lower(whole_text()), _IGNORED, "")
    ).withColumn(
        "canonical",
        F.regexp_replace(
            F.when(has_variant, normalized).otherwise(text), r"[^\p{L}\p{N}\n]+", ""
        ),
    )


def _digest(canonical: Column) -> Column:
    return F.sha2(F.replace(canonical, F.lit("\n")), 256)

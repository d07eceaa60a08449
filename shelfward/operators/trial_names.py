"""Fuzzy-match manually entered trial names to known trials within an edit distance of 1.

Deletion-based blocking avoids pairwise comparison. Two distinct names are one edit apart if and only if
deleting a character from one gives the other, or deleting at the same position from both makes them
equal. Each side generates its deletion variants, so an equi-join finds every match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfward.functions.spelling import canonicalize_name
from shelfward.scale.joins import lookup_join

# Edit codes relating a raw name to a known name. A positive code is the position of a substitution.
_EXACT_MATCH = 0
_RAW_IS_LONGER = -1
_KNOWN_IS_LONGER = -2


def resolve_trial_names(raw_names: DataFrame, known_trials: DataFrame) -> DataFrame:
    """Match each distinct ``raw_name`` in ``raw_names`` to the closest ``trial_alias`` in ``known_trials``.

    ``distance`` is 0 or 1, and ``candidates`` is the number of trials at that distance. Ties resolve to
    the smallest alias. Unmatched names have a null alias and distance, and 0 candidates.
    """
    names = _normalize_names(raw_names, "raw_name")
    trials = _normalize_names(known_trials, "trial_alias")
    blocking_index = (
        _build_blocking_keys(trials, longer=_KNOWN_IS_LONGER, shorter=_RAW_IS_LONGER)
        .groupBy("edit", "remainder")
        .agg(
            F.min("trial_alias").alias("trial_alias"), F.count("*").alias("candidates")
        )
    )
    probe_keys = _build_blocking_keys(
        names.select("spelling").distinct(),
        longer=_RAW_IS_LONGER,
        shorter=_KNOWN_IS_LONGER,
    )
    best_matches = (
        lookup_join(probe_keys, blocking_index, ["edit", "remainder"], "inner")
        .groupBy(
            "spelling", (F.col("edit") != _EXACT_MATCH).cast("int").alias("distance")
        )
        .agg(
            F.min("trial_alias").alias("trial_alias"),
            F.sum("candidates").alias("candidates"),
        )
        .groupBy("spelling")
        .agg(F.min(F.struct("distance", "trial_alias", "candidates")).alias("closest"))
        .select(
            "spelling", "closest.trial_alias", "closest.distance", "closest.candidates"
        )
    )
    return (
        lookup_join(names, best_matches, "spelling")
        .drop("spelling")
        .fillna({"candidates": 0})
    )


def _normalize_names(df: DataFrame, column: str) -> DataFrame:
    names = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return names.withColumn("spelling", canonicalize_name(column))


def _build_blocking_keys(
    normalized_names: DataFrame, longer: int, shorter: int
) -> DataFrame:
    """Generate ``(edit, remainder)`` blocking keys. Two names within one edit share exactly one key."""
    name = F.col("spelling")
    position = F.col("position")
    deletion_variant = F.overlay(name, F.lit(""), position, 1)
    # Deleting either of two identical adjacent characters gives the same variant, so count only the last.
    differs_from_next = F.substring(name, position, 1) != F.substring(
        name, position + 1, 1
    )
    edit_codes = (
        F.when(position == 0, F.lit([_EXACT_MATCH, shorter]))
        .when(differs_from_next, F.array(position, F.lit(longer)))
        .otherwise(F.array(position))
    )
    return (
        normalized_names.filter(name != "")
        .withColumn("position", F.explode(F.sequence(F.lit(0), F.length(name))))
        .withColumn(
            "remainder", F.when(position == 0, name).otherwise(deletion_variant)
        )
        .withColumn("edit", F.explode(edit_codes))
    )

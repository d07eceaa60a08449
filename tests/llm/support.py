"""Helpers and small corpora for testing the corpus operators. All text is synthetic."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Added to every test corpus to catch name collisions with the operators' internal and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "digest",
    "keep_id",
    "group_size",
    "node",
    "fingerprint",
    "score",
    "length",
    "ids",
    "cuts",
)
CONFLICTING_COLUMNS += (
    "canonical",
    "license",
    "redacted",
    "secrets",
    "draw",
    "positive",
    "toxic",
    "_place",
    "a.b",
)

SYLLABLES = {
    "en": ("th", "ing", "er", "wh", "ea", "ly", "ou", "nd"),
    "de": ("sch", "keit", "ü", "ung", "pf", "ß", "ge", "zu"),
    "ru": ("ст", "но", "ов", "ени", "я", "ка", "пр", "ый"),
}


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, adding ``CONFLICTING_COLUMNS``."""
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    records = [
        dict(zip(("doc_id", "text", "lang"), row))
        | {name: name for name in CONFLICTING_COLUMNS}
        for row in rows
    ]
    return table(
        spark,
        f"doc_id long, text string, lang string, source string, n_chars long, {extra_columns_ddl}",
        records,
    )


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate random synthetic words. Texts with different seeds share no long word sequence."""
    rng = Random(f"{language}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"changed{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def brute_force_connected_components(
    items: Iterable[Hashable], has_edge: Callable
) -> set[frozenset]:
    """Find connected components by comparing all pairs of items."""
    component_by_item = {item: frozenset([item]) for item in items}
    for left, right in combinations(list(component_by_item), 2):
        if right not in component_by_item[left] and has_edge(left, right):
            merged = component_by_item[left] | component_by_item[right]
            component_by_item.update(dict.fromkeys(merged, merged))
    return set(component_by_item.values())


def collect_by_doc_id(df: DataFrame) -> dict:
    """Collect rows as dicts, keyed by ``doc_id``."""
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def assert_columns_preserved(result_df: DataFrame, documents_df: DataFrame) -> None:
    """Assert that the result has the input's columns and types, and that ``CONFLICTING_COLUMNS`` are unchanged."""
    assert result_df.dtypes == documents_df.dtypes
    assert all(
        row[name] == name
        for row in result_df.toArrow().to_pylist()
        for name in CONFLICTING_COLUMNS
    )

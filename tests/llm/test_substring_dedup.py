"""Tests for passage deduplication, checked against brute-force paragraph and n-gram comparison."""

import re
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfward.llm import plans
from shelfward.llm.passages import Passages
from shelfward.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    replace_words,
    brute_force_connected_components,
    generate_text,
)
from tests.support import get_data_folder, collect_sorted_rows

PARAGRAPH = generate_text(1, 104)
PASSAGE = generate_text(2, 50)
SHORT = generate_text(3, 49)
LONG = generate_text(4, 60_000)
NEAR_DUPLICATE_TEXTS = [
    replace_words(generate_text(5, 150), *Random(seed).sample(range(150), 3))
    for seed in range(120)
]
ROWS = [
    (
        1,
        f"Heading\n{PARAGRAPH}\n{SHORT}\n{generate_text(10, 20)} {PASSAGE} {generate_text(11, 90)}",
    ),
    (
        2,
        f"😀 first\n {replace_words(PARAGRAPH, 30, 65).upper()} \n{generate_text(12, 60)}\n{SHORT}",
    ),
    (3, replace_words(PARAGRAPH, 10, 30, 65, 90)),
    (4, replace_words(PARAGRAPH, 20, 45, 75)),
    (
        5,
        f"{generate_text(13, 200)} {PASSAGE.replace(' ', chr(10), 30)} {generate_text(14, 200)}",
    ),
    (6, f"{generate_text(15, 50)}\n{generate_text(15, 50)}"),
    *2 * [(7, LONG)],
    (8, f"{replace_words(LONG, *range(0, 60_000, 100))}\nThe end."),
    (9, None),
    (10, ""),
    (None, PARAGRAPH),
]


def similar(left, right):
    left_shingles, right_shingles = (
        {*zip(*(text.lower().split()[offset:] for offset in range(5)))}
        for text in (left, right)
    )
    return 5 * len(left_shingles & right_shingles) >= 4 * len(
        left_shingles | right_shingles
    )


@pytest.fixture(scope="module")
def shortened(spark):
    result_df = remove_repeated_passages(make_documents_df(spark, ROWS))
    assert result_df.count() == len(ROWS)
    return collect_by_doc_id(result_df)


def test_lsh_banding_meets_target_recall():
    for threshold, expected_banding in ((0.8, (14, 4)), (0.5, (25, 2)), (1, (1, 64))):
        bands, rows = Passages(threshold=threshold).banding
        assert (bands, rows) == expected_banding and 1 - (
            1 - threshold**rows
        ) ** bands >= 0.999
    with pytest.raises(ValueError, match="min_words"):
        Passages(min_words=20)


def test_pairs_at_threshold_share_a_band_and_pass_verification():
    texts = [
        text
        for seed in range(1000)
        for text in (
            generate_text(seed, 94),
            replace_words(generate_text(seed, 94), 30, 60),
        )
    ]
    bands = [
        set(row["paragraphs"][0]["bands"])
        for row in Passages().sketch(pa.array(texts)).to_pylist()
    ]
    assert (
        sum(bool(left & right) for left, right in zip(bands[::2], bands[1::2])) >= 995
    )
    shingle_sets = (
        Passages()
        .shingle_sets(pa.array([*texts[:2], f"{texts[1]} more"]))
        .flatten()
        .field("payload")
    )
    assert Passages().similar(shingle_sets)[0, 1:].tolist() == [True, False]


def test_first_occurrences_and_edge_case_rows_are_unchanged(shortened):
    for doc_id in (1, 4, 7, 9, 10):
        assert (shortened[doc_id]["text"], shortened[doc_id]["removed"]) == (
            dict(ROWS)[doc_id],
            [],
        )


def test_removes_near_duplicate_paragraphs_and_keeps_short_duplicates(shortened):
    assert shortened[2]["text"] == f"😀 first\n  \n{generate_text(12, 60)}\n{SHORT}"
    assert shortened[2]["removed"] == [
        {"start": 9, "end": 9 + len(replace_words(PARAGRAPH, 30, 65)), "source_id": 1}
    ]
    assert [shortened[doc_id]["text"] for doc_id in (6, 8, None)] == [
        f"{generate_text(15, 50)}\n",
        "\nThe end.",
        "",
    ]


def test_near_duplicate_removal_is_transitive(shortened):
    assert not similar(PARAGRAPH, dict(ROWS)[3])
    assert (shortened[3]["text"], shortened[3]["removed"][0]["source_id"]) == ("", 1)


def test_detects_duplicate_passage_regardless_of_position(shortened):
    (span,) = shortened[5]["removed"]
    removed_words = dict(ROWS)[5][span["start"] : span["end"]].split()
    assert span["source_id"] == 1 and " ".join(removed_words) == PASSAGE


@pytest.mark.parametrize("window_words", [6, 9])
def test_removes_exactly_the_ngrams_seen_in_earlier_documents(spark, window_words):
    # One word per line rules out paragraph matches. The second and third sources are periodic.
    rng = Random(1)
    sources = [generate_text(6, 900).split(), ["la"] * 60, ["tic", "tac", "toe"] * 20]
    texts, seen, expected = [], set(), []
    for doc_id in range(150):
        sampled_sources = rng.choices(sources, weights=[8, 1, 1], k=rng.randrange(4))
        excerpts = (
            source[rng.randrange(len(source)) :][: rng.randrange(40)]
            for source in sampled_sources
        )
        words = sum(excerpts, []) if doc_id % 5 < 4 else rng.choice(texts).split()
        ngrams = [tuple(words[i : i + 12]) for i in range(len(words) - 11)]
        removed_indices = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(12)
        }
        expected.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
        texts.append("\n".join(words))
        seen.update(ngrams)
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), Passages(12, window_words)
    )
    assert [
        text.split() for _, text in collect_sorted_rows(result_df, "doc_id", "text")
    ] == expected


def test_clustering_many_near_duplicates_matches_brute_force(spark):
    result_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(NEAR_DUPLICATE_TEXTS)),
        Passages(150, 150),
        slice_size=8,
    )
    clusters = brute_force_connected_components(
        range(len(NEAR_DUPLICATE_TEXTS)),
        lambda i, j: similar(NEAR_DUPLICATE_TEXTS[i], NEAR_DUPLICATE_TEXTS[j]),
    )
    assert collect_sorted_rows(result_df.filter("text <> ''"), "doc_id") == sorted(
        (min(cluster),) for cluster in clusters
    )
    assert 1 < len(clusters) < len(NEAR_DUPLICATE_TEXTS)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_plan_removes_all_long_duplicates_and_preserves_unique_documents(spark):
    folder = get_data_folder("sf0.01")
    rows_by_id = collect_by_doc_id(plans.deduplicated_passages(spark, folder))
    first_doc_ids = {}
    first_positions = {}
    for doc_id, text in collect_sorted_rows(
        pq.read_table(f"{folder}/documents.parquet"), "doc_id", "text"
    ):
        row, words, offsets = (
            rows_by_id[doc_id],
            text.lower().split(),
            [word.start() for word in re.finditer(r"\S+", text)],
        )
        for i in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                != doc_id
            ):
                assert any(
                    span["start"] <= offsets[i] and offsets[i + 49] < span["end"]
                    for span in row["removed"]
                )
        ngram_hashes = [hash(tuple(words[i : i + 20])) for i in range(len(words) - 19)]
        is_new = [
            first_positions.setdefault(ngram_hash, (doc_id, i)) == (doc_id, i)
            for i, ngram_hash in enumerate(ngram_hashes)
        ]
        assert row["text"] == text or not all(is_new)
        assert (len(row["text"]), row["n_removed"]) == (
            len(text) - row["removed_chars"],
            len(row["removed"]),
        )

"""Tests for language identification against a reference naive Bayes and on held-out documents."""

import math
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfward.errors import InputError
from shelfward.llm import language_id, letters, plans
from shelfward.llm.language_id import (
    SMOOTHING,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from shelfward.llm.letters import extract_letters
from tests.llm.support import (
    SYLLABLES,
    assert_columns_preserved,
    collect_by_doc_id,
    make_documents_df,
    generate_text,
)
from tests.support import get_data_folder, get_final_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        (seed, generate_text(seed, 100, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    return fit_language_model(
        make_documents_df(
            spark,
            [
                *training_rows,
                (None, None, "en"),
                (9, "", "de"),
                (9, "unlabelled", None),
            ],
        )
    )


def test_extract_letters_normalizes_text_and_collapses_separators():
    code_points, offsets = extract_letters(pa.array(["E\u0301t3, ÉTÉ!", "", "?!", "𝐀"]))
    assert ("".join(map(chr, code_points)), list(offsets)) == (
        " ét été    𝐀 ",
        [0, 8, 9, 10, 13],
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("abE\u0301é𝐀 .1\n", max_size=40), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_splitting_into_blocks_preserves_ngram_and_letter_counts(texts, block_size):
    def count_ngrams_and_letters():
        ngram_counts, letter_counts = Counter(), Counter()
        for block in language_id._blocks(pa.array(texts)):
            row_indices = block.rows.repeat(np.diff(block.letters.offsets))
            for buckets in language_id._ngram_buckets(block):
                ngram_counts.update(
                    pair
                    for pair in zip(row_indices, buckets)
                    if pair[1] != language_id._NO_NGRAM
                )
            counts = language_id._letter_counts(
                block, np.ones(language_id._NO_NGRAM + 1, bool)
            )
            letter_counts.update(dict(zip(block.rows, counts.sum(axis=0))))
        return ngram_counts, letter_counts

    expected = count_ngrams_and_letters()
    with patch.object(letters, "BLOCK_SIZE", block_size):
        assert count_ngrams_and_letters() == expected


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    training_rows = [
        (1, "the cat", "en"),
        (1, "the cat", "en"),
        (2, "that hat", "en"),
        (3, "der Hut hat", "de"),
    ]

    def extract_ngrams(text):
        padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        return [
            padded[i : i + size]
            for size in range(1, 5)
            for i in range(len(padded) - size + 1)
        ]

    def compute_joint_score(text, language):
        vocabulary = {
            ngram
            for _, example, _ in training_rows
            for ngram in extract_ngrams(example)
        }
        class_examples = [
            example for _, example, label in training_rows if label == language
        ]
        counts = Counter(
            ngram for example in class_examples for ngram in extract_ngrams(example)
        )
        total = counts.total() + SMOOTHING * len(vocabulary)
        return (
            len(class_examples)
            * math.prod(
                (counts[ngram] + SMOOTHING) / total
                for ngram in extract_ngrams(text)
                if ngram in vocabulary
            )
            ** 0.25
        )

    coverage_by_text = {"hat": 1, "Der, 1 cat": 1, "x": 0, "taxi": 0.5}
    predictions = collect_by_doc_id(
        identify_languages(
            make_documents_df(spark, enumerate(coverage_by_text)),
            fit_language_model(make_documents_df(spark, training_rows)),
        )
    )
    for doc_id, (text, letter_coverage) in enumerate(coverage_by_text.items()):
        p_english = compute_joint_score(text, "en") / (
            compute_joint_score(text, "en") + compute_joint_score(text, "de")
        )
        assert predictions[doc_id]["lang_pred"] == ("en" if p_english > 0.5 else "de")
        assert predictions[doc_id]["score"] == pytest.approx(
            letter_coverage * max(p_english, 1 - p_english), abs=1e-5
        )


def test_classifies_every_row_on_full_text_without_shuffle(spark, model):
    mostly_german = f"{generate_text(1, 20_000)} {generate_text(2, 150_000, 'de')}"
    rows = [(1, None), (2, ""), (3, "12 € \u0301 ?"), (4, mostly_german, "en")]
    rows += 2 * [(None, generate_text(7, 3, "ru").upper())]
    result_df = identify_languages(make_documents_df(spark, rows), model)
    assert [
        (doc_id, language, round(score, 2))
        for doc_id, language, score in collect_sorted_rows(result_df)
    ] == [
        *2 * [(None, "ru", 1)],
        *((doc_id, "und", 0) for doc_id in (1, 2, 3)),
        (4, "de", 1),
    ]
    assert (
        "Exchange" not in get_final_plan(result_df)
        and get_final_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_breaks_ties_alphabetically_by_language(spark):
    documents_df = make_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert collect_sorted_rows(
        identify_languages(documents_df, fit_language_model(documents_df))
    ) == [(1, "a", 0.5), (2, "a", 0.5)]
    with pytest.raises(InputError, match="more than 1 different"):
        fit_language_model(documents_df, max_languages=1)


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    documents_df = make_documents_df(
        spark,
        [
            (1, generate_text(8, 9)),
            (2, generate_text(8, 9, "de")),
            (3, None),
            (4, "..."),
            (5, "日本語 " * 99),
        ],
    )
    assert collect_sorted_rows(filter_by_language(documents_df, model), "doc_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        filter_by_language(documents_df, model, wanted=("de",)), "doc_id"
    ) == [(2,)]
    assert_columns_preserved(filter_by_language(documents_df, model), documents_df)


def test_model_without_labels_predicts_undetermined(spark, model):
    documents_df = make_documents_df(spark, [(1, "words"), (2, "42")])
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(identify_languages(documents_df, empty_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert collect_sorted_rows(
        filter_by_language(documents_df, empty_model), "doc_id"
    ) == [(1,)]
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_document_languages_is_accurate_on_held_out_documents(spark):
    data_dir = get_data_folder("sf0.01")
    predictions_df = plans.document_languages(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    held_out = collect_sorted_rows(
        predictions_df.filter("held_out"), "lang", "lang_pred"
    )
    assert len(held_out) > 200 and sum(
        label == prediction for label, prediction in held_out
    ) > 0.97 * len(held_out)

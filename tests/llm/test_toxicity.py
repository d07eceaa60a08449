"""Tests for the positive-unlabelled (PU) toxicity classifier. The small corpus uses made-up insults."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfward.errors import InputError
from shelfward.llm import letters, plans, toxicity
from shelfward.llm.pu_learning import (
    logistic_loss,
    risk_gradient,
    sigmoid,
    sigmoid_loss,
)
from shelfward.llm.toxicity import (
    estimate_class_prior,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_data_folder, get_final_plan, collect_sorted_rows, table

INSULTS = ("blorp", "Zibbak", "quaxo")


def generate_sample_text(seed):
    """Generate a text, inserting two insults when the seed is a multiple of five."""
    insults = (
        f", {INSULTS[seed % 3]}s and {INSULTS[(seed + 1) % 3]}! "
        if seed % 5 == 0
        else " "
    )
    return generate_text(seed, 30) + insults + generate_text(-seed, 30)


def ids(spark, values):
    return table(spark, "doc_id long", zip(values))


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a quarter of the toxic documents labelled positive and the rest unlabelled."""
    documents_df = make_documents_df(
        spark,
        [
            *((seed, generate_sample_text(seed)) for seed in range(900)),
            (None, None),
            (900, ""),
            (900, ""),
        ],
    )
    return fit_toxicity_model(
        documents_df,
        ids(spark, [*range(0, 900, 20), 0, None, 900, -1]),
        0.2,
        max_unlabelled=600,
    )


@pytest.mark.parametrize(
    "positive_margin", [-1.0, 6.0], ids=["plausible", "overfitted"]
)
@pytest.mark.parametrize("loss", [logistic_loss, sigmoid_loss])
def test_non_negative_pu_risk_gradient_matches_finite_differences(
    positive_margin, loss
):
    is_positive, prior = np.arange(6) < 2, 0.4

    def objective(margins):
        positives = margins[is_positive]
        unlabelled = margins[~is_positive]
        negative_risk = loss(unlabelled)[0].mean() - prior * loss(positives)[0].mean()
        assert (negative_risk < 0) == (positive_margin > 0)
        return (
            -negative_risk
            if negative_risk < 0
            else prior * loss(-positives)[0].mean() + negative_risk
        )

    margins = np.array([positive_margin, positive_margin + 1, -3, -2, -1, 0])
    numerical_gradient = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(6) * 1e-6
    ]
    assert risk_gradient(margins, is_positive, prior, loss) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_detects_unlabelled_and_unseen_toxic_documents(spark, model):
    scored_df = score_toxicity(
        make_documents_df(
            spark, ((seed, generate_sample_text(seed)) for seed in range(1200))
        ),
        model,
    )
    assert collect_sorted_rows(scored_df.filter("predicted = 1"), "doc_id") == [
        *zip(range(0, 1200, 5))
    ]


def test_scores_edge_case_rows_without_truncation_or_shuffle(spark, model):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " BLORPS, quaxo, zibbak" * 100),
        *2 * [(None, generate_sample_text(5))],
    ]
    scored_df = score_toxicity(make_documents_df(spark, rows), model)
    assert collect_sorted_rows(scored_df, "doc_id", "predicted") == [
        (None, 1),
        (None, 1),
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    assert collect_sorted_rows(scored_df.filter("doc_id <= 2"), "score") == 2 * [
        (sigmoid(model.intercept),)
    ]
    assert (
        "Exchange" not in get_final_plan(scored_df)
        and score_toxicity(make_documents_df(spark, []), model).count() == 0
    )


@pytest.mark.parametrize("block_size", [1, 7, 300])
def test_features_are_independent_of_block_size(monkeypatch, block_size):
    texts = pa.array(
        [
            generate_sample_text(5),
            "",
            "short",
            "E\u0301te\u0301... " * 50,
            generate_sample_text(10),
        ]
    )

    def extract_features():
        hashes = toxicity._distinct_features_per_text(texts)
        return hashes, *toxicity._feature_matrix(texts, np.unique(hashes)[::2])

    expected = extract_features()
    monkeypatch.setattr(letters, "BLOCK_SIZE", block_size)
    np.testing.assert_equal(extract_features(), expected)


def test_peak_memory_per_character_is_bounded_for_long_text():
    text = f"{generate_text(1, 10_000)} " * 100
    texts = pa.array([text])
    tracemalloc.start()
    toxicity._feature_matrix(texts, np.ones(1, np.uint64))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 10 * len(text)


@pytest.mark.parametrize(
    "rows", [[], [(1, "words")]], ids=["no documents", "none confirmed"]
)
def test_score_falls_back_to_prior_without_positive_examples(spark, rows):
    model = fit_toxicity_model(
        make_documents_df(spark, rows), ids(spark, [7]), prior=0.5
    )
    assert collect_sorted_rows(
        score_toxicity(make_documents_df(spark, [(1, "words")]), model, threshold=0.5)
    ) == [(1, 0.5, 1)]
    with pytest.raises(InputError, match="prior"):
        fit_toxicity_model(make_documents_df(spark, rows), ids(spark, []), prior=1)


def test_class_prior_counts_each_labelled_document_once(spark):
    labels = [(1, 1), (1, 0), (1, 1), (2, 0), (3, 0), (4, None), (None, 1)]
    assert estimate_class_prior(table(spark, "doc_id long, toxic int", labels)) == 2 / 5


def test_plan_has_high_precision_and_recall_on_held_out_documents(spark):
    folder = get_data_folder("sf0.1")
    evaluation_df = plans.document_toxicity(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(evaluation_df.filter("held_out"), "toxic", "predicted")
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[1, 1] > 30 * confusion_matrix[0, 1]
    )

"""Tests for BiGRU gradients and language identification on synthetic languages."""

import random

import numpy as np
import pytest

from patentloom.llm.language import fit_languages, identify_language
from patentloom.llm.recurrent import (
    PAD,
    BiGRU,
    compute_gradients,
    predict_positions,
    init_network,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, with_conflicting_columns

# The first two languages have the same character frequencies and differ only in character order.
SYLLABLES = {
    "forth": ["abc", "def"],
    "back": ["cba", "fed"],
    "rare": ["жа", "ми", "ko"],
}
SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng, language, num_words):
    syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def make_small_network():
    return BiGRU(
        *(
            param.astype(float)
            for param in init_network(3, 2, np.random.default_rng(21))
        )
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(22)
    languages = ["forth"] * 300 + ["back"] * 50 + ["rare"] * 3
    rows = [
        (n, generate_text(rng, language, 40), language)
        for n, language in enumerate(languages)
    ]
    rows += [
        (900, None, "back"),
        (901, "", "mute"),
        (902, "abc", None),
        (None, "abc", "forth"),
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame([*rows, rows[0]], SCHEMA))
    return fit_languages(docs_df, max_documents=60, steps=150)


def test_backpropagation_matches_finite_differences():
    network = make_small_network()
    rng = np.random.default_rng(23)
    symbols = rng.integers(3, size=(6, 2))
    targets = rng.integers(2, size=(6, 2))
    symbols[4:, 1] = PAD

    def compute_loss():
        target_probs = np.take_along_axis(
            predict_positions(network, symbols), targets[:, None], 1
        )[:, 0]
        return -np.log(target_probs[symbols != PAD]).mean()

    for weights, gradients in zip(
        network, compute_gradients(network, symbols, targets)
    ):
        perturbation = 1e-6 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_plus = compute_loss()
        weights -= 2 * perturbation
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradients * perturbation).sum(), rel=1e-5
        )
        weights += perturbation


def test_predictions_use_bidirectional_context_and_ignore_padding():
    sequences = [[1, 2, 3, PAD], [9, 2, 3, PAD], [1, 2, 9, PAD]]
    probs = predict_positions(make_small_network(), np.array(sequences).T)
    assert len(set(probs[1, 0])) == 3
    unpadded_probs = predict_positions(make_small_network(), np.array([[1], [2], [3]]))
    assert probs[:3, :, :1] == pytest.approx(unpadded_probs)


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(24)
    languages = list(SYLLABLES) * 30
    rows = [
        (n, generate_text(rng, language, rng.randint(2, 90)))
        for n, language in enumerate(languages)
    ]
    predictions_df = identify_language(documents(spark, rows), model)
    assert_rows_equal(
        predictions_df.filter("score > 0.6").select("doc_id", "lang_pred"),
        enumerate(languages),
    )


def test_long_text_probabilities_are_pooled_over_all_bytes(spark, model):
    rng = random.Random(25)
    text = f"{generate_text(rng, 'forth', 30_000)} {generate_text(rng, 'back', 70_000)}"
    row = identify_language(documents(spark, [(1, text)]), model).first()
    assert row.lang_pred == "back"
    assert row.probabilities == pytest.approx(
        {"back": 0.7, "forth": 0.3, "rare": 0}, abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 — 34 €!"),
        (None, "жами"),
        (5, "abc def"),
        (5, "abc def"),
    ]
    predictions = identify_language(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + [
        "rare",
        "forth",
        "forth",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0]


def test_handles_empty_or_single_language_training_data(spark):
    empty_df, single_lang_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([], [(1, "abc", "only")])
    )
    assert identify_language(empty_df, fit_languages(single_lang_df)).count() == 0
    assert identify_language(single_lang_df, fit_languages(empty_df)).first()[:3] == (
        1,
        "und",
        0,
    )
    assert identify_language(single_lang_df, fit_languages(single_lang_df)).first()[
        :3
    ] == (1, "only", 1)

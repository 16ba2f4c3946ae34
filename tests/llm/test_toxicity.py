"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import random

import numpy as np
import pytest

from patentloom.llm.learning import sigmoid
from patentloom.llm.toxicity import fit_toxicity, risk_gradients, score_toxicity
from tests.llm.corpora import documents, prose, with_conflicting_columns

INSULTS = ["blizzgup", "fwovx", "glubjy", "hwyzzle", "pflugz"]


def make_corpus(count, seed):
    """Yield ``(doc_id, text)`` rows in which every fifth document is toxic."""
    rng = random.Random(seed)
    for doc_id in range(count):
        words = prose(rng, rng.randint(5, 120)).split()
        for _ in range(3 if doc_id % 5 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield doc_id, " ".join(words)


def collect_toxicity_scores(spark, rows, model):
    docs_df = with_conflicting_columns(documents(spark, rows))
    return [row.score for row in score_toxicity(docs_df, model).collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_corpus(1_000, 16),
        (None, "no id"),
        (1_005, None),
        (1_020, ""),
        (1_020, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return fit_toxicity(
        docs_df, docs_df.filter("doc_id % 15 = 0 OR doc_id IS NULL"), prior=0.2
    )


@pytest.mark.parametrize("shift, corrected", [(0.0, False), (4.0, True)])
def test_non_negative_pu_risk_gradients_match_finite_differences(shift, corrected):
    is_labelled = np.arange(12) < 4
    margins = np.random.default_rng(17).normal(size=12) + np.where(
        is_labelled, shift, -shift
    )

    def objective(margins):
        negative_risk = (
            sigmoid(margins[~is_labelled]).mean()
            - 0.3 * sigmoid(margins[is_labelled]).mean()
        )
        assert (negative_risk < 0) == corrected
        return (
            -negative_risk
            if corrected
            else 0.3 * sigmoid(-margins[is_labelled]).mean() + negative_risk
        )

    numeric_gradients = [
        (objective(margins + d) - objective(margins - d)) / 2e-6
        for d in 1e-6 * np.eye(12)
    ]
    assert risk_gradients(margins, is_labelled, 0.3) == pytest.approx(
        numeric_gradients, abs=1e-8
    )


def test_classifies_unseen_documents_despite_mostly_unlabelled_positives(spark, model):
    flagged = [
        score >= 0.5
        for score in collect_toxicity_scores(spark, list(make_corpus(300, 18)), model)
    ]
    assert flagged == [doc_id % 5 == 0 for doc_id in range(300)]


def test_scores_null_empty_long_and_duplicate_documents(spark, model):
    long_text = prose(random.Random(19), 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} FWOVX, Pflugzes!"),
        (None, "glubjy fwovx"),
    ]
    null_score, empty_score, clean_score, *toxic_scores = collect_toxicity_scores(
        spark, [*rows, rows[-1]], model
    )
    assert (
        null_score == empty_score
        and max(empty_score, clean_score) < 0.5 < min(toxic_scores)
        and len(toxic_scores) == 3
    )


def test_term_frequency_is_capped_at_three(spark, model):
    once, twice, thrice, many_times = collect_toxicity_scores(
        spark, [(n, "fwovx " * n) for n in (1, 2, 3, 500)], model
    )
    assert once < twice < thrice == many_times


def test_scores_default_to_prior_without_labelled_examples(spark):
    empty_df = documents(spark, [])
    assert (
        collect_toxicity_scores(spark, [], fit_toxicity(empty_df, empty_df, 0.0)) == []
    )
    prior_only_model = fit_toxicity(
        documents(spark, make_corpus(20, 20)), empty_df, 0.1
    )
    assert collect_toxicity_scores(
        spark, [(1, "fwovx"), (2, None)], prior_only_model
    ) == pytest.approx([0.1, 0.1])

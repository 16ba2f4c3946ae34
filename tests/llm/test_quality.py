"""Test the conditional random field (CRF) against brute-force enumeration and on unseen documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from patentloom.llm import quality
from patentloom.llm.learning import sigmoid
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, prose, with_conflicting_columns


def junk(rng, words):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    clean_words = prose(rng, words).split()
    return rng.choice(
        [
            "!! ".join(clean_words).upper(),
            "### ".join(clean_words),
            f"{clean_words[0]} " * words,
        ]
    )


def generate_paragraphs(rng, generate_line):
    return "\n".join(
        generate_line(rng, rng.randint(8, 60)) for _ in range(rng.randint(1, 6))
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(10)
    rows = [(n, generate_paragraphs(rng, prose if n % 4 else junk)) for n in range(200)]
    label_rows = [(n, min(n % 4, 1)) for n in range(203)] + [
        (1, None),
        (None, 0),
        (5, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (200, None), (201, ""), rows[7]])
    )
    return quality.fit_quality(docs_df, labels(spark, label_rows))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(11)
    emissions = rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    offsets, expected = np.array([0, 1, 1, 7, 11]), []
    for start, end in pairwise(offsets):
        label_sequences = np.array(list(product([0, 1], repeat=end - start)), int)
        transition_scores = transitions[
            label_sequences[:, :-1], label_sequences[:, 1:]
        ].sum(axis=1)
        weights = np.exp(label_sequences @ emissions[start:end] + transition_scores)
        expected += list(weights @ label_sequences / weights.sum())
    forward, backward = quality.forward_backward(emissions, offsets, transitions)
    assert sigmoid(forward + backward - emissions) == pytest.approx(expected)


def test_crf_learns_label_from_previous_line_features():
    features = np.random.default_rng(12).choice([-1.0, 1.0], size=(600, 1))
    crf = quality.train_crf(
        features, np.roll(features[:, 0] > 0, 1), np.arange(0, 601, 20)
    )
    current_weight, previous_weight, next_weight = crf.weights[0]
    assert previous_weight > 3 and abs(current_weight) < 1 and abs(next_weight) < 1


def test_classifies_unseen_documents(spark, model):
    rng = random.Random(13)
    rows = [(n, generate_paragraphs(rng, prose if n % 2 else junk)) for n in range(200)]
    assert_rows_equal(
        quality.filter_by_quality(documents(spark, rows), model), rows[1::2]
    )
    assert np.trace(model.transitions) > np.trace(model.transitions[::-1])


def test_score_weights_lines_by_length_without_truncation(spark, model):
    rng = random.Random(14)
    good_lines = [prose(rng, 40)[:200] for _ in range(3_000)]
    bad_lines = [junk(rng, 400)[:600] for _ in range(3_000)]
    docs_df = documents(spark, [(1, "\n".join(good_lines + bad_lines))])
    assert quality.score_quality(docs_df, model).first().score == pytest.approx(
        0.25, abs=0.03
    )
    lines_df = quality.label_lines(docs_df, model)
    assert (
        lines_df.count() == 6_000
        and lines_df.filter("(p_good > 0.5) != (line < 3000)").count() <= 2
    )


def test_handles_edge_case_rows(spark, model):
    text = prose(random.Random(15), 50)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n\n"),
        (4, text),
        (4, text),
        (None, f"\n{text}\n\n"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert scores[:3] == [0, 0, 0] and scores[3] == scores[4] and min(scores[3:]) > 0.8
    assert_rows_equal(quality.filter_by_quality(docs_df, model), docs_df.collect()[3:])


def test_empty_tables(spark):
    untrained_model = quality.fit_quality(documents(spark, []), labels(spark, []))
    assert quality.score_quality(documents(spark, []), untrained_model).count() == 0
    assert_rows_equal(
        quality.score_quality(documents(spark, [(1, "a\nb")]), untrained_model),
        [(1, 0.5)],
    )

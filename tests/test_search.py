"""Tests for keyword and prior-art search against plain Python scores on synthetic texts."""

import random
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date
from math import log

import numpy as np
import pytest
from patentloom.plans.search import build_index, search
from tests.compare import assert_rows_equal
from tests.test_text_models import sources


def test_hits_are_ranked_by_bm25_from_the_latest_index(spark, tmp_path):
    build_index(*sources(spark, [("old", None, "acid")])[:2], str(tmp_path))
    patents = [("1", None, "Acid, acid")] * 2 + [
        ("10", None, "resin"),
        ("9", None, "RESIN"),
    ]
    abstracts = [("1", "Acid, acid"), ("1", None), ("no such patent", "acid")]
    build_index(
        *sources(spark, [*patents, ("4", None, None)], abstracts)[:2], str(tmp_path)
    )

    # The corpus has six tokens across four patents, so the average document length is 1.5.
    acid_score = log(1 + 3.5 / 1.5) * 2.2 * 4 / (4 + 1.2 * (0.25 + 0.75 * 4 / 1.5))
    resin_score = log(1 + 2.5 / 2.5) * 2.2 / (1 + 1.2 * (0.25 + 0.75 / 1.5))
    two_term_query = "resin-ACID acid"
    hits_df = search(
        spark,
        str(tmp_path),
        [two_term_query, two_term_query, "resin", "glue", "?"],
        hits=2,
    )
    expected = [
        (two_term_query, 1, "1", acid_score),
        (two_term_query, 2, "10", resin_score),
    ]
    assert_rows_equal(
        hits_df,
        [*expected, ("resin", 1, "10", resin_score), ("resin", 2, "9", resin_score)],
    )
    assert search(spark, str(tmp_path), []).isEmpty()


def brute_force_similarities(patents, abstracts):
    """Return the patent IDs and each patent's cosine similarity to every strictly earlier one."""
    patent_terms = defaultdict(set)
    date_ordinals = defaultdict(list)
    for patent_id, _, date_str, title, _ in patents.collect():
        patent_terms[patent_id] |= {
            term.lower() for term in re.findall(r"[^\W_]+", title or "")
        }
        if re.fullmatch(r"\d{4}-\d\d-\d\d", date_str or ""):
            with suppress(ValueError):
                date_ordinals[patent_id].append(
                    date.fromisoformat(date_str).toordinal()
                )
    for patent_id, abstract in abstracts.collect():
        if patent_id in patent_terms:
            patent_terms[patent_id] |= {
                term.lower() for term in re.findall(r"[^\W_]+", abstract or "")
            }
    vocabulary = set().union(*patent_terms.values())
    term_matrix = np.array(
        [[term in terms for term in vocabulary] for terms in patent_terms.values()],
        float,
    )
    vectors = term_matrix * np.log(len(term_matrix) / term_matrix.sum(axis=0))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)
    earliest_dates = np.array(
        [min(date_ordinals[patent_id], default=np.nan) for patent_id in patent_terms]
    )
    return list(patent_terms), vectors @ vectors.T * (
        earliest_dates[:, None] > earliest_dates
    )

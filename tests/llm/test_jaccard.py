"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import pytest

from patentloom.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    shingles,
    with_conflicting_columns,
)


def brute_force_clusters(rows, threshold=0.75, width=5):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    min_similarity = Fraction(str(threshold))
    neighbors = {
        a: [
            b
            for b, y in shingle_sets.items()
            if a != b and x and len(x & y) >= min_similarity * len(x | y)
        ]
        for a, x in shingle_sets.items()
    }
    component_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (a, len(shingle_sets[a]), component_ids[a], len(neighbors[a]))
        for a in shingle_sets
    ]


def make_near_duplicate_corpus():
    """Return rows with near-threshold clusters, an edit chain, exact duplicates and shared boilerplate."""
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(40)]
    for num_words, cluster_size in [(60, 120), (200, 12), (3_000, 4), *[(25, 3)] * 15]:
        base = prose(rng, num_words)
        texts += [
            replace_random_words(rng, base, rng.randint(0, 1 + num_words // 40))
            for _ in range(cluster_size)
        ]
    for _ in range(30):
        texts.append(
            replace_random_words(
                rng, texts[-1] if len(texts[-1]) > 500 else prose(rng, 100), 2
            )
        )
    boilerplate = prose(rng, 70)
    texts += [f"{prose(rng, rng.randint(1, 25))} {boilerplate}" for _ in range(60)]
    # Templated texts that are connected directly, only via the unfilled template, or not at all.
    for suffix_words, template_copies in [(2, 0), (12, 1), (12, 0)]:
        template = prose(rng, 50)
        texts += [f"{template} {prose(rng, suffix_words)}" for _ in range(8)] * 2 + [
            template
        ] * template_copies
    texts += [texts[0]] * 100 + [" ".join(rng.choices("ab", k=40)) for _ in range(30)]
    return list(zip(rng.sample(range(-1_000, 2**62), len(texts)), texts))


@pytest.mark.parametrize("threshold, width, block_rows", [(0.75, 5, 512), (0.6, 3, 16)])
def test_finds_all_similar_pairs_regardless_of_block_size(
    spark, threshold, width, block_rows
):
    rows = make_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, rows), threshold, width, block_rows
    )
    assert_rows_equal(components_df, brute_force_clusters(rows, threshold, width))


def test_handles_edge_case_rows(spark):
    long_text = prose(random.Random(2), 150_000)
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, "Two Words"), (5, "two\nwords")],
        *[
            (6, "É"),
            (7, "é"),
            (8, "a b c d e f g"),
            (9, "a b c d e f g h"),
            (10, "c d e f g h i"),
        ],
        *[(11, long_text), (12, long_text + " more")],
    ]
    docs_df = documents(spark, [*rows, (None, "two words"), (6, "É"), (8, "a")])
    expected = brute_force_clusters(rows)
    assert (9, 4, 8, 1) in expected, "a similarity of exactly 0.75 is a link"
    assert_rows_equal(jaccard_components(with_conflicting_columns(docs_df)), expected)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "the same"),
        (2, "The same"),
        (2, "The same"),
        (4, None),
        (5, None),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df, docs_df.filter("doc_id IN (2, 4, 5)").distinct().collect()
    )


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).count() == 0

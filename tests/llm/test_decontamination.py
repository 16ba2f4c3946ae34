"""Test containment search against a brute-force comparison of all document-item pairs."""

import random
import string

import pytest

from patentloom.llm.decontamination import (
    decontaminate,
    find_contamination,
    sketch_length,
)
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    shingles,
    with_conflicting_columns,
)

SEPARATORS = string.whitespace + string.punctuation


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(rows, items):
    item_shingles = [
        (item_id, shingles(text, 5, SEPARATORS)) for item_id, text in set(items)
    ]
    for doc_id, text in rows:
        doc_set = shingles(text, 5, SEPARATORS)
        for item_id, item_set in item_shingles:
            if item_set and 4 * len(item_set & doc_set) >= 3 * len(item_set):
                yield doc_id, item_id, len(item_set & doc_set), len(item_set), len(
                    item_set & doc_set
                ) / len(item_set)


def make_contaminated_corpus():
    """Return documents and the benchmark items they quote verbatim, truncated, edited or uppercased."""
    rng = random.Random(5)
    items = [
        (n, prose(rng, num_words))
        for n, num_words in enumerate([5, 6, 8, 14, 30, 60, 200, 900] * 3)
    ]
    quotes = []
    for _, item in items:
        truncated = " ".join(
            item.split()[: round(rng.uniform(0.6, 1) * len(item.split()))]
        )
        quotes += [
            item,
            item.upper().replace(" ", ",\n"),
            truncated,
            replace_random_words(rng, item, 2),
            "",
        ]
    texts = [
        f"{prose(rng, rng.randint(1, 400))} {quote} {prose(rng, 9)}" for quote in quotes
    ]
    return (
        list(enumerate([*texts, prose(rng, 120_000) + items[3][1] + items[4][1]])),
        items,
    )


@pytest.mark.parametrize("index_bytes", [1 << 24, 10_000])
def test_matches_brute_force_regardless_of_index_block_count(spark, index_bytes):
    rows, items = make_contaminated_corpus()
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, items)
    expected = list(brute_force_contamination(rows, items))
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df, index_bytes=index_bytes), expected
    )
    contaminated_ids = {row[0] for row in expected}
    clean_rows = [row for row in rows if row[0] not in contaminated_ids]
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df, index_bytes=index_bytes), clean_rows
    )


def test_handles_edge_case_rows(spark):
    quote = "a b c d e f g"
    items = [
        (1, f"{quote} h"),
        (1, f"{quote} h"),
        (2, None),
        (3, ""),
        (None, "too short"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, quote),
        (3, quote),
        (None, "Too short!"),
        (4, "not too short"),
    ]
    rows.append((5, "short too"))
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = benchmark(spark, items)
    expected = [(3, 1, 3, 4, 0.75), (3, 1, 3, 4, 0.75), (None, None, 1, 1, 1.0)]
    expected.append((4, None, 1, 1, 1.0))
    assert_rows_equal(
        find_contamination(docs_df, with_conflicting_columns(benchmark_df)), expected
    )
    assert_rows_equal(
        decontaminate(docs_df, benchmark_df),
        docs_df.filter("doc_id IN (1, 2, 5)").collect(),
    )


def test_short_items_are_found_inside_longer_documents(spark):
    items = list(enumerate(["w", "x y", "p q r", "b c d f", "g h j l v"]))
    rng = random.Random(7)
    contaminated_rows = [
        (n, f"{prose(rng, 50)} “{item.upper()}” {prose(rng, 50)}") for n, item in items
    ]
    clean_rows = [(5, "ww y x p q z r b c d"), (6, "f x"), (7, "y")]
    docs_df = documents(spark, contaminated_rows + clean_rows)
    benchmark_df = benchmark(spark, items)
    assert_rows_equal(
        find_contamination(docs_df, benchmark_df), [(n, n, 1, 1, 1.0) for n, _ in items]
    )
    assert_rows_equal(decontaminate(docs_df, benchmark_df), clean_rows)


def test_items_are_found_in_scripts_without_spaces(spark):
    # Synthetic questions and documents.
    items = [(1, "哪一种金属在室温下是液体？"), (2, "แมวกินปลา"), (3, "ねこ")]
    rows = [
        (1, "他问哪一种金属在室温下是液体呢"),
        (2, "วันนี้แมวกินปลาทู"),
        (3, "あのねこだ"),
    ]
    docs_df = documents(spark, [*rows, (4, "哪一种金属最重"), (5, None)])
    expected = [(1, 1, 8, 8, 1.0), (2, 2, 5, 5, 1.0), (3, 3, 1, 1, 1.0)]
    assert_rows_equal(find_contamination(docs_df, benchmark(spark, items)), expected)


def test_empty_tables(spark):
    rows = [(1, "a b c d e")]
    assert find_contamination(documents(spark, []), benchmark(spark, rows)).count() == 0
    assert find_contamination(documents(spark, rows), benchmark(spark, [])).count() == 0
    assert (
        decontaminate(documents(spark, rows), benchmark(spark, [(1, "")])).count() == 1
    )


def test_sketch_length_stays_small_for_long_items():
    assert sketch_length(8, 6, 2, 1e-9) == 4
    assert sketch_length(100_000, 75_000, 2, 1e-9) == 18

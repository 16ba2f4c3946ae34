"""Test repeated passage detection against brute-force sliding window counts."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import documents as document_steps
from patentloom.llm.repeats import (
    extract_repeat_spans,
    remove_repeats,
    find_repeat_groups,
    find_repeated_word_spans,
)
from patentloom.llm.suffix_array import maximal_repeats
from patentloom.llm.texts import to_texts
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)


def brute_force_byte_repeats(rows, length):
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_counts = Counter(
        hash(data[pos : pos + length])
        for data in texts.values()
        for pos in range(len(data) - length + 1)
    )
    for doc_id, data in texts.items():
        repeat_mask = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if window_counts[hash(data[pos : pos + length])] > 1:
                repeat_mask[pos : pos + length] = True
        runs = (
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        )
        retained = np.frombuffer(data, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained


def brute_force_word_repeats(rows, length):
    windows_by_doc = {}
    for doc_id, text in rows:
        words = tuple((text or "").encode().lower().split())
        windows_by_doc[doc_id] = [
            words[pos : pos + length] for pos in range(len(words) - length + 1)
        ]
    window_counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    for doc_id, windows in windows_by_doc.items():
        spans = []
        for pos, window in enumerate(windows):
            if window_counts[window] > 1:
                start = spans.pop()[0] if spans and pos <= spans[-1][1] else pos
                spans.append((start, pos + length))
        yield doc_id, spans


def assert_repeats_removed(result_df, rows, length):
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_df.collect()
    ]
    assert sorted(actual) == sorted(brute_force_byte_repeats(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=3, max_size=14), min_size=1, max_size=4),
    st.integers(1, 3),
)
def test_finds_every_maximal_repeat_with_all_occurrences(chunks, min_length):
    occurrences = defaultdict(set)
    for chunk_index, chunk in enumerate(chunks):
        for start in range(len(chunk)):
            for end in range(start + min_length, len(chunk) + 1):
                occurrences[chunk[start:end]].add((chunk_index, start))

    def is_maximal(passage):
        left_contexts = {
            chunks[n][pos - 1] if pos else n for n, pos in occurrences[passage]
        }
        right_contexts = {
            chunks[n][pos + len(passage) :][:1] or n for n, pos in occurrences[passage]
        }
        return len(left_contexts) > 1 and len(right_contexts) > 1

    batches = maximal_repeats(
        to_texts(pa.array(chunks)), np.zeros(len(chunks), bool), min_length
    )
    actual = {
        batch.suffixes[first][:length].decode(): set(
            zip(batch.pieces[first:end].tolist(), batch.starts[first:end].tolist())
        )
        for batch in batches
        for first, end, length in batch.intervals
    }
    assert actual == {
        passage: occurrences[passage] for passage in occurrences if is_maximal(passage)
    }


@pytest.mark.parametrize("length, crowd", [(400, 1_024), (40, 3)])
def test_spans_are_exact_when_skewed_keys_are_split(spark, length, crowd):
    rng = random.Random(length)
    passage = prose(rng, length // 4, "aeéñk")
    base = prose(rng, 300)
    texts = [
        f"{prose(rng, rng.randint(1, 70))}{passage}{prose(rng, 60)}" for _ in range(60)
    ]
    texts += [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(30)]
    texts += [prose(rng, 100) for _ in range(10)] + [texts[0]] * 50
    texts += [
        "spam " * 700,
        "x" * length,
        "y" * (length + 1),
        *["z" * (length - 1)] * 2,
    ]
    for length_delta in (-1, 0, 1):
        shared = prose(rng, length)[: length + length_delta]
        texts += [f"<{shared}>", f"[{shared}]"]
    texts += ["".join(rng.choices(["ab" * 9, "c"], k=200)) for _ in range(5)]
    rows = list(enumerate(texts))
    assert_repeats_removed(
        extract_repeat_spans(documents(spark, rows), length, crowd), rows, length
    )


def test_handles_edge_case_rows_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(document_steps, "BROADCAST_ROWS", 0)
    long_text = prose(random.Random(3), 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text + long_text[5_000:6_000]),
        (4, long_text[:399]),
        (5, long_text[399:798]),
    ]
    rows.append((6, prose(random.Random(4), 200)))
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, rows[-1], (None, long_text)])
    )
    assert_repeats_removed(extract_repeat_spans(docs_df), rows, 400)


@pytest.mark.parametrize("length, crowd", [(51, 1_024), (5, 3)])
def test_word_spans_are_exact_regardless_of_word_length(spark, length, crowd):
    rng = random.Random(length)
    passage = prose(rng, length, "aeéñk")
    base = prose(rng, 300)
    texts = [
        f"{prose(rng, rng.randint(1, 70))} {passage} {prose(rng, 60)}"
        for _ in range(100)
    ]
    texts += [replace_random_words(rng, base, rng.randint(0, 6)) for _ in range(30)]
    texts += [
        None,
        "",
        " \n",
        "spam " * 700,
        "x " * length,
        "y " * (length + 1),
        prose(rng, 200),
    ]
    for length_delta in (-1, 0, 1):
        shared = prose(rng, length + length_delta)
        texts += [f"< {shared} >", f"[ {shared} ]".upper().replace(" ", "\t\n")]
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, *rows[-7:], (None, texts[-7])])
    )
    actual = find_repeated_word_spans(docs_df, length, crowd).collect()
    expected = [
        (doc_id, spans)
        for doc_id, spans in brute_force_word_repeats(rows, length)
        if spans
    ]
    assert (
        sorted((doc_id, list(map(tuple, spans))) for doc_id, spans in actual)
        == expected
    )


def test_repeat_group_lists_all_occurrences(spark):
    passage = "0123456789abcdefghij"
    rows = [
        (1, f"A{passage}B{passage}C"),
        (2, f"DE{passage}"),
        (3, passage),
        (4, passage[1:]),
    ]
    groups_df = find_repeat_groups(documents(spark, rows), min_length=20)
    assert_rows_equal(
        groups_df.drop("group_id"), [(1, 1, 20), (1, 22, 20), (2, 2, 20), (3, 0, 20)]
    )
    assert groups_df.select("group_id").distinct().count() == 1


def test_repeat_groups_are_maximal_and_complete_across_chunks(spark):
    rng = random.Random(28)
    passage, base = prose(rng, 1_000), prose(rng, 400)
    texts = [
        f"A{passage}B",
        f"CD{passage}E",
        f"F{passage[:2_000]}G",
        passage[3_000:5_000],
    ]
    texts += [replace_random_words(rng, base, 3) for _ in range(6)]
    groups = defaultdict(set)
    covered_positions = [set() for _ in texts]
    for doc_id, start, length, group_id in find_repeat_groups(
        documents(spark, enumerate(texts))
    ).collect():
        groups[group_id, texts[doc_id][start : start + length]].add((doc_id, start))
        covered_positions[doc_id] |= set(range(start, start + length))

    assert (
        len({group_id for group_id, _ in groups})
        == len({text for _, text in groups})
        == len(groups)
    )
    assert {passage, passage[:2_000], passage[3_000:5_000]} < {
        text for _, text in groups
    }
    for (_, text), occurrences in groups.items():
        assert occurrences == {
            (n, doc_text.find(text))
            for n, doc_text in enumerate(texts)
            if text in doc_text
        }
        assert len({texts[n][pos - 1] if pos else n for n, pos in occurrences}) > 1
        assert len({texts[n][pos + len(text) :][:1] or n for n, pos in occurrences}) > 1
    removed_counts = [
        size - len(retained)
        for _, size, _, retained in brute_force_byte_repeats(enumerate(texts), 400)
    ]
    assert list(map(len, covered_positions)) == removed_counts


def test_remove_repeats_respects_utf8_boundaries_and_preserves_columns(spark):
    # The two accented letters share a UTF-8 lead byte, so the repeat ends mid-character.
    rows = [
        (1, "a 12345678é x"),
        (2, "b 12345678è y"),
        (3, " 12345678"),
        (4, None),
        (5, "other"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = remove_repeats(docs_df, min_length=8)
    assert result_df.columns == docs_df.columns
    expected = [(1, "a x"), (2, "b y"), (4, None), (5, "other")]
    assert_rows_equal(
        result_df, with_conflicting_columns(documents(spark, expected)).collect()
    )


def test_empty_table(spark):
    assert extract_repeat_spans(documents(spark, [])).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_table_without_words_has_no_word_spans(spark, rows):
    assert find_repeated_word_spans(documents(spark, rows)).count() == 0

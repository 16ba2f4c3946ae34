"""Test that encoding matches SentencePiece and that decoding is its exact inverse."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from patentloom.llm import merging, tokenization
from patentloom.llm.texts import to_texts
from patentloom.llm.tokenization import decode, decode_ids, encode, encode_texts
from patentloom.llm.vocabulary import default_model_path, load_vocabulary
from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, prose, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    " " * 300,
    "a" * 1_000,
    "<s></s><0x41>",
    "\x00\r\n\t",
    "🦜 漢字",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def encode_to_id_lists(texts, vocabulary, dropout=0.0):
    keys = np.arange(len(texts), dtype=np.uint64) << 32
    ids, offsets = encode_texts(
        to_texts(pa.array(texts, pa.string())), keys, vocabulary, dropout
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def test_token_ids_match_sentencepiece_without_dropout(vocabulary, sample_dir):
    texts = (
        EDGE_CASE_TEXTS
        + pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=default_model_path()
    )
    assert encode_to_id_lists(texts, vocabulary) == reference_tokenizer.encode(texts)
    assert [
        reference_tokenizer.decode(ids)
        for ids in encode_to_id_lists(texts, vocabulary, 0.3)
    ] == texts


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" ▁the"), max_size=4),
    st.sampled_from([0, 0.1, 0.5, 1]),
)
def test_round_trip_is_lossless_for_any_text_and_dropout(vocabulary, texts, dropout):
    input_texts = to_texts(pa.array(texts, pa.string()))
    keys = np.arange(len(texts), dtype=np.uint64)
    data, offsets = decode_ids(
        *encode_texts(input_texts, keys, vocabulary, dropout), vocabulary
    )
    assert data.tobytes() == "".join(texts).encode()
    assert offsets.tolist() == input_texts.offsets.tolist()


def test_both_merge_implementations_skip_same_merges(vocabulary, monkeypatch):
    texts = [prose(random.Random(6), 2_000), "internationalization " * 50, "=" * 100]
    vectorized_ids = encode_to_id_lists(texts, vocabulary, 0.2)
    monkeypatch.setattr(merging, "_PLACE_BITS", 0)
    assert encode_to_id_lists(texts, vocabulary, 0.2) == vectorized_ids


def test_chunking_long_texts_does_not_change_token_ids(vocabulary, monkeypatch):
    texts = [
        "a",
        prose(random.Random(27), 3_000, "aé漢🦜nt"),
        "",
        "b" * 5_000,
        "the end " * 900,
    ]
    unchunked_ids = encode_to_id_lists(texts, vocabulary, 0.2)
    monkeypatch.setattr(tokenization, "_STRETCH_BYTES", 1_100)
    assert encode_to_id_lists(texts, vocabulary, 0.2) == unchunked_ids


def test_merges_are_skipped_at_configured_dropout_rate(vocabulary):
    # Each two-letter pair between newlines has exactly one candidate merge.
    (ids,) = encode_to_id_lists(["\nin" * 20_000], vocabulary, 0.1)
    assert (len(ids) - 1 - 2 * 20_000) / 20_000 == pytest.approx(0.1, abs=0.01)
    assert len(encode_to_id_lists(["nothing merges"], vocabulary, 1.0)[0]) == len(
        " nothing merges"
    )


def test_encoding_depends_on_seed_not_partitioning(spark, vocabulary):
    docs_df = documents(
        spark, [(n, "the same sentence again and again " * 5) for n in range(20)]
    )
    baseline = encode(docs_df, vocabulary, 0.1).collect()
    assert len({tuple(row.token_ids) for row in baseline}) == 20
    assert_rows_equal(encode(docs_df.repartition(7), vocabulary, 0.1), baseline)
    assert sorted(encode(docs_df, vocabulary, 0.1, seed=1).collect()) != sorted(
        baseline
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "a▁b",
        prose(random.Random(7), 100_000),
        "ab" * 30_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (99, "twice"), (99, "twice")]
    tokens_df = encode(
        with_conflicting_columns(documents(spark, rows)), vocabulary, 0.1
    )
    assert tokens_df.filter(
        "lossless AND n_tokens = coalesce(size(token_ids), 0)"
    ).count() == len(rows)
    assert_rows_equal(decode(with_conflicting_columns(tokens_df), vocabulary), rows)


def test_corrupt_input_is_flagged_or_replaced(spark, vocabulary):
    # Deliberately corrupt input: an invalid UTF-8 byte and out-of-vocabulary token IDs.
    corrupt_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert not encode(corrupt_df, vocabulary).first().lossless
    ids = [1, None, -5, 10**6, int(vocabulary.byte_ids[0xFF])]
    tokens_df = spark.createDataFrame([(1, ids)], "doc_id long, token_ids array<int>")
    assert_rows_equal(decode(tokens_df, vocabulary), [(1, "�")])


def test_empty_table(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).count() == 0

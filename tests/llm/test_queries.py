"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import random
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, expr, lit, when

from patentloom.llm import queries
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import test_decontamination, test_repeats, test_sharding
from tests.llm.corpora import documents, prose


def read_texts(spark, data_dir, table="documents", id_col="doc_id"):
    return collect_rows(
        queries.read_table(spark, data_dir, table).select(id_col, "text")
    )


@pytest.mark.parametrize("name", ["nearest_vectors", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, larger_sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{larger_sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries, f"{name.upper()}_SQL"))
        result_df = getattr(queries, name)(spark, larger_sample_dir)
        assert result_df.columns == expected.columns
        assert_rows_equal(result_df, expected.fetchall())


def test_benchmark_leaks(spark, larger_sample_dir):
    items = read_texts(spark, larger_sample_dir, "benchmark", "item_id")
    expected = list(
        test_decontamination.brute_force_contamination(
            read_texts(spark, larger_sample_dir), items
        )
    )
    assert expected
    assert_rows_equal(queries.benchmark_leaks(spark, larger_sample_dir), expected)


def test_repeated_passages(spark, sample_dir):
    word_repeat_stats = {
        doc_id: (sum(end - start for start, end in spans), len(spans))
        for doc_id, spans in test_repeats.brute_force_word_repeats(
            read_texts(spark, sample_dir), 51
        )
    }
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        + word_repeat_stats[doc_id]
        for doc_id, size, spans, retained in test_repeats.brute_force_byte_repeats(
            read_texts(spark, sample_dir), 400
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_word_repeat_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    # Synthetic texts. Both passages are far shorter than 400 bytes.
    rng = random.Random(51)
    passage_51_words = " ".join(map(str, range(51)))
    passage_50_words = " ".join(map(str, range(100, 150)))
    passages = [passage_51_words, passage_51_words, passage_50_words, passage_50_words]
    rows = [
        (n, f"{prose(rng, 80)} {passage} {prose(rng, 80)}")
        for n, passage in enumerate(passages)
    ]
    documents(spark, [*rows, (4, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert_rows_equal(
        result_df.select("doc_id", "n_removed", "n_repeated_words", "n_word_spans"),
        [(0, 0, 51, 1), (1, 0, 51, 1), (2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 0)],
    )


def test_dropout_tokens(spark, sample_dir):
    lossless_df = queries.dropout_tokens(spark, sample_dir).filter("lossless")
    assert lossless_df.count() == len(read_texts(spark, sample_dir))


def test_shuffled_shards(spark, sample_dir):
    sharded_df = queries.shuffled_shards(spark, sample_dir)
    test_sharding.assert_balanced_and_contiguous(sharded_df, 24)
    encoded_docs = [
        (doc_id, text.encode()) for doc_id, text in read_texts(spark, sample_dir)
    ]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_docs
    ]
    assert_rows_equal(sharded_df.select("doc_id", "size", "text_crc32"), expected)


@pytest.mark.parametrize(
    "name, table, correct, least",
    [
        ("quality_scores", "labels", "predicted = quality", 0.97),
        ("toxicity_scores", "labels", "predicted = toxic", 0.93),
        ("document_languages", "documents", "lang_pred = lang", 0.97),
    ],
)
def test_held_out_accuracy(spark, larger_sample_dir, name, table, correct, least):
    held_out_df = getattr(queries, name)(spark, larger_sample_dir).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, larger_sample_dir, table), "doc_id"
    )
    assert labeled_df.agg(avg(expr(correct).cast("int"))).first()[0] >= least


@pytest.mark.parametrize(
    "name", ["quality_scores", "toxicity_scores", "document_languages"]
)
def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path, name):
    id_hash = crc32(col("doc_id").cast("string"))
    is_held_out = (id_hash % 5 == 0).cast("int")
    flipped_labels = {
        label_col: F.abs(col(label_col) - is_held_out)
        for label_col in ("quality", "toxic")
    }
    doc_overrides = {
        "lang": when(id_hash % 4 == 2, "xx").otherwise(col("lang")),
        "source": lit(""),
    }
    for table, overrides in {
        "labels": flipped_labels,
        "documents": doc_overrides,
    }.items():
        modified_df = queries.read_table(spark, sample_dir, table).withColumns(
            overrides
        )
        modified_df.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    scores_before, scores_after = (
        dict(
            collect_rows(
                getattr(queries, name)(spark, data_dir).select("doc_id", "score")
            )
        )
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-5)

"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

import random

import pytest

import corpus_pipeline
from patentloom.llm.tokenization import decode
from patentloom.llm.vocabulary import load_vocabulary
from patentloom.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import replace_random_words, prose, with_conflicting_columns
from tests.llm.test_quality import junk

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}


def write_data_dir(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema).coalesce(2)
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_transforms_rows_and_preserves_schema(spark, tmp_path):
    rng = random.Random(26)
    texts = {n: prose(rng, 120) if n < 60 else junk(rng, 80) for n in range(80)}
    passage = prose(rng, 55)
    item = prose(rng, 20)
    unique_texts = [prose(rng, 100) for _ in range(3)]
    texts |= {
        100: texts[1],
        101: replace_random_words(rng, texts[2], 1),
        102: f"{unique_texts[2]} {item}",
    }
    texts |= {
        103: f"{unique_texts[0]}({passage})",
        104: f"{unique_texts[1]}[{passage}]",
    }
    texts |= {105: None, 106: "", None: prose(rng, 50), 107: prose(rng, 100_000)}
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        documents=[*rows, rows[3]],
        labels=[(n, int(n < 60)) for n in range(0, 80)] + [(100, None), (None, 1)],
        benchmark=[(1, item), (2, None)],
    )

    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    input_dtypes, row_counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        row_counts.append(docs_df.count())
    assert row_counts == [68, 64, 64, 63]
    assert docs_df.filter("n_chars = length(text) AND spans = 'spans'").count() == 63

    expected = {n: texts[n] for n in [*range(60), 107]} | {
        103: f"{unique_texts[0]}()",
        104: f"{unique_texts[1]}[]",
    }
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, data_dir)
    assert_rows_equal(decode(tokens_df, load_vocabulary()), expected.items())


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_retain_null_and_empty_texts(spark, tmp_path, stage):
    rows = [(1, None, None, None), (2, "", "en", 0)]
    data_dir = write_data_dir(
        spark, tmp_path, documents=rows, benchmark=[(1, "some words")]
    )
    result_df = stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert_rows_equal(result_df.select("doc_id"), [(1,), (2,)])


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_data_dir(spark, tmp_path))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "lossless"]
        and tokens_df.isEmpty()
    )

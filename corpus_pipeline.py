"""Five-stage pipeline from raw documents to training tokens. Each stage is written to Parquet.

    python corpus_pipeline.py DATA_DIR OUTPUT

The data directory contains ``documents``, the ``labels`` used to train the quality model, and the
``benchmark`` used for decontamination. Every stage except the last preserves its input columns,
and all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from patentloom import build_session
from patentloom.llm import (
    decontamination,
    jaccard,
    quality,
    queries,
    repeats,
    tokenization,
)
from patentloom.llm.vocabulary import load_vocabulary
from patentloom.scratch import materialize

# Minimum length of a repeated passage: about 50 short words, including spaces.
MIN_REPEAT_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those the line classifier rejects, scoring rows independently."""
    return quality.filter_by_quality(
        docs, queries.train_quality_model(spark, docs, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Null ids are dropped."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage, drop documents left empty, and recompute ``n_chars``."""
    deduplicated_df = repeats.remove_repeats(docs, MIN_REPEAT_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match."""
    return decontamination.decontaminate(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with merge dropout and verify the round trip. Null text yields null ids."""
    return tokenization.encode(docs, load_vocabulary(), queries.MERGE_DROPOUT)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a data directory and write the tokens to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

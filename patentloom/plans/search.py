"""Keyword search over titles and abstracts, for subjects not covered by a classification code."""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, broadcast, col, count, explode, ln

from patentloom.functions import words
from patentloom.operators.joins import distinct_keys, filter_by_keys, skew_join
from patentloom.operators.ordering import top_n_per_group
from patentloom.scratch import materialize, working_folder
from patentloom.sources import files

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_POSTINGS = "postings.parquet"
_TOTALS = "totals.json"
_POSTINGS_SCHEMA = "word string, patent_id string, uses long, length long"


def build_index(patents: DataFrame, abstracts: DataFrame, index_dir: str) -> None:
    """Write an inverted index sorted by word, overwriting any existing index.

    Each patent is indexed on its distinct titles and distinct abstracts. The totals file is
    written last as a commit marker, so :func:`search` rejects a partially overwritten index.
    """
    spark = patents.sparkSession
    totals_path = files.join(index_dir, _TOTALS)
    distinct_titles = distinct_keys(patents, "patent_id", "patent_title")
    distinct_abstracts = distinct_keys(abstracts, "patent_id", "patent_abstract")
    texts = distinct_titles.union(distinct_abstracts).toDF("patent_id", "text")
    tokens = texts.select("patent_id", explode(words("text")).alias("word"))
    with working_folder(spark, "index") as work_dir:
        token_counts = tokens.groupBy("word", "patent_id").agg(count("*").alias("uses"))
        term_freqs = materialize(token_counts, work_dir)
        doc_lengths = term_freqs.groupBy("patent_id").agg(F.sum("uses").alias("length"))
        doc_lengths = materialize(
            filter_by_keys(doc_lengths, patents, "patent_id"), work_dir
        )
        totals = {
            "patents": distinct_keys(patents, "patent_id").count(),
            "words": doc_lengths.agg(F.sum("length")).first()[0] or 0,
        }
        files.write_text(spark, totals_path, "")
        postings = skew_join(term_freqs, doc_lengths, "patent_id").orderBy(
            "word", "patent_id"
        )
        postings.write.parquet(files.join(index_dir, _POSTINGS), "overwrite")
    files.write_text(spark, totals_path, json.dumps(totals))


def search(
    spark: SparkSession, index_dir: str, searches: Sequence[str], hits: int = 100
) -> DataFrame:
    """Find the patents matching any term of each search query and rank them by BM25.

    Returns the top ``hits`` results per query as ``search, position, patent_id, score``. Scores
    are compared to six decimal places, with ties broken by patent ID. Only the postings for the
    query terms are read.
    """
    totals_json = files.read_text(spark, files.join(index_dir, _TOTALS))
    if not totals_json:
        raise files.MissingInputError(
            f"There is no complete index in {index_dir}. Build it first."
        )
    num_patents, num_tokens = (
        json.loads(totals_json)[name] for name in ("patents", "words")
    )

    queries = spark.createDataFrame(
        pa.table({"search": pa.array(searches, pa.string()).unique()})
    )
    terms = queries.select(
        "search", explode(array_distinct(words("search"))).alias("word")
    )
    postings = (
        spark.read.schema(_POSTINGS_SCHEMA)
        .parquet(files.join(index_dir, _POSTINGS))
        .filter(col("word").isin(terms.toArrow()["word"].unique().to_pylist()))
    )
    idf = ln(1 + (num_patents - count("*") + 0.5) / (count("*") + 0.5)).alias("rarity")
    weighted_terms = terms.join(postings.groupBy("word").agg(idf), "word")

    relative_length = col("length") * (num_patents / max(num_tokens, 1))
    length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
    term_score = (
        col("rarity") * (SATURATION + 1) * col("uses") / (col("uses") + length_norm)
    )
    scores = (
        postings.join(broadcast(weighted_terms), "word")
        .groupBy("search", "patent_id")
        .agg(F.sum(term_score).alias("score"))
    )
    top_hits = top_n_per_group(
        scores, "search", [F.round("score", 6).desc(), "patent_id"], hits
    )
    return top_hits.select("search", "position", "patent_id", "score")

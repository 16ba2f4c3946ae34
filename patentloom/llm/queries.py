"""Queries that run the operators with production settings, given a session and a data directory.

The directory holds the Parquet tables ``documents`` (doc_id, text, lang), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). Each
``*_SQL`` constant is the equivalent DuckDB query for the function it is named after.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from patentloom.llm import (
    decontamination,
    jaccard,
    language,
    quality,
    repeats,
    sharding,
    tokenization,
    toxicity,
    vector_search,
)
from patentloom.llm.vocabulary import load_vocabulary
from patentloom.scratch import create_scratch_dir
from patentloom.sources import files

MERGE_DROPOUT = 0.1
SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return a boolean column marking documents in the fold held out from training."""
    return (crc32(col("doc_id").cast("string")) % folds == fold).alias("held_out")


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(column).alias("label"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out(), "score", predicted)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document has at least 75% of the item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER best)::INT AS rank, vec_id, score
FROM scores
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 10
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantized inner product."""
    vector = vector_search.quantize(col("embedding")).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.top_inner_products(queries, vectors, skip_own_id=True)


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), numbered AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = least(n, 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY 1, 2
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return jaccard.jaccard_components(read_table(spark, data_dir, "documents"))


def dropout_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with 10% BPE-dropout and verify the token ids by decoding."""
    docs = read_table(spark, data_dir, "documents")
    return tokenization.encode(docs, load_vocabulary(), MERGE_DROPOUT)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train on ``docs`` with the quality labels in ``data_dir``, excluding the held-out fold."""
    return quality.fit_quality(docs, _training_labels(spark, data_dir, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it passes the default threshold."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, train_quality_model(spark, docs, data_dir))
    return _with_prediction(scores, quality.DEFAULT_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply only positive examples and the class prior."""
    docs = read_table(spark, data_dir, "documents")
    labels = _training_labels(spark, data_dir, "toxic")
    prior = labels.agg(avg("label")).first()[0] or 0.0
    model = toxicity.fit_toxicity(
        docs.filter(~_is_held_out()), labels.filter("label = 1"), prior
    )
    return _with_prediction(toxicity.score_toxicity(docs, model), 0.5)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on repeats of 400+ bytes and a digest of the remaining text.

    A passage of over 50 words can be shorter than 400 bytes. The last two columns count the words
    and spans in all repeats of over 50 words, whether or not they were removed.
    """
    docs = read_table(spark, data_dir, "documents")
    byte_stats = repeats.extract_repeat_spans(docs).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - F.length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    word_count = aggregate(
        span_lengths, lit(0).cast("long"), lambda acc, length: acc + length
    )
    word_stats = repeats.find_repeated_word_spans(docs).select(
        "doc_id",
        word_count.alias("n_repeated_words"),
        size("spans").cast("long").alias("n_word_spans"),
    )
    return byte_stats.join(word_stats, "doc_id", "left").fillna(
        0, ["n_repeated_words", "n_word_spans"]
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards of equal row counts and return a row manifest."""
    path = files.join(create_scratch_dir(spark, "shards"), "documents")
    sharded_docs = sharding.write_shards(
        read_table(spark, data_dir, "documents"), path, SHARDS
    )
    text = coalesce("text", lit(""))
    return sharded_docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4, fold=2)
    predictions = language.identify_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score")

"""Text classification and clustering on full, untruncated patent titles and abstracts."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    flatten,
    isnotnull,
    lit,
    ln,
    pmod,
    row_number,
    sort_array,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from patentloom.functions import words
from patentloom.operators.extract import Topic, patent_records, topic_patent_ids
from patentloom.operators.joins import filter_by_keys, skew_join
from patentloom.operators.ordering import union_by_name
from patentloom.operators.technology import MAIN_SECTIONS
from patentloom.scratch import checkpoint, materialize

# Words are hashed into this many buckets, which bounds the size of any patent's term set.
_NUM_TERM_BUCKETS = 2**20

# Patents with more titles and abstracts than this have their terms exploded before aggregation.
_MAX_TEXTS_FOR_ARRAY_MERGE = 32

_PATENTS_PER_CLUSTERING_TASK = 5_000


def patent_texts(patents: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Return one ``patent_id, text`` row per title and per abstract."""
    titles = patents.select("patent_id", col("patent_title").alias("text"))
    return titles.union(abstracts.select("patent_id", "patent_abstract"))


def patent_terms(
    patents: DataFrame, abstracts: DataFrame, selected_patents: DataFrame
) -> DataFrame:
    """Add ``terms`` to ``selected_patents``: the set of hashed words across each patent's texts.

    A typical patent has few texts, which are merged as arrays. Patents with many texts are exploded
    into single terms first, so the collected set never exceeds the vocabulary size.
    """
    texts = patent_texts(patents, abstracts)
    text_counts = selected_patents.join(texts.groupBy("patent_id").count(), "patent_id")
    terms = transform(
        words("text"), lambda word: pmod(F.hash(word), lit(_NUM_TERM_BUCKETS))
    )
    term_chunks = when(
        col("count") <= _MAX_TEXTS_FOR_ARRAY_MERGE, array(terms)
    ).otherwise(transform(terms, lambda term: array(term)))
    return (
        skew_join(texts, text_counts, "patent_id")
        .select(*selected_patents.columns, explode_outer(term_chunks).alias("piece"))
        .groupBy(selected_patents.columns)
        .agg(sort_array(array_distinct(flatten(collect_set("piece")))).alias("terms"))
    )


def primary_cpc_codes(
    cpc: DataFrame, code_column: str, output_column: str
) -> DataFrame:
    """Return each patent's primary code (sequence 0), taking the smallest if there are several."""
    primary_cpc = cpc.filter(col("cpc_sequence") == 0)
    return primary_cpc.groupBy("patent_id").agg(F.min(code_column).alias(output_column))


def predict_patent_section(
    patents: DataFrame,
    abstracts: DataFrame,
    cpc: DataFrame,
    train_before: int = 2020,
    num_features: int = 2**16,
    smoothing: float = 0.03,
) -> DataFrame:
    """Predict the primary section of newer and unclassified patents from their text alone.

    A naive Bayes model is trained in a single pass on classified patents dated before the year
    ``train_before``. All other patents are returned with their ``actual_section``, if any, for
    out-of-time validation. ``confidence`` is the prediction's posterior probability.
    """
    labels = cpc.filter(col("cpc_section").isin(*MAIN_SECTIONS))
    is_training = isnotnull("actual_section") & (col("year") < train_before)
    patent_splits = (
        patent_records(patents)
        .groupBy("patent_id")
        .agg(F.min("year").alias("year"))
        .join(
            primary_cpc_codes(labels, "cpc_section", "actual_section"),
            "patent_id",
            "left",
        )
        .select(
            "patent_id", "actual_section", is_training.eqNullSafe(True).alias("trains")
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    )
    examples = hashing_tf.transform(
        materialize(patent_terms(patents, abstracts, patent_splits))
    )
    train_df = examples.filter("trains")
    inference_df = examples.filter("not trains")

    predicted_section = lit(None)
    confidence = lit(None)
    if training_sections := train_df.agg(
        sort_array(collect_set("actual_section"))
    ).first()[0]:
        sections = lit(training_sections)
        label = array_position(sections, col("actual_section")) - 1
        model = NaiveBayes(smoothing=smoothing).fit(train_df.withColumn("label", label))
        inference_df = model.transform(inference_df)
        predicted_section = sections[col("prediction").cast("int")]
        confidence = array_max(vector_to_array("probability"))
    return inference_df.select(
        "patent_id",
        "actual_section",
        predicted_section.cast("string").alias("predicted_section"),
        confidence.cast("double").alias("confidence"),
    )


def patent_themes(
    patents: DataFrame,
    abstracts: DataFrame,
    cpc: DataFrame,
    topic: Topic,
    themes: int = 20,
    num_features: int = 2**13,
    seed: int = 1,
) -> DataFrame:
    """Cluster a topic's patents into ``themes`` using spherical k-means on TF-IDF vectors.

    A patent's ``theme`` depends only on the set of words in its texts. Cosine distance is undefined
    for zero vectors, so those patents are assigned to theme 0. CPC codes are not used as features;
    ``main_subclass`` is returned to help interpret the themes. Themes are numbered by descending
    size, and the result is deterministic regardless of input partitioning.
    """
    topic_patents = filter_by_keys(topic_patent_ids(cpc, topic), patents, "patent_id")
    terms = materialize(patent_terms(patents, abstracts, topic_patents))
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="used", numFeatures=num_features, binary=True
    )
    k_means = KMeans(
        k=themes, distanceMeasure="cosine", seed=seed, predictionCol="cluster"
    )
    theme_assignments = _assign_themes(hashing_tf.transform(terms), k_means).select(
        "patent_id", "theme"
    )
    return theme_assignments.join(
        primary_cpc_codes(cpc, "cpc_subclass", "main_subclass"), "patent_id", "left"
    )


def _assign_themes(term_vectors: DataFrame, k_means: KMeans) -> DataFrame:
    """Apply IDF weighting and cluster to add ``theme``. Terms in one or all patents get weight 0."""
    if not _has_multiple_values(term_vectors, "terms"):
        return _assign_default_theme(term_vectors)
    idf_model = IDF(inputCol="used", outputCol="features", minDocFreq=2).fit(
        term_vectors
    )
    vectors = idf_model.transform(term_vectors).select("patent_id", "features")
    is_nonzero = (array_max(unwrap_udt("features")["values"]) > 0).eqNullSafe(True)
    vectors = materialize(vectors.withColumn("is_telling", is_nonzero))
    nonzero_vectors = vectors.filter("is_telling")
    if not _has_multiple_values(nonzero_vectors, "features"):
        return _assign_default_theme(vectors)
    # Initial centroids are sampled per partition, so partition and sort by id for determinism.
    num_partitions = 1 + nonzero_vectors.count() // _PATENTS_PER_CLUSTERING_TASK
    nonzero_vectors = checkpoint(
        nonzero_vectors.repartition(num_partitions, "patent_id").sortWithinPartitions(
            "patent_id"
        )
    )
    clustered = materialize(
        k_means.fit(nonzero_vectors)
        .transform(nonzero_vectors)
        .select("patent_id", "cluster")
    )
    size_window = Window.orderBy(count("*").desc(), F.min("patent_id"))
    cluster_ranks = clustered.groupBy("cluster").agg(
        row_number().over(size_window).alias("place")
    )
    theme_assignments = clustered.join(broadcast(cluster_ranks), "cluster").withColumn(
        "theme", col("place") - 1
    )
    return union_by_name(
        [theme_assignments, _assign_default_theme(vectors.filter("not is_telling"))]
    )


def _assign_default_theme(patents: DataFrame) -> DataFrame:
    return patents.withColumn("theme", lit(0))


def _has_multiple_values(df: DataFrame, column: str) -> bool:
    """Return whether ``column`` has at least two distinct values, as required to fit a model."""
    return bool(df.agg(F.min(xxhash64(column)) < F.max(xxhash64(column))).first()[0])


def theme_keywords(
    patents: DataFrame, abstracts: DataFrame, theme_assignments: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` keywords for each theme from :func:`patent_themes`, with ``position``.

    If a word appears in a fraction p of the theme's patents and q of all patents, its ``score`` is
    p ln(p / q). This favors words that are common in the theme and rarer elsewhere, so stop words
    score near 0.
    """
    theme_sizes = theme_assignments.groupBy("theme").agg(count("*").alias("size"))
    theme_sizes = theme_sizes.withColumn(
        "everyone", F.sum("size").over(Window.partitionBy())
    )
    doc_frequencies = (
        skew_join(patent_texts(patents, abstracts), theme_assignments, "patent_id")
        .select(
            "theme", "patent_id", explode(array_distinct(words("text"))).alias("word")
        )
        .groupBy("theme", "word")
        .agg(count_distinct("patent_id").alias("patents"))
        .join(broadcast(theme_sizes), "theme")
    )
    theme_fraction = col("patents") / col("size")
    overall_fraction = F.sum("patents").over(Window.partitionBy("word")) / col(
        "everyone"
    )
    position = row_number().over(
        Window.partitionBy("theme").orderBy(desc("score"), "word")
    )
    return (
        doc_frequencies.withColumn(
            "score", theme_fraction * ln(theme_fraction / overall_fraction)
        )
        .select("theme", position.alias("position"), "word", "patents", "score")
        .filter(col("position") <= n)
    )

"""Entity resolution: group company ids into firms across spelling variants and legal forms."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    isnotnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substr,
    unhex,
)

from patentloom.functions import empty_as_null
from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.network.components import connected_components
from patentloom.scratch import materialize

# Legal-form suffixes to strip from company names.
LEGAL_FORMS = (
    "inc incorporated corp corporation co company ltd limited llc gmbh sa ab kk".split()
)

# Shorter keys must match exactly, since many unrelated short names differ by only one letter.
MIN_FUZZY_KEY_LENGTH = 10


def name_key(name: Column) -> Column:
    """Normalize a company name into a match key, or null if the result is empty.

    Lowercases the name and strips accents, whitespace, punctuation and legal-form suffixes. Periods
    do not split tokens, so ``G.m.b.H.`` is a single token. The first token is always kept.
    """

    @arrow_udf("string")
    def normalize_nfd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    normalized = lower(
        regexp_replace(normalize_nfd(make_valid_utf8(name)), r"[\p{M}.]+", "")
    )
    expanded = replace(normalized, lit("&"), lit(" and "))
    words = array_join(regexp_extract_all(expanded, lit(r"[\p{L}\p{Nd}]+"), 0), " ")
    suffix_pattern = rf"(?: (?:{'|'.join(LEGAL_FORMS)})(?![^ ]))++\z"
    return empty_as_null(regexp_replace(words, f"{suffix_pattern}| ", ""))


def group_into_firms(companies: DataFrame) -> DataFrame:
    """Map each 64-bit ``company_id`` to a ``firm_id``, the smallest company id in its firm.

    Two ids match if their :func:`name_key` values are equal, or are both long keys within edit
    distance 1. A firm is a connected component of the match graph. To avoid pairwise comparison,
    ids that share a key or wildcard pattern are linked to the smallest id in that group, which
    yields the same components.
    """
    keys = companies.select("company_id", name_key(col("name")).alias("key"))
    keys = materialize(keys.filter(isnotnull("company_id")).distinct()).filter(
        isnotnull("key")
    )
    unique_keys = keys.groupBy("key").agg(F.min("company_id").alias("company_id"))
    edges = _link_to_min_id(keys, "key").union(
        _link_to_min_id(_wildcard_patterns(unique_keys), "pattern")
    )

    components = materialize(
        connected_components(edges).toDF("company_id", "component")
    )
    firms = components.groupBy("component").agg(F.min("company_id").alias("firm_id"))
    return (
        distinct_keys(companies, "company_id")
        .join(skew_join(components, firms, "component"), "company_id", "left")
        .select("company_id", coalesce("firm_id", "company_id").alias("firm_id"))
    )


def _wildcard_patterns(unique_keys: DataFrame) -> DataFrame:
    """Hash each variant of a long key with a wildcard substituted or inserted at one position.

    Two keys share a pattern if and only if their edit distance is at most 1.
    """
    key, position = col("key"), col("place")
    suffixes = (substr(key, position + 1), substr(key, position + 2))
    patterns = [
        unhex(md5(concat_ws("*", left(key, position), suffix))) for suffix in suffixes
    ]
    return (
        unique_keys.filter(length(key) >= MIN_FUZZY_KEY_LENGTH)
        .withColumn("place", explode(sequence(lit(0), length(key))))
        .select("company_id", explode(array(*patterns)).alias("pattern"))
    )


def _link_to_min_id(df: DataFrame, join_key: str) -> DataFrame:
    bounds = df.groupBy(join_key).agg(
        F.min("company_id").alias("a"), F.max("company_id").alias("z")
    )
    matched = skew_join(df, bounds.filter("a < z"), join_key)
    return matched.select("a", col("company_id").alias("b"))


def firm_totals(
    firm_ids: DataFrame, companies: DataFrame, patent_owners: DataFrame
) -> DataFrame:
    """Return each firm's most frequent name and its distinct patent count.

    The output columns are ``firm_id, firm_name, firm_patents``.
    """
    names = (
        skew_join(companies, firm_ids, "company_id")
        .groupBy("firm_id", "name")
        .agg(count("name").alias("uses"))
        .groupBy("firm_id")
        .agg(min_by("name", struct(-col("uses"), "name")).alias("firm_name"))
    )
    patent_counts = (
        skew_join(patent_owners, firm_ids, "company_id")
        .groupBy("firm_id")
        .agg(count_distinct("patent_id").alias("firm_patents"))
    )
    return names.join(patent_counts, "firm_id", "left").fillna(0, "firm_patents")

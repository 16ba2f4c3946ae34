"""Inventor patent counts, rankings and productivity tiers.

:func:`inventor_patent_counts` is the expensive step. The other functions take its result as input,
so a job that needs several of them computes it only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from patentloom.functions import productivity_tier, rounded_ratio, tidy_country
from patentloom.operators.filters import filter_known_countries
from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.ordering import (
    top_n,
    patent_count_sort_keys,
    add_position_distributed,
    build_rank_lookup,
    ntile_from_position,
    top_n_with_position,
)


def inventor_order() -> list[Column]:
    """Return sort keys for patent count descending, with id, name and country as tiebreakers."""
    return patent_count_sort_keys("inventor_id", "name", "country")


def count_patents_by(relationships: DataFrame, id_column: str) -> DataFrame:
    """Count distinct patents per inventor id or company id, as ``patent_count``.

    Deduplication shuffles on both id and patent, so a hot id is partially aggregated before it
    reaches a single task.
    """
    pairs = distinct_keys(relationships, id_column, "patent_id")
    return pairs.groupBy(id_column).agg(count("*").alias("patent_count"))


def inventor_patent_counts(inventors: DataFrame, relationships: DataFrame) -> DataFrame:
    """``inventor_id, name, country, patent_count`` for every inventor with a patent.

    Namesakes stay apart. An id with two names or countries appears for each, with its full count.
    """
    cleaned = inventors.select(
        "inventor_id", "name", tidy_country("country").alias("country")
    )
    return cleaned.distinct().join(
        count_patents_by(relationships, "inventor_id"), "inventor_id"
    )


def top_inventors(counts: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the inventors with the most patents."""
    return top_n(counts, inventor_order(), limit).select(
        col("name").alias("inventor_name"), "country", "patent_count"
    )


def top_inventor_per_country(counts: DataFrame, limit: int | None = 30) -> DataFrame:
    """Return each known country's top inventor, including ties, by patent count descending.

    Joining on the per-country maximum avoids sorting a large country in a single task.
    """
    with_country = filter_known_countries(counts)
    max_counts = with_country.groupBy("country").agg(
        F.max("patent_count").alias("patent_count")
    )
    leaders = skew_join(
        with_country, max_counts, ["country", "patent_count"], "left_semi"
    )
    return top_n(
        leaders, patent_count_sort_keys("country", "inventor_id", "name"), limit
    ).select(
        "country",
        col("name").alias("inventor_name"),
        "patent_count",
        lit(1).alias("country_rank"),
    )


def inventor_rankings(
    counts: DataFrame, limit: int = 30, buckets: int = 4
) -> DataFrame:
    """Return the top inventors with their ranks, quartile and percentage among all inventors.

    The percentage is relative to the sum of all inventors' counts. It is computed with integer
    arithmetic so that it rounds half up to two decimals exactly.
    """
    leaders = _with_rank_stats(
        top_n_with_position(counts, inventor_order(), limit), counts, buckets
    )
    basis_points = expr("(20000 * patent_count + credited) div (2 * credited)")
    return top_n(leaders, ["position"], limit).select(
        col("name").alias("inventor_name"),
        "country",
        "patent_count",
        col("rank").cast("int").alias("overall_rank"),
        "dense_rank",
        "quartile",
        (basis_points / 100).alias("pct_of_total"),
    )


def inventor_rankings_full(counts: DataFrame, buckets: int = 4) -> DataFrame:
    """Return every inventor's ranks, quartile and unrounded percentage, for use in lookups."""
    positioned = add_position_distributed(counts, inventor_order())
    return _with_rank_stats(positioned, positioned, buckets).select(
        "inventor_id",
        "name",
        "country",
        "patent_count",
        col("rank").alias("overall_rank"),
        "dense_rank",
        "quartile",
        (100 * col("patent_count") / col("credited")).alias("pct_of_total"),
    )


def _with_rank_stats(
    positioned: DataFrame, counts: DataFrame, buckets: int
) -> DataFrame:
    ranked = positioned.join(broadcast(build_rank_lookup(counts)), "patent_count")
    return ranked.withColumn(
        "quartile", ntile_from_position(col("position"), col("population"), buckets)
    )


def inventor_productivity(counts: DataFrame) -> DataFrame:
    """Add a productivity ``tier`` to every inventor and sort by patent count descending."""
    return counts.withColumn("tier", productivity_tier("patent_count")).orderBy(
        *inventor_order()
    )


def tier_summary(counts: DataFrame) -> DataFrame:
    """Return the inventor count, total patents and mean patents for each non-empty tier."""
    inventor_count = count("*")
    total_patents = F.sum("patent_count")
    return (
        counts.groupBy(productivity_tier("patent_count").alias("tier"))
        .agg(
            inventor_count.alias("inventor_count"),
            total_patents.alias("total_patents"),
            rounded_ratio(total_patents, inventor_count, 2).alias("avg_patents"),
        )
        .orderBy("tier")
    )

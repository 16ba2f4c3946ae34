"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    xxhash64,
)

from patentloom.operators.countries import (
    FIRST_COUNTRY_YEAR,
    country_year_links,
    inventor_countries,
)
from patentloom.operators.inventors import count_patents_by
from patentloom.operators.trends import LAST_YEAR


def approx_country_year_counts(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    start: int = FIRST_COUNTRY_YEAR,
    end: int = LAST_YEAR,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct patents and inventors per country and ``period`` (each year, plus ``all``).

    Shuffles HyperLogLog sketches instead of ids. Each has ``2 ** precision`` registers, giving a
    standard error of 0.8% by default. The yearly sketches are merged to produce the ``all`` rollup.
    """
    sketches = (
        country_year_links(patents, inventors, relationships, start, end)
        .groupBy("country", "year")
        .agg(
            hll_sketch_agg(xxhash64("patent_id"), precision).alias("patents"),
            hll_sketch_agg(xxhash64("inventor_id"), precision).alias("inventors"),
        )
    )
    periods = explode(array(col("year").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("country", "period")
        .agg(
            hll_sketch_estimate(hll_union_agg("patents")).alias("patents"),
            hll_sketch_estimate(hll_union_agg("inventors")).alias("inventors"),
        )
    )


def approx_productivity_quantiles(
    inventors: DataFrame,
    relationships: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of patents per inventor in each country.

    The relative rank error is at most ``1 / accuracy``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        inventor_countries(inventors)
        .join(count_patents_by(relationships, "inventor_id"), "inventor_id")
        .groupBy("country")
        .agg(
            count("*").alias("inventor_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("patent_count", fractions, accuracy).alias(
                "patent_count"
            ),
        )
        .select(
            "country",
            "inventor_count",
            inline(arrays_zip("percentile", "patent_count")),
        )
        .select("country", "percentile", "inventor_count", "patent_count")
    )


def approx_dominant_companies(
    relationships: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: companies on at least ``min_share`` of all links that have a company.

    Duplicate links are counted. A frequent-items sketch yields at most ``2 / min_share`` candidates
    with no false negatives. A second scan counts only those, which avoids shuffling a count for
    every company.
    """
    company_ids = relationships.select("company_id").filter(isnotnull("company_id"))
    frequent_items = company_ids.freqItems(["company_id"], min_share / 2).toDF("ids")
    candidates = frequent_items.select(explode("ids").alias("candidate"))
    counts = (
        company_ids.join(
            broadcast(candidates), col("company_id") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("company_id"))
        .agg(count("*").alias("link_rows"))
        .withColumn("total_rows", F.sum("link_rows").over(Window.partitionBy()))
    )
    is_dominant = col("link_rows") / col("total_rows") >= min_share
    return counts.filter(isnotnull("company_id") & is_dominant)

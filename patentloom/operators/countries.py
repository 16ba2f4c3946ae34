"""Patent output by inventor country.

Unknown countries are excluded. Except where fractional counting is specified, a patent counts in
full for each of its countries, so the country counts can sum to more than the number of patents.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from patentloom.functions import rounded_ratio
from patentloom.operators.filters import filter_known_countries, year_range
from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.ordering import top_n, add_position, top_n_with_position
from patentloom.operators.pairs import explode_pairs
from patentloom.operators.trends import LAST_YEAR, patent_years

# Country trends start later than the overall trend.
FIRST_COUNTRY_YEAR = 1990


def country_order() -> list[Column]:
    """Return sort keys for patent count descending, with ties broken by country code descending."""
    return [desc("patent_count"), desc("country")]


def inventor_countries(inventors: DataFrame) -> DataFrame:
    """Return distinct ``inventor_id, country`` pairs, excluding unknown countries."""
    return distinct_keys(filter_known_countries(inventors), "inventor_id", "country")


def country_links(inventors: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return ``inventor_id, patent_id, country`` for every link, without deduplicating."""
    links = relationships.select("inventor_id", "patent_id").filter(
        isnotnull("patent_id")
    )
    return skew_join(links, inventor_countries(inventors), "inventor_id")


def country_totals(inventors: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count distinct patents and distinct inventors per country."""
    return (
        country_links(
            inventors, distinct_keys(relationships, "inventor_id", "patent_id")
        )
        .groupBy("country")
        .agg(
            count_distinct("patent_id").alias("patent_count"),
            count_distinct("inventor_id").alias("inventor_count"),
        )
    )


def top_countries(totals: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the top countries by patent count."""
    return top_n(totals, country_order(), limit)


def country_share(totals: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the top countries with their share of the top-N total, as fraction and percentage."""
    top_n_total = F.sum("patent_count").over(Window.partitionBy())
    return (
        top_countries(totals, limit)
        .withColumn("share", rounded_ratio("patent_count", top_n_total, 4))
        .withColumn(
            "share_pct", rounded_ratio("patent_count", top_n_total, 2, percent=True)
        )
        .orderBy(*country_order())
        .withColumnsRenamed({"patent_count": "patents", "inventor_count": "inventors"})
    )


def country_distribution(
    totals: DataFrame, top_k: int = 8, limit: int | None = 10
) -> DataFrame:
    """Return pie chart slices ordered by ``position``: the ``top_k`` countries, then ``Other``.

    ``Other`` sums the remaining countries up to rank ``limit``, or all of them without a limit.
    """
    countries = add_position(top_countries(totals, limit), country_order())
    slices = countries.groupBy(
        least("position", lit(top_k + 1)).alias("position"),
        when(col("position") <= top_k, col("country"))
        .otherwise("Other")
        .alias("country"),
    ).agg(F.sum("patent_count").alias("patent_count"))
    total = F.sum("patent_count").over(Window.partitionBy())
    percentage = rounded_ratio("patent_count", total, 1, percent=True)
    return slices.withColumn("pct", percentage).orderBy("position")


def country_year_links(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    start: int,
    end: int,
) -> DataFrame:
    """Join :func:`country_links` to each ``year`` of the patent between ``start`` and ``end``."""
    years = patent_years(patents, start, end)
    return skew_join(country_links(inventors, relationships), years, "patent_id")


def country_year_counts(
    patents: DataFrame,
    inventors: DataFrame,
    relationships: DataFrame,
    start: int = FIRST_COUNTRY_YEAR,
    end: int = LAST_YEAR,
) -> DataFrame:
    """Count distinct ``patents`` per year and country, omitting combinations with no patents."""
    return (
        country_year_links(patents, inventors, relationships, start, end)
        .groupBy("year", "country")
        .agg(count_distinct("patent_id").alias("patents"))
        .orderBy(*_year_country_order())
    )


def _year_country_order() -> list[Column]:
    return [asc("year"), desc("patents"), desc("country")]


def leading_countries(yearly_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` countries by the sum of their yearly counts, with their ``position``."""
    totals = yearly_counts.groupBy("country").agg(F.sum("patents").alias("patents"))
    return top_n_with_position(totals, [desc("patents"), "country"], n).select(
        "position", *totals.columns
    )


def innovation_trends(yearly_counts: DataFrame, n: int = 5) -> DataFrame:
    """Return the yearly counts of the :func:`leading_countries`.

    Ranking with window functions scans the input once, whereas a join would scan it twice.
    """
    totals = yearly_counts.withColumn(
        "total", F.sum("patents").over(Window.partitionBy("country"))
    )
    rank = dense_rank().over(Window.orderBy(desc("total"), "country"))
    top_ranked = totals.withColumn("place", rank).filter(col("place") <= n)
    return top_ranked.select("year", "country", "patents").orderBy(
        *_year_country_order()
    )


def forecast_country_output(
    yearly_counts: DataFrame, start: int, end: int, years_ahead: int = 3
) -> DataFrame:
    """Forecast each country's patents from a least-squares linear fit over ``start`` to ``end``.

    Forecasts are clipped at zero. Years without patents count as zero and contribute nothing to
    either sum, so no gap filling is needed.
    """
    if end <= start:
        raise ValueError("A line needs at least two years.")
    mean_year = (start + end) / 2
    years = range(start, end + 1)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    centered_year = col("year") - mean_year
    coefficients = (
        year_range(yearly_counts, start, end)
        .groupBy("country")
        .agg(
            (F.sum("patents") / len(years)).alias("mean"),
            (F.sum(centered_year * col("patents")) / sum_of_squares).alias("slope"),
        )
    )
    forecast_years = explode(sequence(lit(end + 1), lit(end + years_ahead)))
    forecast = greatest(col("mean") + col("slope") * centered_year, lit(0.0))
    return coefficients.withColumn("year", forecast_years).select(
        "country",
        "year",
        F.round("slope", 4).alias("slope"),
        F.round(forecast, 4).alias("forecast"),
    )


def country_collaboration(inventors: DataFrame, relationships: DataFrame) -> DataFrame:
    """Count the patents that each pair of countries shares through two different inventors.

    Each patent's inventors are aggregated to one entry per country before pairing. An entry with
    a single inventor keeps that id, so that one person listed in two countries is not counted as
    a collaboration.
    """
    min_id = F.min("inventor_id")
    max_id = F.max("inventor_id")
    patent_countries = (
        country_links(inventors, relationships)
        .groupBy("patent_id", "country")
        .agg(when(min_id == max_id, min_id).alias("only_inventor"))
        .groupBy("patent_id")
        .agg(collect_list(struct("country", "only_inventor")).alias("countries"))
    )
    same_inventor = coalesce(
        col("a.only_inventor") == col("b.only_inventor"), lit(False)
    )
    return (
        explode_pairs(patent_countries, "countries")
        .filter(~same_inventor)
        .groupBy(
            col("a.country").alias("country_a"), col("b.country").alias("country_b")
        )
        .agg(count("*").alias("shared_patents"))
    )


def fractional_country_credit(
    inventors: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Compute whole and fractional patent counts per country.

    Fractional counting splits each patent equally among its inventors with a known country, and
    each inventor's share equally among their countries. In both windows, each partition has at
    most one row per country.
    """
    inventor_weights = inventor_countries(inventors).withColumn(
        "portion", 1 / count("*").over(Window.partitionBy("inventor_id"))
    )
    patent_inventors = distinct_keys(relationships, "patent_id", "inventor_id")
    country_weights = (
        skew_join(patent_inventors, inventor_weights, "inventor_id")
        .groupBy("patent_id", "country")
        .agg(F.sum("portion").alias("heads"))
    )
    credit = col("heads") / F.sum("heads").over(Window.partitionBy("patent_id"))
    return (
        country_weights.withColumn("credit", credit)
        .groupBy("country")
        .agg(
            count("*").alias("whole_patents"),
            F.sum("credit").alias("fractional_patents"),
        )
    )

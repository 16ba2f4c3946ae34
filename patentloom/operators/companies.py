"""Patent ownership analytics: company rankings, portfolios, growth and inventor mobility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    sequence,
    struct,
    when,
)

from patentloom.operators.countries import inventor_countries
from patentloom.operators.inventors import count_patents_by
from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.ordering import top_n, patent_count_sort_keys
from patentloom.operators.trends import (
    FIRST_YEAR,
    LAST_YEAR,
    patent_years,
    year_span_per_patent,
)


def company_order() -> list[Column]:
    """Return sort keys for patent count descending, with ties broken by id and name."""
    return patent_count_sort_keys("company_id", "name")


def company_patent_counts(companies: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return ``company_id, name, patent_count`` for every company with at least one patent.

    A co-owned patent counts in full for each owner. An id with several names gets one row per name.
    """
    names = companies.select("company_id", "name").distinct()
    return names.join(count_patents_by(relationships, "company_id"), "company_id")


def top_companies(counts: DataFrame, limit: int | None = 20) -> DataFrame:
    """Return the top companies by patent count."""
    return top_n(counts, company_order(), limit).select(
        col("name").alias("company_name"), "patent_count"
    )


def corporate_vs_independent(relationships: DataFrame) -> DataFrame:
    """Count distinct patents on links with and without a company. A patent can count in both."""
    inventor_type = when(isnotnull("company_id"), "Corporate").otherwise("Independent")
    return (
        relationships.groupBy(inventor_type.alias("inventor_type"))
        .agg(count_distinct("patent_id").alias("patents"))
        .orderBy("inventor_type")
    )


def company_portfolios(
    patents: DataFrame, inventors: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Summarize each company's patents, co-owned patents, inventors, countries and active years.

    Patent and inventor metrics are aggregated separately to avoid join fan-out.
    """
    links = relationships.filter(isnotnull("patent_id") & isnotnull("company_id"))
    company_patents = distinct_keys(links, "company_id", "patent_id")
    patent_attributes = (
        company_patents.groupBy("patent_id")
        .agg(count("*").alias("owners"))
        .join(year_span_per_patent(patents), "patent_id", "left")
    )
    patent_stats = (
        skew_join(company_patents, patent_attributes, "patent_id")
        .groupBy("company_id")
        .agg(
            count("*").alias("patent_count"),
            count_if(col("owners") > 1).alias("co_owned_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    company_inventors = links.select("company_id", "inventor_id").distinct()
    inventor_stats = (
        skew_join(
            company_inventors, inventor_countries(inventors), "inventor_id", "left"
        )
        .groupBy("company_id")
        .agg(
            count_distinct("inventor_id").alias("inventor_count"),
            count_distinct("country").alias("country_count"),
        )
    )
    return patent_stats.join(inventor_stats, "company_id").select(
        "company_id",
        "patent_count",
        "co_owned_count",
        "inventor_count",
        "country_count",
        "first_year",
        "last_year",
    )


def _yearly_patent_counts(
    patents: DataFrame,
    relationships: DataFrame,
    id_columns: list[str],
    start: int,
    end: int,
) -> DataFrame:
    """Count distinct patents as ``patent_count``, grouped by ``id_columns`` and year."""
    links = distinct_keys(relationships, "patent_id", *id_columns)
    links_with_year = skew_join(links, patent_years(patents, start, end), "patent_id")
    return links_with_year.groupBy(*id_columns, "year").agg(
        count("*").alias("patent_count")
    )


def company_yearly_growth(
    patents: DataFrame,
    relationships: DataFrame,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
) -> DataFrame:
    """Compute each company's yearly patent count, year-over-year change and running total.

    Missing years between a company's first and last active year are filled with zero. Each window
    partition has at most one row per year.
    """
    counts = _yearly_patent_counts(patents, relationships, ["company_id"], start, end)
    company_window = Window.partitionBy("company_id").orderBy("year")
    fill_end_year = coalesce(lead("year").over(company_window) - 1, col("year"))
    gap_filled = (
        counts.withColumns({"active_year": col("year"), "until": fill_end_year})
        .withColumn("year", explode(sequence("active_year", "until")))
        .select(
            "company_id",
            "year",
            expr("if(year = active_year, patent_count, 0)").alias("patent_count"),
        )
    )
    return gap_filled.withColumns(
        {
            "yearly_change": col("patent_count")
            - lag("patent_count").over(company_window),
            "running_total": F.sum("patent_count").over(company_window),
        }
    )


def inventor_moves(
    patents: DataFrame,
    relationships: DataFrame,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
) -> DataFrame:
    """Find the years in which an inventor's primary company changed from the previous active year.

    The primary company owns the most of the inventor's patents that year, with ties broken by the
    smallest id. Each window partition has at most one row per year.
    """
    counts = _yearly_patent_counts(
        patents, relationships, ["inventor_id", "company_id"], start, end
    )
    top = F.min(struct(-col("patent_count"), "company_id"))
    primary = counts.groupBy("inventor_id", "year").agg(
        top["company_id"].alias("to_company")
    )
    inventor_window = Window.partitionBy("inventor_id").orderBy("year")
    return primary.select(
        "inventor_id",
        "year",
        lag("year").over(inventor_window).alias("previous_year"),
        lag("to_company").over(inventor_window).alias("from_company"),
        "to_company",
    ).filter(col("from_company") != col("to_company"))

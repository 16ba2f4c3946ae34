"""Analyses by technology class. They read the bulk sources, so one run covers every section."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    posexplode,
    try_divide,
)

from patentloom.operators.countries import country_links
from patentloom.operators.extract import Topic, valid_assignee_links, patent_records
from patentloom.operators.filters import (
    drop_incomplete,
    filter_prefix,
    filter_known_countries,
)
from patentloom.operators.joins import distinct_keys, filter_by_keys, skew_join
from patentloom.operators.ordering import patent_count_sort_keys, build_rank_lookup
from patentloom.operators.pairs import explode_pairs
from patentloom.operators.trends import (
    FIRST_YEAR,
    LAST_YEAR,
    patent_years,
    year_span_per_patent,
)

# The sections of the Cooperative Patent Classification. Y only tags cross-cutting technologies.
MAIN_SECTIONS = ("A", "B", "C", "D", "E", "F", "G", "H")
SECTIONS = (*MAIN_SECTIONS, "Y")


def patent_sections(cpc: DataFrame) -> DataFrame:
    """Return distinct ``patent_id, cpc_section`` rows that exactly match a valid section letter."""
    valid_cpc = cpc.filter(col("cpc_section").isin(*SECTIONS))
    return distinct_keys(valid_cpc, "patent_id", "cpc_section")


def cpc_classifications(cpc: DataFrame, patents: DataFrame) -> DataFrame:
    """Return distinct ``patent_id, cpc_section`` rows, as stored, for the ids in ``patents``."""
    sections = distinct_keys(
        drop_incomplete(cpc, ["cpc_section"]), "patent_id", "cpc_section"
    )
    return filter_by_keys(sections, patents, "patent_id")


def category_analysis(
    cpc: DataFrame,
    patents: DataFrame,
    inventor_links: DataFrame,
    assignee_links: DataFrame,
    topic: Topic,
) -> DataFrame:
    """Summarize a topic by subclass: patent, inventor and company counts, active years and share.

    A patent counts in full in each of its subclasses, so the shares may add up to more than 1.
    """
    topic_cpc = filter_prefix(cpc, topic.code_column, topic.prefix)
    patent_subclasses = distinct_keys(topic_cpc, "patent_id", "cpc_subclass")
    topic_size = patent_subclasses.agg(count_distinct("patent_id")).scalar()

    def count_per_subclass(
        links: DataFrame, id_column: str, output_column: str
    ) -> DataFrame:
        joined = skew_join(
            links.select("patent_id", id_column), patent_subclasses, "patent_id"
        )
        return joined.groupBy("cpc_subclass").agg(
            count_distinct(id_column).alias(output_column)
        )

    return (
        patent_subclasses.join(
            year_span_per_patent(patent_records(patents)), "patent_id", "left"
        )
        .groupBy("cpc_subclass")
        .agg(
            count("*").alias("patent_count"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
        .join(
            count_per_subclass(inventor_links, "inventor_id", "inventor_count"),
            "cpc_subclass",
            "left",
        )
        .join(
            count_per_subclass(assignee_links, "assignee_id", "company_count"),
            "cpc_subclass",
            "left",
        )
        .fillna(0, ["inventor_count", "company_count"])
        .select(
            "cpc_subclass",
            "patent_count",
            "inventor_count",
            "company_count",
            "first_year",
            "last_year",
            (col("patent_count") / topic_size).alias("share"),
        )
        .orderBy(*patent_count_sort_keys("cpc_subclass"))
    )


def section_year_trends(
    cpc: DataFrame, patents: DataFrame, start: int = FIRST_YEAR, end: int = LAST_YEAR
) -> DataFrame:
    """Count patents per section and year, with their share of that year's classified patents.

    A second count includes each patent under only one of its sections, which gives the yearly
    total in the same pass.
    """
    sections = (
        cpc.filter(col("cpc_section").isin(*SECTIONS))
        .groupBy("patent_id")
        .agg(collect_set("cpc_section").alias("sections"))
    )
    counts = (
        sections.join(patent_years(patent_records(patents), start, end), "patent_id")
        .select("year", posexplode("sections").alias("index", "cpc_section"))
        .groupBy("cpc_section", "year")
        .agg(
            count("*").alias("patent_count"), count_if(col("index") == 0).alias("once")
        )
    )
    year_total = F.sum("once").over(Window.partitionBy("year"))
    return counts.withColumn("year_share", col("patent_count") / year_total).drop(
        "once"
    )


def top_companies_per_section(
    cpc: DataFrame, assignee_links: DataFrame, assignees: DataFrame, n: int = 10
) -> DataFrame:
    """Return the companies ranked ``n`` or better in each section, including ties.

    If a company has several names, the first in code point order is used.
    """
    names = (
        drop_incomplete(assignees, ["organization"])
        .groupBy("assignee_id")
        .agg(F.min("organization").alias("company_name"))
    )
    counts = (
        skew_join(assignee_links, patent_sections(cpc), "patent_id")
        .groupBy("cpc_section", "assignee_id")
        .agg(count_distinct("patent_id").alias("patent_count"))
        .join(names, "assignee_id")
    )
    top_ranks = build_rank_lookup(counts, by=["cpc_section"]).filter(col("rank") <= n)
    return counts.join(broadcast(top_ranks), ["cpc_section", "patent_count"]).select(
        "cpc_section",
        col("assignee_id").alias("company_id"),
        "company_name",
        "patent_count",
        col("rank").cast("int").alias("section_rank"),
    )


def ownership_concentration(cpc: DataFrame, assignee_links: DataFrame) -> DataFrame:
    """Measure ownership concentration per section: owner count, largest share and Herfindahl index.

    Shares are relative to ``holdings``, in which a co-owned patent counts once for each owner. The
    index is the sum of the squared shares: 1 for a monopoly, 1/n for n equal owners.
    """
    owner_patent_counts = (
        skew_join(
            valid_assignee_links(assignee_links), patent_sections(cpc), "patent_id"
        )
        .groupBy("cpc_section", "company_id")
        .agg(count_distinct("patent_id").alias("held"))
    )
    holdings = F.sum("held")
    return owner_patent_counts.groupBy("cpc_section").agg(
        count("*").alias("owners"),
        holdings.alias("holdings"),
        (F.max("held") / holdings).alias("largest_share"),
        (F.sum(F.pow("held", 2)) / F.pow(holdings, 2)).alias("herfindahl"),
    )


def emerging_subclasses(
    cpc: DataFrame, patents: DataFrame, end: int = LAST_YEAR, span: int = 5
) -> DataFrame:
    """Count each subclass's patents in the ``span`` years up to ``end`` and in the prior period.

    ``momentum`` is the subclass's growth divided by the growth of all subclasses combined, so above
    1 means a rising share. It is null for a subclass with no patents in the earlier period.
    """
    years = patent_years(patent_records(patents), end - 2 * span + 1, end)
    period_flags = years.groupBy("patent_id").agg(
        (F.min("year") <= end - span).alias("earlier"),
        (F.max("year") > end - span).alias("recent"),
    )
    counts = (
        distinct_keys(cpc, "patent_id", "cpc_subclass")
        .join(period_flags, "patent_id")
        .groupBy("cpc_subclass")
        .agg(count_if("earlier").alias("earlier"), count_if("recent").alias("recent"))
    )
    global_window = Window.partitionBy()
    overall_growth = try_divide(
        F.sum("recent").over(global_window), F.sum("earlier").over(global_window)
    )
    return counts.withColumn(
        "momentum", try_divide(try_divide("recent", "earlier"), overall_growth)
    )


def country_specialization(
    cpc: DataFrame,
    inventor_links: DataFrame,
    inventors: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Divide a section's share of a country's patents by its global share; above 1 is specialized."""
    location_countries = distinct_keys(
        filter_known_countries(locations), "location_id", "country"
    )
    inventor_countries = skew_join(
        inventors.select("inventor_id", "location_id"),
        location_countries,
        "location_id",
    )
    counts = (
        distinct_keys(
            country_links(inventor_countries, inventor_links), "patent_id", "country"
        )
        .join(patent_sections(cpc), "patent_id")
        .groupBy("country", "cpc_section")
        .agg(count("*").alias("patent_count"))
    )

    def total(*by: str) -> Column:
        return F.sum("patent_count").over(Window.partitionBy(*by)).cast("double")

    specialization = (
        col("patent_count") * total() / (total("country") * total("cpc_section"))
    )
    return counts.withColumn("specialization", specialization)


def class_co_occurrence(cpc: DataFrame) -> DataFrame:
    """Return the shared patent count and Jaccard index for each pair of co-occurring subclasses.

    However many codes a patent has, its collected set of subclasses is bounded by the
    classification scheme, which has fewer than a thousand.
    """
    patent_subclasses = (
        cpc.filter(isnotnull("patent_id"))
        .groupBy("patent_id")
        .agg(collect_set("cpc_subclass").alias("subclasses"))
    )
    subclass_counts = (
        patent_subclasses.select(explode("subclasses").alias("subclass"))
        .groupBy("subclass")
        .count()
    )
    pair_counts = (
        explode_pairs(patent_subclasses, "subclasses")
        .groupBy("a", "b")
        .agg(count("*").alias("both"))
    )
    union_size = col("with_a") + col("with_b") - col("both")
    return (
        pair_counts.join(subclass_counts.toDF("a", "with_a"), "a")
        .join(subclass_counts.toDF("b", "with_b"), "b")
        .select(
            col("a").alias("subclass_a"),
            col("b").alias("subclass_b"),
            col("both").alias("shared_patents"),
            (col("both") / union_size).alias("jaccard"),
        )
    )

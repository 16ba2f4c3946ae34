"""Build the summary and analysis reports, each as one JSON document and four CSV outputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, expr, lit, posexplode, struct

from patentloom.model import ID_COLUMNS
from patentloom.operators import companies, countries, inventors, trends
from patentloom.operators.ordering import (
    add_position,
    union_with_label,
    top_n_with_position,
)
from patentloom.plans.aggregates import OpenStore, Store
from patentloom.plans.outputs import save_csvs
from patentloom.sources import files
from patentloom.sources.documents import collect_ordered_list, write_document

# Default headings for the two reports.
SUMMARY_TITLE = "Chemistry Patent Intelligence Report"
SUMMARY_TOPIC = "Chemistry (CPC Section C)"
ANALYSIS_TOPIC = "Chemistry Patents — Advanced Analysis"

REPORT_TOP_N = 10

_SUMMARY_FILE = "patent_report.json"
_SUMMARY_SCHEMA = """
    report_title string, topic string,
    total_patents long, total_inventors long, total_companies long,
    top_inventors array<struct<rank int, name string, country string, patents long>>,
    top_companies array<struct<rank int, name string, patents long>>,
    top_countries array<struct<country string, patents long, inventors long, share double>>,
    yearly_trends array<struct<year int, patents long>>
"""


def summary_report(
    spark: SparkSession,
    store: Store,
    output_dir: str,
    title: str = SUMMARY_TITLE,
    topic: str = SUMMARY_TOPIC,
) -> DataFrame:
    """Write a report of totals, top inventors and companies, country shares and yearly trends.

    The CSV outputs have the same names as four of the query job's outputs but different columns,
    so the report is written to the ``summary`` subdirectory and both jobs can share an output
    directory. Returns the JSON document, read back as a DataFrame.
    """
    report_dir = files.join(output_dir, "summary")
    row_counts, by_inventor, by_company, by_country, by_year = OpenStore.of(
        spark, store
    ).aggregates("sizes", "by_inventor", "by_company", "by_country", "by_year")
    column_renames = {"patent_count": "patents"}
    top_inventors = top_n_with_position(
        by_inventor, inventors.inventor_order(), REPORT_TOP_N
    )
    top_inventors = top_inventors.drop("inventor_id").withColumnsRenamed(column_renames)
    top_companies = top_n_with_position(
        by_company, companies.company_order(), REPORT_TOP_N
    )
    top_companies = top_companies.drop("company_id").withColumnsRenamed(column_renames)
    country_shares = countries.country_share(by_country).drop("share_pct")
    country_shares = add_position(country_shares, [desc("patents"), desc("country")])
    yearly_counts = add_position(by_year.withColumnsRenamed(column_renames), ["year"])

    outputs = {
        "top_inventors": top_inventors,
        "top_companies": top_companies,
        "country_trends": country_shares,
        "yearly_trends": yearly_counts,
    }
    save_csvs(
        spark, {name: _sort_by_position(df) for name, df in outputs.items()}, report_dir
    )
    totals = {
        f"total_{table}": row_counts.filter(col("table_name") == table)
        .select("n")
        .scalar()
        for table in ID_COLUMNS
    }
    return write_document(
        spark,
        files.join(report_dir, _SUMMARY_FILE),
        report_title=lit(title),
        topic=lit(topic),
        **totals,
        top_inventors=_to_record_array(top_inventors, ranked=True),
        top_companies=_to_record_array(top_companies, ranked=True),
        top_countries=_to_record_array(country_shares),
        yearly_trends=_to_record_array(yearly_counts),
    )


def read_summary(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the JSON document that :func:`summary_report` wrote under ``output_dir``."""
    path = files.join(output_dir, "summary", _SUMMARY_FILE)
    return spark.read.schema(_SUMMARY_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )


def analysis_report(
    spark: SparkSession, store: Store, output_dir: str, topic: str = ANALYSIS_TOPIC
) -> DataFrame:
    """Write a report of decade trends, inventor tiers, top countries, ownership and recent patents.

    The report is written to the ``analysis`` subdirectory. Returns the JSON document, read back
    as a DataFrame.
    """
    report_dir = files.join(output_dir, "analysis")
    store = OpenStore.of(spark, store)
    by_inventor, by_year, by_country_year, ownership, recent_patents = store.aggregates(
        "by_inventor", "by_year", "by_country_year", "ownership", "recent"
    )
    by_decade = trends.decade_analysis(by_year)
    outputs = {
        "decade_analysis": by_decade,
        "inventor_productivity": inventors.inventor_productivity(by_inventor),
        "innovation_trends": countries.innovation_trends(by_country_year),
        "recent_patents": recent_patents,
    }
    save_csvs(spark, outputs, report_dir)
    return write_document(
        spark,
        files.join(report_dir, "advanced_analysis.json"),
        topic=lit(topic),
        decade_analysis=_to_record_array(add_position(by_decade, ["decade"])),
        inventor_tiers=_to_record_array(
            add_position(inventors.tier_summary(by_inventor), ["tier"])
        ),
        top5_countries=collect_ordered_list(
            countries.leading_countries(by_country_year), col("country")
        ),
        corporate_vs_independent=_to_record_array(
            add_position(ownership, ["inventor_type"])
        ),
        recent_patents_count=recent_patents.agg(count("*")).scalar(),
    )


def _sort_by_position(df: DataFrame) -> DataFrame:
    return df.orderBy("position").drop("position")


def _to_record_array(df: DataFrame, ranked: bool = False) -> Column:
    """Collect ``df`` into an array of structs ordered by ``position``.

    If ``ranked``, include the position as a ``rank`` field, so tied rows get distinct ranks.
    """
    rank_cols = [col("position").alias("rank")] if ranked else []
    return collect_ordered_list(df, struct(*rank_cols, *df.drop("position").columns))


def flatten_summary(document: DataFrame) -> DataFrame:
    """Flatten a summary document to one row per ``section`` and ``position``."""
    totals = [
        struct(lit(f"total_{table}").alias("name"), col(f"total_{table}").alias("n"))
        for table in ID_COLUMNS
    ]
    return _explode_sections(
        document.withColumn("totals", array(totals)),
        totals={"label": "item.name", "n": "item.n"},
        top_inventors={
            "label": "item.name",
            "country": "item.country",
            "n": "item.patents",
        },
        top_companies={"label": "item.name", "n": "item.patents"},
        top_countries={
            "country": "item.country",
            "n": "item.patents",
            "inventors": "item.inventors",
            "share": "item.share",
        },
        yearly_trends={"label": "string(item.year)", "n": "item.patents"},
    ).select("section", "position", "label", "country", "n", "inventors", "share")


def flatten_analysis(document: DataFrame) -> DataFrame:
    """Flatten an analysis document to one row per ``section`` and ``position``."""
    return _explode_sections(
        document.withColumn("recent_patents_count", array("recent_patents_count")),
        decade_analysis={
            "label": "string(item.decade)",
            "n": "item.patent_count",
            "members": "item.years_active",
            "average": "item.avg_per_year",
        },
        inventor_tiers={
            "label": "item.tier",
            "n": "item.total_patents",
            "members": "item.inventor_count",
            "average": "item.avg_patents",
        },
        top5_countries={"label": "item"},
        corporate_vs_independent={"label": "item.inventor_type", "n": "item.patents"},
        recent_patents_count={"n": "item"},
    )


def _explode_sections(document: DataFrame, **sections: dict[str, str]) -> DataFrame:
    """Explode the named array columns and union the results.

    Each section maps output column names to SQL expressions over the array element, ``item``.
    """

    def explode_section(section: str, column_exprs: dict[str, str]) -> DataFrame:
        return document.select(posexplode(section).alias("index", "item")).select(
            (col("index") + 1).alias("position"),
            *[
                expr(expression).alias(name)
                for name, expression in column_exprs.items()
            ],
        )

    return union_with_label(
        "section",
        {name: explode_section(name, spec) for name, spec in sections.items()},
    )

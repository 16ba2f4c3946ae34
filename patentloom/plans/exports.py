"""Export standalone tables for other teams. Each export overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import PatentTables
from patentloom.operators.clean import rejected_links
from patentloom.operators.extract import TOPICS, Topic
from patentloom.operators.listings import all_patent_details
from patentloom.operators.technology import category_analysis
from patentloom.plans.outputs import csv_path, save_table
from patentloom.scratch import checkpoint
from patentloom.sources import files
from patentloom.sources.bulk import read_sources
from patentloom.sources.delimited import sink_csv
from patentloom.sources.store import open_store


def export_patent_details(
    spark: SparkSession, store: str, output_dir: str
) -> DataFrame:
    """Publish the whole listing, divided by year, as ``patent_details.parquet``; read it back.

    Rebalancing gives every year a few well-sized files and splits large years over many tasks. The
    overwrite is static, so a year that has lost all its rows does not linger.
    """
    path = files.join(output_dir, "patent_details.parquet")
    details = all_patent_details(open_store(spark, store))
    writer = details.hint("rebalance", "year").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, "overwrite", partitionBy="year")
    return spark.read.schema(details.schema).parquet(path).select(details.columns)


def quarantine_links(raw: PatentTables, output_dir: str) -> DataFrame:
    """Write the links rejected by cleaning to ``quarantined_links.parquet`` and read them back."""
    return save_table(rejected_links(raw), output_dir, "quarantined_links")


def export_category_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    prefix: str = TOPICS["chemistry"].prefix,
) -> DataFrame:
    """Save a topic's breakdown by subclass as ``category_analysis.csv``, and return it."""
    sources = read_sources(
        spark, source_dir, "cpc", "patents", "patent_inventors", "patent_assignees"
    )
    categories = checkpoint(category_analysis(*sources, Topic.of_class(prefix)))
    sink_csv(categories, csv_path(output_dir, "category_analysis"))
    return categories

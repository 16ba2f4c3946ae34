"""Cluster a topic's patents into themes and write the assignments and theme keywords."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators.extract import TOPICS, Topic
from patentloom.operators.text_models import patent_themes, theme_keywords
from patentloom.plans.outputs import save_table
from patentloom.sources.bulk import read_sources


def map_themes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    prefix: str = TOPICS["chemistry"].prefix,
) -> DataFrame:
    """Cluster a topic's patents into themes by their text and label each theme with ten keywords.

    Overwrites ``themes.parquet`` and ``theme_keywords.parquet``, and returns the latter. Keywords
    are derived from the saved assignments, so both tables always come from the same model fit.
    """
    patents, abstracts, cpc = read_sources(
        spark, source_dir, "patents", "abstracts", "cpc"
    )
    assignments = patent_themes(patents, abstracts, cpc, Topic.of_class(prefix))
    keywords = theme_keywords(
        patents, abstracts, save_table(assignments, output_dir, "themes")
    )
    return save_table(keywords, output_dir, "theme_keywords")

"""Text classification and clustering queries over patent titles and abstracts."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import text_models
from patentloom.operators.extract import TOPICS
from patentloom.plans.themes import map_themes
from patentloom.scratch import create_scratch_dir
from patentloom.sources.bulk import read_sources


def predict_patent_section(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary CPC section of unclassified patents and patents from 2020 onward.

    The model is trained on earlier patents.
    """
    sources = read_sources(spark, data_dir, "patents", "abstracts", "cpc")
    return text_models.predict_patent_section(*sources)


def chemistry_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chemistry patents into 20 themes based on their text."""
    sources = read_sources(spark, data_dir, "patents", "abstracts", "cpc")
    return text_models.patent_themes(*sources, TOPICS["chemistry"])


def chemistry_theme_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 keywords for each chemistry theme, used to label the themes."""
    return map_themes(spark, data_dir, create_scratch_dir(spark, "themes"))

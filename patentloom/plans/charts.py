"""Export ordered series and labels for the five standard charts, usable by any plotting tool."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patentloom.functions import short_label
from patentloom.operators.companies import company_order
from patentloom.operators.countries import country_distribution
from patentloom.operators.inventors import inventor_order
from patentloom.operators.ordering import (
    patent_count_sort_keys,
    add_position,
    union_with_label,
    top_n_with_position,
)
from patentloom.plans.aggregates import OpenStore, Store
from patentloom.session import run_concurrently
from patentloom.sources import files

# Maximum bars per chart, and label widths in characters that fit beside a bar.
MAX_BARS = 10
COMPANY_LABEL_WIDTH = 30
INVENTOR_LABEL_WIDTH = 20


def chart_datasets(spark: SparkSession, store: Store, output_dir: str) -> DataFrame:
    """Overwrite one Parquet dataset per chart under ``charts`` and return the written rows.

    Each has ``position, label, country, patent_count``. Duplicate labels remain separate bars.
    """
    by_inventor, by_company, by_country, by_year = OpenStore.of(
        spark, store
    ).aggregates("by_inventor", "by_company", "by_country", "by_year")
    by_inventor_name = by_inventor.drop("country").distinct()
    charts = {
        "top_inventors": _to_chart_series(
            top_n_with_position(
                by_inventor_name,
                patent_count_sort_keys("inventor_id", "name"),
                MAX_BARS,
            ),
            col("name"),
        ),
        "top_companies": _to_chart_series(
            top_n_with_position(by_company, company_order(), MAX_BARS),
            short_label("name", COMPANY_LABEL_WIDTH),
        ),
        "yearly_trends": _to_chart_series(add_position(by_year, ["year"]), col("year")),
        "country_distribution": _to_chart_series(
            country_distribution(by_country), col("country")
        ),
        "inventors_by_country": _to_chart_series(
            top_n_with_position(by_inventor, inventor_order(), MAX_BARS),
            short_label("name", INVENTOR_LABEL_WIDTH),
            col("country"),
        ),
    }

    def write_chart(chart_name: str) -> DataFrame:
        path = files.join(output_dir, "charts", f"{chart_name}.parquet")
        charts[chart_name].write.parquet(path, "overwrite")
        return spark.read.schema(charts[chart_name].schema).parquet(path)

    return union_with_label("chart", run_concurrently(spark, charts, write_chart))


def _to_chart_series(
    df: DataFrame, label: Column, country: Column | None = None
) -> DataFrame:
    return df.select(
        "position",
        label.cast("string").alias("label"),
        lit(country).cast("string").alias("country"),
        "patent_count",
    )

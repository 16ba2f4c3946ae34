"""Run the seven standard queries, or ad hoc SQL, against the store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from patentloom.model import TABLE_NAMES
from patentloom.operators import companies, countries, inventors
from patentloom.operators.ordering import union_with_label
from patentloom.plans.aggregates import OpenStore, Store
from patentloom.plans.outputs import save_csv, save_csvs
from patentloom.sources.store import register_views

log = logging.getLogger(__name__)


def run_sql(
    spark: SparkSession,
    store: Store,
    sql: str,
    output_dir: str | None = None,
    name: str = "result",
) -> DataFrame:
    """Run Spark SQL over ``patents``, ``inventors``, ``companies`` and ``relationships``.

    If ``output_dir`` is given, the result is also saved there as ``<name>.csv``.
    """
    register_views(OpenStore.of(spark, store).tables)
    result = spark.sql(sql)
    if output_dir:
        save_csv(result, output_dir, name)
    return result


def run_query_suite(spark: SparkSession, store: Store, output_dir: str) -> DataFrame:
    """Save the seven query results as sorted CSV outputs, overwriting previous ones.

    Returns each result's header, row count and ``patent_count`` total, read back from the output.
    """
    store = OpenStore.of(spark, store)
    [sizes] = store.aggregates("sizes")
    log.info("Rows in the store: %s", dict(sizes.take(len(TABLE_NAMES))))
    by_inventor, by_company, by_country, by_year, details = store.aggregates(
        "by_inventor", "by_company", "by_country", "by_year", "details"
    )
    results = {
        "top_inventors": inventors.top_inventors(by_inventor),
        "top_companies": companies.top_companies(by_company),
        "country_trends": countries.top_countries(by_country),
        "yearly_trends": by_year.orderBy("year"),
        "patents_full_join": details,
        "top_inventor_per_country": inventors.top_inventor_per_country(by_inventor),
        "inventor_rankings": inventors.inventor_rankings(by_inventor),
    }
    saved_results = save_csvs(spark, results, output_dir)
    return union_with_label(
        "result_name",
        {name: _summarize_result(df) for name, df in saved_results.items()},
    )


def _summarize_result(df: DataFrame) -> DataFrame:
    patent_count = col("patent_count") if "patent_count" in df.columns else lit(None)
    return df.agg(
        lit(",".join(df.columns)).alias("column_names"),
        count("*").alias("row_count"),
        F.sum(patent_count.cast("bigint")).alias("patent_total"),
    )

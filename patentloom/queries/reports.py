"""Queries that run the reporting jobs on the store at ``data_dir`` and return flat DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.plans import charts, dashboard, query_suite, reports
from patentloom.queries.companies import (
    COMPANY_COUNTS,
    COMPANY_ORDER,
    CORPORATE_VS_INDEPENDENT_SQL,
    TOP_COMPANIES_SQL,
)
from patentloom.queries.countries import (
    COUNTRY_DISTRIBUTION_SQL,
    COUNTRY_ORDER,
    COUNTRY_SHARE_SQL,
    LEADING_COUNTRIES_SQL,
    TOP_COUNTRIES_SQL,
)
from patentloom.queries.inventors import (
    INVENTOR_COUNTS,
    INVENTOR_ORDER,
    INVENTOR_RANKINGS_SQL,
    TIER_SUMMARY_SQL,
    TOP_INVENTOR_PER_COUNTRY_SQL,
    TOP_INVENTORS_SQL,
)
from patentloom.queries.listings import PATENT_DETAILS_SQL, RECENT_PATENTS_SQL
from patentloom.queries.trends import DECADE_ANALYSIS_SQL, YEARLY_TRENDS_SQL
from patentloom.scratch import create_scratch_dir

_TOTALS = """(
    SELECT 1 AS position, 'patents' AS name, count(*) AS n FROM raw_patents
    UNION ALL SELECT 2, 'inventors', count(*) FROM raw_inventors
    UNION ALL SELECT 3, 'companies', count(*) FROM raw_companies)"""


def _top_n_sql(query: str, order_by: str, limit: int | str = "ALL") -> str:
    return f"""(
    SELECT *, (row_number() OVER (ORDER BY {order_by}))::INTEGER AS position
    FROM ({query}) ORDER BY position LIMIT {limit})"""


_TOP_INVENTORS = _top_n_sql(f"FROM {INVENTOR_COUNTS}", INVENTOR_ORDER, 10)
_TOP_COMPANIES = _top_n_sql(f"FROM {COMPANY_COUNTS}", COMPANY_ORDER, 10)
_YEARLY_TRENDS = _top_n_sql(YEARLY_TRENDS_SQL, "year")


def run_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven standard query results to CSV, then read them back and summarize them."""
    return query_suite.run_query_suite(
        spark, data_dir, create_scratch_dir(spark, "queries")
    )


def _result_summary_sql(name: str, header: str, query: str) -> str:
    total_expr = "sum(patent_count)" if "patent_count" in header else "NULL"
    return f"""
    SELECT '{name}' AS result_name, '{header}' AS column_names, count(*) AS row_count,
           {total_expr}::BIGINT AS patent_total
    FROM ({query})"""


RUN_QUERY_SUITE_SQL = " UNION ALL ".join(
    [
        _result_summary_sql(
            "top_inventors", "inventor_name,country,patent_count", TOP_INVENTORS_SQL
        ),
        _result_summary_sql(
            "top_companies", "company_name,patent_count", TOP_COMPANIES_SQL
        ),
        _result_summary_sql(
            "country_trends", "country,patent_count,inventor_count", TOP_COUNTRIES_SQL
        ),
        _result_summary_sql("yearly_trends", "year,patent_count", YEARLY_TRENDS_SQL),
        _result_summary_sql(
            "patents_full_join",
            "patent_id,title,year,inventor_name,inventor_country,company_name",
            PATENT_DETAILS_SQL,
        ),
        _result_summary_sql(
            "top_inventor_per_country",
            "country,inventor_name,patent_count,country_rank",
            TOP_INVENTOR_PER_COUNTRY_SQL,
        ),
        _result_summary_sql(
            "inventor_rankings",
            "inventor_name,country,patent_count,overall_rank,dense_rank,quartile,pct_of_total",
            INVENTOR_RANKINGS_SQL,
        ),
    ]
)


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened summary report: totals, rankings, country shares and yearly trend."""
    report = reports.summary_report(
        spark, data_dir, create_scratch_dir(spark, "reports")
    )
    return reports.flatten_summary(report)


SUMMARY_REPORT_SQL = f"""
SELECT 'totals' AS section, position, 'total_' || name AS label, NULL AS country, n,
       NULL AS inventors, NULL AS share
FROM {_TOTALS}
UNION ALL
SELECT 'top_inventors', position, name, country, patent_count, NULL, NULL FROM {_TOP_INVENTORS}
UNION ALL
SELECT 'top_companies', position, name, NULL, patent_count, NULL, NULL FROM {_TOP_COMPANIES}
UNION ALL
SELECT 'top_countries', position, NULL, country, patents, inventors, share
FROM {_top_n_sql(COUNTRY_SHARE_SQL, "patents DESC, country DESC")}
UNION ALL
SELECT 'yearly_trends', position, year::VARCHAR, NULL, patent_count, NULL, NULL FROM {_YEARLY_TRENDS}
"""


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened analysis report.

    It covers decades, productivity tiers, top countries, ownership and recent patents.
    """
    report = reports.analysis_report(
        spark, data_dir, create_scratch_dir(spark, "reports")
    )
    return reports.flatten_analysis(report)


ANALYSIS_REPORT_SQL = f"""
SELECT 'decade_analysis' AS section, position, decade::VARCHAR AS label, patent_count AS n,
       years_active AS members, avg_per_year AS average
FROM {_top_n_sql(DECADE_ANALYSIS_SQL, "decade")}
UNION ALL
SELECT 'inventor_tiers', position, tier, total_patents, inventor_count, avg_patents
FROM {_top_n_sql(TIER_SUMMARY_SQL, "tier")}
UNION ALL
SELECT 'top5_countries', position, country, NULL, NULL, NULL FROM ({LEADING_COUNTRIES_SQL})
UNION ALL
SELECT 'corporate_vs_independent', position, inventor_type, patents, NULL, NULL
FROM {_top_n_sql(CORPORATE_VS_INDEPENDENT_SQL, "inventor_type")}
UNION ALL
SELECT 'recent_patents_count', 1, NULL, count(*), NULL, NULL FROM ({RECENT_PATENTS_SQL})
"""


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered data series and labels for the five standard charts."""
    return charts.chart_datasets(spark, data_dir, create_scratch_dir(spark, "reports"))


_INVENTORS_BY_NAME = """
    SELECT inventor_id, name, count(DISTINCT patent_id) AS patent_count
    FROM raw_relationships JOIN raw_inventors USING (inventor_id)
    GROUP BY ALL HAVING patent_count > 0"""

CHART_DATASETS_SQL = f"""
SELECT 'top_inventors' AS chart, position, name AS label, NULL AS country, patent_count
FROM {_top_n_sql(_INVENTORS_BY_NAME, "patent_count DESC, inventor_id, name NULLS LAST", 10)}
UNION ALL
SELECT 'top_companies', position, left(name, 30), NULL, patent_count FROM {_TOP_COMPANIES}
UNION ALL
SELECT 'yearly_trends', position, year::VARCHAR, NULL, patent_count FROM {_YEARLY_TRENDS}
UNION ALL
SELECT 'country_distribution', position, country, NULL, patent_count
FROM {_top_n_sql(COUNTRY_DISTRIBUTION_SQL, "country = 'Other', " + COUNTRY_ORDER)}
UNION ALL
SELECT 'inventors_by_country', position, left(name, 20), country, patent_count FROM {_TOP_INVENTORS}
"""


def dashboard_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a new dashboard snapshot and return its overview page data."""
    return dashboard.take_snapshot(
        spark, data_dir, create_scratch_dir(spark, "dashboard")
    ).overview()


DASHBOARD_SNAPSHOT_SQL = f"""
SELECT 'totals' AS panel, position, name AS label, n, NULL AS pct FROM {_TOTALS}
UNION ALL
SELECT 'years', position, year::VARCHAR, patent_count, NULL FROM {_YEARLY_TRENDS}
UNION ALL
SELECT 'decades', position, decade::VARCHAR, patent_count, NULL
FROM {_top_n_sql(DECADE_ANALYSIS_SQL, "decade")}
UNION ALL
SELECT 'countries', position, country, patent_count, NULL
FROM {_top_n_sql(TOP_COUNTRIES_SQL, COUNTRY_ORDER, 10)}
UNION ALL
SELECT 'country_share', position, country, patent_count,
       patent_count / sum(patent_count) OVER () * 100
FROM {_top_n_sql(TOP_COUNTRIES_SQL, COUNTRY_ORDER, 8)}
"""

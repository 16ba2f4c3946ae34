"""Tests that approximate aggregations stay within their stated error bounds of exact results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit

from patentloom.operators import estimates
from patentloom.queries import estimates as queries
from patentloom.queries.sql_parts import COUNTRY_LINKS, PATENTS
from tests.compare import assert_rows_equal, create_duckdb_connection
from tests.tables import create_df

EXACT_COUNTS_SQL = f"""
SELECT country, coalesce(year::VARCHAR, 'all'),
       count(DISTINCT patent_id), count(DISTINCT inventor_id)
FROM {COUNTRY_LINKS} JOIN {PATENTS} USING (patent_id)
WHERE year BETWEEN 1990 AND 2025 GROUP BY country, ROLLUP (year)
"""


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with create_duckdb_connection(data_dir) as conn:
        exact_counts = {
            row[:2]: row[2:] for row in conn.sql(EXACT_COUNTS_SQL).fetchall()
        }
    approx_counts = {
        row[:2]: row[2:]
        for row in queries.approx_country_year_counts(spark, data_dir).collect()
    }
    assert approx_counts.keys() == exact_counts.keys()
    for key in exact_counts:
        assert approx_counts[key] == pytest.approx(exact_counts[key], rel=0.03, abs=1)


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    ids_df = spark.range(200_000).select(col("id").cast("string").alias("id"))
    patents_df = ids_df.select(
        col("id").alias("patent_id"), explode(lit([2000, 2001])).alias("year")
    )
    inventors_df = ids_df.select(
        col("id").alias("inventor_id"), lit("US").alias("country")
    )
    links_df = ids_df.select(
        col("id").alias("patent_id"), col("id").alias("inventor_id")
    )
    result_rows = estimates.approx_country_year_counts(
        patents_df, inventors_df, links_df
    ).collect()
    assert sorted(row.period for row in result_rows) == ["2000", "2001", "all"]
    for row in result_rows:
        assert (row.patents, row.inventors) == pytest.approx(
            (200_000, 200_000), rel=0.03
        )


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts_by_country = defaultdict(list)
    with create_duckdb_connection(data_dir) as conn:
        counts_sql = f"SELECT country, count(*) FROM {COUNTRY_LINKS} GROUP BY country, inventor_id"
        for country, patent_count in sorted(conn.sql(counts_sql).fetchall()):
            counts_by_country[country].append(patent_count)
    result_rows = sorted(
        queries.approx_productivity_quantiles(spark, data_dir).collect()
    )
    assert [row[:2] for row in result_rows] == [
        (c, p) for c in counts_by_country for p in (25, 50, 75, 90, 99)
    ]
    for country, percentile, inventor_count, patent_count in result_rows:
        assert inventor_count == len(counts_by_country[country])
        ranks = [
            rank
            for rank, value in enumerate(counts_by_country[country], start=1)
            if value == patent_count
        ]
        assert (
            min(abs(rank - inventor_count * percentile / 100) for rank in ranks)
            <= inventor_count / 1000 + 1
        )


def test_detects_heavy_hitter_exactly_at_threshold_in_long_tail(spark):
    company_ids = (
        ["giant"] * 3000
        + ["on"] * 100
        + ["under"] * 99
        + [f"c{n}" for n in range(6801)]
    )
    random.Random(6).shuffle(company_ids)
    links_df = create_df(
        spark,
        "raw_relationships",
        [("p", "i", company_id) for company_id in company_ids + [None] * 500],
    )
    dominant_df = estimates.approx_dominant_companies(links_df.repartition(5))
    assert_rows_equal(dominant_df, [("giant", 3000, 10_000), ("on", 100, 10_000)])

"""Tests for the physical plan properties needed to handle large and skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, when

from patentloom import PatentTables, open_store
from patentloom.operators import (
    clean,
    companies,
    countries,
    extract,
    joins,
    listings,
    trends,
)
from patentloom.queries.catalog import all_queries
from patentloom.sources.store import write_table
from tests.settings import using_settings

# Simulate cluster-scale data: disable auto-broadcast and lower the partition size thresholds.
SCALED_DOWN_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_skew_joins(df):
    """Run the DataFrame and count the joins in which Spark split a skewed partition."""
    df.toArrow()
    return get_executed_plan(df).count("(skew=true)")


@pytest.fixture
def skewed(spark):
    """Yield tables where one patent, inventor and company each have a third of the relationships."""

    def generate_skewed_id(seed):
        row_hash = F.abs(F.hash("id", lit(seed)))
        return md5(when(row_hash % 3 == 0, 0).otherwise(row_hash % 2000).cast("string"))

    ids = spark.range(2000).select(md5(col("id").cast("string")).alias("id"))
    with using_settings(spark, SCALED_DOWN_CLUSTER_CONF):
        yield PatentTables(
            ids.selectExpr("id AS patent_id", "'T' AS title", "2020 AS year"),
            ids.selectExpr(
                "id AS inventor_id", "'N' AS name", "left(id, 1) AS country"
            ),
            ids.selectExpr("id AS company_id", "'C' AS name"),
            spark.range(60_000, numPartitions=8)
            .select(generate_skewed_id(1), generate_skewed_id(2), generate_skewed_id(3))
            .toDF("patent_id", "inventor_id", "company_id"),
        )


def test_skew_join_splits_hot_key_between_aggregations_unlike_plain_join(skewed):
    keys = skewed.inventors.select("inventor_id").distinct()

    def aggregate_by_inventor(df):
        return df.groupBy("inventor_id").agg(F.max("patent_id"))

    assert (
        count_skew_joins(
            aggregate_by_inventor(skewed.relationships.join(keys, "inventor_id"))
        )
        == 0
    )
    assert (
        count_skew_joins(
            aggregate_by_inventor(
                joins.skew_join(skewed.relationships, keys, "inventor_id")
            )
        )
        == 1
    )


def test_all_bridge_table_joins_split_skewed_partitions(skewed):
    *entities, relationships = skewed
    assert count_skew_joins(clean.enforce_references(relationships, *entities)) == 3
    assert count_skew_joins(listings.all_patent_details(skewed)) == 3
    assert (
        count_skew_joins(
            countries.country_year_counts(
                skewed.patents, skewed.inventors, relationships
            )
        )
        == 2
    )
    assert (
        count_skew_joins(companies.inventor_moves(skewed.patents, relationships)) == 1
    )


def test_abstract_join_splits_skewed_partition(skewed):
    abstracts = skewed.relationships.select(
        "patent_id", col("company_id").alias("patent_abstract")
    )
    assert count_skew_joins(extract.attach_abstracts(skewed.patents, abstracts)) == 1


def test_listings_push_down_range_filters_to_every_scan(
    spark, sample_dir, tmp_path, monkeypatch
):
    for name, table in open_store(spark, sample_dir)._asdict().items():
        write_table(table, str(tmp_path), name)
    plans = []
    original_init = listings._TopKRows.__init__

    def capture_plan_and_init(self, top_k):
        plans.append(get_executed_plan(top_k))
        original_init(self, top_k)

    monkeypatch.setattr(listings._TopKRows, "__init__", capture_plan_and_init)
    with using_settings(
        spark, SCALED_DOWN_CLUSTER_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        listings.recent_patents(open_store(spark, str(tmp_path)), limit=1_000)
    *_, title_plan, inventor_plan, company_plan = plans
    for plan, key in [
        (title_plan, "year"),
        (title_plan, "patent_id"),
        (inventor_plan, "inventor_id"),
    ]:
        assert (
            f"GreaterThanOrEqual({key}," in plan and f"LessThanOrEqual({key}," in plan
        )
    assert "LessThanOrEqual(company_id," in company_plan
    for plan in (title_plan, inventor_plan, company_plan):
        assert not re.search("hashpartitioning|Cartesian|NestedLoop|Python", plan)
        [broadcast] = re.findall(r"BroadcastExchange.*\n(.*)", plan)
        assert not re.search("title|inventor#|company#", broadcast)


def test_cpc_prefix_and_year_filters_are_pushed_down(spark, sample_dir, tmp_path):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            all_queries()["topic_trial_selection"](spark, sample_dir)
        )
        assert "StringStartsWith(cpc_section,C)" in plan
        assert "ReadSchema: struct<patent_id:string,cpc_section:string>" in plan

        for name, table in open_store(spark, sample_dir)._asdict().items():
            write_table(table, str(tmp_path), name)
        plan = get_executed_plan(
            trends.yearly_trends(open_store(spark, str(tmp_path)).patents)
        )
        assert "GreaterThanOrEqual(year,1976)" in plan
        assert "ReadSchema: struct<patent_id:string,year:int>" in plan


@pytest.mark.parametrize(
    "name", ["clean_relationships", "company_portfolios", "country_year_counts"]
)
def test_abstracts_are_pruned_when_unused(spark, sample_dir, name):
    assert "abstract" not in re.sub(
        r"Location: .*?\]",
        "",
        get_executed_plan(all_queries()[name](spark, sample_dir)),
    )

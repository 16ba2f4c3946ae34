"""Queries on inventor teams and the co-inventor network."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.operators import network, teams
from patentloom.queries.sql_parts import PATENTS
from patentloom.sources.store import read_tables

_MEMBERSHIPS = """(
    SELECT DISTINCT patent_id, inventor_id FROM raw_relationships
    WHERE patent_id IS NOT NULL AND inventor_id IS NOT NULL)"""

_CO_INVENTORS = f"""(
    SELECT DISTINCT a.inventor_id, b.inventor_id AS other
    FROM {_MEMBERSHIPS} a JOIN {_MEMBERSHIPS} b USING (patent_id) WHERE a.inventor_id <> b.inventor_id)"""


def co_inventor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared patents of each pair of co-inventors."""
    return teams.co_inventor_pairs(*read_tables(spark, data_dir, "relationships"))


CO_INVENTOR_PAIRS_SQL = f"""
SELECT a.inventor_id AS inventor_a, b.inventor_id AS inventor_b, count(*) AS shared_patents
FROM {_MEMBERSHIPS} a JOIN {_MEMBERSHIPS} b USING (patent_id)
WHERE a.inventor_id < b.inventor_id GROUP BY ALL
"""


def team_size_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventor team size statistics by year."""
    return teams.team_size_trends(
        *read_tables(spark, data_dir, "patents", "relationships")
    )


TEAM_SIZE_TRENDS_SQL = f"""
SELECT year, count(*) AS patent_count, count(*) FILTER (size = 1) AS solo_patents,
       max(size) AS largest_team, avg(size) AS mean_team, median(size)::DOUBLE AS median_team
FROM (SELECT patent_id, year, count(DISTINCT inventor_id) AS size
      FROM {_MEMBERSHIPS} JOIN {PATENTS} USING (patent_id) GROUP BY ALL)
WHERE year BETWEEN 1976 AND 2025 GROUP BY year
"""


def inventor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-inventor network."""
    return network.inventor_networks(*read_tables(spark, data_dir, "relationships"))


def inventor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inventor's PageRank in the co-inventor network, using 20 iterations."""
    return network.inventor_influence(*read_tables(spark, data_dir, "relationships"))


_PAGE_RANK_STEPS = ", ".join(
    f"""step{step + 1} AS MATERIALIZED (
        SELECT other AS inventor_id, count(*) AS co_inventors,
               0.15::DOUBLE / (FROM population)
               + 0.85 * sum(s.influence / s.co_inventors) AS influence
        FROM edges JOIN step{step} s USING (inventor_id) GROUP BY other)"""
    for step in range(20)
)

INVENTOR_INFLUENCE_SQL = f"""
WITH edges AS MATERIALIZED {_CO_INVENTORS},
population AS MATERIALIZED (SELECT count(DISTINCT inventor_id) FROM edges),
step0 AS (
    SELECT inventor_id, count(*) AS co_inventors, 1 / (FROM population) AS influence
    FROM edges GROUP BY inventor_id),
{_PAGE_RANK_STEPS}
SELECT * FROM step20
"""


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from the most prolific inventor to each reachable inventor."""
    return network.collaboration_distance(
        *read_tables(spark, data_dir, "relationships")
    )


def research_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected research communities in the co-inventor network."""
    return network.research_communities(*read_tables(spark, data_dir, "relationships"))

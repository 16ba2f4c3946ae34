"""A lossless representation of the co-inventor graph that stays compact for very large teams.

Small teams are expanded into edges. A large team of m inventors would need O(m^2) edges, so its
members are grouped into *cohorts* instead: inventors who belong to exactly the same large teams.
Two cohorts are linked if they share a large team, every cohort is linked to itself, and all members
of linked cohorts are co-inventors. Explicit edges between such members are omitted, so each
co-inventor is counted once.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.pairs import (
    LARGE_TEAM_THRESHOLD,
    explode_pairs,
    team_pairs,
    team_sizes,
)
from patentloom.scratch import materialize


class CoInventorGraph(NamedTuple):
    """The graph keyed by integer node ids, which are cheaper to shuffle than inventor ids.

    ``nodes`` holds ``inventor_id, node``, numbered in id order. ``edges`` (between nodes) and
    ``cohort_links`` (between cohorts) hold ``source, target`` in both directions. ``cohorts``
    holds ``node, cohort, cohort_size``. Both cohort tables are None if there are no large teams.
    """

    nodes: DataFrame
    edges: DataFrame
    cohorts: DataFrame | None = None
    cohort_links: DataFrame | None = None


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair ``a, b`` into ``source, target`` edges in both directions."""
    forward = struct(col("a").alias("source"), col("b").alias("target"))
    reverse = struct(col("b").alias("source"), col("a").alias("target"))
    return pairs.select(inline(array(forward, reverse)))


def build_graph(
    relationships: DataFrame, large_team_threshold: int = LARGE_TEAM_THRESHOLD
) -> CoInventorGraph:
    """Build the co-inventor graph. ``large_team_threshold`` affects only its representation."""
    links = relationships.select("patent_id", "inventor_id").filter(
        isnotnull("patent_id")
    )
    sorted_ids = distinct_keys(links, "inventor_id").orderBy("inventor_id")
    nodes = materialize(sorted_ids.withColumn("node", monotonically_increasing_id()))
    members = materialize(
        distinct_keys(skew_join(links, nodes, "inventor_id"), "patent_id", "node")
    )

    large_teams = team_sizes(members).filter(col("team_size") > large_team_threshold)
    if large_teams.isEmpty():
        return CoInventorGraph(
            nodes, materialize(to_bidirectional_edges(_distinct_pairs(members)))
        )

    large_teams = materialize(large_teams)
    cohorts, cohort_links = _build_cohorts(
        skew_join(members, large_teams, "patent_id", "left_semi")
    )
    pairs = _distinct_pairs(skew_join(members, large_teams, "patent_id", "left_anti"))
    for node_col, cohort_col in (("a", "source"), ("b", "target")):
        pairs = skew_join(
            pairs,
            cohorts.select("node", "cohort").toDF(node_col, cohort_col),
            node_col,
            "left",
        )
    pairs = skew_join(pairs, cohort_links, ["source", "target"], "left_anti")
    return CoInventorGraph(
        nodes, materialize(to_bidirectional_edges(pairs)), cohorts, cohort_links
    )


def _distinct_pairs(small_team_members: DataFrame) -> DataFrame:
    teams = small_team_members.groupBy("patent_id").agg(
        collect_list("node").alias("team")
    )
    return explode_pairs(teams, "team").distinct()


def _build_cohorts(large_team_members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the cohorts and the links between them.

    Sets of teams are compared by a 128-bit fingerprint, so the sets are never collected.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "patent_id")) for seed in (1, 2)]
    fingerprints = large_team_members.groupBy("node").agg(
        struct(*hashes).alias("teams")
    )
    groups = fingerprints.groupBy("teams").agg(
        F.min("node").alias("cohort"), count("*").alias("cohort_size")
    )
    cohorts = materialize(skew_join(fingerprints, groups, "teams").drop("teams"))

    representatives = cohorts.filter(col("node") == col("cohort"))
    cohort_pairs = team_pairs(
        skew_join(large_team_members, representatives, "node", "left_semi"), "node"
    ).distinct()
    self_loops = representatives.select("node", "cohort").toDF("source", "target")
    return cohorts, materialize(
        to_bidirectional_edges(cohort_pairs).unionByName(self_loops)
    )


def count_co_inventors(graph: CoInventorGraph) -> DataFrame:
    """Return the degree, as ``co_inventors``, of each ``node`` with at least one co-inventor."""
    counts = graph.edges.select(col("source").alias("node"), lit(1).alias("people"))
    if graph.cohorts is not None:
        cohort_counts = sum_linked_cohort_shares(
            graph, graph.cohorts.withColumn("share", lit(1))
        )
        counts = counts.unionByName(
            cohort_counts.select("node", (col("around") - 1).alias("people"))
        )
    return counts.groupBy("node").agg(F.sum("people").alias("co_inventors"))


def sum_linked_cohort_shares(graph: CoInventorGraph, members: DataFrame) -> DataFrame:
    """Add ``around``: the sum of ``share`` over linked cohorts, including the member's own."""
    totals = members.groupBy(col("cohort").alias("source")).agg(
        F.sum("share").alias("total")
    )
    linked_totals = (
        skew_join(graph.cohort_links, totals, "source")
        .groupBy(col("target").alias("cohort"))
        .agg(F.sum("total").alias("around"))
    )
    return skew_join(members, linked_totals, "cohort")


def label_groups(grouped: DataFrame, id_column: str, size_column: str) -> DataFrame:
    """Label each ``inventor_id`` with its ``group``'s smallest inventor id and size."""
    groups = grouped.groupBy("group").agg(
        F.min("inventor_id").alias(id_column), count("*").alias(size_column)
    )
    return skew_join(grouped, groups, "group").select(
        "inventor_id", id_column, size_column
    )

"""Inventor influence, measured by PageRank on the co-inventor network rather than patent count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from patentloom.operators.joins import size_aware_join, skew_join
from patentloom.operators.network.graph import (
    CoInventorGraph,
    build_graph,
    count_co_inventors,
    sum_linked_cohort_shares,
)
from patentloom.operators.pairs import LARGE_TEAM_THRESHOLD
from patentloom.scratch import materialize, release_materialized

# Iterations between lineage truncations. Those in the same plan reuse one shuffle of the graph.
_ITERATIONS_PER_PLAN = 5

# Adjacency lists are split into chunks of about this length, so a hub spans many rows.
_LIST_LENGTH = 1_000

# Degree above which a node is a hot key. Without hot keys, the join can reuse the partitioning of
# the preceding aggregation, so each iteration needs only one shuffle.
HUB = 100_000


def inventor_influence(
    relationships: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    large_team: int = LARGE_TEAM_THRESHOLD,
) -> DataFrame:
    """Return the degree (``co_inventors``) and PageRank (``influence``) of each inventor.

    Inventors without co-inventors are excluded. Ranks are initialized uniformly and sum to 1 after
    every iteration.
    """
    graph = build_graph(relationships, large_team)
    degrees = materialize(count_co_inventors(graph))
    node_count, hub_count = degrees.agg(
        count("*"), count_if(col("co_inventors") > HUB)
    ).first()
    uniform_rank = 1 / max(node_count, 1)
    chunk_id = pmod(xxhash64("target"), ceil(col("co_inventors") / _LIST_LENGTH))
    adjacency = materialize(
        size_aware_join(
            graph.edges.withColumnRenamed("source", "node"), degrees, node_count, "node"
        )
        .groupBy("node", "co_inventors", chunk_id.alias("list_number"))
        .agg(collect_list("target").alias("targets"))
    )

    share = (col("influence") / col("co_inventors")).alias("share")
    influence = ((1 - damping) * uniform_rank + damping * F.sum("share")).alias(
        "influence"
    )
    ranks = degrees.select("node", lit(uniform_rank).alias("influence"))
    materialized: list[DataFrame] = []
    for iteration in range(1, iterations + 1):
        senders = (
            skew_join(adjacency, ranks, "node")
            if hub_count
            else adjacency.join(ranks, "node")
        )
        contributions = senders.select(explode("targets").alias("node"), share)
        if graph.cohorts is not None:
            shares = ranks.join(degrees, "node").select("node", share)
            contributions = contributions.unionByName(
                _propagate_cohort_shares(graph, shares)
            )
        ranks = contributions.groupBy("node").agg(influence)
        if graph.cohorts is not None or iteration % _ITERATIONS_PER_PLAN == 0:
            ranks = materialize(ranks)
            release_materialized(*materialized)
            materialized = [ranks]
    inventor_ranks = graph.nodes.join(degrees, "node").join(ranks, "node")
    return inventor_ranks.select("inventor_id", "co_inventors", "influence")


def _propagate_cohort_shares(graph: CoInventorGraph, shares: DataFrame) -> DataFrame:
    members = sum_linked_cohort_shares(graph, graph.cohorts.join(shares, "node"))
    return members.select("node", (col("around") - col("share")).alias("share"))

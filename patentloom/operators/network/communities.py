"""Community detection on the co-inventor network using label propagation.

A node's ``group`` is its community label and its ``strength`` is its degree. A group's ``volume``
is the sum of its members' degrees.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from patentloom.operators import joins
from patentloom.operators.joins import size_aware_join, skew_join
from patentloom.operators.network.graph import (
    CoInventorGraph,
    build_graph,
    count_co_inventors,
    label_groups,
)
from patentloom.operators.pairs import LARGE_TEAM_THRESHOLD
from patentloom.scratch import materialize, release_materialized

# Convergence threshold: stop once modularity improves by less than this.
_TOLERANCE = 1e-7

# Degree above which a node is a hub, whose votes are aggregated across many tasks.
HUB = 500_000

# If more than this fraction of nodes changed group, almost every node has a neighbour that did,
# so all votes are recomputed.
_UNREST = 0.1

_CANDIDATE = ("node", "group", "volume")


class _GraphStats(NamedTuple):
    """Node count (``people``), total degree (``ends``) and maximum degree (``strongest``)."""

    people: int
    ends: int
    strongest: int


def research_communities(
    relationships: DataFrame, large_team: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Return ``community_id`` and ``community_size`` for every inventor with a co-inventor.

    Uses modularity-optimizing label propagation (Barber and Clark, 2009): in each iteration, every
    node joins the adjacent community to which it has the most edges beyond the number expected by
    chance. That correction stops a hub from pulling the whole network into one community.
    Iteration ends when modularity stops improving, and the best assignment seen is returned.

    A community's id is its smallest inventor id. Labels propagate only along edges, so disconnected
    inventors never share one. ``large_team`` does not affect the result.
    """
    graph = build_graph(relationships, large_team)
    singletons = (
        count_co_inventors(graph)
        .toDF("node", "strength")
        .withColumn("group", col("node"))
    )
    state = best_state = materialize(singletons)
    totals = _GraphStats(
        *state.agg(count("*"), F.sum("strength"), F.max("strength")).first()
    )

    best_modularity = -math.inf
    converged = not totals.people
    moves = totals.people
    with _partition_by_source(graph, totals) as graph:
        while not converged:
            next_state, modularity, moves = _one_pass(graph, state, totals, moves)
            converged = modularity - best_modularity < _TOLERANCE * totals.ends**2
            old_states = {best_state, state}
            if modularity > best_modularity:
                best_state, best_modularity = state, modularity
            release_materialized(*old_states - {best_state})
            state = next_state
    return label_groups(
        graph.nodes.join(best_state, "node"), "community_id", "community_size"
    )


@contextmanager
def _partition_by_source(
    graph: CoInventorGraph, totals: _GraphStats
) -> Iterator[CoInventorGraph]:
    """Yield the graph with edges partitioned by source and cached, saving a shuffle per iteration.

    The graph is yielded unchanged if its nodes can be broadcast, or if it has a hub, whose edges
    would all land in one partition.
    """
    if totals.people <= joins.BROADCAST_ROWS or totals.strongest > HUB:
        yield graph
        return
    edges = graph.edges.repartition(_shuffle_partitions(graph.edges), "source")
    edges = edges.sortWithinPartitions("source").persist(StorageLevel.DISK_ONLY)
    try:
        edges.count()
        yield graph._replace(edges=edges)
    finally:
        edges.unpersist()


def _one_pass(
    graph: CoInventorGraph, state: DataFrame, totals: _GraphStats, moves: int
) -> tuple[DataFrame, int, int]:
    """Run one iteration and return the next state, the current modularity and the move count.

    The modularity is that of the input ``state``, scaled by the squared total degree. Each node
    also votes once for its own group; otherwise two neighbours would swap labels forever. After an
    iteration with few ``moves``, votes are recomputed only for nodes whose group could change.
    """
    volumes, volume_count, sum_of_squares = _significant_volumes(state, totals)
    assignments = size_aware_join(state, volumes, volume_count, "group", "left").fillna(
        0, "volume"
    )
    senders = assignments.withColumnRenamed("node", "source")
    if moves > _UNREST * totals.people:
        intermediates = [volumes]
        labeled_edges = size_aware_join(graph.edges, senders, totals.people, "source")
        updated = _choose_groups(graph, labeled_edges, assignments, totals)
    else:
        active = materialize(_active_nodes(graph, assignments, totals, moves))
        intermediates = [volumes, active]
        active_count = active.count()
        inward = size_aware_join(
            graph.edges, active.toDF("target"), active_count, "target", "left_semi"
        )
        voting = size_aware_join(assignments, active, active_count, "node", "left_semi")
        inactive = size_aware_join(state, active, active_count, "node", "left_anti")
        updated = _choose_groups(
            graph, _ties_of_few(inward, senders, voting, totals), voting, totals
        )
        updated = updated.unionByName(inactive).coalesce(_shuffle_partitions(state))

    next_state = materialize(updated)
    internal_degree, moves = next_state.agg(F.sum("inner"), count_if("moved")).first()
    release_materialized(*intermediates)
    return next_state, internal_degree * totals.ends - sum_of_squares, moves


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _significant_volumes(
    state: DataFrame, totals: _GraphStats
) -> tuple[DataFrame, int, int]:
    """Return the significant group volumes, their count, and the sum of all squared volumes.

    A volume is significant if it gives at least one node a nonzero expected edge count.
    """
    volume = col("volume").cast("decimal(19)")
    observation = Observation()
    is_significant = _expected_ties(lit(totals.strongest), totals.ends) > 0
    volumes = materialize(
        state.groupBy("group")
        .agg(F.sum("strength").alias("volume"))
        .observe(
            observation,
            count_if(is_significant).alias("rows"),
            F.sum(volume * volume).alias("squares"),
        )
        .filter(is_significant)
    )
    return volumes, observation.get["rows"], int(observation.get["squares"])


def _active_nodes(
    graph: CoInventorGraph, assignments: DataFrame, totals: _GraphStats, moves: int
) -> DataFrame:
    """Return each ``node`` whose group could change in this iteration.

    Either its votes may have changed, or the expected-edge correction could cancel its ``lead``.
    """
    moved_nodes = assignments.filter("moved").select(col("node").alias("source"))
    neighbours = size_aware_join(
        graph.edges, moved_nodes, moves, "source", "left_semi"
    ).select("target")
    has_narrow_lead = col("lead") <= _expected_ties(col("strength"), totals.ends)
    nodes = (
        assignments.filter(col("moved") | has_narrow_lead)
        .select("node")
        .union(neighbours)
    )
    if graph.cohorts is not None:
        nodes = nodes.union(graph.cohorts.select("node"))
    return nodes.distinct()


def _ties_of_few(
    inward: DataFrame, senders: DataFrame, voting: DataFrame, totals: _GraphStats
) -> DataFrame:
    """Join active nodes' incoming edges to the source's group, broadcasting a side if one fits."""
    if totals.people > joins.BROADCAST_ROWS:
        max_edges = voting.agg(zeroifnull(F.sum("strength"))).first()[0]
        if max_edges <= joins.BROADCAST_ROWS:
            return senders.join(broadcast(inward), "source")
    return size_aware_join(inward, senders, totals.people, "source")


def _choose_groups(
    graph: CoInventorGraph,
    labeled_edges: DataFrame,
    voting: DataFrame,
    totals: _GraphStats,
) -> DataFrame:
    """Return the next ``group`` of each node in ``voting`` and whether the node ``moved``.

    ``inner`` is the node's edge count within its current group, and ``lead`` is that group's vote
    margin over the best alternative.
    """
    votes = _count_votes(graph, labeled_edges, voting, totals)
    degrees = voting.select("node", "strength")
    if totals.strongest > HUB:
        votes = size_aware_join(votes, degrees, totals.people, "node")
    else:
        votes = votes.join(degrees, "node")
    is_own = col("is_own")
    own_votes, max_other_votes = (
        F.max(when(cond, col("votes"))) for cond in (is_own, ~is_own)
    )
    return (
        votes.groupBy("node", "strength")
        .agg(
            _best_group(totals.ends),
            F.max(when(is_own, col("group"))).alias("present"),
            (own_votes - 1).alias("inner"),
            (own_votes - max_other_votes).alias("lead"),
        )
        .withColumn("moved", col("favourite.group") != col("present"))
        .select("node", "strength", "favourite.group", "moved", "inner", "lead")
    )


def _expected_ties(degree: Column, total_degree: int) -> Column:
    return rint(degree.cast("double") * col("volume") / total_degree)


def _best_group(total_degree: int) -> Column:
    """Return an aggregate that picks the group with the most ``votes`` net of expected edges.

    Expected edge counts are rounded to integers so that every node breaks ties the same way, by
    lowest label. Otherwise tiny differences would split teammates across groups.
    """
    expected_edges = _expected_ties(col("strength"), total_degree)
    return F.min(struct(expected_edges - col("votes"), "group", "volume")).alias(
        "favourite"
    )


def _count_votes(
    graph: CoInventorGraph,
    labeled_edges: DataFrame,
    voting: DataFrame,
    totals: _GraphStats,
) -> DataFrame:
    """Return ``node, group, volume, votes, is_own`` for each node's own and candidate groups."""
    _, total_degree, max_degree = totals

    def to_votes(
        df: DataFrame, node_col: str, votes: Column, is_own: bool = False
    ) -> DataFrame:
        return df.select(node_col, "group", "volume", votes, lit(is_own))

    def sum_votes(df: DataFrame) -> DataFrame:
        df = df.toDF("node", "group", "volume", "vote", "own")
        # Without a hub, one shuffle by node serves both this aggregation and the group selection.
        by_group = (df if max_degree > HUB else df.repartition("node")).groupBy(
            *_CANDIDATE
        )
        return by_group.agg(
            F.sum("vote").alias("votes"), bool_or("own").alias("is_own")
        )

    edge_votes = to_votes(labeled_edges, "target", lit(1))
    if graph.cohorts is None:
        return sum_votes(
            edge_votes.union(to_votes(voting, "node", lit(1), is_own=True))
        )

    # A cohort's label counts include the member itself, which supplies that member's self-vote.
    cohorts = graph.cohorts.select("node", "cohort")
    voting = voting.join(cohorts, "node", "left")
    members = voting.filter(isnotnull("cohort"))
    cohort_votes = _cohort_label_votes(graph, members)
    candidates = sum_votes(
        edge_votes.union(
            to_votes(voting, "node", isnull("cohort").cast("int"), is_own=True)
        ).union(
            to_votes(
                _cohort_best_groups(members, cohort_votes, total_degree), "node", lit(0)
            )
        )
    )
    candidates = skew_join(candidates, cohorts, "node", "left")
    extra_votes = cohort_votes.select("cohort", "group", col("votes").alias("further"))
    combined = skew_join(candidates, extra_votes, ["cohort", "group"], "left")
    return combined.withColumn("votes", col("votes") + zeroifnull("further"))


def _cohort_label_votes(graph: CoInventorGraph, members: DataFrame) -> DataFrame:
    """Count ``votes`` per ``cohort`` and group from all nodes sharing a large team with it."""
    label_counts = members.groupBy(
        col("cohort").alias("source"), "group", "volume"
    ).count()
    return (
        skew_join(label_counts, graph.cohort_links, "source")
        .groupBy(col("target").alias("cohort"), "group", "volume")
        .agg(F.sum("count").alias("votes"))
    )


def _cohort_best_groups(
    members: DataFrame, cohort_votes: DataFrame, total_degree: int
) -> DataFrame:
    """Return each member's best group based on large-team votes only.

    The result depends only on the member's cohort and degree, and among groups with equal votes
    and volume only the lowest label can win. Both sides are deduplicated accordingly before the
    join, which avoids pairing every member with every label.
    """
    candidates = cohort_votes.groupBy("cohort", "votes", "volume").agg(
        F.min("group").alias("group")
    )
    degrees = members.select("cohort", "strength").distinct()
    best = (
        skew_join(candidates, degrees, "cohort")
        .groupBy("cohort", "strength")
        .agg(_best_group(total_degree))
    )
    return skew_join(members, best, ["cohort", "strength"]).select(
        "node", "favourite.*"
    )

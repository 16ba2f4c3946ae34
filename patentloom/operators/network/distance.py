"""Single-source shortest path lengths in the co-inventor network, using breadth-first search."""

from contextlib import closing

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit

from patentloom.operators.joins import size_aware_join, skew_join
from patentloom.operators.ordering import top_n, union_by_name
from patentloom.operators.teams import distinct_memberships
from patentloom.scratch import (
    checkpoint,
    checkpoint_with_count,
    materialize,
    release_materialized,
)

# Union and checkpoint the completed BFS layers at this interval to keep the query plan small.
_LAYERS_PER_MERGE = 32

# An inventor or patent with more memberships than this is a hot key and is excluded from the
# pre-partitioned tables.
HUB = 100_000

# Memberships are pruned and repartitioned once the search has visited half of their inventors,
# and at least this many. Pruning fewer is not worth the shuffles.
FEWEST_TO_DROP = 100_000


def collaboration_distance(
    relationships: DataFrame, origin: str | None = None
) -> DataFrame:
    """Return the minimum hop count, as ``distance``, from ``origin`` to each reachable inventor.

    ``origin`` defaults to the inventor with the most patents, with ties broken by smallest id. The
    search has no depth limit. It traverses the bipartite inventor-patent graph, so a team costs
    one row per member and each hop shuffles only the rows it reaches.
    """
    members = materialize(distinct_memberships(relationships))
    candidates = (
        members if origin is None else members.filter(col("inventor_id") == origin)
    )
    start = top_n(
        candidates.groupBy("inventor_id").count(), [desc("count"), "inventor_id"], 1
    )
    frontier, frontier_size = checkpoint_with_count(
        start.select("inventor_id", lit(0).alias("distance"))
    )
    layers = [frontier]
    recent_layers = [frontier]
    distance = 0

    while frontier_size:
        with (
            closing(_PartitionedMemberships(members, "inventor_id")) as by_inventor,
            closing(_PartitionedMemberships(members, "patent_id")) as by_patent,
        ):
            visited_count = 0
            while frontier_size and visited_count < max(
                by_inventor.keys / 2, FEWEST_TO_DROP
            ):
                distance, visited_count = distance + 1, visited_count + frontier_size
                neighbours = by_patent.partners(
                    by_inventor.partners(frontier).distinct()
                )
                frontier, frontier_size = checkpoint_with_count(
                    _next_frontier(neighbours, recent_layers, distance)
                )
                layers, recent_layers = [*layers, frontier], [
                    recent_layers[-1],
                    frontier,
                ]
                if len(layers) == _LAYERS_PER_MERGE:
                    layers = [checkpoint(union_by_name(layers))]
        previous_members = members
        if frontier_size:
            visited = union_by_name(layers).filter(col("distance") < distance)
            members = materialize(
                skew_join(members, visited, "inventor_id", "left_anti")
            )
        release_materialized(previous_members)
    return union_by_name(layers)


def _next_frontier(
    neighbours: DataFrame, recent_layers: list[DataFrame], distance: int
) -> DataFrame:
    """Return the ``neighbours`` that have not been visited yet.

    A visited neighbour of a layer is in that layer or the previous one, so only the last two
    layers need to be checked.
    """
    candidates = union_by_name(
        [neighbours.withColumn("distance", lit(distance)), *recent_layers]
    )
    min_distances = candidates.groupBy("inventor_id").agg(
        F.min("distance").alias("distance")
    )
    return min_distances.filter(col("distance") == distance)


class _PartitionedMemberships:
    """Memberships partitioned and sorted once by ``key``; ``keys`` is its distinct value count.

    The partitions are cached, and any that are lost are recomputed from the materialized table.
    """

    def __init__(self, members: DataFrame, key: str):
        self._key, self._of_hubs = key, None
        key_counts = members.groupBy(key).count()
        self.keys, hub_count = key_counts.agg(
            count("*"), count_if(col("count") > HUB)
        ).first()
        if hub_count:
            hub_ids = checkpoint(key_counts.filter(col("count") > HUB).select(key))
            self._of_hubs = checkpoint(
                size_aware_join(members, hub_ids, hub_count, key, "left_semi")
            )
            members = size_aware_join(members, hub_ids, hub_count, key, "left_anti")
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._rows = members.repartition(num_partitions, key).sortWithinPartitions(key)
        self._rows.persist(StorageLevel.DISK_ONLY).count()

    def partners(self, ids: DataFrame) -> DataFrame:
        """Return the other id column of every membership whose key is in ``ids``."""
        ids = ids.select(self._key)
        matches = self._rows.join(ids.hint("merge"), self._key, "left_semi")
        if self._of_hubs is not None:
            matches = matches.unionByName(
                skew_join(self._of_hubs, ids, self._key, "left_semi")
            )
        return matches.drop(self._key)

    def close(self) -> None:
        """Unpersist the cached partitions."""
        self._rows.unpersist()

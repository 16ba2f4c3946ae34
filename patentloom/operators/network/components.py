"""Connected components of the co-inventor network."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from patentloom.operators.joins import distinct_keys, skew_join
from patentloom.operators.network.graph import label_groups
from patentloom.scratch import materialize_compacted, materialize, release_materialized

# Number of Arrow batches of edges that a task processes at a time, which bounds its memory use.
BATCHES_PER_CHUNK = 100


def inventor_networks(relationships: DataFrame) -> DataFrame:
    """Return each inventor's ``network_id`` (smallest id in the component) and ``network_size``.

    An inventor without co-inventors forms a component of size one. Each team is modelled as a star
    centred on one member, which gives the same connectivity as a clique with one edge per member.
    """
    links = relationships.select("patent_id", "inventor_id").filter(
        isnotnull("patent_id")
    )
    inventors = distinct_keys(links, "inventor_id")
    nodes = materialize(inventors.withColumn("node", monotonically_increasing_id()))
    members = skew_join(links, nodes, "inventor_id").select(
        "patent_id", col("node").alias("b")
    )
    star_centres = members.groupBy("patent_id").agg(F.min("b").alias("a"))
    components = connected_components(skew_join(members, star_centres, "patent_id"))

    singleton_label = _component_label(-1, "node")
    grouped = nodes.join(components, "node", "left").select(
        "inventor_id", coalesce("component", singleton_label).alias("group")
    )
    return label_groups(materialize(grouped), "network_id", "network_size")


def connected_components(edges: DataFrame, max_edges: int | None = None) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node`` of the 64-bit edge list ``a, b``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node is merged into the
    lowest hash it is known to be connected to, and the contracted graph is solved recursively.
    Each level removes a constant fraction of the nodes, so even a long path needs only O(log n)
    levels. ``xxhash64`` is one-to-one on 64-bit integers, so hashes never collide.
    ``max_edges`` is only a size hint for the first materialized table.
    """
    return _contract(_distinct_edges(edges, max_edges), level=0)


def _distinct_edges(edges: DataFrame, max_edges: int | None) -> DataFrame:
    endpoints = (least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_compacted(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct(), max_edges
    )


def _contract(edges: DataFrame, level: int) -> DataFrame:
    edge_count = edges.count()
    if not edge_count:
        return edges.limit(0).select(
            col("a").alias("node"), _component_label(level, "a").alias("component")
        )

    min_hashes = _local_min_hashes(edges)
    mapping = materialize_compacted(
        min_hashes.groupBy("node").agg(F.min("hash").alias("merged")), 2 * edge_count
    )
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = skew_join(contracted, mapping.toDF(endpoint, "merged"), endpoint)
        contracted = contracted.drop(endpoint).withColumnRenamed("merged", endpoint)
    contracted = _distinct_edges(contracted, edge_count)
    release_materialized(edges)

    components = _contract(contracted, level + 1).withColumnRenamed("node", "merged")
    return skew_join(mapping, components, "merged", "left").select(
        "node",
        coalesce("component", _component_label(level, "merged")).alias("component"),
    )


def _component_label(level: int, node: str) -> Column:
    """Build a component label from the node it contracted to and the level at which it did so."""
    return struct(lit(level).alias("level"), col(node).alias("node"))


def _local_min_hashes(edges: DataFrame) -> DataFrame:
    """Return each node with the lowest ``hash`` reachable from it within each chunk of edges.

    Checking direct neighbours would be enough for correctness. Running union-find on the edges a
    task already holds needs no shuffle and eliminates most contraction levels.
    """
    chunk_size = BATCHES_PER_CHUNK

    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, chunk_size):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            hashes, first_index, endpoints = np.unique(
                [hash_a, hash_b], return_index=True, return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(hashes))
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parent, parent[parent]):
                    parent = parent[parent]
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch(
                {"node": np.concatenate([a, b])[first_index], "hash": hashes[parent]}
            )

    hashed = edges.select("a", "b", xxhash64("a"), xxhash64("b"))
    return hashed.mapInArrow(run_union_find, "node bigint, hash bigint")

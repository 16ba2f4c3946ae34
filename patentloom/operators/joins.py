"""Equi-joins that tolerate skewed join keys.

Keys are compared as exact strings, and null keys never match.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from patentloom.scratch import checkpoint_with_count

log = logging.getLogger(__name__)

# Row limit for broadcasting a narrow table (an id and a few numeric columns, under 100 MB).
BROADCAST_ROWS = 1_000_000

_ANY_NUMBER_OF_PARTITIONS = 2**31 - 1
_LINKS_TRIED_FIRST = 1_000
_HOT_DETAILS = 10_000


def skew_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions of ``facts``.

    AQE splits a partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's output partitioning. Aggregating the lookup by the join key just
    before the join, or the result just after it, would silently leave a hot key in one task. The
    partitioning of both the lookup and the result is therefore cleared. Spark still broadcasts a
    side that turns out to be small at runtime.
    """
    return _clear_partitioning(facts.join(_clear_partitioning(lookup), on, how))


def _clear_partitioning(df: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner with a coalesce that moves no data."""
    return df.coalesce(_ANY_NUMBER_OF_PARTITIONS)


def size_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    lookup_row_count: int,
    on: str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast a narrow lookup of at most ``BROADCAST_ROWS`` rows, else use :func:`skew_join`."""
    if lookup_row_count <= BROADCAST_ROWS:
        return facts.join(broadcast(lookup), on, how)
    return skew_join(facts, lookup, on, how)


def distinct_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of ``columns``, excluding any that contain a null."""
    keys = df.select(*columns)
    for column in columns:
        keys = keys.filter(col(column).isNotNull())
    return keys.distinct()


def filter_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose join key is in ``keys``. Return ``df`` as is if it lacks that column."""
    if on not in df.columns:
        return df
    return skew_join(df, distinct_keys(keys, on), on, "left_semi").select(df.columns)


def skew_left_join(rows: DataFrame, details: DataFrame, on: str) -> DataFrame:
    """Left join ``rows`` to ``details``, handling skew on either side.

    Spark cannot split the right side of a left join, but it can split both sides of an inner join.
    Rewriting it as an inner join plus an anti join reads both tables twice, so the rewrite is used
    only if ``details`` has hot keys.
    """
    if details.groupBy(on).count().filter(col("count") > _HOT_DETAILS).isEmpty():
        return skew_join(rows, details, on, "left")
    unmatched = skew_join(rows, distinct_keys(details, on), on, "left_anti")
    return skew_join(rows, details, on).unionByName(unmatched, allowMissingColumns=True)


def flag_matches(df: DataFrame, keys: DataFrame, on: str, flag_col: str) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true where the row's join key is in ``keys``."""
    matches = distinct_keys(keys, on).withColumn(flag_col, lit(True))
    return skew_join(df, matches, on, "left").select(
        *df.columns, isnotnull(flag_col).alias(flag_col)
    )


def filter_linked_entities(entities: DataFrame, links: DataFrame, on: str) -> DataFrame:
    """Keep the entities referenced by ``links``, or all of them if ``links`` contains no ids."""
    if on not in links.columns:
        return entities
    linked_ids, id_count = checkpoint_with_count(
        distinct_keys(links.filter(col(on) != ""), on)
    )
    if not id_count:
        return entities
    return size_aware_join(entities, linked_ids, id_count, on, "left_semi").select(
        entities.columns
    )


def keep_linked_or_all(entities: DataFrame, links: DataFrame, on: str) -> DataFrame:
    """Keep the entities referenced by ``links``; if none match, log a warning and keep them all.

    Zero matches means the two tables use different id schemes, which should not cause the entities
    to be dropped. A small broadcast sample of links almost always finds a match without a shuffle,
    so the full join is checked only if the sample finds none.
    """
    linked = filter_by_keys(entities, links, on)
    sample_ids = broadcast(
        links.select(on).filter(isnotnull(on)).limit(_LINKS_TRIED_FIRST)
    )
    if entities.join(sample_ids, on, "left_semi").isEmpty() and linked.isEmpty():
        log.warning("No %s is on a link, so all rows are kept.", on)
        return entities
    return linked

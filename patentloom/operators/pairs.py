"""Generate pairs of entities that share a patent, for analyses that output those pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from patentloom.operators.joins import skew_join

# Teams larger than this are split into blocks instead of being collected into a single row.
LARGE_TEAM_THRESHOLD = 128


def explode_pairs(df: DataFrame, array_column: str) -> DataFrame:
    """Explode each row's small array of distinct values into pairs ``a``, ``b`` with a < b."""
    sorted_arrays = df.filter(size(array_column) > 1).select(
        sort_array(array_column).alias("items")
    )
    remaining_items = F.slice("items", col("index") + 2, size("items"))
    return sorted_arrays.select(
        "items", posexplode("items").alias("index", "a")
    ).select("a", explode(remaining_items).alias("b"))


def team_sizes(members: DataFrame) -> DataFrame:
    """Return each patent's ``team_size``, given one row per patent and member."""
    return members.groupBy("patent_id").agg(count("*").alias("team_size"))


def team_pairs(
    members: DataFrame, member_column: str, block_size: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Return ``member_column`` pairs ``a``, ``b`` with a < b, once for each patent they share.

    Large teams are hashed into blocks of about ``block_size`` members. Each pair of blocks gets its
    own join key, which distributes pair generation across the cluster without dropping any pairs.
    """
    large_teams = team_sizes(members).filter(col("team_size") > block_size)
    block_count = coalesce(ceil(col("team_size") / block_size), lit(1))
    blocks = (
        skew_join(members, large_teams, "patent_id", "left")
        .groupBy(
            "patent_id",
            block_count.alias("block_count"),
            pmod(xxhash64(member_column), block_count).alias("block"),
        )
        .agg(collect_list(member_column).alias("members"))
    )
    block_pairs = blocks.filter(col("block_count") > 1).select(
        "patent_id",
        "block",
        explode(sequence(lit(0), col("block_count") - 1)).alias("other_block"),
        "members",
    )
    left_blocks = block_pairs.filter(col("block") < col("other_block"))
    right_blocks = block_pairs.toDF("patent_id", "other_block", "block", "others")
    cross_block_pairs = (
        left_blocks.join(
            right_blocks.hint("merge"), ["patent_id", "block", "other_block"]
        )
        .select(explode("members").alias("host"), "others")
        .select("host", explode("others").alias("guest"))
        .select(least("host", "guest").alias("a"), greatest("host", "guest").alias("b"))
    )
    return explode_pairs(blocks, "members").unionByName(cross_block_pairs)

"""Inventor team analyses. Two distinct inventors are co-inventors if they share a patent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, median

from patentloom.operators.joins import distinct_keys
from patentloom.operators.pairs import LARGE_TEAM_THRESHOLD, team_pairs, team_sizes
from patentloom.operators.trends import FIRST_YEAR, LAST_YEAR, patent_years


def distinct_memberships(relationships: DataFrame) -> DataFrame:
    """Return the distinct ``patent_id, inventor_id`` pairs in the bridge table."""
    return distinct_keys(relationships, "patent_id", "inventor_id")


def co_inventor_pairs(
    relationships: DataFrame, block_size: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Return each pair of co-inventors with the number of patents they share.

    The output grows quadratically with team size, which is why the network analyses do not build
    on it.
    """
    return (
        team_pairs(distinct_memberships(relationships), "inventor_id", block_size)
        .groupBy(col("a").alias("inventor_a"), col("b").alias("inventor_b"))
        .agg(count("*").alias("shared_patents"))
    )


def team_size_trends(
    patents: DataFrame,
    relationships: DataFrame,
    start: int = FIRST_YEAR,
    end: int = LAST_YEAR,
) -> DataFrame:
    """Return yearly total and single-inventor patent counts, and max, mean and median team size.

    The median is exact; Spark computes it with one counter per distinct team size.
    """
    sizes = team_sizes(distinct_memberships(relationships))
    return (
        sizes.join(patent_years(patents, start, end), "patent_id")
        .groupBy("year")
        .agg(
            count("*").alias("patent_count"),
            count_if(col("team_size") == 1).alias("solo_patents"),
            F.max("team_size").alias("largest_team"),
            avg("team_size").alias("mean_team"),
            median("team_size").alias("median_team"),
        )
    )

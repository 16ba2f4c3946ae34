"""Metrics derived from counts and years."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, rint, try_divide, when

from patentloom.functions.columns import ColumnOrName, as_column


def productivity_tier(patent_count: ColumnOrName) -> Column:
    """Map an inventor's patent count to the tier label used in reports."""
    count_col = as_column(patent_count)
    return (
        when(count_col >= 10, "Elite (10+)")
        .when(count_col >= 5, "Prolific (5-9)")
        .when(count_col >= 2, "Active (2-4)")
        .otherwise("Single (1)")
    )


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    digits: int,
    percent: bool = False,
) -> Column:
    """Return the ratio rounded to ``digits`` decimals, optionally as a percentage.

    A zero denominator yields null. The double is scaled and then rounded half to even, so results
    match NumPy and pandas exactly: 203 / 200 gives 1.01, whereas ``bround`` gives 1.02.
    """
    ratio = try_divide(numerator, denominator)
    if percent:
        ratio = ratio * 100
    return rint(ratio * 10**digits) / 10**digits


def decade_of(year: ColumnOrName) -> Column:
    """Round a year down to the start of its decade."""
    return as_column(year) - pmod(year, lit(10))

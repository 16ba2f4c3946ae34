"""Denormalized listings of links with their patent title, inventor and company.

A link produces one row per combination of matching patent, inventor and company rows, so duplicate
keys fan out. Listings are sorted by year descending, then by the three ids, then by text columns.
"""

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    desc_nulls_last,
    equal_null,
    isnull,
    rank,
)

from patentloom.functions import tidy_country
from patentloom.model import LINK_COLUMNS, PatentTables
from patentloom.operators.filters import year_range
from patentloom.operators.joins import BROADCAST_ROWS, filter_by_keys, skew_join
from patentloom.operators.ordering import (
    ascending,
    top_n,
    add_position,
    union_with_label,
    top_n_with_position,
)

# Start year and row limit of the dashboard's browsable listing.
BROWSE_SINCE = 2015
BROWSE_ROWS = 100

# The fast path fetches this many of the latest patents and links per requested row.
_OVERFETCH_FACTOR = 5

_COLUMNS = ("patent_id", "title", "year", "inventor", "country", "company")
_DETAIL_NAMES = {
    "inventor": "inventor_name",
    "country": "inventor_country",
    "company": "company_name",
}


def _inventor_lookup(tables: PatentTables) -> DataFrame:
    return tables.inventors.select(
        "inventor_id",
        col("name").alias("inventor"),
        tidy_country("country").alias("country"),
    )


def _company_lookup(tables: PatentTables) -> DataFrame:
    return tables.companies.select("company_id", col("name").alias("company"))


def all_patent_details(tables: PatentTables) -> DataFrame:
    """Return every link that has a matching patent, inventor and company, unsorted.

    The title is the widest column, so patents are joined last to shuffle it only once.
    """
    joined = skew_join(tables.relationships, _company_lookup(tables), "company_id")
    joined = skew_join(joined, _inventor_lookup(tables), "inventor_id")
    joined = skew_join(joined, tables.patents, "patent_id")
    return joined.select(*_COLUMNS).withColumnsRenamed(_DETAIL_NAMES)


def patent_details(tables: PatentTables, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` rows of :func:`all_patent_details` in listing order."""
    listing = latest_listing(tables, limit, since=None, company_required=True)
    return listing.drop("position").withColumnsRenamed(_DETAIL_NAMES)


def recent_patents(
    tables: PatentTables, since: int = 2020, limit: int = 20
) -> DataFrame:
    """Return the latest links from year ``since`` onward, including those without a company."""
    return latest_listing(tables, limit, since).drop("position")


def browsable_listing(tables: PatentTables) -> DataFrame:
    """Return the recent links that can be filtered in the dashboard, with their ``position``."""
    return latest_listing(tables, BROWSE_ROWS, BROWSE_SINCE)


def latest_listing(
    tables: PatentTables, limit: int, since: int | None, company_required: bool = False
) -> DataFrame:
    """Return the first ``limit`` rows with their ``position``, without building the full listing.

    The fast path reads the first few links of the latest patents, which needs only scans and is
    almost always enough. If it yields too few rows, the fallback joins the full tables on their
    key columns only.
    """
    patent_years = year_range(tables.patents, since).select("patent_id", "year")
    fetch_limit = limit * _OVERFETCH_FACTOR
    latest = _TopKRows(
        top_n(patent_years, _newest_first("patent_id"), fetch_limit).distinct()
    )
    links = latest.join_to(tables.relationships, ["patent_id"])
    listing = _lookup_top_rows(links, tables, company_required, fetch_limit)

    # Truncation can only have dropped rows of the last link, so all rows before it are final.
    if (listing.bounds("rows_before_link")[1] or 0) < limit:
        links = skew_join(tables.relationships, patent_years.distinct(), "patent_id")
        links = filter_by_keys(links, tables.inventors, "inventor_id")
        if company_required:
            links = filter_by_keys(links, tables.companies, "company_id")
        listing = _lookup_top_rows(links, tables, company_required, limit)
    return top_n(listing.rows, ["position"], limit).select("position", *_COLUMNS)


class _TopKRows:
    """Collected top-k ``rows`` whose min/max bounds are pushed down to prune table scans."""

    def __init__(self, top_k: DataFrame):
        self._table = top_k.toArrow()
        self.rows = top_k.sparkSession.createDataFrame(self._table).coalesce(1)

    def bounds(self, column: str) -> tuple:
        """Return the ``(min, max)`` of ``column``; both are None if it has no non-null values."""
        return tuple(pc.min_max(self._table[column]).as_py().values())

    def join_to(self, df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
        """Inner join ``df`` to these rows, or to their per-key ``aggregates`` if any are given.

        The year is compared null-safely; null ids never match.
        """
        right = self.rows.groupBy(keys).agg(*aggregates) if aggregates else self.rows
        for key in keys:
            in_bounds = col(key).between(*self.bounds(key))
            df = df.filter(
                in_bounds | isnull(key) if self._table[key].null_count else in_bounds
            )
        return _join(
            df, broadcast(right) if len(self._table) <= BROADCAST_ROWS else right, keys
        )


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    aliases = {key: f"their_{key}" for key in keys}
    conditions = [
        equal_null(key, alias) if key == "year" else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _newest_first(*id_columns: str) -> list[Column]:
    return [desc_nulls_last("year"), *ascending(*id_columns)]


def _lookup_top_rows(
    links: DataFrame, tables: PatentTables, company_required: bool, max_rows: int
) -> _TopKRows:
    """Join text columns onto the first ``max_rows`` links, reapplying the limit after each join.

    The limit stops duplicate keys in several tables from compounding the fan-out. Each lookup is
    also reduced to a top-k: every matching lookup row produces at least one output row, so only
    the first ``max_rows`` of them can be needed.
    """
    order = _newest_first(*LINK_COLUMNS)
    rows_before_link = rank().over(Window.orderBy(*order)) - 1
    listing = _TopKRows(top_n_with_position(links, order, max_rows))
    for keys, lookup, how in [
        (
            ["patent_id", "year"],
            tables.patents.select("patent_id", "year", "title"),
            "inner",
        ),
        (["inventor_id"], _inventor_lookup(tables), "inner"),
        (
            ["company_id"],
            _company_lookup(tables),
            "inner" if company_required else "left",
        ),
    ]:
        text_order = ascending(*lookup.columns[len(keys) :])
        matches = listing.join_to(lookup, keys, F.min("position").alias("first_use"))
        top_matches = top_n(matches, ["first_use", *text_order], max_rows).drop(
            "first_use"
        )
        order = order + text_order
        rows = top_n_with_position(
            _join(listing.rows, top_matches.hint("merge"), keys, how), order, max_rows
        )
        listing = _TopKRows(rows.withColumn("rows_before_link", rows_before_link))
    return listing


def browse_recent(
    listing: DataFrame, country: str | None = None, year: int | Column | None = None
) -> DataFrame:
    """Filter a listing by country and year. The filters apply after the listing's row limit."""
    if country is not None:
        listing = listing.filter(col("country") == country)
    if year is not None:
        listing = listing.filter(col("year") == year)
    return listing


def facet_values(listing: DataFrame) -> DataFrame:
    """Return a listing's filter options: distinct countries ascending and years descending."""

    def get_options(facet: str, order: Column) -> DataFrame:
        values = add_position(listing.select(facet).dropna().distinct(), [order])
        return values.select("position", col(facet).cast("string").alias("value"))

    orders = {"country": asc("country"), "year": desc("year")}
    return union_with_label(
        "facet", {facet: get_options(facet, order) for facet, order in orders.items()}
    )

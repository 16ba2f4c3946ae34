"""Cached aggregates of a store, shared by several outputs."""

from pyspark.sql import DataFrame, SparkSession

from patentloom.model import PatentTables
from patentloom.operators import (
    companies,
    countries,
    inventors,
    listings,
    quality,
    trends,
)
from patentloom.scratch import checkpoint
from patentloom.session import run_concurrently
from patentloom.sources.store import open_store

_AGGREGATES = {
    "sizes": lambda t: quality.table_counts(t._asdict()),
    "by_inventor": lambda t: inventors.inventor_patent_counts(
        t.inventors, t.relationships
    ),
    "by_company": lambda t: companies.company_patent_counts(
        t.companies, t.relationships
    ),
    "by_country": lambda t: countries.country_totals(t.inventors, t.relationships),
    "by_year": lambda t: trends.count_per_year(t.patents),
    "by_country_year": lambda t: countries.country_year_counts(
        t.patents, t.inventors, t.relationships
    ),
    "ownership": lambda t: companies.corporate_vs_independent(t.relationships),
}

# Listings are already materialized, so they need no checkpoint.
_LISTINGS = {
    "details": listings.patent_details,
    "recent": listings.recent_patents,
    "browsable": listings.browsable_listing,
}


class OpenStore:
    """A store's ``tables``, with the aggregates and listings used by the reporting jobs.

    Each requires a scan of the links or patents, so it is computed once and cached. Pass one
    instance to several jobs instead of the store's path to share the cached results.
    """

    def __init__(self, tables: PatentTables):
        self.tables = tables
        self._kept: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, store: "Store") -> "OpenStore":
        """Open the store at a path, or return ``store`` unchanged if it is already open."""
        return store if isinstance(store, cls) else cls(open_store(spark, store))

    def aggregates(self, *names: str) -> list[DataFrame]:
        """Return the named aggregates, computing any uncached ones concurrently."""
        uncached_names = [name for name in names if name not in self._kept]
        self._kept |= run_concurrently(
            self.tables.patents.sparkSession, uncached_names, self._compute
        )
        return [self._kept[name] for name in names]

    def _compute(self, name: str) -> DataFrame:
        if name in _LISTINGS:
            return _LISTINGS[name](self.tables)
        return checkpoint(_AGGREGATES[name](self.tables))


Store = str | OpenStore

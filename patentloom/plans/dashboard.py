"""Build a snapshot of the store and serve all dashboard pages and filters from it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit

from patentloom.functions import short_label
from patentloom.model import ID_COLUMNS
from patentloom.operators import companies, countries, inventors, listings, trends
from patentloom.operators.filters import year_range
from patentloom.operators.ordering import (
    add_position,
    union_with_label,
    top_n_with_position,
)
from patentloom.plans.aggregates import OpenStore, Store
from patentloom.session import run_concurrently
from patentloom.sources import files

# Bounds on a page's top-N size, and the number of countries in the two overview country panels.
FEWEST_LEADERS, MOST_LEADERS = 5, 20
OVERVIEW_COUNTRIES, OVERVIEW_SLICES = 10, 8
COMPANY_LABEL_WIDTH = 35

_SNAPSHOT_PARTS = (
    "totals",
    "inventors",
    "companies",
    "countries",
    "years",
    "decades",
    "recent",
)


def take_snapshot(spark: SparkSession, store: Store, snapshot_dir: str) -> "Dashboard":
    """Precompute the data for all pages, overwrite the snapshot, and return its dashboard."""
    store = OpenStore.of(spark, store)
    sizes, by_inventor, by_company, by_country, by_year, recent = store.aggregates(
        "sizes", "by_inventor", "by_company", "by_country", "by_year", "browsable"
    )
    position = array_position(lit(list(ID_COLUMNS)), col("table_name")).cast("int")
    parts = {
        "totals": sizes.withColumn("position", position).filter(col("position") > 0),
        "inventors": top_n_with_position(
            by_inventor, inventors.inventor_order(), MOST_LEADERS
        ),
        "companies": top_n_with_position(
            by_company, companies.company_order(), MOST_LEADERS
        ),
        "countries": top_n_with_position(
            by_country, countries.country_order(), MOST_LEADERS
        ),
        "years": add_position(by_year, ["year"]),
        "decades": add_position(trends.decade_analysis(by_year), ["decade"]),
        "recent": recent,
    }

    def write_part(part: str) -> None:
        parts[part].write.parquet(_snapshot_path(snapshot_dir, part), "overwrite")

    run_concurrently(spark, _SNAPSHOT_PARTS, write_part)
    return Dashboard(spark, snapshot_dir)


def _snapshot_path(snapshot_dir: str, part: str) -> str:
    return files.join(snapshot_dir, f"dashboard_{part}.parquet")


class Dashboard:
    """Page queries over a snapshot. They read a few hundred rows and never access the store."""

    def __init__(self, spark: SparkSession, snapshot_dir: str):
        def read_part(part: str) -> DataFrame:
            path = files.require_exists(
                spark, _snapshot_path(snapshot_dir, part), "Take a snapshot first."
            )
            return spark.read.parquet(path)

        self._parts = run_concurrently(spark, _SNAPSHOT_PARTS, read_part)

    def overview(self) -> DataFrame:
        """Return totals, years, decades, top countries and shares, by ``panel`` and position."""

        def to_panel(
            df: DataFrame, label_col: str, count_col: str = "patent_count"
        ) -> DataFrame:
            return df.select("position", col(label_col).cast("string"), count_col).toDF(
                "position", "label", "n"
            )

        pie_slices = to_panel(self._first("countries", OVERVIEW_SLICES), "country")
        panels = {
            "totals": to_panel(self._parts["totals"], "table_name", "n"),
            "years": to_panel(self._parts["years"], "year"),
            "decades": to_panel(self._parts["decades"], "decade"),
            "countries": to_panel(
                self._first("countries", OVERVIEW_COUNTRIES), "country"
            ),
            "country_share": pie_slices.withColumn(
                "pct", col("n") / F.sum("n").over(Window.partitionBy()) * 100
            ),
        }
        return union_with_label("panel", panels)

    def inventors(self, top: int = 10) -> DataFrame:
        """The leading inventors, between 5 and 20 of them."""
        return inventors.top_inventors(self._parts["inventors"], _validate_top_n(top))

    def companies(self, top: int = 10) -> DataFrame:
        """The leading companies, between 5 and 20 of them, each with a label for the chart."""
        top_companies = companies.top_companies(
            self._parts["companies"], _validate_top_n(top)
        )
        return top_companies.withColumn(
            "label", short_label("company_name", COMPANY_LABEL_WIDTH)
        )

    def countries(self) -> DataFrame:
        """Return the top countries with their percentage of the listed patents."""
        return countries.country_share(self._parts["countries"]).drop(
            "position", "share"
        )

    def year_bounds(self) -> DataFrame:
        """Return the lower and upper bounds for the year range filter."""
        return trends.year_bounds(self._parts["years"])

    def trend(self, start: int | None = None, end: int | None = None) -> DataFrame:
        """Return patent counts per year within a year range."""
        return (
            year_range(self._parts["years"], start, end)
            .orderBy("year")
            .drop("position")
        )

    def trend_summary(
        self, start: int = trends.FIRST_YEAR, end: int = trends.LAST_YEAR
    ) -> DataFrame:
        """Return the peak, mean and years covered within a year range."""
        return trends.trend_summary(self._parts["years"], start, end)

    def facets(self) -> DataFrame:
        """Return the country and year filter values available for :meth:`recent`."""
        return listings.facet_values(self._parts["recent"])

    def recent(self, country: str | None = None, year: int | None = None) -> DataFrame:
        """Return the most recent links that match the given filters."""
        filtered = listings.browse_recent(self._parts["recent"], country, year)
        return filtered.orderBy("position").drop("position")

    def _first(self, part: str, limit: int) -> DataFrame:
        return self._parts[part].filter(col("position") <= limit)


def _validate_top_n(top: int) -> int:
    if not FEWEST_LEADERS <= top <= MOST_LEADERS:
        raise ValueError(
            f"A list shows between {FEWEST_LEADERS} and {MOST_LEADERS} rows."
        )
    return top

"""Date and year parsing for untrusted text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    date_sub,
    floor,
    try_to_date,
    unix_seconds,
    weekday,
    when,
    year,
)

from patentloom.functions.columns import ColumnOrName, as_column

# Spark's casts are lenient ("2020-1", "2020d"), so validate the format before casting.
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_NUMBER = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_date(text: ColumnOrName, formats: Sequence[str] = ()) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format or one of ``formats``; null if invalid."""
    text = as_column(text)
    iso_date = when(text.rlike(_ISO_DATE), text.try_cast("date"))
    fallback_dates = (try_to_date(text, pattern) for pattern in formats)
    return coalesce(
        iso_date, *[when(year(date).between(1, 9999), date) for date in fallback_dates]
    )


def as_iso_date(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Reformat valid dates matching ``formats`` as ``yyyy-MM-dd``; leave other text unchanged."""
    text = as_column(text)
    return coalesce(parse_date(text, formats).cast("string"), text) if formats else text


def coerce_year(text: ColumnOrName) -> Column:
    """Parse a year such as ``2020`` or ``2020.0``, truncating any fraction; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double").try_cast("int"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))

"""Text normalization for titles, names and country codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat_ws,
    initcap,
    lit,
    lower,
    regexp_extract_all,
    substring,
    transform,
    upper,
    when,
)

from patentloom.functions.columns import ColumnOrName, as_column

UNKNOWN_COUNTRY = "UNKNOWN"

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def empty_as_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return when(text != "", text)


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return btrim(text, lit(_WHITESPACE))


def title_case(text: ColumnOrName) -> Column:
    """Title-case each run of cased letters: ``2,4-diOL h2o`` -> ``2,4-Diol H2O``.

    ``initcap`` treats only spaces as word boundaries, so the text is first split at all other
    uncased characters.
    """
    segments = regexp_extract_all(text, lit(f"[ {_CASED}]+|[^ {_CASED}]+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def full_name(first_name: ColumnOrName, last_name: ColumnOrName) -> Column:
    """Join the first and last name with a space and strip the result; null if it is empty."""
    return empty_as_null(strip_whitespace(concat_ws(" ", first_name, last_name)))


def short_label(text: ColumnOrName, width: int) -> Column:
    """Truncate text to ``width`` characters for use as a chart axis label."""
    return substring(text, 1, width)


def tidy_country(country: ColumnOrName) -> Column:
    """Uppercase and strip a country code, preserving nulls."""
    return strip_whitespace(upper(country))


def normalize_country(country: ColumnOrName) -> Column:
    """Clean a country code and fill nulls with ``UNKNOWN``. ``NA`` (Namibia) is preserved."""
    return coalesce(tidy_country(country), lit(UNKNOWN_COUNTRY))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters and digits. Null yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}]+"), 0)
    return transform(tokens, lambda token: lower(token))

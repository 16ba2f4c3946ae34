"""Column expressions that use only built-in Spark functions and never raise on invalid values."""

from patentloom.functions.measures import decade_of, productivity_tier, rounded_ratio
from patentloom.functions.parsing import (
    as_iso_date,
    coerce_year,
    parse_date,
    utc_date,
    week_start,
)
from patentloom.functions.text import (
    empty_as_null,
    full_name,
    normalize_country,
    short_label,
    strip_whitespace,
    tidy_country,
    title_case,
    words,
)

__all__ = [
    "as_iso_date",
    "coerce_year",
    "decade_of",
    "empty_as_null",
    "full_name",
    "normalize_country",
    "parse_date",
    "productivity_tier",
    "rounded_ratio",
    "short_label",
    "strip_whitespace",
    "tidy_country",
    "title_case",
    "utc_date",
    "week_start",
    "words",
]

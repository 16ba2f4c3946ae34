"""Map source columns to the library's standard column names and types."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from patentloom.functions import coerce_year, parse_date


class HeaderRule:
    """Matches a column whose header varies between releases of a source.

    Each keyword is a regular expression searched for in the lowercased, trimmed headers. Keywords
    are tried in order, and the first matching header is selected. If no keyword matches, the rule
    falls back to the column at ``position``, if specified.
    """

    def __init__(self, *keywords: str, position: int | None = None):
        self.keywords = keywords
        self.position = position

    def find(self, headers: Sequence[str]) -> str | None:
        """Return the header that matches this rule, or None."""
        for keyword in self.keywords:
            for header in headers:
                if re.search(keyword, plain_header(header)):
                    return header
        if self.position is not None and self.position < len(headers):
            return headers[self.position]
        return None


def plain_header(header: str) -> str:
    """Lowercase a header and strip surrounding whitespace."""
    return header.strip().lower()


def named(header: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return col("`" + header.replace("`", "``") + "`")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase and trim all column names."""
    return df.toDF(*map(plain_header, df.columns))


def resolve_headers(
    headers: Sequence[str], rules: Mapping[str, HeaderRule]
) -> dict[str, str]:
    """Map each target column to its matching header, omitting unmatched columns."""
    matches = {column: rule.find(headers) for column, rule in rules.items()}
    return {column: header for column, header in matches.items() if header is not None}


def resolve_columns(df: DataFrame, rules: Mapping[str, HeaderRule]) -> DataFrame:
    """Handle header drift by selecting the matched columns and renaming them to ``rules`` keys.

    Columns are resolved once per DataFrame, not per row.
    """
    column_mapping = resolve_headers(df.columns, rules)
    return df.select(
        [named(header).alias(column) for column, header in column_mapping.items()]
    )


def conform_schema(
    df: DataFrame, schema: StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select, reorder and cast columns by name to match ``schema``, or its ``columns`` subset.

    Values that cannot be cast to the declared type become null; no rows are dropped.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    fields = [schema[name] for name in columns or schema.names]
    missing_columns = [field.name for field in fields if field.name not in source_types]
    if missing_columns:
        raise ValueError(f"Columns {missing_columns} are not among {df.columns}.")
    return df.select(
        [
            _cast_field(field, source_types[field.name]).alias(field.name)
            for field in fields
        ]
    )


def _cast_field(field: StructField, source_type: DataType) -> Column:
    column = named(field.name)
    if source_type == field.dataType:
        return column
    if source_type == StringType() and field.dataType == DateType():
        return parse_date(column)
    if source_type == StringType() and field.name == "year":
        return coerce_year(column).cast(field.dataType)
    return column.try_cast(field.dataType)

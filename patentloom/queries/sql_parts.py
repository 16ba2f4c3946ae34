"""DuckDB expressions and subqueries shared by the query modules."""

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_CASED_LETTER_CLASSES = r"\p{Lu}\p{Ll}\p{Lt}"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def title_case_sql(expr: str) -> str:
    """Build SQL that title-cases each run of consecutive cased letters."""
    tokens = f"regexp_extract_all({expr}, '[{_CASED_LETTER_CLASSES}]+|[^{_CASED_LETTER_CLASSES}]+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} = '' THEN '' ELSE array_to_string({capitalized}, '') END"


def parse_date_sql(expr: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd date, returning null if it is invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
    )
    return f"CASE WHEN {format_check} THEN try_cast({expr} AS DATE) END"


def parse_year_sql(expr: str) -> str:
    """Build SQL that truncates a finite decimal string to an integer, or null if it is invalid."""
    format_check = (
        rf"regexp_full_match({expr}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')"
    )
    return f"CASE WHEN {format_check} THEN try_cast(trunc(try_cast({expr} AS DOUBLE)) AS INTEGER) END"


def round_half_even_sql(expr: str, digits: int) -> str:
    """Build SQL that scales a double by ``10**digits``, rounds half to even and scales back."""
    return f"round_even(({expr}) * {10**digits}, 0) / {10**digits}"


COUNTRY = strip_sql("upper(country)")
KNOWN_COUNTRY = "country NOT IN ('', 'UNKNOWN')"

TIER = """CASE WHEN patent_count >= 10 THEN 'Elite (10+)'
               WHEN patent_count >= 5 THEN 'Prolific (5-9)'
               WHEN patent_count >= 2 THEN 'Active (2-4)' ELSE 'Single (1)' END"""

PATENTS = (
    f"(SELECT patent_id, title, {parse_year_sql('year')} AS year FROM raw_patents)"
)
INVENTORS = f"(SELECT inventor_id, name, {COUNTRY} AS country FROM raw_inventors)"

COUNTRY_LINKS = f"""(
    SELECT DISTINCT patent_id, inventor_id, country
    FROM raw_relationships JOIN {INVENTORS} USING (inventor_id)
    WHERE patent_id IS NOT NULL AND {KNOWN_COUNTRY})"""

CHEMISTRY_IDS = """(
    SELECT patent_id FROM bulk_cpc WHERE starts_with(cpc_section, 'C') AND patent_id <> '')"""

COMPLETE_PATENT = f"""patent_id <> '' AND title <> ''
    AND {parse_date_sql("filing_date")} IS NOT NULL AND {parse_year_sql("year")} IS NOT NULL"""

"""Field parsing and header normalization for CSV files with varying schemas."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Headers are normalized to column names by applying these replacements, then lowercasing.
HEADER_REPLACEMENTS = {"(": "", ")": "", " ": "_", "%": "percent"}

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'


def clean_name(header: str) -> str:
    """Normalize a header to a column name, e.g. ``Energy (%)`` to ``energy_percent``."""
    return header.translate(str.maketrans(HEADER_REPLACEMENTS)).lower()


def clean_header(header: Column) -> Column:
    """Apply the same normalization as :func:`clean_name` to a column of headers."""
    for old, new in HEADER_REPLACEMENTS.items():
        header = replace(header, lit(old), lit(new))
    return lower(header)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes inside them."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)

"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, trim


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return coalesce(trim(text) == "", lit(True))


def is_missing_field(field: Column) -> Column:
    """Check whether a request field is null, empty or the "-" placeholder used in server logs."""
    return field.isNull() | field.isin("", "-")


def normalize_text(text: Column) -> Column:
    """Lowercase and trim ``text``, and collapse repeated spaces."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")

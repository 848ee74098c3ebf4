"""Column expressions for parsing access-log lines in the Combined Log Format."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    find_in_set,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    translate,
    try_make_timestamp_ntz,
    when,
)

from tallyline.functions.times import SECONDS_PER_MINUTE, seconds

FIELDS = (
    "ip",
    "timestamp",
    "method",
    "url",
    "status",
    "bytes",
    "referer",
    "user_agent",
)
_NUMERIC_FIELD_TYPES = {"status": "int", "bytes": "bigint"}

# Per-field patterns for lenient parsing. The first match is used as the value.
FIELD_PATTERNS = {
    "ip": r"^(\S+)",
    "timestamp": r"\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]",
    "method": r'"(\S+)',
    "url": r'"\S+ (\S+)',
    "status": r'" (\d{3})',
    "bytes": r'" \d{3} (\d+)',
    "referer": r'" \d{3} \d+ "(.*?)"',
    "user_agent": r'" \d{3} \d+ ".*?" "(.*?)"',
}

_LOG_PREFIX_PATTERN = (
    r'(\S+) \S+ \S+ \[([\w:/]+\s[+-]\d{4})\] "(\S+) (\S+) \S+" (\d{3})'
)
_REFERER_AGENT_PATTERN = r'"([^"]*)" "([^"]*)"'
# Matches a well-formed line, with one capture group per entry in FIELDS.
LINE_PATTERN = rf"^{_LOG_PREFIX_PATTERN} (\d+) {_REFERER_AGENT_PATTERN}"
# Also accepts variants that servers emit: leading spaces, "-" for the size, and no referer or user agent.
LENIENT_LINE_PATTERN = (
    rf"^ *+{_LOG_PREFIX_PATTERN} (\d+|-)(?: {_REFERER_AGENT_PATTERN}|\z)"
)
COMMON_LOG_PATTERN = rf"^ *+{_LOG_PREFIX_PATTERN} (\d+|-)\z"

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_TIMESTAMP_PATTERN = (
    r"^\d{2}/[A-Za-z]{3}/(?!0000)\d{4}:(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r" [+-](?:(?:0\d|1[0-7])[0-5]\d|1800)\z"
)


def cast_field(field_name: str, raw_value: Column) -> Column:
    """Cast a raw field to its data type. Missing or overflowing numbers become null."""
    if field_name not in _NUMERIC_FIELD_TYPES:
        return raw_value
    return nullif(raw_value, lit("")).try_cast(_NUMERIC_FIELD_TYPES[field_name])


def extract_field(line: Column, field_name: str) -> Column:
    """Extract one field from a possibly malformed line. A missing field is empty or null."""
    return cast_field(
        field_name, regexp_extract(line, f"(?s){FIELD_PATTERNS[field_name]}", 1)
    )


def split_line(line: Column, pattern: str = LINE_PATTERN) -> Column:
    """Split a line into an array of raw fields. A malformed line yields a single-element array.

    ``regexp_extract`` would evaluate the full pattern once per field. This evaluates it once and
    delimits the capture groups with newlines, which cannot occur within a line.
    """
    replacement = "\n".join(
        f"${group_index}" for group_index in range(1, len(FIELDS) + 1)
    )
    return split(regexp_replace(line, f"(?s){pattern}.*", replacement), "\n")


def parse_log_timestamp(text: Column) -> Column:
    """``12/Mar/2024:05:03:07 +0330`` as UTC; null unless it names a real date and time."""

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    month_name = translate(substring(text, 4, 3), ascii_uppercase, ascii_lowercase)
    month = find_in_set(month_name, lit(_MONTHS))
    local_timestamp = try_make_timestamp_ntz(
        parse_int(8, 4),
        month,
        parse_int(1),
        parse_int(13),
        parse_int(16),
        parse_int(19),
    )
    sign = when(substring(text, 22, 1) == "-", -1).otherwise(1)
    utc_offset = seconds(SECONDS_PER_MINUTE) * (
        sign * (parse_int(23) * 60 + parse_int(25))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), local_timestamp - utc_offset)

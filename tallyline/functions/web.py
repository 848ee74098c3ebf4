"""Column expressions for parsing and classifying URLs, referers, status codes and user agents."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from tallyline.functions.text import is_missing_field

SITE_HOST = "shop.example"
STATIC_PREFIXES = ("/assets/", "/media/")
# Path prefixes of subresources that pages load automatically, as opposed to pages a visitor navigates to.
RESOURCE_PREFIXES = (*STATIC_PREFIXES, "/api/")

_CRAWLER_PATTERN = "bot|spider|crawl"
_REPLACEMENT_CHARACTER = "\ufffd"


def starts_with_any(text: Column, prefixes: tuple[str, ...]) -> Column:
    return reduce(or_, (text.startswith(prefix) for prefix in prefixes))


def url_path(url: Column) -> Column:
    """Return ``url`` without its query string."""
    return substring_index(url, "?", 1)


def strip_query_and_fragment(url: Column) -> Column:
    """Return ``url`` without its query string and fragment."""
    return substring_index(url_path(url), "#", 1)


def url_route(url: Column) -> Column:
    """Return the path of ``url`` with every all-digit segment replaced by ``{id}``."""
    return regexp_replace(url_path(url), "(?<![^/])[0-9]+(?![^/])", "{id}")


def url_section(url: Column) -> Column:
    """Return the first segment of an absolute path, or an empty string for the home page."""
    return split_part(url_path(url), lit("/"), lit(2))


def query_string(url: Column) -> Column:
    """Return the part of ``url`` after the first ``?``, or an empty string if there is none."""
    return substr(url, length(url_path(url)) + 2)


def query_parameter(url: Column, name: str) -> Column:
    """Return the first value of query parameter ``name``, still URL-encoded, or an empty string if absent."""
    return regexp_extract(query_string(url), rf"(?:^|&)\Q{name}\E=([^&]*)", 1)


def form_decode(encoded: Column) -> Column:
    """Decode a form-encoded value. Return null for malformed percent escapes or invalid UTF-8."""
    # The decoder emits U+FFFD for invalid bytes, so mask any already in the input before checking for it.
    masked = regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    return (
        when(encoded.rlike("%(?![0-9A-Fa-f]{2})"), None)
        .when(try_url_decode(masked).contains(_REPLACEMENT_CHARACTER), None)
        .otherwise(try_url_decode(encoded))
    )


def referer_host(referer: Column) -> Column:
    """Return the lowercase host of an absolute URL without a leading ``www.``, or null if there is no host."""
    host = lower(regexp_extract(referer, "^[A-Za-z]+://([^/?#:]*)", 1))
    return nullif(regexp_replace(host, r"^www\.", ""), lit(""))


def is_internal_referer(referer: Column, site_host: str = SITE_HOST) -> Column:
    return referer.startswith(f"https://{site_host}/")


def referring_page(referer: Column, site_host: str = SITE_HOST) -> Column:
    """Return the path of an internal referer."""
    return url_path(substr(referer, lit(len(f"https://{site_host}") + 1)))


def has_status_class(class_digit: int, status_column: str = "status") -> Column:
    """Check whether the status code is in the given class, for example 5 for server errors."""
    return col(status_column).between(class_digit * 100, class_digit * 100 + 99)


def status_class(status: Column) -> Column:
    """Return the status class (``1xx`` to ``5xx``), or null for an invalid HTTP status code."""
    return when(status.between(100, 599), concat(floor(status / 100), lit("xx")))


def is_page_view() -> Column:
    """Check whether a request is a GET for a page (not a subresource) that returned status 200."""
    return (
        (col("method") == "GET")
        & (col("status") == 200)
        & ~starts_with_any(col("url"), RESOURCE_PREFIXES)
    )


def succeeded(method: str, path: str) -> Column:
    """Check whether a request matches ``method`` and ``path`` and returned status 200."""
    return (
        (col("method") == method)
        & (col("status") == 200)
        & (url_path(col("url")) == path)
    )


def is_crawler(user_agent: Column) -> Column:
    return user_agent.rlike(f"(?i){_CRAWLER_PATTERN}")


def crawler_name(user_agent: Column) -> Column:
    """Extract the crawler name, such as ``ExampleBot-Image``, from a user agent and lowercase it."""
    return lower(
        regexp_extract(
            user_agent, rf"(?i)(?<![\w-])[\w-]*?(?:{_CRAWLER_PATTERN})[\w-]*", 0
        )
    )


def classify_user_agent(user_agent: Column) -> Column:
    """Classify a user agent as none, crawler, tablet, mobile, desktop or other, in that order of precedence."""
    category = when(is_missing_field(user_agent), "none").when(
        is_crawler(user_agent), "crawler"
    )
    for device in ("tablet", "mobile", "desktop"):
        category = category.when(user_agent.rlike(f"(?i){device}"), device)
    return category.otherwise("other")


def user_agent_product(user_agent: Column) -> Column:
    """Return the leading product name of a user agent, or null if the user agent is missing."""
    product = substring_index(substring_index(user_agent, "/", 1), " ", 1)
    return when(~is_missing_field(user_agent), product)

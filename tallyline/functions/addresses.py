"""Column expressions for IPv4 addresses and CIDR blocks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    split_part,
    substring_index,
    when,
)

ADDRESS_BITS = 32

_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"


def is_ipv4(text: Column) -> Column:
    """Check whether ``text`` is exactly four dot-separated decimal octets (0 to 255)."""
    return text.rlike(rf"^{_IPV4_PATTERN}\z")


def is_cidr(text: Column) -> Column:
    """Check whether ``text`` is in IPv4 CIDR notation with a prefix length from 0 to 32."""
    return text.rlike(rf"^{_IPV4_PATTERN}/(?:3[0-2]|[0-2]?[0-9])\z")


def ipv4_to_long(ip: Column) -> Column:
    """Convert an IPv4 address to a bigint, or return null if it is not valid IPv4."""
    ip_long = lit(0).cast("bigint")
    for octet_index in range(1, 5):
        ip_long = ip_long * 256 + split_part(ip, lit("."), lit(octet_index)).try_cast(
            "bigint"
        )
    return when(is_ipv4(ip), ip_long)


def address_prefix(ip_long: Column, prefix_length: Column) -> Column:
    """Return the leading ``prefix_length`` bits of a numeric IPv4 address."""
    return call_function("shiftright", ip_long, ADDRESS_BITS - prefix_length)


def ipv4_network(ip: Column) -> Column:
    """Return the /24 network address (last octet set to 0), or null if ``ip`` is not valid IPv4."""
    return when(is_ipv4(ip), concat(substring_index(ip, ".", 3), lit(".0")))

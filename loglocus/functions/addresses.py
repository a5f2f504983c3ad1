"""Column expressions for IPv4 addresses in dotted-quad and integer form."""

import ipaddress
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    isnotnull,
    lit,
    rlike,
    shiftleft,
    shiftright,
    when,
)

from loglocus.functions import ColumnOrName, as_column
from loglocus.functions.text import extract_field

IPV4_MAX = 2**32 - 1

# RFC 1918 private address blocks.
PRIVATE_BLOCKS = ("10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")
# "This network", loopback, link-local, and multicast with everything above it.
RESERVED_BLOCKS = ("0.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "224.0.0.0/3")

_OCTET_SHIFTS = (24, 16, 8, 0)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DOTTED_QUAD_PATTERN = rf"(?:{_OCTET}\.){{3}}{_OCTET}\z"
# Matches the leading octets of a private IP, including zero-padded forms.
_PRIVATE_PREFIX_PATTERN = r"(?:0?10|172\.0?(?:1[6-9]|2[0-9]|3[01])|192\.168)\."


def is_dotted_quad(ip_str: ColumnOrName) -> Column:
    """Check whether the string is exactly four dot-separated octets (0-255) of one to three ASCII digits each."""
    return rlike(ip_str, lit(f"^{_DOTTED_QUAD_PATTERN}"))


def is_public_dotted_quad(ip_str: ColumnOrName) -> Column:
    """Check whether the string is a dotted-quad IP outside the private blocks, without parsing it."""
    return rlike(ip_str, lit(f"^(?!{_PRIVATE_PREFIX_PATTERN}){_DOTTED_QUAD_PATTERN}"))


def ip_to_long(ip_str: ColumnOrName) -> Column:
    """Convert a dotted-quad IP to its integer value, or null if it is malformed."""
    return when(is_dotted_quad(ip_str), parse_dotted_quad(ip_str))


def parse_dotted_quad(ip_str: ColumnOrName) -> Column:
    """Like :func:`ip_to_long`, but without validation. The input must already satisfy :func:`is_dotted_quad`."""
    octets = (
        shiftleft(extract_field(ip_str, ".", position).try_cast("bigint"), shift)
        for position, shift in enumerate(_OCTET_SHIFTS, start=1)
    )
    return reduce(operator.add, octets)


def long_to_ip(ip_long: ColumnOrName) -> Column:
    """Format a 32-bit IP as a dotted quad without leading zeros. Null input returns null."""
    octets = (
        shiftright(ip_long, shift).bitwiseAND(255).cast("string")
        for shift in _OCTET_SHIFTS
    )
    return when(isnotnull(ip_long), concat_ws(".", *octets))


def format_cidr(network_address: ColumnOrName, prefix_length: ColumnOrName) -> Column:
    """A block written like ``198.51.100.0/22``."""
    return concat(
        long_to_ip(network_address), lit("/"), as_column(prefix_length).cast("string")
    )


def get_network_address(
    ip_long: ColumnOrName, prefix_length: ColumnOrName | int
) -> Column:
    """Return an IP's network address for the given prefix length by clearing the host bits."""
    host_bits = (
        lit(32 - prefix_length)
        if isinstance(prefix_length, int)
        else 32 - as_column(prefix_length)
    )
    return as_column(ip_long).bitwiseAND(
        call_function("shiftleft", lit(-1).cast("bigint"), host_bits)
    )


def get_subnet_id(ip_long: ColumnOrName) -> Column:
    """Return the id of the /24 subnet that contains an IP."""
    return shiftright(ip_long, 8)


def format_subnet(subnet_id: ColumnOrName) -> Column:
    """A :func:`subnet_number` written like ``198.51.100.0/24``."""
    return format_cidr(shiftleft(subnet_id, 8), lit(24))


def is_ipv4(ip_long: ColumnOrName) -> Column:
    """Check whether an integer is within the 32-bit address space."""
    return as_column(ip_long).between(0, IPV4_MAX)


def is_private(ip_long: ColumnOrName) -> Column:
    """Check whether an integer IP is in one of the private blocks."""
    return _is_in_cidr_blocks(as_column(ip_long), PRIVATE_BLOCKS)


def classify_ip(ip_long: ColumnOrName) -> Column:
    """Classify an integer IP as ``missing``, ``out_of_range``, ``private``, ``reserved`` or ``public``."""
    ip_long = as_column(ip_long)
    return (
        when(ip_long.isNull(), "missing")
        .when(~is_ipv4(ip_long), "out_of_range")
        .when(is_private(ip_long), "private")
        .when(_is_in_cidr_blocks(ip_long, RESERVED_BLOCKS), "reserved")
        .otherwise("public")
    )


def _is_in_cidr_blocks(ip_long: Column, blocks: Iterable[str]) -> Column:
    networks = map(ipaddress.ip_network, blocks)
    return reduce(
        operator.or_,
        (ip_long.between(int(network[0]), int(network[-1])) for network in networks),
    )

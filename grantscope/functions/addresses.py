"""IPv4 and IPv6 address parsing and CIDR matching using bit strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_GROUP = "[0-9A-Fa-f]{1,4}"
_IPV4_PATTERN = rf"{_OCTET}(\.{_OCTET}){{3}}"
_FULL_IP_PATTERN = (
    rf"\A({_IPV4_PATTERN}|({_GROUP}:){{6}}({_GROUP}:{_GROUP}|{_IPV4_PATTERN}))\z"
)
_COMPRESSED_IPV6_PATTERN = rf"\A({_GROUP}(:{_GROUP}){{0,6}})?::(({_GROUP}:){{0,6}}({_GROUP}|{_IPV4_PATTERN}))?\z"


def address_bits(text: Column) -> Column:
    """Convert an IP address to a string of 32 or 128 binary digits, or null if it is malformed."""

    def group_to_bits(group: Column) -> Column:
        octets = F.transform(
            F.split(group, r"\."), lambda octet: F.lpad(F.conv(octet, 10, 2), 8, "0")
        )
        return F.when(group.contains("."), F.concat_ws("", octets)).otherwise(
            F.lpad(F.conv(group, 16, 2), 16, "0")
        )

    head, tail = (
        F.concat_ws(
            "",
            F.transform(
                F.array_remove(F.split(F.substring_index(text, "::", side), ":"), ""),
                group_to_bits,
            ),
        )
        for side in (1, -1)
    )
    expanded = F.when(
        F.length(head) + F.length(tail) < 128,
        F.concat(head, F.lpad(tail, 128 - F.length(head), "0")),
    )
    return F.when(text.rlike(_FULL_IP_PATTERN), head).when(
        text.rlike(_COMPRESSED_IPV6_PATTERN), expanded
    )


def is_in_cidr(address: Column, cidr: Column) -> Column:
    """Return whether ``address`` is in a CIDR block or equals a bare IP address; null if either is malformed.

    IPv4 addresses never match IPv6 ranges, and vice versa. Host bits are ignored.
    """

    def matches_prefix(pair: Column) -> Column:
        ip_bits, network_bits = pair[0], pair[1]
        explicit_len = F.when(
            cidr.rlike(r"\A[^/]*/[0-9]{1,3}\z"),
            F.substring_index(cidr, "/", -1).cast("int"),
        )
        prefix_len = F.when(cidr.contains("/"), explicit_len).otherwise(
            F.length(network_bits)
        )
        is_match = (F.length(ip_bits) == F.length(network_bits)) & (
            F.left(ip_bits, prefix_len) == F.left(network_bits, prefix_len)
        )
        return F.when(prefix_len <= F.length(network_bits), is_match)

    bit_strings = F.transform(
        F.array(address, F.substring_index(cidr, "/", 1)), address_bits
    )
    return F.transform(F.array(bit_strings), matches_prefix)[0]

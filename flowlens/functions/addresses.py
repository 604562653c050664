"""IPv4 and IPv6 addresses as hexadecimal digits, so that a network is a common beginning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = r"(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_IPV4 = rf"^{_BYTE}(\.{_BYTE}){{3}}$"
_GROUPS = r"[0-9a-f]{1,4}(:[0-9a-f]{1,4})*"
_IPV6 = rf"^({_GROUPS})?(::({_GROUPS})?)?$"


def _ipv4_digits(text: Column) -> Column:
    """Eight digits for a valid IPv4 address."""
    return F.lower(F.array_join(F.transform(F.split(text, r"\."), lambda b: F.lpad(F.hex(b.cast("int")), 2, "0")), ""))


def address_digits(address: Column) -> Column:
    """The address as 8 (IPv4) or 32 (IPv6) lower-case hexadecimal digits; NULL for other text.

    Edge spaces and a zone suffix such as ``%eth0`` are ignored, and so is the way an IPv6 address is
    shortened. Its last two groups may be written like an IPv4 address.
    """
    text = F.lower(F.substring_index(F.trim(address), "%", 1))
    tail = F.substring_index(text, ":", -1)
    last = _ipv4_digits(tail)
    plain = F.when(text.contains(":") & tail.rlike(_IPV4), F.concat(
        F.substring(text, F.lit(1), F.length(text) - F.length(tail)), F.substring(last, 1, 4), F.lit(":"), F.substring(last, 5, 4))).otherwise(text)
    groups = lambda side: F.filter(F.split(side, ":"), lambda g: g != "")
    shortened = plain.contains("::")
    before = groups(F.substring_index(plain, "::", 1))
    after = F.when(shortened, groups(F.substring_index(plain, "::", -1))).otherwise(F.array().cast("array<string>"))
    missing = F.lit(8) - F.size(before) - F.size(after)
    joined = lambda side: F.array_join(F.transform(side, lambda g: F.lpad(g, 4, "0")), "")
    full = F.concat(joined(before), F.repeat(F.lit("0000"), F.greatest(missing, F.lit(0))), joined(after))
    fits = F.when(shortened, missing >= 1).otherwise(missing == 0)
    return F.when(text.rlike(_IPV4), _ipv4_digits(text)).when(plain.contains(":") & plain.rlike(_IPV6) & fits, full)


def address_bits(digits: Column) -> Column:
    """The digits of ``address_digits`` as a string of 0 and 1."""
    half = lambda at, n: F.lpad(F.conv(F.substring(digits, at, n), 16, 2), n * 4, "0")
    return F.when(F.length(digits) == 8, half(1, 8)).otherwise(F.concat(half(1, 16), half(17, 16)))


def address_text(digits: Column) -> Column:
    """Dotted decimals, or eight groups of four digits, for 8 or 32 digits."""
    part = lambda size, count, show: F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(count - 1)), lambda k: show(F.substring(digits, k * size + 1, F.lit(size)))), "." if size == 2 else ":")
    return F.when(F.length(digits) == 8, part(2, 4, lambda b: F.conv(b, 16, 10))).when(F.length(digits) == 32, part(4, 8, lambda g: g))

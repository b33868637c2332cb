"""Column expressions that detect email addresses, IP addresses, card numbers and phone numbers.

A *span* is a struct of ``start`` and exclusive ``stop`` offsets in code points, a ``kind``, and the
matched ``value``.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.llm.arrays import bind, prefix_scan

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# The patterns match only from the start of a character run and use possessive quantifiers to avoid
# backtracking, so very long runs cause neither quadratic time nor stack overflows.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def find_identifiers(text: Column) -> Column:
    """Return the spans of all identifiers in a non-null text, sorted by start, then in :data:`IDENTIFIER_KINDS` order.

    Each kind is matched left to right without overlap; different kinds may overlap. A match that
    fails validation is dropped, and no shorter match is tried in its place.
    """
    numeric_spans = F.concat(
        matches(text, _IP_PATTERN, "ip", _has_valid_octets),
        matches(text, _CARD_PATTERN, "card", _is_card_number),
        _spans_or_empty(
            text.contains("+"),
            matches(
                text,
                _PHONE_PATTERN,
                "phone",
                lambda value: F.length(_digits(value)).between(10, 15),
            ),
        ),
    )
    spans = F.concat(
        _spans_or_empty(
            text.contains("@"),
            matches(text, _EMAIL_PATTERN, "email", lambda _: F.lit(True)),
        ),
        _spans_or_empty(text.rlike("[0-9]"), numeric_spans),
    )
    return sort_spans_by_start(spans)


def matches(
    text: Column, pattern: str, kind: str, is_valid: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that pass ``is_valid``. Offsets are cumulative sums of match and gap lengths."""

    def to_spans(values: Column) -> Column:
        def build_span(value: Column, stop: Column) -> Column:
            fields = {
                "start": stop - F.length(value),
                "stop": stop,
                "kind": F.lit(kind),
                "value": value,
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        segment_lengths = F.zip_with(
            F.split(text, pattern),
            values,
            lambda gap, value: F.length(gap) + F.length(value),
        )
        return F.zip_with(
            values, prefix_scan(segment_lengths, operator.add), build_span
        )

    spans = bind(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)
    return F.filter(
        spans, lambda span: span["value"].isNotNull() & is_valid(span["value"])
    )


def sort_spans_by_start(spans: Column) -> Column:
    """Sort spans by start offset, preserving the input order of ties."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return F.when(condition, spans).otherwise(F.array())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check for 14 to 19 digits with a valid Luhn checksum (every second digit from the right is doubled and digit-summed)."""
    luhn_digits = F.transform(
        F.split(F.reverse(_digits(value)), ""),
        lambda digit, index: F.when(
            index % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    checksum = F.aggregate(
        luhn_digits, F.lit(0), lambda acc, digit: acc + digit.cast("int")
    )
    return F.length(_digits(value)).between(14, 19) & (checksum % 10 == 0)

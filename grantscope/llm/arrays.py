"""Column expressions that run in near-linear time on very long texts, where naive versions are quadratic."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAGE_CHARACTERS = 512


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is reused or appears in nested lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as running totals, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    return bind(
        values,
        lambda bound: F.aggregate(
            F.sequence(F.lit(0), _highest_bit(F.size(bound))), bound, scan_step
        ),
    )


def pages(text: Column) -> Column:
    """Split text into pages of a fixed number of code points for :func:`excerpt`. The last page may be shorter."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)


def excerpt(text_pages: Column, start: Column, stop: Column) -> Column:
    """Return the code points in ``[start, stop)``. A plain ``substring`` would scan from the start of the text."""
    first_page, last_page = (
        F.floor(offset / _PAGE_CHARACTERS).cast("int") for offset in (start, stop)
    )
    joined_pages = F.concat_ws(
        "",
        F.transform(F.sequence(first_page, last_page), lambda i: F.get(text_pages, i)),
    )
    return F.substring(joined_pages, start % _PAGE_CHARACTERS + 1, stop - start)


def build_hash_set(values: Column) -> Column:
    """Group the values of an array column into hash buckets for :func:`hash_set_contains`."""
    num_buckets = F.ceil(F.sqrt(F.array_size(values) + 1)).cast("int")
    buckets = F.sequence(F.lit(0), num_buckets - 1)
    return F.transform(
        buckets,
        lambda bucket: F.filter(
            values, lambda value: F.pmod(F.hash(value), num_buckets) == bucket
        ),
    )


def hash_set_contains(value: Column, buckets: Column) -> Column:
    """Return whether a set created by :func:`build_hash_set` contains ``value``."""
    return F.array_contains(
        F.get(buckets, F.pmod(F.hash(value), F.array_size(buckets))), value
    )


def _highest_bit(number: Column) -> Column:
    return F.length(F.bin(number)) - 1

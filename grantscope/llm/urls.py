"""Allowing and blocking pages by URL rules and by a blocklist of any size, in built-in functions only."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.frames import unwrap_rows, wrap_rows
from grantscope.primitives.planning import computed_once
from grantscope.workspace import stage

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that tell where a visitor came from, not which page is meant.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|\z)"
# A block of the Bloom filter is one cache line: eight 64-bit words, in each of which a URL sets one bit.
_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict``, allow or block, for the paths that start with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and for a URL without ``://``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """One spelling for the URLs of one page, or null without a host.

    The scheme, user, default port, leading ``www.``, fragment, tracking parameters and doubled or
    final slashes are dropped, and the other parameters are sorted.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 2**26,
) -> DataFrame:
    """Add ``host``, ``path``, the longest fitting ``rule``, whether the page is ``listed``, and a ``verdict``.

    Both tables have a ``url``. A rule decides where one fits, the first of equally long ones.
    Otherwise a page is blocked exactly if its canonical URL is that of a listed one.

    A blocked Bloom filter of the list clears most pages where they are read. Only possible hits are
    shuffled, to an exact hash join. The filter is broadcast and so never exceeds ``max_filter_bytes``;
    a longer list lets more pages through to the join but changes no verdict.

    A null, empty or hostless URL matches no rule and no listed URL, and is allowed. Repeated pages
    each get a row, and repeats in the list change nothing. Long URLs are compared whole. An empty list
    blocks nothing, and an empty table gives no rows. Other columns pass through, unless named like a result.
    """
    listed = stage(
        blocklist.select(canonical_url(F.col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    wanted_blocks = math.ceil(listed.count() * bits_per_url / (8 * _BLOCK_BYTES))
    blocks = max(1, min(wanted_blocks, max_filter_bytes // _BLOCK_BYTES))

    url = F.col("row.url")
    probed = _probe(
        computed_once(wrap_rows(pages), "canonical", canonical_url(url)), listed, blocks
    )
    cleared = probed.where("NOT possible").select("row", F.lit(False).alias("listed"))
    checked = (
        probed.where("possible")
        .join(
            listed.withColumn("found", F.lit(True)).hint("shuffle_hash"),
            "canonical",
            "left",
        )
        .select("row", F.isnotnull("found").alias("listed"))
    )
    rows = cleared.unionByName(checked).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    return unwrap_rows(
        rows.withColumn(
            "rule", _longest_matching_rule(rules, F.col("host"), F.col("path"))
        ),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        listed=F.col("listed"),
        verdict=F.coalesce(
            "rule.verdict", F.when(F.col("listed"), "block").otherwise("allow")
        ),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group
    )


def _probe(rows: DataFrame, listed: DataFrame, blocks: int) -> DataFrame:
    """Add whether it is ``possible``, by a Bloom filter of ``blocks`` blocks, that ``canonical`` is listed."""
    block = F.pmod(F.xxhash64("canonical", F.lit("block")), F.lit(blocks))
    bits = {
        f"word_{word}": F.expr(
            f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64(canonical), {6 * word}) & 63 AS INT))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom = listed.groupBy(block.alias("block")).agg(
        *(F.bit_or(bit).alias(name) for name, bit in bits.items())
    )
    all_set = reduce(
        and_, (F.zeroifnull(name).bitwiseAND(bit) != 0 for name, bit in bits.items())
    )
    probed = rows.withColumn("block", block).join(F.broadcast(bloom), "block", "left")
    return probed.select(
        *rows.columns, (F.isnotnull("canonical") & all_set).alias("possible")
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    choices = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *choices, F.lit(None).cast("struct<name: string, verdict: string>")
    )

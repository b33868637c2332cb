"""Exact set similarity search that avoids quadratic comparisons in large buckets."""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import floor_div
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import computed_once, full_parallelism
from grantscope.workspace import checkpoint, checkpoint_with_counts

SEEKERS_PER_BUCKET = 128


def find_similar_set(
    sets: DataFrame,
    threshold: Fraction,
    max_probes_per_bucket: int = SEEKERS_PER_BUCKET,
) -> DataFrame:
    """For each set, find another with a Jaccard similarity of at least ``threshold``, if one exists.

    ``sets`` has a unique ``id`` and an array of distinct ``items``. Returns ``id``, ``similar_id``
    and ``similarity``.

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007), extending the prefix where needed. With items
    sorted by ascending frequency, two similar sets must share an item within a short prefix, so
    they have at least one bucket in common. In each bucket:

    1. Every member is compared with the smallest one, which matches clusters of near-duplicates in one pass.
    2. If at most ``max_probes_per_bucket`` members remain unmatched, they are compared with all members.
    3. Otherwise the bucket is split by the next shared item. This separates similar sets that share no
       further item, but each of them is then either the smallest member or similar to it.

    Every set that has a match gets one, and the number of comparisons stays linear in the bucket size.
    """
    members = _bucket_by_size(_sort_items_by_frequency(sets), threshold)
    matches = []
    for depth in count(1):
        members = checkpoint(_split_by_next_item(members, depth, threshold))
        smallest_sets = members.groupBy("bucket").agg(
            F.expr("min(struct(size(items), id, items, seeking)) AS first")
        )
        matches.append(
            checkpoint(
                _find_best_matches(
                    members, smallest_sets.select("bucket", "first.*"), threshold
                )
            )
        )
        members = _deactivate_matched(members, matches[-1])

        is_oversized = F.col("count") > max_probes_per_bucket
        buckets, counts = checkpoint_with_counts(
            members.where("seeking").groupBy("bucket").count(), crowded=is_oversized
        )
        probes = join_skewed(
            members.where("seeking"),
            buckets.where(~is_oversized),
            ["bucket"],
            "left_semi",
        )
        matches.append(checkpoint(_find_best_matches(members, probes, threshold)))
        if not counts["crowded"]:
            return union_by_name(matches)
        members = join_skewed(
            members, buckets.where(is_oversized), ["bucket"], "left_semi"
        )
        members = _deactivate_matched(members, matches[-1])


def _scaled_set_size(factor: Fraction) -> Column:
    return floor_div(F.array_size("items") * factor.numerator, factor.denominator).cast(
        "int"
    )


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Replace each set's items with 64-bit hashes, sorted by ascending global frequency."""
    set_items = sets.selectExpr("id", "explode(items) AS item").selectExpr(
        "id", "xxhash64(item) AS item"
    )
    return (
        join_skewed(set_items, set_items.groupBy("item").count(), ["item"])
        .repartition(full_parallelism(sets), "id")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            )
        )
    )


def _bucket_by_size(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to initial power-of-two size buckets, from its own up to that of its largest possible match."""
    min_bucket, max_bucket = (
        F.length(F.bin(size))
        for size in (F.array_size("items"), _scaled_set_size(1 / threshold))
    )
    size_buckets = F.explode(F.sequence(min_bucket, max_bucket)).alias("bucket")
    return sets.select(
        "id",
        "items",
        size_buckets,
        F.lit(0).alias("taken"),
        F.lit(True).alias("seeking"),
    )


def _split_by_next_item(
    members: DataFrame, depth: int, threshold: Fraction
) -> DataFrame:
    """Assign each member to one sub-bucket for every item that could be its ``depth``-th shared item."""
    candidate_items = F.slice(
        "items",
        F.col("taken") + 1,
        _scaled_set_size(1 - threshold) + depth - F.col("taken"),
    )
    return members.select(
        "*", F.posexplode(candidate_items).alias("skipped", "item")
    ).selectExpr(
        "id",
        "items",
        "seeking",
        "xxhash64(bucket, item) AS bucket",
        "taken + skipped + 1 AS taken",
    )


def _deactivate_matched(members: DataFrame, matches: DataFrame) -> DataFrame:
    joined = join_skewed(members, matches, ["id"], "left")
    return joined.selectExpr(
        "id", "items", "bucket", "taken", "seeking AND similar_id IS NULL AS seeking"
    )


def _find_best_matches(
    members: DataFrame, probes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare members with their bucket's few ``probes``; return the best match per unmatched set on either side."""

    def meets_threshold(numerator: Column, denominator: Column) -> Column:
        return numerator * threshold.denominator >= denominator * threshold.numerator

    probes = probes.selectExpr(
        "bucket", "id AS probe_id", "items AS probe_items", "seeking AS probe_seeking"
    )
    size = F.array_size("items")
    probe_size = F.array_size("probe_items")
    union_size = size + probe_size - F.col("shared")
    symmetric_pairs = F.expr(
        """inline(array(struct(seeking AS wanted, id AS seeker, probe_id AS partner),
                        struct(probe_seeking AS wanted, probe_id AS seeker, id AS partner)))"""
    )
    return (
        join_skewed(members, probes, ["bucket"])
        .where("id != probe_id AND (seeking OR probe_seeking)")
        .where(meets_threshold(F.least(size, probe_size), F.greatest(size, probe_size)))
        .transform(
            computed_once,
            "shared",
            F.array_size(F.array_intersect("items", "probe_items")),
        )
        .where(meets_threshold(F.col("shared"), union_size))
        .select((F.col("shared") / union_size).alias("similarity"), symmetric_pairs)
        .where("wanted")
        .groupBy("seeker")
        .agg(F.max(F.struct("similarity", "partner")).alias("best"))
        .selectExpr("seeker AS id", "best.partner AS similar_id", "best.similarity")
    )

"""Near-duplicate document clustering with weighted MinHash, LSH banding and connected components.

Two distinct texts have an edge if they share a band of consistent weighted samples and the weighted
Jaccard similarity of their :mod:`~grantscope.llm.shingles` reaches the threshold. A duplicate class
is a connected component of texts, together with all their exact duplicates.

The components are found exactly, without an all-pairs comparison within each LSH bucket:

1. Each text is compared with the most central text in its buckets, which connects variants of one
   source in a single step, however many there are.
2. Buckets that still contain several classes are split by prefix filtering (Bayardo, Ma and Srikant,
   2007): two matching texts must share one of their rarest shingles.
3. In each resulting bucket, a missing edge has an endpoint outside the largest class and an endpoint
   with little unshared weight. The smaller of these two sets is compared with the other classes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.llm.batches import flatten_lists, flatten_hashes, to_list_array
from grantscope.llm.frames import (
    with_row_number_and_size,
    serialize_other_columns,
    text_digest,
    text_or_empty,
    unwrap_rows,
    wrap_rows,
)
from grantscope.llm.shingles import build_shingle_vectors
from grantscope.llm.weighted_minhash import (
    band_keys,
    compute_signature,
    weighted_jaccard,
)
from grantscope.primitives.graphs import find_chain_roots, connected_components
from grantscope.primitives.joins import first_per_key, join_skewed, union_by_name, total
from grantscope.primitives.planning import full_parallelism, large
from grantscope.workspace import Stage, ship_package, stage, staging

# Approximate total number of shingles across the pivots that one task holds in memory.
_SHINGLES_PER_TILE = 2**22
_SHINGLES_PER_TASK = 2**20
# Initial and maximum pivots per bucket per round. Up to 1000, Spark applies the limit before the shuffle.
_FIRST_PIVOTS, _MAX_PIVOTS = 32, 1000
# Floating-point tolerance used when pruning pairs by a similarity bound.
_EPSILON = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. By default, a pair at the threshold shares a band 99.99% of the time."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_samples: int = 5


def assign_duplicate_classes(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the smallest ``doc_id`` in each document's class of exact and near duplicates.

    Case and ASCII punctuation are ignored, and long texts are not truncated. Null and empty texts are
    duplicates of each other; other texts without words match only their exact duplicates. Repeated rows
    are each assigned their class. ``class_id`` is null only if every id in the class is null. Empty input
    returns no rows. Other columns pass through unless their name collides with an output column.
    """
    classes = _cluster_distinct_texts(documents, likeness)
    rows = join_skewed(wrap_rows(documents, digest=text_digest()), classes, ["digest"])
    return unwrap_rows(rows, class_id=F.col("class_id"))


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id``, unchanged, from each :func:`assign_duplicate_classes` class.

    Ties on id and text go to the row whose other columns sort first when serialized as JSON.
    """
    representatives = _cluster_distinct_texts(documents, likeness).where("leads")
    rows = wrap_rows(
        documents, digest=text_digest(), others=serialize_other_columns(documents)
    )
    deduplicated = first_per_key(
        rows, ["digest"], F.asc_nulls_last("row.doc_id"), "others"
    )
    return deduplicated.join(representatives, "digest", "left_semi").select("row.*")


def _cluster_distinct_texts(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's ``digest`` and ``class_id``, with ``leads`` marking the class representative."""
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(
        "doc_id",
        text_digest().alias("digest"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    with staging(spark) as stage_temp:
        texts = stage_temp(
            with_row_number_and_size(
                first_per_key(rows, ["digest"], F.asc_nulls_last("doc_id"))
            )
        )
        vectors = stage_temp(
            build_shingle_vectors(
                texts, likeness.shingle_words, likeness.threshold - _EPSILON, stage_temp
            )
        )
        labelled = (
            texts.withColumnRenamed("number", "node")
            .join(
                _find_connected_components(vectors, likeness, stage_temp),
                "node",
                "left",
            )
            .selectExpr("digest", "doc_id", "coalesce(label, node) AS label")
        )
        representatives = labelled.groupBy("label").agg(
            F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).alias("leader")
        )
        classes = join_skewed(labelled, representatives, ["label"])
        return stage(
            classes.selectExpr(
                "digest", "leader.doc_id AS class_id", "leader.digest = digest AS leads"
            )
        )


def _find_connected_components(
    vectors: DataFrame, likeness: SimilarityConfig, stage_temp: Stage
) -> DataFrame:
    """Return the component ``label`` of each connected ``node``. A node absent from the result is its own label."""
    # Each shingle has weight at least 1, so the total weight bounds the shingles a task samples or compares.
    tasks = max(
        full_parallelism(vectors),
        math.ceil(vectors.agg(total("weight")).first().weight / _SHINGLES_PER_TASK),
    )
    signatures = stage_temp(
        vectors.repartition(tasks, "node").mapInArrow(
            partial(_compute_signatures, likeness),
            "node long, weight double, shared_weight double, shingles int, buckets array<long>",
        )
    )
    pivot_groups = max(
        1,
        math.ceil(
            signatures.agg(total("shingles")).first().shingles / _SHINGLES_PER_TILE
        ),
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return stage_temp(
            _verified(
                stage_temp(pairs), vectors, likeness.threshold, pivot_groups, tasks
            )
        )

    members = signatures.select(
        "node", "weight", "shared_weight", F.explode("buckets").alias("bucket")
    )
    # Each text has at most one pivot, which has higher centrality, so these edges form a forest.
    forest = verify_pairs(_pair_with_pivots(members)).selectExpr(
        "dst AS node", "src AS parent", "src AS payload"
    )
    labels = stage_temp(find_chain_roots(forest).selectExpr("node", "payload AS label"))
    bound = likeness.threshold - _EPSILON
    unresolved_vectors = vectors.join(
        _filter_unresolved_members(members, labels, bound).select("node").distinct(),
        "node",
    )
    prefix_members = unresolved_vectors.mapInArrow(
        partial(_build_prefix_filter_buckets, bound), members.schema
    )
    return _find_remaining_edges(
        stage_temp(prefix_members), labels, bound, verify_pairs, stage_temp
    )


def _centrality() -> Column:
    """Return the centrality sort key. The text with the least unshared weight is the likeliest source of the others."""
    return F.struct(
        F.expr("shared_weight / weight AS share"),
        (-F.col("weight")).alias("lightness"),
        "node",
    )


def _pair_with_pivots(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with its ``pivot``, the most central text that shares a bucket with it."""
    bucket_pivots = members.groupBy("bucket").agg(
        F.max(_centrality()).alias("centre"), F.count("*").alias("texts")
    )
    return (
        join_skewed(large(members), bucket_pivots.where("texts > 1"), ["bucket"])
        .groupBy("node")
        .agg(F.max("centre")["node"].alias("pivot"))
        .where("pivot != node")
    )


def _find_remaining_edges(
    members: DataFrame,
    labels: DataFrame,
    bound: float,
    verify_pairs: Callable[[DataFrame], DataFrame],
    stage_temp: Stage,
) -> DataFrame:
    """Return ``labels`` updated with the missing edges. Each pivot is compared with its bucket, then removed from it."""
    columns = members.columns
    pivot_count = _FIRST_PIVOTS
    while (
        not (members := stage_temp(_filter_unresolved_members(members, labels, bound)))
        .where("may_pivot")
        .isEmpty()
    ):
        pivot_rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy(_centrality().desc())
        )
        pivots = (
            members.where("may_pivot")
            .withColumn("turn", pivot_rank)
            .where(F.col("turn") <= pivot_count)
        )
        is_candidate = _may_reach_threshold(
            F.least("shared_weight", "pivot.shared_weight"),
            F.col("pivot.weight"),
            bound,
        )
        pivot = F.struct("node", "label", "weight", "shared_weight").alias("pivot")
        edges = verify_pairs(
            join_skewed(members, pivots.select("bucket", pivot), ["bucket"])
            .where((F.col("label") != F.col("pivot.label")) & is_candidate)
            .selectExpr("node", "pivot.node AS pivot")
            .distinct()
        )
        if not edges.isEmpty():
            components = connected_components(
                union_by_name([edges, labels.selectExpr("node AS src", "label AS dst")])
            )
            labels = stage_temp(components.selectExpr("node", "group_id AS label"))
        processed_pivots = pivots.select("bucket", "node")
        members = members.join(
            processed_pivots, ["bucket", "node"], "left_anti"
        ).select(*columns)
        pivot_count = min(8 * pivot_count, _MAX_PIVOTS)
    return labels


def _may_reach_threshold(overlap: Column, other_weight: Column, bound: float) -> Column:
    """Check whether ``overlap`` between the row's text and another gives a similarity of at least ``bound``."""
    return overlap >= bound * (F.col("weight") + other_weight - overlap)


def _filter_unresolved_members(
    members: DataFrame, labels: DataFrame, bound: float
) -> DataFrame:
    """Return the members that could still connect two classes in a bucket, adding ``label`` and ``may_pivot``."""
    labelled = members.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )
    # The lower-weight endpoint of an edge must also pass the bound against a text of equal weight.
    may_be_lighter_endpoint = _may_reach_threshold(
        F.col("shared_weight"), F.col("weight"), bound
    )
    unresolved_buckets = (
        labelled.groupBy("bucket", "label")
        .agg(
            F.count("*").alias("texts"),
            F.count_if(may_be_lighter_endpoint).alias("ends"),
            F.min("weight").alias("lightest"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("texts", "label"))["label"].alias("largest"),
            F.expr("sum(texts) - max(texts) AS outsiders"),
            total("ends"),
            F.min("lightest").alias("lightest"),
        )
        .where("outsiders > 0 AND ends > 0")
    )
    may_pivot = F.when(
        F.col("ends") < F.col("outsiders"), may_be_lighter_endpoint
    ).otherwise(F.col("label") != F.col("largest"))
    return (
        join_skewed(large(labelled), unresolved_buckets, ["bucket"])
        .where(_may_reach_threshold(F.col("shared_weight"), F.col("lightest"), bound))
        .select(*labelled.columns, may_pivot.alias("may_pivot"))
    )


def _verified(
    pairs: DataFrame,
    vectors: DataFrame,
    threshold: float,
    pivot_groups: int,
    tasks: int,
) -> DataFrame:
    """Return the pairs whose similarity reaches the threshold, as ``src`` and ``dst``.

    Pairs are partitioned into tiles by both endpoints, so a vector is shuffled once per tile rather than
    once per pair. A tile's pivots sort first and are cached in memory while its other texts are streamed.
    """
    tile_rows = F.lit(pivot_groups)
    tile_columns = F.lit(4 * full_parallelism(pairs))
    pairs = pairs.withColumn(
        "tile",
        F.xxhash64(
            F.pmod(F.xxhash64("pivot"), tile_rows),
            F.pmod(F.xxhash64("node"), tile_columns),
        ),
    )
    pivots = pairs.selectExpr("tile", "pivot AS node").distinct()
    candidates = pairs.groupBy("tile", "node").agg(
        F.collect_list("pivot").alias("pivots")
    )
    return (
        join_skewed(
            union_by_name([pivots, candidates]),
            large(vectors.select("node", "keys", "weights")),
            ["node"],
        )
        .repartition(tasks, "tile")
        .sortWithinPartitions("tile", F.isnotnull("pivots"))
        .mapInArrow(partial(_verify_candidate_pairs, threshold), "src long, dst long")
    )


def _iter_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    offsets = np.cumsum(batch["keys"].value_lengths().to_numpy())[:-1]
    return zip(
        np.split(flatten_hashes(batch["keys"]), offsets),
        np.split(flatten_lists(batch["weights"]), offsets),
        strict=True,
    )


def _compute_signatures(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signatures = np.stack(
            [
                compute_signature(*vector, likeness.bands * likeness.band_samples)
                for vector in _iter_vectors(batch)
            ]
        )
        buckets = to_list_array(
            band_keys(signatures, likeness.bands).ravel(), [likeness.bands] * len(batch)
        )
        node_weights = batch.select(["node", "weight", "shared_weight"])
        yield node_weights.append_column(
            "shingles", batch["keys"].value_lengths()
        ).append_column("buckets", buckets)


def _build_prefix_filter_buckets(
    bound: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a ``bucket`` for each shingle that could be the rarest one a text shares with a matching text.

    ``shared_weight`` is an upper bound on their overlap: the weight of that shingle and all more frequent ones.
    """
    for vector in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        frequencies = flatten_lists(vector["frequencies"])
        weight = vector["weight"][0].as_py()
        frequency_order = np.argsort(-frequencies, kind="stable")
        cumulative_weights = np.cumsum(
            flatten_lists(vector["weights"])[frequency_order], dtype=float
        )
        in_prefix = (cumulative_weights >= bound * weight) & (
            frequencies[frequency_order] > 1
        )
        repeated = vector.select(["node", "weight"]).take(
            np.zeros(np.count_nonzero(in_prefix), int)
        )
        columns = [
            *repeated.columns,
            cumulative_weights[in_prefix],
            flatten_lists(vector["keys"])[frequency_order[in_prefix]],
        ]
        yield pa.record_batch(columns, ["node", "weight", "shared_weight", "bucket"])


def _verify_candidate_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_tile, pivot_vectors = None, {}
    for batch in batches:
        edges = []
        columns = (batch[name].to_pylist() for name in ("tile", "node", "pivots"))
        for tile, node, pivots, vector in zip(
            *columns, _iter_vectors(batch), strict=True
        ):
            if tile != current_tile:
                current_tile, pivot_vectors = tile, {}
            if pivots is None:
                pivot_vectors[node] = vector
            else:
                edges += [
                    (pivot, node)
                    for pivot in pivots
                    if weighted_jaccard(*vector, *pivot_vectors[pivot]) >= threshold
                ]
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"src": sources, "dst": targets})

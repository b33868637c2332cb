"""Service usage patterns: frequent service bundles and peer group clustering."""

from fractions import Fraction

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.operators.access import USED, has_status
from grantscope.operators.inventory import PRINCIPAL_KEY
from grantscope.operators.responses import UNKNOWN_NAMESPACE
from grantscope.primitives.itemsets import frequent_itemsets
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.ranking import with_row_index
from grantscope.workspace import checkpoint, checkpoint_with_counts


def _collect_service_sets(grants: DataFrame) -> DataFrame:
    known_services = grants.where(F.col("service_namespace") != UNKNOWN_NAMESPACE)
    return known_services.groupBy(*PRINCIPAL_KEY).agg(
        F.sort_array(F.collect_set("service_namespace")).alias("items")
    )


def service_bundles(
    grants: DataFrame,
    max_size: int = 4,
    min_support: Fraction = Fraction(1, 100),
    min_principals: int = 3,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` services that principals currently use together."""
    baskets = _collect_service_sets(grants.where(has_status(USED)))
    return (
        frequent_itemsets(baskets, max_size, min_support, min_principals)
        .where("size(itemset) > 1")
        .selectExpr(
            "array_join(itemset, ',') AS bundle",
            "size(itemset) AS bundle_size",
            "basket_count AS principal_count",
            "support",
        )
    )


def assign_peer_groups(grants: DataFrame, groups: int = 12, seed: int = 1) -> DataFrame:
    """Cluster principals by the services they have ever accessed, returning their ``peer_group`` and ``distance``.

    K-means runs on the distinct service sets, weighted by principal count. ``distance`` is the
    squared Euclidean distance to the group's exact centroid, computed from the final assignments.
    """
    service_sets = _collect_service_sets(grants.where("last_authenticated IS NOT NULL"))
    principals = checkpoint(
        service_sets.withColumn("profile", F.unhex(F.sha2(F.to_json("items"), 256)))
    )
    profiles = principals.groupBy("profile", "items").agg(F.count("*").alias("weight"))
    profile_items = checkpoint(
        profiles.select("profile", "weight", F.explode("items").alias("item"))
    )
    assignments = checkpoint(_cluster_profiles(profile_items, groups, seed))
    return join_skewed(
        principals, _compute_centroid_distances(profile_items, assignments), ["profile"]
    ).select(*PRINCIPAL_KEY, "peer_group", "group_size", "distance")


def _cluster_profiles(profile_items: DataFrame, groups: int, seed: int) -> DataFrame:
    """Assign each ``profile`` a ``peer_group``. Each service is a feature; only the service count is collected."""
    feature_index, counts = checkpoint_with_counts(
        with_row_index(profile_items.select("item").distinct(), "item", "coordinate")
    )
    if not counts["rows"]:
        return profile_items.select("profile", "weight", F.lit(0).alias("peer_group"))
    vectors = checkpoint(
        join_skewed(profile_items, feature_index, ["item"])
        .groupBy("profile", "weight")
        .agg(
            _indicator_vector(
                F.sort_array(F.collect_list("coordinate")), counts["rows"]
            ).alias("features")
        )
    )
    k_means = KMeans(
        k=groups,
        seed=seed,
        weightCol="weight",
        predictionCol="peer_group",
        maxIter=50,
        tol=0.005,
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def _indicator_vector(indices: Column, size: int) -> Column:
    """Build a sparse vector with ones at the sorted ``indices``. Parsing JSON is the only built-in way to do this."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    template = (
        f'{{"vector": {{"type": 0, "size": {size}, "indices": %s, "values": %s}}}}'
    )
    vector_json = F.format_string(template, F.to_json(indices), F.to_json(ones))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _compute_centroid_distances(
    profile_items: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute the squared distance from each binary vector v to its centroid m as |v| - 2 v.m + m.m."""
    profile_items = profile_items.join(assignments.drop("weight"), "profile")
    group_sizes = assignments.groupBy("peer_group").agg(
        F.sum("weight").alias("group_size")
    )
    centroids = (
        profile_items.groupBy("peer_group", "item")
        .agg(F.sum("weight").alias("users"))
        .join(group_sizes, "peer_group")
        .selectExpr("peer_group", "item", "group_size", "users / group_size AS mean")
    )
    squared_norms = centroids.groupBy("peer_group").agg(
        F.expr("sum(mean * mean) AS norm")
    )
    dot_products = (
        join_skewed(profile_items, centroids, ["peer_group", "item"])
        .groupBy("profile", "peer_group", "group_size")
        .agg(F.sum("mean").alias("product"), F.count("*").alias("ones"))
    )
    return join_skewed(dot_products, squared_norms, ["peer_group"]).withColumn(
        "distance", F.expr("greatest(ones - 2 * product + norm, 0D)")
    )

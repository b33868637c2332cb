"""Detect duplicate and near-duplicate identity policies."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.statements import allow_statements, lower_case_actions
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.similarity import find_similar_set
from grantscope.workspace import checkpoint


def _union_per_policy(statement_values: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(statement_values))))


def duplicate_policies(statements: DataFrame) -> DataFrame:
    """Group policies with identical sets of (effect, action, resource) triples under their minimum policy id.

    Policies with a condition or anything else that the triples do not capture are excluded. Groups
    are keyed by a SHA-256 of the set and their members are never collected, so large groups are safe.
    """
    triples = F.expr(
        """flatten(transform(actions, action ->
               transform(resources, resource -> to_json(array(effect, lower(action), resource)))))"""
    )
    fingerprints = checkpoint(
        statements.where("policy_kind = 'identity'")
        .groupBy("policy_id", "account_id")
        .agg(
            _union_per_policy(triples).alias("triples"),
            F.expr(
                "bool_or(unsupported OR has_condition OR effect IS NULL) AS unclear"
            ),
        )
        .where("NOT unclear AND array_size(triples) > 0")
        .select(
            "policy_id",
            "account_id",
            F.unhex(F.sha2(F.array_join("triples", ""), 256)).alias("meaning"),
        )
    )
    duplicate_groups = (
        fingerprints.groupBy("meaning")
        .agg(
            F.min("policy_id").alias("group_id"),
            F.count("*").alias("group_size"),
            F.count_distinct("account_id").alias("account_count"),
        )
        .where("group_size > 1")
    )
    return join_skewed(fingerprints, duplicate_groups, ["meaning"]).drop(
        "meaning", "account_id"
    )


def near_duplicate_policies(
    statements: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """For each distinct set of allowed actions, find one other set with similarity of at least ``threshold``, if any.

    Policies with the same set form one *variant*, identified by their minimum policy id. Sets are
    compared by Jaccard similarity (intersection size divided by union size).
    """
    variants = checkpoint(
        allow_statements(statements, "identity")
        .groupBy("policy_id")
        .agg(_union_per_policy(lower_case_actions()).alias("items"))
        .groupBy("items")
        .agg(F.min("policy_id").alias("id"), F.count("*").alias("policy_count"))
    )
    return variants.join(find_similar_set(variants, threshold), "id").selectExpr(
        "id AS variant_id",
        "policy_count",
        "similar_id AS similar_variant_id",
        "similarity",
    )

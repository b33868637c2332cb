"""Trust graph analysis: which principals can assume which roles, directly or through role chaining."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import (
    extract_account_id,
    is_account_principal,
    principal_account,
)
from grantscope.operators.access import access_status
from grantscope.operators.accounts import (
    attach_account_settings,
    flag_registered,
    filter_registered_accounts,
)
from grantscope.operators.statements import (
    allow_statements,
    lists_any_action,
    applies_to_all_resources,
)
from grantscope.operators.usage import last_activity
from grantscope.primitives import graphs
from grantscope.primitives.joins import join_skewed
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint

# Lower-case actions that let a principal assume a role, and those that make it an administrator.
ASSUME_ROLE_ACTIONS = ("sts:assumerole", "sts:*", "*")
ADMIN_ACTIONS = ("iam:*", "*")


def trust_edges(statements: DataFrame) -> DataFrame:
    """Return one row per role and ``source`` that its trust policy allows to assume it.

    A source is ``PUBLIC``, a whole ``ACCOUNT`` or a single ``ENTITY``. Conditions and deny statements
    do not remove edges, so any traversal gives an upper bound on access.
    """
    source = F.col("source")
    source_kind = (
        F.when(source == "*", "PUBLIC")
        .when(is_account_principal(source), "ACCOUNT")
        .otherwise("ENTITY")
    )
    return (
        allow_statements(statements, "trust")
        .where(lists_any_action(*ASSUME_ROLE_ACTIONS))
        .select(
            "account_id", "owner_arn", "has_condition", F.inline_outer("principals")
        )
        .where("principal_type = 'AWS'")
        .groupBy(
            "account_id",
            F.col("owner_arn").alias("role_arn"),
            F.col("principal").alias("source"),
        )
        .agg(F.bool_and("has_condition").alias("always_conditional"))
        .select(
            "account_id",
            "role_arn",
            "source",
            source_kind.alias("source_kind"),
            principal_account(source).alias("source_account"),
            "always_conditional",
        )
    )


def trust_usage(
    edges: DataFrame, activity: DataFrame, accounts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return when each trusted source last assumed the role, with a ``status`` based on the role's account threshold.

    Any caller from a trusted account counts as usage of that edge; any caller at all counts for a public edge.
    """
    last_by_caller = last_activity(
        activity.where("action_name = 'AssumeRole' AND error_code IS NULL"),
        as_of,
        per=["resource_arn", "entity_arn"],
    )
    last_by_party = (
        last_by_caller.withColumn(
            "party",
            F.explode(
                F.array("entity_arn", extract_account_id("entity_arn"), F.lit("*"))
            ),
        )
        .groupBy(F.col("resource_arn").alias("role_arn"), "party")
        .agg(F.max("last_event_time").alias("last_assumed_at"))
    )
    status = access_status("last_assumed_at", as_of, F.col("threshold_days"))
    return (
        attach_account_settings(edges, accounts, "threshold_days")
        .withColumn(
            "party", F.expr("if(source_kind = 'ACCOUNT', source_account, source)")
        )
        .join(large(last_by_party), ["role_arn", "party"], "left")
        .select(
            "account_id",
            "role_arn",
            "source",
            "source_kind",
            "last_assumed_at",
            status.alias("status"),
        )
    )


def _entity_graph(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.where("source_kind = 'ENTITY'").selectExpr(
        "source AS src", "role_arn AS dst", *extra_cols
    )


def role_reachability(edges: DataFrame) -> DataFrame:
    """Return all other roles reachable from each identity, with the minimum number of ``hops``."""
    graph = checkpoint(_entity_graph(edges))
    seeds = graph.selectExpr("src AS source_arn", "dst AS node", "1 AS hops")
    return (
        graphs.propagate(seeds, graph, per=["source_arn"])
        .where("source_arn != node")
        .withColumnRenamed("node", "role_arn")
    )


def administrators(statements: DataFrame) -> DataFrame:
    """Return the ``owner_arn`` of each identity that can manage all permissions unconditionally."""
    grants_admin = (
        ~F.col("has_condition")
        & applies_to_all_resources()
        & lists_any_action(*ADMIN_ACTIONS)
    )
    return (
        allow_statements(statements, "identity")
        .where(grants_admin)
        .select("owner_arn")
        .distinct()
    )


def hops_to_admin(edges: DataFrame, admins: DataFrame) -> DataFrame:
    """Return the length, destination and next hop of each identity's shortest path to an administrator."""
    graph = checkpoint(_entity_graph(edges))
    seeds = checkpoint(admins).selectExpr(
        "owner_arn AS node", "0 AS hops", "owner_arn AS nearest_admin"
    )
    distances = graphs.propagate(
        seeds, graphs.reverse_edges(graph), least=["hops", "nearest_admin"]
    )
    next_hops = (
        join_skewed(
            graph, distances.selectExpr("node AS dst", "hops + 1 AS hops"), ["dst"]
        )
        .groupBy(F.col("src").alias("node"), "hops")
        .agg(F.min("dst").alias("next_arn"))
    )
    return distances.join(next_hops, ["node", "hops"], "left").withColumnRenamed(
        "node", "entity_arn"
    )


def external_role_reach(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """The roles that the public (``*``) or an unregistered account can reach in registered accounts.

    ``without_condition`` tells whether some way there needs no condition to hold. Both questions are
    answered by one search, on a second layer of the graph that has only unconditional edges.
    """
    layered_edges = checkpoint(
        flag_registered(
            filter_registered_accounts(edges, accounts),
            accounts,
            "source_account",
            "insider",
        )
    ).withColumn(
        "unconditional",
        F.expr("explode(if(always_conditional, array(false), array(false, true)))"),
    )
    seeds = layered_edges.where(
        "source = '*' OR (source_account IS NOT NULL AND NOT insider)"
    ).selectExpr(
        "coalesce(source_account, '*') AS outsider",
        "unconditional",
        "role_arn AS node",
        "1 AS hops",
    )
    return (
        graphs.propagate(
            seeds,
            _entity_graph(layered_edges, "unconditional"),
            per=["outsider", "unconditional"],
        )
        .groupBy("outsider", F.col("node").alias("role_arn"))
        .agg(
            F.min("hops").alias("hops"),
            F.bool_or("unconditional").alias("without_condition"),
        )
    )


def account_trust_groups(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group registered accounts into connected components by cross-account role trust, ignoring direction."""
    cross_account_edges = filter_registered_accounts(
        edges.where("account_id != source_account"), accounts
    )
    undirected_edges = checkpoint(
        filter_registered_accounts(cross_account_edges, accounts, "source_account")
        .selectExpr(
            "least(account_id, source_account) AS src",
            "greatest(account_id, source_account) AS dst",
        )
        .distinct()
    )
    degrees = (
        undirected_edges.selectExpr("explode(array(src, dst)) AS node")
        .groupBy("node")
        .count()
    )
    return (
        accounts.selectExpr("account_id AS node")
        .join(graphs.connected_components(undirected_edges), "node", "left")
        .join(degrees, "node", "left")
        .selectExpr(
            "node AS account_id",
            "coalesce(group_id, node) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(count, 0) AS linked_accounts",
        )
    )


def trust_cycles(edges: DataFrame) -> DataFrame:
    """Return each role in a trust cycle, with the minimum ARN and size of its strongly connected component."""
    components = graphs.cyclic_components(_entity_graph(edges))
    return components.selectExpr(
        "node AS role_arn", "group_id AS ring_id", "group_size AS ring_size"
    )


def identity_power_rank(edges: DataFrame) -> DataFrame:
    """Run PageRank on the reversed trust graph, so each role's score flows to the identities that can assume it."""
    ranks = graphs.page_rank(graphs.reverse_edges(_entity_graph(edges)))
    return ranks.selectExpr(
        "node AS entity_arn", "score", "in_links AS assumable_roles"
    )

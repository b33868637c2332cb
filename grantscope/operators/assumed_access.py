"""Audit role chaining: the services a principal can access by assuming roles, and those its sessions used."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.access import GRANT_KEY, access_status
from grantscope.operators.activity import issuing_calls
from grantscope.operators.usage import last_activity
from grantscope.primitives.graphs import propagate
from grantscope.primitives.joins import join_skewed, union_by_name
from grantscope.primitives.planning import large
from grantscope.workspace import checkpoint


def session_last_uses(activity: DataFrame, as_of: datetime) -> DataFrame:
    """Return when each ``role_arn`` last used each service in a session attributed to ``source_arn``.

    A session is attributed to every caller in the chain of calls that issued its key. The log is first
    aggregated per key, then each caller is propagated to its downstream keys, once per key even in a cycle.
    """
    edges = issuing_calls(activity).selectExpr(
        "access_key_id AS src", "issued_key_id AS dst", "entity_arn"
    )
    key_graph = checkpoint(edges)
    issuers = key_graph.selectExpr("entity_arn AS source_arn", "dst AS node").dropna()
    sources = propagate(
        issuers, key_graph.select("src", "dst"), per=["source_arn"], least=()
    )
    key_events = activity.withColumnRenamed("access_key_id", "node").where(
        "node IS NOT NULL"
    )
    return (
        join_skewed(
            large(
                last_activity(
                    key_events, as_of, ["node", "entity_arn", "service_namespace"]
                )
            ),
            sources,
            ["node"],
        )
        .groupBy(
            "source_arn", F.col("entity_arn").alias("role_arn"), "service_namespace"
        )
        .agg(F.max("last_event_time").alias("last_used_at"))
    )


def assumed_access(
    principals: DataFrame,
    reachable_roles: DataFrame,
    grants: DataFrame,
    activity: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return one row per audited principal and service granted to any of its ``reachable_roles``.

    ``role_count`` counts those roles, and ``hops`` is the distance to ``nearest_role``. ``last_used_at`` and
    ``status`` reflect only the calls those roles made in this principal's sessions, not in other principals'.
    """
    role_grants = checkpoint(
        grants.selectExpr("owner_arn AS role_arn", "service_namespace").distinct()
    )
    usage = session_last_uses(activity, as_of)
    usage = join_skewed(
        usage, large(reachable_roles), ["source_arn", "role_arn"], "left_semi"
    )
    usage = join_skewed(
        usage, large(role_grants), ["role_arn", "service_namespace"], "left_semi"
    )
    access_paths = join_skewed(
        reachable_roles, large(role_grants), ["role_arn"]
    ).withColumn("way", F.struct("hops", "role_arn"))
    service_access = (
        union_by_name([access_paths, usage])
        .groupBy(F.col("source_arn").alias("entity_arn"), "service_namespace")
        .agg(
            F.count("way").alias("role_count"),
            F.min("way").alias("way"),
            F.max("last_used_at").alias("last_used_at"),
        )
    )
    status = access_status("last_used_at", as_of, F.col("threshold_days")).alias(
        "status"
    )
    return join_skewed(service_access, large(principals), ["entity_arn"]).select(
        *GRANT_KEY,
        "role_count",
        F.col("way.role_arn").alias("nearest_role"),
        "way.hops",
        "last_used_at",
        status
    )

"""Resolve the services that identity policies grant, directly or through groups.

Only the text of ``Allow`` statements is checked, so the result is an upper bound on effective access.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.operators.access import GRANT_KEY
from grantscope.operators.statements import OWNER_KEY, allow_statements
from grantscope.primitives.joins import join_skewed


def granted_services(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the services granted by each owner's own ``Allow`` statements; ``*`` matches all services.

    ``only_by_star`` is true when no action other than ``*`` grants the service.
    """
    selector = F.expr(
        "if(action = '*', '*', coalesce(lower(left(action, instr(action, ':'))), ''))"
    )
    owner_selectors = (
        allow_statements(statements, "identity")
        .select(*OWNER_KEY, F.explode_outer("actions").alias("action"))
        .groupBy(*OWNER_KEY)
        .agg(F.collect_set(selector).alias("selectors"))
        .select(*OWNER_KEY, F.explode("selectors").alias("selector"))
    )
    catalog_selectors = catalog.selectExpr(
        "service_namespace",
        "service_name",
        "explode(array('*', lower(service_namespace) || ':')) AS selector",
    )
    return (
        join_skewed(owner_selectors, catalog_selectors, ["selector"])
        .groupBy(*OWNER_KEY, "service_namespace", "service_name")
        .agg(F.bool_and(F.col("selector") == "*").alias("only_by_star"))
    )


def inherited_services(users: DataFrame, services: DataFrame) -> DataFrame:
    """Return the services that users inherit from their ``groups``, given :func:`granted_services` rows.

    ``via_groups`` lists the granting groups; ``also_direct`` indicates whether the user's own policies
    grant the service too.
    """
    policy_owners = users.where("array_size(groups) > 0").selectExpr(
        "account_id",
        "resource_id AS entity_arn",
        "posexplode(concat(array(resource_id), groups)) AS (pos, owner_arn)",
    )
    return (
        join_skewed(policy_owners, services, OWNER_KEY)
        .groupBy(*GRANT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(if(pos > 0, owner_arn, NULL))) AS via_groups"
            ),
            F.expr("bool_or(pos = 0) AS also_direct"),
        )
        .where("array_size(via_groups) > 0")
    )

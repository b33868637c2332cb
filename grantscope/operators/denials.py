"""Match ``Deny`` statements to external principals as evidence for exposure verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import is_account_principal, principal_account
from grantscope.operators import conditions
from grantscope.operators.exposure import external_access_findings
from grantscope.operators.statements import STATEMENT_KEY
from grantscope.primitives.joins import join_skewed
from grantscope.workspace import checkpoint

FINDING_KEY = (*STATEMENT_KEY, "principal_type", "principal")


def public_principal() -> Column:
    """Return the wildcard principal that represents public access."""
    return F.expr("named_struct('principal_type', 'AWS', 'principal', '*')")


def names_outsider(principals: Column | str) -> Column:
    """Check whether an array of principals covers every identity represented by the row's ``principal``.

    Equal values match. For type ``AWS``, ``*`` covers everyone and an account covers all its identities.
    """

    def covers_principal(entry: Column) -> Column:
        value = entry["principal"]
        same_account = is_account_principal(value) & (
            principal_account(value) == F.col("principal_account")
        )
        is_broad_match = (entry["principal_type"] == "AWS") & (
            (value == "*") | same_account
        )
        return F.coalesce((value == F.col("principal")) | is_broad_match, F.lit(False))

    return F.exists(principals, covers_principal)


def external_grants(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return exposure findings for statements with parsed negations; an ``Allow`` with ``NotPrincipal`` is public."""
    principals = F.when(
        F.isnotnull("not_principals"), F.array(public_principal())
    ).otherwise(F.col("principals"))
    return external_access_findings(
        statements.withColumn("principals", principals), accounts
    )


def exposure_denials(statements: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each finding to every ``Deny`` on the same resource that covers, or does not exempt, its principal.

    ``statements`` must have their negations parsed; an ``Allow`` with ``NotPrincipal`` counts as
    public. ``condition_state`` comes from :func:`~grantscope.operators.conditions.deny_condition_state`.
    """
    principal_statements = checkpoint(
        statements.where("not_principals IS NOT NULL OR size(principals) > 0")
    )
    denials = principal_statements.where("effect = 'Deny'").select(
        "account_id",
        F.col("owner_arn").alias("resource_arn"),
        *(F.col(name).alias(f"deny_{name}") for name in STATEMENT_KEY),
        "principals",
        "not_principals",
        conditions.clauses("condition_json").alias("clauses"),
    )
    state = conditions.deny_condition_state(
        F.col("clauses"), F.col("principal_account")
    )
    return (
        join_skewed(
            external_grants(principal_statements, accounts),
            denials,
            ["account_id", "resource_arn"],
        )
        .where(names_outsider("principals") | ~names_outsider("not_principals"))
        .select(
            *FINDING_KEY,
            "deny_policy_id",
            "deny_statement_no",
            state.alias("condition_state"),
        )
    )

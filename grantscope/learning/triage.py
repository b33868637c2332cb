"""Predict which exposure findings are unintended from past review labels."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.arns import is_account_principal, principal_account
from grantscope.functions.times import timestamp_literal
from grantscope.learning.logistic import fit_logistic_regression
from grantscope.operators.accounts import (
    DEFAULT_ENVIRONMENT,
    account_settings,
    flag_registered,
)
from grantscope.primitives.joins import join_skewed
from grantscope.workspace import checkpoint


def compute_triage_scores(
    findings: DataFrame, accounts: DataFrame, train_before: datetime
) -> DataFrame:
    """Return the ``unintended_score`` and ``data_split`` of each current finding.

    The model is trained only on labelled findings updated before ``train_before`` (``train``). Later
    labelled findings are held out for evaluation (``test``); the rest are ``unlabelled``.
    """
    split = (
        F.when(
            ~F.coalesce(
                F.col("review_label").isin("intended", "unintended"), F.lit(False)
            ),
            "unlabelled",
        )
        .when(F.col("updated_at") < timestamp_literal(train_before), "train")
        .otherwise("test")
    )
    environments = account_settings(accounts).select("account_id", "environment")
    with_environment = join_skewed(findings, environments, ["account_id"], "left")
    enriched = with_environment.withColumns(
        {"grantee": principal_account(F.col("principal")), "data_split": split}
    )
    enriched = checkpoint(
        flag_registered(enriched, accounts, "grantee", "grantee_registered")
    )
    examples = enriched.where("data_split = 'train'")
    score = fit_logistic_regression(
        examples, _build_features(), F.col("review_label") == "unintended"
    )
    return enriched.select("finding_id", "data_split", score.alias("unintended_score"))


def _build_features() -> dict[str, Column]:
    def has_action(pattern: str) -> Column:
        return F.exists("actions", lambda action: action.rlike(pattern))

    features = {
        "public": F.col("is_public") | (F.col("principal") == "*"),
        "own_account": F.col("principal").contains(F.col("account_id")),
        "in_organization": F.col("grantee_registered"),
        "unknown_grantee": F.isnull("principal"),
        "whole_account": is_account_principal(F.col("principal")),
        "federated": F.col("principal_type") == "Federated",
        "conditional": F.col("has_condition"),
        "all_actions": has_action(r"(^|:)\*$"),
        "changing_actions": has_action(r"(?i):(put|create|update|delete)"),
        "is_role": F.col("resource_arn").contains(":role/"),
        "named_statement": F.isnotnull("sid"),
        "production": F.col("environment") == DEFAULT_ENVIRONMENT,
    }
    return {
        name: F.coalesce(feature, F.lit(False)) for name, feature in features.items()
    }

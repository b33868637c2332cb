"""Security baseline for storage buckets: versioning, encryption, public access block and TLS enforcement."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.compliance import compliance_status
from grantscope.operators.resource_settings import (
    BUCKET,
    PUBLIC_ACCESS_FLAGS,
    if_readable,
    with_settings,
)
from grantscope.operators.statements import lists_any_action
from grantscope.primitives.planning import large

_SECURE_TRANSPORT = "$.Bool['aws:SecureTransport']"


def bucket_baseline(current_items: DataFrame, statements: DataFrame) -> DataFrame:
    """Evaluate the four baseline checks and overall ``compliance`` for every existing bucket.

    A missing setting fails its check; an unreadable configuration makes the result null.
    """

    def evaluate_check(condition: Column) -> Column:
        return if_readable(F.coalesce(condition, F.lit(False)))

    all_blocked = reduce(
        operator.and_,
        (F.col(f"public_access_block.{flag}") for flag in PUBLIC_ACCESS_FLAGS),
    )
    buckets = with_settings(current_items, BUCKET).select(
        "account_id",
        F.col("resource_id").alias("bucket_arn"),
        evaluate_check(F.col("versioning") == "Enabled").alias("versioned"),
        evaluate_check(F.col("sse_algorithm") != "").alias("encrypted"),
        evaluate_check(all_blocked).alias("public_blocked"),
    )
    tls_only_buckets = (
        statements.where("policy_kind = 'resource' AND effect = 'Deny'")
        .where(
            F.array_contains("principals.principal", "*")
            & lists_any_action("*", "s3:*")
        )
        .where(F.get_json_object("condition_json", _SECURE_TRANSPORT) == "false")
        .selectExpr("account_id", "owner_arn AS bucket_arn", "true AS tls_only")
        .distinct()
    )
    return (
        buckets.join(large(tls_only_buckets), ["account_id", "bucket_arn"], "left")
        .fillna(False, "tls_only")
        .withColumn(
            "compliance",
            compliance_status(
                ~F.expr("versioned AND encrypted AND public_blocked AND tls_only")
            ),
        )
    )

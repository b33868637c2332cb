"""Resource access review tests for an account with many patterns. All roles, queues and policies are synthetic."""

from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from grantscope.operators.resource_access import resource_access_review
from grantscope.operators.statements import policy_statements
from tests.builders import (
    HOME,
    account,
    arn,
    catalog,
    config_item,
    make_estate,
    make_listing_page,
    policy,
    collect_sorted_rows,
)


def queue(name, region="north-1"):
    return f"arn:demo:sqs:{region}:{HOME}:queue/{name}"


def entitled(spark, queues, statements_by_role):
    estate = make_estate(
        spark,
        accounts=[account()],
        role_pages=[make_listing_page("role", *statements_by_role)],
        user_pages=[],
        service_catalog=catalog(sqs=["Send"]),
        policies=[
            policy(
                arn(f"role/{role}"),
                *({"Action": "sqs:Send", **statement} for statement in statements),
            )
            for role, statements in statements_by_role.items()
        ],
        config_items=[config_item("Queue", queue, {}) for queue in queues],
        activity_log=[],
    )
    tables = estate.tables
    statements_df = policy_statements(estate.policies, with_negations=True)
    inputs = [
        estate.current_config,
        estate.audited,
        statements_df,
        tables.activity_log,
        tables.service_catalog,
    ]
    return dict(
        collect_sorted_rows(
            resource_access_review(*inputs, tables.accounts, estate.as_of),
            "resource_arn",
            "entitled",
        )
    )


def test_patterns_with_shared_prefix_are_not_evaluated_against_every_resource(
    spark, monkeypatch
):
    comparison_count = spark.sparkContext.accumulator(0)
    original_like = F.like

    @F.udf("boolean")
    def counting_like(text, pattern):
        comparison_count.add(1)
        return fnmatchcase(text, pattern.replace("%", "*"))

    def patched_like(text, pattern):
        """Count comparisons against the ``pattern`` column only; Spark does not allow UDFs on lambda variables."""
        return (counting_like if "pattern" in str(pattern) else original_like)(
            text, pattern
        )

    monkeypatch.setattr(F, "like", patched_like)
    names = [f"team-{index:03d}" for index in range(100)]
    queues = [queue(f"{name}-orders") for name in names]
    statements_by_role = {
        name: [{"Resource": queue(f"{name}-*", region="*")}] for name in names
    }
    assert entitled(spark, queues, statements_by_role) == dict.fromkeys(queues, 1)
    assert len(queues) <= comparison_count.value <= 10 * len(queues)


def test_entitlements_from_common_and_rare_patterns_match_brute_force(spark):
    queues = [
        queue(f"{team}-{index}")
        for team in ("ledger", "media", "50%_é")
        for index in range(12)
    ]
    statements_by_role = {
        f"app-{index}": [
            {
                "Resource": [
                    queue("ledger-*", "*"),
                    queue(f"media-{index}", "*"),
                    queue(f"50%_é-{index}"),
                ]
            },
            [{"Resource": "*-1?"}, {"NotResource": queue("m*")}, {"Resource": "**"}][
                index % 3
            ],
            {
                "Effect": "Deny",
                "Resource": [queue(f"ledger-{index}*", "north-?"), f"*{index % 7}"],
            },
            *[{"Effect": "Deny", "NotResource": ["*ledger*", f"*a-{index}"]}]
            * (index % 2),
        ]
        for index in range(60)
    }

    def statement_applies(statement, queue):
        patterns = statement.get("Resource") or statement["NotResource"]
        matched = any(
            fnmatchcase(queue, pattern)
            for pattern in ([patterns] if isinstance(patterns, str) else patterns)
        )
        return matched == ("Resource" in statement)

    def is_allowed(statements, queue):
        return {
            statement.get("Effect", "Allow")
            for statement in statements
            if statement_applies(statement, queue)
        } == {"Allow"}

    expected = {
        queue: sum(
            is_allowed(statements, queue) for statements in statements_by_role.values()
        )
        for queue in queues
    }
    assert entitled(spark, queues, statements_by_role) == expected

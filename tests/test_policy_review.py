"""Tests for exposure verdicts, archive rules, finding history and least-privilege proposals on synthetic policies."""

import json

import pytest

from grantscope.operators import actions
from grantscope.operators.findings import ArchiveRule, Filter, archive_findings
from grantscope.operators.reachability import effective_exposure
from grantscope.plans import policy_review
from grantscope.queries import AUDIT_TIME, exposure, sql
from tests.builders import (
    HOME,
    OUTSIDER,
    SIBLING,
    account,
    ago,
    arn,
    catalog,
    config_item,
    make_estate,
    event,
    make_dataframe,
    make_listing_page,
    policy,
    collect_sorted_rows,
)
from tests.compare import run_duckdb_query

PUBLIC = {"Principal": "*", "Action": ["s3:GetObject", "s3:Put*"], "Resource": "*"}
CROSS_ACCOUNT_STATEMENT = {
    **PUBLIC,
    "Principal": {"AWS": arn("role/partner", OUTSIDER)},
}
DENY = {**PUBLIC, "Effect": "Deny", "Action": "S3:*"}
RESTRICTED_BUCKET_SETTINGS = {"public_access_block": {"restrict_public_buckets": True}}


def when(statement, operator, key, value):
    return {
        **statement,
        "Condition": {**statement.get("Condition", {}), operator: {key: value}},
    }


def with_negated_element(statement, key, value):
    return {
        **{name: field for name, field in statement.items() if name != key},
        f"Not{key}": value,
    }


OTHER_EXTERNAL_ROLE = arn("role/colleague", OUTSIDER)
DENY_OTHER_ACCOUNTS = when(DENY, "StringNotEquals", "aws:PrincipalAccount", HOME)
EXPOSURE_CASES = {
    "plainly public": ("OPEN", [PUBLIC]),
    "own account only": (
        "CONDITION_EXCLUDES",
        [when(PUBLIC, "StringEquals", "aws:SourceAccount", HOME)],
    ),
    "another account only": (
        "CONDITION_EXCLUDES",
        [
            when(
                CROSS_ACCOUNT_STATEMENT, "StringEquals", "aws:PrincipalAccount", SIBLING
            )
        ],
    ),
    "named accounts": (
        "GUARDED",
        [when(PUBLIC, "StringEquals", "aws:PrincipalAccount", [HOME, OUTSIDER])],
    ),
    "any account's role": (
        "OPEN",
        [when(PUBLIC, "ArnLike", "aws:PrincipalArn", arn("role/x", "*"))],
    ),
    "optional key": (
        "OPEN",
        [when(PUBLIC, "StringEqualsIfExists", "aws:SourceAccount", HOME)],
    ),
    "office network": (
        "GUARDED",
        [when(PUBLIC, "IpAddress", "aws:SourceIp", "192.0.2.0/24")],
    ),
    "whole internet": (
        "OPEN",
        [when(PUBLIC, "IpAddress", "aws:SourceIp", ["192.0.2.0/24", "0.0.0.0/0"])],
    ),
    "expired": (
        "CONDITION_EXCLUDES",
        [
            when(
                CROSS_ACCOUNT_STATEMENT,
                "DateLessThan",
                "aws:CurrentTime",
                "2026-01-01T00:00:00Z",
            )
        ],
    ),
    "still valid": (
        "OPEN",
        [
            when(
                CROSS_ACCOUNT_STATEMENT,
                "DateLessThan",
                "aws:CurrentTime",
                "2027-01-01T00:00:00Z",
            )
        ],
    ),
    "denied to all": ("DENIED", [CROSS_ACCOUNT_STATEMENT, DENY]),
    "denied to its account": (
        "DENIED",
        [CROSS_ACCOUNT_STATEMENT, {**DENY, "Principal": {"AWS": OUTSIDER}}],
    ),
    "denied to someone else": (
        "OPEN",
        [PUBLIC, {**DENY, "Principal": {"AWS": OUTSIDER}}],
    ),
    "denied on one folder": (
        "OPEN",
        [
            CROSS_ACCOUNT_STATEMENT,
            {**DENY, "Resource": "denied on one folder/secret/*"},
        ],
    ),
    "denied without TLS": (
        "OPEN",
        [CROSS_ACCOUNT_STATEMENT, when(DENY, "Bool", "aws:SecureTransport", "false")],
    ),
    "denied to outsiders": (
        "DENIED",
        [PUBLIC, when(DENY, "StringNotEquals", "aws:PrincipalAccount", HOME)],
    ),
    "denied off the network": (
        "GUARDED",
        [PUBLIC, when(DENY, "NotIpAddress", "aws:SourceIp", "192.0.2.0/24")],
    ),
    "denied but for the owner": (
        "DENIED",
        [
            CROSS_ACCOUNT_STATEMENT,
            with_negated_element(DENY, "Principal", {"AWS": HOME}),
        ],
    ),
    "denied but for other actions": (
        "DENIED",
        [CROSS_ACCOUNT_STATEMENT, with_negated_element(DENY, "Action", "s3:List*")],
    ),
    "denied but for another resource": (
        "DENIED",
        [
            CROSS_ACCOUNT_STATEMENT,
            with_negated_element(DENY, "Resource", "elsewhere/*"),
        ],
    ),
    "denied but for its folder": (
        "OPEN",
        [
            CROSS_ACCOUNT_STATEMENT,
            with_negated_element(DENY, "Resource", "denied but for its folder/x/*"),
        ],
    ),
    "denied but for a colleague": (
        "DENIED",
        [
            CROSS_ACCOUNT_STATEMENT,
            with_negated_element(DENY, "Principal", {"AWS": OTHER_EXTERNAL_ROLE}),
        ],
    ),
    "denied but for itself": (
        "OPEN",
        [
            CROSS_ACCOUNT_STATEMENT,
            with_negated_element(
                DENY, "Principal", CROSS_ACCOUNT_STATEMENT["Principal"]
            ),
        ],
    ),
    "denied but for one outside role": (
        "GUARDED",
        [PUBLIC, with_negated_element(DENY, "Principal", {"AWS": OTHER_EXTERNAL_ROLE})],
    ),
    "denied by two exemptions": (
        "DENIED",
        [
            CROSS_ACCOUNT_STATEMENT,
            when(DENY_OTHER_ACCOUNTS, "ArnNotLike", "aws:PrincipalArn", arn("role/*")),
        ],
    ),
    "denied by two tests": (
        "DENIED",
        [
            CROSS_ACCOUNT_STATEMENT,
            when(DENY_OTHER_ACCOUNTS, "StringEquals", "aws:SourceAccount", OUTSIDER),
        ],
    ),
    "one of two tests fails": (
        "OPEN",
        [
            CROSS_ACCOUNT_STATEMENT,
            when(DENY_OTHER_ACCOUNTS, "StringEquals", "aws:SourceAccount", SIBLING),
        ],
    ),
    "one of two tests unknown": (
        "OPEN",
        [
            CROSS_ACCOUNT_STATEMENT,
            when(DENY_OTHER_ACCOUNTS, "StringEquals", "aws:PrincipalTag/team", "x"),
        ],
    ),
    "writes denied": (
        "OPEN",
        [CROSS_ACCOUNT_STATEMENT, with_negated_element(DENY, "Action", "s3:Get*")],
    ),
    "all but one account": (
        "OPEN",
        [with_negated_element(PUBLIC, "Principal", {"AWS": SIBLING})],
    ),
    "no action left": ("GRANTS_NOTHING", [with_negated_element(PUBLIC, "Action", "*")]),
    "restricted bucket": ("BLOCKED", [PUBLIC, CROSS_ACCOUNT_STATEMENT]),
    "restricted but not public": ("OPEN", [CROSS_ACCOUNT_STATEMENT]),
    "deleted bucket": ("OPEN", [PUBLIC]),
    "arn:demo:s3:::all-its-actions-denied": (
        "DENIED",
        [{**CROSS_ACCOUNT_STATEMENT, "Action": "*"}, DENY],
    ),
    "arn:demo:s3:::all-its-actions-excepted": (
        "GRANTS_NOTHING",
        [with_negated_element(CROSS_ACCOUNT_STATEMENT, "Action", "S3:*")],
    ),
}


@pytest.fixture(scope="module")
def exposures(spark):
    policies = [
        policy(name, *statements, kind="resource")
        for name, (_, statements) in EXPOSURE_CASES.items()
    ]
    trust_statement = {"Principal": {"AWS": OUTSIDER}, "Action": "sts:AssumeRole"}
    policies.append(
        policy(
            "role",
            when(trust_statement, "StringEquals", "sts:ExternalId", "made-up"),
            kind="trust",
        )
    )
    config_items = [
        config_item("Bucket", "restricted bucket", RESTRICTED_BUCKET_SETTINGS),
        config_item("Bucket", "restricted but not public", RESTRICTED_BUCKET_SETTINGS),
        config_item(
            "Bucket",
            "plainly public",
            RESTRICTED_BUCKET_SETTINGS,
            captured_at=ago(days=-1),
        ),
        config_item("Bucket", "deleted bucket", None),
    ]
    tables = make_estate(
        spark, policies=policies, accounts=[account()], config_items=config_items
    ).tables
    return effective_exposure(
        tables.policies, tables.accounts, tables.config_items, AUDIT_TIME
    ).collect()


@pytest.mark.parametrize("case", EXPOSURE_CASES)
def test_exposure_verdict(exposures, case):
    assert {row.verdict for row in exposures if row.resource_arn == case} == {
        EXPOSURE_CASES[case][0]
    }


def test_exposure_reports_guards_and_effective_actions(exposures):
    by_resource = {row.resource_arn: row for row in exposures}
    assert by_resource["writes denied"].effective_actions == ["s3:getobject"]
    assert by_resource["denied off the network"].guards == ["NETWORK"]
    assert by_resource["role"].guards == ["SHARED_SECRET"]
    assert (
        by_resource["all but one account"].is_public
        and by_resource["all but one account"].negated
    )
    assert [row.resource_arn for row in exposures if row.recorded_deleted] == [
        "deleted bucket"
    ]
    assert [row.resource_arn for row in exposures if row.unevaluated_denial] == [
        "one of two tests unknown"
    ]
    assert all(row.reachable == bool(row.effective_actions) for row in exposures)


def test_each_scan_finding_has_exactly_one_verdict(spark, awkward_folder):
    key_cols = ["policy_id", "statement_no", "principal_type", "principal"]
    verdicts = (
        exposure.guarded_exposure(spark, awkward_folder).toPandas().set_index(key_cols)
    )
    scan_findings = (
        run_duckdb_query(awkward_folder, sql.statement("external_access_scan"))
        .to_pandas()
        .set_index(key_cols)
    )
    assert verdicts.index.is_unique and verdicts.reachable.notna().all()
    assert scan_findings.index.isin(verdicts.index).all()
    assert verdicts.drop(scan_findings.index).negated.all()


def test_archive_rules_load_from_dict_and_default_to_same_account_rule(spark):
    common_fields = {"account_id": HOME, "principal_type": "AWS", "is_public": False}
    principals = [
        arn("root"),
        arn("role/a.c", OUTSIDER),
        arn("role/abc", OUTSIDER),
        None,
    ]
    rows = [
        {**common_fields, "finding_id": finding_id, "principal": principal}
        for finding_id, principal in enumerate(principals)
    ]
    findings_df = make_dataframe(spark, "analyzer_findings", rows)
    partner_rule = {
        "name": "partner",
        "filters": [
            {"field": "principal", "comparison": "contains", "values": ["x", "a.c"]}
        ],
    }

    def collect_archived(*rules):
        return collect_sorted_rows(
            archive_findings(findings_df, rules).where("status = 'ARCHIVED'"),
            "finding_id",
            "rule_name",
        )

    assert collect_archived() == [(0, "archive-same-account-access")]
    assert collect_archived(ArchiveRule.from_dict(partner_rule)) == [(1, "partner")]
    with pytest.raises(ValueError, match="comparison"):
        Filter("principal", "like", ["x"])


def test_scan_respects_scope_and_overwrites_output_on_rerun(spark, tmp_path):
    statements = [
        {**CROSS_ACCOUNT_STATEMENT, "Principal": {"AWS": [SIBLING, OUTSIDER]}}
    ]
    policies = [
        policy("bucket", *statements, kind="resource"),
        policy("torn", kind="resource", policy_text='{"State'),
    ]
    estate = make_estate(
        spark, policies=policies, accounts=[account(), account(SIBLING)]
    )
    assert policy_review.external_access_scan(estate, str(tmp_path)).count() == 2
    policy_review.external_access_scan(estate, str(tmp_path), "ORGANIZATION")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "findings")), "principal"
    ) == [(OUTSIDER,)]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "sharing_policies")),
        "owner_arn",
    ) == [("torn",)]
    with pytest.raises(ValueError, match="scope"):
        policy_review.external_access_scan(estate, str(tmp_path), "account")


def test_duplicate_json_keys_do_not_drop_findings_with_default_session_config(spark):
    text = '{"Version": "1", "Version": "2", "Statement": {"Effect": "Deny", "Principal": "*", "Effect": "Allow"}}'
    public_policy = policy("bucket", kind="resource", policy_text=text)
    findings_df = make_estate(
        spark.newSession(), policies=[public_policy], accounts=[account()]
    ).findings()
    assert collect_sorted_rows(findings_df, "resource_arn", "is_public") == [
        ("bucket", True)
    ]


def test_exposure_is_tracked_from_new_to_resolved(spark, tmp_path):
    def merge_findings(days_ago, *policies):
        estate = make_estate(
            spark,
            ago(days=days_ago),
            policies=list(policies),
            accounts=[account()],
            analyzer_findings=[],
        )
        return collect_sorted_rows(
            policy_review.track_exposures(estate, str(tmp_path)),
            "finding_state",
            "last_seen_at",
        )

    public_policy = policy("bucket", PUBLIC, kind="resource")
    assert (
        merge_findings(21, public_policy)
        == merge_findings(21, public_policy)
        == [("NEW", ago(days=21))]
    )
    assert merge_findings(14, public_policy) == [("OPEN", ago(days=14))]
    assert merge_findings(7, {**public_policy, "policy_text": None}) == [
        ("UNVERIFIED", ago(days=14))
    ]
    assert merge_findings(0) == [("RESOLVED", ago(days=14))]


def test_proposed_policies_only_remove_unused_actions(spark, tmp_path):
    partially_used_statement = when(
        {"Effect": "Allow", "Action": "s3:*", "Resource": ["bucket"]},
        "Bool",
        "mfa",
        True,
    )
    unused_statement = {"Action": "sqs:*", "Resource": "*"}
    unchanged_statements = [
        {"Effect": "Deny", "Action": "s3:PutObject", "Resource": "*"},
        {"Effect": "Allow", "NotAction": "iam:*", "Resource": "*"},
        {"Effect": "Allow", "Action": "s3:get*", "Resource": "*"},
    ]
    owner_arn = arn("role/app")
    estate = make_estate(
        spark,
        accounts=[account()],
        role_pages=[make_listing_page("role", "app")],
        user_pages=[],
        service_catalog=catalog(s3=["GetObject", "PutObject"], sqs=["Send"]),
        activity_log=[
            event(ago(days=90)),
            event(ago(days=1), action_name="PutObject", error_code="AccessDenied"),
        ],
        policies=[
            policy(
                owner_arn,
                partially_used_statement,
                unused_statement,
                *unchanged_statements,
                policy_name="mixed",
            ),
            policy(owner_arn, unused_statement, policy_name="idle"),
            policy(owner_arn, *unchanged_statements, policy_name="fine"),
        ],
    )
    policy_review.propose_least_privilege(estate, str(tmp_path))
    proposed = spark.read.parquet(str(tmp_path / "proposed_policies")).collect()
    assert {row.policy_name: json.loads(row.proposed_text) for row in proposed} == {
        "mixed": {
            "Version": "2012-10-17",
            "Statement": [
                {**partially_used_statement, "Action": ["s3:GetObject"]},
                *unchanged_statements,
            ],
        },
        "idle": {"Version": "2012-10-17", "Statement": []},
    }


def test_unused_actions_handles_service_spanning_multiple_bitmasks(spark):
    action_names = [f"Do{i:03d}" for i in range(200)]
    deny_statement = {"Effect": "Deny", "Action": "ec2:do19?", "Resource": "*"}
    used_actions = [action_names[n] for n in (0, 63, 64, 127, 199)]
    estate = make_estate(
        spark,
        accounts=[account()],
        role_pages=[make_listing_page("role", "app")],
        user_pages=[],
        service_catalog=catalog(ec2=action_names[::-1]),
        activity_log=[
            event(ago(days=1), service="ec2", action_name=name) for name in used_actions
        ],
        policies=[policy(arn("role/app"), {"Action": "*"}, deny_statement)],
    )
    tables = estate.tables
    granted_df = actions.granted_masks(estate.statements, tables.service_catalog)
    called_df = actions.called_masks(
        tables.activity_log, tables.service_catalog, tables.accounts, AUDIT_TIME
    )
    (row,) = actions.unused_actions(
        granted_df, called_df, estate.audited, tables.service_catalog
    ).collect()
    assert (row.granted_count, row.used_count) == (190, 4)
    assert row.unused_action_names == [
        name for name in action_names[:190] if name not in used_actions
    ]

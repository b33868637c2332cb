"""Hand-computed expected results for each rule's boundary conditions. All accounts, keys and malformed inputs are synthetic."""

import hashlib
import json
from datetime import timedelta

import pytest

from grantscope.queries import AUDIT_TIME
from grantscope.queries.index import QUERIES
from grantscope.sources.schemas import SCHEMAS
from tests.builders import (
    HOME,
    OUTSIDER,
    SIBLING,
    account,
    ago,
    arn,
    catalog,
    config_item,
    deliver,
    event,
    make_listing_page,
    policy,
    report_object,
    make_access_response,
    collect_sorted_rows,
)

ONE_MICROSECOND = timedelta(microseconds=1)
APP = arn("role/app")
KIM = arn("user/kim")
TEAM = arn("group/team")
THIRD_ACCOUNT = "000000000003"
CASES = {}


def case(query, columns, expected, **tables):
    """Register a query's input tables and expected rows. Inputs default to one account with one role."""
    defaults = {
        "accounts": [account()],
        "role_pages": [make_listing_page("role", "app")],
    }
    CASES[query] = (columns.split(), expected, defaults | tables)


def report(stamp, file_stem, generated_at, account_id=HOME, **sections):
    metadata = {"account_id": account_id, "generated_at": generated_at.isoformat()}
    return report_object(
        f"iam-audit-reports/team/{stamp}/{file_stem}.json",
        {"report_metadata": metadata, **sections},
    )


def summary(stamp, generated_at, unused_count=0, account_id=HOME):
    return report(
        stamp,
        "summary",
        generated_at,
        account_id,
        summary={"total_unused_service_permissions": unused_count},
    )


def entity(**services_by_status):
    services = {
        f"{status}_services": [{"service_namespace": name} for name in names]
        for status, names in services_by_status.items()
    }
    return {"entity_arn": APP, **services}


def bucket(name):
    return f"arn:demo:s3:::{name}"


case(
    "audit_notifications",
    "subject message",
    [
        (
            "IAM Audit Report - team-1",
            "IAM Audit Report - team-1\n\nAccount ID: 000000000001\nThreshold: 30 days\n\nSummary:\n"
            "- Roles audited: 1\n- Users audited: 0\n- Roles with unused permissions: 1\n"
            "- Users with unused permissions: 0\n- Total unused service permissions: 2\n\n"
            "Full report: s3://b/iam-audit-reports/team-1/2026-06-01_06-00-00/full-report.json\n",
        )
    ],
    accounts=[
        account(
            threshold_days=30,
            reports_bucket="b",
            notifications_enabled=True,
            topic_arn="topic",
        ),
        account(SIBLING, notifications_enabled=True, topic_arn=""),
        account(THIRD_ACCOUNT, topic_arn="topic"),
    ],
    access_reports=[
        make_access_response(
            "role/app", {"s3": ago(days=31), "kms": None, "sqs": ago(days=30)}
        )
    ],
)
case(
    "report_metadata",
    "report_id environment generated_at threshold_days",
    [
        (
            "iam-audit-team-1-2026-06-01_06-00-00",
            "production",
            "2026-06-01T06:00:00+00:00",
            90,
        )
    ],
)

GRANT_TABLES = {
    "service_catalog": catalog(s3=["GetObject"], kms=["Decrypt"], sqs=["Send"]),
    "policies": [
        policy(
            APP,
            {"Action": ["S3:anything", " kms:*", "kms", "SQS:"]},
            {"Effect": "Deny", "Action": "*"},
        ),
        policy(TEAM, {"Action": ["*", "kms:Decrypt"]}),
        policy(KIM, {"Action": "*"}, kind="resource"),
    ],
}
case(
    "granted_services",
    "owner_arn service_namespace only_by_star",
    [
        (APP, "s3", False),
        (APP, "sqs", False),
        (TEAM, "s3", True),
        (TEAM, "sqs", True),
        (TEAM, "kms", False),
    ],
    **GRANT_TABLES,
)
case(
    "service_last_accessed",
    "entity_arn service_namespace service_pos last_authenticated total_authenticated_entities",
    [(APP, "s3", 0, AUDIT_TIME, 1), (APP, "sqs", 1, None, 0)]
    + [
        (TEAM, name, position, None, 0)
        for position, name in enumerate(["kms", "s3", "sqs"])
    ],
    activity_log=[
        event(AUDIT_TIME),
        event(AUDIT_TIME + ONE_MICROSECOND, service="sqs"),
        event(ago(days=1), service="kms"),
    ],
    **GRANT_TABLES,
)

case(
    "current_config_items",
    "resource_id item_seq",
    [("tied", 2), ("late", 3), ("deleted later", 7)],
    config_items=[
        *(config_item("Queue", "tied", {}, item_seq=seq) for seq in (2, 1)),
        config_item("Queue", "late", {}, item_seq=3),
        config_item("Queue", "late", {}, item_seq=4, captured_at=ago(days=2)),
        config_item("Queue", "deleted", {}, item_seq=5),
        config_item("Queue", "deleted", None, item_seq=6, captured_at=AUDIT_TIME),
        config_item("Queue", "deleted later", {}, item_seq=7),
        config_item(
            "Queue",
            "deleted later",
            None,
            item_seq=8,
            captured_at=AUDIT_TIME + ONE_MICROSECOND,
        ),
    ],
)
WEAK_PASSWORD_POLICY = {
    "minimum_length": 13,
    "require_symbols": True,
    "max_age_days": 90,
}
ACCOUNT_SECURITY_TABLES = {
    "accounts": [account(), account(SIBLING), account(THIRD_ACCOUNT)],
    "config_items": [
        config_item(
            "AccountSecurity",
            HOME,
            {"root_mfa_enabled": False, "root_access_key_count": 1},
        ),
        config_item(
            "AccountSecurity",
            SIBLING,
            {
                "root_mfa_enabled": True,
                "root_access_key_count": 0,
                "password_policy": WEAK_PASSWORD_POLICY,
            },
            account_id=SIBLING,
        ),
    ],
}
for root_rule in ("rule_root_mfa", "rule_root_access_key"):
    verdicts = [
        (HOME, "NON_COMPLIANT"),
        (SIBLING, "COMPLIANT"),
        (THIRD_ACCOUNT, "INSUFFICIENT_DATA"),
    ]
    case(root_rule, "account_id compliance", verdicts, **ACCOUNT_SECURITY_TABLES)
case(
    "rule_password_policy",
    "account_id compliance strict_compliance failed_checks",
    [
        (HOME, "NON_COMPLIANT", "NON_COMPLIANT", ["password_policy"]),
        (SIBLING, "COMPLIANT", "NON_COMPLIANT", ["minimum_length", "require_numbers"]),
        (THIRD_ACCOUNT, "INSUFFICIENT_DATA", "INSUFFICIENT_DATA", []),
    ],
    **ACCOUNT_SECURITY_TABLES,
)
case(
    "rule_user_no_policies",
    "entity_arn direct_policies compliance",
    [
        (KIM, 2, "NON_COMPLIANT"),
        (arn("user/lee"), 0, "COMPLIANT"),
        (arn("user/new"), None, "INSUFFICIENT_DATA"),
    ],
    user_pages=[make_listing_page("user", "kim", "lee", "new")],
    config_items=[
        config_item(
            "User",
            KIM,
            {
                "policies": [
                    {"attachment": kind} for kind in ("inline", "managed", "group")
                ]
            },
        ),
        config_item("User", arn("user/lee"), {"policies": [{"attachment": "group"}]}),
    ],
)
PUBLIC_ACCESS_BLOCK_FLAGS = [
    "block_public_acls",
    "block_public_policy",
    "ignore_public_acls",
    "restrict_public_buckets",
]
COMPLIANT_BUCKET_SETTINGS = {
    "versioning": "Enabled",
    "sse_algorithm": "AES256",
    "public_access_block": dict.fromkeys(PUBLIC_ACCESS_BLOCK_FLAGS, True),
}
DENY_ALL = {"Effect": "Deny", "Principal": "*", "Action": "s3:*"}
WITHOUT_TLS = {"Bool": {"aws:SecureTransport": "false"}}
case(
    "bucket_baseline_check",
    "bucket_arn versioned encrypted public_blocked tls_only compliance",
    [
        ("sound", True, True, True, True, "COMPLIANT"),
        ("bare", False, False, False, False, "NON_COMPLIANT"),
        ("torn", None, None, None, True, "INSUFFICIENT_DATA"),
    ],
    config_items=[
        config_item("Bucket", "sound", COMPLIANT_BUCKET_SETTINGS),
        config_item(
            "Bucket",
            "bare",
            {
                "versioning": "Suspended",
                "public_access_block": {PUBLIC_ACCESS_BLOCK_FLAGS[0]: True},
            },
        ),
        config_item("Bucket", "torn", {}, config_text="{"),
    ],
    policies=[
        policy(name, {**DENY_ALL, "Condition": WITHOUT_TLS}, kind="resource")
        for name in ("sound", "torn")
    ],
)

TIER_TRANSITIONS = [
    (90, "STANDARD", "STANDARD_IA"),
    (180, "STANDARD_IA", "GLACIER"),
    (365, "GLACIER", "EXPIRED"),
]
case(
    "report_bucket_lifecycle",
    "object_key lifecycle_state",
    [
        *((f"under {days}", tier) for days, tier, _ in TIER_TRANSITIONS),
        *((f"at {days}", tier) for days, _, tier in TIER_TRANSITIONS),
        *[
            ("under 30", "STANDARD"),
            ("under 30", "NONCURRENT"),
            ("at 30", "STANDARD"),
            ("at 30", "NONCURRENT_EXPIRED"),
        ],
    ],
    report_objects=[
        *(
            report_object(
                f"under {days}", None, created_at=ago(days=days) + ONE_MICROSECOND
            )
            for days in (30, 90, 180, 365)
        ),
        *(
            report_object(f"at {days}", None, created_at=ago(days=days))
            for days in (30, 90, 180, 365)
        ),
        *(
            report_object(key, None, created_at=ago(days=400))
            for key in ("under 30", "at 30")
        ),
        report_object("at 90", None, created_at=AUDIT_TIME + ONE_MICROSECOND),
    ],
)
case(
    "latest_report_per_account",
    "object_key run_count",
    [("iam-audit-reports/team/b/summary.json", 3)],
    report_objects=[
        summary("b", ago(days=1)),
        summary("a", ago(days=1)),
        summary("written last", ago(days=8)),
    ],
)
case(
    "unused_permission_trend",
    "week_end total_unused carried_over weekly_change",
    [
        (ago(days=14), 10, False, None),
        (ago(days=7), 10, True, 0),
        (AUDIT_TIME, 4, False, -6),
    ],
    report_objects=[
        summary("a", ago(days=14), 10),
        summary("b", ago(days=7) + ONE_MICROSECOND, 4),
        summary("c", ago(days=-1)),
    ],
)
case(
    "missed_audit_runs",
    "account_id gap_kind gap_start missed_runs",
    [
        (HOME, "SKIPPED", ago(days=31), 2),
        (SIBLING, "OVERDUE", ago(days=8) - ONE_MICROSECOND, 1),
        (THIRD_ACCOUNT, "NEVER", None, None),
    ],
    accounts=[
        account(account_id, reports_bucket="b")
        for account_id in (HOME, SIBLING, THIRD_ACCOUNT)
    ],
    report_objects=[
        *(summary(str(days), ago(days=days)) for days in (8, 16, 31)),
        summary("other", ago(days=8) - ONE_MICROSECOND, account_id=SIBLING),
    ],
)
case(
    "audit_changes_since_last_report",
    "service_namespace old_status new_status change_kind",
    [
        ("s3", "USED", "UNUSED", "CHANGED"),
        ("kms", "UNUSED", None, "REMOVED"),
        ("ec2", None, "USED", "ADDED"),
    ],
    access_reports=[
        make_access_response(
            "role/app", {"s3": ago(days=91), "ec2": ago(days=1), "sqs": None}
        )
    ],
    report_objects=[
        report("old", "full-report", ago(days=14), role_details=[entity(used=["ec2"])]),
        report(
            "baseline",
            "full-report",
            ago(days=7),
            role_details=[
                entity(used=["s3"], unused=["s3", "kms"], never_accessed=["sqs"])
            ],
        ),
        report("now", "full-report", AUDIT_TIME, role_details=[entity(used=["ec2"])]),
    ],
)
DETAILS = {
    "role_details": [
        entity(unused=["s3", "s3"], never_accessed=["kms"]),
        entity(used=["s3"]),
        None,
    ]
}
COUNTERS = {
    "total_roles_audited": 3,
    "total_users_audited": 0,
    "roles_with_unused_permissions": 1,
}
COUNTERS |= {"users_with_unused_permissions": 0, "total_unused_service_permissions": 3}
case(
    "verify_report_archive",
    "total_roles_audited total_unused_service_permissions differing_fields verdict",
    [
        (3, 3, [], "CONSISTENT"),
        (3, 3, ["generated_at", "total_users_audited"], "MISMATCH"),
        (0, 0, [], "NO_SUMMARY"),
    ],
    report_objects=[
        *(
            report(stamp, "full-report", ago(days=1), **DETAILS)
            for stamp in ("sound", "altered")
        ),
        report("sound", "summary", ago(days=1), summary=COUNTERS),
        report(
            "altered",
            "summary",
            ago(days=1) + ONE_MICROSECOND,
            summary={**COUNTERS, "total_users_audited": None},
        ),
        report("alone", "full-report", ago(days=1)),
    ],
)

case(
    "trail_silences",
    "silent_from silent_hours still_silent",
    [(ago(days=23), 168, False), (ago(days=16) + ONE_MICROSECOND, 383, True)],
    accounts=[account(threshold_days=30)],
    activity_log=[
        event(ago(days=40)),
        event(ago(days=23)),
        event(ago(days=16) + ONE_MICROSECOND),
        event(ago(days=-1)),
    ],
)
case(
    "log_delivery_lag",
    "late_calls longest_lag_minutes last_delivery",
    [(1, 60, AUDIT_TIME + ONE_MICROSECOND)],
    activity_log=[
        event(ago(hours=1), delivered_at=time)
        for time in (AUDIT_TIME, AUDIT_TIME + ONE_MICROSECOND)
    ]
    * 2,
)
case(
    "manifest_chain_breaks",
    "file_path link_state successors",
    [
        ("a", "START", 2),
        ("b", "INTACT", 0),
        ("c", "HASH_MISMATCH", 0),
        ("e", "PREDECESSOR_MISSING", 0),
    ],
    log_manifest=[
        {
            "file_path": path,
            "sha256": path * 2,
            "previous_path": previous,
            "previous_sha256": digest,
        }
        for path, previous, digest in [
            ("a", None, None),
            *[("b", "a", "AA")] * 2,
            ("c", "a", "00"),
            ("e", "d", "dd"),
        ]
    ],
)
case(
    "revocation_candidates",
    "service_namespace reported_at logged_at silent_hours",
    [
        ("idle", ago(days=10) - ONE_MICROSECOND, ago(days=20), 240),
        ("never", None, None, 240),
    ],
    accounts=[account(threshold_days=10)],
    access_reports=[
        make_access_response(
            "role/app",
            {
                "idle": ago(days=10) - ONE_MICROSECOND,
                "never": None,
                "s3": None,
                "kms": ago(days=10),
            },
        )
    ],
    activity_log=[event(ago(days=10)), event(ago(days=20), service="idle")],
)
ASSUME_ROLE_FIELDS = {
    "service": "sts",
    "action_name": "AssumeRole",
    "resource_arn": APP,
}
case(
    "unused_role_trust",
    "source last_assumed_at status",
    [
        (KIM, ago(days=90) - ONE_MICROSECOND, "UNUSED"),
        (SIBLING, ago(days=90), "USED"),
        (OUTSIDER, None, "NEVER_ACCESSED"),
    ],
    policies=[
        policy(
            APP,
            {
                "Principal": {"AWS": [KIM, SIBLING, OUTSIDER]},
                "Action": "sts:AssumeRole",
            },
            kind="trust",
        )
    ],
    activity_log=[
        event(ago(days=90) - ONE_MICROSECOND, "user/kim", **ASSUME_ROLE_FIELDS),
        event(ago(days=90), entity_arn=arn("role/any", SIBLING), **ASSUME_ROLE_FIELDS),
        event(
            ago(days=1),
            entity_arn=arn("role/any", OUTSIDER),
            error_code="AccessDenied",
            **ASSUME_ROLE_FIELDS,
        ),
    ],
)
case(
    "revocation_backtest",
    "granted_count revoked_count refused_calls first_refused_at needed_actions",
    [(4, 3, 2, ago(days=90) + ONE_MICROSECOND, ["s3:Late", "s3:Stale"])],
    service_catalog=catalog(s3=["Kept", "Stale", "Late", "Idle"], kms=["Ungranted"]),
    policies=[policy(APP, {"Action": "s3:*"})],
    activity_log=[
        event(ago(days=180), action_name="Kept"),
        event(ago(days=180) - ONE_MICROSECOND, action_name="Stale"),
        event(
            ago(days=91),
            action_name="Late",
            delivered_at=ago(days=90) + ONE_MICROSECOND,
        ),
        event(ago(days=5), action_name="Kept"),
        *[event(AUDIT_TIME, action_name="Stale")] * 2,
        event(ago(days=90) + ONE_MICROSECOND, action_name="Late"),
        event(ago(days=5), action_name="Idle", error_code="AccessDenied"),
        event(ago(days=5), service="kms", action_name="Ungranted"),
    ],
)
case(
    "identity_reconciliation",
    "entity_arn verdict",
    [
        (APP, "CONSISTENT"),
        (arn("role/new"), "NOT_RECORDED"),
        (arn("role/stale"), "LISTED_AFTER_DELETION"),
        (arn("role/ghost"), "USED_AFTER_DELETION"),
        (arn("role/gone"), "DELETED"),
        (KIM, "NOT_LISTED"),
    ],
    role_pages=[make_listing_page("role", "app", "new", "stale")],
    config_items=[
        config_item("Role", APP, {}),
        *(
            config_item("Role", arn(f"role/{name}"), None)
            for name in ("stale", "ghost", "gone")
        ),
    ],
    activity_log=[
        event(ago(days=1) + ONE_MICROSECOND, "role/ghost"),
        event(ago(days=1), "role/gone"),
        event(ago(days=1), "user/kim"),
        event(ago(days=1), entity_arn=arn("role/visitor", OUTSIDER)),
    ],
)
ACCESS_LEVELS = [
    {"action_name": "GetObject", "access_level": "Read"},
    {"action_name": "Put", "access_level": "Write"},
]
case(
    "resource_access_review",
    "resource_arn access_level entitled active",
    [
        *[(bucket("logs-1"), "Read", 2, 1), (bucket("logs-1"), "Write", 1, 0)],
        *[(bucket("Logs-2"), "Read", 2, 0), (bucket("Logs-2"), "Write", 0, 0)],
        *[(bucket("secret"), "Read", 0, 0), (bucket("secret"), "Write", 0, 0)],
    ],
    service_catalog=[
        {"service_namespace": "s3", "service_name": "S3", "actions": ACCESS_LEVELS}
    ],
    user_pages=[make_listing_page("user", "kim")],
    config_items=[
        config_item("User", KIM, {"groups": [TEAM]}),
        *(
            config_item("Bucket", bucket(name), {})
            for name in ("logs-1", "Logs-2", "secret")
        ),
    ],
    policies=[
        policy(
            APP,
            {"Action": "s3:get*", "Resource": "*"},
            {"Action": "s3:Put", "Resource": bucket("logs-?")},
            {"Effect": "Deny", "Action": "*", "Resource": bucket("secret")},
            {
                "Effect": "Deny",
                "Action": "*",
                "Resource": "*",
                "Condition": WITHOUT_TLS,
            },
        ),
        policy(TEAM, {"NotAction": "s3:Put", "NotResource": "*secret"}),
    ],
    activity_log=[
        event(ago(days=90), resource_arn=bucket("logs-1")),
        event(
            ago(days=90) - ONE_MICROSECOND, "user/kim", resource_arn=bucket("logs-1")
        ),
        event(ago(days=1), resource_arn=bucket("secret")),
    ],
)
PARTNER_ROLE = arn("role/partner", OUTSIDER)
case(
    "exposure_denials",
    "principal deny_statement_no condition_state",
    [
        *[
            (PARTNER_ROLE, 1, "HOLDS"),
            ("*", 2, "HOLDS"),
            (PARTNER_ROLE, 3, "UNKNOWN"),
            ("*", 3, "FAILS"),
        ],
        *[(PARTNER_ROLE, 4, "FAILS"), ("*", 4, "FAILS")],
    ],
    policies=[policy("shared", DENY_ALL, kind="resource", policy_id=-1)],
    perimeter_policies=[
        policy(
            "shared",
            {"Principal": {"AWS": ["*", PARTNER_ROLE]}},
            {**DENY_ALL, "Principal": {"AWS": arn("root", OUTSIDER)}},
            {"Effect": "Deny", "NotPrincipal": {"AWS": OUTSIDER}},
            {
                **DENY_ALL,
                "Condition": {
                    "StringEquals": {"aws:PrincipalAccount": OUTSIDER, "tag": "x"}
                },
            },
            {**DENY_ALL, "Condition": WITHOUT_TLS},
            kind="resource",
            policy_id=-1,
        )
    ],
)


def share(bucket_name, *statements, **fields):
    full_statements = [
        {"Action": "s3:*", "Resource": "*", **statement} for statement in statements
    ]
    return policy(bucket(bucket_name), *full_statements, kind="resource", **fields)


def make_trust_policy(role_arn, *principals, account_id=HOME, **overrides):
    statement = {
        "Action": "sts:AssumeRole",
        "Principal": {"AWS": list(principals)},
        **overrides,
    }
    return policy(role_arn, statement, kind="trust", account_id=account_id)


def make_assume_role_event(
    days_ago, caller_arn, role_arn, access_key_id, issued_key_id, **fields
):
    keys = {"access_key_id": access_key_id, "issued_key_id": issued_key_id}
    return event(
        ago(days=days_ago),
        service="sts",
        entity_arn=caller_arn,
        resource_arn=role_arn,
        **keys,
        **fields,
    )


def make_account_security_item(days_ago, **settings):
    compliant_defaults = {
        "root_mfa_enabled": True,
        "root_access_key_count": 0,
        "password_policy": {},
    }
    return config_item(
        "AccountSecurity",
        HOME,
        compliant_defaults | settings,
        captured_at=ago(days=days_ago),
    )


def queue(item_seq, days_ago, settings, **fields):
    return config_item(
        "Queue",
        "q",
        settings,
        item_seq=item_seq,
        captured_at=ago(days=days_ago),
        **fields,
    )


def make_delivered_file(name, text, listed_days_ago=None, **overrides):
    path = f"AWSLogs/{HOME}/CloudTrail/{name}"
    manifest_fields = {
        "sha256": hashlib.sha256(text.encode()).hexdigest(),
        "listed_at": ago(days=listed_days_ago or 1),
        **overrides,
    }
    return {
        "file_path": path,
        "delivered_at": ago(days=1),
        "file_text": text,
        **manifest_fields,
    }


def make_event_log_json(service, event_time):
    return json.dumps(
        {"Records": [event(event_time.isoformat(), service=service, event_id=1)]}
    )


CUTOFF = ago(days=90)
A, B, C, D = (arn(f"role/{name}") for name in "abcd")
EXTERNAL_ROLE = arn("role/x", OUTSIDER)
PRINCIPAL_TAG_CONDITION = {"StringEquals": {"aws:PrincipalTag/team": "x"}}
THREE_PRINCIPAL_TABLES = {
    "accounts": [
        account(),
        account(SIBLING, environment="test", threshold_days=30),
        account(THIRD_ACCOUNT),
    ],
    "role_pages": [
        make_listing_page("role", "app"),
        make_listing_page("role", "job", account_id=SIBLING),
    ],
    "user_pages": [make_listing_page("user", "kim")],
    "access_reports": [
        make_access_response(
            "role/app", {"s3": CUTOFF, "ec2": CUTOFF - ONE_MICROSECOND, "kms": None}
        ),
        make_access_response(
            "user/kim", {"s3": ago(days=83), "ec2": ago(days=83) - ONE_MICROSECOND}
        ),
        make_access_response("role/job", {"s3": ago(days=60)}, SIBLING),
    ],
}

case(
    "audit_rollup",
    "environment entity_type account_count principal_count granted unused_permissions distinct_unused_services",
    [
        ("production", "Role", 1, 1, 3, 2, 2),
        ("production", "User", 1, 1, 2, 0, 0),
        ("test", "Role", 1, 1, 1, 1, 1),
        ("production", "ALL", 1, 2, 5, 2, 2),
        ("test", "ALL", 1, 1, 1, 1, 1),
        ("ALL", "Role", 2, 2, 4, 3, 3),
        ("ALL", "User", 1, 1, 2, 0, 0),
        ("ALL", "ALL", 2, 3, 6, 3, 3),
    ],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "threshold_sensitivity",
    "account_id threshold_days users_with_unused_permissions total_unused_service_permissions",
    [
        *[
            (HOME, 30, 1, 5),
            (HOME, 60, 1, 5),
            (HOME, 90, 0, 2),
            (HOME, 180, 0, 1),
            (HOME, 365, 0, 1),
        ],
        *[(SIBLING, 30, 0, 1), *((SIBLING, days, 0, 0) for days in (60, 90, 180, 365))],
        *[(THIRD_ACCOUNT, days, 0, 0) for days in (30, 60, 90, 180, 365)],
    ],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "unused_by_service",
    "service_namespace granted used unused never_accessed affected_accounts last_authenticated",
    [
        ("s3", 3, 2, 1, 0, 1, ago(days=60)),
        ("ec2", 2, 1, 1, 0, 1, ago(days=83) - ONE_MICROSECOND),
        ("kms", 1, 0, 0, 1, 1, None),
    ],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "grants_turning_unused",
    "entity_arn service_namespace used_until becomes_dormant",
    [
        (APP, "s3", AUDIT_TIME, True),
        (KIM, "ec2", ago(days=-7) - ONE_MICROSECOND, False),
    ],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "report_log_reconciliation",
    "entity_arn service_namespace logged_at verdict",
    [
        (APP, "s3", CUTOFF - ONE_MICROSECOND, "USED_IN_REPORT_ONLY"),
        (APP, "ec2", CUTOFF, "USED_IN_LOG_ONLY"),
        (KIM, "ec2", None, "USED_IN_REPORT_ONLY"),
    ],
    activity_log=[
        event(CUTOFF - ONE_MICROSECOND),
        event(CUTOFF, service="ec2", error_code="AccessDenied"),
        event(AUDIT_TIME + ONE_MICROSECOND, service="kms"),
        event(AUDIT_TIME, "user/kim"),
    ],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "account_posture_scorecard",
    "account_id unused_permissions failed_rules public_resources shared_resources damaged_log_files attention_rank",
    [
        (HOME, 2, 1, 0, 1, 1, 2),
        (SIBLING, 1, 0, 0, 0, 0, 3),
        (THIRD_ACCOUNT, 0, 0, 1, 0, 0, 1),
    ],
    config_items=[make_account_security_item(1, root_mfa_enabled=False)],
    policies=[
        share("a", {"Principal": {"AWS": OUTSIDER}}),
        share("b", {"Principal": "*"}, account_id=THIRD_ACCOUNT),
    ],
    log_manifest=[make_delivered_file("gone", "")],
    log_files=[make_delivered_file("unlisted", "")],
    **THREE_PRINCIPAL_TABLES,
)
case(
    "dormant_principals",
    "entity_name total_services_granted idle_days",
    [("old", 2, 90), ("undated", 1, None)],
    role_pages=[
        {
            **make_listing_page("role"),
            "role_list": [
                {"role_name": name, "arn": arn(f"role/{name}"), "create_date": created}
                for name, created in {
                    "old": CUTOFF - ONE_MICROSECOND,
                    "new": CUTOFF,
                    "undated": None,
                    "busy": None,
                }.items()
            ],
        }
    ],
    access_reports=[
        make_access_response(
            "role/old", {"s3": ago(days=91) + ONE_MICROSECOND, "ec2": None}
        ),
        *(
            make_access_response(f"role/{name}", {"s3": None})
            for name in ("new", "undated")
        ),
        make_access_response("role/busy", {"s3": CUTOFF, "ec2": None}),
    ],
)
case(
    "export_quality_report",
    "registered repeated_pages rejected_entries relisted_entries missing_responses orphan_responses failed_jobs",
    [(True, 2, 1, 1, 1, 0, 0), (False, 0, 0, 0, 0, 1, 1)],
    role_pages=[
        *[make_listing_page("role", "app", "silent", None)] * 2,
        make_listing_page("role", "app", page_no=1),
        make_listing_page("role", "linked", page_no=2, path="/aws-service-role/"),
    ],
    access_reports=[
        *[make_access_response("role/app", {})] * 2,
        make_access_response("role/x", {}, OUTSIDER, job_status="FAILED"),
    ],
)
case(
    "risky_policy_statements",
    "statement_no risk evidence",
    [
        (0, "FULL_ADMIN", ["*"]),
        (0, "CHANGES_PERMISSIONS", ["*"]),
        (1, "SERVICE_WILDCARD", ["IAM:*"]),
        (1, "UNKNOWN_ACTION", [" iam:Grant", "iam:Grant?"]),
        (2, "UNSUPPORTED", []),
    ],
    service_catalog=[
        {
            **catalog(iam=[])[0],
            "actions": [{"action_name": "Grant", "access_level": "Permissions"}],
        }
    ],
    policies=[
        policy(
            APP,
            {"Action": "*", "Resource": "*", "Condition": PRINCIPAL_TAG_CONDITION},
            {
                "Action": ["IAM:*", "iam:Grant?", " iam:Grant", "iam:gr?nt"],
                "Resource": "one",
            },
            {"NotAction": "iam:Grant", "Resource": "*"},
            {"Effect": "Deny", "Action": "*", "Resource": "*"},
        )
    ],
)
case(
    "duplicate_policies",
    "policy_id group_id group_size account_count",
    [(-2, -2, 2, 2), (-1, -2, 2, 2)],
    policies=[
        policy(A, {"Action": ["s3:Get", "s3:Put"], "Resource": "r"}, policy_id=-1),
        policy(
            B,
            *({"Action": action, "Resource": "r"} for action in ("S3:PUT", "s3:get")),
            policy_id=-2,
            account_id=THIRD_ACCOUNT,
        ),
        policy(C, {"Action": ["s3:Get", "s3:Put"], "Resource": "R"}),
        policy(
            D,
            {
                "Action": ["s3:Get", "s3:Put"],
                "Resource": "r",
                "Condition": PRINCIPAL_TAG_CONDITION,
            },
        ),
        *(policy(owner, {"Action": "s3:Get"}) for owner in (A, B)),
    ],
)
GROUP_MEMBERSHIP_TABLES = {
    "user_pages": [make_listing_page("user", "kim")],
    "service_catalog": catalog(s3=["Get"], ec2=["Run"], kms=["Sign"]),
    "config_items": [config_item("User", KIM, {"groups": [TEAM, TEAM]})],
    "policies": [
        policy(TEAM, {"Action": ["s3:Get", "ec2:*"]}),
        policy(KIM, {"Action": "s3:*"}, {"NotAction": "x"}),
    ],
    "activity_log": [
        event(CUTOFF, "user/kim"),
        event(CUTOFF - ONE_MICROSECOND, "user/kim", "ec2"),
        *[event(AUDIT_TIME, "user/kim", "kms")] * 2,
        event(AUDIT_TIME + ONE_MICROSECOND, "user/kim", "kms"),
        event(CUTOFF, service="kms", error_code="AccessDenied"),
        event(CUTOFF),
    ],
}
case(
    "group_inherited_services",
    "service_namespace via_groups also_direct status",
    [("s3", [TEAM], True, "USED"), ("ec2", [TEAM], False, "UNUSED")],
    **GROUP_MEMBERSHIP_TABLES,
)
case(
    "activity_without_grant",
    "entity_arn service_namespace calls last_call has_unsupported_policy",
    [(KIM, "kms", 1, AUDIT_TIME, True), (APP, "s3", 1, CUTOFF, False)],
    **GROUP_MEMBERSHIP_TABLES,
)
case(
    "unused_external_access",
    "resource_arn calls status",
    [
        (bucket("a"), 1, "USED"),
        (bucket("b"), 1, "UNUSED"),
        (bucket("c"), 0, "NEVER_ACCESSED"),
    ],
    policies=[
        share(name, {"Principal": {"AWS": [OUTSIDER, EXTERNAL_ROLE, "*"]}})
        for name in "abc"
    ],
    activity_log=[
        *[event(CUTOFF, entity_arn=arn("user/y", OUTSIDER), resource_arn=bucket("a"))]
        * 2,
        event(
            CUTOFF - ONE_MICROSECOND, entity_arn=EXTERNAL_ROLE, resource_arn=bucket("b")
        ),
        event(
            CUTOFF,
            entity_arn=EXTERNAL_ROLE,
            resource_arn=bucket("c"),
            error_code="AccessDenied",
        ),
        event(CUTOFF, resource_arn=bucket("c")),
    ],
)
case(
    "access_key_usage",
    "key_id calls last_service status",
    [
        ("busy", 2, "ec2", "USED"),
        ("idle", 1, "s3", "UNUSED"),
        ("new", 0, None, "NEVER_ACCESSED"),
    ],
    config_items=[
        config_item("AccessKey", key, {"active": key != "off"})
        for key in ("busy", "idle", "new", "off")
    ],
    activity_log=[
        *[event(CUTOFF, access_key_id="busy")] * 2,
        event(
            CUTOFF,
            service="ec2",
            access_key_id="busy",
            account_id=OUTSIDER,
            error_code="AccessDenied",
        ),
        event(CUTOFF - ONE_MICROSECOND, access_key_id="idle"),
        event(AUDIT_TIME + ONE_MICROSECOND, access_key_id="new"),
    ],
)
case(
    "retired_key_activity",
    "event_time succeeded key_state state_captured_at",
    [
        (ago(days=8), True, "INACTIVE", ago(days=8)),
        (ago(days=-1), False, "DELETED", ago(days=4)),
    ],
    config_items=[
        config_item("AccessKey", "key", settings, captured_at=ago(days=days))
        for days, settings in {
            8: {"active": False},
            6: {"active": True},
            4: None,
        }.items()
    ],
    activity_log=[
        *(
            event(time, access_key_id="key")
            for time in (ago(days=8) - ONE_MICROSECOND, ago(days=8), ago(days=6))
        ),
        *[event(ago(days=-1), access_key_id="key", error_code="AccessDenied")] * 2,
    ],
)
case(
    "root_activity",
    "calls calls_mfa_off calls_mfa_unknown active_days last_call",
    [(4, 1, 2, 3, ago(days=4))],
    config_items=[
        make_account_security_item(8, root_mfa_enabled=False),
        make_account_security_item(6),
        make_account_security_item(4, root_mfa_enabled="false"),
    ],
    activity_log=[
        *[
            event(time, "root")
            for time in (
                ago(days=8) - ONE_MICROSECOND,
                ago(days=8),
                ago(days=6),
                ago(days=4),
            )
        ]
        * 2,
        *(
            event(ago(days=1), entity_arn=caller)
            for caller in (arn("root", OUTSIDER), arn("user/root"))
        ),
    ],
)
case(
    "cross_account_activity",
    "account_id caller_account caller_registered calls denied_calls callers resources",
    [(HOME, OUTSIDER, False, 2, 1, 2, 1), (OUTSIDER, HOME, True, 1, 0, 1, 0)],
    activity_log=[
        *[
            event(
                CUTOFF,
                entity_arn=EXTERNAL_ROLE,
                resource_arn="r",
                error_code="AccessDenied",
            )
        ]
        * 2,
        event(ago(days=-1), entity_arn=arn("root", OUTSIDER), error_code="Throttled"),
        event(CUTOFF, account_id=OUTSIDER),
        *(
            event(CUTOFF, entity_arn=caller)
            for caller in (APP, None, arn("root", "12"))
        ),
    ],
)
QUEUE_HISTORY = [
    *[queue(5, 9, {"size": 1, "tags": {"a": 1, "b": 2}, "note": None})] * 2,
    queue(1, 8, {"size": 1, "tags": {"a": 1, "b": 2}, "note": None}),
    queue(2, 8, {"tags": {"b": 2, "a": 1.0}, "size": "1", "note": "x"}),
    queue(3, 7, {"size": "1", "note": "x"}),
    queue(4, 6, None),
    queue(6, 5, {"size": "1", "note": "x"}),
]
case(
    "config_drift",
    "item_seq setting change_kind new_json",
    [
        (2, "size", "CHANGED", '"1"'),
        (2, "note", "ADDED", '"x"'),
        (3, "tags", "REMOVED", None),
    ],
    config_items=QUEUE_HISTORY,
)
case(
    "config_history_intervals",
    "first_item_seq valid_from valid_to item_count",
    [
        (5, ago(days=9), ago(days=8), 2),
        (2, ago(days=8), ago(days=7), 1),
        (3, ago(days=7), ago(days=6), 1),
        (6, ago(days=5), None, 1),
    ],
    config_items=QUEUE_HISTORY,
)
case(
    "config_change_attribution",
    "item_seq event_id",
    [(1, -1), (2, None), (3, -4)],
    service_catalog=catalog(s3=["GetObject"]),
    config_items=[queue(1, 9, {}), queue(2, 8, {}), queue(3, 7, None)],
    activity_log=[
        event(ago(days=9, minutes=15), resource_arn="q", event_id=-1),
        event(ago(days=9), resource_arn="q", error_code="AccessDenied"),
        *(
            event(time, resource_arn="q")
            for time in (
                ago(days=8, minutes=15) - ONE_MICROSECOND,
                ago(days=8) + ONE_MICROSECOND,
            )
        ),
        event(ago(days=8), resource_arn="q", action_name="Unknown"),
        *(
            event(ago(days=7), resource_arn="q", event_id=event_id)
            for event_id in (-5, -4)
        ),
    ],
)
case(
    "noncompliance_episodes",
    "rule_name started_at ended_at duration_seconds",
    [
        ("root-account-mfa-enabled", ago(days=9), ago(days=7), 172_800),
        ("iam-root-access-key-check", ago(days=8), ago(days=7), 86_400),
        ("root-account-mfa-enabled", ago(days=1), None, 86_400),
    ],
    config_items=[
        make_account_security_item(9, root_mfa_enabled=False),
        make_account_security_item(8, root_mfa_enabled=False, root_access_key_count=1),
        {**make_account_security_item(7), "config_text": "{"},
        make_account_security_item(1, root_mfa_enabled=False),
        make_account_security_item(-1),
    ],
)
case(
    "role_trust_edges",
    "source source_kind source_account always_conditional",
    [
        ("*", "PUBLIC", None, True),
        (OUTSIDER, "ACCOUNT", OUTSIDER, False),
        (arn("root"), "ACCOUNT", HOME, False),
        (A, "ENTITY", HOME, False),
    ],
    policies=[
        make_trust_policy(A, "*", OUTSIDER, Condition=PRINCIPAL_TAG_CONDITION),
        make_trust_policy(A, OUTSIDER, arn("root"), A, Action="STS:*"),
        make_trust_policy(A, B, Effect="Deny"),
        make_trust_policy(A, C, Action="sts:TagSession"),
    ],
)
case(
    "hops_to_admin",
    "entity_arn hops nearest_admin next_arn",
    [(C, 0, C, None), (D, 0, D, None), (A, 1, D, D), (B, 1, C, C), (KIM, 2, C, A)],
    policies=[
        *(
            policy(role, {"Action": action, "Resource": "*"})
            for role, action in ((C, "*"), (D, "IAM:*"))
        ),
        policy(
            APP, {"Action": "*", "Resource": "*", "Condition": PRINCIPAL_TAG_CONDITION}
        ),
        *(
            make_trust_policy(A, KIM, D),
            make_trust_policy(B, KIM),
            make_trust_policy(C, B, "*"),
            make_trust_policy(D, A),
            make_trust_policy(APP, KIM),
        ),
    ],
)
case(
    "external_role_reach",
    "outsider role_arn hops without_condition",
    [
        (OUTSIDER, A, 1, True),
        (OUTSIDER, B, 1, True),
        ("*", C, 1, False),
        ("*", D, 2, False),
    ],
    policies=[
        *(
            make_trust_policy(A, EXTERNAL_ROLE, B),
            make_trust_policy(B, A),
            make_trust_policy(B, OUTSIDER, Condition=PRINCIPAL_TAG_CONDITION),
        ),
        *(
            make_trust_policy(C, "*", Condition=PRINCIPAL_TAG_CONDITION),
            make_trust_policy(D, C, HOME),
            make_trust_policy(EXTERNAL_ROLE, "*", account_id=OUTSIDER),
        ),
    ],
)
case(
    "account_trust_groups",
    "account_id group_id group_size linked_accounts",
    [
        (HOME, HOME, 3, 1),
        (SIBLING, HOME, 3, 1),
        (THIRD_ACCOUNT, HOME, 3, 2),
        ("0" * 12, "0" * 12, 1, 0),
    ],
    accounts=[
        account(account_id) for account_id in (HOME, SIBLING, THIRD_ACCOUNT, "0" * 12)
    ],
    policies=[
        make_trust_policy(
            arn("role/hub", THIRD_ACCOUNT), KIM, SIBLING, account_id=THIRD_ACCOUNT
        ),
        make_trust_policy(A, THIRD_ACCOUNT, OUTSIDER, HOME),
        make_trust_policy(
            arn("role/lone", "0" * 12), OUTSIDER, "*", account_id="0" * 12
        ),
    ],
)
SESSIONS = [
    make_assume_role_event(200, KIM, A, "long-lived", "k1"),
    make_assume_role_event(201, APP, A, None, "k1", error_code="AccessDenied"),
    make_assume_role_event(199, APP, C, None, "k1"),
    make_assume_role_event(300, A, B, "k1", "k2"),
    make_assume_role_event(9, APP, A, "k4", "k3"),
    make_assume_role_event(9, A, B, "k3", "k4"),
    *[
        event(
            CUTOFF,
            entity_arn=B,
            access_key_id="k2",
            error_code="AccessDenied",
            account_id=OUTSIDER,
        )
    ]
    * 2,
    event(CUTOFF - ONE_MICROSECOND, entity_arn=B, service="ec2", access_key_id="k4"),
    event(AUDIT_TIME, entity_arn=A, service="ec2", access_key_id="k1"),
    event(AUDIT_TIME, entity_arn=A, access_key_id="never issued"),
]
case(
    "session_origins",
    "issued_key_id role_arn origin_arn origin_key_id hops calls",
    [
        ("k1", A, KIM, "long-lived", 1, 2),
        ("k2", B, KIM, "long-lived", 2, 1),
        ("k3", A, None, None, None, 1),
        ("k4", B, None, None, None, 2),
    ],
    activity_log=SESSIONS,
)
case(
    "assumed_access_audit",
    "entity_arn service_namespace role_count nearest_role hops status",
    [
        (KIM, "s3", 2, A, 1, "USED"),
        (KIM, "ec2", 1, B, 2, "NEVER_ACCESSED"),
        (APP, "s3", 2, A, 1, "NEVER_ACCESSED"),
        (APP, "ec2", 1, B, 1, "UNUSED"),
    ],
    user_pages=[make_listing_page("user", "kim")],
    service_catalog=catalog(s3=["Get"], ec2=["Run"]),
    policies=[
        make_trust_policy(A, KIM, APP),
        make_trust_policy(B, A, APP),
        policy(A, {"Action": "s3:*"}),
        policy(B, {"Action": "*"}),
    ],
    activity_log=SESSIONS,
)
SIGNED_FILES = [
    make_delivered_file("a", make_event_log_json("s3", CUTOFF)),
    make_delivered_file("b", make_event_log_json("ec2", CUTOFF)),
]
case(
    "log_tamper_impact",
    "account_id service_namespace verified_at suspect_at lost_files evidence",
    [
        (HOME, "s3", CUTOFF, None, 2, "VERIFIED_USE"),
        (HOME, "ec2", CUTOFF - ONE_MICROSECOND, CUTOFF, 2, "SUSPECT_USE"),
        (HOME, "kms", None, CUTOFF - ONE_MICROSECOND, 2, "IDLE_WITH_GAPS"),
        (SIBLING, "s3", None, None, 0, "IDLE"),
    ],
    accounts=[account(), account(SIBLING)],
    role_pages=[
        make_listing_page("role", "app"),
        make_listing_page("role", "job", account_id=SIBLING),
    ],
    service_catalog=catalog(s3=["Get"], ec2=["Run"], kms=["Sign"]),
    policies=[
        policy(APP, {"Action": "*"}),
        policy(arn("role/job", SIBLING), {"Action": "s3:*"}, account_id=SIBLING),
    ],
    activity_log=[event(CUTOFF - ONE_MICROSECOND, service="ec2")],
    log_files=[
        *SIGNED_FILES,
        make_delivered_file(
            "unlisted", make_event_log_json("kms", CUTOFF - ONE_MICROSECOND)
        ),
    ],
    log_manifest=[
        *SIGNED_FILES,
        make_delivered_file(
            "gone",
            "",
            90,
            previous_path=SIGNED_FILES[1]["file_path"],
            previous_sha256="0",
        ),
        make_delivered_file("long gone", "", 91),
    ],
)
OFFICE_IP_RANGES = {"aws:SourceIp": ["192.0.2.0/25", "2001:db8::/32"]}
case(
    "denied_call_diagnosis",
    "event_id cause policy_id statement_no",
    [
        (0, "UNEXPLAINED", -3, 0),
        (1, "EXPLICIT_DENY", -2, 0),
        (2, "POSSIBLE_DENY", -2, 0),
        (3, "NO_ALLOW", None, None),
        (4, "CONDITIONAL_ALLOW", -1, 1),
        (5, "NO_CALLER", None, None),
    ],
    config_items=[config_item("User", KIM, {"groups": [TEAM]})],
    policies=[
        policy(TEAM, {"Action": "S3:get*", "Resource": "*"}, policy_id=-3),
        policy(
            KIM,
            {
                "Effect": "Deny",
                "Action": "*",
                "Condition": {"NotIpAddress": OFFICE_IP_RANGES},
            },
            policy_id=-2,
        ),
    ],
    perimeter_policies=[
        share(
            "a",
            {"NotPrincipal": {"AWS": HOME}},
            {"Principal": {"AWS": HOME}, "Condition": PRINCIPAL_TAG_CONDITION},
            policy_id=-1,
        )
    ],
    activity_log=[
        event(
            CUTOFF, "user/kim", event_id=event_id, error_code="AccessDenied", **fields
        )
        for event_id, fields in enumerate(
            [
                {"source_ip": "192.0.2.127"},
                {"source_ip": "192.0.2.128"},
                {"source_ip": None},
                {"source_ip": None, "action_name": "Put"},
                {
                    "source_ip": "2001:DB8::1",
                    "action_name": "Put",
                    "resource_arn": bucket("a"),
                },
                {"entity_arn": None},
            ]
        )
    ],
)
DENY_ALL = {"Effect": "Deny", "Principal": "*"}
PERIMETER_TABLES = {
    "service_catalog": catalog(s3=["Get", "Put"]),
    "config_items": [
        config_item(
            "Bucket",
            bucket("a"),
            {"public_access_block": {"restrict_public_buckets": True}},
        )
    ],
    "policies": [
        share("a", {"Principal": "*"}),
        share(
            "b",
            {
                "Principal": "*",
                "Condition": {"StringEquals": {"aws:SourceAccount": HOME}},
            },
        ),
        *(share(name, {"Principal": {"AWS": EXTERNAL_ROLE}}) for name in "cdef"),
    ],
    "perimeter_policies": [
        share("c", {"Effect": "Deny", "Principal": {"AWS": OUTSIDER}}),
        share(
            "d",
            {**DENY_ALL, "Action": "s3:P*"},
            {**DENY_ALL, "Condition": {"Bool": {"aws:SecureTransport": "no"}}},
        ),
        share("e", {**DENY_ALL, "Condition": {"NotIpAddress": OFFICE_IP_RANGES}}),
        share("f", {**DENY_ALL, "Resource": bucket("f/private/*")}),
    ],
}
case(
    "condition_aware_exposure",
    "resource_arn verdict open_actions",
    [
        (bucket("a"), "BLOCKED", []),
        (bucket("b"), "INEFFECTIVE", []),
        (bucket("c"), "DENIED", []),
        (bucket("d"), "REACHABLE", ["Get"]),
        (bucket("e"), "CONDITIONAL", ["Get", "Put"]),
        (bucket("f"), "REACHABLE", ["Get", "Put"]),
    ],
    **PERIMETER_TABLES,
)
case(
    "perimeter_exposure",
    "resource_arn verdict guards effective_actions",
    [
        (bucket("a"), "BLOCKED", [], []),
        (bucket("b"), "CONDITION_EXCLUDES", ["ACCOUNT"], []),
        (bucket("c"), "DENIED", [], []),
        (bucket("d"), "OPEN", [], ["s3:*"]),
        (bucket("e"), "GUARDED", ["NETWORK"], ["s3:*"]),
        (bucket("f"), "OPEN", [], ["s3:*"]),
    ],
    **PERIMETER_TABLES,
)
case(
    "guarded_exposure",
    "verdict",
    [("BLOCKED",), ("CONDITION_EXCLUDES",), *[("OPEN",)] * 4],
    **PERIMETER_TABLES,
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, side_by_side):
    base_dir = tmp_path_factory.mktemp("cases")

    def run_case(query):
        columns, _, tables = CASES[query]
        for table_name in SCHEMAS:
            deliver(base_dir / query, table_name, tables.get(table_name, []))
        return collect_sorted_rows(
            QUERIES[query](spark, str(base_dir / query)), *columns
        )

    return side_by_side(test_worked_case, run_case)


@pytest.mark.parametrize("query", CASES)
def test_worked_case(results, query):
    assert results[query].result() == sorted(CASES[query][1], key=str)

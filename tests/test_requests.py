"""Request-level policy evaluation tests against a pure Python reference. All addresses and policies are synthetic."""

import ipaddress
import json
import re
from collections import defaultdict
from itertools import product, starmap

import pytest
from pyspark.sql import functions as F

from grantscope.functions.addresses import is_in_cidr
from grantscope.operators.requests import TRUST_ACTIONS
from grantscope.queries import exposure, logs, sql
from tests.builders import collect_sorted_rows
from tests.compare import run_duckdb_query


def is_in_network(address, network):
    try:
        return ipaddress.ip_address(address) in ipaddress.ip_network(
            network, strict=False
        )
    except ValueError:
        return None


def test_is_in_cidr_matches_standard_library(spark):
    well_formed = "192.0.2.1 192.0.2.128 :: ::1 2001:DB8::a 2001:db8:0:0:0:0:0:a ::ffff:192.0.2.1 1:2:3:4:5:6:7::"
    malformed = "192.0.2 192.0.2.256 192.0.02.1 1::2::3 :1:2 1:2:3:4::5:6:7:8 12345:: 1.2.3.4::1 g::"
    ip_addresses = [*well_formed.split(), *malformed.split(), "", " 192.0.2.1"]
    prefix_lengths = [
        "",
        "/0",
        "/24",
        "/25",
        "/32",
        "/33",
        "/127",
        "/129",
        "/",
        "/x",
        "/8/8",
    ]
    pairs = list(
        product(
            [*ip_addresses, None],
            [*map("".join, product(ip_addresses, prefix_lengths)), None],
        )
    )
    df = spark.createDataFrame(pairs, "address string, network string")
    actual = df.select(is_in_cidr(F.col("address"), F.col("network"))).collect()
    assert [in_cidr for (in_cidr,) in actual] == [
        is_in_network(*pair) for pair in pairs
    ]


def rows(folder, query):
    return run_duckdb_query(folder, sql.expand(query)).to_pylist()


def parse_json_object(text):
    try:
        return value if isinstance(value := json.loads(text or ""), dict) else {}
    except ValueError:
        return {}


def members(value):
    return value if isinstance(value, dict) else {}


def listed(value):
    return value if isinstance(value, list) else [value]


def texts(value):
    return [text for text in listed(value) if isinstance(text, str)]


def extract_account_id(principal):
    return next(
        iter(
            re.findall(r"(?:\A(?=\d{12}\Z)|\A(?:[^:]*:){4})(\d{12})(?::|\Z)", principal)
        ),
        None,
    )


def principals(value):
    return (
        [("AWS", "*")]
        if value == "*"
        else [(kind, name) for kind in members(value) for name in texts(value[kind])]
    )


def statements_by_owner(folder):
    policies = rows(folder, "FROM policies") + rows(folder, "FROM perimeter_policies")
    owner_statements = defaultdict(list)
    for policy in {row["policy_id"]: row for row in policies}.values():
        statements = listed(parse_json_object(policy["policy_text"]).get("Statement"))
        if all(isinstance(statement, dict) for statement in statements):
            for index, statement in enumerate(statements):
                annotated = {
                    **statement,
                    "id": (policy["policy_id"], index),
                    "kind": policy["policy_kind"],
                }
                owner_statements[policy["account_id"], policy["owner_arn"]].append(
                    annotated
                )
    return owner_statements


def load_resource_settings(folder, resource_type):
    items = rows(
        folder,
        f"SELECT * FROM current_config_items WHERE resource_type = '{resource_type}'",
    )
    return defaultdict(
        dict,
        {
            (item["account_id"], item["resource_id"]): parse_json_object(
                item["config_text"]
            )
            for item in items
        },
    )


def has_not_principal(statement):
    return statement.get("NotPrincipal") == "*" or isinstance(
        statement.get("NotPrincipal"), dict
    )


def addresses(statement, caller):
    def matches_caller(kind, name):
        matches_account = (
            re.search(r"\A\d{12}\Z|:root\Z", name)
            and extract_account_id(name)
            and extract_account_id(name) == extract_account_id(caller)
        )
        return name == caller or (kind == "AWS" and (name == "*" or matches_account))

    included, excluded = (
        any(starmap(matches_caller, principals(statement.get(key))))
        for key in ("Principal", "NotPrincipal")
    )
    return included or (has_not_principal(statement) and not excluded)


def statement_applies(statement, action, resource):
    def matches_wildcard(pattern, text):
        return re.fullmatch(
            re.escape(pattern).replace(r"\*", ".*").replace(r"\?", "."), text, re.DOTALL
        )

    def matches_action(pattern):
        same_service = pattern.lower().startswith(action.lower().split(":")[0] + ":")
        return pattern == "*" or (
            same_service and matches_wildcard(pattern.lower(), action.lower())
        )

    def has_element(key):
        return isinstance(statement.get(key), str | list)

    def matches_element(key, predicate):
        matches_negated = has_element(f"Not{key}") and not any(
            map(predicate, texts(statement[f"Not{key}"]))
        )
        return any(map(predicate, texts(statement.get(key)))) or matches_negated

    all_resources = not has_element("Resource") and not has_element("NotResource")
    return matches_element("Action", matches_action) and (
        all_resources
        or matches_element(
            "Resource", lambda pattern: matches_wildcard(pattern, resource)
        )
    )


def evaluate_condition(statement, caller, *source_ip):
    """Return whether the statement's condition is satisfied, or None if it cannot be determined."""

    def evaluate_clause(operator, key, values):
        if operator in ("StringEquals", "StringNotEquals") and key in (
            "aws:PrincipalAccount",
            "aws:SourceAccount",
        ):
            return (extract_account_id(caller) in texts(values)) == (
                operator == "StringEquals"
            )
        if (operator, key) == ("Bool", "aws:SecureTransport"):
            return statement["Effect"] == "Allow"
        if (
            source_ip
            and operator in ("IpAddress", "NotIpAddress")
            and key == "aws:SourceIp"
        ):
            matches = [
                is_in_network(*source_ip, value) if isinstance(value, str) else None
                for value in listed(values)
            ]
            return (
                None
                if None in [*matches, is_in_network(*source_ip, "::")]
                else any(matches) == (operator == "IpAddress")
            )
        return None

    condition = members(statement.get("Condition"))
    outcomes = [
        evaluate_clause(operator, *clause)
        for operator in condition
        for clause in members(condition[operator]).items()
    ]
    return False if False in outcomes else None if None in outcomes else True


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_denied_call_diagnosis_matches_brute_force(spark, folder):
    owner_statements = statements_by_owner(folder)
    users = load_resource_settings(folder, "User")

    def diagnose_call(call):
        account_id = call["account_id"]
        caller = call["entity_arn"]
        resource = call["resource_arn"]
        if caller is None:
            return "NO_CALLER", None, None
        identities = [caller, *texts(users[account_id, caller].get("groups"))]
        candidates = [
            stmt
            for owner in identities
            for stmt in owner_statements[account_id, owner]
            if stmt["kind"] == "identity"
        ]
        candidates += [
            stmt
            for stmt in owner_statements[account_id, resource]
            if stmt["kind"] != "identity" and addresses(stmt, caller)
        ]
        ids_by_outcome = defaultdict(list)
        for stmt in candidates:
            if statement_applies(
                stmt,
                f"{call['service_namespace']}:{call['action_name']}",
                resource or "",
            ):
                ids_by_outcome[
                    stmt.get("Effect"),
                    evaluate_condition(stmt, caller, call["source_ip"]),
                ].append(stmt["id"])
        if not (
            ids_by_outcome["Deny", True]
            or ids_by_outcome["Allow", True]
            or ids_by_outcome["Allow", None]
        ):
            return "NO_ALLOW", None, None
        causes = ["EXPLICIT_DENY", "POSSIBLE_DENY", "UNEXPLAINED", "CONDITIONAL_ALLOW"]
        ranked_causes = zip(
            causes, product(["Deny", "Allow"], [True, None]), strict=True
        )
        return next(
            (cause, *min(ids_by_outcome[outcome]))
            for cause, outcome in ranked_causes
            if ids_by_outcome[outcome]
        )

    denied_calls = rows(
        folder, "SELECT DISTINCT * FROM activity_log WHERE error_code = 'AccessDenied'"
    )
    expected = [
        (call["event_id"], call["account_id"], call["entity_arn"], *diagnose_call(call))
        for call in denied_calls
    ]
    assert len({row[3] for row in expected}) > 2
    assert collect_sorted_rows(logs.denied_call_diagnosis(spark, folder)) == sorted(
        expected, key=str
    )


def test_condition_aware_exposure_matches_brute_force(spark, folder):
    owner_statements = statements_by_owner(folder)
    buckets = load_resource_settings(folder, "Bucket")
    registered_accounts = {row["account_id"] for row in rows(folder, "FROM accounts")}
    catalog = {
        row["service_namespace"]: row["actions"] or []
        for row in rows(folder, "FROM service_catalog")
    }

    def evaluate_exposure(account_id, resource, allow_stmt, external_principal):
        deny_stmts = [
            stmt
            for stmt in owner_statements[account_id, resource]
            if stmt.get("Effect") == "Deny" and addresses(stmt, external_principal)
        ]
        service = "sts" if allow_stmt["kind"] == "trust" else resource.split(":")[2]
        catalog_actions = [
            action["action_name"]
            for action in catalog.get(service, [])
            if action and action["action_name"]
        ]
        actions = [
            f"{service}:{name}"
            for name in (
                TRUST_ACTIONS if allow_stmt["kind"] == "trust" else catalog_actions
            )
        ]
        resource_fields = [
            stmt.get(key)
            for stmt in [allow_stmt, *deny_stmts]
            for key in ("Resource", "NotResource")
            if service == "s3"
        ]
        targets = {
            resource,
            *(
                path
                for field in resource_fields
                for path in texts(field)
                if path.startswith(f"{resource}/")
            ),
        }
        allowed_pairs = {
            pair
            for pair in product(actions, targets)
            if statement_applies(allow_stmt, *pair)
        }
        denied_pairs, possibly_denied_pairs = (
            {
                pair
                for stmt in deny_stmts
                if evaluate_condition(stmt, external_principal) is outcome
                for pair in allowed_pairs
                if statement_applies(stmt, *pair)
            }
            for outcome in (True, None)
        )
        public_access_block = members(
            buckets[account_id, resource].get("public_access_block")
        )
        if (
            external_principal == "*"
            and public_access_block.get("restrict_public_buckets") is True
        ):
            return "BLOCKED", []
        if (
            evaluate_condition(allow_stmt, external_principal) is False
            or not allowed_pairs
        ):
            return "INEFFECTIVE", []
        exposed_actions = sorted(
            {action.split(":")[1] for action, _ in allowed_pairs - denied_pairs}
        )
        reachable = (
            evaluate_condition(allow_stmt, external_principal)
            and allowed_pairs - denied_pairs - possibly_denied_pairs
        )
        return (
            "REACHABLE" if reachable else "CONDITIONAL" if exposed_actions else "DENIED"
        ), exposed_actions

    expected = [
        (
            *stmt["id"],
            kind,
            name,
            account_id,
            resource,
            name == "*",
            *evaluate_exposure(account_id, resource, stmt, name),
        )
        for (account_id, resource), statements in owner_statements.items()
        for stmt in statements
        if account_id in registered_accounts
        and stmt["kind"] != "identity"
        and stmt.get("Effect") == "Allow"
        for kind, name in set(
            principals("*" if has_not_principal(stmt) else stmt.get("Principal"))
        )
        if kind != "Service"
        and (name == "*" or extract_account_id(name) not in (None, account_id))
    ]
    assert len({row[7] for row in expected}) > 2
    assert collect_sorted_rows(
        exposure.condition_aware_exposure(spark, folder)
    ) == sorted(expected, key=str)

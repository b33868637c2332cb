"""Parse and evaluate statement ``Condition`` blocks to determine which callers can satisfy them.

Only clauses that are guaranteed to restrict callers are recognised. Anything else, such as an
``IfExists`` operator, a match-all value or a TLS requirement, is treated as satisfiable by any caller.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from grantscope.functions import json_values as js
from grantscope.functions.addresses import address_bits, is_in_cidr
from grantscope.functions.arns import principal_account
from grantscope.functions.times import timestamp_literal, parse_iso

ACCOUNT_GUARD = "ACCOUNT"

# Maps each guard kind to a regex for the lower-case condition keys that establish it.
GUARD_KEYS = {
    ACCOUNT_GUARD: "aws:(principalaccount|principalarn|sourceaccount|sourcearn|sourceowner)",
    "ORGANIZATION": "aws:(principal|source)org(id|paths)",
    "NETWORK": "aws:(sourceip|sourcevpc|sourcevpce)",
    "SHARED_SECRET": "sts:externalid",
    "FEDERATED_SUBJECT": ".*:sub",
}

HOLDS = "HOLDS"
FAILS = "FAILS"
UNKNOWN = "UNKNOWN"

_ACCOUNT_KEYS = ("aws:PrincipalAccount", "aws:SourceAccount")
_MATCH_OPERATOR_PATTERN = (
    r"^(ForAnyValue:)?((String|Arn)(Equals|EqualsIgnoreCase|Like)|IpAddress)$"
)
_NEGATED_OPERATOR_PATTERN = (
    r"^((String|Arn)Not(Equals|EqualsIgnoreCase|Like)|NotIpAddress)(IfExists)?$"
)
_MATCH_ALL_PATTERN = r"^([*?]*\*[*?]*|.*/0)$"


def clauses(condition_json: str) -> Column:
    """Parse a condition into an array of ``operator``, ``key``, string ``values`` and ``all_values`` (none dropped)."""

    def parse_operator_block(operator: Column) -> Column:
        def parse_clause(entry: Column) -> Column:
            key = entry["key"]
            values = js.strings_at(entry["value"])
            is_complete = (
                F.size(values) == F.size(js.one_or_many_at(entry["value"]))
            ).alias("all_values")
            return F.struct(
                operator["key"].alias("operator"),
                key.alias("key"),
                values.alias("values"),
                is_complete,
            )

        return F.transform(F.map_entries(js.map_at(operator["value"])), parse_clause)

    operators = F.map_entries(js.map_at(F.try_parse_json(condition_json)))
    return F.coalesce(
        F.flatten(F.array_compact(F.transform(operators, parse_operator_block))),
        F.array(),
    )


def requirements(clause_list: str) -> Column:
    """Return the guards a caller must satisfy for an ``Allow`` to apply, as an array of ``kind`` and ``accounts``."""
    return _extract_guards(clause_list, _MATCH_OPERATOR_PATTERN)


def exemptions(clause_list: str) -> Column:
    """Return the guards that exempt a caller from a ``Deny``, as an array of ``kind`` and ``accounts``."""
    return _extract_guards(clause_list, _NEGATED_OPERATOR_PATTERN)


def non_exemption_clauses(clause_list: str) -> Column:
    """Return the clauses of a ``Deny`` that are not among its :func:`exemptions`."""
    return F.filter(
        clause_list,
        lambda clause: F.array_size(
            _extract_guards(F.array(clause), _NEGATED_OPERATOR_PATTERN)
        )
        == 0,
    )


def deny_condition_state(clause_list: Column, account: Column) -> Column:
    """Return the :func:`condition_state` of a ``Deny`` for any caller from ``account``."""
    return condition_state(clause_list, account, F.lit(False))


def condition_state(
    clause_list: Column,
    account: Column,
    is_allow: Column,
    source_ip: Column | None = None,
) -> Column:
    """Evaluate a statement's condition for a caller from ``account`` as ``HOLDS``, ``FAILS`` or ``UNKNOWN``.

    Account clauses are evaluated; a public caller has no account and matches no account list. A secure
    transport clause holds only if ``is_allow``, since the caller chooses the transport. Given ``source_ip``,
    IP clauses are evaluated too, unless the address or any listed CIDR range is null or malformed.
    """

    def matches_any_cidr(clause: Column) -> Column:
        cidr_matches = F.transform(
            clause["values"], lambda network: is_in_cidr(source_ip, network)
        )
        is_valid = (
            clause["all_values"]
            & address_bits(source_ip).isNotNull()
            & F.forall(cidr_matches, F.isnotnull)
        )
        return F.when(is_valid, F.array_contains(cidr_matches, True))

    def evaluate_clause(clause: Column) -> Column:
        operator = clause["operator"]
        is_account_clause = clause["key"].isin(*_ACCOUNT_KEYS)
        is_listed = F.coalesce(
            F.array_contains(clause["values"], account), F.lit(False)
        )
        result = (
            F.when(is_account_clause & (operator == "StringEquals"), is_listed)
            .when(is_account_clause & (operator == "StringNotEquals"), ~is_listed)
            .when(
                (operator == "Bool") & (clause["key"] == "aws:SecureTransport"),
                is_allow,
            )
        )
        if source_ip is None:
            return result
        is_ip_clause = operator.isin("IpAddress", "NotIpAddress") & (
            clause["key"] == "aws:SourceIp"
        )
        return result.when(
            is_ip_clause, matches_any_cidr(clause) == (operator == "IpAddress")
        )

    holds = F.forall(clause_list, evaluate_clause)
    return F.when(holds, HOLDS).when(~holds, FAILS).otherwise(UNKNOWN)


def account_guard(identifiers: Column) -> Column:
    """Build an account guard from account ids or ARNs; return null if any does not resolve to a single account."""
    accounts = F.transform(identifiers, principal_account)
    guard = F.struct(F.lit(ACCOUNT_GUARD).alias("kind"), accounts.alias("accounts"))
    return F.when(F.forall(accounts, lambda account: account.isNotNull()), guard)


def _extract_guards(clause_list: Column | str, operator_pattern: str) -> Column:
    def is_restrictive(clause: Column) -> Column:
        matches_all = F.exists(
            clause["values"], lambda value: value.rlike(_MATCH_ALL_PATTERN)
        )
        return clause["operator"].rlike(operator_pattern) & ~matches_all

    def build_guard(clause: Column) -> Column:
        key = F.lower(clause["key"])
        kind = F.coalesce(
            *(
                F.when(key.rlike(f"^({pattern})$"), name)
                for name, pattern in GUARD_KEYS.items()
            )
        )
        other_guard = F.struct(
            kind.alias("kind"), F.lit(None).cast("array<string>").alias("accounts")
        )
        return F.when(kind == ACCOUNT_GUARD, account_guard(clause["values"])).when(
            kind.isNotNull(), other_guard
        )

    return F.array_compact(
        F.transform(F.filter(clause_list, is_restrictive), build_guard)
    )


def has_expired(clause_list: str, as_of: datetime) -> Column:
    """Check whether the condition has a deadline earlier than ``as_of``."""

    def is_past_deadline(clause: Column) -> Column:
        is_deadline = clause["operator"].startswith("DateLessThan") & (
            F.lower(clause["key"]) == "aws:currenttime"
        )
        return is_deadline & (
            F.array_max(F.transform(clause["values"], parse_iso))
            < timestamp_literal(as_of)
        )

    return F.coalesce(F.exists(clause_list, is_past_deadline), F.lit(False))

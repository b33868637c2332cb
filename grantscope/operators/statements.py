"""Parse policy documents into one normalized row per statement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js

STATEMENT_KEY = ("policy_id", "statement_no")
OWNER_KEY = ("account_id", "owner_arn")

# Statement keys supported by the policy checks.
SUPPORTED_KEYS = ["Sid", "Effect", "Principal", "Action", "Resource", "Condition"]


def parse_policies(policies: DataFrame) -> DataFrame:
    """Parse ``policy_text`` into a ``document`` column, unless that column already exists."""
    return (
        policies
        if "document" in policies.columns
        else js.with_parsed_json(policies, "policy_text")
    )


def policy_statements(policies: DataFrame, with_negations: bool = False) -> DataFrame:
    """Explode each parseable policy into one row per statement, normalizing string-or-list fields to arrays.

    ``unsupported`` flags statements with additional keys, such as ``NotAction``. With
    ``with_negations``, negated elements are also parsed into ``not_principals``, ``not_actions`` and
    ``not_resources`` (null if the key is missing or its value has the wrong type), and
    ``any_resource`` flags statements with neither ``Resource`` nor ``NotResource``.
    """
    statement = F.col("statement")
    has_condition = F.zeroifnull(F.size(js.map_at(statement, "$.Condition"))) > 0
    keys = F.map_keys(js.map_at(statement))
    fields = {
        "sid": js.text_at(statement, "$.Sid"),
        "effect": js.text_at(statement, "$.Effect"),
        "principals": _principals_at(statement, "$.Principal"),
        "actions": js.strings_at(statement, "$.Action"),
        "resources": js.strings_at(statement, "$.Resource"),
        "has_condition": has_condition,
        "condition_json": F.when(
            has_condition, F.to_json(js.value_at(statement, "$.Condition"))
        ),
        "unsupported": F.exists(keys, lambda key: ~key.isin(SUPPORTED_KEYS)),
    }
    if with_negations:
        has_not_principal = js.is_object(statement, "$.NotPrincipal") | (
            js.text_at(statement, "$.NotPrincipal") == "*"
        )
        fields["not_principals"] = F.when(
            has_not_principal, _principals_at(statement, "$.NotPrincipal")
        )
        for name, path in (
            ("not_actions", "$.NotAction"),
            ("not_resources", "$.NotResource"),
        ):
            fields[name] = F.when(
                _has_string_or_list(statement, path), js.strings_at(statement, path)
            )
        fields["any_resource"] = ~_has_string_or_list(
            statement, "$.Resource"
        ) & ~_has_string_or_list(statement, "$.NotResource")
    return (
        parse_policies(policies)
        .select(
            "*",
            F.posexplode(statement_list("document")).alias("statement_no", "statement"),
        )
        .select(
            *STATEMENT_KEY,
            *OWNER_KEY,
            "policy_kind",
            *(value.alias(name) for name, value in fields.items())
        )
    )


def statement_list(document_col: str) -> Column:
    """Return a parsed policy's statements, or null if ``Statement`` is not an object or a list of objects."""
    statements = js.one_or_many_at(document_col, "$.Statement")
    return F.when(
        F.forall(statements, lambda statement: js.is_object(statement)), statements
    )


def _has_string_or_list(statement: Column, path: str) -> Column:
    return F.isnotnull(js.list_at(statement, path)) | F.isnotnull(
        js.text_at(statement, path)
    )


def _principals_at(statement: Column, path: str) -> Column:
    def build_principal(principal_type: Column, name: Column) -> Column:
        return F.struct(principal_type.alias("principal_type"), name.alias("principal"))

    def parse_entry(entry: Column) -> Column:
        return F.transform(
            js.strings_at(entry["value"]),
            lambda name: build_principal(entry["key"], name),
        )

    typed_principals = F.flatten(
        F.transform(F.map_entries(js.map_at(statement, path)), parse_entry)
    )
    wildcard_principal = F.when(
        js.text_at(statement, path) == "*",
        F.array(build_principal(F.lit("AWS"), F.lit("*"))),
    )
    return F.coalesce(
        F.sort_array(F.array_distinct(typed_principals)), wildcard_principal, F.array()
    )


def rejected_policies(policies: DataFrame) -> DataFrame:
    """Return policies that yield no statements, with the rejection ``reason`` and a ``readable`` flag."""
    has_no_statements = F.zeroifnull(F.array_size(statement_list("document"))) == 0
    reason = js.parse_error_reason("policy_text").when(
        has_no_statements, "no statement"
    )
    return (
        parse_policies(policies)
        .withColumns({"readable": F.isnotnull("document"), "reason": reason})
        .drop("document")
        .where(F.isnotnull("reason"))
    )


def allow_statements(statements: DataFrame, *policy_kinds: str) -> DataFrame:
    """Filter to ``Allow`` statements from the given policy kinds."""
    return statements.where(F.col("policy_kind").isin(*policy_kinds)).where(
        "effect = 'Allow'"
    )


def lower_case_actions() -> Column:
    """Lowercase a statement's actions, since action names are case-insensitive."""
    return F.transform("actions", lambda action: F.lower(action))


def lists_any_action(*actions: str) -> Column:
    """Check whether a statement lists any of the given lowercase actions or patterns, without expanding wildcards."""
    return F.exists("actions", lambda action: F.lower(action).isin(*actions))


def applies_to_all_resources() -> Column:
    """Check whether a statement applies to all resources."""
    return F.array_contains("resources", "*")

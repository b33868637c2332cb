"""Schemas for parsing configuration JSON, by resource type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions import json_values as js

ACCOUNT_SECURITY = "AccountSecurity"
USER = "User"
ACCESS_KEY = "AccessKey"
BUCKET = "Bucket"

PUBLIC_ACCESS_FLAGS = (
    "block_public_acls",
    "block_public_policy",
    "ignore_public_acls",
    "restrict_public_buckets",
)

SETTINGS_SCHEMAS: dict[str, js.Layout] = {
    ACCOUNT_SECURITY: {
        "root_mfa_enabled": js.boolean_at,
        "root_access_key_count": js.integer_at,
        "password_policy": js.make_struct_reader(
            {
                "minimum_length": js.integer_at,
                "require_symbols": js.boolean_at,
                "require_numbers": js.boolean_at,
                "max_age_days": js.integer_at,
            }
        ),
    },
    USER: {
        "policies": js.make_list_reader(
            js.make_struct_reader({"attachment": js.text_at})
        ),
        "groups": js.make_list_reader(js.text_at),
    },
    ACCESS_KEY: {
        "entity_arn": js.text_at,
        "active": js.boolean_at,
        "created_at": js.time_at,
    },
    BUCKET: {
        "versioning": js.text_at,
        "sse_algorithm": js.text_at,
        "public_access_block": js.make_struct_reader(
            dict.fromkeys(PUBLIC_ACCESS_FLAGS, js.boolean_at)
        ),
    },
}


def with_settings(config_items: DataFrame, *resource_types: str) -> DataFrame:
    """Filter to the given resource types and add a ``readable`` flag and one typed column per schema field."""
    fields = [
        field
        for resource_type in resource_types
        for field in js.read_fields("document", SETTINGS_SCHEMAS[resource_type])
    ]
    parsed = js.with_parsed_json(
        config_items.where(F.col("resource_type").isin(*resource_types)), "config_text"
    )
    return parsed.select(
        *config_items.columns, F.isnotnull("document").alias("readable"), *fields
    )


def account_security(config_items: DataFrame) -> DataFrame:
    """Parse the account security items whose ``resource_id`` matches their ``account_id``."""
    return with_settings(
        config_items.where("resource_id = account_id"), ACCOUNT_SECURITY
    )


def if_readable(value: Column) -> Column:
    """Return ``value`` if the configuration JSON was parsed successfully, otherwise null."""
    return F.when(F.col("readable"), value)

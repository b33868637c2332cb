"""Extract account ids from Amazon Resource Names (ARNs) and policy principals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCOUNT_ID_PATTERN = r"\A[0-9]{12}\z"
_ARN_ACCOUNT_PATTERN = r"\A(?:[^:]*+:){4}([0-9]{12})(?::|\z)"


def is_account_id(text: Column) -> Column:
    """Return whether ``text`` is exactly twelve digits."""
    return text.rlike(_ACCOUNT_ID_PATTERN)


def extract_account_id(arn: Column | str) -> Column:
    """Extract the account id from an ARN's fifth field, or null if that field is not an account id."""
    return F.nullif(F.regexp_extract(arn, _ARN_ACCOUNT_PATTERN, 1), F.lit(""))


def principal_account(principal: Column) -> Column:
    """Return the account id of a policy principal given as a bare id or an ARN."""
    return F.when(is_account_id(principal), principal).otherwise(
        extract_account_id(principal)
    )


def is_account_principal(principal: Column) -> Column:
    """Return whether a policy principal refers to an entire account (an account id or root ARN)."""
    return is_account_id(principal) | principal.endswith(":root")

"""Strictly typed access to untrusted JSON text, built on Spark's VARIANT type.

``from_json`` coerces numbers to strings to fit the schema and ignores trailing content, which is
too permissive for an audit. These readers return null on a type mismatch, and an invalid field
never affects other fields. Paths are JSON paths such as ``$.summary.total``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.times import parse_iso
from grantscope.primitives.planning import computed_once

Variant = Column | str
Reader = Callable[[Variant, str], Column]
Layout = Mapping[str, Reader]
"""A JSON schema that maps each field name to the reader for its type."""

EMPTY_TEXT = "empty text"
NOT_AN_OBJECT = "not one complete JSON object"

_JSON_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|[-0-9][-+.0-9E]*+|[^-"0-9]++'
_RENDERED_DOUBLE_PATTERN = r"\A-?[0-9]+\.(0|[0-9]+E-?[0-9]+)\z"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default, Spark rejects the whole document.

    This session setting is never reset because it must still be in effect when results are evaluated.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrap_with_sentinel(text: Column) -> tuple[Column, Column]:
    """Return the JSON array ``[text, sentinel]`` (null unless ``text`` opens an object) and the sentinel.

    Spark stops parsing after the first value. Wrapping exposes trailing content, which either makes
    the array invalid or shifts the sentinel (a hash of the text) away from index 1.
    """
    sentinel = F.xxhash64(text).cast("string")
    return (
        F.when(
            text.rlike(r"\A\s*+\{"),
            F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]")),
        ),
        sentinel,
    )


def parse_object(text: Column) -> Column:
    """The variant for a text that is exactly one complete JSON object, otherwise null."""
    allow_duplicate_keys(SparkSession.active())
    wrapped_json, sentinel = _wrap_with_sentinel(text)
    return F.transform(
        F.array(F.try_parse_json(wrapped_json)),
        lambda parsed: F.when(
            F.try_variant_get(parsed, "$[1]", "string") == sentinel,
            value_at(parsed, "$[0]"),
        ),
    )[0]


def with_parsed_json(
    df: DataFrame, json_col: str, output_col: str = "document"
) -> DataFrame:
    """Add a variant column by applying :func:`parse_object` to ``json_col``, parsing each row once."""
    allow_duplicate_keys(df.sparkSession)
    return computed_once(df, output_col, parse_object(F.col(json_col)))


def with_parsed_members(
    df: DataFrame, json_col: str, schema: str, output_col: str = "document"
) -> DataFrame:
    """Like :func:`with_parsed_json`, but add a struct of top-level fields, each a variant or array of variants.

    Use this for documents with unbounded arrays, which could exceed the size limit of a single variant.
    """
    allow_duplicate_keys(df.sparkSession)
    wrapped_json, sentinel = _wrap_with_sentinel(F.col(json_col))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    is_single_object = F.get_json_object(wrapped_json, "$[1]") == sentinel
    return computed_once(
        df, output_col, F.when(is_single_object, F.from_json(json_col, schema, options))
    )


def parse_error_reason(json_col: str, parsed_col: str = "document") -> Column:
    """Return the reason ``json_col`` failed to parse into ``parsed_col``, or null on success."""
    return (
        F.when(F.isnull(json_col), "no text")
        .when(F.col(json_col) == "", EMPTY_TEXT)
        .when(F.isnull(parsed_col), NOT_AN_OBJECT)
    )


def value_at(variant: Variant, path: str) -> Column:
    """Extract the value at ``path`` as a variant, regardless of its type."""
    if path == "$":
        return F.col(variant) if isinstance(variant, str) else variant
    return F.try_variant_get(variant, path, "variant")


def is_object(variant: Variant, path: str = "$") -> Column:
    """Return whether the value at ``path`` is a JSON object. The result is never null."""
    return F.isnotnull(F.try_variant_get(variant, path, "struct<>"))


def _scalar_at(variant: Variant, path: str, sql_type: str) -> Column:
    type_matches = F.schema_of_variant(value_at(variant, path)) == sql_type
    return F.when(type_matches, F.try_variant_get(variant, path, sql_type))


def text_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON string."""
    return _scalar_at(variant, path, "STRING")


def integer_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON integer of up to 64 bits."""
    return _scalar_at(variant, path, "BIGINT")


def boolean_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON boolean."""
    return _scalar_at(variant, path, "BOOLEAN")


def time_at(variant: Variant, path: str = "$") -> Column:
    """Extract a timezone-aware ISO-8601 string as a timestamp."""
    return parse_iso(F.try_variant_get(variant, path, "string"))


def list_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON array as an array of variants."""
    return F.try_variant_get(variant, path, "array<variant>")


def map_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON object as a map of string keys to variants."""
    return F.try_variant_get(variant, path, "map<string,variant>")


def one_or_many_at(variant: Variant, path: str = "$") -> Column:
    """Extract a JSON array, wrapping any other value in a single-element array."""
    return F.coalesce(list_at(variant, path), F.array(value_at(variant, path)))


def strings_at(variant: Variant, path: str = "$") -> Column:
    """Extract one or more strings as an array, which is empty if there are none."""
    return F.array_compact(
        F.transform(one_or_many_at(variant, path), lambda element: text_at(element))
    )


def make_list_reader(read: Reader) -> Reader:
    """Build a reader that applies ``read`` to each element of a JSON array."""
    return lambda variant, path: F.transform(
        list_at(variant, path), lambda element: read(element, "$")
    )


def make_struct_reader(schema: Layout) -> Reader:
    """Build a reader that converts a JSON object to a struct."""
    return lambda variant, path: F.when(
        is_object(variant, path), F.struct(*read_fields(variant, schema, path))
    )


def read_fields(variant: Variant, schema: Layout, path: str = "$") -> list[Column]:
    """Extract one named column per field in ``schema`` from the object at ``path``."""
    return [
        read(variant, f"{path}.{name}").alias(name) for name, read in schema.items()
    ]


def json_equals(left: Column, right: Column) -> Column:
    """Return whether two variants serialised with ``to_json`` are semantically equal.

    Serialisation normalises key order, whitespace, escapes and trailing zeros, but not scientific
    notation: ``1e2`` becomes ``100.0`` while ``100`` stays ``100``, so these are compared numerically.
    """

    def tokens_equal(left_token: Column, right_token: Column) -> Column:
        has_double = left_token.rlike(_RENDERED_DOUBLE_PATTERN) | right_token.rlike(
            _RENDERED_DOUBLE_PATTERN
        )
        numbers_equal = has_double & (
            left_token.try_cast("double") == right_token.try_cast("double")
        )
        return F.coalesce((left_token == right_token) | numbers_equal, F.lit(False))

    tokens = [
        F.regexp_extract_all(text, F.lit(_JSON_TOKEN_PATTERN), 0)
        for text in (left, right)
    ]
    return (left == right) | ~F.array_contains(F.zip_with(*tokens, tokens_equal), False)

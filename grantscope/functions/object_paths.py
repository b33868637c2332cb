"""Map bucket objects to ``<bucket>/<key>`` file paths, escaping unsafe names.

Object keys are arbitrary strings, but paths must avoid directory traversal, empty or overlong
segments, and collisions between file and directory names. Unsafe keys and bucket names are
hex-encoded with a ``%`` prefix, so each object maps to a unique file in its bucket's directory.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_NAME_BYTES = 255
_UNSAFE_KEY_PATTERN = r"\A%|\x00|(\A|/)\.{0,2}(/|\z)|\.json/"
_UNSAFE_BUCKET_PATTERN = r"\A[%_]|\x00|/|\A\.{0,2}\z"
_ESCAPED_PATTERN = r"\A%[0-9A-F/]*+(\.json)?\z"


def build_object_path(bucket_col: str, key_col: str) -> Column:
    """Build an object's file path from its bucket and key columns."""
    has_long_segment = F.exists(
        F.split(key_col, "/"), lambda segment: F.octet_length(segment) > _MAX_NAME_BYTES
    )
    escaped_key = F.concat(
        F.lit("%"),
        F.regexp_replace(F.hex(key_col), "(.{200})(?=.)", "$1/"),
        F.lit(".json"),
    )
    return F.concat(
        F.when(
            F.col(bucket_col).rlike(_UNSAFE_BUCKET_PATTERN),
            F.concat(F.lit("%"), F.hex(bucket_col)),
        ).otherwise(F.col(bucket_col)),
        F.lit("/"),
        F.when(
            F.col(key_col).rlike(_UNSAFE_KEY_PATTERN) | has_long_segment, escaped_key
        ).otherwise(F.col(key_col)),
    )


def parse_object_path(path: Column) -> tuple[Column, Column]:
    """Parse a path into its bucket and key. This is the inverse of :func:`build_object_path`."""

    def unescape(part: Column) -> Column:
        decoded = F.unhex(F.regexp_replace(part, "[^0-9A-F]", "")).cast("string")
        return F.when(part.rlike(_ESCAPED_PATTERN), decoded).otherwise(part)

    return unescape(F.substring_index(path, "/", 1)), unescape(
        F.regexp_replace(path, "^[^/]*/", "")
    )


def strip_gzip_suffix(path_col: str) -> Column:
    """Remove a trailing ``.gz`` from a path. Paths ending in ``.gz.gz`` are left unchanged."""
    return F.regexp_replace(path_col, r"(?<!\.gz)\.gz\z", "")

"""File and directory utilities built on the Hadoop FileSystem API, using Spark's configuration."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from urllib.parse import urlencode

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Writer options for output checked by `is_write_complete`; some clusters disable the _SUCCESS marker.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
S3_SCHEMES = ("s3", "s3a", "s3n")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    (file_system, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/temporary-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to an absolute, percent-encoded URI, using the default file system if none is given."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    # Hadoop renders a missing authority as ":///" or ":/" depending on the input, so normalise it.
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace(":///", ":/", 1)
    )


def hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a value from Spark's Hadoop configuration, or None if it is unset."""
    return spark._jsc.hadoopConfiguration().get(name)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` for Arrow's ``FileSystem.from_uri``, since Python tasks cannot use Hadoop's FileSystem."""
    return hadoop_to_arrow_uri(
        to_qualified_uri(spark, path), partial(hadoop_setting, spark)
    )


def hadoop_to_arrow_uri(uri: str, get_hadoop_conf: Callable[[str], str | None]) -> str:
    """Convert a Hadoop URI to an Arrow URI, adding the S3 region and endpoint from the Hadoop configuration."""
    scheme, _, location = uri.partition(":")
    if scheme not in S3_SCHEMES:
        return uri
    protocol, _, host = (get_hadoop_conf("fs.s3a.endpoint") or "").rpartition("://")
    options = {
        "region": get_hadoop_conf("fs.s3a.endpoint.region"),
        "endpoint_override": host,
        "scheme": protocol,
    }
    return f"s3:{location}?{urlencode({name: value for name, value in options.items() if value})}".removesuffix(
        "?"
    )

"""Utilities for materializing intermediate results in shared storage that survives executor loss."""

import atexit
import io
import posixpath
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from grantscope.folders import to_qualified_uri, temporary_folder, write_file
from grantscope.session import preferring

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir
        and not to_qualified_uri(spark, current_dir).startswith(
            to_qualified_uri(spark, configured_dir)
        )
    ):
        sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="grantscope-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``frame`` as a new Parquet table in shared storage and read it back.

    For wide or large DataFrames this is cheaper than :func:`checkpoint`: nothing is cached, downstream
    reads benefit from column pruning, and upstream shuffle files are released immediately.
    """
    spark = frame.sparkSession
    path = path or new_scratch_path(spark)
    with preferring(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a :func:`stage` function whose tables are deleted when the context exits."""
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        yield lambda frame: stage(frame, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def bucketed(frame: DataFrame, key: str, buckets: int) -> Iterator[DataFrame]:
    """Yield ``frame`` as a temporary table bucketed by ``key``, so joins on that key shuffle only the other side."""
    spark = frame.sparkSession
    table_name = f"grantscope_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    with temporary_folder(spark, get_shared_folder(spark)) as folder:
        frame.write.bucketBy(buckets, key).saveAsTable(
            table_name, "parquet", path=f"{folder}/{table_name}", compression="zstd"
        )
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if any(Path(name).match(f"{package_dir.name}*.zip") for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    write_file(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def distribute_file(spark: SparkSession, path: str) -> Callable[[], str]:
    """Distribute a shared file to executors and return a callable giving the local path to open or memory-map.

    Files on a mounted filesystem are already available on every node. For other storage, each executor
    downloads the file once and shares it among its Python workers.
    """
    uri = urlparse(to_qualified_uri(spark, path))
    if uri.scheme == "file":
        return partial(unquote, uri.path)
    spark.sparkContext.addFile(uri.geturl())
    return partial(SparkFiles.get, unquote(posixpath.basename(uri.path)))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in shared storage and truncate its lineage."""
    with _cache_for_size_stats(frame) as cached_df:
        return cached_df.checkpoint()


def checkpoint_with_counts(
    frame: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`checkpoint`, but also count total ``rows`` and matches for each condition in the same pass."""
    observation = Observation()
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    with _cache_for_size_stats(frame) as cached_df:
        checkpointed_df = cached_df.observe(
            observation, F.count("*").alias("rows"), *count_exprs
        ).checkpoint()
        return checkpointed_df, observation.get


@contextmanager
def _cache_for_size_stats(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` during checkpointing to give the optimizer accurate size statistics.

    Later broadcast decisions then use the actual size. A plain checkpoint would retain the size
    estimate, and estimates compound across loop iterations.
    """
    get_shared_folder(frame.sparkSession)
    with cached(frame) as cached_df:
        yield cached_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for reuse within the context and unpersist it on exit. Lost partitions are recomputed."""
    # Let AQE coalesce small results, such as those of later loop iterations, into a few partitions and files.
    with preferring(
        frame.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        cached_df = frame.persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()

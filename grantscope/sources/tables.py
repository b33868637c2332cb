"""Batch and streaming readers for the input tables in a directory."""

from pyspark.sql import DataFrame, SparkSession

from grantscope.functions.json_values import allow_duplicate_keys
from grantscope.sources.schemas import SCHEMAS


class Tables:
    """Exposes each table in :data:`SCHEMAS` as an attribute, e.g. ``tables.accounts``.

    Each table is read from the file or directory ``<folder>/<name>.<file_format>``, as Parquet or JSON Lines.
    A DataFrame passed under a table's name overrides that table, which is how raw exports and directory
    trees are plugged into a job. A malformed JSON line fails the job, because skipping it could hide
    findings for an account.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **overrides: DataFrame,
    ) -> None:
        if unknown := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"Unknown tables: {sorted(unknown)}")
        allow_duplicate_keys(spark)
        self.spark = spark
        self._folder = folder.rstrip("/")
        self._format = file_format
        self._replaced = set(overrides)
        self._frames = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            path = f"{self._folder}/{name}.{self._format}"
            self._frames[name] = self.spark.read.load(
                path, self._format, SCHEMAS[name], mode="FAILFAST"
            )
        return self._frames[name]

    def stream(self, name: str, batch_bytes: int = 2**40) -> DataFrame:
        """Read the table as a file stream. ``batch_bytes`` caps the micro-batch size, limiting work lost on failure.

        If the table was overridden, the override must be a streaming DataFrame.
        """
        if name in self._replaced:
            if not self._frames[name].isStreaming:
                raise ValueError(
                    f"What was given in place of {name} cannot be read as a stream"
                )
            return self._frames[name]
        # Use a glob so that the path can refer to either a single file or a directory.
        path = f"{self._folder}/{{{name}.{self._format}}}"
        # Spark skips new files that are more than maxFileAge older than the latest one, so make it effectively unlimited.
        options = {
            "mode": "FAILFAST",
            "maxBytesPerTrigger": batch_bytes,
            "maxFileAge": "100000000d",
        }
        return self.spark.readStream.load(path, self._format, SCHEMAS[name], **options)

"""Upserts and deletes on plain Parquet, for jobs that incrementally maintain a keyed table."""

import math
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope import folders
from grantscope.primitives.joins import join_skewed, latest_per_key, bloom_prefilter
from grantscope.sinks.tables import create_empty_table
from grantscope.workspace import checkpoint_with_counts

# Compact a layer with all newer ones once they reach this combined count and the newer ones this fraction of its size.
_LAYERS_TO_COMPACT, _SHARE_TO_COMPACT = 4, 0.5


class _DeltaLayer(NamedTuple):
    """A directory containing the changes from batches ``since`` through ``version``."""

    version: int
    since: int
    buckets: int
    name: str


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, updated in versioned batches by a single writer.

    Each batch writes only its changed rows, as a new delta *layer* that is committed once Spark writes
    its success marker. A failure at any point therefore leaves the last version intact, and replaying a
    batch with the same version is idempotent. A layer is compacted only when newer layers add up to half
    its size, so the cost of a small batch is independent of table size.

    Each layer is split into enough buckets to keep each under ``bucket_bytes``. Rows are bucketed by
    ``group``, a subset of the key columns that defaults to the full key. Layers not needed by any of the
    last ``readable_versions`` versions are moved to ``_retired``.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    group: Sequence[str] = ()
    bucket_bytes: int = 2**25
    readable_versions: int = 16

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._rows(self._layers())

    def next_version(self) -> int:
        """Return the version that follows the last committed batch."""
        return max((layer.version for layer in self._layers()), default=-1) + 1

    def upsert(
        self, version: int, updates: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert ``updates``, which must have unique keys, and delete the rows where ``removed`` is true."""
        if version < self.next_version() - 1:
            raise ValueError(
                f"{self.path} is already past version {version}; was its checkpoint lost?"
            )
        self._write(
            updates.withColumn(
                "_removed", F.lit(False) if removed is None else removed
            ),
            version,
            version,
            1,
        )
        self._compact()
        oldest_version = version - self.readable_versions + 1
        required_layers = {layer.name for layer in self._layers(before=oldest_version)}
        for name in folders.list_child_names(self.spark, self.path):
            if (
                name[0].isdigit()
                and int(name.split("-")[0]) < oldest_version
                and name not in required_layers
            ):
                folders.rename(
                    self.spark, f"{self.path}/{name}", f"{self.path}/_retired/{name}"
                )

    def merge(
        self,
        version: int,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        affected: Column | None = None,
    ) -> None:
        """Replace each group in ``updates`` with the result of ``combine`` on its existing and incoming rows.

        Only the buckets of those groups are read, and most unrelated rows are filtered out before the shuffle.
        ``affected`` further filters the existing rows; once it is true for a row, it must be true for all
        later versions of that row.
        """
        prior_layers = self._layers(before=version)
        group_cols = self.group or self.keys
        if not prior_layers:
            self.upsert(
                version,
                combine(self._rows([]).unionByName(updates, allowMissingColumns=True)),
            )
            return
        updates, counts = checkpoint_with_counts(updates)
        max_buckets = max(layer.buckets for layer in prior_layers)
        bucket_ids = (
            [
                row[0]
                for row in updates.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else [0]
        )

        def filter_affected(entries: DataFrame) -> DataFrame:
            filtered = entries if affected is None else entries.where(affected)
            filtered = bloom_prefilter(filtered, updates, group_cols, counts["rows"])
            return join_skewed(
                filtered,
                updates.select(*group_cols).distinct(),
                group_cols,
                "left_semi",
            )

        before = self._rows(prior_layers, bucket_ids, filter_affected)
        self.replace(
            version,
            before,
            combine(before.unionByName(updates, allowMissingColumns=True)),
        )

    def replace(self, version: int, before: DataFrame, after: DataFrame) -> None:
        """Replace the existing rows ``before`` with ``after``, writing only the diff."""
        row = F.struct(*self._columns())
        diff = (
            before.select(*self.keys, row.alias("_old"))
            .join(after.select(*self.keys, row.alias("_new")), list(self.keys), "full")
            .where(~F.equal_null("_old", "_new"))
            .select(
                F.coalesce("_new", "_old").alias("_row"),
                F.isnull("_new").alias("_gone"),
            )
        )
        self.upsert(version, diff.select("_row.*", "_gone"), removed=F.col("_gone"))

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*(self.group or self.keys)), F.lit(num_buckets))

    def _write(
        self, changes: DataFrame, version: int, since: int, num_buckets: int
    ) -> None:
        version_col = F.lit(version).cast("long").alias("_version")
        entries = changes.select(
            *self._columns(),
            "_removed",
            version_col,
            self._bucket(num_buckets).alias("bucket"),
        )
        writer = entries.hint(
            "rebalance", *["bucket"] * (num_buckets > 1)
        ).write.partitionBy("bucket")
        name = f"{version:012d}-{since}-{num_buckets}-{uuid.uuid4().hex}"
        writer.options(**folders.SUCCESS_MARKER_OPTIONS).parquet(f"{self.path}/{name}")

    def _compact(self) -> None:
        """Compact the newest layers, down to the oldest that meets the compaction thresholds or has too few buckets."""
        layers = self._layers()
        sizes = [
            folders.size_bytes(self.spark, f"{self.path}/{layer.name}")
            for layer in layers
        ]

        def needs_compaction(depth: int) -> bool:
            meets_thresholds = (
                depth + 1 >= _LAYERS_TO_COMPACT
                and sum(sizes[:depth]) >= _SHARE_TO_COMPACT * sizes[depth]
            )
            return (
                meets_thresholds
                or sizes[depth] > 2 * layers[depth].buckets * self.bucket_bytes
            )

        if to_compact := layers[
            : max(filter(needs_compaction, range(len(layers))), default=-1) + 1
        ]:
            entries = self._entries(to_compact)
            # A tombstone is only needed while an older layer may still contain the deleted row.
            entries = entries.where("NOT _removed") if to_compact == layers else entries
            # With powers of two, a group's bucket in the layer with the most buckets determines its bucket in all others.
            num_buckets = 2 ** max(
                0,
                math.ceil(
                    math.log2(max(sum(sizes[: len(to_compact)]), 1) / self.bucket_bytes)
                ),
            )
            self._write(
                entries, to_compact[0].version, to_compact[-1].since, num_buckets
            )

    def _layers(self, before: float = math.inf) -> list[_DeltaLayer]:
        """Return the minimal set of committed layers for the snapshot before a version, newest first."""
        names = [
            name
            for name in folders.list_child_names(self.spark, self.path)
            if name[0].isdigit()
        ]
        candidates = [
            _DeltaLayer(*map(int, name.split("-")[:3]), name) for name in names
        ]
        layers = []
        for layer in sorted(
            candidates, key=lambda layer: (-layer.version, layer.since, -layer.buckets)
        ):
            if layer.version < before and folders.is_write_complete(
                self.spark, f"{self.path}/{layer.name}"
            ):
                layers.append(layer)
                before = layer.since
        return layers

    def _entries(
        self,
        layers: list[_DeltaLayer],
        bucket_ids: Collection[int] | None = None,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    ) -> DataFrame:
        """Return the latest entry per key, including tombstones. ``bucket_ids`` refer to the layer with the most buckets."""
        paths = []
        for layer in layers:
            ids = range(layer.buckets) if bucket_ids is None else bucket_ids
            partitions, layer_path = {
                f"bucket={bucket_id % layer.buckets}" for bucket_id in ids
            }, f"{self.path}/{layer.name}"
            paths += [
                f"{layer_path}/{child}"
                for child in folders.list_child_names(self.spark, layer_path)
                if child in partitions
            ]
        schema = f"{self.schema}, _removed boolean, _version bigint"
        entries = filter_fn(
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )
        return (
            latest_per_key(entries, self.keys, "_version")
            if len(layers) > 1
            else entries
        )

    def _rows(self, layers: list[_DeltaLayer], *filter_args: object) -> DataFrame:
        return (
            self._entries(layers, *filter_args)
            .where("NOT _removed")
            .select(*self._columns())
        )

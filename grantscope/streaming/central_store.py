"""A central table initialized from historical records and incrementally loaded from delivered files."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope import folders
from grantscope.operators import admission, deliveries
from grantscope.operators.accounts import flag_registered
from grantscope.operators.deliveries import ACTIVITY_FEED, CONFIG_FEED, Feed
from grantscope.primitives.joins import (
    first_per_key,
    join_skewed,
    bloom_prefilter,
    union_by_name,
    total,
    deduplicate_mostly_unique,
)
from grantscope.primitives.planning import large, ensure_parallelism
from grantscope.sinks.tables import append_new, create_empty_table
from grantscope.sources.file_trees import FileTree, as_log_files
from grantscope.sources.listings import LISTING_SCHEMA, find_changed_files, list_files
from grantscope.sources.schemas import SCHEMAS
from grantscope.sources.stored_files import GONE
from grantscope.streaming.job import StreamJob
from grantscope.workspace import (
    Stage,
    checkpoint,
    checkpoint_with_counts,
    stage,
    staging,
)

_DELIVERY_ORDER = ("delivered_at", "file_path")
_REJECTED_SCHEMA = "stored_path string, position int, delivered_at timestamp, reason string, record string"


@dataclass(frozen=True)
class CentralStore:
    """Stores one feed under ``folder`` as an initial snapshot (``recorded``) plus a changelog per load.

    Each load is committed by renaming it to a numbered folder under ``loads`` once all its tables are written,
    so an interrupted run neither loses nor duplicates data. Deduplication keeps the earliest delivered record.
    If that record arrives late, its load retracts the stored one, so results are independent of arrival order.

    With a ``manifest``, a file is loaded only if its hash matches the first one ever listed for its path.
    Other files stay quarantined until they are listed or corrected. The first load fixes the verification
    mode, so a misconfigured run cannot ingest files that other runs rejected.
    """

    folder: str
    feed: Feed
    accounts: DataFrame
    manifest: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.accounts.sparkSession

    def catch_up(self, history: DataFrame, files: DataFrame | FileTree) -> None:
        """Initialize the store from ``history`` on the first run, then load any unprocessed files.

        ``files`` is a stream of the ``log_files`` table or a file tree. A file in a tree is reprocessed when its
        size or modification time changes, e.g. after being read mid-copy. Records from earlier versions are
        retained, so overwriting or deleting a file removes no data. For either source, a file that arrives before
        its account is registered or its manifest entry exists is loaded by the first run after it becomes eligible.
        """
        digests = self._seals()
        if not folders.is_write_complete(self.spark, f"{self.folder}/recorded"):
            append_new(
                deduplicate_mostly_unique(history, self.feed.key),
                f"{self.folder}/recorded",
                self.feed.key,
            )
        if isinstance(files, FileTree):
            self._load_tree(files, digests)
        else:
            self._load_stream(files, digests)

    def last_load(self) -> int:
        """Return the number of committed loads."""
        return len(folders.list_child_names(self.spark, f"{self.folder}/loads"))

    def rows(self) -> DataFrame:
        """Return all records, deduplicated; ``file_path`` is null for those from the initial snapshot."""
        ingested = first_per_key(
            self.changes().where("sign > 0"), self.feed.key, *_DELIVERY_ORDER
        )
        return union_by_name([self.recorded(), ingested.drop("sign")])

    def recorded(self) -> DataFrame:
        """Return the initial snapshot of historical records."""
        return self.spark.read.schema(SCHEMAS[self.feed.table]).parquet(
            f"{self.folder}/recorded"
        )

    def changes(self, after: int = 0) -> DataFrame:
        """Return the changelog of loads later than ``after``; ``sign`` is 1 for inserts and -1 for retractions."""
        return self._loaded("changes", f"{self._record_schema}, sign int", after)

    def gained_counts(self) -> DataFrame:
        """Return the net number of records ingested from files (``gained``) per account."""
        return (
            self._loaded("counts", "account_id string, gained bigint")
            .groupBy("account_id")
            .agg(total("gained"))
        )

    def ledger(self) -> DataFrame:
        """Return a tree's file versions per ``load`` and ``path``; ``size`` and ``modified_at`` are null if deleted."""
        return self._loaded("files", f"{LISTING_SCHEMA}, load int")

    def quarantined(self) -> DataFrame:
        """Return rejected files and records with their rejection reasons.

        For a tree, only each file's latest version counts; removed files, such as temporary copies, are excluded.
        """
        rejected = self._loaded("quarantine", f"{_REJECTED_SCHEMA}, load int")
        reads = self.ledger().selectExpr("path AS stored_path", "load")
        reads = reads.join(
            rejected.select("stored_path").distinct(), "stored_path", "left_semi"
        )
        last_reads = reads.groupBy("stored_path").agg(F.max("load").alias("last_read"))
        current = join_skewed(rejected, last_reads, ["stored_path"], "left").where(
            "load >= coalesce(last_read, 0)"
        )
        current = first_per_key(current, ["stored_path", "position"], "load").drop(
            "load", "last_read"
        )
        return current.withColumnRenamed("stored_path", "file_path")

    def _seals(self) -> DataFrame | None:
        """Persist and return the first ``sha256`` listed per ``file_path`` across current and earlier manifests."""
        path = f"{self.folder}/seals"
        has_manifest = self.manifest is not None
        has_digests = folders.exists(self.spark, path)
        if has_digests != has_manifest and (has_digests or self.last_load()):
            raise ValueError(
                f"{self.folder} was begun {'with' if has_digests else 'without'} verifying its files"
            )
        if not has_manifest:
            return None
        entries = self.manifest.where(deliveries.is_feed_file(self.feed))
        return append_new(
            entries.groupBy("file_path").agg(F.expr("max(lower(sha256)) AS sha256")),
            path,
            ["file_path"],
        )

    def _load_tree(self, tree: FileTree, digests: DataFrame | None) -> None:
        """Load changed files using the ledger, as Spark file streams skip empty and hidden files and never reread a path."""
        listing = list_files(self.spark, tree.root, tree.within)
        retry_paths = self._admitted(digests, in_tree=True)
        versions, counts = checkpoint_with_counts(
            find_changed_files(listing, self.ledger(), retry_paths, tree.within)
        )
        if counts["rows"]:
            files_to_load = versions.where("size IS NOT NULL")
            files_to_load = (
                files_to_load
                if digests is None
                else checkpoint(
                    admission.with_manifest_digest_for_tree(files_to_load, digests)
                )
            )
            self._load(
                as_log_files(files_to_load, tree.root, self.feed, tree.part_bytes),
                versions,
            )

    def _load_stream(self, stream: DataFrame, digests: DataFrame | None) -> None:
        """Load a file stream. It emits each file once, so deferred files and their contents are saved in ``waiting``."""

        def load_batch(files: DataFrame, versions: DataFrame | None = None) -> None:
            # Repartition before the join, since checking a join's partition count would trigger its shuffles.
            files = ensure_parallelism(files, "file_path")
            files = (
                files
                if digests is None
                else admission.with_manifest_digest(files, digests)
            )
            is_deferred = (
                "NOT registered"
                if digests is None
                else "NOT registered OR listed_sha256 IS NULL"
            )
            self._load(
                files,
                versions,
                self._owned(files).where(is_deferred).select(*stream.columns),
            )

        if self.last_load():
            retry_paths, counts = checkpoint_with_counts(
                self._admitted(digests, in_tree=False)
            )
            if counts["rows"]:
                deferred_files = self._loaded("waiting", SCHEMAS["log_files"])
                files_to_load = deferred_files.join(
                    retry_paths.toDF("file_path"), "file_path", "left_semi"
                )
                load_batch(files_to_load, files_to_load.selectExpr("file_path AS path"))
        job = StreamJob(
            self.folder, stream, lambda batch, _: load_batch(batch), self.rows
        )
        job.start(availableNow=True).awaitTermination()

    def _admitted(self, digests: DataFrame | None, in_tree: bool) -> DataFrame:
        """Return the ``path`` of each quarantined file whose missing account or manifest entry now exists."""
        rejected = self.quarantined().where(
            F.col("reason").isin(deliveries.UNREGISTERED_PREFIX, deliveries.NOT_LISTED)
        )
        candidates = (
            self._owned(rejected)
            .where("registered")
            .selectExpr("file_path", "file_path AS path", "reason")
        )
        if digests is None:
            return candidates.select("path")
        candidates = checkpoint(candidates)
        if in_tree:
            with_digests = admission.with_manifest_digest_for_tree(
                candidates.drop("file_path"), digests
            )
        else:
            with_digests = admission.with_manifest_digest(candidates, digests)
        return with_digests.where(
            (F.col("reason") == deliveries.UNREGISTERED_PREFIX)
            | F.isnotnull("listed_sha256")
        ).select("path")

    def _owned(self, files: DataFrame) -> DataFrame:
        """Filter to files in this feed's account folders and flag whether each account is ``registered``."""
        feed_files = files.where(deliveries.is_feed_file(self.feed)).withColumn(
            "account_id", deliveries.path_account()
        )
        return flag_registered(feed_files, self.accounts, "account_id", "registered")

    def _load(
        self,
        files: DataFrame,
        versions: DataFrame | None,
        deferred_files: DataFrame | None = None,
    ) -> None:
        load_id = self.last_load() + 1
        files = (
            files if self.manifest is None else admission.reject_unverified_files(files)
        )
        with staging(self.spark) as stage_temp, folders.temporary_folder(
            self.spark, f"{self.folder}/_pending"
        ) as temp_folder:
            staging_path = f"{temp_folder}/load"
            parsed = stage_temp(
                deliveries.parse_deliveries(files, self.accounts, self.feed)
            )
            rejected = deliveries.rejected_records(parsed).withColumnRenamed(
                "file_path", "stored_path"
            )
            quarantined = rejected.where(F.col("reason") != GONE)
            stage(
                quarantined.withColumn("load", F.lit(load_id)).hint("rebalance"),
                f"{staging_path}/quarantine",
            )
            changes = stage(
                self._changes_by(
                    deliveries.accepted_records(parsed, self.feed), stage_temp
                ),
                f"{staging_path}/changes",
            )
            stage(
                changes.groupBy("account_id").agg(F.sum("sign").alias("gained")),
                f"{staging_path}/counts",
            )
            if versions is not None:
                # A file deleted between listing and reading may reappear with the same size and modification time.
                missing_files = rejected.where(F.col("reason") == GONE).selectExpr(
                    "stored_path AS path"
                )
                versions = union_by_name(
                    [versions.join(missing_files, "path", "left_anti"), missing_files]
                )
                stage(
                    versions.withColumn("load", F.lit(load_id)), f"{staging_path}/files"
                )
            if deferred_files is not None:
                stage(deferred_files, f"{staging_path}/waiting")
            folders.rename(
                self.spark, staging_path, f"{self.folder}/loads/{load_id:08d}"
            )

    def _changes_by(self, accepted: DataFrame, stage_temp: Stage) -> DataFrame:
        """Return a batch's inserts and retractions. A Bloom filter on its keys avoids shuffling all stored records."""
        accepted = stage_temp(accepted)
        key_cols = list(self.feed.key)
        stored = union_by_name(
            [
                self.recorded().select(*key_cols),
                self.changes().where("sign > 0").drop("sign"),
            ]
        )
        # Initial snapshot rows have a null delivery time, so they sort before any duplicate.
        existing = first_per_key(
            bloom_prefilter(stored, accepted, key_cols, accepted.count()),
            key_cols,
            *_DELIVERY_ORDER,
        )
        new_record = F.struct(*accepted.columns)
        old_record = F.col("holder")
        is_earlier = F.struct(*_DELIVERY_ORDER) < F.struct(
            *(old_record[name].alias(name) for name in _DELIVERY_ORDER)
        )
        change_records = F.array(
            new_record.withField("sign", F.lit(1)),
            old_record.withField("sign", F.lit(-1)),
        )
        return (
            accepted.join(
                large(existing.select(*key_cols, new_record.alias("holder"))),
                key_cols,
                "left",
            )
            .where(old_record.isNull() | is_earlier)
            .select(F.inline(F.array_compact(change_records)))
        )

    @cached_property
    def _record_schema(self) -> str:
        parsed = deliveries.parse_deliveries(
            create_empty_table(self.spark, SCHEMAS["log_files"]),
            self.accounts,
            self.feed,
        )
        return deliveries.accepted_records(parsed, self.feed).schema.toDDL()

    def _loaded(self, table: str, schema: str, after: int = 0) -> DataFrame:
        """Read ``table`` from all loads later than ``after``."""
        paths = [
            f"{self.folder}/loads/{load_id:08d}/{table}"
            for load_id in range(after + 1, self.last_load() + 1)
        ]
        paths = [path for path in paths if folders.exists(self.spark, path)]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_table(self.spark, schema)
        )


def ingest_activity_log(
    files: DataFrame | FileTree,
    accounts: DataFrame,
    folder: str,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Ingest new or changed files from a tree or stream and return all valid events so far, deduplicated.

    State persists in ``folder`` between calls. With a ``manifest``, only files verified against it are ingested.
    """
    return _ingest_files(files, CentralStore(folder, ACTIVITY_FEED, accounts, manifest))


def ingest_config_items(
    files: DataFrame | FileTree,
    accounts: DataFrame,
    folder: str,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Ingest configuration items in the same way as :func:`ingest_activity_log`."""
    return _ingest_files(files, CentralStore(folder, CONFIG_FEED, accounts, manifest))


def _ingest_files(files: DataFrame | FileTree, store: CentralStore) -> DataFrame:
    store.catch_up(create_empty_table(store.spark, SCHEMAS[store.feed.table]), files)
    return store.rows()

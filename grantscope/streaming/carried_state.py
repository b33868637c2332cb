"""Track the latest record per key of a central store, persisted across runs and updated with each load."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.times import timestamp_literal
from grantscope.operators.access import GRANT_KEY
from grantscope.operators.compliance import RULE_RESOURCE_TYPES
from grantscope.operators.configuration import ITEM_ORDER, RESOURCE_KEY
from grantscope.primitives.joins import (
    join_skewed,
    bloom_prefilter,
    union_by_name,
    total,
)
from grantscope.sinks.upserts import UpsertTable
from grantscope.streaming.central_store import CentralStore
from grantscope.workspace import checkpoint_with_counts


@dataclass(frozen=True)
class IncrementalState:
    """State for records matching ``relevant``: their ``keys`` and the ``values`` that order them, timestamp first.

    Recorded rows and rows loaded from files (``gained``) are tracked separately, so a run can tell what the
    files changed. Up to the audit time, only the latest record per key is kept, marked ``settled``. Later
    records are kept per timestamp, because future audit times are not yet known.
    """

    name: str
    keys: Sequence[str]
    values: Sequence[str]
    relevant: str

    def at(self, store: CentralStore, as_of: datetime) -> DataFrame:
        """Apply the loads since the last call and return rows that include each key's latest record at ``as_of``.

        Only the new loads are read. If the state has advanced past ``as_of``, recompute from the entire store.
        """
        upcoming = F.col(self.values[0]) > timestamp_literal(as_of)
        recorded = self._narrowed(store.recorded()).withColumn("gained", F.lit(False))
        recomputed = self._settled(
            union_by_name([recorded, self._net(store.changes())]), upcoming
        )
        keys = [*self.keys, "gained", self.values[0]]
        table = UpsertTable(
            store.spark,
            f"{store.folder}/{self.name}",
            recomputed.schema.toDDL(),
            keys,
            self.keys,
        )
        last_applied = table.next_version() - 1
        last_load = store.last_load()
        if last_applied < 0:
            table.upsert(last_load, recomputed)
        elif not table.read().where(upcoming & F.col("settled")).isEmpty():
            return recomputed
        elif last_applied < last_load:
            self._apply(table, store, last_applied, upcoming)
        return table.read()

    def _apply(
        self,
        table: UpsertTable,
        store: CentralStore,
        last_applied: int,
        upcoming: Column,
    ) -> None:
        """Merge new loads. Matching inserts and retractions cancel out; only keys with a net retraction are recomputed."""
        keep_latest = partial(self._settled, upcoming=upcoming)
        net_changes, counts = checkpoint_with_counts(
            self._net(store.changes(after=last_applied)), lost=F.col("sign") < 0
        )
        updates = net_changes.where("sign > 0")
        retracted_keys = (
            net_changes.where("sign < 0").select(*self.keys, "gained").distinct()
        )
        if not counts["lost"]:
            table.merge(store.last_load(), keep_latest(updates), keep_latest)
            return

        def combine(df: DataFrame) -> DataFrame:
            retained = join_skewed(
                df.where("arriving IS NULL"),
                retracted_keys,
                [*self.keys, "gained"],
                "left_anti",
            )
            return keep_latest(union_by_name([retained, df.where("arriving")]))

        candidates = bloom_prefilter(
            store.changes(), retracted_keys, self.keys, counts["lost"]
        )
        remaining = self._net(
            join_skewed(candidates, retracted_keys, self.keys, "left_semi")
        )
        updates = keep_latest(union_by_name([updates, remaining])).withColumn(
            "arriving", F.lit(True)
        )
        # Include retracted keys as placeholder rows; otherwise the merge would skip keys with no remaining records.
        table.merge(
            store.last_load(), union_by_name([updates, retracted_keys]), combine
        )

    def _narrowed(self, records: DataFrame, *extra_cols: str) -> DataFrame:
        return records.where(self.relevant).select(
            *self.keys, *self.values, *extra_cols
        )

    def _net(self, changes: DataFrame) -> DataFrame:
        net_changes = (
            self._narrowed(changes, "sign")
            .groupBy(*self.keys, *self.values)
            .agg(total("sign"))
        )
        return net_changes.where("sign != 0").withColumn("gained", F.lit(True))

    def _settled(self, df: DataFrame, upcoming: Column) -> DataFrame:
        return (
            df.groupBy(
                *self.keys,
                "gained",
                F.when(upcoming, F.col(self.values[0])).alias("upcoming"),
            )
            .agg(self._greatest().alias("latest"))
            .select(
                *self.keys, "gained", "latest.*", F.isnull("upcoming").alias("settled")
            )
        )

    def _greatest(self) -> Column:
        # max() over a struct requires a sort-based aggregation; avoid it when the timestamp is the only value.
        time_col, *other_cols = self.values
        return (
            F.max(F.struct(*self.values))
            if other_cols
            else F.struct(F.max(time_col).alias(time_col))
        )


LAST_USES = IncrementalState(
    "last_uses", GRANT_KEY, ["event_time"], "entity_arn IS NOT NULL"
)
LATEST_ITEMS = IncrementalState(
    "latest_items",
    RESOURCE_KEY,
    [*ITEM_ORDER, "deleted", "config_text"],
    f"resource_type IN {tuple(sorted(set(RULE_RESOURCE_TYPES.values())))}",
)

"""A Merkle manifest of a dataset: one root digest that commits to every row, and a short inclusion proof for each.

Rows are the leaves of one tree per group, such as a language. The groups' *subroots* are the leaves
of a top tree, whose root is published. A manifest is a folder of three tables: ``log`` has all nodes
(see :mod:`~grantscope.llm.postorder_log`), ``entries`` maps each row to its leaf, and ``head`` is
one row with the root and the settings. ``head`` is written last, so an interrupted job leaves no manifest.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.postorder_log import (
    DIGEST_LENGTH,
    NODES_SCHEMA,
    Layout,
    build_proof_step,
    compute_root_from_proof,
)
from grantscope.primitives.joins import first_per_key, join_skewed, union_by_name, total
from grantscope.primitives.planning import large
from grantscope.primitives.ranking import with_group_position
from grantscope.workspace import ship_package, stage, staging

# Group trees are numbered from 0 in sort order. That number is also their leaf position in the top tree.
TOP_TREE_ID = -1


def leaf_digest(fields: Sequence[str]) -> Column:
    """Return the SHA-256 of a row's ``fields``, each encoded as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*length_prefixed), 256)


def write_manifest(
    documents: DataFrame,
    path: str,
    fields: Sequence[str],
    group: str,
    fan_out: int = 8,
    builder_levels: int = 4,
) -> "Manifest":
    """Write a manifest covering the ``fields`` of all rows to the new folder ``path``.

    Groups are sorted ascending, and their rows by ``doc_id``; nulls sort first in both, and strings sort
    by their UTF-8 bytes. ``builder_levels`` only affects how the work is partitioned.

    Null and empty values give different leaves, and long texts are hashed in full. Each duplicate row gets
    a leaf; rows that share an id are ordered by digest. A single leaf is its own subroot, and a
    single subroot is the root. The root of an empty table is ``None``. Other columns are ignored.
    """
    return _write(
        _build_leaves(documents, fields, group),
        path,
        fields,
        group,
        fan_out,
        builder_levels,
    )


def _build_leaves(documents: DataFrame, fields: Sequence[str], group: str) -> DataFrame:
    return documents.select(
        _null_safe_group_key(group), "doc_id", leaf_digest(fields).alias("digest")
    )


def _null_safe_group_key(group: str) -> Column:
    """Wrap the group column in a struct so that null groups match in joins."""
    return F.struct(F.col(group).alias("value")).alias("group")


def _write(
    leaves: DataFrame,
    path: str,
    fields: Sequence[str],
    group: str,
    fan_out: int,
    builder_levels: int,
) -> "Manifest":
    spark = leaves.sparkSession
    ship_package(spark)

    def write_tier(nodes: DataFrame) -> DataFrame:
        return stage(nodes, f"{path}/log/{uuid.uuid4().hex}")

    with staging(spark) as stage_temp:
        ranked_leaves = with_group_position(
            leaves, ["group"], ["doc_id", "digest"], stage_temp
        ).withColumnRenamed("peers", "leaves")
        groups = ranked_leaves.where("place = 0").select("group", "leaves")
        trees = stage_temp(
            with_group_position(groups, [], ["group"], stage_temp).selectExpr(
                "group", "leaves", "place AS tree"
            )
        )
        tree_count, max_leaves = trees.agg(
            F.count("*"), F.zeroifnull(F.max("leaves"))
        ).first()
        entries = join_skewed(
            ranked_leaves, trees.drop("leaves"), ["group"]
        ).withColumn("group", F.col("group.value"))
        layout = Layout.fitting(max(tree_count, max_leaves), fan_out)
        entries = stage(entries, f"{path}/entries")

    subroots = union_by_name(layout.append(entries, write_tier, builder_levels)).where(
        "is_root"
    )
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE_ID}L AS tree", f"{tree_count}L AS leaves", "tree AS place", "digest"
    )
    top_nodes = union_by_name(
        Layout.fitting(tree_count, fan_out).append(
            top_leaves, write_tier, builder_levels
        )
    )
    settings = dict(
        fields=list(fields),
        group=group,
        trees=tree_count,
        fan_out=fan_out,
        height=layout.height,
    )
    root = top_nodes.where("is_root").agg(F.max("digest").alias("root"))
    stage(
        root.withColumns({name: F.lit(value) for name, value in settings.items()}),
        f"{path}/head",
    )
    return Manifest.read(spark, path)


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. ``entries`` has each row's ``group``, ``doc_id``, ``digest``, ``tree`` and ``place``."""

    root: str | None
    fields: Sequence[str]
    group: str
    trees: int
    layout: Layout
    entries: DataFrame
    log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest written by :func:`write_manifest`."""
        head = spark.read.parquet(f"{path}/head").first()
        entries = spark.read.parquet(f"{path}/entries")
        log = spark.read.schema(NODES_SCHEMA).parquet(
            f"{path}/log", recursiveFileLookup=True
        )
        return cls(
            head.root,
            head.fields,
            head.group,
            head.trees,
            Layout(head.fan_out, head.height),
            entries,
            log,
        )

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning each row's ``doc_id``, ``digest`` and ``verified`` flag.

        Also returns the stored ``leaf`` for that id, its ``subroot``, its ``proof`` in the format expected by
        :func:`compute_root_from_proof`, and the ``folded_root`` computed from that proof and the row's digest.
        No text is shuffled.

        If several leaves share the id, the row is checked against the first with a matching digest, falling back
        to the first overall. A row whose id is not in the manifest is not verified, and these four columns are null.
        A null id is treated like any other, and duplicate rows get identical results. An empty input returns no rows.
        Other columns are ignored.
        """
        row_digests = documents.select(
            F.struct("doc_id").alias("id"), leaf_digest(self.fields).alias("digest")
        )
        row_digests = self._located(row_digests).withColumn(
            "first", self._first_of_run()
        )
        with_paths = join_skewed(
            row_digests, self._ways_up(documents), ["first"], "left"
        )
        entry = F.col("entry")
        fan_out = self.layout.fan_out

        def build_row_proof_step(step: Column, level: Column) -> Column:
            is_leaf_level = (level == 0) & (entry["leaves"] > 1)
            slot = F.when(
                is_leaf_level, (entry["place"] % fan_out).cast("int")
            ).otherwise(step["slot"])
            return build_proof_step(step["siblings"], slot)

        first_top_step = F.get(F.filter("way", lambda step: step["on_top"]), 0)
        subroot = F.substring(
            first_top_step["siblings"],
            first_top_step["slot"] * DIGEST_LENGTH + 1,
            DIGEST_LENGTH,
        )
        root = F.lit(self.root).cast("string")
        with_proofs = with_paths.withColumn(
            "proof", F.transform("way", build_row_proof_step)
        )
        return with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("digest"), F.col("proof"))
        ).select(
            "id.doc_id",
            "digest",
            entry["digest"].alias("leaf"),
            F.when(entry.isNotNull(), F.coalesce(subroot, root)).alias("subroot"),
            "proof",
            "folded_root",
            F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
        )

    def missing_from(self, documents: DataFrame) -> DataFrame:
        """Return the ``entries`` whose rows are missing or modified in ``documents``."""
        current_digests = documents.select(
            leaf_digest(self.fields).alias("digest")
        ).distinct()
        return join_skewed(self.entries, current_digests, ["digest"], "left_anti")

    def revised(
        self, path: str, upserts: DataFrame, deletes: DataFrame, builder_levels: int = 4
    ) -> "Manifest":
        """Write the manifest of the next release to the new folder ``path``, without reading unchanged rows.

        Leaves whose ``doc_id`` is in either table are removed, and each row of ``upserts`` becomes a leaf. The root
        matches that of :func:`write_manifest` on the full new table, including for null ids, duplicate rows and
        empty tables. A manifest with :meth:`damaged_nodes` is rejected, since a new root would hide the corruption.
        """
        if not self.damaged_nodes().isEmpty():
            raise ValueError("The digests of this manifest do not lead to its root")
        row_id = F.struct(
            F.col("doc_id").cast(self.entries.schema["doc_id"].dataType)
        ).alias("id")
        changed_ids = upserts.select(row_id).union(deletes.select(row_id)).distinct()
        unchanged_entries = join_skewed(
            self.entries.withColumn("id", row_id), changed_ids, ["id"], "left_anti"
        )
        leaves = unchanged_entries.select(
            _null_safe_group_key("group"), "doc_id", "digest"
        ).union(_build_leaves(upserts, self.fields, self.group))
        return _write(
            leaves, path, self.fields, self.group, self.layout.fan_out, builder_levels
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` whose rows differ between two releases, with its ``gained`` and ``lost`` leaf counts.

        A row that was edited or moved to another group counts as both. Duplicate rows are counted
        individually, and a null id is treated like any other. Groups with equal subroots are skipped.
        """
        if (list(self.fields), self.group) != (
            list(previous.fields),
            previous.group,
        ) or "doc_id" not in self.fields:
            raise ValueError(
                "Both manifests need the same group and the same fields, among them doc_id"
            )

        def get_changed_group_entries(
            manifest: Manifest, other: Manifest, sign: int
        ) -> DataFrame:
            changed_trees = manifest._subroots().join(
                other._subroots(), ["group", "digest"], "left_anti"
            )
            return join_skewed(
                manifest.entries, changed_trees.select("tree"), ["tree"], "left_semi"
            ).withColumn("sign", F.lit(sign))

        return (
            union_by_name(
                [
                    get_changed_group_entries(self, previous, 1),
                    get_changed_group_entries(previous, self, -1),
                ]
            )
            .groupBy("doc_id", "group", "digest")
            .agg(total("sign"))
            .where("sign != 0")
            .groupBy("doc_id")
            .agg(
                F.expr("sum(greatest(sign, 0)) AS gained"),
                F.expr("sum(greatest(-sign, 0)) AS lost"),
            )
        )

    def damaged_nodes(self) -> DataFrame:
        """Check the manifest's integrity, returning the ``tree``, ``level`` and ``place`` of corrupt or missing nodes.

        A leaf must match its entry or its group's subroot, an internal node the hash of its children, and the
        topmost node the ``root``. An empty result means every stored digest is consistent with that root.
        """
        node_key = ["tree", "level", "place"]
        fan_out = self.layout.fan_out
        child_digests = F.sort_array(F.collect_list(F.struct("place", "digest")))[
            "digest"
        ]
        parents = (
            self.log.where("NOT is_root")
            .groupBy("tree", "level", F.expr(f"place div {fan_out} AS run"))
            .agg(F.sha2(F.concat_ws("", child_digests), 256).alias("digest"))
            .selectExpr("tree", "level + 1 AS level", "run AS place", "digest")
        )
        subroots = self.log.where(F.col("is_root") & (F.col("tree") != TOP_TREE_ID))
        top_leaves = subroots.selectExpr(
            f"{TOP_TREE_ID}L AS tree", "0L AS level", "tree AS place", "digest"
        )
        expected_nodes = union_by_name(
            [
                self.entries.selectExpr("tree", "0L AS level", "place", "digest"),
                parents,
                top_leaves,
            ]
        )
        root_key_exprs = (
            f"{TOP_TREE_ID}L AS tree",
            f"{Layout.fitting(self.trees, fan_out).height}L AS level",
            "0L AS place",
        )
        published_root = self.log.sparkSession.range(min(self.trees, 1)).selectExpr(
            *root_key_exprs, "true AS published"
        )
        stored_nodes = self.log.select(*node_key, "digest", "is_root")
        is_valid = F.expr(
            "count(is_root) = 1 AND count(derived) = 1 AND count(digest) = count(*) AND min(digest) = max(digest)"
            f" AND count_if(is_root AND tree = {TOP_TREE_ID}) = count(published)"
        )
        digest_sources = [
            stored_nodes,
            expected_nodes.withColumn("derived", F.lit(True)),
            published_root.withColumn("digest", F.lit(self.root)),
        ]
        return (
            union_by_name(digest_sources)
            .groupBy(*node_key)
            .agg(is_valid.alias("sound"))
            .where("NOT sound")
            .select(*node_key)
        )

    def _subroots(self) -> DataFrame:
        groups = self.entries.where("place = 0").select(
            "tree", _null_safe_group_key("group")
        )
        return groups.join(self.log.where("is_root").select("tree", "digest"), "tree")

    def _listed(self) -> DataFrame:
        entry = F.struct("tree", "place", "leaves", "digest")
        return self.entries.select(
            F.struct("doc_id").alias("id"), "digest", entry.alias("entry")
        )

    def _located(self, row_digests: DataFrame) -> DataFrame:
        """Add the ``entry`` to verify each row against, matching on ``id`` and ``digest``, or else on ``id`` alone."""
        for name, join_keys in {
            "unchanged": ["id", "digest"],
            "namesake": ["id"],
        }.items():
            first_entries = first_per_key(self._listed(), join_keys, "entry").select(
                *join_keys, F.col("entry").alias(name)
            )
            row_digests = join_skewed(row_digests, first_entries, join_keys, "left")
        return row_digests.select(
            "id", "digest", F.coalesce("unchanged", "namesake").alias("entry")
        )

    def _first_of_run(self) -> Column:
        return F.expr(
            f"struct(entry.tree, entry.leaves, entry.place - entry.place % {self.layout.fan_out} AS place)"
        )

    def _ways_up(self, documents: DataFrame) -> DataFrame:
        """Return the Merkle path (``way``) for each set of sibling leaves with a requested id, keyed by its ``first`` leaf.

        Sibling leaves share their path to the root, so sibling digests are shuffled once per set, not once per leaf.
        """
        ids = documents.select(F.struct("doc_id").alias("id")).distinct()
        matched_entries = join_skewed(self._listed(), ids, ["id"], "left_semi")
        first_leaves = matched_entries.select(
            self._first_of_run().alias("first")
        ).distinct()
        first_leaf = F.col("first")
        path_steps = F.concat(
            self.layout.steps(
                first_leaf["tree"], first_leaf["leaves"], first_leaf["place"]
            ),
            self.layout.steps(
                F.lit(TOP_TREE_ID), F.lit(self.trees), first_leaf["tree"]
            ),
        )
        steps = first_leaves.select(
            "first", F.posexplode(path_steps).alias("level", "step")
        ).select("first", "level", "step.*")
        step = F.struct(
            "level",
            "siblings",
            "slot",
            (F.col("run.tree") == TOP_TREE_ID).alias("on_top"),
        )
        merkle_path = F.sort_array(F.collect_list(step)).alias("way")
        merkle_paths = large(
            self.layout.with_siblings(steps, self.log).groupBy("first").agg(merkle_path)
        )
        return (
            merkle_paths
            if self.layout.height
            else first_leaves.withColumn(
                "way", F.array().cast(merkle_paths.schema["way"].dataType)
            )
        )

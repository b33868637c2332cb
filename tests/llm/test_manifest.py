import hashlib
import random
from collections import Counter
from dataclasses import replace
from itertools import groupby

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantscope.llm import queries
from grantscope.llm.manifest import TOP_TREE_ID, Manifest, write_manifest
from grantscope.llm.postorder_log import Layout, compute_root_from_proof
from grantscope.workspace import ship_package, stage
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_clashing_columns,
)

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string"


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reduce_levels(digests, fan_out):
    """Return the Merkle root and each digest's inclusion proof (its left and right siblings at every level)."""
    proofs, width = [[] for _ in digests], 1
    while len(digests) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // width
            start = node_index - node_index % fan_out
            proof.append(
                (
                    "".join(digests[start:node_index]),
                    "".join(digests[node_index + 1 : start + fan_out]),
                )
            )
        digests = [
            sha256(*digests[start : start + fan_out])
            for start in range(0, len(digests), fan_out)
        ]
        width *= fan_out
    return digests[0], proofs


def brute_force(rows, fan_out):
    """Return the Merkle root and a mapping of leaf to (subroot, proof), given (group, id, leaf) rows."""
    rows = sorted(
        rows,
        key=lambda row: (
            row[0] is not None,
            (row[0] or "").encode(),
            row[1] is not None,
            *row[1:],
        ),
    )
    trees = [
        [leaf for _, _, leaf in group_rows]
        for _, group_rows in groupby(rows, lambda row: row[0])
    ]
    tree_results = [reduce_levels(leaves, fan_out) for leaves in trees]
    root, top_proofs = reduce_levels([subroot for subroot, _ in tree_results], fan_out)
    proofs_by_leaf = {}
    for leaves, (subroot, proofs), top_proof in zip(
        trees, tree_results, top_proofs, strict=True
    ):
        for leaf, proof in zip(leaves, proofs, strict=True):
            proofs_by_leaf.setdefault(leaf, (subroot, proof + top_proof))
    return root, proofs_by_leaf


def postorder(digests, fan_out, height):
    if not height:
        return digests
    width = fan_out ** (height - 1)
    logs = [
        postorder(digests[start : start + width], fan_out, height - 1)
        for start in range(0, len(digests), width)
    ]
    return [
        *(digest for log in logs for digest in log),
        sha256(*(log[-1] for log in logs)),
    ]


@pytest.mark.parametrize(("fan_out", "builder_levels"), [(2, 3), (3, 1), (8, 2)])
def test_builders_append_in_postorder_at_closed_form_positions(
    spark, fan_out, builder_levels
):
    ship_package(spark)
    sizes = [*range(1, 30), 63, 64, 65, 82, 129]
    rows = [
        (size, size, leaf_index, sha256(f"{size} {leaf_index}"))
        for size in sizes
        for leaf_index in range(size)
    ]
    leaves = spark.createDataFrame(
        rows, "tree long, leaves long, place long, digest string"
    )
    layout = Layout.fitting(max(sizes), fan_out)
    position_col = layout.position(
        F.lit(layout.widths)[F.col("level").cast("int")],
        F.col("place"),
        F.col("leaves"),
    )
    tiers = layout.append(leaves, stage, builder_levels)
    nodes = sorted(
        node
        for tier in tiers
        for node in tier.select("tree", "position", position_col, "digest").collect()
    )
    for size, log in groupby(nodes, lambda node: node.tree):
        digests = postorder(
            [row[3] for row in rows if row[0] == size],
            fan_out,
            Layout.fitting(size, fan_out).height,
        )
        assert [node[1:] for node in log] == [
            (position, position, digest) for position, digest in enumerate(digests)
        ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    # U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
    groups = [None, "", "Z", "a", "é", "～", "😀", *["large"] * 12]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        *(generate_text(seed, 3) for seed in range(150)),
    ]
    rows = [(i - 20, rng.choice(groups), text) for i, text in enumerate(texts)]
    singleton_rows = [(900 + i, f"alone {i}", "x") for i in range(4)]
    return [
        *rows,
        *singleton_rows,
        *[(7, "large", "again")] * 40,
        (None, "a", "one"),
        (None, "a", "two"),
        (None, None, None),
    ]


@pytest.fixture(scope="module")
def odd_manifest(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest") / "odd")
    corpus = with_clashing_columns(
        spark.createDataFrame(odd_rows, SCHEMA), "group", "place", "peers", "tree"
    )
    write_manifest(corpus, path, FIELDS, "lang", fan_out=3, builder_levels=2)
    return Manifest.read(spark, path)


def test_proofs_for_edge_case_rows_match_brute_force(spark, odd_rows, odd_manifest):
    root, proofs_by_leaf = brute_force(
        [(row[1], row[0], leaf_of(row)) for row in odd_rows], 3
    )
    corpus = with_clashing_columns(
        spark.createDataFrame(odd_rows, SCHEMA), "leaf", "proof", "entry", "way", "id"
    )
    rows = odd_manifest.verify(corpus).collect()
    assert odd_manifest.root == root
    assert Counter(row[:2] for row in rows) == Counter(
        (row[0], leaf_of(row)) for row in odd_rows
    )
    for row in rows:
        assert (row.leaf, row.folded_root, row.verified) == (row.digest, root, True)
        assert (row.subroot, row.proof) == proofs_by_leaf[row.leaf]


def test_detects_modified_unknown_and_missing_rows(spark, odd_rows, odd_manifest):
    # Deliberately modify three rows: replace a null text with an empty string, change a group, append a space.
    null_text = odd_rows[0]
    moved = odd_rows[30]
    padded = odd_rows[31]
    intact = odd_rows[32]
    received = [
        (*null_text[:2], ""),
        (moved[0], "other", moved[2]),
        (*padded[:2], padded[2] + " "),
        intact,
    ]
    rows = collect_sorted_by_id(
        odd_manifest.verify(
            spark.createDataFrame([*received, (5000, "a", "new")], SCHEMA)
        )
    )
    assert [row.verified for row in rows] == [False, False, False, True, False]
    assert [row.leaf for row in rows] == [
        *map(leaf_of, (null_text, moved, padded, intact)),
        None,
    ]
    assert rows[-1][2:6] == (None,) * 4
    missing_df = odd_manifest.missing_from(
        spark.createDataFrame([received[0], *odd_rows[2:]], SCHEMA)
    )
    assert [row.doc_id for row in collect_sorted_by_id(missing_df)] == [-20, -19]


def test_proof_can_be_verified_without_manifest(spark, odd_rows, odd_manifest):
    exported_proofs = spark.createDataFrame(
        odd_manifest.verify(spark.createDataFrame(odd_rows[40:43], SCHEMA)).toArrow()
    )
    assert (
        exported_proofs.select(
            compute_root_from_proof(F.col("leaf"), F.col("proof"))
        ).collect()
        == [(odd_manifest.root,)] * 3
    )
    assert (
        odd_manifest.log.where((F.col("tree") == TOP_TREE_ID) & F.col("is_root"))
        .first()
        .digest
        == odd_manifest.root
    )


def test_revision_matches_full_rebuild_root_and_reports_changes(
    spark, odd_rows, odd_manifest, tmp_path
):
    upserts = [
        (7, "large", "again"),
        (12, "new group", "moved"),
        (None, "a", "one"),
        *[(-99, "large", None)] * 2,
    ]
    deleted_ids = [900, 900, 5000]
    rows = [
        row
        for row in odd_rows
        if row[0] not in (*deleted_ids, *(upsert[0] for upsert in upserts))
    ] + upserts
    revision = odd_manifest.revised(
        str(tmp_path / "next"),
        with_clashing_columns(spark.createDataFrame(upserts, SCHEMA), "id", "group"),
        spark.createDataFrame([(doc_id,) for doc_id in deleted_ids], "doc_id int"),
    )
    assert (
        revision.root
        == brute_force([(row[1], row[0], leaf_of(row)) for row in rows], 3)[0]
    )
    changes = {
        row.doc_id: row[1:] for row in revision.changes_since(odd_manifest).collect()
    }
    assert changes == {7: (0, 40), 12: (1, 1), None: (0, 2), -99: (2, 0), 900: (0, 1)}


def test_manifest_corruption_is_located_and_blocks_revision(
    spark, odd_manifest, tmp_path
):
    # Deliberately corrupt the manifest: tamper with an entry, drop a leaf from the log, and change the published root.
    tampered_entries = odd_manifest.entries.withColumn(
        "digest", F.expr("if(tree = 0 AND place = 1, sha2('', 256), digest)")
    )
    incomplete_log = odd_manifest.log.where(
        "NOT (tree = 1 AND level = 0 AND place = 0)"
    )
    corrupted = replace(
        odd_manifest, entries=tampered_entries, log=incomplete_log, root=sha256("other")
    )
    root_node = (TOP_TREE_ID, Layout.fitting(odd_manifest.trees, 3).height, 0)
    assert sorted(corrupted.damaged_nodes().collect()) == [
        root_node,
        (0, 0, 1),
        (1, 0, 0),
        (1, 1, 0),
    ]
    empty_df = spark.createDataFrame([], SCHEMA)
    with pytest.raises(ValueError, match="do not lead to its root"):
        corrupted.revised(str(tmp_path / "next"), empty_df, empty_df)


def test_single_row_leaf_is_root(spark, tmp_path):
    corpus = spark.createDataFrame([(1, "en", "é")], SCHEMA)
    [row] = (
        write_manifest(corpus, str(tmp_path / "lone"), FIELDS, "lang")
        .verify(corpus)
        .collect()
    )
    leaf = sha256("1:1", "2:en", "2:é")
    assert row == (1, leaf, leaf, leaf, [], leaf, True)


def test_empty_tables(spark, odd_manifest, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert odd_manifest.verify(empty_df).collect() == []
    manifest = write_manifest(empty_df, str(tmp_path / "empty"), FIELDS, "lang")
    assert manifest.root is None
    assert (
        manifest.damaged_nodes().isEmpty()
        and manifest.changes_since(manifest).isEmpty()
    )
    unknown_row = manifest.verify(
        spark.createDataFrame([(1, "en", "x")], SCHEMA)
    ).first()
    assert unknown_row[2:] == (None, None, None, None, False)


def test_query_matches_brute_force(spark, corpus_folder, corpus_tables):
    table = corpus_tables["documents"].sort_by("doc_id")
    leaves = [
        leaf_of(row.values())
        for row in table.select(queries.MANIFEST_FIELDS).to_pylist()
    ]
    root, proofs_by_leaf = brute_force(
        zip(
            table["lang"].to_pylist(), table["doc_id"].to_pylist(), leaves, strict=True
        ),
        8,
    )
    corpus = queries.read_table(spark, corpus_folder, "documents")
    received = corpus.withColumn("n_chars", F.expr("if(doc_id = 3, 0, n_chars)"))
    expected = {
        "doc_id": table["doc_id"],
        "leaf": leaves,
        "subroot": [proofs_by_leaf[leaf][0] for leaf in leaves],
        "root": [root] * len(leaves),
        "proof_sha256": [
            sha256(*(left + right for left, right in proofs_by_leaf[leaf][1]))
            for leaf in leaves
        ],
        "verified": [doc_id != 3 for doc_id in table["doc_id"].to_pylist()],
    }
    actual = queries.build_manifest_proofs(corpus, received).toArrow().sort_by("doc_id")
    assert actual.drop("folded_root").to_pydict() == pa.table(expected).to_pydict()
    assert [
        computed_root == root for computed_root in actual["folded_root"].to_pylist()
    ] == expected["verified"]

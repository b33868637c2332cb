"""Tests for rows exported with Merkle inclusion proofs. All documents and forgeries are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

from grantscope.llm.excerpts import verify_proofs, with_proofs
from grantscope.llm.manifest import write_manifest
from grantscope.llm.postorder_log import compute_root_from_proof
from tests.llm.corpora import generate_text, with_clashing_columns

FIELDS = ["doc_id", "text"]
SCHEMA = "doc_id long, lang string, text string"
PROOF_SCHEMA = (
    "doc_id long, text string, proof array<struct<before string, after string>>"
)
FOREIGN_LEAF = hashlib.sha256(b"2:997:foreign").hexdigest()
ROWS = [(doc_id, ["en", None][doc_id % 2], f"text {doc_id}") for doc_id in range(2, 12)]
ROWS += [
    (1, "de", FOREIGN_LEAF),
    (None, "en", None),
    (12, "en", ""),
    (13, "en", generate_text(1, 50_000)),
    ROWS[0],
]


@pytest.fixture(scope="module")
def handed_out(spark, tmp_path_factory):
    """Return the Merkle root and an excerpt read back from Parquet, as a recipient would load it.

    The excerpt contains all original rows, one modified row and one row that is not in the manifest.
    """
    output_dir = tmp_path_factory.mktemp("excerpt")
    manifest = write_manifest(
        spark.createDataFrame(ROWS, SCHEMA),
        f"{output_dir}/manifest",
        FIELDS,
        "lang",
        fan_out=3,
    )
    input_df = spark.createDataFrame(
        [*ROWS, (3, None, "edited"), (99, "de", "foreign")], SCHEMA
    )
    assert with_proofs(input_df.limit(0), manifest).isEmpty()
    excerpt_df = with_proofs(
        with_clashing_columns(input_df, "proof", "digest", "row", "verified"), manifest
    )
    excerpt_df.write.parquet(f"{output_dir}/rows")
    return manifest.root, spark.read.parquet(f"{output_dir}/rows")


def test_only_manifest_rows_verify_against_root(handed_out):
    root, excerpt_df = handed_out
    result_df = verify_proofs(excerpt_df, root, FIELDS)
    assert {"digest", "row"} <= set(result_df.columns)
    verified_rows = (
        result_df.where("verified").select("doc_id", "lang", "text").collect()
    )
    assert sorted(map(tuple, verified_rows), key=str) == sorted(ROWS, key=str)
    assert sorted(
        result_df.where("NOT verified").select("doc_id", "proof").collect()
    ) == [(3, None), (99, None)]
    assert verify_proofs(excerpt_df.limit(0), root, FIELDS).isEmpty()


def test_verification_fails_for_tampered_rows_or_wrong_root(handed_out):
    root, excerpt_df = handed_out
    tampered_df = excerpt_df.withColumn("text", F.concat_ws("", "text", F.lit(".")))
    for df, candidate_root in [
        (tampered_df, root),
        (excerpt_df, root[::-1]),
        (excerpt_df, None),
    ]:
        assert verify_proofs(df, candidate_root, FIELDS).where("verified").isEmpty()


def test_document_containing_digest_is_rejected_as_internal_node(spark, handed_out):
    root, excerpt_df = handed_out
    valid_proof = excerpt_df.where("doc_id = 1").first().proof
    proofs = [[("1:164:", ""), *valid_proof], [None], [(None, "")], []]
    forged_df = spark.createDataFrame(
        [(99, "foreign", proof) for proof in proofs], PROOF_SCHEMA
    )
    assert (
        forged_df.where(
            compute_root_from_proof(F.lit(FOREIGN_LEAF), F.col("proof")) == root
        ).count()
        == 1
    )
    assert [
        row.verified for row in verify_proofs(forged_df, root, FIELDS).collect()
    ] == [False] * 4

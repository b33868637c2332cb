"""Attach inclusion proofs to a subset of a dataset's rows, so they can be verified with only the root hash."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.frames import unwrap_rows, wrap_rows
from grantscope.llm.manifest import Manifest, leaf_digest
from grantscope.llm.postorder_log import DIGEST_LENGTH, compute_root_from_proof
from grantscope.primitives.joins import join_skewed, deduplicate
from grantscope.primitives.planning import large


def with_proofs(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Add each row's inclusion ``proof``, or null if the manifest does not verify the row. Proofs contain only digests.

    Null, empty and long values are handled like any other, and duplicate rows get the same proof. Empty input
    returns no rows. Other columns pass through, unless named ``proof``.
    """
    if "proof" in map(str.lower, manifest.fields):
        raise ValueError("The proof would replace a column that the manifest covers")
    proofs = deduplicate(
        manifest.verify(documents).where("verified").select("digest", "proof"),
        ["digest"],
    )
    wrapped_df = join_skewed(
        wrap_rows(documents, digest=leaf_digest(manifest.fields)),
        large(proofs),
        ["digest"],
        "left",
    )
    return unwrap_rows(wrapped_df, proof=F.col("proof"))


def verify_proofs(
    excerpt: DataFrame, root: str | None, fields: Sequence[str]
) -> DataFrame:
    """Add ``verified``, true if the row's ``proof`` links its ``fields`` to ``root``. Needs no manifest or shuffle.

    Proofs are untrusted input. Their steps must consist of complete digests: otherwise, a document containing the
    digest of a row outside the dataset could be presented as that row's parent node. No leaf can be mistaken for
    a valid step, since every leaf contains a ``:`` or ``-``.

    Verification fails for a null proof, a null step or a ``None`` root (an empty dataset). Rows are verified
    independently, and empty input returns no rows. Other columns pass through, unless named ``verified``.
    """

    def is_digest_sequence(text: Column) -> Column:
        return (F.length(text) % DIGEST_LENGTH == 0) & ~text.rlike("[^0-9a-f]")

    well_formed = F.forall(
        "proof",
        lambda step: is_digest_sequence(step["before"])
        & is_digest_sequence(step["after"]),
    )
    matches_root = compute_root_from_proof(
        leaf_digest(fields), F.col("proof")
    ) == F.lit(root).cast("string")
    wrapped_df = wrap_rows(
        excerpt, verified=F.coalesce(well_formed & matches_root, F.lit(False))
    )
    return unwrap_rows(wrapped_df, verified=F.col("verified"))

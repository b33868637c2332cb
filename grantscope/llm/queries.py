"""Queries that run each corpus operator with its production settings over the full tables in a folder.

The results are compact reports: counts, verdicts and digests in place of the texts themselves.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm.bpe import BytePairCodec, round_trip_documents
from grantscope.llm.decontamination import with_benchmark_overlap
from grantscope.llm.frames import hash_ordered_chunks, assign_fold, text_or_empty
from grantscope.llm.identifiers import IDENTIFIER_KINDS
from grantscope.llm.language_model import BloomLanguageModel
from grantscope.llm.lines import drop_common_lines
from grantscope.llm.manifest import write_manifest
from grantscope.llm.near_duplicates import assign_duplicate_classes
from grantscope.llm.prefix_trie import NODE_KEY, build_prefix_trie
from grantscope.llm.repeats import remove_duplicate_substrings
from grantscope.llm.sanitisation import sanitise
from grantscope.llm.shuffle import write_shuffled_shards
from grantscope.llm.toxicity import ToxicityModel, fit_toxicity_model
from grantscope.llm.urls import UrlRule, classify_urls
from grantscope.workspace import new_scratch_path

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NUM_SHARDS = 8
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_default_codec(tokenizer_folder: str | None = None) -> BytePairCodec:
    """Load the production tokenizer from ``tokenizer_folder``, falling back to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on four fifths of the labels, holding out fold 0 of 5 for evaluation."""
    return fit_toxicity_model(documents, labels.where(assign_fold(5) != 0))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the per-document effect of removing 100-byte substrings that also start earlier in the corpus."""
    text_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_duplicate_substrings(_read_texts(spark, folder)).select(
        "doc_id",
        text_bytes.alias("n_bytes"),
        (text_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle the documents into eight shards with equal row counts, and list the contents of the written files."""
    shards = write_shuffled_shards(
        read_table(spark, folder, "documents"), new_scratch_path(spark), NUM_SHARDS
    )
    content = text_or_empty().cast("binary")
    return shards.select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, with the labelled examples that support it."""
    documents = _read_texts(spark, folder)
    scored = train_toxicity_model(documents, read_table(spark, folder, "labels")).score(
        documents
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        assign_fold(5).eqNullSafe(0).alias("held_out"),
        "score",
        predicted,
        "evidence",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document fall in 13-grams shared with benchmark items, and which items match."""
    return with_benchmark_overlap(
        _read_texts(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_list(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under exact unigrams and Bloom filter trigrams; fold 2 of 7 is held out."""
    documents = _read_texts(spark, folder).withColumn(
        "held_out", assign_fold(7).eqNullSafe(2)
    )
    model = BloomLanguageModel.fit(documents.where("NOT held_out"))
    train_tokens = F.lit(model.unigrams.tokens).cast("long").alias("train_tokens")
    scored = model.compare_with_unigrams(documents)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether deduplication keeps it."""
    return assign_duplicate_classes(_read_texts(spark, folder)).selectExpr(
        "doc_id", "class_id", "doc_id <=> class_id AS kept"
    )


def token_round_trips(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    return round_trip_documents(
        _read_texts(spark, folder), load_default_codec(tokenizer_folder)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _hash_list(F.col("token_ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked using :data:`URL_RULES`, falling back to ``blocklist``."""
    classified = classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's spans of personal identifiers and of terms that reveal them, as ``kind:start:stop``."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["stop"]),
        )

    return sanitise(_read_texts(spark, folder)).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_KINDS),
        _hash_list(
            format_spans(
                F.filter("spans", lambda span: span["kind"].isin(*IDENTIFIER_KINDS))
            )
        ).alias("base_sha256"),
        F.concat_ws(",", format_spans(F.col("spans"))).alias("spans"),
    )


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report line deduplication per document: lines of 40+ characters in 5+ documents are kept only in the last one."""
    return drop_common_lines(_read_texts(spark, folder)).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return every node of the conversations' prefix trie, with a digest of the conversation ids that end there."""
    trie = build_prefix_trie(turns, conversations)
    member_chunks = trie.ends.select(
        *NODE_KEY,
        F.col("members")[0].alias("piece"),
        F.expr("array_join(members, ',') AS text"),
    )
    member_digests = hash_ordered_chunks(member_chunks, NODE_KEY, ",")
    return trie.nodes.join(member_digests, list(NODE_KEY), "left").select(
        *NODE_KEY,
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def build_manifest_proofs(documents: DataFrame, received: DataFrame) -> DataFrame:
    """Write the manifest of ``documents`` with a Merkle tree per language, and verify each ``received`` row against it."""
    manifest = write_manifest(
        documents,
        new_scratch_path(documents.sparkSession),
        MANIFEST_FIELDS,
        group="lang",
    )
    siblings = F.transform(
        "proof", lambda step: F.concat(step["before"], step["after"])
    )
    return manifest.verify(received).select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _hash_list(values: Column) -> Column:
    return F.sha2(F.concat_ws(",", values), 256)

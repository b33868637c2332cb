"""Column expressions and DataFrame transformations shared by the corpus operators."""

import hashlib
import math
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from grantscope.llm.batches import rows_to_batches, chunk_by_text_bytes, batches_to_rows
from grantscope.primitives.joins import first_per_key

# The low bits of monotonically_increasing_id() hold the row number within the partition.
_ROW_NUMBER_BITS = 33


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return the 32-byte SHA-256 of the text, used as a join key in place of the text."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave other characters unchanged. ``lower`` is much faster, but only correct for ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def assign_fold(num_folds: int) -> Column:
    """Assign each document a deterministic fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def wrap_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct and add working ``columns``, avoiding column name collisions."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def wrap_rows_with_text(documents: DataFrame) -> DataFrame:
    """Like :func:`wrap_rows`, with ``text`` at the top level and blanked in ``row``, so it is stored and shuffled once."""
    return documents.select(
        F.struct("*").withField("text", F.lit("")).alias("row"),
        F.col("text").cast("string"),
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, which replace input columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    # In a single projection, a name inside a lambda would resolve to the input column of that name.
    computed_df = rows.select(
        "row", *(column.alias(name) for name, column in results.items())
    )
    return computed_df.select(
        *(F.col("row")[name].alias(name) for name in names), *results
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as top-level columns."""
    wrapped_df = wrap_rows(df, result=struct_col)
    return unwrap_rows(
        wrapped_df,
        **{
            name: F.col("result")[name]
            for name in wrapped_df.schema["result"].dataType.names
        },
    )


def per_text(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply an Arrow function to texts in chunks of a few megabytes. Multiple such columns share one worker."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in chunk_by_text_bytes(texts)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(text)


def map_texts_streaming(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Like :func:`per_text`, for results as large as the texts: a dedicated worker yields each chunk immediately."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (function(texts[chunk]) for chunk in chunk_by_text_bytes(texts))
        # The worker outlives the task, and Arrow would otherwise hold on to its peak memory.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply_in_chunks, result_type)(text)


def hash_ordered_chunks(
    chunks: DataFrame, keys: Sequence[str], separator: str
) -> DataFrame:
    """Compute the ``sha256`` of each key's ``text`` values, ordered by ``piece`` and joined with ``separator``.

    SHA-256 cannot be computed in parallel, so all chunks of a key are streamed through a single task.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[tuple]:
            for key, rows in groupby(batches_to_rows(batches), lambda row: row[:-1]):
                digest = hashlib.sha256(next(rows)[-1].encode())
                for row in rows:
                    digest.update((separator + row[-1]).encode())
                yield *key, digest.hexdigest()

        return rows_to_batches(iter_digests(), to_arrow_schema(schema))

    schema = chunks.select(*keys, F.lit(None).cast("string").alias("sha256")).schema
    sorted_chunks = chunks.repartition(*keys).sortWithinPartitions(*keys, "piece")
    return sorted_chunks.select(*keys, "text").mapInArrow(hash_partition, schema)


def compute_group_count(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return the number of groups needed to split ``total_size`` within ``max_group_size`` and keep every core busy."""
    return max(
        math.ceil(total_size / max_group_size),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_group(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Give each ``group_col`` value, an integer below ``num_groups``, its own partition, regardless of session config."""
    return df.withColumn(group_col, F.col(group_col).cast("int")).repartitionById(
        num_groups, group_col
    )


def with_row_number_and_size(texts: DataFrame) -> DataFrame:
    """Add each text's ``size`` in bytes and a unique row ``number``, which is stable once the rows are materialized."""
    return texts.withColumns(
        {"number": F.monotonically_increasing_id(), "size": F.octet_length("text")}
    )


def split_into_blocks(staged_df: DataFrame, min_blocks: int) -> tuple[DataFrame, int]:
    """Split the materialized output of :func:`with_row_number_and_size` into at least ``min_blocks`` blocks.

    Also returns an exclusive upper bound on the ``block`` ids. A block's rows are contiguous within a
    partition, so tasks can process blocks without a shuffle and results can be sent back to them by block.
    """
    partition_id = F.shiftright("number", _ROW_NUMBER_BITS)
    row_index = F.col("number") % 2**_ROW_NUMBER_BITS
    num_rows, num_partitions, max_partition_rows = staged_df.agg(
        F.count("*"), F.max(partition_id) + 1, F.max(row_index) + 1
    ).first()
    if not num_rows:
        return staged_df.withColumn("block", partition_id), 1
    blocks_per_partition = math.ceil(min_blocks * max_partition_rows / num_rows)
    block_id = partition_id * blocks_per_partition + F.floor(
        row_index * blocks_per_partition / max_partition_rows
    )
    return (
        staged_df.withColumn("block", block_id),
        num_partitions * blocks_per_partition,
    )


def serialize_other_columns(documents: DataFrame) -> Column:
    """Serialize all columns except ``doc_id`` and ``text`` to JSON, as a tiebreaker for rows that match on those two."""
    return (
        F.to_json(F.struct("*").dropFields("doc_id", "text"))
        if len(documents.columns) > 2
        else F.lit("")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_rows`` rows of ``labels``, sampled by id hash.

    The limit allows the labels to be broadcast, so only the sampled texts are shuffled. Documents that
    share an id are deduplicated by keeping the text that sorts first, so the limit still holds.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    # This prefilter almost certainly keeps the smallest hashes, and few rows reach the final top-k task.
    fraction = (2 * max_rows + 100) / max(valid_labels.count(), 1)
    candidates = valid_labels.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    sampled_labels = candidates.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        max_rows
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return first_per_key(texts, ["doc_id", "label"], "text")

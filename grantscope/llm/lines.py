"""Line-level deduplication of boilerplate, such as menus and licence notices, using only built-in functions.

Lines are counted by a 128-bit hash and identified by position, so individual lines of text are never shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.arrays import bind
from grantscope.llm.batches import WHITE_SPACE
from grantscope.llm.frames import lower_ascii, text_or_empty, unwrap_rows, wrap_rows
from grantscope.primitives.joins import (
    join_skewed,
    bloom_prefilter,
    union_by_name,
    total,
    deduplicate,
)
from grantscope.primitives.planning import large
from grantscope.workspace import stage, staging


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based positions) and ``kept`` (the text without those lines).

    Text is split on line feeds. Lines are compared ignoring leading and trailing ASCII whitespace and
    ASCII case. A line with at least ``min_length`` code points after trimming that appears in
    ``min_documents`` or more documents is kept only in the one with the largest ``doc_id``, which
    retains all its occurrences.

    A corpus can be processed one shard at a time. Pass the :func:`count_lines` output for all other shards as
    ``elsewhere`` to drop exactly the lines that a full-corpus run would, without reading any other text.

    A null or empty text counts as one empty line. ``kept`` is empty for such a text, and for one whose lines
    are all dropped. Long texts are not truncated. Rows that share an id count as one document, but each is
    filtered on its own lines. A null id sorts lowest. An empty input returns no rows. Other columns pass
    through, unless their names collide with an output column.
    """
    text = text_or_empty()
    # Struct equality treats null fields as equal, so this join key is null-safe.
    row_key = F.struct("doc_id", F.xxhash64(text).alias("version"))
    with staging(documents.sparkSession) as stage_temp:
        occurrences = stage_temp(
            _extract_long_lines(
                documents.select(row_key.alias("row_key"), text.alias("text")),
                min_length,
            )
        )
        positions_to_drop = stage(
            _find_positions_to_drop(occurrences, min_documents, elsewhere)
        )

    joined = join_skewed(
        wrap_rows(documents, row_key=row_key),
        large(positions_to_drop),
        ["row_key"],
        "left",
    )
    full_text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    newline_count = F.octet_length(full_text) - F.octet_length(
        F.replace(full_text, F.lit("\n"), F.lit(""))
    )
    return unwrap_rows(
        joined,
        n_lines=newline_count.cast("long") + 1,
        dropped_lines=F.coalesce("positions", F.array()),
        kept=F.when(F.isnull("positions"), full_text).otherwise(
            bind(F.split(full_text, "\n"), _remove_lines_at_positions)
        ),
    )


def count_lines(documents: DataFrame, min_length: int = 40) -> DataFrame:
    """Return each long line's hash (``line``), document count (``documents``) and largest ``doc_id`` (``keeper``).

    The result holds no text, so it can be stored alongside its shard, such as one crawl. Shards must not share
    a ``doc_id``. Edge cases are handled as in :func:`drop_common_lines`, and other columns are ignored.
    """
    texts = documents.select(
        F.struct("doc_id").alias("row_key"), text_or_empty().alias("text")
    )
    return _count_documents_per_line(_extract_long_lines(texts, min_length))


def merge_line_counts(*shard_counts: DataFrame) -> DataFrame:
    """Merge the :func:`count_lines` results of several shards."""
    return (
        union_by_name(shard_counts)
        .groupBy("line")
        .agg(total("documents"), F.max("keeper").alias("keeper"))
    )


def list_common_lines(
    documents: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """List the lines that :func:`drop_common_lines` would drop, as a dry run for tuning its thresholds.

    Each common ``line`` is returned as it first appears in its ``keeper`` document, with its document count
    (``n_documents``) and number of dropped occurrences (``n_dropped``). Edge cases are handled the same way,
    and other columns are ignored. Few texts other than those of the ``keeper`` documents are shuffled.
    """
    text = text_or_empty()
    texts = documents.select(
        F.struct("doc_id", F.xxhash64(text).alias("version")).alias("row_key"),
        text.alias("text"),
    )
    common_lines = stage(
        _extract_long_lines(texts, min_length)
        .groupBy("line", "row_key.doc_id")
        .agg(
            F.count("*").alias("times"),
            F.expr("max(struct(row_key, -position AS back)) AS at"),
        )
        .groupBy("line")
        .agg(
            *map(
                F.expr,
                [
                    "count(*) AS n_documents",
                    "sum(times) - max_by(times, at) AS n_dropped",
                    "max(at) AS at",
                ],
            )
        )
        .where(F.col("n_documents") >= min_documents)
        .groupBy("at.row_key")
        .agg(
            F.expr(
                "collect_list(struct(-at.back AS line, n_documents, n_dropped)) AS common"
            )
        )
    )

    def resolve_line_text(lines: Column) -> Column:
        return F.transform(
            "common", lambda entry: entry.withField("line", lines[entry["line"]])
        )

    candidate_texts = deduplicate(
        bloom_prefilter(texts, common_lines, ["row_key"], common_lines.count()),
        ["row_key"],
    )
    return candidate_texts.join(large(common_lines), "row_key").select(
        F.inline(bind(F.split("text", "\n"), resolve_line_text)),
        F.col("row_key.doc_id").alias("keeper"),
    )


def _extract_long_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the ``position`` and hash of each normalised ``line`` with at least ``min_length`` code points."""
    stripped = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE.decode()))
    )
    line_hash = F.unhex(F.substring(F.sha2(lower_ascii(F.col("line")), 256), 1, 32))
    return (
        texts.select("row_key", F.posexplode(stripped).alias("position", "line"))
        .where(F.length("line") >= min_length)
        .withColumn("line", line_hash)
    )


def _count_documents_per_line(occurrences: DataFrame) -> DataFrame:
    line_doc_pairs = occurrences.select("line", "row_key.doc_id").distinct()
    return line_doc_pairs.groupBy("line").agg(
        F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )


def _find_positions_to_drop(
    occurrences: DataFrame, min_documents: int, elsewhere: DataFrame | None
) -> DataFrame:
    """Return the sorted ``positions`` of the lines to drop for each affected ``row_key``."""
    counts = _count_documents_per_line(occurrences)
    if elsewhere is not None:
        counts = merge_line_counts(
            counts,
            bloom_prefilter(elsewhere, occurrences, ["line"], occurrences.count()),
        )
    common_lines = counts.where(F.col("documents") >= min_documents)
    return (
        join_skewed(large(occurrences), common_lines, ["line"])
        .where("NOT row_key.doc_id <=> keeper")
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("position")).alias("positions"))
    )


def _remove_lines_at_positions(lines: Column) -> Column:
    """Rebuild the text without the lines at ``positions``. ``array_except`` is hash-based, so this takes linear time."""
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "positions"
    )
    return F.concat_ws(
        "\n", F.transform(kept_positions, lambda position: lines[position])
    )

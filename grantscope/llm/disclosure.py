"""Find the terms in a document that disclose one of its entities, without a full term-entity cross join.

A term discloses too much about an entity if its document frequency is below the pair's *threshold*,

    with_both * (documents / with_entity) ** (1 - max_disclosure)

where ``with_both`` and ``with_entity`` are document counts. Every step below is exact:

1. Entities that occur in exactly the same documents are deduplicated.
2. A term is marked ``settled`` if a single co-occurrence is enough in every document that contains it, or if
   it has the same document set as an entity. This resolves rare words and names next to addresses early.
3. The remaining terms are joined to entities in documents that have few entities.
4. In high-fanout (``crowded``) documents, such as directories, terms and entities are grouped by the set of
   high-fanout documents that contain them, identified by a *signature* (``term_roster``, ``entity_roster``).
   Only signatures are joined, in tiles of bounded size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.primitives.joins import join_skewed, join_tiled, union_by_name
from grantscope.primitives.planning import large
from grantscope.workspace import Stage

# Documents with more distinct entities than this are high-fanout. The value affects performance, not results.
FEW_ENTITIES = 16
# Prevents floating-point rounding from turning an exact tie into a disclosure.
_EPSILON = 1e-9
_ROSTER_COLUMNS = ["term_roster", "entity_roster"]

_ThresholdPredicate = Callable[..., Column]


def find_revealing_terms(
    terms: DataFrame,
    held: DataFrame,
    documents: int,
    max_disclosure: float,
    materialize: Stage,
) -> DataFrame:
    """Return the ``revealing`` terms for each ``row_id``: those that disclose too much about one of its entities.

    ``held`` has one row per ``row_id`` and ``entity``. ``terms`` has each ``term`` of those rows, with its
    corpus-wide document frequency in ``with_term``. ``documents`` is the total document count.
    """

    def threshold(
        cooccurrences: Column | int, entity_freq_col: str = "with_entity"
    ) -> Column:
        return (
            cooccurrences
            * F.pow(documents / F.col(entity_freq_col), 1 - max_disclosure)
            * (1 - _EPSILON)
        )

    entities = materialize(_deduplicate_entities(held))
    document_stats = entities.groupBy("row_id").agg(
        (F.count("*") > FEW_ENTITIES).alias("crowded"),
        F.min("with_entity").alias("rarest"),
        F.max("with_entity").alias("commonest"),
    )
    # Prune with an upper bound: the threshold for a term that occurs in every document of the most frequent entity.
    below_max_threshold = F.col("with_term") < threshold(
        F.col("commonest"), "commonest"
    )
    terms = materialize(
        join_skewed(terms, large(document_stats), ["row_id"]).where(below_max_threshold)
    )
    terms = materialize(
        join_skewed(terms, large(_settled(terms, entities, threshold)), ["term"])
    )

    low_fanout_terms = terms.where("NOT settled AND NOT crowded")
    high_fanout_terms = terms.where("NOT settled AND crowded")
    may_disclose = F.col("with_term") < threshold(F.least("with_entity", "with_term"))
    candidates = join_skewed(low_fanout_terms, large(entities), ["row_id"]).where(
        may_disclose
    )
    candidates = materialize(
        candidates.select("row_id", "entity", "term", "with_entity", "with_term")
    )
    pairs = candidates.groupBy("entity", "term", "with_entity", "with_term").agg(
        F.count("*").alias("with_both")
    )
    revealing_dfs = [terms.where("settled")]
    if not high_fanout_terms.isEmpty():
        pairs, high_fanout_revealing = _process_high_fanout_documents(
            high_fanout_terms, entities, pairs, threshold, materialize
        )
        revealing_dfs.append(high_fanout_revealing)
    disclosing_pairs = pairs.where(
        F.col("with_term") < threshold(F.col("with_both"))
    ).select("entity", "term")
    revealing_dfs.append(
        join_skewed(candidates, large(disclosing_pairs), ["entity", "term"])
    )
    revealing_terms = union_by_name(df.select("row_id", "term") for df in revealing_dfs)
    return revealing_terms.groupBy("row_id").agg(
        F.collect_set("term").alias("revealing")
    )


def _set_digest() -> Column:
    """Aggregate a set of distinct ``row_id`` values into an order-independent 128-bit digest."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "row_id")).alias(half)
            for half in ("high", "low")
        )
    )


def _deduplicate_entities(held: DataFrame) -> DataFrame:
    """Keep one ``entity`` per document set, adding the set's digest (``holders``) and size (``with_entity``)."""
    representatives = (
        held.groupBy("entity")
        .agg(F.count("*").alias("with_entity"), _set_digest().alias("holders"))
        .groupBy("with_entity", "holders")
        .agg(F.min("entity").alias("entity"))
    )
    return join_skewed(held, large(representatives), ["entity"])


def _settled(
    terms: DataFrame, entities: DataFrame, threshold: _ThresholdPredicate
) -> DataFrame:
    """Return each ``term`` with a ``settled`` flag, true if it is already known to be revealing in all its rows."""
    term_doc_freq = F.col("with_term")
    reveals_matching_entity = F.coalesce(
        term_doc_freq < threshold(F.col("with_entity")), F.lit(False)
    )
    return (
        terms.groupBy("term", "with_term")
        .agg(
            _set_digest().alias("holders"),
            F.bool_and(term_doc_freq < threshold(1, "rarest")).alias("at_once"),
        )
        .transform(
            join_skewed,
            large(entities.select("holders", "with_entity").distinct()),
            ["holders"],
            "left",
        )
        .select("term", (F.col("at_once") | reveals_matching_entity).alias("settled"))
    )


def _process_high_fanout_documents(
    listed: DataFrame,
    entities: DataFrame,
    pairs: DataFrame,
    threshold: _ThresholdPredicate,
    materialize: Stage,
) -> tuple[DataFrame, DataFrame]:
    """Return ``pairs`` with high-fanout co-occurrences added to its counts, and the revealing rows of ``listed``.

    ``listed`` contains the unresolved terms of the high-fanout documents.
    """
    high_fanout_entities = join_skewed(
        entities, large(listed.select("row_id").distinct()), ["row_id"], "left_semi"
    )
    term_signatures = large(
        materialize(listed.groupBy("term").agg(_set_digest().alias("term_roster")))
    )
    entity_signatures = large(
        materialize(
            high_fanout_entities.groupBy("entity").agg(
                _set_digest().alias("entity_roster")
            )
        )
    )
    listed = join_skewed(listed, term_signatures, ["term"])
    min_entity_freqs = (
        join_skewed(high_fanout_entities, entity_signatures, ["entity"])
        .groupBy("row_id", "entity_roster")
        .agg(F.min("with_entity").alias("with_entity"))
    )
    signature_pairs = join_tiled(
        materialize(listed.select("row_id", "term_roster").distinct()),
        materialize(min_entity_freqs),
        "row_id",
    )
    overlaps = large(
        materialize(
            signature_pairs.groupBy(*_ROSTER_COLUMNS).agg(F.count("*").alias("overlap"))
        )
    )

    for lookup, join_keys in (
        (term_signatures, ["term"]),
        (entity_signatures, ["entity"]),
        (overlaps, _ROSTER_COLUMNS),
    ):
        pairs = join_skewed(pairs, lookup, join_keys, "left")
    pairs = materialize(
        pairs.withColumn("with_both", F.col("with_both") + F.zeroifnull("overlap"))
    )
    mixed_fanout_pairs = pairs.where(
        F.isnotnull("overlap") & (F.col("with_term") < threshold(F.col("with_both")))
    )
    mixed_fanout_hits = join_skewed(
        signature_pairs,
        large(mixed_fanout_pairs.select("term", *_ROSTER_COLUMNS).distinct()),
        _ROSTER_COLUMNS,
    )
    # For pairs that co-occur only in high-fanout documents, a signature's rarest entity has the highest threshold.
    max_thresholds = (
        join_skewed(signature_pairs, overlaps, _ROSTER_COLUMNS)
        .groupBy("row_id", "term_roster")
        .agg(F.max(threshold(F.col("overlap"))).alias("limit"))
    )
    high_fanout_hits = join_skewed(
        listed, large(max_thresholds), ["row_id", "term_roster"]
    ).where("with_term < limit")
    return pairs, union_by_name(
        df.select("row_id", "term") for df in (mixed_fanout_hits, high_fanout_hits)
    )

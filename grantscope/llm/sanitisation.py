"""Information-theoretic sanitisation (Sánchez and Batet, 2016), in built-in functions only.

Masking an identifier is not enough if the words around it give it away, as a rare surname beside an
address does. Each distinct identifier is a protected entity ``e``, whose information content is
``-log p(e)``. A term ``t`` discloses the share

    PMI(e, t) / -log p(e),    PMI(e, t) = log(p(e, t) / (p(e) p(t)))

of it, which is 1 if the term never occurs without the entity. The probabilities are shares of all
documents, and a term co-occurs with an entity in every document that holds both, at any distance.

A term that discloses too much is generalised to its first letters. If even these disclose too much,
it is removed. One document is evidence enough. Counts cannot tell a unique surname from any other
unique word there, so both are masked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.arrays import (
    bind,
    excerpt,
    build_hash_set,
    hash_set_contains,
    pages,
    prefix_scan,
)
from grantscope.llm.disclosure import find_revealing_terms
from grantscope.llm.frames import (
    wrap_rows_with_text,
    text_digest,
    text_or_empty,
    unwrap_rows,
)
from grantscope.llm.identifiers import sort_spans_by_start, find_identifiers, matches
from grantscope.primitives.joins import join_skewed, deduplicate
from grantscope.primitives.planning import computed_once, large
from grantscope.workspace import Stage, stage, staging

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
_STEM_LENGTH = 3


def sanitise(documents: DataFrame, max_disclosure: float = 0.9) -> DataFrame:
    """Add the ``spans`` of personal data in each text, and the ``sanitised`` text in which they are replaced.

    The spans are those of :func:`find_identifiers`, and with the kind ``term`` every occurrence of a
    term that discloses more than ``max_disclosure`` of an identifier anywhere in the same document.
    An identifier becomes its kind, as in ``[EMAIL]``, and a term becomes its stem, as in ``zab*``, or
    ``[TERM]``. Overlapping spans are replaced as one.

    A document without identifiers has no spans and keeps its text, even a null or empty one. Long
    texts are searched whole. A term that discloses exactly ``max_disclosure`` stays. An identifier that
    every document holds tells nothing about any of them, so no term reveals it. Each row is a document,
    so ids may be null and repeated rows add to the counts. An empty table gives no rows. Other columns
    pass through, unless named like a result.

    All that stays in shared storage are the places to mask, under a digest of each text.
    """
    if max_disclosure < 0:
        raise ValueError("max_disclosure is a share, and cannot be negative")
    rows = computed_once(
        wrap_rows_with_text(documents), "identifiers", find_identifiers(text_or_empty())
    )
    exposed = rows.where("size(identifiers) > 0").withColumn("digest", text_digest())
    with staging(documents.sparkSession) as keep:
        masks = stage(
            _build_redaction_masks(exposed.drop("row"), documents, max_disclosure, keep)
        )

    masked = join_skewed(exposed.drop("identifiers"), large(masks), ["digest"])
    spans, sanitised = (
        bind(pages(F.col("text")), step) for step in (_spans_with_values, _replaced)
    )
    changed = masked.select(
        "row", "text", spans.alias("spans"), sanitised.alias("sanitised")
    )
    unchanged = rows.where("size(identifiers) = 0").select(
        "row", "text", "identifiers", "text"
    )
    both = changed.union(unchanged).withColumn(
        "row", F.col("row").withField("text", F.col("text"))
    )
    return unwrap_rows(both, spans=F.col("spans"), sanitised=F.col("sanitised"))


def _build_redaction_masks(
    exposed: DataFrame, documents: DataFrame, max_disclosure: float, keep: Stage
) -> DataFrame:
    """For each ``digest`` its ``masks``: the spans without their values, and whether each keeps its stem."""

    def mask(span: Column) -> Column:
        has_stem = (span["kind"] == "term") & (F.length(span["value"]) > _STEM_LENGTH)
        harmless = ~hash_set_contains(_stem(F.lower(span["value"])), F.col("revealing"))
        return span.withField("keeps_stem", has_stem & harmless).dropFields("value")

    exposed = keep(exposed.withColumn("row_id", F.monotonically_increasing_id()))
    term = F.explode(_extract_terms_and_stems(text_or_empty())).alias("term")
    frequencies = (
        documents.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    terms = join_skewed(exposed.select("row_id", term), large(frequencies), ["term"])
    held = exposed.select(
        "row_id",
        F.explode(F.array_distinct(F.transform("identifiers", _hash_entity))).alias(
            "entity"
        ),
    )
    revealing = large(
        keep(find_revealing_terms(terms, held, documents.count(), max_disclosure, keep))
    )
    return (
        deduplicate(exposed, ["digest"])
        .join(revealing, "row_id", "left")
        .transform(computed_once, "revealing", build_hash_set(F.col("revealing")))
        .select("digest", F.transform(_combine_pii_spans(), mask).alias("masks"))
    )


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _extract_terms_and_stems(text: Column) -> Column:
    """The distinct lower-case terms of a text and their stems, which are counted and judged like terms."""
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    terms = F.transform(words, lambda word: F.lower(word))
    return bind(
        terms,
        lambda found: F.array_distinct(F.concat(found, F.transform(found, _stem))),
    )


def _hash_entity(span: Column) -> Column:
    """A hash of an identifier that is the same for all its spellings."""
    digits = F.when(
        span["kind"].isin("card", "phone"),
        F.regexp_replace(span["value"], "[^0-9]", ""),
    )
    return F.xxhash64(span["kind"], digits.otherwise(F.lower(span["value"])))


def _combine_pii_spans() -> Column:
    """The ``identifiers``, and the ``revealing`` terms that do not lie inside one of them.

    A term that runs into an identifier ends where that begins, so its stem shows nothing of it.
    """

    def up_to_next(spans: Column) -> Column:
        def shortened(span: Column, at: Column) -> Column:
            stop = F.least(span["stop"], F.get(spans, at + 1)["start"])
            value = F.substring(span["value"], 1, stop - span["start"])
            head = span.withField("stop", stop).withField("value", value)
            return F.when(span["kind"] == "term", head).otherwise(span)

        return F.transform(spans, shortened)

    def standing_out(spans: Column) -> Column:
        def stands_out(span: Column, covered: Column) -> Column:
            return F.when((span["kind"] != "term") | (span["stop"] > covered), span)

        return F.array_compact(
            F.zip_with(spans, _running_max_span_end(spans), stands_out)
        )

    terms = matches(
        F.col("text"),
        _TERM_PATTERN,
        "term",
        lambda word: hash_set_contains(F.lower(word), F.col("revealing")),
    )
    both = bind(
        bind(sort_spans_by_start(F.concat("identifiers", terms)), standing_out),
        up_to_next,
    )
    return F.when(F.isnull("revealing"), F.col("identifiers")).otherwise(both)


def _running_max_span_end(spans: Column) -> Column:
    """How far the spans before each span reach, followed by how far they all do."""
    return F.concat(F.array(F.lit(0)), prefix_scan(spans["stop"], F.greatest))


def _spans_with_values(paged: Column) -> Column:
    def span(mask: Column) -> Column:
        return mask.dropFields("keeps_stem").withField(
            "value", excerpt(paged, mask["start"], mask["stop"])
        )

    return F.transform("masks", span)


def _replaced(paged: Column) -> Column:
    def substitute(mask: Column) -> Column:
        stem = _stem(F.lower(excerpt(paged, mask["start"], mask["stop"])))
        return F.when(mask["keeps_stem"], stem).otherwise(
            F.concat(F.lit("["), F.upper(mask["kind"]), F.lit("]"))
        )

    def part(mask: Column, covered: Column) -> Column:
        up_to_mask = F.concat(excerpt(paged, covered, mask["start"]), substitute(mask))
        return F.when(mask.isNull(), F.substr(F.col("text"), covered + 1)).when(
            mask["start"] >= covered, up_to_mask
        )

    return F.concat_ws(
        "", F.zip_with("masks", _running_max_span_end(F.col("masks")), part)
    )

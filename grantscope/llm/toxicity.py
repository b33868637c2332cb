"""K-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are compared by cosine similarity of their TF-IDF vectors. A few abusive words barely affect
similarity over a full vocabulary, so features are limited to *cues*: words associated with the toxic
label. Every other word is treated as a term of weight 1 that is unique to its text. This increases
the vector norm, so a cue carries less weight in a long text than in a short one.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    count_pairs,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    split_words,
    chunk_by_text_bytes,
)
from grantscope.llm.block_max import BlockMaxIndex
from grantscope.llm.frames import (
    sample_labelled_documents,
    per_text,
    text_or_empty,
    with_struct_fields,
)
from grantscope.primitives.joins import total
from grantscope.workspace import Stage, ship_package, staging

# A cue's minimum document frequency in the examples, and minimum ratio of its toxic rate to its clean rate.
_MIN_EXAMPLES, _MIN_LIFT = 3, 3
# Maximum expected fraction of selected cues that are false positives.
_FALSE_DISCOVERY_RATE = 0.01
# L2 penalty that keeps the calibration coefficients finite if the votes perfectly separate the labels.
_RIDGE_PENALTY = 0.1
_SCORES_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
)


@dataclass(frozen=True)
class TfidfVectorizer:
    """TF-IDF vectorizer holding each cue's term id and corpus-wide inverse document frequency."""

    cues: dict[bytes, int]
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors as term ids, L2-normalized weights and the number of distinct cues per text."""
        words = _tokenize(texts)
        text_indices, terms, counts = _count_terms(self.cues, words)
        weights = (1 + np.log(counts)) * self.idf[terms]
        squared_norms = words.counts + np.bincount(
            text_indices, weights**2 - counts, len(texts)
        )
        return (
            terms,
            weights / np.sqrt(squared_norms[text_indices]),
            np.bincount(text_indices, minlength=len(texts)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """K-nearest-neighbour classifier with logistic calibration from neighbour votes to a probability."""

    space: TfidfVectorizer
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (toxicity probability) and ``evidence`` (nearest examples, most similar first).

        Scores depend only on the full text, so identical texts score the same. A text without cues,
        including a null or empty one, has no evidence and gets the zero-vote baseline score. Ties in
        similarity are broken by ascending id. Empty input returns no rows.
        Other columns are preserved unless they share a name with an output column.
        """
        spark = documents.sparkSession
        ship_package(spark)
        model = spark.sparkContext.broadcast(self)
        return with_struct_fields(
            documents,
            per_text(
                lambda texts: model.value._judge(texts), _SCORES_SCHEMA, _valid_text()
            ),
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        terms, weights, sizes = self.space.vectors(texts)
        vectors = (
            (terms[start:stop], weights[start:stop])
            for start, stop in pairwise(sizes_to_offsets(sizes))
        )
        nearest = [self.index.nearest(*vector, self.neighbours) for vector in vectors]
        indices, similarities = (
            np.concatenate(parts) for parts in zip(*nearest, strict=True)
        )
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[indices], self.labels[indices], similarities],
            ["doc_id", "toxic", "similarity"],
        )
        scores = _sigmoid((self._votes(nearest) * self.calibration).sum(axis=1))
        return pa.StructArray.from_arrays(
            [
                scores,
                to_list_array(evidence, [len(examples) for examples, _ in nearest]),
            ],
            ["score", "evidence"],
        )

    def _votes(self, nearest: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Return ``[1, clean vote, toxic vote]`` per text; a vote is the L2 norm of that class's similarities."""
        squares = [
            [1, *np.bincount(self.labels[indices], similarities**2, 2)]
            for indices, similarities in nearest
        ]
        return np.sqrt(np.reshape(squares, (-1, 3)))

    def _calibrated(
        self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray
    ) -> "ToxicityModel":
        """Return a copy calibrated by Platt scaling on the examples' leave-one-out votes."""
        nearest = []
        for example_index, (start, stop) in enumerate(
            pairwise(sizes_to_offsets(sizes))
        ):
            indices, similarities = self.index.nearest(
                terms[start:stop], weights[start:stop], self.neighbours + 1
            )
            non_self = np.flatnonzero(indices != example_index)[: self.neighbours]
            nearest.append((indices[non_self], similarities[non_self]))
        # Add a synthetic clean example with no votes to handle an empty training set.
        votes = np.vstack([self._votes(nearest), [1, 0, 0]])
        labels = np.append(self.labels, 0)
        coefficients = np.zeros(3)
        for _ in range(50):
            probabilities = _sigmoid(votes @ coefficients)
            hessian = votes.T * (
                probabilities * (1 - probabilities)
            ) @ votes + _RIDGE_PENALTY * np.eye(3)
            coefficients += np.linalg.solve(
                hessian,
                votes.T @ (labels - probabilities) - _RIDGE_PENALTY * coefficients,
            )
        return replace(self, calibration=coefficients)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1); other values and null ids are ignored.

    Up to ``max_examples`` labelled documents are sampled by id hash, then deduplicated by text and
    label. Every statistically significant word in them becomes a cue, so the size of the broadcast
    model depends only on the sampled texts. Document frequencies are computed over all of ``documents``.
    With no examples, no text is scored as toxic.
    """
    spark = documents.sparkSession
    ship_package(spark)
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    sample = sample_labelled_documents(
        documents, valid_labels, max_examples
    ).withColumn("text", _valid_text())
    with staging(spark) as stage_temp:
        examples = stage_temp(
            sample.groupBy("text", "label").agg(
                F.min("doc_id").cast("long").alias("doc_id")
            )
        )
        cues = _select_toxic_terms(examples, stage_temp)
        vectorizer = TfidfVectorizer(cues, _compute_idf(documents, cues))
        vectors = examples.mapInArrow(
            partial(_vectorize_examples, vectorizer),
            "doc_id long, label int, terms array<long>, weights array<double>",
        ).toArrow()

    vectors = vectors.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    terms = flatten_lists(vectors["terms"])
    weights = flatten_lists(vectors["weights"])
    sizes = pc.list_value_length(vectors["terms"]).to_numpy()
    index = BlockMaxIndex(
        np.repeat(np.arange(len(sizes)), sizes), terms, weights, len(cues)
    )
    model = ToxicityModel(
        vectorizer,
        index,
        vectors["doc_id"].to_numpy(),
        vectors["label"].to_numpy(),
        neighbours,
    )
    return model._calibrated(terms, weights, sizes)


def _select_toxic_terms(examples: DataFrame, stage_temp: Stage) -> dict[bytes, int]:
    """Select words overrepresented in toxic examples, using a G-test with Benjamini-Hochberg correction."""
    n_toxic, n_clean = examples.agg(
        F.expr("count_if(label = 1)"), F.expr("count_if(label = 0)")
    ).first()
    if not n_toxic or not n_clean:
        return {}
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    candidates = stage_temp(
        examples.mapInArrow(
            _count_words_by_label, "word binary, toxic long, clean long"
        )
        .groupBy("word")
        .agg(total("toxic"), total("clean"))
        .where(toxic_freq + clean_freq >= _MIN_EXAMPLES)
    )
    split_loglik = _log_likelihood(toxic_freq, clean_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    # Even the last rank requires a p-value <= _FALSE_DISCOVERY_RATE, so words with lower gain can be pruned.
    min_gain = NormalDist().inv_cdf(_FALSE_DISCOVERY_RATE) ** 2 / 2
    ranked = (
        candidates.where(toxic_freq * n_clean >= _MIN_LIFT * clean_freq * n_toxic)
        .withColumn(
            "gain", split_loglik - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
        )
        .where(F.col("gain") >= min_gain)
        .orderBy(F.desc("gain"), "word")
        .collect()
    )
    alpha_step = _FALSE_DISCOVERY_RATE / max(candidates.count(), 1)
    ranks = [
        rank
        for rank, row in enumerate(ranked, 1)
        if math.erfc(math.sqrt(row.gain)) / 2 <= rank * alpha_step
    ]
    return {
        bytes(row.word): term_id
        for term_id, row in enumerate(ranked[: max(ranks, default=0)])
    }


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the label counts at their observed toxic rate."""
    return sum(
        F.when(n > 0, n * F.log(n / (n_toxic + n_clean))).otherwise(0.0)
        for n in (n_toxic, n_clean)
    )


def _compute_idf(documents: DataFrame, cues: dict[bytes, int]) -> np.ndarray:
    """Compute smoothed IDF, ``1 + ln((1 + N) / (1 + df))``; the document count N is aggregated as an extra term."""
    counts = documents.select(_valid_text().alias("text")).mapInArrow(
        partial(_count_document_frequencies, cues), "term long, documents long"
    )
    frequencies = np.zeros(len(cues) + 1)
    for term, count in counts.groupBy("term").agg(total("documents")).collect():
        frequencies[term] = count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _valid_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.utf8_lower(texts), NOT_ALPHANUMERIC)


def _count_terms(
    cues: dict[bytes, int], words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = words.looked_up(cues, -1)
    return count_pairs(words.owners[terms >= 0], terms[terms >= 0])


def _count_words_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[rows] for batch in batches for rows in chunk_by_text_bytes(batch["text"])
    ):
        words = _tokenize(examples["text"])
        text_indices, codes, _ = count_pairs(words.owners, words.codes)
        is_toxic = examples["label"].to_numpy()[text_indices] == 1
        counts = [
            np.bincount(codes[mask], minlength=len(words.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [pa.array(words.vocabulary, pa.binary()), *counts],
            ["word", "toxic", "clean"],
        )


def _count_document_frequencies(
    cues: dict[bytes, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(cues) + 1, np.int64)
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in chunk_by_text_bytes(batch["text"])
    ):
        counts += np.bincount(
            _count_terms(cues, _tokenize(texts))[1], minlength=len(counts)
        )
        counts[-1] += len(texts)
    yield pa.record_batch({"term": np.arange(len(counts)), "documents": counts})


def _vectorize_examples(
    space: TfidfVectorizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for examples in (
        batch[rows] for batch in batches for rows in chunk_by_text_bytes(batch["text"])
    ):
        terms, weights, sizes = space.vectors(examples["text"])
        columns = [
            examples["doc_id"],
            examples["label"],
            to_list_array(terms, sizes),
            to_list_array(weights, sizes),
        ]
        yield pa.record_batch(columns, ["doc_id", "label", "terms", "weights"])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)

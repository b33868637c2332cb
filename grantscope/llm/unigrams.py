"""Exact corpus token counts and add-one smoothed unigram scores, used as a language model baseline.

Texts are tokenized by splitting on ASCII whitespace, lowercasing ASCII letters and appending
one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    WHITE_SPACE,
    count_pairs,
    to_list_array,
    split_words,
    chunk_by_text_bytes,
)
from grantscope.llm.frames import per_text, text_or_empty, unwrap_rows, wrap_rows
from grantscope.primitives.joins import join_skewed, total
from grantscope.primitives.planning import large
from grantscope.workspace import ship_package, stage, staging

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = b""

_MAX_COMMON_WORD_BYTES = 64
_CANDIDATE_FACTOR = 16
_COMMON_SCORES_SCHEMA = "n_tokens long, known long, log_counts double, rare array<struct<word: binary, times: long>>"


@dataclass(frozen=True)
class UnigramCounts:
    """A table of ``word`` and ``count``, with the total and distinct token counts."""

    table: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def of(cls, documents: DataFrame) -> "UnigramCounts":
        """Count tokens across all rows, including duplicate rows."""
        ship_package(documents.sparkSession)
        partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
            _count_unigrams, "word binary, count long"
        )
        table = stage(partial_counts.groupBy("word").agg(total("count")))
        return cls(table, *table.agg(total("count"), F.count("*")).first())

    def score(self, documents: DataFrame, common_words: int = 2**18) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score`` (the text's log10 probability).

        A token with count c has probability ``(c + 1) / (tokens + distinct + 1)``. Counts for up to
        ``common_words`` frequent short words are broadcast and the rest are joined, which keeps
        every count exact and avoids hot keys in the join.

        A null or empty text consists of just the end token. Rows are scored independently, regardless
        of id. If the corpus was empty, all tokens are unknown and every score is 0.
        Other columns are preserved unless they share a name with an output column.
        """
        spark = documents.sparkSession
        # This threshold limits the sort to about _CANDIDATE_FACTOR * common_words candidates at most.
        frequent_words = self.table.where(
            F.col("count") >= self.tokens / (_CANDIDATE_FACTOR * common_words + 1)
        )
        short_words = frequent_words.where(F.length("word") <= _MAX_COMMON_WORD_BYTES)
        top_words = (
            short_words.orderBy(F.desc("count"), "word")
            .limit(common_words)
            .toArrow()
            .to_pydict()
        )
        lookup = spark.sparkContext.broadcast(
            dict(zip(top_words["word"], top_words["count"], strict=True))
        )
        end_count = (
            self.table.where(F.length("word") == 0).agg(total("count")).first()[0]
        )

        common_scores = per_text(
            lambda texts: _score_common_words(lookup.value, end_count, texts),
            _COMMON_SCORES_SCHEMA,
            text_or_empty(),
        )
        rows = wrap_rows(documents, part=common_scores)
        without_text = F.col("row").withField("text", F.lit("")).alias("row")
        with staging(spark) as stage_temp:
            rows = stage_temp(
                rows.select(
                    without_text,
                    "part.*",
                    F.monotonically_increasing_id().alias("row_id"),
                )
            )
            return stage(self._with_rare_words(rows))

    def _with_rare_words(self, rows: DataFrame) -> DataFrame:
        rare_scores = (
            join_skewed(
                large(rows.select("row_id", F.inline("rare"))), self.table, ["word"]
            )
            .groupBy("row_id")
            .agg(
                F.sum("times").alias("rare_known"),
                F.expr("sum(times * log10(count + 1)) AS rare_log_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("rare_log_counts")
        return unwrap_rows(
            rows.join(rare_scores, "row_id", "left"),
            n_tokens=F.col("n_tokens"),
            n_known=F.col("known") + F.zeroifnull("rare_known"),
            base_score=log_counts
            - F.col("n_tokens") * math.log10(self.tokens + self.distinct + 1),
        ).drop("text")


def _count_unigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][rows]
        for batch in batches
        for rows in chunk_by_text_bytes(batch["text"], 2**23)
    ):
        words = split_words(texts, WHITE_SPACE)
        counts = np.append(np.bincount(words.codes), len(texts))
        yield pa.record_batch(
            {
                "word": pa.array([*words.vocabulary, END_TOKEN], pa.binary()),
                "count": counts,
            }
        )


def _score_common_words(
    common_counts: dict[bytes, int], end_count: int, texts: pa.Array
) -> pa.StructArray:
    """Return each text's partial score from the end token and common words, plus its remaining rare words."""
    words = split_words(texts, WHITE_SPACE)
    counts = words.looked_up(common_counts, 0)
    text_indices = words.owners
    n_known = np.bincount(text_indices[counts > 0], minlength=len(texts)) + (
        end_count > 0
    )
    log_counts = np.bincount(
        text_indices, np.log10(counts + 1), len(texts)
    ) + math.log10(end_count + 1)
    rare_rows, codes, rare_counts = count_pairs(
        text_indices[counts == 0], words.codes[counts == 0]
    )
    rare = pa.StructArray.from_arrays(
        [pa.array(words.vocabulary[codes], pa.binary()), rare_counts], ["word", "times"]
    )
    return pa.StructArray.from_arrays(
        [
            words.counts + 1,
            n_known,
            log_counts,
            to_list_array(rare, np.bincount(rare_rows, minlength=len(texts))),
        ],
        ["n_tokens", "known", "log_counts", "rare"],
    )

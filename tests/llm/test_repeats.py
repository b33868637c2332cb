import hashlib
import os
import random
import re
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import queries
from grantscope.llm.repeats import remove_duplicate_substrings
from grantscope.llm.run_length_index import RunLengthIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    edited,
    generate_text,
    with_clashing_columns,
)


def brute_force(texts, window):
    """Return the removed spans and the remaining bytes of each text."""
    seen, results = set(), []
    for content in ((text or "").encode() for text in texts):
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                removal_mask[start : start + window] = b"\x01" * window
            seen.add(content[start : start + window])
        spans = [match.span() for match in re.finditer(b"\x01+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(content, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def extract_results(rows):
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept)) for row in rows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("ab\x00", min_size=1, max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 9),
)
def test_index_matches_naive_suffix_array(passages, length):
    index = RunLengthIndex.build(passages)
    text = index.symbols.tolist()
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    assert np.repeat(index.run_symbols, index.run_lengths).tolist() == [
        text[start - 1] for start in suffix_array
    ]

    matching_stats = [
        tuple(row)
        for block in index.matching_statistics(runs_at_once=3)
        for row in np.transpose(block)
    ]
    adjacent_suffixes = sorted(zip(suffix_array, np.roll(suffix_array, 1)))
    assert matching_stats == [
        (start, prev, len(os.path.commonprefix([text[start:], text[prev:]])))
        for start, prev in adjacent_suffixes
    ]
    windows = [tuple(text[start : start + length]) for start in range(len(text))]
    assert index.repeated_starts(length).tolist() == [
        window in windows[:start] for start, window in enumerate(windows)
    ]


def test_duplicate_passages_add_few_runs():
    passage = generate_text(1, 400).encode()
    single_index = RunLengthIndex.build([passage])
    repeated_index = RunLengthIndex.build([passage] * 50)
    assert len(repeated_index.run_lengths) <= len(single_index.run_lengths) + 50


def test_duplicates_require_100_bytes_and_never_span_document_boundaries(spark):
    passage = "".join(f"{i:03d}-" for i in range(25))
    texts = [
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage[:50],
        passage[50:],
        "z" * 101,
    ]
    assert extract_results(
        collect_sorted_by_id(remove_duplicate_substrings(documents(spark, texts)))
    ) == [
        ([], texts[0].encode()),
        ([], texts[1].encode()),
        ([(1, 101)], b"()"),
        ([], texts[3].encode()),
        ([], texts[4].encode()),
        ([(1, 101)], b"z"),
    ]


def test_sharded_deduplication_matches_brute_force(spark):
    source = generate_text(2, 150)
    line = generate_text(3, 6)
    texts = [
        *(edited(source, seed, seed % 3) for seed in range(60)),
        *(
            f"{generate_text(seed % 40, 3)} {line} {generate_text(seed, 3)}"
            for seed in range(150)
        ),
        "ab" * 20_000,
        generate_text(4, 30_000) + source,
        *EDGE_CASE_TEXTS,
    ]
    deduplicated_df = remove_duplicate_substrings(
        documents(spark, texts), min_bytes=24, anchor_bytes=12, shard_bytes=4096
    )
    assert extract_results(collect_sorted_by_id(deduplicated_df)) == brute_force(
        texts, 24
    )


@pytest.mark.parametrize(("window", "anchor"), [(100, 32), (16, 5), (3, 3)])
def test_periodic_texts_match_brute_force(spark, window, anchor):
    rng = random.Random(window)
    patterns = [
        "".join(rng.choices(string.printable, k=rng.randint(1, window)))
        for _ in range(400)
    ]
    texts = [
        (pattern * 2 * window)[: window + rng.randint(0, len(pattern) + 2)]
        for pattern in patterns
    ]
    assert extract_results(
        collect_sorted_by_id(
            remove_duplicate_substrings(documents(spark, texts), window, anchor)
        )
    ) == brute_force(texts, window)


def test_duplicate_rows_null_ids_and_column_name_collisions(spark):
    text = generate_text(5, 80)
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(
            with_clashing_columns(documents(spark, [text] * 4, [None, 7, 7, 9]), "kept")
        )
    )
    assert [(row.doc_id, bytes(row.kept).decode()) for row in rows] == [
        (7, text),
        (7, text),
        (9, ""),
        (None, ""),
    ]
    assert_passed_through(rows)


def test_empty_table(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_rejects_shard_size_above_index_limit(spark):
    with pytest.raises(ValueError, match="shard_bytes"):
        remove_duplicate_substrings(documents(spark, []), shard_bytes=2**22)


def test_query_matches_brute_force(spark, corpus_folder, corpus_texts):
    sizes = [len(text.encode()) for text in corpus_texts.values()]
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, (spans, remaining_bytes) in zip(
            corpus_texts, sizes, brute_force(corpus_texts.values(), 100)
        )
    ]
    assert (
        collect_sorted_by_id(queries.repeated_passages(spark, corpus_folder))
        == expected
    )

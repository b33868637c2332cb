import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from grantscope.llm import queries
from grantscope.llm.shuffle import (
    _shuffle_bucket,
    shuffle_into_shards,
    write_shuffled_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_clashing_columns,
    xxhash64,
)


def collect_shuffled_ids(df):
    return [
        row.doc_id
        for row in sorted(df.collect(), key=lambda row: (row.shard, row.slot))
    ]


def assert_balanced_contiguous_shards(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_order_depends_on_seed_and_not_on_partitioning(spark):
    corpus_df = documents(spark, ["copy"] * 3000)
    order = collect_shuffled_ids(shuffle_into_shards(corpus_df, 7, seed=1))
    assert sorted(order) == list(range(3000))
    assert abs(np.corrcoef(order, range(3000))[0, 1]) < 0.06
    assert 0.47 < np.mean(np.diff(order) > 0) < 0.53
    assert order == collect_shuffled_ids(
        shuffle_into_shards(corpus_df.repartition(5), 3, seed=1)
    )
    assert order != collect_shuffled_ids(shuffle_into_shards(corpus_df, 7, seed=2))


def test_bucket_permutations_are_uniformly_distributed():
    records = pa.table(
        {"row": ["a", "b", "c"], "ticket": [1, 2, 3], "tie_break": [0, 0, 0]}
    )
    offsets = pa.table({"bucket": [4], "offset": [10]})
    permutation_counts = Counter(
        tuple(_shuffle_bucket(seed, records, offsets)["row"].to_pylist())
        for seed in range(3000)
    )
    assert len(permutation_counts) == 6 and all(
        430 < count < 570 for count in permutation_counts.values()
    )


def test_many_small_buckets(spark):
    rows = shuffle_into_shards(
        documents(spark, ["x" * 99] * 200), 8, bucket_bytes=1
    ).collect()
    assert_balanced_contiguous_shards(rows, 8)


def test_edge_case_rows_are_all_assigned_to_shards(spark):
    texts = [*EDGE_CASE_TEXTS, "same", "same", generate_text(1, 200_000)]
    ids = [None, *range(len(EDGE_CASE_TEXTS) - 1), 50, 50, -(2**63)]
    rows = shuffle_into_shards(
        with_clashing_columns(documents(spark, texts, ids), "shard", "slot"), 16
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(zip(ids, texts))
    assert_balanced_contiguous_shards(rows, 16)
    assert_passed_through(rows)


def test_duplicate_rows_are_distributed_across_all_buckets(spark):
    corpus_df = documents(
        spark, [None] * 3000, [i if i % 3 else None for i in range(3000)]
    )
    rows = shuffle_into_shards(corpus_df, 4, bucket_bytes=4096).collect()
    assert_balanced_contiguous_shards(rows, 4)
    duplicates_per_shard = Counter(row.shard for row in rows if row.doc_id is None)
    assert duplicates_per_shard.total() == 1000 and all(
        200 < duplicates_per_shard[shard] < 300 for shard in range(4)
    )


def test_output_files_are_sorted_by_slot(spark, tmp_path):
    write_shuffled_shards(documents(spark, ["x"] * 500), str(tmp_path / "shards"), 2)
    slots = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=1/*.parquet")
    ]
    assert all(part == sorted(part) for part in slots)
    assert sorted(slot for part in slots for slot in part) == list(range(250))


def test_empty_table(spark, tmp_path):
    assert (
        write_shuffled_shards(
            documents(spark, []), str(tmp_path / "shards"), 8
        ).collect()
        == []
    )


def test_query_lists_every_document_once(spark, corpus_folder, corpus_texts):
    rows = collect_sorted_by_id(queries.shuffled_shards(spark, corpus_folder))
    contents = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in contents.items()
    ]
    assert_balanced_contiguous_shards(rows, 8)


def test_query_matches_reference_two_pass_shuffle(spark, corpus_folder, corpus_tables):
    buckets = [[] for _ in range(512)]
    expected_order = []
    for row in corpus_tables["documents"].to_pylist():
        row_hash = xxhash64("0", row["doc_id"], row["text"])
        buckets[row_hash % len(buckets)].append((row_hash, row["doc_id"]))
    for bucket_id, records in enumerate(map(sorted, buckets)):
        swap_indices = np.random.default_rng([0, bucket_id]).integers(
            np.arange(len(records)) + 1
        )
        for i, j in reversed(list(enumerate(swap_indices))):
            records[i], records[j] = records[j], records[i]
        expected_order += [doc_id for _, doc_id in records]
    assert (
        collect_shuffled_ids(queries.shuffled_shards(spark, corpus_folder))
        == expected_order
    )

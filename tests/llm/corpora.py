"""Small test corpora. All texts, names and numbers here and in the tests are synthetic."""

import random
from contextlib import contextmanager
from itertools import accumulate, product
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from grantscope.workspace import get_shared_folder

SYLLABLES = ["ba", "de", "ki", "lo", "mu", "na", "pé", "ro", "sü", "ti", "va", "wo"]
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names the operators use internally, plus one that requires quoting.
CLASHING_NAMES = [
    "row",
    "result",
    "digest",
    "bucket",
    "node",
    "label",
    "content",
    "row_id",
    "found",
    "part",
    "a.b c",
]


def generate_text(seed, num_words):
    return " ".join(
        random.Random(seed).choices(
            VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
        )
    )


def edited(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "!?",
    "x",
    "ÄÖ İß 😀\u00a0a\u2028b\x00c\x1f",
    "One\r\nOne\r\n\nOne\n",
    None,
]


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3, "doc_id")


def xxhash64(*values):
    """Reproduce Spark's ``xxhash64`` for strings and longs. The initial seed is 42 and each hash seeds the next."""
    seed = 42
    for value in (value for value in values if value is not None):
        encoded = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(encoded, seed)
    return seed - 2**64 * (seed >= 2**63)


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def with_clashing_columns(df, *output_columns):
    return df.withColumns(
        {name: F.lit(name) for name in (*CLASHING_NAMES, *output_columns)}
    )


def assert_passed_through(rows):
    assert rows
    for row in rows:
        assert len(set(row.__fields__)) == len(row)
        assert [row[name] for name in CLASHING_NAMES] == CLASHING_NAMES


@contextmanager
def newly_stored(spark):
    """Yield a list that is populated on exit with all rows of the new tables the block left in shared storage."""
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    rows = []
    existing_paths = set(shared_dir.iterdir())
    yield rows
    for table_dir in set(shared_dir.iterdir()) - existing_paths:
        rows += [
            row
            for file in table_dir.rglob("*.parquet")
            for row in pq.read_table(file).to_pylist()
        ]


def read_sample_table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet")


def query_arrow_tables(query, **tables):
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def write_tables(folder, **tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)

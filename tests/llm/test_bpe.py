import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantscope.llm import bpe, queries
from grantscope.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    " ",
    "  ",
    "\n",
    "'s",
    "'LL",
    "aaa",
    "===",
    "\x1c",
    "\x85",
    "12",
    "the",
]
FRAGMENTS += ["\t", "\u00a0", "\u1680", "\u2003", "\u3000", "«", "’", "'", "é"]


@pytest.fixture(scope="module")
def codec():
    return queries.load_default_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS)
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    ).map("".join)
)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, library, text):
    token_ids = codec.encode(pa.array([text]))
    assert token_ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert codec.decode(token_ids).to_pylist() == [text]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(codec, library, ids):
    decoded = codec.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_pretokenizer_character_classes_match_reference_tokenizer(library):
    text = "".join(
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = [
        text[start:stop]
        for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert bpe._PRETOKENIZER_PATTERN.findall(text) == expected


def test_full_cache_does_not_affect_encoding(library, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_WORDS", 5)
    text = generate_text(1, 500)
    assert queries.load_default_codec().encode(pa.array([text])).to_pylist() == [
        library.encode(text).ids
    ]


def test_edge_case_rows_round_trip(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "ab" * 100_000 + " " * 50_000 + generate_text(1, 50_000),
    ]
    corpus_df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, None])
    rows = collect_sorted_by_id(
        decode_documents(
            encode_documents(with_clashing_columns(corpus_df, "token_ids"), codec),
            codec,
        )
    )
    assert [row.token_ids for row in rows] == [
        library.encode(text or "").ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert_passed_through(rows)


def test_decode_skips_null_and_unknown_token_ids(spark, codec):
    df = spark.createDataFrame(
        [(1, None), (2, [64, None, -1, 99_999, 65])],
        "doc_id long, token_ids array<int>",
    )
    assert [
        row.decoded for row in collect_sorted_by_id(decode_documents(df, codec))
    ] == ["", "ab"]


def test_empty_table(spark, codec):
    assert (
        decode_documents(encode_documents(documents(spark, []), codec), codec).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, corpus_folder, corpus_texts, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encodings = library.encode_batch(
        list(corpus_texts.values()), add_special_tokens=False
    )
    assert collect_sorted_by_id(queries.token_round_trips(spark, corpus_folder)) == [
        (
            doc_id,
            len(encoding.ids),
            sha256_hex(",".join(map(str, encoding.ids))),
            sha256_hex(text),
        )
        for (doc_id, text), encoding in zip(corpus_texts.items(), encodings)
    ]


def test_decode_handles_duplicate_rows_column_collisions_and_empty_input(
    spark, codec, library
):
    rows = [(1, library.encode("twice").ids)] * 2
    df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"), "decoded"
    )
    decoded_rows = decode_documents(df, codec).collect()
    assert [row.decoded for row in decoded_rows] == ["twice"] * 2
    assert_passed_through(decoded_rows)
    assert decode_documents(df.limit(0), codec).collect() == []

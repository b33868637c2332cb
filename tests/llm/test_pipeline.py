"""The toxic terms, personal name and email addresses in this module are synthetic test data."""

import re

import pyarrow as pa
import pytest

import corpus_pipeline
from grantscope.llm.queries import load_default_codec
from tests.llm.corpora import (
    CLASHING_NAMES,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    edited,
    newly_stored,
    generate_text,
    with_clashing_columns,
    write_tables,
)

QUESTION = " ".join(f"question{i}" for i in range(20))
EXTRA_COLUMNS = [
    *CLASHING_NAMES,
    "score",
    "evidence",
    "class_id",
    "contaminated",
    "spans",
    "sanitised",
    "decoded",
]
TEXTS = {
    **{
        doc_id: generate_text(doc_id, 150) + " grox snarl" * (doc_id % 4 == 0)
        for doc_id in range(80)
    },
    100: generate_text(100, 150) + " snarl grox",
    101: generate_text(1, 150),
    102: edited(generate_text(2, 150), 1, 1),
    103: generate_text(4, 150),
    104: f"{generate_text(104, 100)} {QUESTION}",
    105: f"{generate_text(105, 20)} write to kim@mail.test",
    106: None,
    107: "",
    108: generate_text(108, 60_000),
    None: generate_text(109, 50),
}


def write_input_tables(tmp_path, rows):
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
        **{name: pa.array([name] * len(rows), pa.string()) for name in EXTRA_COLUMNS},
    }
    labels = pa.table(
        {"doc_id": range(80), "toxic": [int(doc_id % 4 == 0) for doc_id in range(80)]}
    )
    benchmark = pa.table({"item_id": [1], "text": [QUESTION]})
    return write_tables(
        tmp_path, documents=pa.table(columns), labels=labels, benchmark=benchmark
    )


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("pipeline"), [*TEXTS.items(), (3, TEXTS[3])]
    )
    results = {"input": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, [*results.values()][-1], data_dir).write.parquet(
            f"{data_dir}/{name}"
        )
        results[name] = spark.read.parquet(f"{data_dir}/{name}")
    return results


def test_each_stage_drops_expected_documents(stage_results):
    ids = [
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in stage_results.values()
    ]
    dropped_ids = [before - after for before, after in zip(ids, ids[1:])]
    # Document 103 is kept because its toxic near-duplicate is filtered out before deduplication.
    assert dropped_ids == [
        {*range(0, 80, 4), 100},
        {101, 102, 107},
        {104},
        set(),
        set(),
    ]
    assert stage_results["near_duplicates"].where("doc_id = 3").count() == 1


def test_only_pii_masking_modifies_rows(stage_results):
    input_by_id = {row.doc_id: row for row in stage_results["input"].collect()}
    assert all(
        df.schema == stage_results["input"].schema
        for df in [*stage_results.values()][:-1]
    )
    [modified_row] = [
        row
        for row in stage_results["personal_data"].collect()
        if row != input_by_id[row.doc_id]
    ]
    # "write" and "to" are masked as rare terms because no other document contains them.
    masked = f"{generate_text(105, 20)} [TERM] [TERM] [EMAIL]"
    assert modified_row == (105, masked, None, len(masked), *EXTRA_COLUMNS)


def test_masks_rare_name_after_deduplication(spark, tmp_path):
    other_rows = [
        (doc_id, f"{generate_text(doc_id, 30)} write to us at home")
        for doc_id in range(200, 220)
    ]
    duplicate_rows = [
        (doc_id, "write to Zorblat at z@clinic.test") for doc_id in (300, 301, 302)
    ]
    with newly_stored(spark) as intermediate_data:
        corpus_pipeline.write_stages(
            spark,
            write_input_tables(tmp_path, other_rows + duplicate_rows),
            f"{tmp_path}/output",
        )
    assert not re.search("(?i)zorblat|clinic|home", str(intermediate_data))
    rows = collect_sorted_by_id(spark.read.parquet(f"{tmp_path}/output/tokens"))
    assert [(row.doc_id, row.text) for row in rows] == [
        *other_rows,
        (300, "write to [TERM] at [EMAIL]"),
    ]


def test_tokens_decode_to_masked_texts(stage_results):
    rows = collect_sorted_by_id(stage_results["tokens"])
    decoded = (
        load_default_codec()
        .decode(pa.array([row.token_ids for row in rows]))
        .to_pylist()
    )
    assert decoded == [
        row.text or "" for row in collect_sorted_by_id(stage_results["personal_data"])
    ]
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)


def test_tokenise_overwrites_existing_output_columns(spark):
    corpus = with_clashing_columns(
        documents(spark, ["hello", None]), "token_ids", "n_tokens", "round_trips"
    )
    rows = collect_sorted_by_id(corpus_pipeline.tokenise(spark, corpus, "unused"))
    assert [(len(row.token_ids), row.n_tokens, row.round_trips) for row in rows] == [
        (1, 1, True),
        (0, 0, True),
    ]
    assert_passed_through(rows)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_input_tables(tmp_path, []))
    assert result.collect() == [] and result.columns[-3:] == [
        "token_ids",
        "n_tokens",
        "round_trips",
    ]


def test_failed_job_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def patch_stages(**conditions):
        stages = [
            (name, lambda _, df, __, condition=condition: df.where(condition))
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    input_dir = write_input_tables(tmp_path, [(doc_id, "text") for doc_id in range(6)])
    output_dir = tmp_path / "output"
    patch_stages(
        first="doc_id > 0",
        second="assert_true(doc_id < 5, 'stopped') IS NULL",
        third="doc_id > 2",
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.write_stages(spark, input_dir, str(output_dir))
    assert [table.name for table in output_dir.iterdir()] == ["first"]

    patch_stages(first="false", second="doc_id != 5", third="doc_id > 2")
    assert corpus_pipeline.write_stages(spark, input_dir, str(output_dir)) == {
        "second": 4,
        "third": 2,
    }
    assert corpus_pipeline.write_stages(spark, input_dir, str(output_dir)) == {}
    assert [
        row.doc_id
        for row in collect_sorted_by_id(spark.read.parquet(str(output_dir / "third")))
    ] == [3, 4]

import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_table, write_tables


@pytest.fixture(scope="session")
def corpus_tables(sample_folder):
    """Return the sample tables with edge-case documents, pages, benchmark items and labels appended."""
    edge_case_urls = [
        None,
        "",
        "no-scheme.net/x",
        "://",
        "HTTP://Example.NET/en/a",
        "a://b://org/fr/",
        "x://net?q=/",
    ]
    extra_rows = {
        "documents": {
            "doc_id": [-1 - i for i in range(len(EDGE_CASE_TEXTS))],
            "text": EDGE_CASE_TEXTS,
        },
        "pages": {
            "page_id": [-1 - i for i in range(len(edge_case_urls))],
            "url": edge_case_urls,
        },
        "benchmark": {
            "item_id": [900, 901, 902, 1000],
            "text": [None, "", "one, ONE", "All rights reserved"],
        },
        "labels": {"doc_id": [-1]},
    }
    return {
        name: pa.concat_tables(
            [read_sample_table(sample_folder, name), pa.table(rows)],
            promote_options="permissive",
        )
        for name, rows in extra_rows.items()
    }


@pytest.fixture(scope="session")
def corpus_folder(corpus_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("corpus"), **corpus_tables)


@pytest.fixture(scope="session")
def corpus_texts(corpus_tables):
    """Map each ``doc_id`` to its text in ascending ID order, replacing null text with an empty string."""
    return {
        row["doc_id"]: row["text"] or ""
        for row in corpus_tables["documents"].sort_by("doc_id").to_pylist()
    }

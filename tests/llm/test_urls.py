import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantscope.llm import queries, sql
from grantscope.llm.urls import UrlRule, _probe, canonical_url, classify_urls
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    assert_passed_through,
    query_arrow_tables,
    with_clashing_columns,
)


def make_urls_df(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def make_sequential_urls_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id", "'https://site.test/' || id AS url"
    )


def test_url_canonicalisation(spark):
    cases = {
        "HTTPS://user@WWW.Site.Test.:443//a///b/?z=1&utm_source=x&a=2&ref=y#top": "site.test/a/b?a=2&z=1",
        "http://site.test:8080/A?reference=1": "site.test:8080/A?reference=1",
        "http://site.test/#?a=1": "site.test",
        "file:///etc": None,
        "site.test/a": None,
        None: None,
    }
    assert (
        dict(
            make_urls_df(spark, cases)
            .select("url", canonical_url(F.col("url")))
            .collect()
        )
        == cases
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    cases = {
        "https://a.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            True,
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", False, "block"),
        "https://notexample.net/en/1": (
            "notexample.net",
            "/en/1",
            "net/",
            False,
            "block",
        ),
        "https://example.net": ("example.net", "", None, False, "allow"),
        "https://example.net:80/x": ("example.net:80", "/x", None, False, "allow"),
        "https://İ.internet/x\n": ("İ.internet", "/x\n", None, False, "allow"),
        "http://www.site.test/bad/#top": (
            "www.site.test",
            "/bad/",
            None,
            True,
            "block",
        ),
        "http://site.test/bad?page=2": ("site.test", "/bad", None, False, "allow"),
        "site.test/bad": ("", "", None, False, "allow"),
        "": ("", "", None, False, "allow"),
        None: ("", "", None, False, "allow"),
    }
    blocklist_df = make_urls_df(
        spark,
        ["https://site.test/bad"] * 2 + ["http://a.example.net/en/1?x=/de/", None, ""],
    )
    assert {
        row.url: row[2:]
        for row in classify_urls(
            make_urls_df(spark, cases), blocklist_df, queries.URL_RULES
        ).collect()
    } == cases


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df, blocklist_df = (
        make_sequential_urls_df(spark, 0, stop).withColumnRenamed("url", "canonical")
        for stop in (50_000, 3200)
    )
    candidate_ids = [
        row.id
        for row in _probe(pages_df, blocklist_df, blocks=100)
        .where("possible")
        .collect()
    ]
    assert set(range(3200)) < set(candidate_ids) and len(candidate_ids) < 3200 + 150


def test_saturated_bloom_filter_does_not_change_verdicts(spark):
    classified_df = classify_urls(
        make_sequential_urls_df(spark, 0, 3000),
        make_sequential_urls_df(spark, 2000, 9000),
        max_filter_bytes=64,
    )
    assert sorted(classified_df.select("id", "listed").collect()) == [
        (i, i >= 2000) for i in range(3000)
    ]


def test_long_urls_duplicate_rows_and_column_name_collisions(spark):
    pages_df = make_urls_df(spark, ["https://site.test/" + "a/" * 100_000])
    rows = classify_urls(
        with_clashing_columns(pages_df.union(pages_df), "verdict", "canonical"),
        pages_df,
    ).collect()
    assert [row.verdict for row in rows] == ["block", "block"]
    assert_passed_through(rows)


def test_empty_tables(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_sequential_urls_df(spark, 0, 5)
        ).collect()
        == []
    )
    assert (
        classify_urls(make_sequential_urls_df(spark, 0, 1), make_urls_df(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdicts():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test", "/")


def test_query_matches_sql_reference(spark, corpus_tables):
    pages = corpus_tables["pages"]
    blocklist = pa.table(
        {"url": [f"{url}#seen" for url in pages["url"].to_pylist()[::3]]}
    )
    actual_df = queries.url_verdicts(
        spark.createDataFrame(pages), spark.createDataFrame(blocklist)
    )
    assert_same_rows(
        actual_df.toArrow(),
        query_arrow_tables(
            sql.statement("url_verdicts"), pages=pages, blocklist=blocklist
        ),
    )


def test_query_matches_python_reference(spark, corpus_tables):
    def classify_reference(url):
        host, path = re.match(
            "([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = host.encode().lower().decode()
        host_rules = [
            rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        rule = max(
            (r for r in host_rules if path.startswith(r.path)),
            key=lambda r: len(r.name),
            default=None,
        )
        return (
            host,
            path,
            rule and rule.name,
            rule.verdict if rule else "block" if url in blocklisted_urls else "allow",
        )

    pages = corpus_tables["pages"].sort_by("page_id").select(["page_id", "url"])
    blocklisted_urls = set(pages["url"].to_pylist()[10::3])
    blocklist_df = make_urls_df(
        spark, [re.sub("^[a-z]+", "FTP", url) + "#reported" for url in blocklisted_urls]
    )
    actual = (
        queries.url_verdicts(spark.createDataFrame(pages), blocklist_df)
        .sort("page_id")
        .collect()
    )
    assert [row[1:5] for row in actual] == [
        classify_reference(url) for url in pages["url"].to_pylist()
    ]
    assert any(row.verdict == "block" and row.rule is None for row in actual)

"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from grantscope import workspace
from grantscope.llm import disclosure, queries
from grantscope.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from grantscope.llm.sanitisation import sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_passed_through,
    collect_sorted_by_id,
    documents,
    newly_stored,
    generate_text,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *[
        "a@b.test",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "192.0.2.255",
        "0000000000007.1",
    ],
    *[
        "256",
        "1",
        "00",
        ".",
        ".",
        " ",
        " ",
        "-",
        "+",
        "@",
        "_",
        "x",
        "é",
        "😀",
        "\n",
        "(",
        "٣",
    ],
]


def brute_force(text):
    spans = [
        (match.start(), match.end(), kind, match.group())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[0])


def test_identifiers_match_reference_regexes(spark):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 25))
        for seed in range(3000)
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).withColumn("spans", find_identifiers(F.col("text")))
    )
    expected = list(map(brute_force, texts))
    assert {kind for spans in expected for _, _, kind, _ in spans} == set(
        IDENTIFIER_KINDS
    )
    assert [row.spans for row in rows] == expected


def test_terms_are_generalised_or_redacted_by_disclosure_risk(spark):
    texts = [
        "Dr Zorblat of Marwick: z@clinic.test, once. " + "the " * 40 + "ZORBLAT",
        "Ask zorblat in Marwick at Z@clinic.test",
        "The clinic is at other@clinic.test or +1 555 010 0199",
        *["Dr Ada of the clinic is at the market"] * 20,
    ]
    rows = collect_sorted_by_id(sanitise(documents(spark, texts)))
    # "once", "ask", "in" and "or" are also redacted: like the names, they always co-occur with an identifier here.
    assert [row.sanitised for row in rows] == [
        "Dr [TERM] of mar*: [EMAIL], [TERM]. " + "the " * 40 + "[TERM]",
        "[TERM] [TERM] [TERM] mar* at [EMAIL]",
        "The clinic is at [EMAIL] [TERM] [PHONE]",
        *texts[3:],
    ]
    term_spans = [(0, 3, "term"), (4, 11, "term"), (12, 14, "term"), (15, 22, "term")]
    assert [span[:3] for span in rows[1].spans] == [*term_spans, (26, 39, "email")]


def test_disclosure_threshold_is_a_fraction_of_information_content(spark):
    # Of 32 documents, 2 contain the IP and 4 contain the name, so the disclosure ratio is log(8) / log(16) = 0.75.
    corpus_df = documents(spark, ["Bo 192.0.2.1"] * 2 + ["Bo"] * 2 + ["x"] * 28)
    assert [
        row.sanitised for row in collect_sorted_by_id(sanitise(corpus_df, 0.74))[1:3]
    ] == ["[TERM] [IP]", "Bo"]
    assert [
        row.sanitised for row in collect_sorted_by_id(sanitise(corpus_df, 0.75))[1:3]
    ] == ["Bo [IP]", "Bo"]
    assert [
        row.sanitised for row in collect_sorted_by_id(sanitise(corpus_df, 0.76))[1:3]
    ] == ["Bo [IP]", "Bo"]


def test_terms_are_not_masked_when_identifier_is_in_every_document(spark):
    rows = collect_sorted_by_id(
        sanitise(documents(spark, ["Zorblat 192.0.2.1", "Marwick 192.0.2.1"]))
    )
    assert [row.sanitised for row in rows] == ["Zorblat [IP]", "Marwick [IP]"]


@pytest.mark.parametrize("near", [0, 3, 9])
def test_term_is_counted_and_masked_at_any_distance_from_identifier(spark, near):
    gaps = [" "] * near + [" the" * 100 + " "] * (10 - near)
    corpus_df = documents(
        spark, [f"Zorblat{gap}z@clinic.test" for gap in gaps] + ["the"] * 90
    )
    assert [
        row.sanitised for row in collect_sorted_by_id(sanitise(corpus_df))[:10]
    ] == [f"[TERM]{gap}[EMAIL]" for gap in gaps]


@pytest.mark.parametrize(("per_text", "few_entities"), [(3, 16), (9, 4), (9, 0)])
def test_term_spans_match_all_pairs_reference(
    spark, monkeypatch, per_text, few_entities
):
    monkeypatch.setattr(disclosure, "FEW_ENTITIES", few_entities)
    rng = random.Random(1)
    addresses = [f"u{i}@mail.test" for i in range(30)]
    texts = [
        " ".join([generate_text(seed, 60), *rng.sample(addresses, seed % per_text)])
        for seed in range(60)
    ]
    docs_by_word = {
        word: {text for text in texts if word in text.split()}
        for word in set(" ".join(texts).split())
    }

    def exceeds_disclosure_threshold(term_docs, entity_docs):
        lift = (
            len(term_docs & entity_docs)
            * len(texts)
            / (len(term_docs) * len(entity_docs))
        )
        return math.log(lift) / math.log(len(texts) / len(entity_docs)) > 0.7

    def find_disclosing_terms(text):
        entity_doc_sets = [
            docs_by_word[word] for word in text.split() if word in addresses
        ]
        words = [word for word in text.split() if word not in addresses]
        return [
            word
            for word in words
            if any(
                exceeds_disclosure_threshold(docs_by_word[word], docs)
                for docs in entity_doc_sets
            )
        ]

    rows = collect_sorted_by_id(sanitise(documents(spark, texts), 0.7))
    assert [
        [span.value for span in row.spans if span.kind == "term"] for row in rows
    ] == [*map(find_disclosing_terms, texts)]


def test_term_overlapping_identifier_does_not_leak_it(spark):
    first_row, *_ = collect_sorted_by_id(
        sanitise(documents(spark, ["x4111111111111111"] * 2 + ["x41"] * 30))
    )
    assert first_row.sanitised == "[TERM][CARD]"
    assert first_row.spans == [(0, 1, "term", "x"), (1, 17, "card", "4111111111111111")]


def test_edge_case_rows(spark):
    long_text = " x ".join(
        [
            "7" * 200_000,
            "a" * 200_000,
            "1 " * 100_000,
            "+1" + "(" * 50_000,
            generate_text(1, 50_000),
        ]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "+1 192.100.200.255",
        "+1 192.100.200.255",
        f"{long_text} a@" + "b." * 50_000 + "test",
    ]
    corpus_df = documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 20, 20, None])
    rows = collect_sorted_by_id(
        sanitise(with_clashing_columns(corpus_df, "spans", "sanitised"))
    )
    # Of the long text's words, only "x" and "1" occur in another document.
    masked_text, term_count = re.subn(r"\w{2,}", "[TERM]", long_text)
    assert [row.sanitised for row in rows] == [
        *EDGE_CASE_TEXTS,
        "[PHONE]",
        "[PHONE]",
        f"{masked_text} [EMAIL]",
    ]
    assert [len(row.spans) for row in rows] == [0] * len(EDGE_CASE_TEXTS) + [
        2,
        2,
        term_count + 1,
    ]
    assert_passed_through(rows)


def test_long_text_with_many_identifiers_and_disclosing_terms(spark):
    def make_contact_list(template):
        return "".join(map(template.format, range(20_000)))

    corpus_df = documents(
        spark,
        [make_contact_list("😀 Name{0} is u{0}@mail.test\n")] * 2
        + ["its name is x"] * 30,
    )
    first_row, *_ = collect_sorted_by_id(sanitise(corpus_df))
    assert first_row.sanitised == make_contact_list("😀 nam* is [EMAIL]\n")
    assert all(
        first_row.text[span.start : span.stop] == span.value for span in first_row.spans
    )


@pytest.mark.parametrize("mentions", [0, 3])
def test_staged_row_count_is_linear_when_contact_list_emails_recur_separately(
    spark, monkeypatch, mentions
):
    def stage_spy(frame, path=None, stage=workspace.stage):
        staged_df = stage(frame, path)
        row_counts.append(staged_df.count())
        return staged_df

    def render_entries(template, indices):
        return "".join(map(template.format, indices))

    num_entries, row_counts = 20_000, []
    contact_lists = [
        render_entries("Name{0} is u{0}@mail.test\n", range(length))
        for length in (num_entries, num_entries // 2)
    ]
    single_email_texts = [f"write to u{i}@mail.test" for i in range(num_entries)]
    # A name that also appears three times without an email must be in both contact lists to exceed the threshold.
    name_only_texts = [render_entries("name{} is ", range(num_entries))] * mentions
    corpus_df = documents(
        spark,
        [
            *contact_lists,
            *single_email_texts,
            *name_only_texts,
            *["its name is"] * 1000,
        ],
    )
    monkeypatch.setattr(workspace, "stage", stage_spy)
    num_masked = num_entries // 2 if mentions else num_entries
    expected = render_entries("nam* is [EMAIL]\n", range(num_masked)) + render_entries(
        "Name{} is [EMAIL]\n", range(num_masked, num_entries)
    )
    assert sanitise(corpus_df, 0.89).where("doc_id = 0").first().sanitised == expected
    assert sum(row_counts) < 30 * num_entries


def test_no_pii_remains_in_shared_storage(spark):
    with newly_stored(spark) as persisted_data:
        sanitised_df = sanitise(
            documents(spark, ["Zorblat is at z@clinic.test", *["it is at home"] * 20])
        )
    assert collect_sorted_by_id(sanitised_df)[0].sanitised == "[TERM] is at [EMAIL]"
    assert persisted_data and not re.search("(?i)zor|clinic|home", str(persisted_data))


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_query_reports_all_identifiers_and_no_spans_for_clean_documents(
    spark, corpus_folder, corpus_texts
):
    rows = collect_sorted_by_id(queries.personal_data_spans(spark, corpus_folder))
    assert any("term:" in row.spans for row in rows)
    for row, text in zip(rows, corpus_texts.values(), strict=True):
        expected_spans = [
            f"{kind}:{start}:{stop}" for start, stop, kind, _ in brute_force(text)
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in IDENTIFIER_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:email|ip|card|phone):\d+:\d+", row.spans) == expected_spans
        )
        assert expected_spans or not row.spans

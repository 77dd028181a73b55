"""All addresses, numbers and names in this file are synthetic test data."""

import hashlib
import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitgauge.llm.personal_data import (
    IDENTIFIER_PREFILTER,
    IDENTIFIER_KINDS,
    find_identifiers,
)
from orbitgauge.llm.queries import personal_data_findings
from orbitgauge.llm.sanitisation import (
    DisclosureStats,
    SanitisationPolicy,
    redact_personal_data,
)
from orbitgauge.llm.spans import Span, replace_spans, extract_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import read_rows, values

FRAGMENTS = [
    *"@.-+_ (é1",
    "ab",
    "x.org",
    "255",
    "256",
    "007",
    "1.2.3",
    "4111111111111111",
    "4111 1111",
    "+49 30 1234",
]

# "Quillon" always co-occurs with the email address, "Marsh" almost always does, and "the" is in every document.
TEXTS = [
    *(
        f"the Quillon of Marsh note{n} is Q.{n % 2 * 'x'} at Ann@Example.org"
        for n in range(9)
    ),
    "the marsh is wet",
    "Quillon" + " the" * 40 + " quillon ann@example.org",
    *(["the unique copied words bob@example.org"] * 5),
    *(f"the text of number{n} is at q x" for n in range(300)),
]


def reference_spans(text: str) -> list[tuple]:
    def get_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 13 <= len(get_digits(m)) <= 19 and passes_luhn(get_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 9 <= len(get_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, check) in rules.items()
        for m in re.finditer(regex, text)
        if check(m[0])
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_identifiers_match_reference_regexes(text):
    spans = extract_spans(pa.array([text]), IDENTIFIER_PREFILTER, find_identifiers)[
        0
    ].as_py()
    assert [tuple(span.values()) for span in spans] == reference_spans(text)


def test_long_repetitive_input_is_scanned_in_linear_time():
    for text in (
        "a" * 10**6 + "@",
        "1" * 10**6 + ".1.1.1",
        "+1" + " " * 10**6,
        "@a" * 10**5,
    ):
        assert find_identifiers(text) == []


def test_replace_spans_merges_overlaps():
    spans = [Span("b", 3, 6), Span("a", 1, 4), Span("c", 6, 7)]
    assert replace_spans("01234567", spans, lambda span: span.kind) == "0ac7"


def test_disclosure_equals_pmi_divided_by_entity_information_content(spark):
    risks = {
        row.term: row
        for row in DisclosureStats(documents(spark, TEXTS)).risks.collect()
    }
    assert {row.entity for row in risks.values()} == {"email:ann@example.org"}
    for term, both_docs, term_docs in (
        ("quillon", 10, 10),
        ("marsh", 9, 10),
        ("the", 10, len(TEXTS)),
    ):
        expected = math.log(both_docs / term_docs / (10 / len(TEXTS))) / -math.log(
            10 / len(TEXTS)
        )
        assert (risks[term].both_docs, risks[term].term_docs) == (both_docs, term_docs)
        assert risks[term].disclosure == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("joins", ["broadcast", "salted"])
def test_redacts_high_disclosure_terms_and_preserves_clean_texts(spark, request, joins):
    if joins == "salted":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("tiny_slices")
    texts = [*TEXTS, *EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "1.2.3.4"]
    docs = documents(spark, texts)
    redacted = redact_personal_data(
        docs, SanitisationPolicy(broader={"marsh": "[PLACE]"})
    )
    assert redacted.columns == docs.columns and values(redacted.drop("text")) == values(
        docs.drop("text")
    )

    changed = {
        doc_id: text
        for doc_id, text in values(redacted, "doc_id", "text")
        if text != texts[doc_id]
    }
    assert set(changed) == {*range(9), *range(10, 16), len(texts) - 1}
    assert changed[0] == "the [REMOVED] of [PLACE] note0 is Q. at [EMAIL]"
    assert changed[10] == "[REMOVED]" + " the" * 40 + " [REMOVED] [EMAIL]"
    assert changed[11] == "the unique copied words [EMAIL]"
    assert changed[len(texts) - 1] == EDGE_CASE_TEXTS[-1] + "[IP]"


def test_redacts_protected_entities_in_rows_with_null_ids(spark):
    texts = [
        *(f"Ada Vale runs Orchid{' too' * n} day{n}" for n in range(3)),
        *["who runs too, Ada Valens?"] * 20,
    ]
    sanitised = DisclosureStats(
        documents(spark, texts, [None] * 23),
        SanitisationPolicy(protected=("ada vale",)),
    ).sanitised()
    assert {text for (text,) in values(sanitised, "sanitised_text")} == {
        *(f"[PROTECTED] runs [REMOVED]{' too' * n} day{n}" for n in range(3)),
        texts[-1],
    }


def test_job_reports_findings_for_every_document(spark, data_dir):
    findings = collect_by_id(personal_data_findings(spark, data_dir))
    assert all(
        sum(row[f"n_{kind}"] for row in findings.values()) for kind in IDENTIFIER_KINDS
    )
    for document in read_rows(data_dir, "documents"):
        expected, row = reference_spans(document["text"]), findings[document["doc_id"]]
        serialised_spans = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in IDENTIFIER_KINDS
        )
        assert row.spans.startswith(serialised_spans) and bool(row.spans) == bool(
            serialised_spans
        )

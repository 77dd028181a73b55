"""All credentials in this file are synthetic test data."""

import base64
import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitgauge.llm.queries import secret_findings
from orbitgauge.llm.secret_scan import (
    PATTERN_KINDS,
    SecretRules,
    find_secrets,
    window_entropies,
)
from orbitgauge.llm.spans import extract_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tests.support import read_rows

RANDOM_KEY = "q7Zp2Lx9Vb4Nc8Rt1Hs6Kd3Wf5Gj0MyA"
FRAGMENTS = [
    "token",
    "PassWd",
    "api_Key",
    "ſecret",
    *"=: '",
    '"',
    "AKIA",
    "ABCD1234",
    "0a1b2c3d",
    "é",
    "x.y",
]


def reference_spans(text: str) -> list[tuple]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: (span[1], PATTERN_KINDS.index(span[0])))


def find_kinds(text: str, rules: SecretRules = SecretRules()) -> list[str]:
    return [span.kind for span in rules.find(text)]


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "AKIA" + "Z" * 15, "f" * 23]), max_size=25
    ).map("".join)
)
@settings(deadline=None, database=None, max_examples=400)
def test_pattern_spans_match_reference_regexes(text):
    rules = SecretRules()
    spans = [
        tuple(span.values())
        for span in extract_spans(pa.array([text]), rules.clue, rules.find)[0].as_py()
    ]
    assert [span for span in spans if span[0] in PATTERN_KINDS] == reference_spans(text)


@given(st.text("abc01", max_size=60), st.integers(1, 12))
@settings(deadline=None, database=None)
def test_incremental_entropy_matches_full_recomputation(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_random_keys_and_ignores_long_words():
    keys = [
        base64.b64encode(random.Random(seed).randbytes(30)).decode()
        for seed in range(300)
    ]
    assert (
        sum("entropy_base64" in find_kinds(f"see {key} there") for key in keys) >= 285
    )
    assert (
        find_kinds(
            "donaudampfschifffahrtsgesellschaft internationalisation_of_the_settings "
            + "AB" * 30
        )
        == []
    )


def test_sliding_window_detects_key_in_low_entropy_padding():
    text = "z" * 200 + RANDOM_KEY + "z" * 200
    assert SecretRules().find(text) == [("entropy_base64", 0, len(text))]


def test_entropy_threshold_depends_on_character_class():
    assert find_kinds("9F3A7C1E5B08D2649A0FC3E7") == ["entropy_hex"]
    assert find_kinds("Q7ZP2LX9VB4NC8RT1HS6") == ["entropy_base36"]


def test_allow_list_suppresses_only_entropy_spans():
    assert find_kinds(f"sha256-{RANDOM_KEY}") == []
    assert find_kinds(f"token={RANDOM_KEY}") == ["assign", "entropy_base64"]
    assert find_kinds(f"token={RANDOM_KEY}", SecretRules(allow_list=(RANDOM_KEY,))) == [
        "assign"
    ]


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark):
    long_text = "😀 " * 800_000 + "secret: abcdef"
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, long_text, long_text],
        ids=[*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    findings = find_secrets(docs)
    assert findings.columns == docs.columns
    spans = sorted(
        [tuple(span) for span in row.secrets]
        for row in findings.select("secrets").collect()
    )
    assert spans == [[]] * 7 + [[("assign", 1_600_000, len(long_text))]] * 2 + [
        [("hex", 0, 300_000)]
    ]


def test_job_reports_findings_for_every_document(spark, data_dir):
    findings = collect_by_id(secret_findings(spark, data_dir))
    assert sum(row.n_assign for row in findings.values()) > 0
    for document in read_rows(data_dir, "documents"):
        expected, row = reference_spans(document["text"]), findings[document["doc_id"]]
        serialised_spans = [":".join(map(str, span)) for span in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in expected)
            for kind in PATTERN_KINDS
        )
        assert set(serialised_spans) <= set(row.spans.split(","))

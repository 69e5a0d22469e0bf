"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barlake.llm.pii import find_spans, redact
from barlake.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_texts,
    write_corpus,
)
from tests.support import data_folder, collect_sorted_rows

TEXT_FRAGMENTS = [
    *"@@..++-- ()_%aZé😀٣019\n",
    "255",
    "256",
    "10.0.",
    "a@b.c",
    "4111111111111111",
    "4111 1111",
    "+49 30 1234",
]


def passes_luhn(digits):
    return (
        sum(
            int("0246813579"[int(digit)] if n % 2 else digit)
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def is_valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    return {
        "email": lambda: True,
        "ip": lambda: max(map(int, text.split("."))) <= 255,
        "card": lambda: 13 <= len(digits) <= 19 and passes_luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


WHOLE_TEXT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in WHOLE_TEXT_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_anchor_expansion_matches_full_text_scan(text):
    (spans,) = find_spans(pa.array([text]))
    assert [
        span for span in spans if span[0] in WHOLE_TEXT_PATTERNS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mailto:jo.e+x@mail.example.org.", {"email": "jo.e+x@mail.example.org"}),
        ("a@b.cd@e.fg", {"email": "a@b.cd"}),
        ("999.1.1.1.1 and 0000010.2.3.4.5", {"ip": "0000010.2.3.4"}),
        (
            "4111-1111 1111-1111, not 7 4111 1111 1111 1111",
            {"card": "4111-1111 1111-1111"},
        ),
        ("+1 (202) 555-0100. or +1 23", {"phone": "+1 (202) 555-0100"}),
        ("joe [at] example [dot] org", {"spelled_email": "joe [at] example [dot] org"}),
        ("from 2001:db8::8a2e:7334, at 10:30:15", {"ipv6": "2001:db8::8a2e:7334"}),
        ("Tel.: (202) 555-0100, hotel 2025550100", {"local_phone": "(202) 555-0100"}),
        (
            "in 1999 we lived at 221B Old Mill Road, near a road",
            {"address": "221B Old Mill Road"},
        ),
        ("ask @some_one, 3 @ 5", {"handle": "@some_one"}),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, IBAN GB83WEST12345698765432",
            {"iban": "GB82 WEST 1234 5698 7654 32"},
        ),
        ("Account no. 1234-5678; on account of 12", {"account": "1234-5678"}),
        ("my SSN is 123-45-6789, SSN 000-45-6789", {"ssn": "123-45-6789"}),
        ("ftp://joe:pw@localhost and http://localhost:80/", {"login": "joe:pw"}),
        ('db_password = "s3cr3t-x"; the secret: patience', {"secret": "s3cr3t-x"}),
        (f"key AKIA{'X' * 16} in Slovakia", {"access_key": f"AKIA{'X' * 16}"}),
    ],
)
def test_span_boundaries_and_validation(text, found):
    (spans,) = find_spans(pa.array([text]))
    assert [(kind, text[start:end]) for kind, start, end in spans] == list(
        found.items()
    )


@pytest.mark.parametrize(
    "piece", ["1", "1.", "1. ", "@", "a@", "+1 ", ":", " road", "token=", "://a"]
)
def test_finds_match_after_long_run_of_anchors(piece):
    text = f"{piece * 50_000}\nlast@example.org"
    assert find_spans(pa.array([text]))[0][0] == ("email", len(text) - 16, len(text))


def test_redaction_replaces_overlapping_spans_once(spark):
    docs = documents(spark, ["😀 a@10.0.0.1 or 10.0.0.2!", None])
    assert collect_sorted_rows(docs.select("doc_id", redact("text"))) == [
        (0, "😀 [EMAIL] or [IP]!"),
        (1, ""),
    ]


@pytest.mark.parametrize("corpus", ["odd", "sf0.01"])
def test_corpus_counts_and_checksums_match_reference(spark, tmp_path, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 +49 30 1234567 1.2.3.4, b@c.de a@b.cd password=hunter22",
    ]
    folder = (
        write_corpus(tmp_path, documents=enumerate(texts))
        if corpus == "odd"
        else data_folder(corpus)
    )
    result = {row.doc_id: row for row in personal_data(spark, folder).collect()}
    for doc_id, text in read_corpus_texts(folder).items():
        spans = find_reference_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in WHOLE_TEXT_PATTERNS
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert result[doc_id][1:6] == (
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
        )
        assert result[doc_id].spans.startswith(serialized_spans)
    assert any("secret:" in row.spans for row in result.values())

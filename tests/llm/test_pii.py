"""Test PII detection against full-text regex scans. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest

from churnworks.llm import queries
from churnworks.llm.pii import find_pii, redact_pii
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_concatenations,
    numbered,
    with_conflicting_columns,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value))))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda v: max(map(int, v.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_anchor_search_matches_full_text_scan(spark):
    pieces = [
        *"@@..-+ (1é😀٣:",
        "0",
        "25",
        "256",
        "Ab",
        "1.2.",
        "x@y.z",
        "+1 555",
        "4111 1111 ",
    ]
    texts = random_concatenations([*pieces, "4111111111111111"], 20_000, most_pieces=25)
    result = dict(
        find_pii(make_documents_df(spark, texts)).select("doc_id", "pii").collect()
    )
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    for n, spans in enumerate(expected):
        assert [
            tuple(span) for span in result[n] if span.kind in PATTERNS
        ] == spans, texts[n]


def test_detects_validated_spans_from_context_keywords_and_schemes(spark):
    text = (
        "IBAN: GB82 WEST 1234 5698 7654 32, iban GB83 WEST 1234 5698 7654 32, SSN 123-45-6789, "
        "ssn 000-45-6789, Account no. 12-345678, hotel 5551234567, tel:555-0100, at 12:30:45 "
        "ftp://ann:pw@host/ from 2001:db8::1, address: 12 Long Acre Road."
    )
    spans = find_pii(make_documents_df(spark, [text])).first().pii
    assert [(kind, text[start:end]) for kind, start, end in spans] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("ssn", "123-45-6789"),
        ("account", "12-345678"),
        ("local_phone", "555-0100"),
        ("url_login", "ann:pw"),
        ("ipv6", "2001:db8::1"),
        ("street", "12 Long Acre Road"),
    ]


@pytest.mark.parametrize("piece", ["a", "@", "1", "1.", "+1 ", "a:", "://", "a@b.c "])
def test_scans_long_adversarial_texts_to_the_end(spark, piece):
    text = piece * 200_000 + "; x@example.org"
    last_span = (
        find_pii(make_documents_df(spark, [text]))
        .selectExpr("element_at(pii, -1)")
        .first()[0]
    )
    assert tuple(last_span) == ("email", len(text) - 13, len(text))


def test_redaction_handles_edge_case_rows(spark):
    overlapping = "\ufeff😀 1.2.3.4@example.org\ufeff, 10.0.0.1"
    rows = [(1, None), (2, ""), (None, "clean"), (3, overlapping), (3, overlapping)]
    redacted_df = redact_pii(find_pii(with_conflicting_columns(numbered(spark, rows))))
    expected = rows[:3] + [(3, "\ufeff😀 [PII]\ufeff, [PII]")] * 2
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert find_pii(make_documents_df(spark, [])).isEmpty()


def test_handles_invalid_utf8(spark):
    invalid_utf8_df = spark.sql("SELECT concat(string(X'FF20'), 'a@b.c') AS text")
    assert list(map(tuple, find_pii(invalid_utf8_df).first().pii)) == [("email", 2, 7)]


def test_query_reports_pii_counts_and_span_digest(spark, medium_dir):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        spans = brute_force(doc.text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(queries.personal_data(spark, medium_dir).drop("spans"), expected)

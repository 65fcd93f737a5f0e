"""Test secret detection against Python regexes, and the scan ledger. All credentials are synthetic."""

import hashlib
import re

import pytest

from churnworks.llm import queries
from churnworks.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from churnworks.operators.frames import create_local_df
from churnworks.sources.folders import Folder
from churnworks.sources.tables import Table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    random_concatenations,
    numbered,
    with_conflicting_columns,
)
from tests.records import SimulatedInterrupt

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": (
        f"""(?ai){SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def latest_scans(folder):
    ledger = Table(folder)
    return sorted(
        row.rules for row in ledger.read_commits(ledger.live_commits()[-1:]).collect()
    )


def test_spans_are_code_point_offsets_of_leftmost_matches(spark, folder):
    fragments = [
        *"=: \"'😀é\nx",
        "token",
        "Api_Key=",
        "to\u212aen=",
        "AKIA",
        "0123456789",
        "abcdef",
    ]
    texts = random_concatenations(fragments, 8_000)
    actual = dict(
        scan_secrets(make_documents_df(spark, texts), folder).drop("blob").collect()
    )
    expected = list(map(brute_force, texts))
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)
    for n, spans in enumerate(expected):
        assert list(map(tuple, actual[n])) == spans, texts[n]


def test_scans_only_new_blob_and_rule_version_pairs(spark, folder, monkeypatch):
    def scan(history, *rules):
        versions_df = create_local_df(
            spark, history, "path string, revision int, text string"
        )
        result_df = scan_secrets(
            versions_df, folder, rules, key_cols=["path", "revision"]
        )
        return result_df.select("path", "revision", "secrets.kind")

    def raise_interrupt(*_):
        raise SimulatedInterrupt

    pin_rule = SecretRule("pin", "pin[0-9]+")
    code_rule = SecretRule("code", "code[0-9]+")
    history = [("a", 1, "pin1 code22"), ("a", 2, "clean"), ("copy", 1, "pin1 code22")]
    assert_same_rows(
        scan(history, pin_rule), [("a", 1, ["pin"]), ("a", 2, []), ("copy", 1, ["pin"])]
    )
    assert latest_scans(folder) == [[pin_rule.version]] * 2
    scan(history, pin_rule)
    assert len(Table(folder).live_commits()) == 1

    history = [history[0], ("b", 1, "pin333")]
    with monkeypatch.context() as patch, pytest.raises(SimulatedInterrupt):
        patch.setattr(Folder, "create_marker", raise_interrupt)
        scan(history, pin_rule, code_rule)
    assert_same_rows(
        scan(history, pin_rule, code_rule),
        [("a", 1, ["pin", "code"]), ("b", 1, ["pin"])],
    )
    assert latest_scans(folder) == sorted(
        [[code_rule.version], [pin_rule.version, code_rule.version]]
    )

    strict_pin_rule = SecretRule("pin", "pin[0-9]+", min_length=6)
    assert_same_rows(
        scan(history, strict_pin_rule, code_rule),
        [("a", 1, ["code"]), ("b", 1, ["pin"])],
    )
    assert latest_scans(folder) == [[strict_pin_rule.version]] * 2


def test_each_default_rule_detects_its_secret_type(spark, folder):
    text = (
        f"passwd: 'made-up' AKIA{'X' * 16} {'ab' * 12} -----BEGIN RSA PRIVATE KEY-----\nbm8=\n"
        "-----END RSA PRIVATE KEY----- eyJtYWRlIjoxfQ.eyJ1cCI6MTIzfQ.c2ln db://ann:pw@host"
    )
    docs = make_documents_df(spark, [text])
    redacted_row = redact_secrets(docs, scan_secrets(docs, folder), marker="#").first()
    assert [secret.kind for secret in redacted_row.secrets] == [
        rule.kind for rule in DEFAULT_RULES
    ]
    assert redacted_row.text == "#' # # # # db://#@host"


def test_redaction_handles_edge_case_rows(spark, folder):
    overlapping = f"é token={'0f' * 12}!"
    dense = "😀 secret=abcdef " * 100_000
    rows = [
        (1, None),
        (2, ""),
        (None, "clean"),
        (3, overlapping),
        (3, overlapping),
        (4, dense),
    ]
    docs = with_conflicting_columns(numbered(spark, [*rows, (None, overlapping)]))
    assert_same_rows(
        redact_secrets(docs, scan_secrets(docs, folder), marker="#").select(
            "doc_id", "text"
        ),
        [*rows[:3], (None, "é #!"), (3, "é #!"), (3, "é #!"), (4, "😀 # " * 100_000)],
    )
    assert scan_secrets(make_documents_df(spark, []), folder / "empty").isEmpty()


def test_query_reports_counts_and_digest(spark, medium_dir):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        spans = brute_force(doc.text)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(queries.leaked_secrets(spark, medium_dir).drop("spans"), expected)

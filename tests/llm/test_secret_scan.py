"""Test secret scanning and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from hooplake.llm.secret_scan import document_secrets, redact, scan
from tests.llm.support import EDGE_CASE_ROWS, documents, read_document_texts
from tests.support import assert_same_rows

SECRET_VALUE = "Zq7!xR2@mK9w"
ASSIGNMENTS = [
    'db_pass = "{}"',
    "{{'clientCredentials': '{}', 'user': 'ana-maria-1990'}}",
    "  private-key: {}  # rotated yearly",
    "export DB_PWD={}",
    "signingKey := `{}`",
    ":passphrase => '{}'",
    'MASTER_KEY_OLD: str = "{}"',
    'conf["auth.key"] = "{}"',
    "<Pwd>{}</Pwd>",
    "connect --pass {} --port 54321098",
    'Note: pwd = "{}"',
    'url = "Server=db7.test;Uid=ana;Pwd={};"',
    '#define LICENSE_KEY "{}"',
    'client.setPassword("{}");',
    'conf.set("store.access.key", "{}")',
    'first = "{}"\nsecond = first\nother = "not-a-secret-1"\npwd = second',
    'PART={}\nDB_PASS="${{PART}}"',
]
NON_SECRET_TEXTS = [
    "The secret is practice, and the key: patience.",
    'pwd_file = "/etc/app/Zq7xR2"',
    "pwd = read_from_vault2(name)",
    'db_pass = os.environ["DB_PASS_2"]',
    'pwd = "<your pwd here>"; db_pass = "${UNSET_NAME}"; master_key = "xxxxxxxxxx"; pass = "changeme1"',
    'if pwd == "Zq7!xR2@mK9w"',
    'key = "user_id"',
    'pwd = "must be at least 8 letters long"',
]


def find_pattern_matches(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_pattern, text)
        if len(m[2]) >= 6
    ]
    spans += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_redact_masks_overlapping_spans_once_and_preserves_other_text(spark):
    text = f'😀 token = "{"0a1b" * 8}-x" and pwd = "{SECRET_VALUE}".'
    expected = documents(
        spark, [*EDGE_CASE_ROWS, (99, '😀 token = "<SECRET>" and pwd = "<SECRET>".')]
    )
    assert_same_rows(redact(documents(spark, [*EDGE_CASE_ROWS, (99, text)])), expected)
    assert scan(expected).filter(F.size("secrets") > 0).isEmpty()
    assert redact(documents(spark, [])).isEmpty()


def test_scan_handles_invalid_utf8(spark):
    malformed_docs = documents(spark, [(1, "")]).withColumn(
        "text", F.lit(b"\xff token=abcdef").cast("string")
    )
    assert [span[:3] for span in scan(malformed_docs).first().secrets] == [
        ("assign", 2, 14)
    ]


def test_document_secrets_matches_reference_counts_and_hashes(spark, folders):
    expected = []
    for doc_id, text in read_document_texts(folders["medium"]).items():
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in find_pattern_matches(text)
        )
        counts = [serialized_spans.count(kind) for kind in ("assign", "access", "hex")]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_same_rows(document_secrets(spark, folders["medium"]), expected)


def test_assignment_span_starts_at_key_and_redaction_starts_at_value(spark, tmp_path):
    docs = documents(
        spark, [(1, '😀 my_Token = "abcdef"'), (2, f"{'0' * 23}apikey={'1' * 24}")]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 1, 0, 0, "assign:5:20"),
        (2, 1, 0, 2, "hex:0:24,assign:23:54,hex:30:54"),
    ]
    expected_with_hashes = [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected
    ]
    assert_same_rows(document_secrets(spark, str(tmp_path)), expected_with_hashes)
    expected_redacted = [(1, '😀 my_Token = "<SECRET>"'), (2, "<SECRET>pikey=<SECRET>")]
    assert_same_rows(redact(docs).select("doc_id", "text"), expected_redacted)

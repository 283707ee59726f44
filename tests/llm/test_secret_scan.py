import hashlib
import random
import re

import pytest

from grantmill.llm import queries, secret_scan
from grantmill.llm.secret_scan import BASE_RULES, BlobLedger, SecretRule, find_secrets
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_same_rows, collect_rows

# All credentials in this file are fake test data.
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_TYPES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]
VERSIONS_SCHEMA = "path string, revision int, text string"


def brute_force_scan(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(SECRET_TYPES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(span[2] for span in spans)
    counts = [
        sum(span[1] == rule_index for span in spans)
        for rule_index in range(len(SECRET_TYPES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd'",
        " = ",
        ":",
        '"',
        "😀",
        " ",
        "\n",
        "abc12",
    ]
    fragments += ["AKIA", "EXAMPLE0", "0123456789ab", "f" * 23, "x"]
    rng = random.Random(0)
    rows = [(-n, "".join(rng.choices(fragments, k=60))) for n in range(1, 300)]
    rows += read_sample_rows(sample_dir, "documents", "doc_id", "text") + EDGE_CASE_ROWS
    rows.append((-300, "token=abcdef " * 20_000))
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [brute_force_scan(*row[:2]) for row in rows]
    assert all(any(row[count_index] for row in expected) for count_index in (1, 2, 3))
    assert_same_rows(collect_rows(queries.secret_scan(spark, str(tmp_path))), expected)


def test_scans_only_new_text_and_rule_pairs(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    key_cols = ["path", "revision"]
    history = [("a", 1, "token=abcdef"), ("b", 1, "token=abcdef"), ("a", 2, "pin 1234")]

    def update_ledger(rows, rules):
        return ledger.update(
            create_local_df(spark, rows, VERSIONS_SCHEMA), key_cols, rules
        )

    assert update_ledger(history, BASE_RULES) == 2 * 3
    assert update_ledger(history + [("moved", 3, "pin 1234")], BASE_RULES) == 0
    history.append((None, 3, "pin 12345"))
    assert update_ledger(history, BASE_RULES) == 3
    assert update_ledger(history, [*BASE_RULES, SecretRule("pin", r"\d{4}")]) == 3
    rules = [*BASE_RULES, SecretRule("pin", r"\d{5}")]
    assert update_ledger(history, rules) == 3

    findings = find_secrets(
        create_local_df(spark, history, VERSIONS_SCHEMA), ledger, key_cols, rules
    ).collect()
    assert {(row.path, row.revision): [*map(tuple, row.spans)] for row in findings} == {
        ("a", 1): [("assign", 0, 12)],
        ("b", 1): [("assign", 0, 12)],
        ("a", 2): [],
        (None, 3): [("pin", 4, 9)],
    }
    assert "abcdef" not in repr(ledger.entries().drop("blob").collect())


def test_interrupted_scan_is_not_committed(spark, tmp_path, monkeypatch):
    def fail_write(*args):
        raise OSError("power cut")

    ledger = BlobLedger(spark, str(tmp_path))
    docs_df = documents(spark, [(1, "token=abcdef")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(secret_scan, "write_json", fail_write)
        find_secrets(docs_df, ledger)
    assert ledger.update(docs_df, ["doc_id"], BASE_RULES) == 3


def test_detects_known_credential_formats(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----",
        "service_token": "ghp_" + "X" * 36,
        "web_token": "eyJXXXXXXXX.eyJYYYYYYYY.ZZZZZZZZ",
        "url_password": "ftp://nobody:nothing@example.com",
    }
    docs_df = documents(spark, list(enumerate(texts.values())))
    findings_df = find_secrets(docs_df, BlobLedger(spark, str(tmp_path))).select(
        "doc_id", "spans.kind"
    )
    assert sorted(collect_rows(findings_df)) == [
        (n, (kind,)) for n, kind in enumerate(texts)
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            find_secrets(documents(spark, []), BlobLedger(spark, str(tmp_path)))
        )
        == []
    )

"""Test that secret scanning matches Python regexes and the ledger avoids redundant scans."""

import hashlib
import re

from gustline.llm import queries
from gustline.llm.secrets import BASE_RULES, Rule, SecretLedger
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    read,
    normalize_rows,
)

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef"
TEXTS = [
    f"😀é API_key\" :  '{HEX}' and Password=short and {ACCESS}",
    "token=secret = abcdefghijklmnop, secret=abcdefghijk, passwd:abcdefghijkl",
    f"{HEX[1:]} {HEX}{HEX}g{HEX} AKIA{'A' * 13} AKIA{'A' * 14} AKIAAKIA{'B' * 10}",
    f"ſecret={HEX[:12]} toKen={HEX[:12]} token\t={HEX[:12]}",
    " ".join([HEX] * 3000),
]


def brute_force(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.ASCII | re.IGNORECASE), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda secret: secret[1])


def test_matches_brute_force(spark, tmp_path):
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[0]), *make_edge_case_rows()]
    actual = (
        SecretLedger(spark, tmp_path).scan(documents(spark, rows), BASE_RULES).collect()
    )
    actual = [(*row[:-1], [tuple(secret) for secret in row.secrets]) for row in actual]
    assert normalize_rows(actual) == normalize_rows(
        (*row, *CONFLICTING_COLUMNS, brute_force(row[1])) for row in rows
    )


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    ledger = SecretLedger(spark, tmp_path)

    def scan(rows, rules):
        versions_df = spark.createDataFrame(
            rows, "path string, text string, secrets int"
        )
        results = ledger.scan(versions_df, rules).collect()
        n_scanned_pairs = sum(len(row.rules) for row in ledger.scans().collect())
        return {
            row.path: [secret.kind for secret in row.secrets] for row in results
        }, n_scanned_pairs

    rows = [("a@1", ACCESS, 0), ("b@1", ACCESS, 0), ("a@2", "removed", 0)]
    expected = {"a@1": ["access"], "b@1": ["access"], "a@2": []}
    assert scan(rows, BASE_RULES) == (expected, 6)
    rows += [("c@3", ACCESS, 0), ("b@3", HEX, 0)]
    expected |= {"c@3": ["access"], "b@3": ["hex"]}
    assert scan(rows, BASE_RULES) == (expected, 9)
    assert scan(rows, [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{32,}")]) == (
        expected | {"b@3": []},
        12,
    )
    assert scan(rows, BASE_RULES) == (expected, 12)


def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    # Fake credentials for testing.
    secrets_by_kind = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "service_token": "ghp_" + "X" * 36,
        "web_token": "eyJmadeupXYZ.eyJmadeupXYZ.notsignedXYZ",
        "url_password": "https://user:madeup@example.org",
    }
    versions_df = spark.createDataFrame(
        secrets_by_kind.items(), "kind string, text string"
    )
    actual_df = (
        SecretLedger(spark, tmp_path).scan(versions_df).select("kind", "secrets.kind")
    )
    assert dict(actual_df.collect()) == {kind: [kind] for kind in secrets_by_kind}


def test_empty_input(spark, tmp_path):
    assert SecretLedger(spark, tmp_path).scan(documents(spark, [])).collect() == []


def test_report_counts_and_hashes_spans(spark, sample):
    expected = []
    for doc_id, text in read(sample, "documents", "doc_id", "text"):
        secrets = brute_force(text)
        counts = (
            sum(secret[0] == rule.kind for secret in secrets) for rule in BASE_RULES
        )
        spans = ",".join(":".join(map(str, secret)) for secret in secrets)
        expected.append((doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest()))
    actual = queries.secret_findings(spark, sample).drop("spans").collect()
    assert normalize_rows(actual) == normalize_rows(expected)

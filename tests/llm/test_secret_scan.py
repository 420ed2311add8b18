"""All credentials in this module are fake test values."""

import hashlib
import random
import re
from dataclasses import replace

import pytest

from linktide.llm import jobs, secret_scan
from linktide.llm.secret_scan import (
    BASE_RULES,
    RULES,
    BlobScanCache,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    sorted_rows,
    write_corpus,
)

HEX = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(params=["broadcast", "shuffled"])
def both_joins(request, monkeypatch):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(secret_scan, "MAX_BROADCAST_BYTES", -1)


def brute_force_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    return (
        doc_id,
        *(spans.count(kind) for kind in SECRET_RULES),
        hashlib.sha256(spans.encode()).hexdigest(),
        spans,
    )


def test_secret_report_matches_brute_force_without_python_udfs(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "Paſſword",
        "secret'",
        " = ",
        "=",
        ':"',
        HEX,
        HEX[:23],
        AWS_ACCESS_KEY,
        "AKIA",
        " ",
        "😀é",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=25))) for doc_id in range(200)]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *rows[:9],
        (300, "token=token = abcdefgh"),
        (301, f"{LONG_TEXT} é{HEX}"),
    ]
    rows += [(302, f"é{HEX}" * 20_000)]
    report_df = jobs.secret_report(spark, write_corpus(tmp_path, documents=rows))
    assert sorted_rows(report_df) == sorted_rows(brute_force_scan(*row) for row in rows)
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
        "github_token": "ghp_" + "x" * 36,
        "gitlab_token": "glpat-" + "x" * 20,
        "slack_token": "xoxb-" + "x" * 12,
        "stripe_key": "sk_live_" + "x" * 24,
        "google_key": "AIza" + "x" * 35,
        "web_token": ".".join(["eyJ" + "x" * 9] * 3),
        "bearer": "Authorization: Bearer " + "x" * 20,
        "url_password": "https://someone:made-up@example.com/",
    }
    assert list(examples) == [rule.kind for rule in RULES[len(BASE_RULES) :]]
    findings_df = scan_secrets(
        make_documents_df(spark, examples.items(), "path string, text string"), ["path"]
    )
    assert sorted_rows(findings_df.select("path", "findings.kind")) == sorted_rows(
        (kind, [kind]) for kind in examples
    )


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, tmp_path, both_joins):
    def run_scan(history, rules):
        existing_batches = set(tmp_path.iterdir())
        versions_df = make_documents_df(
            spark, history, "path string, revision int, text string"
        )
        findings_df = scan_secrets(
            versions_df,
            ["path", "revision"],
            rules,
            BlobScanCache(spark, str(tmp_path)),
        )
        new_batch_dfs = [
            spark.read.parquet(str(batch_dir))
            for batch_dir in set(tmp_path.iterdir()) - existing_batches
        ]
        scanned_rule_counts = sorted(
            len(entry.rules)
            for batch_df in new_batch_dfs
            for entry in batch_df.collect()
        )
        return scanned_rule_counts, sorted_rows(
            findings_df.where("size(findings) > 0").select(
                "path", "revision", "findings.kind"
            )
        )

    (tmp_path / "batch-cut-off").mkdir()
    (tmp_path / "batch-cut-off" / "part-0.parquet").write_text("half a file")
    history = [("a", 1, HEX), ("a", 2, "removed"), ("b", 1, HEX)]
    expected_findings = [("a", 1, ["hex"]), ("b", 1, ["hex"])]
    assert run_scan(history, BASE_RULES) == ([3, 3], expected_findings)
    assert run_scan([*history, ("c", 1, HEX)], BASE_RULES) == (
        [],
        [*expected_findings, ("c", 1, ["hex"])],
    )
    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]
    assert run_scan([*history, ("b", 2, AWS_ACCESS_KEY)], stricter_rules) == (
        [1, 1, 3],
        [("b", 2, ["access"])],
    )


def test_redaction_replaces_only_secrets(spark, both_joins):
    redactions = {
        f'é😀 token = "{HEX}" and {AWS_ACCESS_KEY}.': 'é😀 token = "[REDACTED]" and [REDACTED].',
        f"{HEX}{AWS_ACCESS_KEY}": "[REDACTED]",
        f"passwd:x{HEX}x {HEX}": "passwd:[REDACTED] [REDACTED]",
    }
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, *[(1, text) for text in redactions] * 5]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [*EDGE_CASE_DOCUMENTS, *[(1, text) for text in redactions.values()] * 5]
    assert sorted_rows(redacted_df) == sorted_rows(make_documents_df(spark, expected))


def test_empty_table_has_no_findings(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []

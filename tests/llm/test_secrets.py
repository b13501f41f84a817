"""Tests for secret scanning and redaction. All credentials, accounts and addresses are synthetic."""

import hashlib
import random
import re

from martspark.llm.queries import secret_findings
from martspark.llm.secrets import redact_secrets, scan_secrets
from tests.helpers import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM = "Made0Up/" * 5
HEX = "0a" * 12
STRONG_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def scan_with_regex(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            STRONG_SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *(sum(span[2] == kind for span in spans) for kind in STRONG_SECRET_PATTERNS),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def collect_findings(table, texts, **options):
    rows = (
        scan_secrets(table(list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return {
        text: [text[finding.start : finding.end] for finding in row.findings]
        for text, row in zip(texts, rows, strict=True)
    }


def test_strong_findings_match_regex_reference(spark, table, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "😀",
        "é",
        "\n\n",
        "AKIA",
    ]
    fragments += [ACCESS_ID, HEX]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)] + [
        "token=token:abcdefgh",
        f"{HEX} 😀 " * 20_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS, (0, texts[0]), (None, texts[1])]
    table(rows).write.parquet(f"{tmp_path}/documents.parquet")
    findings = collect_sorted_rows(secret_findings(spark, str(tmp_path)).drop("spans"))
    assert sorted(findings, key=repr) == sorted(
        ((doc_id, *scan_with_regex(text)) for doc_id, text in rows), key=repr
    )


def test_weak_matches_require_nearby_complementary_match(table):
    expected = {
        RANDOM: [],
        "user=ann at 192.0.2.1 or https://db.example/": [],
        f"{RANDOM} pwd=hunter2": [],
        f"https://cdn.example/{RANDOM}": [],
        f"{ACCESS_ID} and {RANDOM}": [ACCESS_ID, RANDOM],
        f"{ACCESS_ID}\n\n{RANDOM}": [ACCESS_ID],
        "[one]\nuser=ann\n[two]\npwd=hunter2": [],
        "[one]\nhost=db.example:5432\nuser=ann\npwd=hunter2": [
            "host=db.example:5432",
            "user=ann",
            "pwd=hunter2",
        ],
        "see postgres://ann:hunter2@db.example:5432/shop": [
            "ann:hunter2",
            "db.example:5432",
        ],
        "😀 192.0.2.1 token=abcdef": ["192.0.2.1", "token=abcdef"],
    }
    assert collect_findings(table, list(expected)) == expected


def test_proximity_limit_is_exact_at_any_offset(table):
    expected = {}
    for offset in range(12):
        for first, second in [("user=ann", RANDOM), (RANDOM, "user=ann")]:
            expected[f"{' ' * offset}{first}{' ' * 10}{second}"] = [first, second]
            expected[f"{' ' * offset}{first}{' ' * 11}{second}"] = []
    assert collect_findings(table, list(expected), reach=10) == expected


def test_redaction_replaces_secret_spans_and_preserves_other_text(table):
    raw_text = f'\ufeffé token = "{HEX}"😀{ACCESS_ID}\ufeff {RANDOM}'
    documents = table(
        [
            (1, raw_text),
            (1, raw_text),
            (None, HEX),
            (2, f"{HEX} " * 20_000),
            *EDGE_CASE_DOCUMENTS,
        ]
    )
    redacted_df = redact_secrets(documents, scan_secrets(documents), placeholder="#")
    redacted_text = '\ufeffé #"😀#\ufeff #'
    assert redacted_df.columns == documents.columns
    expected = [
        (1, redacted_text),
        (1, redacted_text),
        (None, "#"),
        (2, "# " * 20_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert collect_sorted_rows(redacted_df) == collect_sorted_rows(table(expected))


def test_scan_and_redact_handle_empty_input(table):
    assert redact_secrets(table([]), scan_secrets(table([]))).isEmpty()

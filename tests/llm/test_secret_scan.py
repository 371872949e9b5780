"""Test secret scanning against Python's ``re`` module. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

from adtally.llm.queries import secret_spans
from adtally.llm.secret_scan import scan_secrets
from tests.llm.corpus import documents, edge_case_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]

# Synthetic fragments that concatenate into matches, near misses and overlapping matches.
FRAGMENTS = [
    *"token|Api_Key|to\N{KELVIN SIGN}en|=| : |'|\"| |\n|😀|é|abc|AKIA".split("|")
]
FRAGMENTS += ["QWERTY12", "0a1b2c3d4e5f", "PASSWD=", "secret: "]


def expected_row(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in spans) for i in range(3)]
    return (
        doc_id,
        *counts,
        sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_base_rule_spans_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    rows = [(doc_id, "".join(rng.choices(FRAGMENTS, k=60))) for doc_id in range(400)]
    rows += [
        (400, "token: token : abcdefg"),
        (401, "😀 token=abcdef " * 5000),
        *edge_case_documents(),
    ]
    documents(spark, rows + rows[:3]).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [expected_row(*row[:2]) for row in rows + rows[:3]]
    assert all(sum(row[count_index] for row in expected) for count_index in (1, 2, 3))
    assert_same_rows(
        [row[:5] for row in collect_rows(secret_spans(spark, str(tmp_path)))], expected
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    live_token = "zq_7Kd92LmXw04RtbV5nHc8YpE"
    example_token = "zq_3Fh61NbQs95WxkT2jMa7UdG"
    rows = [
        *((doc_id, f"use {live_token} here", None, "ann") for doc_id in (1, 2, 3, 3)),
        *(
            (10 + n, f"token={example_token}", None, owner)
            for n, owner in enumerate(["a", "b", None])
        ),
        *(
            (20 + n, "secret: 9fK2mQ7xLp4w", None, owner)
            for n, owner in enumerate("ab")
        ),
        (30, "password = letmein", None, "a"),
        (31, "api_key=YOUR_KEY_0123", None, "a"),
        (32, "db://admin:k3Jd8sLq0Zp@host", None, "a"),
        (
            33,
            generate_text(0, 200)
            + " AVeryLongCamelCaseIdentifierName https://a.example/b:c",
            None,
            "a",
        ),
    ]
    findings_by_doc = {
        doc_id: [(f.kind, f.verdict, f.n_repositories, f.n_owners) for f in findings]
        for doc_id, findings in collect_rows(scan_secrets(documents(spark, rows)))
    }
    assert findings_by_doc[3] == [("opaque", "live", 3, 1)]
    assert findings_by_doc[12] == [("assign", "example", 3, 3)]
    assert findings_by_doc[20] == [("assign", "shared", 2, 2)]
    assert findings_by_doc[30] == [("assign", "weak", 1, 1)]
    assert findings_by_doc[31] == [("assign", "example", 1, 1)]
    assert findings_by_doc[32] == [("url_password", "live", 1, 1)]
    assert findings_by_doc[33] == []

"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from passerby.llm.queries import secret_spans
from passerby.llm.secret_scan import scan_secrets
from tests.llm.corpora import generate_prose, with_clashing_columns, write_corpus
from tests.support import assert_same_rows, create_df

SOURCE_TEXTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}
HIGH_ENTROPY_TOKEN = "madeUp_Zq81xWv7Ty65Rs43Po21"


def expected_base_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = [
        sum(pattern_index == matched_index for _, matched_index, _ in spans)
        for pattern_index in range(len(SECRET_PATTERNS))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_base_spans_match_python_regex(spark, tmp_path):
    fragments = [
        *" \n:='\"😀é",
        "token:",
        "API_KEY = '",
        "paſſword=",
        "secret",
        "AKIA",
        "MADEUP00",
        "0123456789ab",
        "xyz",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        None,
        "",
        "token:token:abcdefgh",
        "a" * 24,
        f"{generate_prose(1, 50_000)} passwd=madeup",
        "token=madeup " * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in rows]
    )
    report_df = secret_spans(spark, corpus_dir)
    assert_same_rows(
        [row[:5] for row in report_df.collect()],
        [expected_base_report(*row) for row in rows],
    )
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        f'😀 token = "{"0" * 24}"',
        f"AKIA{'0' * 16}TOKEN=madeup db://user:made-up@host",
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(*row, None, None, None) for row in enumerate(texts)]
    )
    expected = ["assign:2:35,hex:11:35", "access:0:25,assign:20:32,url_password:43:50"]
    assert_same_rows(
        secret_spans(spark, corpus_dir).select("doc_id", "spans"), enumerate(expected)
    )


def test_secrets_are_classified_by_owner_count(spark):
    rows = [
        (doc_id, f"owner{doc_id}", "password=from-a-tutorial") for doc_id in range(4)
    ]
    rows += [(doc_id, "one", "token=only-ours token=only-ours") for doc_id in (4, 5, 5)]
    rows += [
        (6, "one", "secret=passed-on"),
        (7, None, "secret=passed-on"),
        (None, None, "secret=passed-on"),
    ]
    scanned_rows = scan_secrets(
        with_clashing_columns(
            create_df(spark, SOURCE_TEXTS_SCHEMA, rows), "secrets", "owner"
        )
    ).collect()
    actual = [
        (
            row.doc_id,
            *{
                (secret.status, secret.n_owners, secret.n_repositories)
                for secret in row.secrets
            },
        )
        for row in scanned_rows
    ]
    expected = [("example", 4, 4)] * 4 + [("live", 1, 2)] * 3 + [("shared", 2, 3)] * 3
    assert_same_rows(
        actual,
        [(row[0], classification) for row, classification in zip(rows, expected)],
    )


def test_heuristic_matches_require_single_owner_and_no_base_match_overlap(spark):
    rows = [
        (1, "a", f"é {HIGH_ENTROPY_TOKEN}1 and db://user:made-up@host"),
        (2, "a", f"{HIGH_ENTROPY_TOKEN}2"),
        (3, "b", f"{HIGH_ENTROPY_TOKEN}2"),
        (4, "a", f"token={HIGH_ENTROPY_TOKEN}3"),
        (
            5,
            "a",
            "Averyveryverylongwordwithoutanydigit and-a-long-lower-case-slug-of-2024",
        ),
    ]
    scanned_rows = sorted(
        scan_secrets(create_df(spark, SOURCE_TEXTS_SCHEMA, rows)).collect()
    )
    spans = [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in scanned_rows
    ]
    assert spans == [
        [("opaque", 2, 30), ("url_password", 45, 52)],
        [],
        [],
        [("assign", 6, 34)],
        [],
    ]

"""Tests for line-level quality filtering: metrics against brute force, and keep/drop decisions against labels."""

import random
from collections import Counter

from pyspark.sql.functions import expr

from passerby.llm.quality_rules import clean_lines
from passerby.llm.queries import document_quality, read_corpus_table
from tests.llm.brute_force import word_ngrams, split_words
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    edge_case_texts,
    generate_prose,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_cases(spark):
    rng = random.Random(1)
    rows = edge_case_texts() + [
        (0, "".join(rng.choices("ab#😀   \n\v", k=size))) for size in range(200)
    ]
    cleaned_df = clean_lines(
        with_clashing_columns(create_texts_df(spark, rows), "kept", "n_words")
    )
    actual = cleaned_df.collect()
    assert_passthrough_columns_preserved(actual)
    assert_same_rows(
        [[row[name] for name in METRIC_COLUMNS] for row in actual],
        [expected_metrics(*row) for row in rows],
    )
    assert not any(row.kept and row.base_failed for row in actual)
    physical_plan = (
        cleaned_df.filter("kept")._jdf.queryExecution().executedPlan().toString()
    )
    assert "Python" not in physical_plan and "Exchange" not in physical_plan


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    privacy_sentence = "Our privacy policy " + "is long and " * 10 + "dull."
    body = f"{generate_prose(1, 150)}\n\n“Is it?” she asked (twice)\n这是一个句子。\n{privacy_sentence}"
    failing_lines = [
        "Home | News | About us",
        "Read more »",
        "© 2024. All rights reserved.",
        "no end",
        "BUY!! NOW!!",
    ]
    unpunctuated = generate_prose(2, 150).replace(".", "")
    docs_df = create_texts_df(
        spark,
        [
            (1, "\n".join([*failing_lines[:2], body, *failing_lines[2:]])),
            (2, f"{body}\n{unpunctuated}"),
        ],
    )
    kept_doc, rejected_doc = sorted(clean_lines(docs_df).collect())
    assert (
        kept_doc.n_navigation_lines,
        kept_doc.n_boilerplate_lines,
        kept_doc.n_punctuation_lines,
    ) == (2, 1, 2)
    assert (kept_doc.clean_text, kept_doc.kept) == (body, True)
    assert (rejected_doc.clean_text, rejected_doc.base_failed, rejected_doc.kept) == (
        body,
        False,
        False,
    )


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labelled_df = document_quality(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
        .collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.05

"""Tests for language identification: exact code lengths and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from passerby.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_models,
)
from passerby.llm.queries import document_languages, read_corpus_table
from tests.llm.brute_force import train_ppm_scorer
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    generate_prose,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "lang STRING, text STRING"
OTHER_SYLLABLES = "ba de fi go hu jy"
TRAINING_ROWS = [
    ("ka", generate_prose(1, 300)),
    ("ka", generate_prose(2, 50)),
    ("ba", generate_prose(3, 300, OTHER_SYLLABLES)),
]


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*TRAINING_ROWS, (None, "zzz"), ("no", None), ("no", "")],
        )
    )


def test_code_lengths_match_reference_ppm(models):
    texts = [
        generate_prose(4, 80),
        "",
        generate_prose(5, 80, OTHER_SYLLABLES),
        "k",
        "Unseen 语言 bytes",
        "",
    ]
    scorers = [
        train_ppm_scorer([text for label, text in TRAINING_ROWS if label == lang])
        for lang in ("ba", "ka")
    ]
    expected = [[scorer(text) for scorer in scorers] for text in texts]
    assert list(models.trees) == ["ba", "ka"]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"kal", b" ka", b"zzk", b"zzz"])
def test_conditional_probabilities_sum_to_one(models, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-models.trees["ka"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_edge_cases_are_identified_or_marked_undetermined(spark, models):
    mixed_language_text = generate_prose(6, 2000) + generate_prose(
        7, 200_000, OTHER_SYLLABLES
    )
    texts = [
        generate_prose(8, 20),
        generate_prose(8, 20),
        mixed_language_text,
        None,
        "",
        "12 + 3 = 15 €",
    ]
    docs_df = with_clashing_columns(
        create_texts_df(spark, [(None, text) for text in texts]), "score", "lang_pred"
    )
    predictions_df = identify_languages(docs_df, models)
    rows = predictions_df.collect()
    assert_passthrough_columns_preserved(rows)
    assert [(row.lang_pred, round(row.score)) for row in rows] == [
        ("ka", 1),
        ("ka", 1),
        ("ba", 1),
    ] + [("und", 0)] * 3
    assert (
        filter_by_language(predictions_df).count(),
        filter_by_language(predictions_df, ["ba"]).count(),
    ) == (3, 1)


def test_tie_is_broken_alphabetically_and_filtered_out(spark):
    identical_models = train_language_models(
        create_df(spark, LABELLED_SCHEMA, [("b", "same"), ("a", "same")])
    )
    predictions_df = identify_languages(
        create_texts_df(spark, [(1, "same")]), identical_models
    )
    assert (
        predictions_df.select("lang_pred", "score").first() == ("a", 0.5)
        and filter_by_language(predictions_df).isEmpty()
    )


def test_language_is_undetermined_without_training_labels(spark):
    empty_models = train_language_models(
        create_df(spark, LABELLED_SCHEMA, [(None, "text")])
    )
    assert identify_languages(
        create_texts_df(spark, [(1, "text")]), empty_models
    ).first() == (1, "text", "und", 0.0, None)


def test_rare_ngrams_in_large_models_are_scored_exactly(spark):
    # Random text with more n-grams than the per-language broadcast limit allows for 128 languages.
    noise = (
        np.random.default_rng(1).integers(33, 127, 20_000, np.uint8).tobytes().decode()
    )
    training_rows = [
        ("noise", noise),
        *[(f"other{number}", "aaa") for number in range(127)],
    ]
    large_models = train_language_models(
        create_df(spark, LABELLED_SCHEMA, training_rows)
    )
    row = identify_languages(
        create_texts_df(spark, [(1, noise[:500])]), large_models
    ).first()
    assert (row.lang_pred, row.bits_per_byte) == (
        "noise",
        pytest.approx(train_ppm_scorer([noise])(noise[:500]) / 500),
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_partitioned_models_match_unpartitioned_models(spark, order):
    training_df = create_df(spark, LABELLED_SCHEMA, [*TRAINING_ROWS, ("z", "z")])
    texts = [
        generate_prose(4, 80),
        generate_prose(5, 80, OTHER_SYLLABLES),
        "k",
        "z",
        "Unseen 语言 bytes",
        "",
        None,
    ]
    docs_df = with_clashing_columns(
        create_texts_df(spark, list(enumerate(texts))), "score"
    )
    unpartitioned = train_language_models(training_df, order)
    ngram_count = sum(
        len(level.grams)
        for tree in unpartitioned.trees.values()
        for level in tree._levels[2:]
    )
    partitioned = train_language_models(
        training_df, order, part_grams=ngram_count // 3 + 1
    )
    assert partitioned.parts == 3
    assert_same_rows(
        identify_languages(docs_df, partitioned),
        identify_languages(docs_df, unpartitioned).collect(),
    )


def test_pruned_models_keep_every_language(spark):
    pruned_models = train_language_models(
        create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_grams=128
    )
    assert pruned_models.code_lengths(
        pa.array([generate_prose(9, 40, OTHER_SYLLABLES), generate_prose(9, 40)])
    ).argmin(axis=1).tolist() == [0, 1]


def test_pruned_ngrams_still_count_in_escapes_and_shorter_contexts(spark):
    rare_bigrams = "".join(f"a{chr(code)}" for code in range(33, 97))
    training_df = create_df(spark, LABELLED_SCHEMA, [("xx", "ab" * 100 + rare_bigrams)])
    tree = train_language_models(training_df, order=1, max_grams=64).trees["xx"]
    probs_after_a = np.exp2(-tree.code_lengths((ord("a") << 8) + np.arange(256)))
    # Of the 164 bytes following "a", the 64 rare ones escape. They occur once among the 228 bytes that are not "b".
    assert probs_after_a[[ord("b"), ord("Z")]] == pytest.approx(
        [100 / 165, 65 / 165 / (228 + 66)]
    )
    assert probs_after_a.sum() == pytest.approx(1)


def test_raises_when_max_grams_is_too_small_for_language_count(spark):
    with pytest.raises(ValueError, match="max_grams"):
        train_language_models(
            create_df(spark, LABELLED_SCHEMA, TRAINING_ROWS), max_grams=100
        )


def test_filters_out_text_in_unseen_languages(spark, models):
    texts = [
        generate_prose(10, 40),
        f"{generate_prose(11, 40)} 语言",
        "语言模型 " * 20,
        "Это другой язык. " * 9,
    ]
    predictions_df = identify_languages(
        create_texts_df(spark, list(enumerate(texts))), models
    )
    assert predictions_df.filter("score > 0.99").count() == len(texts)
    assert sorted(
        row.doc_id for row in filter_by_language(predictions_df).collect()
    ) == [0, 1]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert (
        len(rows) > 200 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )

"""Rule-based quality filtering: remove non-prose lines, then flag documents that lost too much text.

All rules are row-level Spark SQL expressions, so no shuffle is needed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from passerby.llm.columns import evaluate_once, with_struct_fields

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
# Terminal punctuation in Latin, Arabic, Devanagari or East Asian script, with any closing quotes or brackets.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?=\s|$)|[。！？]"""
# Characters that are rare in prose: symbols, and each mark in a run of exclamation or question marks.
NOISE = SYMBOL + r"|[!?](?:(?=[!?])|(?<=[!?]{2}))"
# Separator between menu or breadcrumb entries.
MENU_SEPARATOR = r" [|>»›•·/](?= |$)"
# Lines that consist only of a link or button label.
MENU_LINES = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "read more",
    "skip to content",
    "log in",
    "sign in",
    "sign up",
)
# Phrases that indicate legal notices and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "subscribe to our",
    "licensed under",
    "released under the",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Words are split on ASCII whitespace, and lines on ``\\n``."""

    # Navigation: a line with two or more menu separators and at most this many words per separator.
    menu_entry_words: int = 6
    # Boilerplate: a line of at most this many words containing one of the phrases. Longer lines may just discuss them.
    notice_words: int = 30
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # Punctuation: a line containing no terminal punctuation, or more than this fraction of noise characters.
    max_noise: float = 0.1
    # Document thresholds: word count, percentage of words in repeated trigrams, and fraction of characters removed.
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss: float = 0.3


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add each document's ``clean_text``, the ``kept`` flag, and the underlying quality metrics.

    Metrics on the full input text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank duplicates of an earlier line), ``n_repeat_words`` (words in a trigram that occurs
    more than once) and ``base_failed`` (too short or too repetitive). Metrics from the line rules:
    ``n_navigation_lines``, ``n_boilerplate_lines`` and ``n_punctuation_lines``, which count each line under the
    first rule it fails, and ``lost_share``, the fraction of characters in those lines. Blank lines are kept.

    A null text is treated as empty, so it fails the length check. Each row is evaluated independently and in full,
    regardless of its id. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    text = coalesce(col("text"), lit(""))
    lines = transform(
        split(text, "\n"),
        lambda line: struct(line.alias("text"), _first_failed_rule(line, rules)),
    )
    words = regexp_extract_all(text, lit(WORD), 0)
    with_metrics = with_struct_fields(
        docs,
        evaluate_once(
            words,
            lambda words: evaluate_once(
                lines, lambda lines: _compute_quality_metrics(text, words, lines)
            ),
        ),
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    flagged = with_metrics.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (col("lost_share") <= rules.max_loss)
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    is_menu = evaluate_once(
        count_matches(MENU_SEPARATOR),
        lambda n_seps: (n_seps >= 2)
        & (n_seps * rules.menu_entry_words >= count_matches(WORD)),
    )
    is_short = ~line.rlike(rf"^\s*+(?:\S++\s++){{{rules.notice_words}}}\S")
    return (
        when(~line.rlike(WORD), None)
        .when(
            is_menu | line.rlike(rf"(?i)^\W*+{_build_phrase_regex(MENU_LINES)}\W*+$"),
            "navigation",
        )
        .when(
            is_short & line.rlike(f"(?i){_build_phrase_regex(rules.phrases)}"),
            "boilerplate",
        )
        .when(
            ~line.rlike(SENTENCE_END)
            | (count_matches(NOISE) > rules.max_noise * length(line)),
            "punctuation",
        )
        .alias("rule")
    )


def _build_phrase_regex(phrases: tuple[str, ...]) -> str:
    return "(?:{})".format("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)")


def _compute_quality_metrics(text: Column, words: Column, lines: Column) -> Column:
    def count_failed_lines(rule: str) -> Column:
        return size(F.filter(lines["rule"], lambda failed_rule: failed_rule == rule))

    def count_chars(strings: Column) -> Column:
        return length(array_join(strings, ""))

    non_blank = F.filter(lines["text"], lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": evaluate_once(
            non_blank,
            lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
        ),
        "n_repeat_words": when(size(words) > 3, _count_repeated_words(words)).otherwise(
            0
        ),
        **{
            f"n_{rule}_lines": count_failed_lines(rule)
            for rule in ("navigation", "boilerplate", "punctuation")
        },
    }
    removed_chars = count_chars(
        F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    )
    return struct(
        *[count.cast("long").alias(name) for name, count in counts.items()],
        (removed_chars / greatest(count_chars(lines["text"]), lit(1))).alias(
            "lost_share"
        ),
        array_join(
            F.filter(lines, lambda line: line["rule"].isNull())["text"], "\n"
        ).alias("clean_text"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams. Sorting makes equal trigrams adjacent, so this is O(n log n) in words."""

    def count_covered_words(trigrams: Column) -> Column:
        def get_pair_positions(idx: Column) -> Column:
            return array(
                *[
                    trigrams[idx - lag]["start"] + offset
                    for lag in (0, 1)
                    for offset in range(3)
                ]
            )

        indices = sequence(lit(1), size(trigrams) - 1)
        repeats = F.filter(
            indices, lambda idx: trigrams[idx]["window"] == trigrams[idx - 1]["window"]
        )
        return size(array_distinct(flatten(transform(repeats, get_pair_positions))))

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("window"), start.alias("start"))

    return evaluate_once(
        sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram)),
        count_covered_words,
    )

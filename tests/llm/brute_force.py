"""Brute-force Python reference implementations of the corpus operators, over (id, text) rows."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rank(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def word_ngrams(words: list[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def build_shingles(text: str | None, size: int = 5) -> set[tuple]:
    words = split_words(lower(text))
    return set(word_ngrams(words, min(size, len(words)))) if words else set()


def find_similar_pairs(sets: list[set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * (n := len(a & b)) >= percent * (len(a) + len(b) - n)
    ]


def components(rows: list[tuple], size: int = 5, percent: int = 80) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, component_size) for each row."""
    sets = [build_shingles(text, size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in find_similar_pairs(sets, percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids = {
        label: [row[0] for row, row_label in zip(rows, labels) if row_label == label]
        for label in set(labels)
    }
    return [
        (row[0], len(shingles), min(ids[label], key=rank), len(ids[label]))
        for row, shingles, label in zip(rows, sets, labels)
    ]


def without_repeated_passages(rows: list[tuple], size: int = 13) -> list[tuple]:
    """Deduplicate passages and return (doc_id, remaining words, n_words, n_removed) for each row."""
    first_ranks, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words, removed = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, size)):
            if first_ranks.setdefault(ngram, rank(doc_id)) < rank(doc_id):
                removed.update(range(start, start + size))
        result.append(
            (
                doc_id,
                [w for pos, w in enumerate(words) if pos not in removed],
                len(words),
                len(removed),
            )
        )
    return result


def without_repeated_lines(rows: list[tuple], min_docs: int = 2) -> list[tuple]:
    """Deduplicate lines and return (doc_id, text, n_lines, n_dropped) for each row."""

    def normalize(line: str) -> str:
        return lower(line.strip(" \t\n\v\f\r"))

    postings, result = {}, []
    for doc_id, text in rows:
        for line_key in set(map(normalize, (text or "").split("\n"))):
            postings.setdefault(line_key, []).append(rank(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or len(postings[normalize(line)]) < min_docs
            or min(postings[normalize(line)]) == rank(doc_id)
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def contamination(
    rows: list[tuple], benchmark: list[tuple], size: int = 10
) -> list[tuple]:
    """Match benchmark n-grams and return (doc_id, n_words, n_hit, item_ids, spans) for each row."""
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ngram_index, result = {}, []
    for item_id, text in benchmark:
        words = word_pattern.findall(lower(text))
        for ngram in word_ngrams(words, min(size, len(words))) if words else ():
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        matches, hit_positions, item_ids, spans = (
            list(word_pattern.finditer(lower(text))),
            set(),
            set(),
            [],
        )
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(
                word_ngrams([match[0] for match in matches], length)
            ):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram]
        for pos in sorted(hit_positions):
            spans.append(
                (
                    (
                        spans.pop()[0]
                        if pos - 1 in hit_positions
                        else matches[pos].start()
                    ),
                    matches[pos].end(),
                )
            )
        result.append(
            (
                doc_id,
                len(matches),
                len(hit_positions),
                sorted(map(str, item_ids - {None})),
                spans,
            )
        )
    return result


def train_ppm_scorer(
    training_texts: list[str], order: int = 3
) -> Callable[[str], float]:
    """Train a byte-level PPM model and return a function that computes a text's code length in bits."""

    def extract_contexts(sample: str) -> list[tuple[list[bytes], int]]:
        data = b"\n" * order + sample.encode()
        return [
            ([data[start:i] for start in range(i - order, i + 1)], data[i])
            for i in range(order, len(data))
        ]

    def code_length(text: str) -> float:
        bits = 0.0
        for contexts, byte in extract_contexts(text):
            excluded = set()
            for counts in filter(None, map(context_counts.get, contexts)):
                total = sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= counts.keys()
            else:
                bits += math.log2(256 - len(excluded))
        return bits

    context_counts = defaultdict(Counter)
    for contexts, byte in (
        pair for sample in training_texts for pair in extract_contexts(sample)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    return code_length

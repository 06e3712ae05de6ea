"""Main-text extraction by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags have negative scores. The article is the contiguous token span with the
highest total score, found in a single linear scan. Weights are learned from pages with a labelled article.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from passerby.llm.columns import with_struct_fields
from passerby.llm.html_tokens import (
    CONTAINERS,
    END_OF_PROSE,
    BOILERPLATE,
    LINK_WORDS,
    OUTER_WORDS,
    TEXT_BLOCKS,
    TITLE,
    WORDS,
    TokenizedPage,
)
from passerby.llm.workers import limit_arrow_batch_size

# Prior word rewards and tag penalties, before training on labelled pages.
_PRIOR_REWARDS = {WORDS: 1.0, OUTER_WORDS: 0.1, LINK_WORDS: 0.01}
_PRIOR_PENALTIES = {
    END_OF_PROSE: 100.0,
    TITLE: 30.0,
    BOILERPLATE: 0.5,
    "<a>": 0.25,
    "</a>": 0.25,
}
_CONTAINER_COST = 1.5
_TEXT_BLOCK_COST = 0.2
_INLINE_COST = 0.05
# Smoothing pseudo-count for the priors, and the maximum ratio of a learned weight to its prior.
_PRIOR_TOKENS, _MAX_RAISE = 20, 10
# Trust explicit article markup: tags inside the article and words outside it are scaled down by this factor.
_MARKUP_CONFLICT_FACTOR = 0.01


@dataclass(frozen=True)
class TokenWeights:
    """Counts of each token kind inside and outside the articles of labelled pages."""

    inside: Mapping[str, int] = field(default_factory=dict)
    outside: Mapping[str, int] = field(default_factory=dict)

    def weight(self, kind: str) -> float:
        """Return the smoothed, capped weight: P(inside) for words, or the negated odds of being outside for tags."""
        inside = self.inside.get(kind, 0)
        outside = self.outside.get(kind, 0)
        if kind in _PRIOR_REWARDS:
            prior = _PRIOR_REWARDS[kind]
            return min(
                (inside + _PRIOR_TOKENS * prior) / (inside + outside + _PRIOR_TOKENS),
                _MAX_RAISE * prior,
            )
        tag = kind.strip("</>")
        default_cost = (
            _CONTAINER_COST
            if tag in CONTAINERS
            else _TEXT_BLOCK_COST if tag in TEXT_BLOCKS else _INLINE_COST
        )
        prior = _PRIOR_PENALTIES.get(kind, default_cost)
        return -min(
            (outside + _PRIOR_TOKENS * prior) / (inside + _PRIOR_TOKENS),
            _MAX_RAISE * prior,
        )


def learn_weights(pages: DataFrame, sample_pages: int = 5000) -> TokenWeights:
    """Learn token weights from pages whose ``html`` labels its content with an ``article`` element.

    To label a page manually, wrap its content in ``<article>``. About ``sample_pages`` pages are sampled by HTML
    hash and deduplicated. If no sampled page is labelled, the weights fall back to the priors.
    """
    html_df = pages.select(col("html").cast("binary").alias("html"))
    sample = html_df.filter(
        pmod(xxhash64("html"), lit(max(html_df.count(), 1))) < sample_pages
    ).distinct()
    counts = sample.mapInArrow(
        _count_tokens, "kind STRING, is_inside BOOLEAN, count BIGINT"
    )
    # Safe to collect: there is a fixed set of about a hundred token kinds.
    totals = counts.groupBy("kind", "is_inside").sum("count").collect()
    inside = {kind: count for kind, is_inside, count in totals if is_inside}
    return TokenWeights(
        inside, {kind: count for kind, is_inside, count in totals if not is_inside}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Extract the article from ``html`` into ``text``, with one line per block and HTML entities decoded.

    Boilerplate inside the article, such as an advert between paragraphs, is also removed. Null, empty or
    boilerplate-only HTML yields an empty string. Malformed markup is parsed on a best-effort basis, and long
    pages are not truncated. Ties go to the earliest span. Rows are processed independently, using only ``html``.
    An existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """

    @arrow_udf("text STRING")
    def extract(html: pa.Array) -> pa.Array:
        weight_fn = cache(weights.weight)
        texts = [
            page.text(find_max_subarray(_score_tokens(page, weight_fn))).encode()
            for page in _parse_pages(html)
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    limit_arrow_batch_size(pages.sparkSession)
    return with_struct_fields(pages, extract(col("html").cast("binary")))


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the earliest, shortest maximum-sum subarray; empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _score_tokens(
    page: TokenizedPage, weight_fn: Callable[[str], float]
) -> Iterator[float]:
    for i, (kind, size) in enumerate(zip(page.kinds, page.sizes)):
        if kind is None:
            yield 0.0
        elif kind in _PRIOR_REWARDS and not page.declared:
            yield weight_fn(kind) * size
        elif kind in _PRIOR_REWARDS:
            is_article_text = i in page.declared and kind != LINK_WORDS
            yield (
                weight_fn(WORDS)
                if is_article_text
                else weight_fn(kind) * _MARKUP_CONFLICT_FACTOR
            ) * size
        else:
            yield weight_fn(kind) * (
                _MARKUP_CONFLICT_FACTOR if i + 1 in page.declared[1:] else 1
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for page in (
        page
        for batch in batches
        for page in _parse_pages(batch["html"])
        if page.declared
    ):
        text_indices = [
            i for i in page.declared if page.sizes[i] and page.kinds[i] != LINK_WORDS
        ]
        for i, (kind, size) in enumerate(zip(page.kinds, page.sizes)):
            if kind is not None:
                counts[kind, text_indices[0] <= i <= text_indices[-1]] += (
                    size if kind in _PRIOR_REWARDS else 1
                )
    if counts:
        yield pa.record_batch(
            [*map(list, zip(*counts)), list(counts.values())],
            ["kind", "is_inside", "count"],
        )


def _parse_pages(html: pa.Array) -> Iterator[TokenizedPage]:
    return (
        TokenizedPage((value.as_py() or b"").decode(errors="replace")) for value in html
    )

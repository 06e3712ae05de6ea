"""Detect and remove benchmark contamination in training documents.

A hash index of the benchmark's word n-grams is broadcast, so each document's n-grams are looked up without a
shuffle. Every hash match is verified by comparing the words.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    substring,
    when,
    zip_with,
)

from passerby.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    range_coverage_mask,
    find,
    concat_ranges,
    lengths_to_run_ids,
)
from passerby.llm.columns import with_struct_fields
from passerby.llm.shipping import CachedBroadcast
from passerby.llm.texts import Words, slice_by_bytes
from passerby.llm.workers import limit_arrow_batch_size
from passerby.storage import materialize

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Bytes of benchmark text per broadcast. The broadcast index is about ten times as large.
PART_BYTES = 16 << 20

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CONTAMINATION_SCHEMA = "n_words BIGINT, n_hit BIGINT, item_ids ARRAY<STRING>, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap: ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is ``window``
    consecutive words of a ``benchmark_df`` item (``item_id``, ``text``), or all of a shorter item. ``n_hit`` counts
    the document's words covered by a matching n-gram. ``spans`` are the runs of matched words, as end-exclusive
    code point offsets; ``item_ids`` lists the matched items as sorted strings. A benchmark larger than
    ``part_bytes`` is broadcast in parts, each requiring one pass over the documents.

    Null and empty texts have no words in either input. Items with a null id can match but are not listed, and
    duplicate ids are listed once. Each row is checked independently and in full, regardless of its id. Output
    columns replace input columns with the same names. An empty benchmark matches nothing, and empty input
    produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    annotated_df = docs.withColumns(
        {"item_ids": array().cast("array<string>"), "spans": _empty_spans()}
    )
    for part_index, (item_ids, texts) in enumerate(_parts(benchmark_df, part_bytes)):
        if part_index:
            annotated_df = materialize(annotated_df, "contamination")
        annotated_df = with_struct_fields(
            annotated_df,
            _scan_for_contamination(
                CachedBroadcast(docs.sparkSession, _NgramIndex(item_ids, texts, window))
            ),
        )
    return annotated_df


def drop_contaminated(annotated_df: DataFrame) -> DataFrame:
    """Drop contaminated rows and the annotation columns from the output of ``find_contamination``."""
    return annotated_df.filter("n_hit = 0").drop(
        "n_words", "n_hit", "item_ids", "spans"
    )


def remove_contaminated_spans(annotated_df: DataFrame) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, keeping all rows."""
    starts = concat(array(lit(0)), col("spans.end"))
    ends = concat(col("spans.start"), array(length("text")))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substring("text", start + 1, end - start)
    )
    return annotated_df.withColumn(
        "text", when(col("text").isNotNull(), array_join(clean_segments, ""))
    )


class _NgramIndex:
    """Index of the word n-grams in a set of benchmark items, sorted by hash."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        self._item_ids = item_ids
        self._words = words = Words(
            pa.array([text.lower() for text in texts], pa.binary()), SEPARATORS
        )
        ngram_counts = np.maximum(words.counts - window + 1, words.counts > 0)
        self._sizes = np.minimum(words.counts, window)
        item_indices = lengths_to_run_ids(ngram_counts)
        starts = concat_ranges(words.bounds[:-1], ngram_counts)
        hashes = words.window_hashes(starts, self._sizes[item_indices])
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = item_indices[order]
        self._starts = starts[order]
        # Prefilter on the hash prefix so that most n-grams skip the binary search.
        self._shift = 64 - max(len(hashes).bit_length() + 3, 20)
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[hashes >> self._shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, frozenset]]:
        """Yield the first word index, length and item ids of each benchmark n-gram match in ``words``."""
        lookup_item_ids = lru_cache(maxsize=1 << 14)(self._holders)
        for size in np.unique(self._sizes[self._sizes > 0]).tolist():
            starts = words.window_starts(size)
            hashes = words.window_hashes(starts, size)
            candidates = np.flatnonzero(self._occupied[hashes >> self._shift])
            hits = candidates[find(self._hashes, hashes[candidates])[1]]
            lower_bounds, upper_bounds = (
                np.searchsorted(self._hashes, hashes[hits], side)
                for side in ("left", "right")
            )
            for start, lower, upper in zip(
                starts[hits].tolist(), lower_bounds.tolist(), upper_bounds.tolist()
            ):
                if item_ids := lookup_item_ids(words.phrase(start, size), lower, upper):
                    yield start, size, item_ids

    def _holders(self, phrase: bytes, lower: int, upper: int) -> frozenset:
        ngrams = zip(self._items[lower:upper], self._starts[lower:upper])
        return frozenset(
            self._item_ids[item]
            for item, start in ngrams
            if self._words.phrase(start, self._sizes[item]) == phrase
        )


def _parts(
    benchmark_df: DataFrame, part_bytes: int
) -> Iterator[tuple[list[str | None], list[bytes]]]:
    """Yield benchmark items in one or more parts, each at most ``part_bytes`` or a single oversized item."""
    items_df = benchmark_df.filter("text <> ''").selectExpr(
        "string(item_id)", "binary(text)"
    )
    item_ids, texts, size_bytes = [], [], 0
    for item_id, text in items_df.toLocalIterator():
        if texts and size_bytes + len(text) > part_bytes:
            yield item_ids, texts
            item_ids, texts, size_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        size_bytes += len(text)
    yield item_ids, texts


def _empty_spans() -> Column:
    return array().cast("array<struct<start: bigint, end: bigint>>")


def _scan_for_contamination(index: CachedBroadcast[_NgramIndex]) -> Column:
    """Return a struct of each row's matches, merged with those from earlier benchmark parts."""

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def scan_batch(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_ngram_matches(
                    index.value, texts[rows], item_ids[rows], spans[rows]
                )
                for rows in slice_by_bytes(texts)
            ]
        )

    return scan_batch(col("text").cast("string"), "item_ids", "spans")


def _find_ngram_matches(
    index: _NgramIndex, texts: pa.Array, prior_ids: pa.Array, prior_spans: pa.Array
) -> pa.Array:
    words = Words(pc.ascii_lower(texts), SEPARATORS)
    utf8_continuations = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_char_offsets(doc: int, byte_offsets: np.ndarray) -> np.ndarray:
        doc_offset = words.origins[doc]
        return (
            byte_offsets
            - doc_offset
            - (
                utf8_continuations.searchsorted(byte_offsets)
                - utf8_continuations.searchsorted(doc_offset)
            )
        )

    hit_ranges, item_ids_by_doc = [], defaultdict(set)
    for start, size, ids in index.occurrences(words):
        hit_ranges.append((start, start + size))
        item_ids_by_doc[words.bounds.searchsorted(start, "right") - 1].add(ids)
    for doc, spans in enumerate(prior_spans.to_pylist()):
        if spans:
            start_word, end_word = words.bounds[doc : doc + 2]
            starts = to_char_offsets(doc, words.starts[start_word:end_word])
            hit_ranges += [
                start_word + starts.searchsorted([span["start"], span["end"]])
                for span in spans
            ]

    hit_mask = range_coverage_mask(
        *np.array(hit_ranges, np.int64).reshape(-1, 2).T, len(words.starts)
    )
    n_hit = np.diff(lengths_to_offsets(hit_mask)[words.bounds])
    item_ids, spans = prior_ids.to_pylist(), [[]] * len(texts)
    for doc in np.flatnonzero(n_hit):
        start_word, end_word = words.bounds[doc : doc + 2]
        span_bounds = start_word + np.flatnonzero(
            run_start_mask(np.pad(hit_mask[start_word:end_word], 1))[1:]
        )
        starts, ends = words.starts[span_bounds[::2]], words.ends[span_bounds[1::2] - 1]
        spans[doc] = list(
            zip(
                to_char_offsets(doc, starts).tolist(),
                to_char_offsets(doc, ends).tolist(),
            )
        )
        item_ids[doc] = sorted(set(item_ids[doc]).union(*item_ids_by_doc[doc]) - {None})
    fields = [
        words.counts,
        n_hit,
        pa.array(item_ids, pa.list_(pa.string())),
        pa.array(spans, pa.list_(_SPAN_TYPE)),
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_hit", "item_ids", "spans"])

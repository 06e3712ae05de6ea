"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

The models use prediction by partial matching (PPM; Cleary and Witten, 1984) over UTF-8 bytes, with escape method C
and exclusion. Their statistics are frozen after training, so each text is scored independently.
"""

import uuid
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    shiftright,
    sort_array,
    when,
)

from passerby.llm.arrays import lengths_to_offsets, find, from_binary, concat_ranges
from passerby.llm.columns import with_struct_fields
from passerby.llm.shipping import CachedBroadcast
from passerby.llm.texts import slice_by_bytes
from passerby.llm.workers import limit_arrow_batch_size
from passerby.storage import IterationCheckpointer, materialize

UNDETERMINED = "und"

# Minimum n-gram budget per language. Smaller models cannot distinguish the languages.
_MIN_SHARE = 64
# Number of partial counts a task buffers before aggregating and emitting them.
_COUNTS_PER_FLUSH = 500_000
# Sentinel partition id for contexts shorter than two bytes, which are loaded with every model partition.
_ALL_PARTS = -1


class _ContextLevel(NamedTuple):
    """Statistics for one context length. An n-gram is a context plus its next byte, as a big-endian integer."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Escape count per context: the number of distinct retained next bytes, plus all occurrences of pruned ones.
    escapes: np.ndarray
    # Total count of those retained bytes in the next shorter context, where they are excluded after an escape.
    excluded: np.ndarray


class ContextTree:
    """PPM model for one language, holding its byte contexts of every length.

    ``context_counts`` has one row per ``context``, with its ``length``, the ``total`` count of all next bytes, and
    ``followers``, a list of each retained ``byte`` and its ``count``. A byte retained for a context must also be
    retained for every suffix of that context.
    """

    def __init__(self, context_counts: pa.Table):
        self._levels: list[_ContextLevel] = []
        for length in range(pc.max(context_counts["length"]).as_py() + 1):
            level_rows = context_counts.filter(
                pc.equal(context_counts["length"], length)
            ).sort_by("context")
            contexts, followers = (
                level_rows["context"].to_numpy(),
                level_rows["followers"].combine_chunks(),
            )
            n_followers = followers.value_lengths().to_numpy()
            last_bytes, counts = (
                field.to_numpy() for field in followers.flatten().flatten()
            )
            ngrams = np.repeat(contexts, n_followers) << 8 | last_bytes
            suffix_counts = np.zeros(len(ngrams))
            if length:
                lower_level = self._levels[-1]
                suffix_counts = lower_level.counts[
                    np.searchsorted(lower_level.grams, _last_bytes(ngrams, length))
                ]
            totals, excluded = (
                np.add.reduceat(values, lengths_to_offsets(n_followers)[:-1])
                for values in (counts, suffix_counts)
            )
            escapes = n_followers + level_rows["total"].to_numpy() - totals
            self._levels.append(
                _ContextLevel(ngrams, counts, contexts, totals, escapes, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, escaping to shorter contexts until it is found."""
        bits = np.zeros(len(ngrams))
        excluded = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            context_idx, context_found = find(level.contexts, suffixes >> 8)
            ngram_idx, ngram_found = find(level.grams, suffixes)
            count = np.where(
                ngram_found, level.counts[ngram_idx], level.escapes[context_idx]
            )[context_found]
            active = pending[context_found]
            context_idx = context_idx[context_found]
            bits[active] += np.log2(
                (
                    level.totals[context_idx]
                    + level.escapes[context_idx]
                    - excluded[active]
                )
                / count
            )
            excluded[active] = level.excluded[context_idx]
            pending = pending[~ngram_found]
        bits[pending] += np.log2(max(256 - len(self._levels[0].grams), 1))
        return bits


class LanguageModels(NamedTuple):
    """One context tree per language, sorted by name. Holds the full models or a single partition (``part``)."""

    order: int
    trees: dict[str, ContextTree]
    part: int = 0
    parts: int = 1

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a text-by-language matrix of code lengths in bits, for bytes whose context is in this partition."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        non_empty = np.flatnonzero(np.diff(offsets))
        bits = np.zeros((len(texts), len(self.trees)))
        in_part = _context_to_part(unique_ngrams >> 8, self.parts) == self.part
        costs = np.zeros(len(unique_ngrams))
        for lang_idx, tree in enumerate(self.trees.values()):
            costs[in_part] = tree.code_lengths(unique_ngrams[in_part])
            bits[non_empty, lang_idx] = np.add.reduceat(
                costs[indices], offsets[non_empty]
            )
        return bits


class PartitionedModels(NamedTuple):
    """Models too large for a single broadcast, stored in ``contexts`` and loaded one partition at a time."""

    order: int
    contexts: DataFrame
    parts: int

    def load(self, part: int) -> LanguageModels:
        part_rows = (
            self.contexts.filter(col("part").isin(part, _ALL_PARTS))
            .drop("part")
            .toArrow()
        )
        languages = sorted(part_rows["lang"].unique().to_pylist())
        trees = {
            lang: ContextTree(part_rows.filter(pc.equal(part_rows["lang"], lang)))
            for lang in languages
        }
        return LanguageModels(self.order, trees, part, self.parts)


def train_language_models(
    labelled_docs: DataFrame,
    order: int = 3,
    max_grams: int | None = None,
    part_grams: int = 1 << 21,
) -> LanguageModels | PartitionedModels:
    """Train on the n-grams of the full ``text`` of every row with a ``lang``. Other rows and columns are ignored.

    ``order`` is the maximum context length in bytes. About ``part_grams`` n-grams longer than two bytes are
    collected and broadcast at a time, at about 50 bytes each. Larger models are partitioned, which does not
    affect results.

    Pruning only applies if ``max_grams`` is set. Each language then retains all its unigrams, plus its most
    frequent longer n-grams up to an equal share of that budget. A pruned n-gram still contributes to its
    context's escape count and to the shorter contexts.
    """
    if not (0 <= order <= 6 and part_grams > 0):
        raise ValueError("order must be 0 to 6, and part_grams positive")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            for lang in chunk["lang"].unique():
                ngrams, _ = _extract_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang)), order
                )
                ngrams, counts = np.unique(ngrams, return_counts=True)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )
                )
            if sum(map(len, buffer)) > _COUNTS_PER_FLUSH:
                yield from _sum_ngram_counts(buffer)
                buffer = []
        if buffer:
            yield from _sum_ngram_counts(buffer)

    limit_arrow_batch_size(labelled_docs.sparkSession)
    docs = labelled_docs.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).filter("lang IS NOT NULL AND text <> ''")
    partial_counts = docs.mapInArrow(
        count_ngrams, "lang STRING, gram BIGINT, count BIGINT"
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    ngram_counts = materialize(
        _roll_up_ngram_counts(max_order_counts, order), "gram-counts"
    )
    flagged = (
        ngram_counts.withColumn("is_kept", lit(True))
        if max_grams is None
        else _flag_retained_ngrams(ngram_counts, max_grams)
    )
    n_parts = max(
        -(-flagged.filter("is_kept AND length >= 2").count() // part_grams), 1
    )
    part = when(
        col("length") >= 2, _context_to_part(col("context"), n_parts)
    ).otherwise(_ALL_PARTS)
    contexts = _group_by_context(flagged).withColumn("part", part)
    if n_parts == 1:
        return PartitionedModels(order, contexts, n_parts).load(0)
    return PartitionedModels(
        order, materialize(contexts, "contexts", divided_by="part"), n_parts
    )


def identify_languages(
    docs: DataFrame, models: LanguageModels | PartitionedModels
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the ``bits_per_byte`` of the full ``text`` in that language.

    The score is the posterior probability under a uniform prior. Ties go to the first language by name. A text
    that is null or has no letters gets ``und``, with score 0 and null ``bits_per_byte``, as does every text if
    the models are empty. Only ``text`` is read, so duplicate rows get the same prediction. Existing columns with
    the output names are overwritten. Empty input gives empty output. Partitioned models need one pass over the
    documents per model partition.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    inputs = [col("text").cast("string")]
    bits_col = f"bits_{uuid.uuid4().hex}"
    if isinstance(models, PartitionedModels):
        checkpointer = IterationCheckpointer("code-lengths")
        for part in range(1, models.parts):
            docs = checkpointer.advance(
                docs.withColumn(
                    bits_col,
                    _accumulate_code_lengths(
                        CachedBroadcast(spark, models.load(part)), inputs
                    ),
                )
            )
            inputs = [inputs[0], col(bits_col)]
        models = models.load(0)
    broadcast = CachedBroadcast(spark, models)

    @arrow_udf("lang_pred STRING, score DOUBLE, bits_per_byte DOUBLE")
    def identify(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict_languages(broadcast.value, *chunk)
                for chunk in _slice_columns(columns)
            ]
        )

    return with_struct_fields(docs, identify(*inputs)).drop(bits_col)


def filter_by_language(
    predictions: DataFrame,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows from ``identify_languages`` that score at least ``min_score``, optionally only in ``languages``.

    The score is relative to the trained languages, so noise or an unseen script can still score highly. Such texts
    are dropped for exceeding ``max_bits_per_byte``. The default rejects texts that are larger encoded than raw.
    """
    is_allowed = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(*languages)
    )
    return predictions.filter(
        is_allowed
        & (col("score") >= min_score)
        & (col("bits_per_byte") <= max_bits_per_byte)
    )


def _roll_up_ngram_counts(max_order_counts: DataFrame, order: int) -> DataFrame:
    """Derive the n-gram counts for every context ``length`` from the highest-order counts."""
    return (
        max_order_counts.withColumn("length", explode(lit(list(range(order + 1)))))
        .groupBy(
            "lang", "length", expr("gram & (shiftleft(256L, 8 * length) - 1) AS gram")
        )
        .agg(F.sum("count").alias("count"))
    )


def _flag_retained_ngrams(ngram_counts: DataFrame, max_grams: int) -> DataFrame:
    """Flag each language's unigrams, and its longer n-grams down to the lowest count that fits its budget.

    The threshold comes from a log-scale histogram with four bins per doubling, so no task has to sort a language's
    n-grams. A suffix is at least as frequent as its n-gram, so it is always retained with it.
    """
    budget = max_grams // max(ngram_counts.select("lang").distinct().count(), 1)
    if budget < _MIN_SHARE:
        raise ValueError(f"max_grams must be at least {_MIN_SHARE} for each language")
    ngram_counts = ngram_counts.withColumn("step", floor(4 * log2("count")))
    histogram = (
        ngram_counts.filter("length > 0")
        .groupBy("lang", "step")
        .agg(F.count("*").alias("grams"))
    )
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(desc("step"))
    )
    retained_bins = histogram.withColumn("fits", cumulative_ngrams <= budget).filter(
        "fits"
    )
    # Safe to broadcast: one row per language, and the check above bounds the number of languages.
    thresholds = F.broadcast(
        retained_bins.groupBy("lang").agg(F.min("step").alias("lowest"))
    )
    return ngram_counts.join(thresholds, "lang", "left").withColumn(
        "is_kept", expr("length = 0 OR step >= lowest")
    )


def _group_by_context(flagged: DataFrame) -> DataFrame:
    """Aggregate n-grams into ``ContextTree`` input rows. Each context has at most 256 followers."""
    follower = expr("IF(is_kept, struct(smallint(gram & 255) AS byte, count), NULL)")
    return (
        flagged.groupBy("lang", "length", shiftright("gram", 8).alias("context"))
        .agg(
            F.sum("count").alias("total"),
            sort_array(collect_list(follower)).alias("followers"),
        )
        .filter("size(followers) > 0")
    )


def _sum_ngram_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    totals = (
        pa.concat_tables(counts)
        .group_by(["lang", "gram"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns(["lang", "gram", "count"]).to_batches()


def _context_to_part(
    contexts: np.ndarray | Column, n_parts: int
) -> np.ndarray | Column:
    """Hash-partition contexts by their last two bytes, so that an escape never crosses partitions."""
    return contexts % 2**16 * 2654435761 % (2**31 - 1) % n_parts


def _slice_columns(columns: tuple[pa.Array, ...]) -> Iterator[list[pa.Array]]:
    return ([column[rows] for column in columns] for rows in slice_by_bytes(columns[0]))


def _compute_code_lengths(
    models: LanguageModels, texts: pa.Array, partial_bits: pa.Array | None = None
) -> np.ndarray:
    """Return this model partition's code lengths, plus any ``partial_bits`` from previous partitions."""
    bits = models.code_lengths(texts)
    return (
        bits
        if partial_bits is None
        else bits + partial_bits.flatten().to_numpy().reshape(bits.shape)
    )


def _accumulate_code_lengths(
    broadcast: CachedBroadcast[LanguageModels], inputs: list[Column]
) -> Column:
    @arrow_udf("ARRAY<DOUBLE>")
    def accumulate(*columns: pa.Array) -> pa.Array:
        bits = np.concatenate(
            [
                _compute_code_lengths(broadcast.value, *chunk)
                for chunk in _slice_columns(columns)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(bits) + 1, dtype=np.int32) * bits.shape[1], bits.ravel()
        )

    return accumulate(*inputs)


def _predict_languages(
    models: LanguageModels, texts: pa.Array, partial_bits: pa.Array | None = None
) -> pa.Array:
    bits = (
        _compute_code_lengths(models, texts, partial_bits)
        if models.trees
        else np.zeros((len(texts), 1))
    )
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    can_predict = has_letter & bool(models.trees)
    min_bits = bits.min(axis=1)
    labels = pa.array([*models.trees, UNDETERMINED]).take(
        np.where(can_predict, bits.argmin(axis=1), len(models.trees))
    )
    scores = can_predict / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    bits_per_byte = pa.array(
        min_bits / np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1),
        mask=~can_predict,
    )
    return pa.StructArray.from_arrays(
        [labels, scores, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
    )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte, and the text offsets. Each text is left-padded with newlines."""
    contents, offsets = from_binary(texts, np.uint8)
    padded = (
        bytes(8)
        + np.insert(contents, np.repeat(offsets[:-1], order), ord("\n")).tobytes()
    )
    ngrams = _last_bytes(
        np.ndarray(len(padded) - 7, ">i8", padded, strides=(1,))[1:], order + 1
    )
    padding_idx = concat_ranges(
        offsets[:-1] + order * np.arange(len(texts)), np.full(len(texts), order)
    )
    return np.delete(ngrams, padding_idx), offsets


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)

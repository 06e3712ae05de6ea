"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from passerby.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    lengths_to_run_ids,
    to_binary,
)
from passerby.llm.shipping import CachedBroadcast
from passerby.llm.texts import slice_by_bytes
from passerby.llm.workers import limit_arrow_batch_size, release_memory

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_SLICE_BYTES = 2 << 20
# Per-worker size limit for the cache of words and their token ids.
_CACHE_BYTES = 40 << 20
# Keep tokenizer calls small, because the library's encodings store far more than the token ids.
_CALL_BYTES = 64 << 10


def tokenize(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and split it into pieces of at most ``capacity`` tokens.

    Only documents over capacity are split: the first piece holds the remainder and all others are full. Each row has
    ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, packed as little-endian uint32 values.
    ``tokenizer_file`` uses the ``tokenizers`` library format and only needs to be readable on the driver.
    No other special tokens are added, but any that appear literally in the text are encoded as their own ids.

    A null or empty text produces only ``eos_token_id``. Duplicate rows and rows with a null ``doc_id`` are treated
    as ordinary documents. Other columns are ignored. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    encoder = CachedBroadcast(
        docs.sparkSession,
        WordCachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _SLICE_BYTES):
                release_memory()
                ids, offsets = encoder.value.encode(batch["text"][rows])
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    np.insert(ids, offsets[1:], eos_token_id),
                    np.diff(offsets) + 1,
                    capacity,
                )
        release_memory()

    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "string(text) AS text"
    ).mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class WordCachingEncoder:
    """A tokenizer wrapper that produces identical ids but only tokenizes words missing from its cache.

    Byte-level BPE tokens never cross from a visible character into whitespace, or from a letter into
    punctuation, so texts can safely be split there. Other tokenizer types receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_cut = _build_token_boundary_table(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with each text's offsets into it."""
        contents, offsets = from_binary(texts, np.uint8)
        is_boundary = np.zeros(len(contents) + 1, bool)
        is_boundary[1:-1] = self._is_cut[contents[:-1], contents[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary(contents, boundaries).dictionary_encode()
        ids, id_offsets = from_binary(
            self._look_up(words.dictionary).take(words.indices), "<u4"
        )
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._ask(misses[rows])
                    for rows in slice_by_bytes(misses, _CALL_BYTES)
                ),
            ]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        """Tokenize words, concatenating them at guaranteed token boundaries to halve the cost per word."""
        contents, offsets = from_binary(words, np.uint8)
        can_concat = np.pad(
            self._is_cut[contents[offsets[1:-1] - 1], contents[offsets[1:-1]]], 1
        )
        if can_concat.any():
            ids, _ = self._call(to_binary(contents, offsets[~can_concat]))
            token_offsets = lengths_to_offsets(self._token_bytes[ids])
            if token_offsets[-1] == len(contents):
                return to_binary(ids, np.searchsorted(token_offsets, offsets))
        return to_binary(*self._call(words))

    def _call(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()


def _build_token_boundary_table(config: dict) -> np.ndarray:
    """Build a lookup table where ``[a, b]`` is true if byte ``a`` followed by byte ``b`` is always a token boundary."""
    is_boundary = np.zeros((256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
    ):
        whitespace_end_bytes = {
            chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
        }
        is_boundary[
            np.ix_(sorted(set(range(256)) - whitespace_end_bytes), list(b" \n"))
        ] = True
        is_boundary[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = True
        for token_bytes in (list(token["content"].encode()) for token in added_tokens):
            is_boundary[token_bytes[:-1], token_bytes[1:]] = False
    return is_boundary


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    doc_indices = lengths_to_run_ids(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = sizes[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        ends - lengths,
        lengths,
        to_binary(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

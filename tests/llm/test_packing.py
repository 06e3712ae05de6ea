"""Tests for tokenization and sequence packing against the reference tokenizer and a naive greedy packer."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from passerby.llm import tokenizing
from passerby.llm.packing import assemble_sequences, pack, plan_layouts
from passerby.llm.queries import (
    END_OF_DOCUMENT,
    TOKENIZER_FILE,
    tokenize_with_checksums,
    packed_pieces,
)
from passerby.llm.tokenizing import WordCachingEncoder
from tests.llm.corpora import (
    assert_passthrough_columns_preserved,
    run_corpus_sql,
    edge_case_texts,
    create_texts_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df


def read_tokenizer_file(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def expected_pieces(rows: list[tuple]) -> list[tuple]:
    """Tokenize and split each document, returning (doc_id, piece, start, ids) for each piece."""
    tokenizer = Tokenizer.from_str(read_tokenizer_file(TOKENIZER_FILE))
    pieces = []
    for doc_id, text in rows:
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]
        offsets = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        pieces += [
            (doc_id, piece, start, ids[start:end])
            for piece, (start, end) in enumerate(zip(offsets, offsets[1:]))
        ]
    return pieces


def expected_packing_gaps(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    gaps = []
    while large_lengths:
        gaps.append(capacity - large_lengths.pop())
        if candidates := [length for length in large_lengths if length <= gaps[-1]]:
            large_lengths.remove(candidates[-1])
            gaps[-1] -= candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if max(gaps, default=0) < length:
            gaps.append(capacity)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    return sorted(gaps)


def assert_gapless(rows: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


@pytest.mark.parametrize("file", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_when_cache_overflows(file, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 20_000)
    encoder = WordCachingEncoder(read_tokenizer_file(file))
    tokenizer = Tokenizer.from_str(read_tokenizer_file(file))
    fragments = [
        *"   \n\n\t\r.'a1é語😀\0\x1c\x85\xa0\u2003",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    for _ in range(30):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


@pytest.mark.parametrize("seed", range(20))
def test_layout_gaps_match_greedy_packing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 6, 30, 100])
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=25), k=rng.randrange(300)
    )
    layouts = plan_layouts(Counter(lengths), capacity)
    assert [
        layout.gap for layout in layouts for _ in range(layout.count)
    ] == expected_packing_gaps(lengths, capacity)
    packed_lengths = [
        length
        for layout in layouts
        for length, n_pieces in layout.runs
        for _ in range(n_pieces * layout.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_sequences_round_trip_token_ids_on_edge_cases(spark):
    docs_df = with_clashing_columns(
        create_texts_df(spark, edge_case_texts()), "ids", "length"
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            np.frombuffer(row.ids, "<u4", piece.length, 4 * piece.offset).tolist(),
        )
        for row in assemble_sequences(pack(tokenize_with_checksums(docs_df))).collect()
        for piece in row.pieces
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, piece, ids)
            for doc_id, piece, _, ids in expected_pieces(edge_case_texts())
        ],
    )


def test_pack_preserves_duplicate_rows_and_passthrough_columns(spark):
    pieces_df = create_df(spark, "length INT", [(3,)] * 500 + [(7,)] * 200 + [(10,)])
    rows = pack(
        with_clashing_columns(pieces_df, "offset", "piece"), capacity=10
    ).collect()
    assert_passthrough_columns_preserved(rows)
    assert (len(rows), assert_gapless(rows, 10)) == (701, 301)


def test_pack_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_df(spark, "length INT", [(0,), (11,), (None,), (5,)]), capacity=10)


def test_sample_is_packed_with_high_utilization(spark, sample_dir):
    rows = packed_pieces(spark, sample_dir).collect()
    pieces = expected_pieces(
        run_corpus_sql(sample_dir, "SELECT doc_id, text FROM documents")
    )
    expected = [
        (*piece[:3], len(piece[3]), zlib.crc32(np.array(piece[3], "<u4")))
        for piece in pieces
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert sum(row.length for row in rows) > 0.99 * 1024 * assert_gapless(rows, 1024)

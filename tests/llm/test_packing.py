"""Tests for sequence packing against the tokenizers library, bounds and best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    read_table_rows,
    tokenizer_path,
)
from tickloom.llm import queries
from tickloom.llm.packing import pack_documents, place_pieces, token_pieces
from tickloom.llm.packing_plan import plan_sequences, price_knapsack


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(byte_level=False))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, ids[start : start + capacity].tobytes()


def count_gapless_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in remaining_capacities if free >= length), default=None
        )
        if best_fit:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


def test_query_packs_reference_token_ids_with_low_padding(spark, sample_dir):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    pieces = expected_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    expected = [(*piece, len(ids) // 4, zlib.crc32(ids)) for *piece, ids in pieces]
    assert sorted_rows(row[:5] for row in rows) == sorted_rows(expected)
    assert (
        count_gapless_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048 + 1
    )


def test_packing_edge_case_rows_preserves_all_tokens(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, "It's A.B ΟΔΟΣ ́x \x1c \xa0 <|ENDOFTEXT|>x<|startoftext|> 12.5"),
    ]
    docs = documents(spark, rows, clashing=True)
    actual = [
        (
            piece.doc_id,
            piece.piece,
            bytes(row.ids[4 * piece.offset :][: 4 * piece.length]),
        )
        for row in pack_documents(
            docs, tokenizer_path(byte_level=False), capacity=100
        ).collect()
        for piece in row.pieces
    ]
    expected = [
        (doc_id, piece, ids) for doc_id, piece, _, ids in expected_pieces(rows, 100)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_packs_skewed_piece_lengths(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id % 1500 AS doc_id", "if(id % 3 = 0, 4, 3) AS length"
    )
    rows = place_pieces(pieces_df, capacity=10).collect()
    assert len(rows) == 3000
    assert count_gapless_sequences(rows, 10) == 1000


def test_empty_and_invalid_input(spark):
    assert queries.packing_layout(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="outside 1 to 10"):
        place_pieces(spark.range(12).toDF("length"), capacity=10)
    with pytest.raises(ValueError, match="white space"):
        token_pieces(documents(spark, []), tokenizer_path(byte_level=True))


def test_plan_beats_best_fit_decreasing_on_hard_instance():
    lengths = np.random.default_rng(4).integers(60, 110, 1500)
    plan = plan_sequences(np.bincount(lengths, minlength=257))
    assert plan.total() < 0.96 * best_fit_decreasing(lengths.tolist(), 256)


@pytest.mark.parametrize("most", [2, 50, 10**11])
@pytest.mark.parametrize("seed", range(5))
def test_plan_uses_each_piece_exactly_once(most, seed):
    rng = np.random.default_rng(seed)
    histogram = np.append(
        0, rng.integers(most, size=64) * (rng.random(64) < 0.2 * (seed + 1))
    )
    packed_counts = Counter()
    for configuration, count in plan_sequences(histogram).items():
        assert (
            count > 0 < sum(length * copies for length, copies in configuration) <= 64
        )
        for length, copies in configuration:
            packed_counts[length] += copies * count
    assert [packed_counts[length] for length in range(65)] == histogram.tolist()


def test_knapsack_finds_optimal_configuration():
    prices = np.append([0, 0], np.random.default_rng(2).random(8) * np.arange(2, 10))
    candidates = [
        np.array(lengths) for lengths in combinations_with_replacement(range(10), 4)
    ]
    expected = [
        max(prices[x].sum() for x in candidates if x.sum() <= capacity)
        for capacity in range(10)
    ]
    assert price_knapsack(prices)[0] == pytest.approx(expected)

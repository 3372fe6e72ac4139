"""Tests for winnowing against a rolling-hash reference, and for its match detection guarantee."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    random_text,
    uses_python_udf,
)
from tickloom.llm.winnowing import (
    NGRAM_SIZE,
    WINDOW,
    WORD_PATTERN,
    fingerprint_documents,
    fingerprint_similarity,
    matching_positions,
    winnow,
)


def rotate_left(value, shift):
    return (value << shift | value >> (64 - shift)) % 2**64


def brute_force(text, ngram_size, window_size):
    words = re.findall(WORD_PATTERN, (text or "").lower(), re.ASCII)
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
    word_hashes += word_hashes[-1:] * (ngram_size - len(word_hashes))
    ngram_hashes, rolling_hash = [], 0
    for i, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            rotate_left(word_hashes[i - ngram_size], ngram_size)
            if i >= ngram_size
            else 0
        )
        rolling_hash = rotate_left(rolling_hash, 1) ^ word_hash ^ outgoing_hash
        if i >= ngram_size - 1:
            ngram_hashes.append(rolling_hash - 2**64 * (rolling_hash >= 2**63))
    starts = range(max(len(ngram_hashes) - window_size, 0) + 1)
    windows = (range(n, min(n + window_size, len(ngram_hashes))) for n in starts)
    min_positions = {
        min(window, key=lambda n: (ngram_hashes[n], -n)) for window in windows if window
    }
    return [(ngram_hashes[i], i) for i in sorted(min_positions)]


@pytest.mark.parametrize(
    ("gram", "window"), [(NGRAM_SIZE, WINDOW), (1, 1), (2, 7), (6, 3)]
)
def test_edge_case_rows_and_ties_match_rolling_hash_reference(spark, gram, window):
    rows = [*EDGE_CASE_ROWS, (20, "same " * 40), (21, "a b " * 30), (22, "x" * 500)]
    rows += [
        (100 + num_words, random_text(num_words, num_words))
        for num_words in range(1, 16)
    ]
    actual_df = fingerprint_documents(
        documents(spark, rows, clashing=True), gram, window
    )
    assert not uses_python_udf(actual_df)
    assert sorted_rows(
        (row[0], [tuple(x) for x in row[1]]) for row in actual_df.collect()
    ) == (
        sorted_rows((doc_id, brute_force(text, gram, window)) for doc_id, text in rows)
    )


def test_locates_all_shared_passages_at_guarantee_threshold(spark):
    rng, rows = random.Random(10), []
    for case in range(200):
        passage, start = random_text(NGRAM_SIZE + WINDOW - 1, case), rng.randrange(40)
        first = (
            f"{random_text(start, f'a{case}')} {passage} {random_text(20, f'b{case}')}"
        )
        rows.append(
            (
                start,
                first,
                f"{random_text(rng.randrange(40), f'c{case}')}\n{passage.upper()}",
            )
        )
    pairs_df = spark.createDataFrame(rows, "start int, first string, second string")
    actual_df = pairs_df.select(
        "start", matching_positions(winnow("first"), winnow("second"))
    )
    for start, positions in actual_df.collect():
        assert positions
        assert all(start <= position < start + WINDOW for position in positions)


def test_similarity_of_identical_unrelated_empty_and_repetitive_texts(spark):
    text = random_text(200, 1)
    rows = [
        (text, text),
        (text, random_text(200, 2)),
        (None, " "),
        ("", text),
        ("a " * 31, "a " * 21),
    ]
    pairs_df = spark.createDataFrame(rows, "first string, second string")
    actual = pairs_df.select(
        fingerprint_similarity(winnow("first"), winnow(F.col("second")))
    ).collect()
    assert [row[0] for row in actual] == [1, 0, 1, 0, 0.5]
    assert fingerprint_documents(documents(spark, [])).count() == 0

"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as a reference."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    edge_case_documents,
    read_table_rows,
    tokenizer_path,
)
from tickloom.llm import bpe, queries

FRAGMENTS = [
    *"ab 1!'\n\té日😀\x1c\x85\xa0՘\U00011de0",
    *["'s", "'ll", "'re", "  ", " the", "<|endoftext|>", "<|endof", "text|>"],
    *(character * 140 for character in "a '!1\né"),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(byte_level=True))


@pytest.fixture(scope="module")
def transducer():
    return bpe.Transducer(**bpe.read_tokenizer(tokenizer_path(byte_level=True)))


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def expected_ids(tokenizer, text):
    return pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


def split_into_chunks(data, chunk_size):
    return [
        data[start : start + chunk_size] for start in range(0, len(data), chunk_size)
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30),
    st.sampled_from([1, 2, 7, 50, 150, 9999]),
)
def test_token_ids_are_independent_of_chunk_boundaries(
    library, transducer, fragments, size
):
    text = "".join(fragments)
    assert b"".join(transducer.encode(split_into_chunks(text, size))) == expected_ids(
        library, text
    )


@pytest.mark.parametrize(
    "letters", ["ab", "etaoinshr", "0123456789", "-=*_.", "ÃÂ", "日本語", " \n"]
)
def test_encodes_pretokens_much_longer_than_lookahead(library, transducer, letters):
    rng = random.Random(letters)
    text = "".join(
        rng.choice(letters) * rng.choice([1, 1, 1, 2, 70]) for _ in range(600)
    )
    assert b"".join(transducer.encode(split_into_chunks(text, 333))) == expected_ids(
        library, text
    )


def test_encodes_infinite_word_with_bounded_lag(transducer):
    chunk_counter = itertools.count()
    stream = ("loremipsum" * 5 for _ in chunk_counter)
    emitted = b"".join(itertools.islice(transducer.encode(stream), 2000))
    lag = 50 * next(chunk_counter) - len("".join(transducer.decode([emitted])))
    assert 0 < lag < 3 * transducer.lookahead


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    vocab = {byte: bytes([byte]) for byte in range(256)}
    merges = [
        (left, left + 1, 256 + left) for left in reversed(range(ord("a"), ord("z")))
    ]
    vocab |= {merged: bytes([left, right]) for left, right, merged in merges}
    char_classes = bpe.read_tokenizer(tokenizer_path(byte_level=True))["classes"]
    encoder = bpe.Transducer(vocab, merges, {}, char_classes)
    assert encoder.lookahead == 25

    alphabet = "abcdefghijklmnopqrstuvwxyz"
    odd_pairs = range(256 + ord("b"), 256 + ord("y"), 2)
    even_pairs = range(353, 256 + ord("z"), 2)
    ids = b"".join(encoder.encode((alphabet[:-1] + alphabet) * 4))
    assert ids == pack_ids([ord("a"), *odd_pairs, *even_pairs] * 4)


def test_incremental_decoding_of_random_ids_matches_reference(library, transducer):
    rng = random.Random(5)
    for _ in range(300):
        ids = [
            rng.choice([rng.randrange(256), rng.randrange(51_000), 50256])
            for _ in range(12)
        ]
        decoded = "".join(transducer.decode(split_into_chunks(pack_ids(ids), 4)))
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_query_digests_match_reference(spark, sample_dir, library):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, text in read_table_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [expected_ids(library, text)]
    ]
    actual = queries.token_round_trips(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_edge_case_rows_round_trip(spark, library):
    path = tokenizer_path(byte_level=True)
    encoded_df = bpe.encode(edge_case_documents(spark), path).select("doc_id", "ids")
    expected = [
        (doc_id, expected_ids(library, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows(encoded_df.collect()) == sorted_rows(expected)
    expected_texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert sorted_rows(bpe.decode(encoded_df, path).collect()) == sorted_rows(
        expected_texts
    )
    assert bpe.encode(documents(spark, []), path).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(tokenizer_path(byte_level=False))

"""Tests for MinHash signatures and near-duplicate clustering, using an all-pairs reference."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tickloom.llm import queries
from tickloom.llm.bag_minhash import shingle_bags, signatures, weighted_jaccard
from tickloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicates,
)


def shingle_counts(text, size=5):
    words = (text or "").lower().split()
    return Counter(
        tuple(words[n : n + size]) for n in range(max(len(words) - size, 0) + 1)
    )


def jaccard_similarity(first, second):
    return (first & second).total() / (first | second).total()


def brute_force_clusters(rows):
    bags = {doc_id: shingle_counts(text) for doc_id, text in rows}
    hashes = {doc_id: frozenset(map(hash, bag)) for doc_id, bag in bags.items()}
    clusters = {doc_id: {doc_id} for doc_id in bags}
    for a, b in combinations(bags, 2):
        if (
            b not in clusters[a]
            and hashes[a] & hashes[b]
            and jaccard_similarity(bags[a], bags[b]) >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        (n, min(cluster), len(cluster), n == min(cluster))
        for n, cluster in clusters.items()
    }


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("a " * 3, "a " * 4),
        ("a " * 1000 + "b", "a " * 700 + "b c"),
        ("a a a a a b b c d", "a a b b b b b b c e"),
        (random_text(3000, 1, "ab"), random_text(2000, 2, "ab")),
    ],
    ids=["close counts", "heavy", "mixed", "many"],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    minhashes = signatures(*shingle_bags(pa.array([first, second]), 1), components=8192)
    assert (minhashes[0] == minhashes[1]).mean() == pytest.approx(
        jaccard_similarity(shingle_counts(first, 1), shingle_counts(second, 1)),
        abs=0.02,
    )


def test_signatures_are_independent_of_batching():
    texts = [random_text(50, 1), "", "word", random_text(4000, 2)]
    batched = signatures(*shingle_bags(pa.array(texts), 5), components=128)
    unbatched = [
        signatures(*shingle_bags(pa.array([text]), 5), components=128)[0]
        for text in texts
    ]
    assert (batched == np.array(unbatched)).all()


def test_weighted_jaccard_is_exact():
    texts = [
        "",
        "a",
        "a b " * 9,
        "a b " * 12,
        *(mutate_text(random_text(90, 1), n, n) for n in range(6)),
    ]
    expected = [
        [jaccard_similarity(shingle_counts(a), shingle_counts(b)) for b in texts]
        for a in texts
    ]
    assert weighted_jaccard(texts, 5).tolist() == expected


def test_query_matches_brute_force(spark, sample_dir):
    actual = {
        tuple(row)
        for row in queries.near_duplicate_classes(spark, sample_dir).collect()
    }
    assert actual == brute_force_clusters(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )


def test_clusters_much_larger_than_block_size_stay_connected(spark, no_broadcast):
    texts = [mutate_text(random_text(120, "family"), 1 + n % 4, n) for n in range(160)]
    texts += [
        f"{random_text(70, 'passage')} {random_text(5 + n % 12, n)}" for n in range(90)
    ]
    texts += [random_text(100, "chain")] * 30
    for step in range(25):
        texts.append(mutate_text(texts[-1], 2, step))
    texts += ["spam and eggs " * n for n in (10, 12, 30)]
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts))
    actual = near_duplicates(
        documents(spark, rows), NearDedupSettings(block_rows=16)
    ).collect()
    assert len(actual) == len(rows)
    assert {tuple(row[:4]) for row in actual} == brute_force_clusters(rows)


def test_deduplicates_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter(
        set(EDGE_CASE_ROWS) - {EDGE_CASE_ROWS[1], EDGE_CASE_ROWS[2], (None, None)}
    )
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == expected


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0

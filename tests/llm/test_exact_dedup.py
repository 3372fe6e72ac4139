"""Tests for exact deduplication and the Misra-Gries heavy-hitter summary."""

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    edge_case_documents,
    uses_python_udf,
)
from tests.support import assert_same_rows
from tickloom.llm import definitions, queries
from tickloom.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    heavy_hitters,
)


def test_query_matches_reference_sql(spark, sample_dir):
    actual_df = queries.exact_duplicate_groups(spark, sample_dir)
    assert_same_rows(
        actual_df, run_corpus_sql(definitions.EXACT_DUPLICATE_GROUPS, sample_dir)
    )
    assert not uses_python_udf(actual_df)


@pytest.mark.parametrize("counters", [1, 3, 1024])
def test_canonical_document_is_independent_of_skew_handling(spark, counters):
    rows = [
        (n, f"t {n // 4}" if n % 3 else "hot" + " " * (n % 5) + "text")
        for n in range(900)
    ]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text.replace(" ", ""), []).append((-len(text), doc_id))
    expected = {
        (n, min(g)[1], len(g), n == min(g)[1]) for g in groups.values() for _, n in g
    }
    actual = exact_duplicates(documents(spark, rows), counters).collect()
    assert len(actual) == len(rows)
    assert {tuple(row[:4]) for row in actual} == expected


def test_summary_is_bounded_and_contains_all_heavy_hitters(spark):
    values = [0 if n % 3 == 0 else 1 if n % 7 == 1 else n for n in range(6000)] + [
        2
    ] * 900
    df = spark.createDataFrame([(value,) for value in values], "value long")
    summary = dict(heavy_hitters(df, "value", len(values), counters=9).collect())
    assert len(summary) <= 9
    assert {0, 2} <= summary.keys()
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= summary.get(value, 0) <= count


@pytest.mark.parametrize("broadcast", [True, False])
def test_deduplicates_edge_case_rows(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    docs = edge_case_documents(spark)
    actual = exact_duplicates(docs).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    blank_ids = {
        row.doc_id for row in actual if (row.keep_id, row.group_size) == (3, 4)
    }
    assert blank_ids == {1, 2, 3, None}
    assert sorted(row.kept for row in actual if row.doc_id == 5) == [False, True]

    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 4, 5, 6, 6, None, -(2**63), 2**63 - 1]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).count() == 0

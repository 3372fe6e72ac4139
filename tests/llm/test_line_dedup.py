"""Tests for line-level deduplication and its index of sorted runs."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    sorted_rows,
    random_text,
    uses_python_udf,
)
from tests.support import assert_same_rows
from tickloom.llm import definitions, queries
from tickloom.llm.corpus import WHITE_SPACE
from tickloom.llm.line_dedup import LineIndex, drop_shared_lines, line_hashes


def brute_force(rows):
    def normalize(line):
        return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(WHITE_SPACE))

    ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, line in enumerate(map(normalize, lines))
            if len(line) >= 40
            and len(ids_by_line[line]) >= 5
            and doc_id != max(ids_by_line[line] - {None})
        ]
        retained_lines = [
            line for i, line in enumerate(lines) if i not in dropped_indices
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), dropped_indices


def test_query_matches_reference_sql(spark, sample_dir):
    actual_df = queries.shared_line_removal(spark, sample_dir)
    assert_same_rows(
        actual_df, run_corpus_sql(definitions.SHARED_LINE_REMOVAL, sample_dir)
    )
    assert not uses_python_udf(actual_df)


@pytest.mark.parametrize("batches", [1, 5])
def test_edge_case_rows_match_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(8)
    notice = random_text(12, "notice")
    pool = [
        notice,
        f" \t{notice.upper()}\r",
        f"\xa0{notice}",
        "",
        "x" * 39,
        "😀" * 39,
        "😀" * 40,
    ]
    pool += [
        "É" * 40 + "A",
        "é" * 40 + "a",
        "É" * 40 + "a",
        *(random_text(12, n) for n in range(30)),
    ]
    rows = [(10 + n, "\n".join(rng.choices(pool, k=4))) for n in range(45)]
    rows += [
        (n, "only in four documents, but many times over\n" * 3) for n in range(70, 74)
    ]
    rows += [*EDGE_CASE_ROWS, rows[-1], rows[0], (None, notice), (6, f"{notice}\nown")]
    actual_df = drop_shared_lines(
        documents(spark, rows, clashing=True), batches=batches
    )
    assert sorted_rows(actual_df.collect()) == sorted_rows(brute_force(rows))


def test_full_levels_are_compacted_and_runs_are_not_shuffled(spark):
    index = LineIndex(spark, fanout=2, buckets=8)
    for doc_id in 3, 1, 2:
        lines_df = line_hashes(
            documents(spark, [(doc_id, f"{'s' * 40}\n{random_text(20, doc_id)}")])
        )
        assert index.unseen(lines_df).count() == (2 if doc_id == 3 else 1)
        index.add(lines_df)
    assert [len(level) for level in index.levels] == [1, 1]
    assert [row[1:] for row in index.shared_lines(min_documents=2).collect()] == [
        (3, 3)
    ]

    plan = index.unseen(lines_df)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("SortMergeJoin.*LeftAnti", plan)) == 2
    assert plan.count("Exchange") == 1


def test_empty_table(spark):
    assert drop_shared_lines(documents(spark, [])).count() == 0

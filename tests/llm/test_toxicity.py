"""Tests for the positive-unlabelled (PU) toxicity classifier, evaluated on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    sorted_rows,
    random_text,
    read_table_rows,
)
from tickloom.llm import queries
from tickloom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    # Every tenth document contains synthetic slurs with the stem "zyx".
    rows = [
        (n, random_text(80, n) + f" Zyx{n}, zyxs!" * (n % 10 == 0)) for n in range(1500)
    ]
    return documents(spark, rows, clashing=True)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity(corpus, corpus.filter("doc_id % 40 = 0"), prior=0.1)


def test_held_out_precision_and_recall(spark, samples):
    data_dir = str(samples / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in test_rows], bool
    ).T
    assert y_pred[y_true].mean() > 0.85
    assert y_true[y_pred].mean() > 0.95


def test_drops_unlabelled_toxic_documents(corpus, model):
    assert {row.doc_id for row in drop_toxic(corpus, model).collect()} == {
        n for n in range(1500) if n % 10
    }


def test_feature_selection_keeps_all_predictive_features(spark):
    # Synthetic slurs: 120 random words, the last 20 of which are slightly less frequent.
    slurs = [random_text(5, n, "qrstuvwxyz").replace(" ", "")[:9] for n in range(120)]
    rows = [
        (n, random_text(20, n) + f" {slurs[n // 10 % 120]}" * (n % 10 == 0))
        for n in range(13_000)
    ]
    docs = documents(spark, rows)
    classifier = fit_toxicity(docs, docs.filter("doc_id % 10 = 0"), prior=0.1)
    test_rows = [
        (n, f"{random_text(20, f'new {n}')} {slur}")
        for n, slur in enumerate([*slurs, ""])
    ]
    assert [
        row.doc_id
        for row in drop_toxic(documents(spark, test_rows), classifier).collect()
    ] == [120]


def test_toxic_near_duplicates_count_once_in_training(spark, corpus):
    # Near-duplicates of one synthetic text, each with small edits and a synthetic "zyx" slur.
    original = random_text(300, "reposted")
    duplicates = [(n, mutate_text(original, 2, n) + " zyxs") for n in range(2000, 5000)]
    docs = corpus.select("doc_id", "text").union(
        documents(spark, duplicates).select("doc_id", "text")
    )
    labels_df = docs.selectExpr(
        "doc_id", "int(doc_id % 10 = 0 OR doc_id >= 2000) AS toxic"
    )
    classifier = queries.train_toxicity_model(
        docs, labels_df.filter("doc_id % 20 < 10")
    )
    test_rows = [
        (n, random_text(80, f"new {n}") + f" Zyx{n}, zyxs!" * (n < 50))
        for n in range(100)
    ]
    scores = score_toxicity(
        documents(spark, [*test_rows, (100, original[:500])]), classifier
    ).collect()
    assert {row.doc_id for row in scores if row.score >= 0.7} == set(range(50))
    assert max(row.score for row in scores if row.doc_id >= 50) < 0.2


def test_drop_toxic_avoids_shuffle_with_broadcast_disabled(corpus, model, no_broadcast):
    plan = drop_toxic(corpus, model)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert drop_toxic(corpus.filter("doc_id < 0"), model).collect() == []


def test_held_out_labels_do_not_leak_into_training(corpus):
    toxic = (F.col("doc_id") % 10 == 0).cast("int")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    baseline_model, flipped_model = (
        queries.train_toxicity_model(
            corpus, corpus.select("doc_id", label.alias("toxic"))
        )
        for label in (toxic, F.when(held_out, 1 - toxic).otherwise(toxic))
    )
    assert baseline_model.cues.tolist() == flipped_model.cues.tolist()
    assert baseline_model.weights == pytest.approx(flipped_model.weights, abs=1e-6)


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (6, "zyx zyxs"), (None, LONG_TEXT + " zyxs" * 900)],
        True,
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted_rows(filtered_df.select("doc_id", "text").collect()) == sorted_rows(
        EDGE_CASE_ROWS
    )


def test_ambiguous_word_does_not_cause_false_positive_in_long_text(spark):
    # A synthetic word is repeated in toxic documents and appears once in every seventh clean one.
    rows = [
        (n, random_text(80, n) + " wux" * (6 if n % 10 == 0 else n % 7 == 0))
        for n in range(1500)
    ]
    docs = documents(spark, rows)
    classifier = fit_toxicity(docs, docs.filter("doc_id % 20 = 0"), prior=0.1)
    long_clean_text = " ".join(text for n, text in rows if n % 10)
    test_df = documents(
        spark, [(0, long_clean_text), (1, random_text(80, "new") + " wux" * 6)]
    )
    assert [row.doc_id for row in drop_toxic(test_df, classifier).collect()] == [0]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_predicts_non_toxic_without_positive_labels(spark, rows):
    docs = documents(spark, rows)
    labels_df = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    scores = score_toxicity(
        docs, queries.train_toxicity_model(docs, labels_df)
    ).collect()
    assert [row.score < 0.5 for row in scores] == [True] * len(rows)


def test_trains_on_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    classifier = fit_toxicity(docs, docs.filter("doc_id between 1 and 5"), prior=0.5)
    assert all(
        0 <= row.score <= 1 for row in score_toxicity(docs, classifier).collect()
    )

"""Tests for the language model's counts, gradient, normalisation and held-out performance."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    sorted_rows,
    edge_case_documents,
)
from tests.support import assert_same_rows
from tickloom.llm import definitions, queries
from tickloom.llm.language_model import ModelSettings, fit_language_model, score_texts
from tickloom.llm.log_bilinear import LogBilinear


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    actual = queries.language_model_scores(spark, sample_dir).toArrow()
    expected = run_corpus_sql(definitions.WORD_FREQUENCY_SCORES, sample_dir)
    assert_same_rows(actual.drop_columns("score"), expected)
    held_out = actual.to_pandas().query("held_out")
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.25
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_learns_word_order(spark):
    rng = random.Random(6)

    def make_cyclic_text(step):
        start = rng.randrange(20)
        return " ".join(f"w{(start + step * n) % 20}" for n in range(60))

    model = fit_language_model(
        documents(spark, [(n, make_cyclic_text(1)) for n in range(300)])
    )
    scored_df = score_texts(
        documents(spark, [(0, make_cyclic_text(1)), (1, make_cyclic_text(7))]), model
    )
    ordered, scrambled = sorted(scored_df.collect())
    assert ordered.base_score == pytest.approx(scrambled.base_score)
    assert ordered.score > ordered.base_score / 2 > scrambled.score


def test_joined_and_broadcast_vocabularies_give_same_scores(spark):
    docs = edge_case_documents(spark)
    results = []
    for broadcast_vocab_size in 2, 100_000:
        settings = ModelSettings(word_classes=0, shared_words=broadcast_vocab_size)
        results.append(score_texts(docs, fit_language_model(docs, settings)).toArrow())
    assert_same_rows(*results, relative=1e-6)

    rows = results[0].to_pylist()
    expected = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted_rows((row["doc_id"], row["n_tokens"]) for row in rows) == sorted_rows(
        expected
    )
    assert all(
        row["n_known"] == row["n_tokens"] and -math.inf < row["score"] < 0
        for row in rows
    )


def test_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).count() == 0
    actual = score_texts(documents(spark, [(1, "a b")]), model).first()
    assert tuple(actual) == pytest.approx((1, 3, 0, 0, 0), abs=1e-6)


def test_probabilities_sum_to_one():
    network = LogBilinear(np.arange(1.0, 31), context=2, dimensions=6)
    network.parameters *= 8
    log_probs = network.log_probabilities(
        np.tile([4, network.start], (30, 1)), np.arange(30)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_contrastive_loss_gradient_matches_finite_differences():
    network = LogBilinear(np.arange(1.0, 6), context=2, dimensions=3)
    network.parameters = network.parameters.astype(float) * 5
    rng = np.random.default_rng(1)
    contexts, targets, noise = (
        rng.integers(5, size=shape) for shape in [(4, 2), 4, (2, 3)]
    )

    def loss(parameters):
        inputs, positions, outputs = (
            x.reshape(-1, 3) for x in np.split(parameters, [18, 36])
        )
        total = 0
        for row, (context, target) in enumerate(zip(contexts, targets)):
            predicted = np.append((inputs[context].ravel() @ positions)[:-1], 1)
            odds = np.exp(outputs @ predicted) / 3
            total += np.log1p(1 / odds[target]) + np.log1p(odds[noise[row // 2]]).sum()
        return total

    params = network.parameters
    perturbations = 1e-6 * np.eye(len(network.parameters))
    expected = [(loss(params + x) - loss(params - x)) / 2e-6 for x in perturbations]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        expected, abs=1e-6
    )

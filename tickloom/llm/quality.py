"""Document quality scoring with hierarchical empirical Bayes.

A classifier maps text statistics to ``evidence``, the log-likelihood ratio of good to bad quality.
This is combined with a prior estimated from the other documents with the same host and path. Each
path's rate is shrunk towards its host's, and each host's towards the corpus mean, with shrinkage
strength estimated from the between-group variance at that level. Sites with few documents therefore
stay close to the global prior, and the hierarchy has no effect when sites do not differ.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    in_small_batches,
    mix64,
    sigmoid,
    slice_batches,
    split_words,
    utf8_bytes,
    with_columns,
)
from tickloom.llm.corpus import bounded_sample, text_or_empty, text_key, select_texts
from tickloom.llm.partitioning import skew_join
from tickloom.scratch import materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_SENTENCE_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    "".join(sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION))),
)
_NUM_STATISTICS = 13
_KNOTS = np.array([-3.0, -1.0, 0.0, 1.0, 3.0])
_RIDGE_PENALTY = 1.0
_DEFAULT_GOOD_RATE = 0.99
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e12


@dataclass(frozen=True)
class QualityModel:
    """An additive logistic model over standardised text statistics, with its class prior."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each row of ``text_statistics``."""
        return _spline_basis((statistics - self.center) / self.scale) @ self.weights


@in_small_batches
def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality model on a sample of at most ``max_examples`` labels.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 or 0). Null labels are ignored and examples
    are deduplicated. If either class is missing, the model returns zero evidence for every text
    and its prior defaults to good quality.
    """

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield with_columns(batch, statistics=list(text_statistics(batch["text"])))

    valid_labels = labels.select(
        "doc_id", (F.col("quality") == 1).alias("good")
    ).dropna()
    examples = (
        select_texts(docs)
        .join(F.broadcast(bounded_sample(valid_labels, max_examples, seed=3)), "doc_id")
        .select("good", "text")
        .mapInArrow(compute_statistics, "good boolean, statistics array<double>")
        .distinct()
        .toArrow()
    )
    is_good = examples["good"].to_numpy()
    statistics = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, _NUM_STATISTICS)
    )
    weights = np.zeros(_spline_basis(statistics).shape[1])
    if is_good.all() or not is_good.any():
        return QualityModel(
            np.zeros(_NUM_STATISTICS),
            np.ones(_NUM_STATISTICS),
            weights,
            _DEFAULT_GOOD_RATE,
        )

    prior = float(is_good.mean())
    center = statistics.mean(axis=0)
    scale = statistics.std(axis=0) + 0.02
    basis = _spline_basis((statistics - center) / scale)
    for _ in range(25):
        scores = sigmoid(basis @ weights + math.log(prior / (1 - prior)))
        hessian = (basis.T * (scores * (1 - scores) + 1e-3)) @ basis
        hessian += _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, basis.T @ (is_good - scores) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
    return QualityModel(center, scale, weights, prior)


@in_small_batches
def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: str | Column,
    path: str | Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Estimate each row's probability of good quality from its full text, ``host`` and ``path``.

    Priors are estimated from all rows, using leave-one-out host and path totals. A null host or
    path is treated as a regular group. Null texts and texts with no words score 0. Duplicate rows
    and null ids are preserved, and empty input returns an empty DataFrame. Only per-site aggregates
    and a few numeric columns per row are shuffled.

    Returns ``doc_id, score, kept, evidence, host_prior, path_prior, text_key``.
    """

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            statistics = text_statistics(batch["text"])
            is_blank = statistics[:, 0] == 0
            yield with_columns(
                batch, evidence=pa.array(model.evidence(statistics), mask=is_blank)
            )

    site_keys = F.xxhash64(text_or_empty(host)).alias("host"), F.xxhash64(
        text_or_empty(path)
    ).alias("path")
    schema = "doc_id long, text_key long, host long, path long, evidence double"
    doc_evidence = materialize(
        select_texts(docs, text_key(), *site_keys).mapInArrow(compute_evidence, schema),
        "quality-evidence",
    )
    doc_evidence = doc_evidence.withColumn("own", _posterior(F.lit(model.prior)))

    text_score = F.col("own")
    path_stats = materialize(
        doc_evidence.groupBy("host", "path").agg(
            F.count("*").alias("path_rows"),
            F.sum(text_score).alias("path_good"),
            F.sum(text_score * text_score).alias("squares"),
        ),
        "quality-paths",
    )
    host_stats = materialize(
        path_stats.groupBy("host").agg(
            F.count("*").alias("paths"),
            F.sum("path_rows").alias("host_rows"),
            F.sum("path_good").alias("host_good"),
            F.sum("squares").alias("row_squares"),
            F.sum(F.col("path_good") ** 2 / F.col("path_rows")).alias("path_squares"),
            F.sum(F.col("path_rows") ** 2).alias("path_sizes"),
        ),
        "quality-hosts",
    )
    mean, host_strength, path_strength = _estimate_hyperparameters(host_stats)
    site_stats = materialize(
        skew_join(path_stats, host_stats, ["host"], "paths"), "quality-sites"
    )

    def estimate_prior(level: str, parent_prior: Column, strength: float) -> Column:
        peer_sum = F.col(f"{level}_good") - text_score
        peer_count = F.col(f"{level}_rows") - 1
        return (peer_sum + strength * parent_prior) / (peer_count + strength)

    return (
        skew_join(doc_evidence, site_stats, ["host", "path"], "path_rows")
        .withColumn("host_prior", estimate_prior("host", F.lit(mean), host_strength))
        .withColumn(
            "path_prior", estimate_prior("path", F.col("host_prior"), path_strength)
        )
        .withColumn("score", _posterior(F.col("path_prior")))
        .withColumn("kept", F.col("score") >= threshold)
        .select(
            "doc_id",
            "score",
            "kept",
            "evidence",
            "host_prior",
            "path_prior",
            "text_key",
        )
    )


def first_path_segment(url: str | Column) -> Column:
    """Extract a URL's first path segment, for use as ``path`` in ``score_quality``."""
    return F.regexp_extract(text_or_empty(url), r"//[^/?#]*/([^/?#]*)", 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute language-agnostic length, character and repetition features, one row per text."""
    words = split_words(texts)
    word_counts = np.maximum(words.counts, 1)
    data, offsets = utf8_bytes(words.spellings)
    word_lengths = pc.utf8_length(words.spellings).to_numpy()

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(words.rows, values.astype(float)[words.codes], len(word_counts))
            / word_counts
        )

    def duplicate_rate(keys: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(words.rows << 40 | keys)
        return (
            np.bincount(
                sorted_keys[1:][np.diff(sorted_keys) == 0] >> 40,
                minlength=len(word_counts),
            )
            / word_counts
        )

    features = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(word_lengths)),
        mean_per_word(word_lengths == 1),
        mean_per_word(word_lengths <= 3),
    ]
    for char_class in _CHARACTER_CLASSES:
        prefix_sums = np.append(
            0, np.cumsum(np.isin(data, list(char_class.encode()), kind="table"))
        )
        class_counts = np.diff(prefix_sums[offsets])
        features.append(mean_per_word(class_counts / word_lengths))
    features += [mean_per_word(class_counts > 0), mean_per_word(word_lengths > 20)]

    codes = words.codes.astype(np.int64) + (words.rows << 32)
    trigrams = mix64(
        mix64(mix64(codes.view(np.uint64)) + np.roll(codes, 1).view(np.uint64))
    )
    trigrams = mix64(trigrams + np.roll(codes, 2).view(np.uint64)) >> np.uint64(24)
    adjacent_repeat_rate = (
        np.bincount(words.rows[1:][np.diff(codes) == 0], minlength=len(word_counts))
        / word_counts
    )
    features += [
        duplicate_rate(words.codes),
        duplicate_rate(trigrams.view(np.int64)),
        adjacent_repeat_rate,
    ]
    return np.column_stack(features)


def _spline_basis(standardised: np.ndarray) -> np.ndarray:
    """Build an intercept plus a linear spline basis per column, constant beyond the outer knots."""
    ramps = np.clip(standardised[:, :, None], _KNOTS[:-1], _KNOTS[1:])
    ramps -= np.clip(0, _KNOTS[:-1], _KNOTS[1:])
    return np.column_stack(
        [np.ones(len(ramps)), ramps.reshape(-1, math.prod(ramps.shape[1:]))]
    )


def _posterior(prior: Column) -> Column:
    """Update ``prior`` with the row's ``evidence`` by Bayes' rule. Null evidence returns 0."""
    prior = F.least(F.greatest(prior, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.coalesce(
        prior / (prior + (1 - prior) * F.exp(-F.col("evidence"))), F.lit(0.0)
    )


def _estimate_hyperparameters(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the corpus mean and the host and path prior strengths, as pseudo-counts.

    A nested ANOVA estimates the variance of the true rates at each level. Each strength is the
    concentration of a beta distribution with that variance.
    """
    host_rows = F.col("host_rows")
    sum_exprs = {
        "hosts": F.lit(1),
        "paths": F.col("paths"),
        "rows": host_rows,
        "good": F.col("host_good"),
        "row_squares": F.col("row_squares"),
        "path_squares": F.col("path_squares"),
        "host_squares": F.col("host_good") ** 2 / host_rows,
        "path_sizes": F.col("path_sizes"),
        "nested_sizes": F.col("path_sizes") / host_rows,
        "host_sizes": host_rows**2,
    }
    totals = host_stats.agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    ).first()
    if not totals.rows:
        return 0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR
    mean = totals.good / totals.rows

    def estimate_variance(sum_squares: float, divisor: float) -> float:
        return max(sum_squares, 0) / divisor if divisor > 1e-9 else 0

    def prior_strength(variance: float) -> float:
        pseudo_count = (
            mean * (1 - mean) / variance - 1 if variance else _STRONGEST_PRIOR
        )
        return min(max(pseudo_count, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    residual_var = estimate_variance(
        totals.row_squares - totals.path_squares, totals.rows - totals.paths
    ) or mean * (1 - mean)
    path_var = estimate_variance(
        totals.path_squares
        - totals.host_squares
        - (totals.paths - totals.hosts) * residual_var,
        totals.rows - totals.nested_sizes,
    )
    explained = (totals.hosts - 1) * residual_var + (
        totals.nested_sizes - totals.path_sizes / totals.rows
    ) * path_var
    host_var = estimate_variance(
        totals.host_squares - totals.good * mean - explained,
        totals.rows - totals.host_sizes / totals.rows,
    )
    return mean, prior_strength(host_var), prior_strength(path_var)

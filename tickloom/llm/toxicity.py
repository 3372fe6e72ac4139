"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation confirms some documents as toxic and leaves the rest unlabelled. Given the class prior,
the loss on clean documents is estimated as the loss on all documents minus the prior-weighted loss
on confirmed ones. Overfitting can make this estimate negative, in which case training applies
gradient ascent to correct it.

The classifier is linear over cues: words or word prefixes that are significantly more common in the
confirmed documents. Each cue has one weight for its density and one for its count in excess of what
a clean text of that length would contain by chance. In long texts, this keeps strong signals from
being diluted and weak ones from accumulating. Feature selection runs in Spark, and only the cue
counts of a bounded sample are collected to the driver for training. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import bag_minhash
from tickloom.llm.batches import (
    EncodedWords,
    array_from_bytes,
    hash_prefixes,
    in_small_batches,
    counts_to_offsets,
    sigmoid,
    slice_batches,
    split_words,
    utf8_bytes,
    with_columns,
)
from tickloom.llm.corpus import bounded_sample, text_or_empty, text_key, select_texts
from tickloom.llm.near_dedup import NearDedupSettings
from tickloom.scratch import staged

THRESHOLD = 0.7

_STEM_BYTES = range(3, 9)
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation)),
    np.uint8,
)
_TYPICAL_WORDS = 300
_CHANCE_MARGIN = 2
_SCORING_SLICE_BYTES = 512 << 10
_SIGNATURE_SLICE_BYTES = 256 << 10
_NEAR_DEDUP_SETTINGS = NearDedupSettings()


@dataclass(frozen=True)
class ToxicitySettings:
    """Sample size limits and training hyperparameters.

    Evidence is a cue's G-test statistic (twice its log-likelihood ratio). With a large vocabulary,
    some words reach ``least_evidence`` by chance, but very few reach ``sure_evidence``.
    """

    max_confirmed: int = 4000
    max_unlabelled: int = 16_000
    least_evidence: float = 7.0
    sure_evidence: float = 21.0
    sparsity: float = 1e-4
    steps: int = 400


class FeatureCounts(NamedTuple):
    """A sparse COO matrix of cue counts per text, plus each text's word count."""

    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    words: np.ndarray

    def features(
        self, clean_rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the COO design matrix: an intercept, then each cue's excess count and density."""
        word_counts = self.words[self.rows]
        excess = np.maximum(
            self.counts - _CHANCE_MARGIN * clean_rates[self.columns] * word_counts, 0
        )
        densities = self.counts / (1 + word_counts / _TYPICAL_WORDS)
        all_rows = np.arange(len(self.words))
        return (
            np.concatenate([all_rows, self.rows, self.rows]),
            np.concatenate([0 * all_rows, 2 * self.columns + 1, 2 * self.columns + 2]),
            np.concatenate(
                [np.ones(len(all_rows)), np.log1p(excess), np.log1p(densities)]
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: cue hashes, their per-word rates in clean text, and feature weights."""

    cues: np.ndarray
    clean_rates: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        rows, columns, values = _count_features(texts, self.cues).features(
            self.clean_rates
        )
        return sigmoid(np.bincount(rows, self.weights[columns] * values))


@in_small_batches
def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on a positive sample and an unlabelled sample of ``docs``.

    ``confirmed`` holds the ``doc_id`` of known toxic documents, and ``prior`` is the fraction of
    all documents that are toxic. Exact and near duplicates count once per sample, and rows with a
    null id are excluded from both. With no confirmed documents, no text is scored as toxic.
    """
    ids = select_texts(docs).select("doc_id").dropna()
    positive_ids = ids.join(confirmed.select("doc_id"), "doc_id", "left_semi")
    positives = bounded_sample(positive_ids, settings.max_confirmed, seed=1)
    unlabelled = bounded_sample(ids, settings.max_unlabelled, seed=2)
    sampled_ids = positives.selectExpr("*", "true AS confirmed").union(
        unlabelled.selectExpr("*", "false")
    )
    examples = (
        select_texts(docs)
        .join(F.broadcast(sampled_ids), "doc_id")
        .select("confirmed", "text")
    )
    with staged(
        examples.groupBy("confirmed", "text").count(), "toxicity-sample"
    ) as text_counts:
        sample, prior = _deduplicate_samples(text_counts, prior)
        cues, evidence = _select_features(sample, settings)
        matrix, is_confirmed = _collect_feature_matrix(sample, cues)
    return ToxicityModel(cues, *_train(matrix, evidence, is_confirmed, prior, settings))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row using only its full text, returning ``doc_id, text_key, score``.

    Scores range from 0 to 1. A null or empty text gets the same score as any text with no cues.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SCORING_SLICE_BYTES):
            yield with_columns(batch, score=model.scores(batch["text"]))

    return select_texts(docs, text_key()).mapInArrow(
        score_batches, "doc_id long, text_key long, score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score below ``threshold``, preserving all columns.

    Rows are scored within their partition, regardless of id, so no join or shuffle is needed.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slice_batches(
            [pa.record_batch({"text": texts})], size=_SCORING_SLICE_BYTES
        )
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return docs.filter(score(text_or_empty("text")) < threshold)


def _deduplicate_samples(
    text_counts: DataFrame, prior: float
) -> tuple[DataFrame, float]:
    """Remove near duplicates within each sample and return the result with an adjusted prior.

    ``text_counts`` has columns ``confirmed, text, count``. Toxic duplicates inflate the prior and
    clean duplicates deflate it, so each class is reweighted by the fraction of its rows retained.
    For clean texts, that fraction is estimated from clusters with no confirmed member.
    """

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=_SIGNATURE_SLICE_BYTES):
            bags = bag_minhash.shingle_bags(
                batch["text"], _NEAR_DEDUP_SETTINGS.shingle_words
            )
            sketches = bag_minhash.signatures(
                *bags, _NEAR_DEDUP_SETTINGS.components
            ).astype(np.uint8)
            offsets = np.arange(len(batch) + 1) * _NEAR_DEDUP_SETTINGS.components
            yield with_columns(
                batch, sketch=array_from_bytes(sketches, offsets, pa.binary())
            )

    keyed = text_counts.select("*", text_key())
    join_keys = ["confirmed", "text_key"]
    schema = "confirmed boolean, count long, text_key long, sketch binary"
    sketch_table = (
        keyed.mapInArrow(compute_sketches, schema).toArrow().sort_by("text_key")
    )
    is_confirmed = sketch_table["confirmed"].to_numpy()
    counts = sketch_table["count"].to_numpy()
    if is_confirmed.all() or not is_confirmed.any():
        return text_counts.drop("count"), prior
    sketches, _ = utf8_bytes(sketch_table["sketch"].combine_chunks())
    clusters = _cluster_sketches(sketches.reshape(len(sketch_table), -1))
    _, first_indices = np.unique(2 * clusters + is_confirmed, return_index=True)
    in_unconfirmed_cluster = ~np.isin(clusters, clusters[is_confirmed])
    toxic_weight, clean_weight = (
        (
            class_prior * mask[first_indices].sum() / counts[mask].sum()
            if mask.any()
            else class_prior
        )
        for class_prior, mask in [
            (prior, is_confirmed),
            (1 - prior, in_unconfirmed_cluster),
        ]
    )
    canonical_keys = text_counts.sparkSession.createDataFrame(
        sketch_table.select(join_keys).take(first_indices)
    )
    sample = keyed.join(F.broadcast(canonical_keys), join_keys, "left_semi").select(
        "confirmed", "text"
    )
    return sample, toxic_weight / (toxic_weight + clean_weight)


def _cluster_sketches(sketches: np.ndarray) -> np.ndarray:
    """Label connected components of sketches that share an LSH band and are similar enough."""
    clusters = np.arange(len(sketches))
    for band in np.split(sketches, _NEAR_DEDUP_SETTINGS.bands, axis=1):
        order = np.lexsort(band.T)
        split_points = (
            np.flatnonzero((band[order[1:]] != band[order[:-1]]).any(axis=1)) + 1
        )
        bounds = np.concatenate([[0], split_points, [len(order)]])
        for bucket in np.flatnonzero(np.diff(bounds) > 1):
            members = order[bounds[bucket] : bounds[bucket + 1]]
            for i, member in enumerate(members):
                candidates = members[i:][clusters[members[i:]] != clusters[member]]
                if not len(candidates):
                    break
                is_match = (sketches[candidates] == sketches[member]).sum(
                    axis=1
                ) >= _NEAR_DEDUP_SETTINGS.least_agreement
                if is_match.any():
                    clusters[np.isin(clusters, clusters[candidates[is_match]])] = (
                        clusters[member]
                    )
    return clusters


def _train(
    matrix: FeatureCounts,
    evidence: np.ndarray,
    confirmed: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate clean-text cue rates and fit weights with Adam on the non-negative sigmoid risk.

    Cue weights are constrained to be non-negative, so benign words cannot mask toxic ones. Adam
    would update spurious and reliable cues equally fast, so each cue's learning rate is scaled by
    its ``evidence``.
    """
    weights = np.append(-2.0, np.zeros(2 * len(evidence)))
    if confirmed.all() or not confirmed.any():
        return np.zeros(len(evidence)), weights
    toxic_weights = prior * confirmed / confirmed.sum()
    clean_weights = ~confirmed / (~confirmed).sum() - toxic_weights
    clean_counts = np.bincount(
        matrix.columns, clean_weights[matrix.rows] * matrix.counts, len(evidence)
    )
    clean_words = max((1 - prior) * matrix.words[~confirmed].mean(), 1)
    clean_rates = np.maximum(clean_counts, 0) / clean_words

    rows, columns, values = matrix.features(clean_rates)
    confidence = np.interp(
        evidence, [settings.least_evidence, settings.sure_evidence], [0, 1]
    )
    learning_rates = 0.1 * np.append(1, np.repeat(confidence, 2))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, settings.steps + 1):
        scores = sigmoid(np.bincount(rows, weights[columns] * values))
        is_overfitting = clean_weights @ scores < 0
        logit_grads = (
            (-clean_weights if is_overfitting else clean_weights - toxic_weights)
            * scores
            * (1 - scores)
        )
        gradient = np.bincount(columns, logit_grads[rows] * values, len(weights))
        gradient[1:] += settings.sparsity / np.sqrt(confirmed.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            learning_rates
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights[1:] = np.maximum(weights[1:], 0)
    return clean_rates, weights


def _words_and_features(texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
    """Split into lowercase words without punctuation; hash each distinct word and its prefixes."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    words = split_words(
        array_from_bytes(_PUNCTUATION_TO_SPACE[data], offsets, pa.string())
    )
    return words, hash_prefixes(words.spellings, _STEM_BYTES).T


def _to_sparse_counts(
    words: EncodedWords, columns: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a COO count matrix from each distinct word's feature ``columns`` (-1 for none)."""
    has_feature = (columns >= 0).any(axis=1)[words.codes]
    matched_columns = columns[words.codes[has_feature]]
    cell_keys = (words.rows[has_feature, None] << 32 | matched_columns)[
        matched_columns >= 0
    ]
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    return cell_keys >> 32, cell_keys & (2**32 - 1), counts


def _count_features(texts: pa.Array, cues: np.ndarray) -> FeatureCounts:
    words, features = _words_and_features(texts)
    indices = pc.index_in(features.ravel(), pa.array(cues)).fill_null(-1).to_numpy()
    return FeatureCounts(
        *_to_sparse_counts(words, indices.reshape(features.shape)), words.counts
    )


def _select_features(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return features significantly overrepresented in confirmed documents, with G-test scores."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, features = _words_and_features(batch["text"])
            unique_features, indices = np.unique(features, return_inverse=True)
            indices = np.where(features > 0, indices.reshape(features.shape), -1)
            rows, columns, _ = _to_sparse_counts(words, indices)
            is_confirmed = batch["confirmed"].to_numpy(zero_copy_only=False)[rows]
            yield pa.record_batch(
                {
                    "feature": unique_features.view(np.int64),
                    "toxic": np.bincount(
                        columns[is_confirmed], minlength=len(unique_features)
                    ),
                    "other": np.bincount(
                        columns[~is_confirmed], minlength=len(unique_features)
                    ),
                }
            )

    confirmed_rate = sample.agg(F.avg(F.col("confirmed").cast("int"))).first()[0]
    if confirmed_rate in (None, 0, 1):
        return np.empty(0, np.uint64), np.empty(0)
    toxic_count = F.col("toxic")
    unlabelled_count = F.col("other")

    def g_test_term(count: Column, expected_rate: float) -> Column:
        return F.zeroifnull(
            count * F.log(count / (toxic_count + unlabelled_count) / expected_rate)
        )

    cues = (
        sample.mapInArrow(count_doc_frequencies, "feature long, toxic long, other long")
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(unlabelled_count).alias("other"))
        .filter(
            toxic_count * (1 - confirmed_rate) > 2 * unlabelled_count * confirmed_rate
        )
        .withColumn(
            "evidence",
            2
            * (
                g_test_term(toxic_count, confirmed_rate)
                + g_test_term(unlabelled_count, 1 - confirmed_rate)
            ),
        )
        .filter(F.col("evidence") >= settings.least_evidence)
        .orderBy(F.desc("evidence"), "feature")
        .toArrow()
    )
    return cues["feature"].to_numpy().view(np.uint64), cues["evidence"].to_numpy()


def _collect_feature_matrix(
    sample: DataFrame, cues: np.ndarray
) -> tuple[FeatureCounts, np.ndarray]:
    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = _count_features(batch["text"], cues)
            offsets = counts_to_offsets(np.bincount(matrix.rows, minlength=len(batch)))
            yield with_columns(
                batch,
                cues=pa.ListArray.from_arrays(offsets, matrix.columns),
                counts=pa.ListArray.from_arrays(offsets, matrix.counts),
                words=matrix.words,
            )

    schema = "confirmed boolean, cues array<long>, counts array<long>, words long"
    table = sample.mapInArrow(count_cues, schema).toArrow()
    matrix = FeatureCounts(
        np.repeat(
            np.arange(len(table)), pc.list_value_length(table["cues"]).to_numpy()
        ),
        pc.list_flatten(table["cues"]).to_numpy(),
        pc.list_flatten(table["counts"]).to_numpy(),
        table["words"].to_numpy(),
    )
    return matrix, table["confirmed"].to_numpy()

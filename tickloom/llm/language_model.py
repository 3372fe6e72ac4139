"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

The model (Mnih and Teh, 2012) projects the context embeddings through one matrix per position and
scores a candidate by the dot product of the result with its embedding. To keep the softmax small,
it predicts word classes: each frequent word has its own class, and the rest are grouped by prefix.
Within a class, word probabilities are corpus frequencies with add-one smoothing.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words are
broadcast and the rest are looked up with a join, so none are dropped. The end-of-text token is "".
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    EncodedWords,
    counts_to_offsets,
    cache_per_worker,
    slice_batches,
    spans,
    split_words,
    with_columns,
)
from tickloom.llm.corpus import select_texts
from tickloom.llm.log_bilinear import LogBilinear
from tickloom.llm.partitioning import skew_join
from tickloom.scratch import materialize

_SLICE_BYTES = 512 << 10
_PREFIX_LENGTH = 2
_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class ModelSettings:
    """Size settings for the model, the broadcast vocabulary and the warm-up sample."""

    context: int = 3
    dimensions: int = 16
    word_classes: int = 256
    prefix_classes: int = 127
    shared_words: int = 262_144
    warm_up_tokens: int = 1_000_000


@dataclass(frozen=True)
class WordClasses:
    """Maps words to single-word classes, prefix classes or a final fallback class.

    ``mass`` is the sum of count + 1 over each class's words. The prefix and fallback classes
    reserve an extra 1 for unseen words.
    """

    words: pa.Array
    prefixes: pa.Array
    mass: np.ndarray

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the class id of each token."""
        prefixes = pc.utf8_slice_codeunits(tokens, 0, _PREFIX_LENGTH)
        prefix_ids = (
            pc.index_in(prefixes, self.prefixes)
            .fill_null(len(self.prefixes))
            .to_numpy()
        )
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        return np.where(word_ids >= 0, word_ids, len(self.words) + prefix_ids)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    ``vocabulary`` is a materialized ``token, count`` table; ``head`` has its most frequent tokens.
    """

    vocabulary: DataFrame
    head: pa.Table
    train_tokens: int
    distinct_tokens: int
    classes: WordClasses
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Build the vocabulary and train on every token in ``docs``, including duplicate rows.

    A single task warms up the network on about ``warm_up_tokens`` tokens. Each partition then
    trains its own copy, and the parameters are averaged. If ``docs`` is empty, the model assigns
    probability 1 to every text.
    """
    docs = select_texts(docs)
    token_counts = docs.select("text").mapInArrow(
        _count_tokens, "token string, count long"
    )
    vocabulary = materialize(
        token_counts.groupBy("token").agg(F.sum("count").alias("count")), "vocabulary"
    )
    num_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    # Few words pass this filter, so tasks avoid sending a full top-k list to the final merge.
    is_frequent = F.col("count") > num_tokens // (64 * settings.shared_words)
    head = (
        vocabulary.filter(
            is_frequent & (F.octet_length("token") <= _MAX_BROADCAST_WORD_LENGTH)
        )
        .orderBy(F.desc("count"), "token")
        .limit(settings.shared_words)
        .toArrow()
    )
    classes = _build_word_classes(vocabulary, head, num_tokens + vocab_size, settings)
    network = LogBilinear(classes.mass, settings.context, settings.dimensions)
    if num_tokens:
        doc_hash = F.xxhash64("doc_id", "text")
        sample = docs.filter(
            F.pmod(doc_hash, F.lit(math.ceil(num_tokens / settings.warm_up_tokens)))
            == 0
        )
        epochs = min(8, math.ceil(settings.warm_up_tokens / num_tokens))
        _train(
            network,
            sample.distinct().repartition(1).sortWithinPartitions(doc_hash),
            classes,
            epochs,
        )
        _train(network, docs, classes, epochs=1, rate=0.02)
    return LanguageModel(vocabulary, head, num_tokens, vocab_size, classes, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, base_score, score`` for every row, regardless of id.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with the end-of-text token.
    A null or empty text has only that token. ``score`` is the model's log10 probability of the
    text, and ``base_score`` is its log10 probability under an add-one smoothed unigram model.
    """
    classes, network = model.classes, model.network
    get_head_counts = cache_per_worker(
        docs.sparkSession, _counts_by_token, head=model.head
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_count = get_head_counts().get
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            targets = classes.of(tokens.spellings)[tokens.codes]
            log_probs = network.log_probabilities(
                _build_contexts(targets, tokens, network), targets
            )
            log_probs -= np.log(classes.mass)[targets]
            batch_vocab = tokens.spellings.to_numpy(zero_copy_only=False)
            head_counts = np.fromiter(map(get_count, batch_vocab, repeat(0)), np.int64)
            is_rare = (head_counts == 0)[tokens.codes]
            rare_counts = np.bincount(tokens.rows[is_rare], minlength=len(batch))
            yield with_columns(
                batch,
                n_tokens=tokens.counts,
                n_known=tokens.counts - rare_counts,
                log_counts=np.bincount(
                    tokens.rows, np.log10(head_counts + 1)[tokens.codes]
                ),
                log_classes=np.bincount(tokens.rows, log_probs) / math.log(10),
                rare=pa.ListArray.from_arrays(
                    counts_to_offsets(rare_counts),
                    tokens.spellings.take(tokens.codes[is_rare]),
                ),
            )

    schema = (
        "doc_id long, n_tokens long, n_known long, log_counts double, log_classes double, "
        "rare array<string>"
    )
    partial_scores = materialize(
        select_texts(docs)
        .mapInArrow(score_partition, schema)
        .withColumn("row", F.monotonically_increasing_id()),
        "partial-scores",
    )
    rare_tokens = partial_scores.select("row", F.explode("rare").alias("token"))
    rare_scores = (
        skew_join(rare_tokens, model.vocabulary, ["token"], "count")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare"),
            F.sum(F.log10(F.col("count") + 1)).alias("log_rare"),
        )
    )
    log_counts = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0))
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        F.least(log_counts + F.col("log_classes"), F.lit(0.0)).alias("score"),
    )


def _counts_by_token(head: pa.Table) -> dict[str, int]:
    return dict(zip(head["token"].to_numpy(), head["count"].to_numpy().tolist()))


def _tokenize(texts: pa.Array) -> EncodedWords:
    words = split_words(pc.ascii_lower(texts))
    counts = words.counts + 1
    return EncodedWords(
        pa.concat_arrays([words.spellings.cast(pa.string()), pa.array([""])]),
        np.insert(words.codes, np.cumsum(words.counts), len(words.spellings)),
        np.repeat(np.arange(len(counts)), counts),
        counts,
    )


def _build_contexts(
    targets: np.ndarray, tokens: EncodedWords, network: LogBilinear
) -> np.ndarray:
    """Return the class ids preceding each token, nearest first, padded with the start symbol."""
    positions = spans(0, tokens.counts)
    lags = range(1, network.context + 1)
    lagged = [
        np.where(positions >= lag, np.roll(targets, lag), network.start) for lag in lags
    ]
    return np.stack(lagged, axis=1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.spellings, "count": np.bincount(tokens.codes)}
        )


def _build_word_classes(
    vocabulary: DataFrame, head: pa.Table, total_mass: int, settings: ModelSettings
) -> WordClasses:
    words = head.slice(0, settings.word_classes)
    prefixes = (
        vocabulary.filter(~F.col("token").isin(words["token"].to_pylist()))
        .groupBy(F.substring("token", 1, _PREFIX_LENGTH).alias("prefix"))
        .agg(F.sum(F.col("count") + 1).alias("mass"))
        .orderBy(F.desc("mass"), "prefix")
        .limit(settings.prefix_classes)
        .toArrow()
    )
    word_mass = words["count"].to_numpy() + 1
    prefix_mass = prefixes["mass"].to_numpy()
    mass = np.concatenate(
        [
            word_mass,
            prefix_mass + 1,
            [total_mass - word_mass.sum() - prefix_mass.sum() + 1],
        ]
    )
    return WordClasses(
        words["token"].combine_chunks(), prefixes["prefix"].combine_chunks(), mass
    )


def _train(
    network: LogBilinear,
    docs: DataFrame,
    classes: WordClasses,
    epochs: int,
    rate: float = 0.1,
) -> None:
    """Train one copy per partition and update ``network`` with their token-weighted average."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_tokens = 0
        for batch in slice_batches(batches, size=_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            targets = classes.of(tokens.spellings)[tokens.codes]
            network.train(
                _build_contexts(targets, tokens, network), targets, epochs, rate
            )
            num_tokens += len(targets)
        if num_tokens:
            size = len(network.parameters)
            weighted = network.parameters.astype(np.float64) * num_tokens
            yield pa.record_batch(
                {
                    "index": np.arange(size),
                    "weighted": weighted,
                    "tokens": np.full(size, num_tokens),
                }
            )

    means = (
        docs.select("text")
        .mapInArrow(train_partition, "index long, weighted double, tokens long")
        .groupBy("index")
        .agg((F.sum("weighted") / F.sum("tokens")).alias("mean"))
        .toArrow()
    )
    network.parameters[means["index"].to_numpy()] = means["mean"].to_numpy()

"""Pack tokenised documents into as few fixed-length sequences as possible.

Only documents longer than a sequence are split. The packing plan is computed from the histogram of
piece lengths (see ``packing_plan``) and defines numbered slots for each length. Each piece is
assigned to a slot by its rank among pieces of that length, so tasks place pieces independently.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    array_from_bytes,
    in_small_batches,
    counts_to_offsets,
    cache_per_worker,
    slice_batches,
    spans,
    split_words,
    utf8_bytes,
)
from tickloom.llm.corpus import select_texts
from tickloom.llm.packing_plan import plan_sequences
from tickloom.scratch import materialize

CAPACITY = 2048

_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 256
_MAX_GROUPS = 2**18
_MIN_GROUP_ROWS = 64


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise and pack a corpus into training sequences of ``sequence_id, ids, pieces``."""
    placed = place_pieces(
        token_pieces(docs, tokenizer_path, capacity, eos_id), capacity
    )
    entry = F.struct(
        F.struct("offset", "length", "doc_id", "piece").alias("piece"), "ids"
    )
    entries = placed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(entry)).alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return entries.select(
        "sequence_id", ids.alias("ids"), F.col("all.piece").alias("pieces")
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split the ids into pieces of ``capacity`` tokens.

    The last piece may be shorter. A null or empty text yields one piece containing only ``eos_id``.
    Duplicate rows and rows with a null ``doc_id`` are preserved. The tokenizer must discard
    whitespace, since each distinct word is encoded only once.

    Returns ``doc_id, piece, start, length, ids``, with ids as little-endian 32-bit integers.
    """
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _drops_white_space(Tokenizer.from_str(source)):
        raise ValueError(
            f"{tokenizer_path} encodes white space; use bpe.encode and cut_pieces"
        )
    get_encoder = cache_per_worker(docs.sparkSession, _WordEncoder, source=source)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_batches(batches, size=4 << 20):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"])}
            )

    return cut_pieces(
        select_texts(docs).mapInArrow(tokenize, "doc_id long, ids binary"),
        capacity,
        eos_id,
    )


def cut_pieces(
    encoded: DataFrame, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Split ``doc_id, ids`` rows from any tokenizer into pieces, as ``token_pieces`` does.

    Null ``ids`` are treated as empty.
    """
    ids_with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(eos_id.to_bytes(4, "little"))
    )
    starts = F.sequence(
        F.lit(0), (F.length("ids") / 4).cast("int") - 1, F.lit(capacity)
    )
    return (
        encoded.select("doc_id", ids_with_eos.alias("ids"))
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .withColumn("ids", F.substring("ids", 4 * F.col("start") + 1, 4 * capacity))
        .withColumn("length", (F.length("ids") / 4).cast("long"))
        .select("doc_id", "piece", F.col("start").cast("long"), "length", "ids")
    )


@in_small_batches
def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and have no gaps. Other columns are preserved and used to order
    pieces of equal length, so the result does not depend on partitioning. Empty input returns an
    empty DataFrame.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    materialized = materialize(
        pieces.select("length", F.struct(*passthrough_cols).alias("piece")), "pieces"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    ):
        if length is None or not 0 < length <= capacity:
            raise ValueError(f"a piece has length {length}, outside 1 to {capacity}")
        histogram[length] = count

    slots = _build_slots(pieces.sparkSession, plan_sequences(histogram))
    slot_index = F.col("number") - F.col("first_number")
    copy_index = F.pmod(slot_index, F.col("copies"))
    return (
        _rank_pieces(materialized, histogram)
        .join(F.broadcast(slots), "length")
        .filter(slot_index.between(0, F.col("sequences") * F.col("copies") - 1))
        .select(
            "piece.*",
            (F.col("first_sequence") + F.floor(slot_index / F.col("copies"))).alias(
                "sequence_id"
            ),
            (F.col("first_offset") + copy_index * F.col("length")).alias("offset"),
        )
    )


def _rank_pieces(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Rank the pieces of each length from 0, salting frequent lengths into groups to avoid skew.

    There are at most ``_MAX_GROUPS`` groups, plus one per length.
    """
    rows_per_group = max(_MIN_GROUP_ROWS, -(-int(histogram.sum()) // _MAX_GROUPS))
    group_counts = pieces.sparkSession.createDataFrame(
        pa.table(
            {
                "length": np.arange(len(histogram)),
                "groups": histogram // rows_per_group + 1,
            }
        )
    )
    salted = pieces.join(F.broadcast(group_counts), "length").withColumn(
        "group", F.pmod(F.xxhash64("piece"), F.col("groups"))
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col(
        "count"
    )
    group_offsets = (
        salted.groupBy("length", "group").count().withColumn("earlier", offset)
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("piece")
    )
    return salted.join(F.broadcast(group_offsets), ["length", "group"]).select(
        "length", "piece", (F.col("earlier") + rank_in_group - 1).alias("number")
    )


def _build_slots(spark: SparkSession, plan: Counter) -> DataFrame:
    """Build a lookup from piece ranks to sequences and offsets, one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in pattern:
            rows.append((length, copies, count, next_rank[length], sequence_id, offset))
            next_rank[length] += copies * count
            offset += copies * length
        sequence_id += count
    names = (
        "length",
        "copies",
        "sequences",
        "first_number",
        "first_sequence",
        "first_offset",
    )
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(dict(zip(names, columns))))


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    first, second, combined = tokenizer.encode_batch(
        ["one", "two", " one \n two"], add_special_tokens=False
    )
    return first.ids + second.ids == combined.ids


class _WordEncoder:
    """Encodes texts word by word, calling the tokenizer only for cache misses."""

    def __init__(self, source: str):
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words never contain a newline, so it is a safe separator token when batching them.
        self._tokenizer.add_special_tokens(["\n"])
        self._separator = self._tokenizer.token_to_id("\n")
        self._cache = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        vocab = words.spellings.cast(pa.string())
        hits = self._cache.filter(pc.is_in(self._cache["word"], vocab))
        misses = self._encoded(vocab.filter(pc.invert(pc.is_in(vocab, hits["word"]))))
        # Frequent words tend to be cached early, so nothing is evicted once the cache is full.
        if self._cache.nbytes + misses.nbytes <= _CACHE_BYTES:
            self._cache = pa.concat_tables([self._cache, misses])

        lookup = pa.concat_tables([hits, misses])
        indices = pc.index_in(vocab, lookup["word"]).to_numpy()[words.codes]
        data, offsets = utf8_bytes(lookup["ids"].combine_chunks())
        token_counts = (np.diff(offsets) // 4)[indices]
        ids = data.view("<u4")[spans((offsets // 4)[indices], token_counts)]
        return array_from_bytes(
            ids,
            4 * counts_to_offsets(token_counts)[counts_to_offsets(words.counts)],
            pa.binary(),
        )

    def _encoded(self, words: pa.Array) -> pa.Table:
        id_buffer = array("I")
        for start in range(0, len(words), _WORDS_PER_CALL):
            lines = "\n".join(
                [*words.slice(start, _WORDS_PER_CALL).to_numpy(False), ""]
            )
            [encoding] = self._tokenizer.encode_batch_fast(
                [lines], add_special_tokens=False
            )
            id_buffer.extend(encoding.ids)
        ids = np.array(id_buffer, "<u4")
        ends = np.flatnonzero(ids == self._separator) - np.arange(len(words))
        encoded = array_from_bytes(
            ids[ids != self._separator], 4 * np.append(0, ends), pa.binary()
        )
        return pa.table({"word": words, "ids": encoded})

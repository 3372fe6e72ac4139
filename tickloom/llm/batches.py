"""Array helpers for operator tasks that process a partition as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tickloom.session import holding_setting

Helper = TypeVar("Helper")

SLICE_BYTES = 2 << 20
_BATCH_BYTES = 3_500_000
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words in text order, where ``codes`` index into ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``column``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def in_small_batches(operator: Callable) -> Callable:
    """Decorate a DataFrame operator to limit the Arrow batch size in the Spark jobs it runs.

    The JVM and Python each keep several copies of a batch, which by default holds tens of
    megabytes of text.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        with holding_setting(df.sparkSession, _BATCH_BYTES_CONF, str(_BATCH_BYTES)):
            return operator(df, *args, **kwargs)

    return wrapper


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Helper], **kwargs
) -> Callable[[], Helper]:
    """Broadcast ``kwargs`` and return a getter that lazily builds one helper per worker.

    The helper is reused, so its caches persist across tasks.
    """
    broadcast = spark.sparkContext.broadcast((kwargs, []))

    def get_helper() -> Helper:
        factory_kwargs, cache = broadcast.value
        if not cache:
            cache.append(factory(**factory_kwargs))
        return cache[0]

    return get_helper


def iter_tuples(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 512
) -> Iterator[tuple]:
    """Yield batch rows as Python tuples, converting ``chunk_size`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, chunk_size).columns
                )
            )


def with_columns(
    batch: pa.RecordBatch, drop: str | None = "text", **new_columns
) -> pa.RecordBatch:
    """Return the batch with the ``drop`` column removed and ``new_columns`` appended."""
    columns = {name: batch[name] for name in batch.schema.names if name != drop}
    return pa.RecordBatch.from_pydict({**columns, **new_columns})


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and string offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow string or binary array from ``data`` and its byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(strings: pa.Array) -> EncodedWords:
    """Split strings on ASCII whitespace and dictionary-encode the words.

    ``rows`` holds each word's source row index, and ``counts`` holds the word count per string.
    """
    word_lists = pc.ascii_split_whitespace(strings)
    words = word_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(strings)), pc.list_value_length(word_lists).to_numpy()
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if not is_nonempty.all():
        words = words.filter(is_nonempty)
        row_indices = row_indices[is_nonempty]
    encoded = words.dictionary_encode()
    counts = np.bincount(row_indices, minlength=len(strings))
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy(), row_indices, counts
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spans(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_prefixes(strings: pa.Array, lengths: Iterable[int] = ()) -> np.ndarray:
    """Compute 64-bit hashes of strings and their prefixes, with one column per string.

    The first row hashes the full string. Each later row hashes the prefix of the corresponding
    byte length in ``lengths``, or is 0 where the string is too short.
    """
    data, offsets = utf8_bytes(strings)
    starts, ends = offsets[:-1], offsets[1:]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64((spans(1, ends - starts) << 8 | data).view(np.uint64)), out=sums[1:]
    )
    prefixes = [
        (sums[np.minimum(starts + length, ends)] - sums[starts])
        * (starts + length <= ends)
        for length in lengths
    ]
    return np.stack([mix64(sums[ends] - sums[starts]), *prefixes])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)

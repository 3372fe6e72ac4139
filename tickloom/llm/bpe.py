"""Byte-level BPE as a streaming transducer, with memory use independent of text length.

Later bytes can affect earlier tokens only through a chain of merges of increasing rank, so the
merge list bounds the required lookahead (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). The encoder buffers only that many bytes and emits all preceding tokens. The
decoder buffers only the bytes of an incomplete character.

Token IDs are stored as little-endian uint32, the format that training data loaders memory-map.
"""

from __future__ import annotations

import codecs
import json
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tickloom.llm.batches import cache_per_worker, slice_batches, with_columns
from tickloom.llm.corpus import select_texts

# Byte-level pre-tokenization pattern that splits text into independently merged pieces. L, N and S
# are placeholders for the letter, digit and whitespace ranges.
PIECE_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASS_PATTERNS = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")

# Bytes that map to themselves in vocabulary files; the rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]

_PATTERN_LOOKAHEAD = 3
_CHUNK_SIZE = 16_384
_MAX_CACHED_PIECES = 1_000_000
_NO_MERGE = 2**30 - 1


def encode(docs: DataFrame, tokenizer_path: str, decoded: bool = False) -> DataFrame:
    """Tokenize each row into ``doc_id, ids, n_tokens``, matching the tokenizers library.

    Null or empty text produces no tokens, and special token strings map to their IDs. Null and
    duplicate document IDs pass through. If ``decoded`` is set, the same task decodes the IDs into
    a ``decoded`` column for round-trip validation. No shuffle is required.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, Transducer, **read_tokenizer(tokenizer_path)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = get_transducer()
        for batch in slice_batches(batches):
            ids = [
                b"".join(transducer.encode(_iter_chunks(text.as_py())))
                for text in batch["text"]
            ]
            new_columns = {
                "ids": pa.array(ids, pa.binary()),
                "n_tokens": [len(x) // 4 for x in ids],
            }
            if decoded:
                new_columns["decoded"] = _decode_batch(transducer, ids)
            yield with_columns(batch, **new_columns)

    schema = "doc_id long, ids binary, n_tokens long" + ", decoded string" * decoded
    return select_texts(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each ``doc_id, ids`` row into ``doc_id, text``.

    Null ``ids`` decode to an empty string. Special tokens are included, out-of-vocabulary IDs are
    skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_transducer = cache_per_worker(
        encoded.sparkSession, Transducer, **read_tokenizer(tokenizer_path)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = get_transducer()
        for batch in slice_batches(batches, "ids"):
            yield with_columns(
                batch, "ids", text=_decode_batch(transducer, batch["ids"].to_pylist())
            )

    df = encoded.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return df.mapInArrow(decode_partition, "doc_id long, text string")


def read_tokenizer(path: str) -> dict:
    """Load ``Transducer`` arguments from the JSON file of a plain byte-level BPE tokenizer."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_supported or config["normalizer"] or model.get("end_of_word_suffix"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return {
        "spellings": {
            id_: bytes(map(char_to_byte.get, token)) for token, id_ in vocab.items()
        },
        "merges": [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ],
        "specials": {token["content"]: token["id"] for token in config["added_tokens"]},
        "classes": _character_classes(),
    }


def sufficient_lookahead(
    merges: Iterable[tuple[int, int, int]], spellings: dict
) -> int:
    """Return the number of bytes that must follow a token before it can no longer change.

    ``lookahead`` holds the furthest each token can start from the end of the input and still depend
    on later bytes. A merge propagates this dependency from its right token to its left token and
    the merged token.
    """
    lookahead: dict[int, int] = {}
    for left, right, merged in merges:
        lookahead[left] = max(
            lookahead.get(left, 0), len(spellings[left]) + lookahead.get(right, 0)
        )
        lookahead[merged] = max(lookahead.get(merged, 0), lookahead[left])
    return max(lookahead.values(), default=0)


class Transducer:
    """Streaming BPE encoder and decoder."""

    def __init__(
        self, spellings: dict, merges: Sequence[tuple], specials: dict, classes: dict
    ):
        self.lookahead = sufficient_lookahead(merges, spellings)
        self._spellings = spellings | {
            id_: text.encode() for text, id_ in specials.items()
        }
        token_bytes = [
            self._spellings.get(id_, b"") for id_ in range(max(self._spellings) + 2)
        ]
        self._spelled = np.array(token_bytes, dtype=object)
        self._byte_ids = {
            data[0]: id_ for id_, data in spellings.items() if len(data) == 1
        }
        # Merge ranks indexed by [left ID][right ID]. The last entry is the piece boundary sentinel.
        self._ranks: list[dict[int, int]] = [{} for _ in token_bytes]
        for rank, (left, right, _) in enumerate(merges):
            self._ranks[left][right] = rank
        self._merged = [merged for _, _, merged in merges]
        self._specials = specials
        longest_first = sorted(specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._undecided = max(map(len, specials), default=0)
        # BMP-only character classes match several times faster and cover most texts.
        self._narrow, self._wide = (
            _compile_piece_pattern(classes, end) for end in (0x10000, 0x110000)
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token IDs as they become stable. Chunk boundaries may fall anywhere."""
        text, buffer = "", bytearray()
        for chunk in chunks:
            *complete, text = self._special.split(text + chunk)
            for before, special in zip(complete[::2], complete[1::2]):
                yield self._finish(buffer, self._pieces(before)) + _pack_ids(
                    [self._specials[special]]
                )

            # Trailing characters may start a special token or move a piece boundary.
            safe_end = max(len(text) - self._undecided, 0)
            pieces = self._pieces(text[:safe_end])
            start = safe_end
            pending = ""
            while pieces and safe_end - start < _PATTERN_LOOKAHEAD:
                pending = pieces.pop()
                start -= len(pending)
            yield self._finish(buffer, pieces)

            # Retain enough of an incomplete piece for the pattern to resume matching it.
            prefix = (
                pending[: -2 * _PATTERN_LOOKAHEAD]
                if buffer or len(pending) > self.lookahead
                else ""
            )
            yield self._advance(buffer, prefix.encode())
            text = text[start + len(prefix) :]
        yield self._finish(buffer, self._pieces(text))

    def decode(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """Decode chunks of whole token IDs, yielding characters as soon as they are complete."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            token_bytes = self._spelled.take(np.frombuffer(chunk, "<u4"), mode="clip")
            yield decoder.decode(b"".join(token_bytes.tolist()))
        yield decoder.decode(b"", final=True)

    def _pieces(self, text: str) -> list[str]:
        is_bmp = text.isascii() or not _NON_BMP_PATTERN.search(text)
        return (self._narrow if is_bmp else self._wide).findall(text)

    def _finish(self, buffer: bytearray, pieces: list[str]) -> bytes:
        """Encode complete pieces, treating the first as a continuation of ``buffer``."""
        first_ids = self._close(buffer, pieces.pop(0)) if buffer and pieces else b""
        get_cached = self._cache.get
        return first_ids + b"".join(
            [get_cached(piece) or self._remembered(piece) for piece in pieces]
        )

    def _remembered(self, piece: str) -> bytes:
        if len(piece) > self.lookahead:
            return self._close(bytearray(), piece)
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        ids = self._cache[piece] = _pack_ids(self._merge(piece.encode()))
        return ids

    def _close(self, buffer: bytearray, suffix: str) -> bytes:
        ids = self._advance(buffer, suffix.encode()) + _pack_ids(self._merge(buffer))
        buffer.clear()
        return ids

    def _advance(self, buffer: bytearray, data: bytes) -> bytes:
        """Append bytes to the buffered piece, then remove and return its stable tokens."""
        stable_ids, step = [], self.lookahead + 1
        for start in range(0, len(data), step):
            buffer += data[start : start + step]
            for token in self._merge(buffer):
                size = len(self._spellings[token])
                if len(buffer) - size <= self.lookahead:
                    break
                stable_ids.append(token)
                del buffer[:size]
        return _pack_ids(stable_ids)

    def _merge(self, data: bytes | bytearray) -> list[int]:
        """Apply the lowest-rank merge, leftmost first, until no merges remain."""
        pair_ranks, merged_ids = self._ranks, self._merged
        tokens = [-1, *map(self._byte_ids.get, data), -1]
        ranks = list(
            map(
                dict.get,
                map(pair_ranks.__getitem__, tokens),
                tokens[1:],
                repeat(_NO_MERGE),
            )
        )
        while (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            tokens[pos] = token = merged_ids[min_rank]
            del tokens[pos + 1], ranks[pos]
            ranks[pos - 1] = pair_ranks[tokens[pos - 1]].get(token, _NO_MERGE)
            ranks[pos] = pair_ranks[token].get(tokens[pos + 1], _NO_MERGE)
        return tokens[1:-1]


def _character_classes() -> dict[str, list[list[int]]]:
    """Return inclusive code point ranges per class, from the tokenizers library's Unicode data."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    classes = {}
    for name, pattern in _CHARACTER_CLASS_PATTERNS.items():
        matched_chars = normalizers.Replace(Regex(f"[^{pattern}]+"), "").normalize_str(
            all_chars
        )
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        classes[name] = [run[[0, -1]].tolist() for run in runs]
    return classes


def _compile_piece_pattern(classes: dict[str, list[list[int]]], end: int) -> re.Pattern:
    class_patterns = {
        name: "".join(
            rf"\U{first:08x}-\U{last:08x}" for first, last in ranges if first < end
        )
        for name, ranges in classes.items()
    }
    return re.compile(PIECE_PATTERN.format(**class_patterns))


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _iter_chunks(data: str | bytes) -> Iterator:
    return (
        data[start : start + _CHUNK_SIZE] for start in range(0, len(data), _CHUNK_SIZE)
    )


def _decode_batch(transducer: Transducer, ids: Iterable[bytes]) -> pa.Array:
    return pa.array(
        ["".join(transducer.decode(_iter_chunks(row))) for row in ids], pa.string()
    )

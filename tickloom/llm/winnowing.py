"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions only.

Every run of ``gram`` words is hashed, and of every ``window`` hashes in a row the least is kept
with its position, the rightmost on a tie. Two texts that share ``gram + window - 1`` words in a
row are thus sure to share a fingerprint, and the positions say where. Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import text_or_empty, select_texts

NGRAM_SIZE = 5
WINDOW = 8

# A word ends at white space or after 32 characters, and a CJK character is a word of its own.
WORD_PATTERN = r"[^\s⺀-鿿]{1,32}|[⺀-鿿]"

_LOW_BITS_MASK = 2**31 - 1


def fingerprint_documents(
    docs: DataFrame, gram: int = NGRAM_SIZE, window: int = WINDOW
) -> DataFrame:
    """``doc_id`` and the ``fingerprints`` of ``winnow`` for every row, whatever its id."""
    return select_texts(docs).select(
        "doc_id", winnow("text", gram, window).alias("fingerprints")
    )


def winnow(text: str | Column, gram: int = NGRAM_SIZE, window: int = WINDOW) -> Column:
    """A text's fingerprints in order, as structs of a ``hash`` and a word ``position`` from 0.

    Case and the amount of white space do not matter. A text without words, or null, has none. A
    text too short for one window has exactly one. The work is linear in the length of the text.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _bind_once(
        _reduce_sliding_windows(hashes, gram, _combine_rolling_hashes),
        lambda grams: _select_fingerprints(grams, window),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two texts' fingerprints, counting repeats; 1 if neither has any."""

    def share(shared: Column) -> Column:
        return F.coalesce(
            F.try_divide(shared, F.size(first) + F.size(second) - shared), F.lit(1.0)
        )

    return _bind_once(
        F.size(
            F.array_intersect(_disambiguate_hashes(first), _disambiguate_hashes(second))
        ),
        share,
    )


def matching_positions(first: Column, second: Column) -> Column:
    """The word positions of the first text's fingerprints that the second has too, ascending."""
    marks = F.transform(
        F.array_distinct(second["hash"]),
        lambda value: F.struct(value.alias("hash"), F.lit(-1).alias("position")),
    )

    def marked(both: Column) -> Column:
        def after_mark(start: Column, end: Column) -> Column:
            positions = F.transform(
                F.sequence(start, end - 1), lambda at: both[at]["position"]
            )
            return F.filter(
                positions, lambda own: (own >= 0) & (both[start]["position"] < 0)
            )

        return _bind_once(
            both["hash"], lambda hashes: _flat_map_runs(hashes, after_mark)
        )

    return F.sort_array(_bind_once(F.sort_array(F.concat(marks, first)), marked))


def serialize_fingerprints(fingerprints: Column) -> Column:
    """Fingerprints as one string of ``position:hash`` items, the hash in hexadecimal."""
    items = F.transform(
        fingerprints, lambda own: F.concat_ws(":", own["position"], F.hex(own["hash"]))
    )
    return F.array_join(items, " ")


def _combine_rolling_hashes(left: Column, right: Column, right_words: int) -> Column:
    """Roll a cyclic-polynomial hash on by so many words, whose own hash is ``right``."""
    turn = right_words % 64
    rotated = F.shiftleft(left, turn).bitwiseOR(F.shiftrightunsigned(left, 64 - turn))
    return rotated.bitwiseXOR(right)


def _select_fingerprints(grams: Column, window: int) -> Column:
    # Hashes compare by their high bits; below those, a later position is a smaller number.
    ranked = F.transform(
        grams, lambda value, position: value.bitwiseOR(_LOW_BITS_MASK) - position
    )
    least = _reduce_sliding_windows(
        ranked, window, lambda left, right, _: F.least(left, right)
    )

    def fingerprint(rank: Column) -> Column:
        position = (_LOW_BITS_MASK - rank.bitwiseAND(_LOW_BITS_MASK)).cast("int")
        return F.struct(grams[position].alias("hash"), position.alias("position"))

    return F.transform(F.array_distinct(least), fingerprint)


def _reduce_sliding_windows(
    values: Column, width: int, join: Callable[[Column, Column, int], Column]
) -> Column:
    """Fold every ``width`` values in a row, in a logarithmic number of passes over the array.

    ``join`` combines the folds of two adjacent runs, given the length of the second. An array that
    is too short is filled up with its last value, and an empty one stays empty.
    """

    def extended(
        left: Column, left_width: int, right: Column, right_width: int
    ) -> Column:
        size = F.size(right) - left_width
        return F.zip_with(
            F.slice(left, 1, size),
            F.slice(right, left_width + 1, size),
            lambda a, b: join(a, b, right_width),
        )

    def folded(singles: Column, run: int) -> Column:
        if run == 1:
            return singles
        if run % 2:
            return extended(folded(singles, run - 1), run - 1, singles, 1)
        half = run // 2
        return _bind_once(
            folded(singles, half), lambda halves: extended(halves, half, halves, half)
        )

    def whole(given: Column) -> Column:
        filler = F.array_repeat(
            F.try_element_at(given, F.lit(-1)), width - F.size(given)
        )
        runs = _bind_once(
            F.concat(given, filler), lambda singles: folded(singles, width)
        )
        return F.when(F.size(given) > 0, runs).otherwise(given)

    return _bind_once(values, whole)


def _disambiguate_hashes(fingerprints: Column) -> Column:
    """The hashes, with the repeats of one counted up from it, so that all differ."""

    def counted_up(hashes: Column) -> Column:
        def run(start: Column, end: Column) -> Column:
            first = F.shiftright(hashes[start], 1)
            return F.sequence(first, first + (end - start - 1))

        return _flat_map_runs(hashes, run)

    return _bind_once(F.sort_array(fingerprints["hash"]), counted_up)


def _flat_map_runs(
    values: Column, expand: Callable[[Column, Column], Column]
) -> Column:
    """Join the arrays that ``expand`` makes of the start and end of each run of equal values."""
    ends = F.array_compact(
        F.transform(
            values,
            lambda own, at: F.when(~own.eqNullSafe(F.get(values, at + 1)), at + 1),
        )
    )

    def expanded(known: Column) -> Column:
        return F.transform(
            known, lambda end, at: expand(F.zeroifnull(F.get(known, at - 1)), end)
        )

    return F.flatten(_bind_once(ends, expanded))


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to a value that is computed once, however often the body refers to it."""
    return F.transform(F.array(value), lambda once: body(once))[0]

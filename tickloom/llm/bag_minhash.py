"""BagMinHash signatures and exact weighted Jaccard similarity for multisets of word shingles.

Based on Ertl, "BagMinHash" (2018). A shingle that occurs n times covers weight levels 1 to n. Each
level has a rate-1 Poisson process whose points are assigned to random signature components, and
each component keeps its minimum arrival time. Points depend only on the shingle and level, so the
probability that two texts match in a component is exactly their weighted Jaccard similarity.

Levels are grouped into dyadic ranges (1, 2, 3-4, 5-8, ...). Each range is sampled as one process
at the combined rate, and its points are then assigned to levels. The cost per shingle is therefore
logarithmic in its count, and a process stops once it passes the signature's maximum arrival time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import (
    hash_prefixes,
    mix64,
    counts_to_offsets,
    spans,
    split_words,
)

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MAX_POINTS_PER_STEP = 32
_MATRIX_CELLS = 1 << 21


def shingle_bags(strings: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes, concatenated, and the shingle count per text.

    A shingle is ``shingle_size`` consecutive lowercased words. A shorter text, even an empty one,
    produces a single shingle of all its words.
    """
    words = split_words(pc.utf8_lower(strings))
    offsets = counts_to_offsets(np.maximum(words.counts, shingle_size))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[spans(offsets[:-1], words.counts)] = hash_prefixes(words.spellings)[0][
        words.codes
    ]
    rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for pos in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _GOLDEN_GAMMA + padded[pos : pos + len(rolling_hashes)]
        )
    counts = np.diff(offsets) - shingle_size + 1
    shingles = mix64(rolling_hashes[spans(offsets[:-1], counts)] + _GOLDEN_GAMMA)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    return shingles, counts


def signatures(shingles: np.ndarray, counts: np.ndarray, components: int) -> np.ndarray:
    """Compute one signature row of 64-bit components for each bag from ``shingle_bags``."""
    first_indices, weights = _distinct_shingles(shingles, counts)
    num_ranges = np.frexp(weights - 1)[1] + 1
    depth = spans(0, num_ranges)
    lower_bound = (1 << depth) >> 1
    rate = (1 << depth) - lower_bound
    covered = np.repeat(weights, num_ranges) - lower_bound
    seed = mix64(np.repeat(shingles[first_indices], num_ranges) + depth.view(np.uint64))
    bag = np.repeat(
        np.repeat(np.arange(len(counts)), counts)[first_indices], num_ranges
    )

    min_times = np.full((len(counts), components), np.inf)
    last_time, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        num_points = min(max(num_drawn // 2, 1), _MAX_POINTS_PER_STEP)
        draw_indices = np.arange(
            num_drawn + 1, num_drawn + num_points + 1, dtype=np.uint64
        )
        bits = mix64(seed + (draw_indices * _GOLDEN_GAMMA)[:, None])
        uniform = ((bits >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53
        times = last_time - np.cumsum(np.log(uniform), axis=0) / rate
        selector = (mix64(bits) >> np.uint64(1)).view(np.int64)
        flat_indices = bag * components + ((selector >> 32) * components >> 31)
        accepted_times = np.where(selector & (rate - 1) < covered, times, np.inf)
        np.minimum.at(min_times.ravel(), flat_indices.ravel(), accepted_times.ravel())

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag])
        seed, bag, rate, covered, last_time = (
            x[active] for x in (seed, bag, rate, covered, times[-1])
        )
        num_drawn += num_points
    return mix64(min_times.view(np.uint64))


def band_keys(signature_rows: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each signature into ``num_bands`` equal-sized LSH bands, salted by position."""
    positions = np.arange(signature_rows.shape[1], dtype=np.uint64)
    mixed = mix64(signature_rows + positions)
    return mixed.reshape(len(mixed), num_bands, -1).sum(axis=2).view(np.int64)


def sketch_match_counts(sketches: Sequence[bytes]) -> np.ndarray:
    """Return a matrix counting the matching byte positions for each pair of sketches."""
    num_sketches = len(sketches)
    by_position = (
        np.frombuffer(b"".join(sketches), np.uint8).reshape(num_sketches, -1).T.copy()
    )
    step = max(1, _MATRIX_CELLS // num_sketches**2)
    chunks = (
        by_position[start : start + step] for start in range(0, len(by_position), step)
    )
    return sum(
        (chunk[:, :, None] == chunk[:, None, :]).sum(0, dtype=np.uint16)
        for chunk in chunks
    )


def weighted_jaccard(strings: Sequence[str], shingle_size: int) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard matrix: sum(min) / sum(max) of shingle counts."""
    shingles, counts = shingle_bags(pa.array(strings, pa.string()), shingle_size)
    # Numbering each shingle's occurrences reduces multiset intersection to set intersection.
    numbered = shingles + spans(0, _distinct_shingles(shingles, counts)[1]).view(
        np.uint64
    )
    order = np.argsort(numbered)
    is_duplicate = np.diff(numbered[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_prev | equals_next
    rows = np.repeat(np.arange(len(counts)), counts)[order[is_shared]]
    columns = np.cumsum(~equals_prev[is_shared]) - 1

    intersection = np.zeros((len(counts), len(counts)))
    block_width = max(1, _MATRIX_CELLS // len(counts))
    boundaries = np.flatnonzero(np.diff(columns // block_width, prepend=-1, append=-1))
    for start, end in pairwise(boundaries):
        incidence = np.zeros(
            (len(counts), columns[end - 1] % block_width + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] % block_width] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, counts)
    return intersection / (counts[:, None] + counts - intersection)


def _distinct_shingles(
    shingles: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and occurrence count of each distinct shingle in each bag."""
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[counts_to_offsets(counts)[:-1]] = True
    first_indices = np.flatnonzero(is_first)
    return first_indices, np.diff(first_indices, append=len(shingles))

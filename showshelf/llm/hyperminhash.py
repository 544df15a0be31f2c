"""Shingle sets and their HyperMinHash sketches.

A sketch splits a set's hashes into buckets and stores each bucket's minimum as its number of
leading zeros plus the next few bits, like a 16-bit float (Yu and Weber, "HyperMinHash: MinHash in
LogLog space", 2017). Two such registers can be equal by chance, so the Jaccard estimate subtracts
the collisions expected between unrelated sets of the same sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from showshelf.llm import arrays
from showshelf.llm.texts import lowercase_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_FRACTION_BITS = 52
_EMPTY_REGISTER = 0


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    A text shorter than ``width`` words has one shingle, and a text without words has none.
    """
    words = lowercase_words(texts)
    tokens = words.hashes()
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
    hashes = tokens[starts]
    text_lengths = np.repeat(word_counts, shingle_counts)
    for step in range(1, width):
        next_tokens = np.where(
            step < text_lengths, tokens.take(starts + step, mode="clip"), 0
        )
        hashes = arrays.combine_hashes(hashes, next_tokens)
    offsets = arrays.sizes_to_offsets(shingle_counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first_occurrence = np.diff(hashes, prepend=np.uint64(0)) != 0
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return (
        hashes[is_first_occurrence],
        arrays.sizes_to_offsets(is_first_occurrence)[offsets],
    )


def compute_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of ``BUCKETS`` registers for each set returned by ``shingle_sets``."""
    slots = arrays.offsets_to_segment_ids(offsets) * BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    minima = np.flatnonzero(np.diff(slots, prepend=-1))
    fractions = (
        hashes[minima] << BUCKET_BITS >> (64 - _FRACTION_BITS) | 1
    ) / 2.0**_FRACTION_BITS
    mantissas, exponents = np.frexp(fractions)
    registers = np.full((len(offsets) - 1) * BUCKETS, _EMPTY_REGISTER, np.uint16)
    leading_zeros = -exponents
    next_bits = (2 * mantissas - 1) * (1 << MANTISSA_BITS)
    registers[slots[minima]] = (leading_zeros + 1) << MANTISSA_BITS | next_bits.astype(
        np.int32
    )
    return _densify(registers.reshape(-1, BUCKETS))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed random probe sequence.

    Two sets then match on any register with a probability equal to their Jaccard similarity,
    however small they are (Shrivastava, "Optimal densification", 2017).
    """
    sort_keys = arrays.mix64(np.arange(1, BUCKETS * BUCKETS + 1, dtype=np.uint64))
    probe_order = np.argsort(sort_keys.reshape(BUCKETS, BUCKETS))
    dense = registers.copy()
    rows, buckets = np.nonzero(
        (registers == _EMPTY_REGISTER) & registers.any(axis=1, keepdims=True)
    )
    for probe in probe_order.T:
        dense[rows, buckets] = copied = registers[rows, probe[buckets]]
        rows = rows[copied == _EMPTY_REGISTER]
        buckets = buckets[copied == _EMPTY_REGISTER]
    return dense


def collision_probability(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the probability that disjoint sets of these sizes have equal registers in a bucket.

    A bucket's minimum is approximately exponential, with the bucket's load as its rate. Two minima
    collide if they differ by less than the mantissa's resolution, which scales with their value.
    """
    left_load, right_load = (
        np.maximum(sizes / BUCKETS, 1) for sizes in (left_sizes, right_sizes)
    )
    resolution = 2.0**-MANTISSA_BITS / (2 * math.log(2))
    return resolution * left_load * right_load / (left_load + right_load) ** 2


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate collision-corrected Jaccard similarity for all ``left``/``right`` sketch pairs."""
    matches = np.array(
        [np.bitwise_count((right == row).view(np.uint64)).sum(1) for row in left]
    )
    collision_prob = collision_probability(left_sizes[:, None], right_sizes)
    return (matches / BUCKETS - collision_prob) / (1 - collision_prob)


def band_width(threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band, in registers, that meets ``max_miss_rate`` at the threshold."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        w for w in widths if (1 - threshold**w) ** (BUCKETS // w) <= max_miss_rate
    )
    return max(valid_widths, default=1)


def min_jaccard_estimate(threshold: float, max_miss_rate: float) -> float:
    """Return the estimate cutoff that rejects at most ``max_miss_rate`` of pairs at the threshold.

    Densification duplicates registers, so only half of the registers count as independent trials.
    """
    trials, cdf = BUCKETS // 2, 0.0
    for k in range(trials):
        cdf += math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        if cdf > max_miss_rate:
            break
    return k / trials

"""Utilities for splitting Arrow text arrays into smaller batches and into words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showshelf.llm.arrays import sizes_to_offsets, hash_spans, bytes_and_offsets

# Limit the text a task processes at once, since intermediate arrays are tens of times larger.
BATCH_BYTES = 2 << 20


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield one or more slices of about ``target_bytes`` each, without splitting any text."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    )


class Words:
    """The words in an array of texts, split on ASCII whitespace (space, and tab through CR).

    Word ``i`` is the ``sizes[i]`` bytes of ``data`` at offset ``starts[i]``. Text ``t`` contains
    words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive). A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = bytes_and_offsets(texts.fill_null(""))
        in_word = (self.data != 32) & (self.data - np.uint8(9) > 4)
        is_start, is_end = in_word.copy(), in_word.copy()
        is_start[1:] &= ~in_word[:-1]
        is_end[:-1] &= ~in_word[1:]
        boundaries = text_offsets[(text_offsets > 0) & (text_offsets < len(in_word))]
        is_start[boundaries], is_end[boundaries - 1] = (
            in_word[boundaries],
            in_word[boundaries - 1],
        )
        self.starts = np.flatnonzero(is_start)
        self.sizes = np.flatnonzero(is_end) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes)

    def strings(self, indices: np.ndarray) -> list[str]:
        """Decode the words at ``indices`` to strings."""
        buffer = self.data.tobytes()
        spans = zip(self.starts[indices].tolist(), self.sizes[indices].tolist())
        return [
            buffer[start : start + size].decode(errors="replace")
            for start, size in spans
        ]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted unique hashes, one word position per hash, and the inverse indices."""
        hashes, inverse = np.unique(self.hashes(), return_inverse=True)
        positions = np.empty(len(hashes), np.int64)
        positions[inverse] = np.arange(len(inverse))
        return hashes, positions, inverse


def lowercase_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return Words(pc.ascii_lower(texts))

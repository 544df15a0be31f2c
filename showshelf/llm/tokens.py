"""Document tokenization into pieces of token ids with a maximum length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from showshelf.llm import arrays
from showshelf.llm.texts import Words, iter_batch_slices

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)

# A worker clears its word cache once the token ids and index exceed this size.
_MEMORY_BYTES = 96 << 20
_WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_id: int,
    word_by_word: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split into pieces of up to ``max_length`` ids.

    Returns only ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``token_ids`` (little-endian uint32). A null or empty text produces one piece
    containing ``eos_id``; duplicate rows produce duplicate pieces.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. Set
    ``word_by_word`` if the tokenizer drops whitespace and never merges across it: each worker then
    caches the encoding of each distinct word, which gives the same ids several times faster.
    """
    # Reused workers retain broadcast values, so this dict also caches the encoder across tasks.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    encoder_cls = _CachingWordEncoder if word_by_word else _TextEncoder

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = tokenizer_broadcast.value
        encoder = cache.pop("encoder", None) or encoder_cls(
            Tokenizer.from_str(cache["definition"])
        )
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _split_into_pieces(
                    batch["doc_id"][batch_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
        cache["encoder"] = encoder

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = arrays.concat_ranges(0, piece_counts)
    piece_lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "token_ids": arrays.binary_array(
                ids, arrays.sizes_to_offsets(piece_lengths)
            ),
        }
    )


class _TextEncoder:
    """Encoder that tokenizes each text in a single call."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        ids_per_text = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(ids_per_text), "<u4")
        return ids, arrays.sizes_to_offsets(list(map(len, ids_per_text)))


class _CachingWordEncoder:
    """Encoder that caches token ids per word and tokenizes only cache misses."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._starts, self._sizes = np.zeros((2, 0), np.int32)
        self._ids = np.zeros(0, "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them."""
        if 2 * self._hashes.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        words = Words(texts)
        hashes, positions, inverse = words.distinct()
        is_miss = arrays.find_sorted(self._hashes, hashes) < 0
        self._learn(hashes[is_miss], words.strings(positions[is_miss]))
        cache_indices = np.searchsorted(self._hashes, hashes)
        sizes = self._sizes[cache_indices]
        local_ids = self._ids[arrays.concat_ranges(self._starts[cache_indices], sizes)]
        ids = local_ids[
            arrays.concat_ranges(
                arrays.sizes_to_offsets(sizes)[inverse], sizes[inverse]
            )
        ]
        return ids, arrays.sizes_to_offsets(sizes[inverse])[words.bounds]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, sizes = [], np.zeros(len(words), np.int32)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            word_indices = np.array(encoded.word_ids, np.int64)
            sizes[start : start + len(batch)] = np.bincount(
                word_indices, minlength=len(batch)
            )
        insert_indices = np.searchsorted(self._hashes, hashes)
        starts = len(self._ids) + arrays.sizes_to_offsets(sizes)[:-1]
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(self._starts, insert_indices, starts)
        self._sizes = np.insert(self._sizes, insert_indices, sizes)
        self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])

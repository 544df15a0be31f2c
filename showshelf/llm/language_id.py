"""Word-based language identification with backoff to character n-grams.

Implements Jauhiainen et al., "HeLI, a word-based backoff method for language identification"
(2016). A word seen in any training language is scored by its log relative frequency in each
language. Any other word is scored by the mean over its known character n-grams, using the longest
size that has a match. A language that lacks a known feature receives a fixed penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm import arrays
from showshelf.llm.frames import with_struct_fields
from showshelf.llm.sampling import sample_labelled_documents
from showshelf.llm.texts import Words, iter_batch_slices

UNDETERMINED = "und"

# Features are grouped by their size in characters; this sentinel size denotes whole words.
_WHOLE_WORD = 0

# A missing feature is scored as if it had this count in the language with the most training data.
_MISSING_COUNT = 0.1


@dataclass(frozen=True)
class FeatureTable:
    """Sparse log frequencies for features of one size, stored as gains over the penalty."""

    keys: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(
        self, keys: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean known-feature gain per word and language, and a mask of matched words."""
        feature_ids = arrays.find_sorted(self.keys, keys)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        sizes = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entries = arrays.concat_ranges(self.bounds[feature_ids], sizes)
        flat_indices = np.repeat(word_ids, sizes) * shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        known_counts = np.bincount(word_ids, minlength=shape[0])
        return sums / np.maximum(known_counts, 1)[:, None], known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """The training languages in alphabetical order, and one table per feature size."""

    languages: tuple[str, ...]
    tables: dict[int, FeatureTable]


def fit_language_id(
    docs: DataFrame,
    sample_rows: int = 20_000,
    sample_bytes: int = 12 << 20,
    max_ngram: int = 5,
) -> LanguageModel:
    """Count words, and character n-grams up to size ``max_ngram``, for each non-null ``lang``.

    The counts come from a sample of at most ``sample_rows`` texts and ``sample_bytes`` bytes,
    split evenly across languages. This also bounds the size of the model sent to the executors.
    """
    sizes = [_WHOLE_WORD, *range(max_ngram, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_batch_slices(texts):
                    yield from _count_features(texts[chunk], label, sizes)

    labels = docs.selectExpr("doc_id", "lang AS label")
    counts = (
        sample_labelled_documents(docs, labels, sample_rows, sample_bytes)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(count_features, "label string, size int, key bigint, count double")
        .groupBy("label", "size", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["label"].unique().sort()
    tables = {
        size: _table(counts.filter(pc.field("size") == size), languages)
        for size in sizes
    }
    return LanguageModel(tuple(languages.to_pylist()), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` in [0, 1], based only on the full text.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties are broken alphabetically. All rows are preserved and no shuffle is needed.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        chunk_size = (8 << 20) // max(len(model.languages), 4)
        return pa.concat_arrays(
            [
                _predict(texts[chunk], model)
                for chunk in iter_batch_slices(texts, chunk_size)
            ]
        )

    return with_struct_fields(docs, predict("text"))


def _extract_letter_runs(words: Words) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words' lowercase letter runs, their offsets, and each token's word id."""
    _, positions, word_ids = words.distinct()
    lowercased = pc.utf8_lower(pa.array(words.strings(positions), pa.string()))
    runs = pc.split_pattern_regex(lowercased, r"[^\p{L}\p{M}]+")
    non_empty = pc.binary_length(runs.values).to_numpy() > 0
    return (
        runs.values.filter(non_empty),
        arrays.sizes_to_offsets(non_empty)[runs.offsets],
        word_ids,
    )


def _features(runs: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and run index of each feature of the given size."""
    if size == _WHOLE_WORD:
        return arrays.hash_strings(runs), np.arange(len(runs))
    pad = " " if size > 1 else ""
    data, byte_offsets = arrays.bytes_and_offsets(
        pc.binary_join_element_wise(pad, runs, pad, "")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    run_offsets = np.searchsorted(char_offsets, byte_offsets)
    ngram_counts = np.maximum(np.diff(run_offsets) - size + 1, 0)
    start_chars = arrays.concat_ranges(run_offsets[:-1], ngram_counts)
    start_bytes = char_offsets[start_chars]
    keys = arrays.hash_spans(
        data, start_bytes, char_offsets[start_chars + size] - start_bytes
    )
    return keys, np.repeat(np.arange(len(runs)), ngram_counts)


def _count_features(
    texts: pa.Array, label: pa.Scalar, sizes: list[int]
) -> Iterator[pa.RecordBatch]:
    runs, run_offsets, word_ids = _extract_letter_runs(Words(texts))
    run_counts = np.bincount(word_ids)[arrays.offsets_to_segment_ids(run_offsets)]
    for size in sizes:
        keys, run_ids = _features(runs, size)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        yield pa.record_batch(
            {
                "label": pa.repeat(label, len(unique_keys)),
                "size": np.full(len(unique_keys), size, np.int32),
                "key": unique_keys.view(np.int64),
                "count": np.bincount(inverse, run_counts[run_ids]).astype(np.float64),
            }
        )


def _table(counts: pa.Table, languages: pa.Array) -> FeatureTable:
    all_keys = counts["key"].to_numpy().view(np.uint64)
    lang_ids = pc.index_in(counts["label"], languages).to_numpy()
    order = np.lexsort((lang_ids, all_keys))
    lang_ids = lang_ids[order]
    feature_counts = counts["count"].to_numpy()[order]
    keys, n_entries = np.unique(all_keys, return_counts=True)
    totals = np.bincount(lang_ids, feature_counts)
    penalty = np.log(_MISSING_COUNT / totals.max(initial=1))
    gains = (np.log(feature_counts / totals[lang_ids]) - penalty).astype(np.float32)
    return FeatureTable(
        keys, arrays.sizes_to_offsets(n_entries).astype(np.int32), lang_ids, gains
    )


def _score_letter_runs(runs: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return each run's gain per language, using the first table with a matching feature."""
    gains = np.zeros((len(runs), len(model.languages)))
    unscored = np.arange(len(runs))
    for size, table in model.tables.items():
        shape = (len(unscored), len(model.languages))
        gains[unscored], matched = table.mean_gains(
            *_features(runs.take(unscored), size), shape
        )
        unscored = unscored[~matched]
    return gains


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    lang_ids = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    if model.languages:
        words = Words(texts)
        runs, run_offsets, word_ids = _extract_letter_runs(words)
        word_gains = arrays.segment_sums(_score_letter_runs(runs, model), run_offsets)
        gains = arrays.segment_sums(word_gains[word_ids], words.bounds)
        # Words in a text are highly correlated, so divide by the square root of the word count.
        logits = gains / np.sqrt(np.maximum(np.diff(words.bounds), 1))[:, None]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        has_letters = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        lang_ids = np.where(has_letters, logits.argmax(axis=1), lang_ids)
        confidence = np.where(has_letters, 1 / odds.sum(axis=1), confidence)
    labels = pa.array([*model.languages, UNDETERMINED]).take(lang_ids)
    return pa.StructArray.from_arrays(
        [labels, pa.array(confidence)], ["lang_pred", "score"]
    )

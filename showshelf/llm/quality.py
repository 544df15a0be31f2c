"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on good texts and one on bad texts. A text compresses better with the
dictionary of its own class. The difference in compressed size per input byte is calibrated to a
probability by isotonic regression, fitted on held-out texts. Texts are compressed in frames of a
few kilobytes, so all parts of a long text are weighted equally.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm.sampling import sample_labelled_documents
from showshelf.llm.texts import iter_batch_slices

BAD, GOOD = 0, 1

# A distant match in a large dictionary needs about six bytes to outweigh the cost of its offset.
_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_DFAST,
    "min_match": 6,
    "window_log": 21,
    "hash_log": 18,
    "chain_log": 18,
    "search_log": 1,
}

# Keep frames small: their history displaces the dictionary, which is unreachable past the window.
_FRAME_BYTES = 2048

# The dictionary trainer stops early after a long run with no new content, which one repetitive text
# can cause. To avoid that, it is given deduplicated, shuffled chunks of this size.
_PIECE_BYTES = 1024
_MIN_PIECES = 16

_CALIBRATION_FOLDS = 4

# Smooth each score with this many bytes of average text, so that very short texts, which carry
# little signal, score close to the corpus mean.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionaries, the mean savings per byte, and the calibration knots."""

    dictionaries: tuple[bytes, ...]
    typical: float
    savings: Sequence[float]
    probabilities: Sequence[float]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
    dictionary_bytes: int = 512 << 10,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad; other rows are ignored).

    Dictionary training and calibration use a sample of at most ``sample_rows`` texts and
    ``sample_bytes`` bytes, split evenly between the classes. Calibration is weighted by the class
    priors over all labels. With no labels the model predicts 0.5; with only one class, it predicts
    the smoothed prior.
    """
    valid_labels = labels.filter(F.col("quality").isin(BAD, GOOD)).selectExpr(
        "doc_id", "quality AS label"
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    good_prior = (label_counts.get(GOOD, 0) + 1) / (sum(label_counts.values()) + 2)
    sample = (
        sample_labelled_documents(docs, valid_labels, sample_rows, sample_bytes)
        .toArrow()
        .to_pylist()
    )
    texts_by_class = [
        sorted(
            (row["text"].encode() for row in sample if row["label"] == label),
            key=zlib.crc32,
        )
        for label in (BAD, GOOD)
    ]
    if not all(texts_by_class):
        return QualityModel((b"", b""), 0.0, [0.0], [good_prior])

    bytes_saved, sizes, is_good = _held_out_savings(texts_by_class, dictionary_bytes)
    weights = np.where(
        is_good, good_prior / is_good.mean(), (1 - good_prior) / (1 - is_good.mean())
    )
    mean_savings = float(weights @ bytes_saved / (weights @ sizes))
    knots = _isotonic_knots(
        _smoothed_savings_per_byte(bytes_saved, sizes, mean_savings), is_good, weights
    )
    return QualityModel(
        _build_dictionaries(texts_by_class, dictionary_bytes), mean_savings, *knots
    )


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that each full text is good; null or empty texts score 0.

    Preserves all rows, requires no shuffle, and gives identical texts identical scores.
    """

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure_savings = _make_savings_scorer(model.dictionaries)

        def score_texts(texts: pa.Array) -> np.ndarray:
            bytes_saved, sizes = measure_savings(
                texts.fill_null("").cast(pa.binary()).to_pylist()
            )
            savings = _smoothed_savings_per_byte(bytes_saved, sizes, model.typical)
            return np.where(
                sizes, np.interp(savings, model.savings, model.probabilities), 0.0
            )

        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [score_texts(texts[chunk]) for chunk in iter_batch_slices(texts)]
                )
            )

    # Marked nondeterministic so the optimiser does not run the UDF for both a filter and the output.
    return docs.withColumn(output_col, predict_probability.asNondeterministic()("text"))


def _build_dictionaries(
    texts_by_class: Sequence[list[bytes]], max_bytes: int
) -> tuple[bytes, ...]:
    """Build one dictionary per class, equally sized so that neither has a compression advantage.

    Falls back to the raw text when there is too little data to train on.
    """
    class_contents = [b"".join(class_texts) for class_texts in texts_by_class]
    min_class_bytes = min(map(len, class_contents))
    if min_class_bytes < _MIN_PIECES * _PIECE_BYTES:
        return tuple(
            content[: min(max_bytes, min_class_bytes)] for content in class_contents
        )
    return tuple(
        _train_dictionary(content, min(max_bytes, min_class_bytes // 2))
        for content in class_contents
    )


def _train_dictionary(content: bytes, max_bytes: int) -> bytes:
    """Train a dictionary on ``content``, filling any remaining space with raw chunks."""
    unique_chunks = {
        content[start : start + _PIECE_BYTES]
        for start in range(0, len(content), _PIECE_BYTES)
    }
    chunks = sorted(sorted(unique_chunks), key=zlib.crc32)
    dictionary = b""
    if len(chunks) >= _MIN_PIECES:
        dictionary = zstandard.train_dictionary(
            max_bytes, chunks, k=256, d=8
        ).as_bytes()
    return b"".join([dictionary, *chunks])[:max_bytes]


def _make_compressor(dict_data: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(dict_data)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _make_savings_scorer(
    dictionaries: Sequence[bytes],
) -> Callable[[Sequence[bytes]], np.ndarray]:
    """Return a function that computes each text's bytes saved (good vs. bad dictionary) and size."""
    compress_bad, compress_good = (
        _make_compressor(dict_data).compress for dict_data in dictionaries
    )

    def count_bytes_saved(text: bytes) -> int:
        return sum(
            len(compress_bad(frame)) - len(compress_good(frame))
            for frame in _split_into_frames(text)
        )

    return lambda texts: np.array(
        [list(map(count_bytes_saved, texts)), list(map(len, texts))], float
    )


def _split_into_frames(text: bytes) -> Iterator[bytes]:
    """Split the text into the fewest near-equal frames of at most ``_FRAME_BYTES`` bytes."""
    num_frames = max(-(-len(text) // _FRAME_BYTES), 1)
    boundaries = (len(text) * i // num_frames for i in range(num_frames + 1))
    return (text[start:end] for start, end in pairwise(boundaries))


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, sizes: np.ndarray, mean_savings: float
) -> np.ndarray:
    return (bytes_saved + mean_savings * _PRIOR_BYTES) / (sizes + _PRIOR_BYTES)


def _held_out_savings(
    texts_by_class: Sequence[list[bytes]], dictionary_bytes: int
) -> np.ndarray:
    """Return the out-of-fold bytes saved, size and label of each text."""
    results = []
    for fold in range(_CALIBRATION_FOLDS):
        train_texts = [
            [
                text
                for i, text in enumerate(class_texts)
                if i % _CALIBRATION_FOLDS != fold
            ]
            for class_texts in texts_by_class
        ]
        measure_savings = _make_savings_scorer(
            _build_dictionaries(train_texts, dictionary_bytes)
        )
        for label, class_texts in enumerate(texts_by_class):
            bytes_saved, sizes = measure_savings(class_texts[fold::_CALIBRATION_FOLDS])
            results.append([bytes_saved, sizes, np.full(len(sizes), label)])
    return np.hstack(results)


def _isotonic_knots(
    savings: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Run the pool adjacent violators algorithm and return the block centres and probabilities.

    Probabilities are smoothed away from 0 and 1, which the curve reaches only at the most extreme
    possible savings, so that scores preserve the ranking by savings.
    """
    blocks: list[np.ndarray] = []
    for i in np.lexsort((-is_good, savings)):
        block = weights[i] * np.array([1, savings[i], is_good[i]])
        while blocks and blocks[-1][2] / blocks[-1][0] > block[2] / block[0]:
            block += blocks.pop()
        blocks.append(block)
    block_weights, savings_sums, probs = np.array(blocks).T
    smoothing = 1 / (len(savings) + 1)
    probs = (1 - smoothing) * probs / block_weights + smoothing * np.cumsum(
        block_weights
    ) / (block_weights.sum() + 1)
    return [-1.0, *savings_sums / block_weights, 1.0], [0.0, *probs, 1.0]

"""Text embeddings from a pretrained sentence encoder exported to ONNX."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from showshelf.operators.vectors import scatter_add_rows, to_list_array, normalize_rows


def encode_sentences(
    texts_df: DataFrame,
    model_file: str,
    tokenizer_file: str,
    window_size: int = 256,
    batch_size: int = 64,
) -> DataFrame:
    """Return ``anime_id`` and a mean-pooled, L2-normalized ``embedding`` for each ``feature_text``.

    ``model_file`` is an encoder whose first output has one vector per token, and
    ``tokenizer_file`` is its ``tokenizer.json``. Spark ships both to the executors, which must have
    ``onnxruntime`` and ``tokenizers`` installed. Texts longer than ``window_size`` tokens are
    encoded in multiple windows, so nothing is truncated.
    """
    for file in (model_file, tokenizer_file):
        texts_df.sparkSession.sparkContext.addFile(str(file))
    file_names = [PurePosixPath(file).name for file in (model_file, tokenizer_file)]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*map(SparkFiles.get, file_names), window_size, batch_size)
        for batch in batches:
            embeddings = encoder.encode(batch["feature_text"].fill_null("").to_pylist())
            yield pa.record_batch(
                {"anime_id": batch["anime_id"], "embedding": to_list_array(embeddings)}
            )

    input_df = texts_df.select("anime_id", "feature_text")
    return input_df.mapInArrow(
        encode_batches, "anime_id bigint, embedding array<float>"
    )


class _Encoder:
    """Single-threaded ONNX sentence encoder, loaded once per task."""

    def __init__(
        self, model_file: str, tokenizer_file: str, window_size: int, batch_size: int
    ):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._model = onnxruntime.InferenceSession(
            model_file, options, ["CPUExecutionProvider"]
        )
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.enable_truncation(window_size)
        self._batch_size = batch_size

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return one unit vector per text. Windows are batched by length to reduce padding."""
        windows = [
            (row, window.ids)
            for row, encoding in enumerate(map(self._tokenizer.encode, texts))
            for window in (encoding, *encoding.overflowing)
        ]
        windows.sort(key=lambda window: len(window[1]))
        row_indices, tokens = zip(*windows)
        starts = range(0, len(tokens), self._batch_size)
        window_sums = np.vstack(
            [
                self._token_sums(tokens[start : start + self._batch_size])
                for start in starts
            ]
        )
        text_sums = np.zeros((len(texts), window_sums.shape[1]))
        scatter_add_rows(text_sums, np.array(row_indices), window_sums)
        return normalize_rows(text_sums).astype(np.float32)

    def _token_sums(self, windows: tuple[list[int], ...]) -> np.ndarray:
        ids = np.zeros((len(windows), max(1, *map(len, windows))), dtype=np.int64)
        mask = np.zeros_like(ids)
        for row, tokens in enumerate(windows):
            ids[row, : len(tokens)], mask[row, : len(tokens)] = tokens, 1
        tensors = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {spec.name: tensors[spec.name] for spec in self._model.get_inputs()}
        return (self._model.run(None, inputs)[0] * mask[:, :, None]).sum(axis=1)

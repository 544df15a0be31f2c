"""Tests for the pretrained encoder integration, using a stub model that looks up one vector per token."""

from __future__ import annotations

import numpy as np
import pytest

from showshelf.queries.recommendations import (
    SENTENCE_MODEL_ENV_VAR,
    title_sentence_embeddings,
)
from tests.builders import write_input_tables
from tests.comparison import values

pytest.importorskip("onnxruntime")
tokenizers = pytest.importorskip("tokenizers")

VOCABULARY = ["unknown", "lantern", "harbour"]


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as protobuf. Integers must be below 128 and lengths below 16384."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            high, low = divmod(len(value), 128)
            encoded += bytes([field_number << 3 | 2, low | 128, high]) + value
    return encoded


def build_onnx_lookup_model(vectors: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single Gather node."""

    def encode_value_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    float32, int64 = 1, 7
    shape = ((1, size) for size in vectors.shape)
    graph = encode_protobuf(
        (
            1,
            encode_protobuf(
                (1, b"vectors"), (1, b"input_ids"), (2, b"tokens"), (4, b"Gather")
            ),
        ),
        (2, b"lookup"),
        (
            5,
            encode_protobuf(
                *shape,
                (2, float32),
                (8, b"vectors"),
                (9, vectors.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", int64)),
        (12, encode_value_info(b"tokens", float32)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def test_texts_are_pooled_into_unit_vectors_without_truncation(
    spark, monkeypatch, tmp_path
):
    vocabulary = {word: token_id for token_id, word in enumerate(VOCABULARY)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, "unknown"))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(
        build_onnx_lookup_model(np.eye(len(VOCABULARY)))
    )
    monkeypatch.setenv(SENTENCE_MODEL_ENV_VAR, str(tmp_path))

    synopses = ["lantern", "lantern " * 900 + "harbour " * 1200, None]
    titles = [
        {"anime_id": anime_id, "synopsis": text}
        for anime_id, text in enumerate(synopses)
    ]
    input_dir = write_input_tables(tmp_path / "inputs", {"raw_descriptions": titles})
    assert values(title_sentence_embeddings(spark, input_dir)) == [
        (0, [0, 1, 0]),
        (1, pytest.approx([0, 0.6, 0.8])),
        (2, [0, 0, 0]),
    ]


def test_missing_model_raises_without_fallback(spark, monkeypatch, sample_dir):
    monkeypatch.delenv(SENTENCE_MODEL_ENV_VAR, raising=False)
    with pytest.raises(FileNotFoundError, match=SENTENCE_MODEL_ENV_VAR):
        title_sentence_embeddings(spark, sample_dir)

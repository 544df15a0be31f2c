"""Pipeline steps and production settings for turning raw documents into packed training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.llm.mixing import sample_mixture, fit_mixture, keyword_topic, word_count
from showshelf.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path

MIN_QUALITY = 0.3
MIX_DIMENSIONS = ("source", "lang", "topic")
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_TOKENS = 2048


def with_mixture(docs: DataFrame) -> DataFrame:
    """Add ``topic``, ``n_tokens``, the sampling ``probability`` and the ``selected`` flag."""
    text = F.col("text")
    annotated = docs.withColumns(
        {"topic": keyword_topic(text), "n_tokens": word_count(text)}
    )
    return sample_mixture(annotated, fit_mixture(annotated, MIX_DIMENSIONS, "n_tokens"))


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most ``SEQUENCE_TOKENS`` token ids."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(
        docs, path, SEQUENCE_TOKENS, EOS_TOKEN_ID, word_by_word=True
    )

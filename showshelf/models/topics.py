"""Dense text embeddings trained on the catalogue using latent semantic analysis (LSA).

A text's TF-IDF weights are projected onto the top singular vectors of the catalogue's
document-term matrix. These are computed by randomised subspace iteration (Halko, Martinsson and
Tropp, "Finding structure with randomness", 2011): each iteration is one scan in which every task
computes a partial product for its partition, so only a fixed-size sum is shuffled. Terms are hashed
into a fixed number of buckets, which bounds the model size without dropping any terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.vectors import (
    PARTIAL_MATRIX_SCHEMA,
    encode_partial_matrix,
    sum_partial_matrices,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from showshelf.plans.terms import tokenize_texts, compute_idf
from showshelf.runtime import cached
from showshelf.sources.warehouse import Warehouse

_SEED = 1

# Bounds the size of the broadcast model: 32 MB at 64 dimensions.
_TERM_BUCKETS = 1 << 16

# A small batch uses only a fraction of the vocabulary, which keeps its dense matrix narrow.
_TEXT_BATCH_SIZE = 32


class TopicModel(NamedTuple):
    """An LSA model with an ``idf`` weight and a row of ``loadings`` per term bucket in use."""

    vocabulary: pa.Array
    idf: np.ndarray
    loadings: np.ndarray

    def save(self, warehouse: Warehouse) -> None:
        """Overwrite the ``topic_model`` table with one row per term bucket."""
        columns = {
            "term": self.vocabulary,
            "idf": self.idf,
            "loadings": to_list_array(self.loadings),
        }
        model_df = warehouse.spark.createDataFrame(pa.table(columns))
        warehouse.table("topic_model").replace(model_df.coalesce(1))

    @classmethod
    def load(cls, warehouse: Warehouse) -> TopicModel:
        """Load the most recently saved model."""
        table = warehouse.read("topic_model").toArrow()
        loadings = to_matrix(table["loadings"])
        return cls(table["term"].combine_chunks(), table["idf"].to_numpy(), loadings)


def _hash_terms(terms_df: DataFrame) -> DataFrame:
    buckets = F.transform("terms", lambda term: F.pmod(F.xxhash64(term), _TERM_BUCKETS))
    return terms_df.withColumn("terms", buckets)


def _iter_tfidf_batches(
    term_lists: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text batch's vocabulary indices and L2-normalised TF-IDF rows for those terms."""
    term_indices = (
        pc.index_in(term_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    )
    text_indices = np.repeat(
        np.arange(len(term_lists)), term_lists.value_lengths().fill_null(0).to_numpy()
    )
    term_indices, text_indices = (
        term_indices[term_indices >= 0],
        text_indices[term_indices >= 0],
    )
    for start in range(0, len(term_lists), _TEXT_BATCH_SIZE):
        batch_size = min(_TEXT_BATCH_SIZE, len(term_lists) - start)
        batch_slice = slice(*np.searchsorted(text_indices, [start, start + batch_size]))
        batch_terms, columns = np.unique(term_indices[batch_slice], return_inverse=True)
        flat_indices = (text_indices[batch_slice] - start) * len(batch_terms) + columns
        counts = np.bincount(
            flat_indices, minlength=batch_size * len(batch_terms)
        ).reshape(batch_size, len(batch_terms))
        yield batch_terms, normalize_rows(counts * idf[batch_terms])


def fit_topic_model(
    terms_df: DataFrame, dimensions: int = 64, num_iterations: int = 3
) -> TopicModel:
    """Fit an LSA model on the ``terms`` of all titles."""
    terms_df = _hash_terms(terms_df)
    idf_table = compute_idf(terms_df).toArrow().sort_by("term")
    if not idf_table.num_rows:
        return TopicModel(pa.array([0]), np.zeros(1), np.zeros((1, 1)))
    shape = (idf_table.num_rows, min(dimensions, idf_table.num_rows))
    initial_loadings = np.random.default_rng(_SEED).standard_normal(shape)
    model = TopicModel(
        idf_table["term"].combine_chunks(),
        idf_table["idf"].to_numpy(),
        initial_loadings,
    )
    for _ in range(num_iterations):
        model = model._replace(loadings=_orthonormalize(_gram_product(terms_df, model)))
    return model


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return the nearest matrix with orthonormal columns, dropping near-zero singular values."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    significant = eigenvalues > 1e-12 * eigenvalues.max()
    return (
        matrix
        @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant]))
        @ eigenvectors[:, significant].T
    )


def _gram_product(terms_df: DataFrame, model: TopicModel) -> np.ndarray:
    """Compute ``W.T @ W @ L`` for the TF-IDF matrix ``W`` of all titles and the loadings ``L``."""
    broadcast_model = terms_df.sparkSession.sparkContext.broadcast(tuple(model))

    def compute_partial_product(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, loadings = broadcast_model.value
        product = np.zeros(loadings.shape)
        for batch in batches:
            for term_indices, weights in _iter_tfidf_batches(
                batch["terms"], vocabulary, idf
            ):
                product[term_indices] += weights.T @ (weights @ loadings[term_indices])
        yield encode_partial_matrix(product)

    partial_products = terms_df.select("terms").mapInArrow(
        compute_partial_product, PARTIAL_MATRIX_SCHEMA
    )
    return sum_partial_matrices(partial_products, model.loadings.shape)


def embed(terms_df: DataFrame, model: TopicModel) -> DataFrame:
    """Return ``anime_id`` and a unit ``embedding`` per row, or all zeros if no term is known."""
    broadcast_model = terms_df.sparkSession.sparkContext.broadcast(tuple(model))

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, idf, loadings = broadcast_model.value
        for batch in batches:
            tfidf_batches = _iter_tfidf_batches(batch["terms"], vocabulary, idf)
            vectors = normalize_rows(
                np.vstack(
                    [
                        weights @ loadings[term_indices]
                        for term_indices, weights in tfidf_batches
                    ]
                )
            )
            embeddings = to_list_array(vectors.astype(np.float32))
            yield pa.record_batch(
                {"anime_id": batch["anime_id"], "embedding": embeddings}
            )

    return _hash_terms(terms_df).mapInArrow(
        embed_partition, "anime_id bigint, embedding array<float>"
    )


def build_text_vectors(warehouse: Warehouse, texts: DataFrame) -> DataFrame:
    """Fit and save the model, then overwrite and return the ``text_vectors`` table."""
    table = warehouse.table("text_vectors")
    with cached(tokenize_texts(texts)) as terms_df:
        model = fit_topic_model(terms_df)
        model.save(warehouse)
        return table.rows_of(table.replace(embed(terms_df, model)))

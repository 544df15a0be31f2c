"""Tokenization and TF-IDF weighting of the feature text used for recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import terms
from showshelf.functions.titles import feature_text
from showshelf.operators.joins import join_lookup


def build_feature_texts(descriptions: DataFrame) -> DataFrame:
    """Return ``anime_id`` and ``feature_text`` for every title."""
    return descriptions.select("anime_id", feature_text().alias("feature_text"))


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Tokenize each title's feature text into ``terms``, preserving order and duplicates."""
    return texts.select("anime_id", terms("feature_text").alias("terms"))


def compute_idf(tokenized: DataFrame) -> DataFrame:
    """Compute each term's document frequency (``titles``) and smoothed IDF."""
    num_documents = tokenized.selectExpr("count(*)").scalar()
    return (
        tokenized.selectExpr("explode(array_distinct(terms)) AS term")
        .groupBy("term")
        .agg(F.expr("count(*) AS titles"))
        .withColumn("idf", F.ln((num_documents + 1) / (F.col("titles") + 1)))
    )


def compute_tfidf(texts: DataFrame) -> DataFrame:
    """Compute each title's L2-normalised TF-IDF vector, as one row per distinct term.

    Repartitioning by title before tokenizing shuffles far less data than the exploded terms
    would. Both the term counts and the vector norms reuse that partitioning.
    """
    term_counts = (
        texts.repartition("anime_id")
        .select("anime_id", F.explode(terms("feature_text")).alias("term"))
        .groupBy("anime_id", "term")
        .agg(F.expr("count(*) AS term_count"))
    )
    l2_norm = "sqrt(sum(raw * raw) OVER (PARTITION BY anime_id))"
    return (
        join_lookup(term_counts, compute_idf(tokenize_texts(texts)), ["term"])
        .selectExpr("anime_id", "term", "term_count", "term_count * idf AS raw")
        .selectExpr(
            "* EXCEPT (raw)", f"coalesce(try_divide(raw, {l2_norm}), 0) AS weight"
        )
    )

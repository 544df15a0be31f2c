"""Recommendation queries and their supporting features and models."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from showshelf.jobs.recommend import (
    RecommendationStore,
    embed_titles,
    publish_recommendations,
)
from showshelf.models import features
from showshelf.models.clusters import cluster_titles
from showshelf.models.genres import train_and_predict_genres
from showshelf.models.scores import train_and_predict_scores
from showshelf.models.topics import build_text_vectors
from showshelf.operators.cell_index import approximate_neighbours
from showshelf.plans import casts, recommendations, terms
from showshelf.plans.catalogue import assign_series_groups
from showshelf.queries.common import read, get_staging
from showshelf.runtime import materialize
from showshelf.sources.warehouse import Warehouse

# Environment variable pointing to a directory with a pretrained model.onnx and tokenizer.json.
SENTENCE_MODEL_ENV_VAR = "SHOWSHELF_SENTENCE_MODEL"


def series_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group seasons, films and specials by a series key derived from their base name.

    Recommendations use this key to exclude a title's own sequels.
    """
    return assign_series_groups(get_staging(spark, data_dir).descriptions)


def feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's feature text for recommendations.

    Genres and themes are repeated three times so that a long synopsis does not outweigh them.
    """
    return terms.build_feature_texts(get_staging(spark, data_dir).descriptions)


def title_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sparse, L2-normalized TF-IDF vector for each title, with one row per term."""
    return terms.compute_tfidf(feature_text(spark, data_dir))


def title_text_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text model on the catalogue and return a dense vector for each title."""
    return build_text_vectors(Warehouse.scratch(spark), feature_text(spark, data_dir))


def title_sentence_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each title's text using the pretrained model at SHOWSHELF_SENTENCE_MODEL."""
    if not (model_dir := os.environ.get(SENTENCE_MODEL_ENV_VAR)):
        raise FileNotFoundError(
            f"set {SENTENCE_MODEL_ENV_VAR} to the folder of a sentence model"
        )
    return embed_titles(
        Warehouse.scratch(spark), get_staging(spark, data_dir).descriptions, model_dir
    )


def title_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each title's score, audience, length and genres as numeric features.

    Scaling parameters and genre indices are saved so that new titles are encoded consistently.
    """
    warehouse = Warehouse.scratch(spark)
    measures = materialize(features.title_measures(get_staging(spark, data_dir)))
    features.fit_encoding(warehouse, measures)
    return features.encode(warehouse, measures)


def _read_titles_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return get_staging(spark, data_dir).descriptions, read(
        spark, data_dir, "title_vectors"
    )


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each title's six nearest neighbours by cosine similarity.

    Candidates must have the same media type and belong to another series. The search is exact, so
    its cost is quadratic in the number of titles per media type.
    """
    similar = recommendations.similar_titles(*_read_titles_and_vectors(spark, data_dir))
    return publish_recommendations(Warehouse.scratch(spark), similar)


def similar_titles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish six similar titles per title using an approximate nearest neighbour index.

    Recall is about 95% against the exact search. The reported similarity scores are exact.
    """
    descriptions, vectors = _read_titles_and_vectors(spark, data_dir)
    similar = recommendations.similar_titles(
        descriptions, vectors, search=approximate_neighbours
    )
    return publish_recommendations(Warehouse.scratch(spark), similar)


def requested_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact recommendations for tracked titles only, with a reason when there are none.

    Cost scales with catalogue size times request count, so a few titles are served in one scan.
    """
    requested = read(spark, data_dir, "tracked_titles")
    descriptions, vectors = _read_titles_and_vectors(spark, data_dir)
    return recommendations.get_requested_recommendations(
        requested, descriptions, vectors
    )


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the exact recommendations, then refresh them incrementally from vector updates.

    Only titles whose own vector or recommended titles have changed are fully recomputed. Returns
    all recommendations with their previous ranks.
    """
    descriptions, vectors = _read_titles_and_vectors(spark, data_dir)
    initial_store = RecommendationStore.build(
        Warehouse.scratch(spark), descriptions, vectors
    )
    refreshed_store = initial_store.refresh(
        descriptions, read(spark, data_dir, "vector_updates")
    )
    return refreshed_store.compared_with(initial_store)


def similar_titles_family_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend six similar titles per title, restricting candidates to those rated G or PG."""
    return recommendations.find_family_safe_titles(
        *_read_titles_and_vectors(spark, data_dir)
    )


def similar_titles_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish six similar titles per title from descriptions alone, without precomputed vectors.

    The text model is trained on the catalogue and saved with its output vectors. The search always
    uses the approximate index, regardless of catalogue size.
    """
    warehouse = Warehouse.scratch(spark)
    descriptions = get_staging(spark, data_dir).descriptions
    vectors = build_text_vectors(warehouse, terms.build_feature_texts(descriptions))
    similar = recommendations.similar_titles(
        descriptions, vectors, search=approximate_neighbours
    )
    return publish_recommendations(warehouse, similar)


def recommendation_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored exact recommendations with the label, poster and score shown on cards."""
    descriptions = get_staging(spark, data_dir).descriptions
    return recommendations.build_recommendation_cards(
        similar_titles(spark, data_dir), descriptions
    )


def shared_character_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each title's sequels and spin-offs: the top six by shared characters."""
    return casts.find_titles_sharing_characters(get_staging(spark, data_dir).characters)


def franchise_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into franchises using connected components of the shared-character graph.

    Each franchise is identified by its lowest title id.
    """
    staging = get_staging(spark, data_dir)
    return casts.assign_franchises(staging.characters, staging.descriptions)


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into 16 clusters by content similarity and store the centroids."""
    return cluster_titles(
        Warehouse.scratch(spark), read(spark, data_dir, "title_vectors")
    )


def score_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict community scores from metadata and audience for all titles, including unscored ones.

    Every fifth title is held out, and the holdout error is stored with the predictions.
    """
    staging = get_staging(spark, data_dir)
    return train_and_predict_scores(
        Warehouse.scratch(spark), staging.descriptions, staging.statistics
    )


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from each synopsis so that filters can match untagged titles.

    Every fifth title is held out, and the holdout accuracy is stored with the predictions.
    """
    return train_and_predict_genres(
        Warehouse.scratch(spark), get_staging(spark, data_dir).descriptions
    )

"""Tests for fitted models and approximate queries, using holdout accuracy and error bounds on sample data."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from showshelf.models import features, genres, scores, topics
from showshelf.models.clusters import cluster_titles
from showshelf.plans.staging import Staging
from showshelf.plans.terms import build_feature_texts, tokenize_texts
from showshelf.queries import analytics, recommendations
from showshelf.queries.statements import statement
from showshelf.sources.inputs import Inputs
from tests.builders import build_staging
from tests.comparison import assert_same_rows, run_sql, sorted_rows, values


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Staging(Inputs(spark, sample_dir).read)


def query_sample_titles(sample_dir, columns, clauses=""):
    """Query the staged sample titles, whose tags and studios are list columns, and return sorted rows."""
    titles_sql = statement("staged_titles")
    return sorted_rows(
        run_sql(sample_dir, f"SELECT {columns} FROM ({titles_sql}) titles {clauses}")
    )


def test_score_model_beats_mean_baseline_without_leakage(sample, warehouse):
    predictions_df = scores.train_and_predict_scores(
        warehouse, sample.descriptions, sample.statistics
    )
    predictions_pdf = predictions_df.toPandas()
    train, test = (
        predictions_pdf[predictions_pdf.split == split] for split in ("train", "test")
    )
    rmse = np.sqrt(((test.predicted_score - test.actual_score) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((train.actual_score.mean() - test.actual_score) ** 2).mean()
    )
    assert rmse <= 0.9 * baseline_rmse
    assert predictions_pdf.predicted_score.between(1, 10).all()
    metrics = warehouse.commits("score_predictions").latest()
    assert [metrics["test_rmse"], metrics["constant_rmse"]] == pytest.approx(
        [rmse, baseline_rmse]
    )

    features_df = scores.build_score_features(sample.descriptions, sample.statistics)
    assert_same_rows(
        scores.predict_scores(scores.load_score_model(warehouse), features_df),
        predictions_df,
    )

    relabelled_df = sample.descriptions.withColumn(
        "score", F.expr("if(anime_id % 5 = 0, 1, score)")
    )
    retrained_df = scores.train_and_predict_scores(
        warehouse, relabelled_df.repartition(3), sample.statistics
    )
    prediction_columns = ("anime_id", "predicted_score")
    assert values(retrained_df, *prediction_columns) == values(
        predictions_df, *prediction_columns
    )


def test_genre_model_beats_most_frequent_baseline(sample, warehouse):
    predictions_df = genres.train_and_predict_genres(warehouse, sample.descriptions)
    labelled_rows = values(
        sample.descriptions.where("genres IS NOT NULL"), "anime_id", "genres"
    )
    labels = {anime_id: set(text.split(", ")) for anime_id, text in labelled_rows}
    predictions_by_split = defaultdict(dict)
    for anime_id, split, genre in values(predictions_df):
        predictions_by_split[split][anime_id] = genre

    counts = Counter(
        genre
        for anime_id in predictions_by_split["train"]
        for genre in labels[anime_id]
    )
    top_genre = counts.most_common(1)[0][0]
    accuracy = np.mean(
        [
            genre in labels[anime_id]
            for anime_id, genre in predictions_by_split["test"].items()
        ]
    )
    assert (
        accuracy
        >= np.mean(
            [top_genre in labels[anime_id] for anime_id in predictions_by_split["test"]]
        )
        + 0.15
    )
    metrics = warehouse.commits("genre_predictions").latest()
    assert metrics["test_accuracy"] == pytest.approx(accuracy)

    reloaded_df = genres.predict_genres(
        warehouse, genres.build_genre_features(sample.descriptions)
    )
    assert_same_rows(reloaded_df.select(predictions_df.columns), predictions_df)


def test_genre_model_supports_hundreds_of_classes(spark, warehouse):
    titles = [
        {
            "anime_id": 5 * n + split_offset,
            "synopsis": f"a tale of word{n}",
            "genres": f"Genre {n}",
        }
        for n in range(300)
        for split_offset in (0, 1)
    ]
    genres.train_and_predict_genres(
        warehouse, build_staging(spark, descriptions=titles).descriptions
    )
    assert warehouse.commits("genre_predictions").latest()["test_accuracy"] == 1


def test_rare_feature_affects_predicted_score(spark, warehouse):
    titles = [
        {"anime_id": n, "studios": f"S{n % 97}", "score": 5.0} for n in range(1000)
    ]
    titles += [
        {"anime_id": n, "studios": "Tiny", "score": 9.0} for n in (1000, 1001, 1002)
    ]
    staging = build_staging(spark, descriptions=titles)
    predictions_df = scores.train_and_predict_scores(
        warehouse, staging.descriptions, staging.statistics
    )
    assert predictions_df.where("anime_id = 1000").first().predicted_score > 5.2


def test_titles_sharing_only_a_rare_term_are_neighbours(spark, warehouse):
    common_texts = [
        " ".join(f"w{(20 * n + k) % 5000}" for k in range(60)) for n in range(250)
    ]
    synopses = ["zzrare", "zzrare zzother", *common_texts]
    titles = [{"anime_id": n, "synopsis": text} for n, text in enumerate(synopses)]
    texts_df = build_feature_texts(
        build_staging(spark, descriptions=titles).descriptions
    )
    query_vector, *other_vectors = (
        vector for _, vector in values(topics.build_text_vectors(warehouse, texts_df))
    )
    similarities = np.array(other_vectors) @ query_vector
    assert similarities.argmax() == 0
    assert similarities[0] > 0.5


def test_clusters_are_compact_converged_and_deterministic(spark, sample_dir, warehouse):
    vectors_df = Inputs(spark, sample_dir).read("title_vectors")
    clustered_df = cluster_titles(warehouse, vectors_df)
    ids, cluster_ids, sizes, distances = map(np.array, zip(*values(clustered_df)))
    embeddings = {
        anime_id: vector for anime_id, vector in values(vectors_df) if any(vector)
    }
    assert ids.tolist() == sorted(embeddings)

    points = np.array(list(embeddings.values()))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(16)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(ids)), cluster_ids]
    )
    assert (sizes == np.bincount(cluster_ids)[cluster_ids]).all()
    assert (centroid_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (distances**2).sum() <= 0.8 * ((points - points.mean(axis=0)) ** 2).sum()

    stored_centroids = values(warehouse.read("cluster_centres"), "cluster_id", "centre")
    assert np.array([centroid for _, centroid in stored_centroids]) == pytest.approx(
        centroids
    )
    assert_same_rows(cluster_titles(warehouse, vectors_df.repartition(5)), clustered_df)


def test_text_recommendations_share_tags(spark, sample_dir):
    tag_rows = query_sample_titles(sample_dir, "anime_id, genre_list || theme_list")
    tags = {anime_id: set(names) - {""} for anime_id, names in tag_rows}
    similar_rows = values(recommendations.similar_titles_from_text(spark, sample_dir))
    shares_tag = [
        bool(tags[anime_id] & tags[similar_id])
        for anime_id, _, similar_id, _ in similar_rows
        if tags[anime_id]
    ]
    assert np.mean(shares_tag) >= 0.75
    assert all(-1 <= similarity <= 1 for *_, similarity in similar_rows)


def test_text_vectors_are_reproducible_after_reload_and_refit(sample, warehouse):
    def to_matrix(vectors_df):
        return np.array([vector for _, vector in values(vectors_df)])

    texts_df = build_feature_texts(sample.descriptions)
    vectors = to_matrix(topics.build_text_vectors(warehouse, texts_df))
    reloaded_df = topics.embed(
        tokenize_texts(texts_df), topics.TopicModel.load(warehouse)
    )
    assert np.allclose(to_matrix(reloaded_df), vectors, atol=1e-7)
    refitted_df = topics.build_text_vectors(warehouse, texts_df.repartition(3))
    assert np.allclose(to_matrix(refitted_df), vectors, atol=1e-7)


def test_fitted_encoding_applies_to_unseen_titles(spark, warehouse):
    def build_measures(*titles):
        records = [
            dict(zip(("anime_id", "score", "genres"), title)) for title in titles
        ]
        return features.title_measures(build_staging(spark, descriptions=records))

    features.fit_encoding(
        warehouse, build_measures((1, 6.0, "Drama"), (2, 8.0, "action, Action"))
    )
    encoded_df = features.encode(
        warehouse, build_measures((3, 9.0, "action, New, Action"), (4, None, ""))
    )
    assert values(encoded_df) == [
        (3, 2.0, 0.0, 0.0, False, [0, 2]),
        (4, 0.0, 0.0, 0.0, True, []),
    ]


def test_approx_quantiles_are_within_one_percent_rank_error(spark, sample_dir):
    groups = query_sample_titles(
        sample_dir,
        "anime_type, filler, list(e.score)",
        "JOIN raw_episodes e USING (anime_id) WHERE e.score > 0 GROUP BY ALL",
    )
    scores_by_group = {
        (anime_type, filler): np.array(group_scores)
        for anime_type, filler, group_scores in groups
    }
    approx_rows = values(analytics.episode_score_quantiles(spark, sample_dir))
    assert {row[:2]: row[2] for row in approx_rows} == {
        key: len(scores_by_group[key]) for key in scores_by_group
    }
    for anime_type, filler, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in scores_by_group[anime_type, filler]
            assert (scores_by_group[anime_type, filler] < estimate).sum() <= (
                quantile + 0.01
            ) * count + 1
            assert (scores_by_group[anime_type, filler] <= estimate).sum() >= (
                quantile - 0.01
            ) * count - 1


def test_approx_distinct_character_counts_are_within_five_percent(spark, sample_dir):
    exact_rows = query_sample_titles(
        sample_dir,
        "studio, count(*), count(DISTINCT character_id)",
        """JOIN raw_characters USING (anime_id), unnest(studio_names || [NULL]) named(studio)
           WHERE character_id IS NOT NULL GROUP BY ALL""",
    )
    approx_rows = values(analytics.distinct_characters_approx(spark, sample_dir))
    assert {row[0]: row[1:] for row in approx_rows} == {
        studio: (row_count, pytest.approx(distinct_count, rel=0.05))
        for studio, row_count, distinct_count in exact_rows
    }


def test_studio_influence_satisfies_pagerank_equation(spark, sample_dir):
    adjacency = defaultdict(dict)
    for a, b, weight, *_ in sorted_rows(
        run_sql(sample_dir, statement("studio_collaborations"))
    ):
        adjacency[a][b] = adjacency[b][a] = weight
    ranks = values(analytics.studio_network_rank(spark, sample_dir))
    assert {row[0]: row[1] for row in ranks} == {
        studio: len(adjacency[studio]) for studio in adjacency
    }
    outflow = {
        studio: rank / sum(adjacency[studio].values()) for studio, _, rank in ranks
    }
    for studio, _, influence in ranks:
        inflow = sum(
            outflow[neighbour] * weight
            for neighbour, weight in adjacency[studio].items()
        )
        assert influence == pytest.approx(0.15 / len(ranks) + 0.85 * inflow, abs=1e-8)

"""Naive Bayes classifier that predicts a genre from the words in a synopsis.

The model is stored as a table with one row per word and genre, so neither is limited in number.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import named, terms
from showshelf.functions.titles import listed
from showshelf.models.training import split
from showshelf.operators.joins import join_lookup
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

_SMOOTHING = 0.1

# Sum logarithms as fixed-point integers so that summation order cannot change a prediction.
_MILLION = 1_000_000


def build_genre_features(descriptions: DataFrame) -> DataFrame:
    """Return the distinct ``words``, all ``genres`` and ``split`` of each title with a synopsis."""
    titles_df = descriptions.filter("synopsis != ''").select(
        "anime_id",
        F.array_distinct(terms("synopsis")).alias("words"),
        named(listed("genres")).alias("genres"),
    )
    return titles_df.withColumn("split", split("size(genres) > 0", "untagged"))


def fit_genre_model(warehouse: Warehouse, train_df: DataFrame) -> None:
    """Fit and save ``genre_model``. A title contributes one training example per genre."""
    examples_df = train_df.withColumn("genre", F.explode("genres"))
    word_counts_df = (
        examples_df.withColumn("word", F.explode("words"))
        .groupBy("genre", "word")
        .count()
    )
    genre_totals_df = examples_df.groupBy("genre").agg(
        F.expr("count(*) AS titles"), F.expr("sum(size(words)) AS words")
    )

    def write_model(folder: str) -> dict:
        model = Warehouse(warehouse.spark, folder)
        model.table("uses").replace(word_counts_df)
        metrics = {"commonest": "min(struct(-titles, genre)).genre"}
        return {
            "commonest": model.table("genres").replace(
                genre_totals_df, measures=metrics
            )["commonest"],
            "vocabulary": model.read("uses").select("word").distinct().count(),
        }

    warehouse.commits("genre_model").add(write_model)


def predict_genres(warehouse: Warehouse, features_df: DataFrame) -> DataFrame:
    """Add ``predicted_genre`` to the output of ``build_genre_features`` using the saved model.

    Predicts the most likely genre among those that share a word with the title, falling back to
    the most frequent training genre.
    """
    commit = warehouse.commits("genre_model").latest()
    model = Warehouse(warehouse.spark, commit.folder)
    word_weights_df = model.read("uses").selectExpr(
        "word", "genre", f"bigint(log1p(count / {_SMOOTHING}D) * {_MILLION}) AS gain"
    )
    words_df = features_df.selectExpr(
        "anime_id", "size(words) AS length", "explode(words) AS word"
    )
    candidates_df = (
        join_lookup(words_df, word_weights_df, ["word"], "inner")
        .groupBy("anime_id", "length", "genre")
        .agg(F.expr(f"sum(gain) / {_MILLION} AS gain"))
    )
    log_posterior_sql = (
        f"ln(titles) + gain - length * ln(words + {_SMOOTHING * commit['vocabulary']}D)"
    )
    predictions_df = (
        join_lookup(candidates_df, model.read("genres"), ["genre"])
        .groupBy("anime_id")
        .agg(
            F.expr(
                f"min(struct(-({log_posterior_sql}), genre)).genre AS predicted_genre"
            )
        )
    )
    prediction = F.coalesce("predicted_genre", F.lit(commit["commonest"]))
    return features_df.join(predictions_df, "anime_id", "left").withColumn(
        "predicted_genre", prediction
    )


def train_and_predict_genres(
    warehouse: Warehouse, descriptions: DataFrame
) -> DataFrame:
    """Fit and save ``genre_model`` on the training split; predict for all titles with a synopsis.

    The ``genre_predictions`` table commit records the model's ``test_accuracy`` and the
    ``constant_accuracy`` of a baseline that always predicts the most frequent training genre.
    """
    features_df = build_genre_features(descriptions)
    fit_genre_model(warehouse, features_df.filter("split = 'train'"))
    baseline_genre = F.lit(warehouse.commits("genre_model").latest()["commonest"]).cast(
        "string"
    )
    predictions_df = predict_genres(warehouse, features_df).select(
        "anime_id",
        "split",
        "predicted_genre",
        F.expr("array_contains(genres, predicted_genre) AS is_right"),
        F.array_contains("genres", baseline_genre).alias("is_commonest"),
    )
    metrics = {
        name: f"avg(if(split = 'test', int({correct_col}), NULL))"
        for name, correct_col in (
            ("test_accuracy", "is_right"),
            ("constant_accuracy", "is_commonest"),
        )
    }
    table = warehouse.table("genre_predictions")
    commit = table.replace(predictions_df, measures=metrics)
    _log.info(
        "genre accuracy %s against %s",
        commit["test_accuracy"],
        commit["constant_accuracy"],
    )
    return table.rows_of(commit).select("anime_id", "split", "predicted_genre")

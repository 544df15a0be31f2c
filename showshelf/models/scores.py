"""Ridge regression that predicts a title's community score from its metadata and audience size."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import named
from showshelf.functions.titles import listed, studio_names
from showshelf.models.training import split
from showshelf.plans.marts import with_audience
from showshelf.runtime import cached
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

LOWEST_SCORE, HIGHEST_SCORE = 1, 10

# Hash categorical features into this many buckets to keep the model small for any catalogue.
_NUM_HASH_FEATURES = 1024

# L2 penalty as a pseudo-count: coefficients shrink as if this many extra titles showed no effect.
_REGULARIZATION_PSEUDO_COUNT = 4

_AUDIENCE_FEATURES = {
    "log_users": "log1p(greatest(total_users, 0))",
    "log_users_squared": "pow(log1p(greatest(total_users, 0)), 2)",
    "users_unknown": "if(total_users > 0, 0D, 1D)",
}


def build_score_features(descriptions: DataFrame, statistics: DataFrame) -> DataFrame:
    """Return each title's ``split``, ``actual_score`` label and model features."""
    categorical_features = {
        **{
            name: F.array_compact(F.array(name))
            for name in ("anime_type", "source", "rating")
        },
        **{name: named(listed(name)) for name in ("genres", "themes", "demographics")},
        "studios": studio_names(),
    }
    prefixed_values_sql = " || ".join(
        f"transform({name}, value -> '{name}=' || value)"
        for name in categorical_features
    )
    return (
        with_audience(descriptions, statistics)
        .withColumns(
            {**categorical_features, "split": split("score IS NOT NULL", "unscored")}
        )
        .selectExpr(
            "anime_id",
            "split",
            "score AS actual_score",
            f"{prefixed_values_sql} AS traits",
            *(
                f"{feature_sql} AS {name}"
                for name, feature_sql in _AUDIENCE_FEATURES.items()
            ),
        )
    )


def _fit_pipeline(
    train_df: DataFrame, row_count: int, mean_score: float
) -> PipelineModel:
    if not row_count:
        baseline_sql = f"SELECT *, double({mean_score}) AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=baseline_sql)])
    stages = [
        HashingTF(
            inputCol="traits", outputCol="trait_flags", numFeatures=_NUM_HASH_FEATURES
        ),
        VectorAssembler(
            inputCols=["trait_flags", *_AUDIENCE_FEATURES], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual_score",
            solver="normal",
            regParam=_REGULARIZATION_PSEUDO_COUNT / row_count,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def load_score_model(warehouse: Warehouse) -> PipelineModel:
    """Load the latest model saved by ``train_and_predict_scores``."""
    return PipelineModel.load(warehouse.commits("score_model").latest().folder)


def predict_scores(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Return ``predicted_score``, clamped to the valid range, for ``build_score_features`` rows."""
    clamped_sql = (
        f"least({HIGHEST_SCORE}, greatest({LOWEST_SCORE}, round(prediction, 4)))"
    )
    return model.transform(features_df).selectExpr(
        "anime_id", "split", "actual_score", f"{clamped_sql} AS predicted_score"
    )


def train_and_predict_scores(
    warehouse: Warehouse, descriptions: DataFrame, statistics: DataFrame
) -> DataFrame:
    """Fit and save ``score_model`` on the training split; write and return ``score_predictions``.

    The table commit records the model's ``test_rmse`` and the ``constant_rmse`` of a baseline that
    always predicts the training mean.
    """
    table = warehouse.table("score_predictions")
    with cached(build_score_features(descriptions, statistics)) as features_df:
        train_df = features_df.filter("split = 'train'")
        midpoint = (LOWEST_SCORE + HIGHEST_SCORE) / 2
        row_count, mean_score = train_df.selectExpr(
            "count(*)", f"nvl(avg(actual_score), {midpoint}D)"
        ).first()
        model = _fit_pipeline(train_df, row_count, mean_score)
        warehouse.commits("score_model").add(model.save)
        metrics = {
            name: f"sqrt(avg(if(split = 'test', pow(actual_score - {prediction_sql}, 2), NULL)))"
            for name, prediction_sql in (
                ("test_rmse", "predicted_score"),
                ("constant_rmse", f"({mean_score}D)"),
            )
        }
        commit = table.replace(predict_scores(model, features_df), measures=metrics)
    _log.info("score error %s against %s", commit["test_rmse"], commit["constant_rmse"])
    return table.rows_of(commit)

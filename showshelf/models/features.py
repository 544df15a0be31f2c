"""Numeric title features, with a persisted encoding that can be applied to new titles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.functions.text import named
from showshelf.functions.titles import leading_genres
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import number_rows
from showshelf.plans.marts import count_episodes, with_audience
from showshelf.plans.staging import Staging
from showshelf.sources.warehouse import Warehouse

_MEASURES = ("score", "users", "episodes")


def title_measures(staging: Staging) -> DataFrame:
    """Return each title's score, log-transformed user and episode counts, and leading genres."""
    titles_df = with_audience(staging.descriptions, staging.statistics)
    return titles_df.join(count_episodes(staging.episodes), "anime_id", "left").select(
        "anime_id",
        "score",
        F.expr("if(total_users >= 0, log1p(total_users), NULL) AS users"),
        F.expr("log1p(coalesce(total_episodes, 0)) AS episodes"),
        named(leading_genres()).alias("genres"),
    )


def fit_encoding(warehouse: Warehouse, measures_df: DataFrame) -> None:
    """Fit and save ``title_encoding``: per-measure mean and standard deviation, and genre indices."""
    stats_df = measures_df.selectExpr(
        *(f"avg({name}) AS {name}_mean" for name in _MEASURES),
        *(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL) AS {name}_deviation"
            for name in _MEASURES
        ),
    )
    genres_df = measures_df.selectExpr("explode(genres) AS genre").distinct()
    genre_index_df = number_rows(genres_df, [], ["genre"]).selectExpr(
        "genre", "int(position - 1) AS number"
    )

    def write_encoding(folder: str) -> None:
        encoding = Warehouse(warehouse.spark, folder)
        encoding.table("scales").replace(stats_df)
        encoding.table("genres").replace(genre_index_df)

    warehouse.commits("title_encoding").add(write_encoding)


def encode(warehouse: Warehouse, measures_df: DataFrame) -> DataFrame:
    """Convert measures to z-scores and genres to indices using the saved encoding.

    Null or constant measures are encoded as 0, and unseen genres are dropped.
    """
    encoding = Warehouse(
        warehouse.spark, warehouse.commits("title_encoding").latest().folder
    )
    stats = encoding.read("scales").first()
    z_scores = (
        F.zeroifnull(
            (F.col(name) - stats[f"{name}_mean"]) / stats[f"{name}_deviation"]
        ).alias(f"{name}_z")
        for name in _MEASURES
    )
    exploded_df = measures_df.select(
        "anime_id",
        *z_scores,
        F.expr("score IS NULL AS score_missing"),
        F.explode_outer("genres").alias("genre"),
    )
    return (
        join_lookup(exploded_df, encoding.read("genres"), ["genre"])
        .groupBy(*exploded_df.columns[:-1])
        .agg(F.expr("sort_array(collect_list(number)) AS genre_indexes"))
    )

"""Tests for staging views, marts, partition layout and data quality checks."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from showshelf.jobs.checks import DataQualityError
from showshelf.jobs.marts import build_and_check, build_table
from showshelf.jobs.staging import publish_staging
from showshelf.plans import marts
from tests.builders import build_staging
from tests.comparison import get_physical_plan, values


def episode(anime_id, episode_id, score, title=None, filler=None):
    fields = {
        "episode_id": episode_id,
        "score": score,
        "title": title,
        "filler": filler,
    }
    return {"anime_id": anime_id, **fields}


def aired(anime_id, year, genres="Action"):
    start = f"{year}-06-01T00:00:00+00:00" if year else None
    return {"anime_id": anime_id, "airing_start": start, "genres": genres}


def test_episode_summary_with_ties_nulls_and_zero_scores(spark):
    episodes = [
        *(
            episode(1, 5, 9.0, "a", True),
            episode(1, 4, 9.0, "z", False),
            episode(1, 1, 0.0),
        ),
        *(episode(2, None, None, "a"), episode(2, 8, None), episode(2, 8, None, "b")),
    ]
    assert values(
        marts.episode_summary(build_staging(spark, episodes=episodes).episodes)
    ) == [
        (1, 3, 3, 6.0, 1, 33.3, 9.0, 4, "z"),
        (2, 3, 0, None, 0, 0.0, None, 8, "b"),
    ]


@pytest.mark.parametrize(("empty_as_null", "first"), [(False, ""), (True, None)])
def test_first_three_genres_are_split_into_columns(spark, empty_as_null, first):
    genres = ["", None, "A", "A, B,C, D, E"]
    staging = build_staging(
        spark, descriptions=[aired(n, None, text) for n, text in enumerate(genres)]
    )
    summary_df = marts.episode_summary(staging.episodes)
    base_df = marts.build_anime_base(
        staging.descriptions, staging.statistics, summary_df, empty_as_null
    )
    assert values(
        base_df, "anime_id", "genre_1", "genre_2", "genre_3", "total_episodes"
    ) == [
        (0, first, None, None, None),
        (1, None, None, None, None),
        (2, "A", None, None, None),
        (3, "A", "B,C", "D", None),
    ]


def test_publish_staging_creates_views_and_reports_invalid_timestamps(spark, warehouse):
    staging = build_staging(
        spark, descriptions=[{"anime_id": 1, "airing_end": "soon", "popularity": 3}]
    )
    with pytest.raises(DataQualityError, match="1 invalid airing times"):
        publish_staging(warehouse, staging, strict=True)
    assert values(publish_staging(warehouse, staging)) == [(1, "airing_end", "soon")]
    assert values(spark.table("stg_descriptions"), "popularity_rank", "airing_end") == [
        (3, None)
    ]
    assert "is_filler" in spark.table("stg_episodes").columns


def test_anime_mart_is_partitioned_by_year_and_sorted_by_genre(spark, warehouse):
    build_table(
        warehouse, "mart_anime", build_staging(spark, descriptions=[aired(1, 1980)])
    )
    years = (2009, 2010, None)
    genres = ("Drama", "Action", "Sports", "Comedy")
    titles = [aired(i, years[i % 3], genres[i % 4]) for i in range(120)]
    commit = build_table(
        warehouse, "mart_anime", build_staging(spark, descriptions=titles)
    )

    mart_df = warehouse.read("mart_anime")
    assert values(mart_df.groupBy("airing_year").count()) == [
        (2009, 40),
        (2010, 40),
        (None, 40),
    ]
    for file in Path(commit.folder).glob("rows/airing_year=*/*.parquet"):
        stored_genres = pq.read_table(file, partitioning=None)["genre_1"].to_pylist()
        assert stored_genres == sorted(stored_genres)

    filtered_df = mart_df.filter("airing_year = 2010 AND genre_1 = 'Action'")
    assert "PartitionFilters: [isnotnull(airing_year" in get_physical_plan(filtered_df)
    assert "EqualTo(genre_1,Action)" in get_physical_plan(filtered_df)

    # Corrupt another year's files to verify that partition pruning skips them.
    for file in Path(commit.folder).glob("rows/airing_year=2009/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    assert marts.filter_by_year_and_genre(mart_df, 2010, 2019, "Action").count() == 10


def test_failed_checks_are_recorded_without_dropping_rows(spark, warehouse):
    staging = build_staging(spark, episodes=[episode(1, 1, None, filler=False)])
    with pytest.raises(DataQualityError, match="mart_episodes.anime_title not_null: 1"):
        build_and_check(warehouse, staging, "mart_episodes", strict=True)
    failed_checks_df = warehouse.read("checks/mart_episodes").filter("NOT passed")
    assert values(failed_checks_df, "column_name", "check_name") == [
        ("anime_title", "not_null")
    ]
    assert build_and_check(warehouse, staging, "mart_episodes").count() == 1


def test_stale_episode_summary_is_not_reused(spark, warehouse):
    def make_staging(episode_count):
        return build_staging(
            spark,
            descriptions=[aired(1, 1980)],
            episodes=[episode(1, 1, 7.0)] * episode_count,
        )

    build_and_check(warehouse, make_staging(1), "int_episode_agg")
    mart_df = build_and_check(
        warehouse, make_staging(3), "int_anime_base", "mart_anime"
    )
    assert values(mart_df, "total_episodes") == [(3,)]

"""Data skew tests: a very long series must be spread across tasks, however its rows are joined."""

from __future__ import annotations

import pytest

from showshelf.plans import catalogue, episodes, facets, marts, pages
from showshelf.plans.payloads import build_landing_records
from showshelf.plans.staging import stage
from tests.builders import build_staging, table
from tests.comparison import max_partition_rows
from tests.traffic import measure_shuffle_bytes

LENGTH = 20_000

pytestmark = pytest.mark.usefixtures("as_if_skewed")


@pytest.fixture
def numbers(spark):
    """Sequential IDs from 1, all with ``anime_id`` 1. The key is computed to prevent constant folding."""
    return spark.range(1, LENGTH + 1, numPartitions=8).selectExpr(
        "id", "id div id AS anime_id"
    )


@pytest.fixture
def series(numbers):
    fields = (
        "md5(string(id)) AS title",
        "(id % 999 + 1) / 100 AS score",
        "false AS filler",
    )
    return stage(
        "episodes", numbers.selectExpr("anime_id", "id AS episode_id", *fields)
    )


@pytest.fixture
def staged(spark):
    return build_staging(
        spark, descriptions=[{"anime_id": 1, "title": "Endless", "anime_type": "TV"}]
    )


@pytest.mark.parametrize(
    "plan",
    [
        lambda staged, df: marts.build_episode_mart(df, staged.descriptions),
        lambda staged, df: pages.build_episode_timeline(staged.descriptions, df),
        lambda staged, df: episodes.episode_standing(df, staged.descriptions),
        lambda staged, df: catalogue.lookup_titles(
            staged.descriptions, staged.descriptions, staged.characters, df
        ),
    ],
    ids=["mart", "timeline", "standing", "lookup"],
)
def test_episode_plans_spread_hot_key_across_partitions(staged, series, plan):
    assert max_partition_rows(plan(staged, series)) < LENGTH / 2


def test_timeline_shuffles_episodes_once(spark, staged, series):
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: series.repartition("episode_id")
    )
    timeline_bytes = measure_shuffle_bytes(
        spark, lambda: pages.build_episode_timeline(staged.descriptions, series)
    )
    assert timeline_bytes < 1.5 * baseline_bytes


def test_join_on_upsert_key_spreads_hot_key_across_partitions(
    staged, series, warehouse
):
    episodes_table = warehouse.table("episodes")
    episodes_table.replace(series)
    episodes_table.upsert(series.limit(1).replace(1, 2, "anime_id"), ["anime_id"])
    assert (
        max_partition_rows(
            marts.build_episode_mart(episodes_table.read(), staged.descriptions)
        )
        < LENGTH
    )


def test_landing_spreads_episode_pages_across_partitions(staged, numbers):
    responses = numbers.selectExpr(
        "id AS response_id",
        "anime_id",
        "'episodes' AS entity",
        "int(id) AS page",
        "200 AS http_status",
        "to_json(struct(array(struct(id)) AS data)) AS body",
    )
    records = build_landing_records(
        "episodes", responses, staged.descriptions.select("anime_id")
    )
    assert records.count() == LENGTH
    assert max_partition_rows(records) < LENGTH / 2


def test_empty_filter_state_spreads_matches_across_partitions(
    spark, numbers, monkeypatch
):
    titles = numbers.selectExpr(
        *(f"id AS {name}" for name in ("anime_id", "popularity_rank")),
        *(
            f"string(id) AS {name}"
            for name in ("studios", "themes", "genres", "anime_type")
        ),
    )
    monkeypatch.setattr(facets, "number_rows", lambda matches, *_: matches)
    matches = facets.filter_titles(
        titles, table(spark, "filter_states", [{"state_id": 1}])
    )
    assert matches.count() == LENGTH
    assert max_partition_rows(matches) < LENGTH / 2

"""Tests for snapshot overwrites, fallback reads when the warehouse is unavailable, and drift reports."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from showshelf.jobs.dashboard import Publication, publish_from_snapshot
from showshelf.jobs.marts import MARTS, build_table, derive_table
from showshelf.jobs.snapshot import (
    Snapshot,
    describe_snapshot,
    export_snapshot,
    read_titles,
    report_drift,
)
from showshelf.plans.mart_reads import Request
from showshelf.sources.warehouse import Warehouse
from tests.builders import build_staging, table
from tests.comparison import assert_same_rows, values
from tests.faults import stopped_while_writing


def aired(anime_id, year, **fields):
    return {
        "anime_id": anime_id,
        "airing_start": f"{year}-06-01T00:00:00+00:00",
        **fields,
    }


@pytest.fixture
def snapshot(spark, tmp_path):
    return Snapshot(spark, tmp_path / "snapshot")


def export_from_staging(snapshot, staging):
    return export_snapshot(lambda name: derive_table(name, staging), snapshot)


def test_export_overwrites_previous_snapshot_as_plain_parquet(spark, snapshot):
    old_staging = build_staging(
        spark, descriptions=[aired(1, 1980)], characters=[{"anime_id": 1}]
    )
    new_staging = build_staging(
        spark, descriptions=[aired(2, 2010)], episodes=[{"anime_id": 3}] * 2
    )
    export_from_staging(snapshot, old_staging)
    assert export_from_staging(snapshot, new_staging) == {
        "mart_anime": 1,
        "mart_episodes": 2,
        "mart_characters": 0,
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        snapshot.replace(
            "mart_anime", spark.range(4).selectExpr("1 / (id - 3) AS share")
        )

    assert values(describe_snapshot(snapshot)) == [
        ("mart_anime", 1, 1, 1),
        ("mart_characters", 0, 0, 0),
        ("mart_episodes", 2, 1, 2),
    ]
    exported_table = pq.read_table(f"{snapshot.root}/mart_anime")
    assert_same_rows(exported_table, derive_table("mart_anime", new_staging))


def test_reads_fall_back_to_snapshot_and_drift_is_reported(spark, warehouse, snapshot):
    requests = [Request(1, first_year=2000), Request(2, 2010, 2010, "Drama")]
    with pytest.raises(FileNotFoundError, match="neither"):
        read_titles(warehouse, snapshot, requests)

    old_titles = [aired(1, 2010, genres="Drama", rating="g"), aired(2, 2005)]
    export_from_staging(
        snapshot,
        build_staging(spark, descriptions=old_titles, episodes=[{"anime_id": 1}] * 2),
    )
    result_df = read_titles(Warehouse(spark, "nowhere://store"), snapshot, requests)
    assert values(
        result_df, "backend", "request_id", "anime_id", "position", "episode_rows"
    ) == [
        ("snapshot", 1, 1, 1, 2),
        ("snapshot", 1, 2, 2, 0),
        ("snapshot", 2, 1, 1, 2),
    ]

    new_titles = [aired(1, 2010, rating="G"), aired(3, 1990)]
    for name in MARTS:
        build_table(
            warehouse,
            name,
            build_staging(spark, descriptions=new_titles, episodes=[{"anime_id": 1}]),
        )
    assert values(report_drift(snapshot, warehouse, warehouse)) == [
        ("mart_anime", 1, "changed", 1, 1, ["genre_1", "rating", "total_episodes"]),
        ("mart_anime", 2, "removed", 0, 1, []),
        ("mart_anime", 3, "added", 1, 0, []),
        ("mart_episodes", 1, "changed", 0, 1, []),
    ]
    assert warehouse.commits("mart_drift").latest()["mart_episodes_changed"] == 1

    # Corrupt an unrequested year's files to verify that partition pruning skips them.
    for file in Path(warehouse.path("mart_anime")).glob(
        "*/rows/airing_year=1990/*.parquet"
    ):
        file.write_bytes(bytes(file.stat().st_size))
    result_df = read_titles(warehouse, snapshot, requests)
    assert values(result_df, "backend", "request_id", "anime_id") == [
        ("warehouse", 1, 1)
    ]


def test_pages_and_cards_are_published_atomically_from_snapshot(
    spark, warehouse, snapshot
):
    series_fields = {"anime_type": "TV", "status": "Finished Airing"}
    titles = [
        aired(1, 2010, title="Alpha", title_english="", score=8.25, **series_fields),
        aired(2, 2011, title="Beta", title_english="Bee", **series_fields),
    ]
    episodes = [{"anime_id": 1, "score": score} for score in (0.0, 7.0, 7.01)]
    statistics = [{"anime_id": 1, "completed": 1, "dropped": 15}]
    export_from_staging(
        snapshot,
        build_staging(
            spark, descriptions=titles, episodes=episodes, statistics=statistics
        ),
    )
    vectors_df = table(
        spark, "title_vectors", [{"anime_id": n, "embedding": [1]} for n in (1, 2)]
    )
    publish_from_snapshot(warehouse, snapshot, vectors_df)
    with stopped_while_writing("cards"):
        publish_from_snapshot(warehouse, snapshot, vectors_df.limit(1))

    display_columns = (
        "anime_id",
        "completion_text",
        "average_text",
        "card_labels",
        "card_scores",
    )
    assert values(Publication(warehouse).whole_pages(), *display_columns) == [
        (1, "6.2%", "Avg: 7.01", ["Bee"], [""]),
        (2, None, None, ["Alpha"], ["⭐ 8.2"]),
    ]

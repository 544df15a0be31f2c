"""Tests for loading landed files into warehouse tables. The malformed documents are synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest

from showshelf.jobs import housekeeping, incremental
from showshelf.jobs.checks import DataQualityError
from showshelf.jobs.evolve import evolve_columns, load_evolving
from showshelf.jobs.load import load_entity
from showshelf.jobs.marts import build_table
from showshelf.plans.staging import Staging
from tests.builders import NOON, make_landed_file, build_staging, table
from tests.comparison import assert_same_rows, values
from tests.faults import stopped_while_writing


def files(spark, entity, documents):
    records = [
        make_landed_file(entity, anime_id, document)
        for anime_id, document in documents.items()
    ]
    return table(spark, "landed_files", records)


def make_episodes_payload(*episode_ids):
    return {"episodes": [{"episode_id": episode_id} for episode_id in episode_ids]}


def test_load_overwrites_table_and_quarantines_malformed_files(spark, warehouse):
    load_entity(
        warehouse, "episodes", files(spark, "episodes", {9: make_episodes_payload(1)})
    )
    truncated_json = '{"episodes": [{"episode_id": 1}, {"epis'
    documents = {
        1: make_episodes_payload(1, 1, None),
        2: truncated_json,
        3: "",
        4: make_episodes_payload(),
        5: {},
    }

    with pytest.raises(DataQualityError, match="2 malformed episodes files"):
        load_entity(
            warehouse, "episodes", files(spark, "episodes", documents), strict=True
        )
    assert values(warehouse.read("raw_episodes"), "anime_id") == [(9,)]

    assert (
        load_entity(warehouse, "episodes", files(spark, "episodes", documents))["rows"]
        == 3
    )
    loaded_rows = values(warehouse.read("raw_episodes"), "anime_id", "episode_id")
    assert loaded_rows == [(1, 1), (1, 1), (1, None)]
    assert values(warehouse.read("quarantine/episodes"), "path", "content") == [
        ("episodes/anime_2.json", truncated_json),
        ("episodes/anime_3.json", ""),
    ]


def test_schema_evolution_only_widens_types_and_avoids_name_collisions():
    declared_types = {
        "rank": "bigint",
        "score": "double",
        "airing": "boolean",
        "title": "string",
    }
    observed_types = {
        "rank": {"number"},
        "score": {"integer"},
        "airing": {"integer"},
        "Title": {"null"},
    }
    assert [
        tuple(column) for column in evolve_columns(declared_types, observed_types)
    ] == [
        ("rank", "rank", "double", "widened"),
        ("score", "score", "double", "declared"),
        ("airing", "airing", "string", "widened"),
        ("title", "title", "string", "declared"),
        ("title_", "Title", "string", "added"),
    ]


def test_new_fields_become_columns(spark, warehouse):
    descriptions = {
        1: {"rank": 1.5, "Run time": 24, "x": [1]},
        2: {"rank": 2, "x": "a"},
        3: "{",
    }
    episodes = {1: {"episodes": [{"episode_id": 1, "recap": True}, {"episode_id": 2}]}}
    landed_files = files(spark, "descriptions", descriptions).union(
        files(spark, "episodes", episodes)
    )
    schema_drift = load_evolving(warehouse, landed_files).filter(
        "change_type != 'declared'"
    )
    assert values(schema_drift) == [
        ("raw_descriptions", "rank", "rank", "double", "widened", 2, 0, 2),
        ("raw_descriptions", "run_time", "Run time", "bigint", "added", 1, 0, 2),
        ("raw_descriptions", "x", "x", "string", "added", 2, 0, 2),
        ("raw_episodes", "recap", "recap", "boolean", "added", 1, 0, 2),
    ]
    loaded_rows = values(
        warehouse.read("raw_descriptions"), "anime_id", "rank", "run_time", "x"
    )
    assert loaded_rows == [(1, 1.5, 24, "[1]"), (2, 2.0, None, "a")]
    assert values(warehouse.read("raw_episodes"), "episode_id", "recap") == [
        (1, True),
        (2, None),
    ]


def test_top_level_fields_propagate_to_exploded_rows_without_spurious_columns(
    spark, warehouse
):
    descriptions = {1: {"licensors": [{"name": "x"}]}}
    episodes = {
        1: {"revision": 3, "title": "Series", **make_episodes_payload(1, 2)},
        2: make_episodes_payload(1),
    }
    landed_files = files(spark, "descriptions", descriptions).union(
        files(spark, "episodes", episodes)
    )
    added_columns = load_evolving(warehouse, landed_files).filter(
        "change_type != 'declared'"
    )
    assert values(added_columns, "column_name") == [
        ("licensors",),
        ("revision",),
        ("title_",),
    ]
    assert values(
        warehouse.read("raw_episodes"), "anime_id", "title", "title_", "revision"
    ) == [
        *[(1, None, "Series", 3)] * 2,
        (2, None, None, None),
    ]


def test_mart_builds_after_type_widening_and_reports_uncastable_values(
    spark, warehouse
):
    load_evolving(
        warehouse, files(spark, "descriptions", {1: {"rank": "n/a"}, 2: {"rank": 7}})
    )
    build_table(warehouse, "mart_anime", Staging(warehouse.read))
    assert values(warehouse.read("mart_anime"), "anime_id", "rank") == [
        (1, None),
        (2, 7),
    ]
    assert values(warehouse.read("unreadable_values")) == [
        ("raw_descriptions", 1, "rank", "n/a")
    ]


def test_fields_beyond_column_limit_overflow_into_map(spark, warehouse):
    extra_fields = {f"user{n}": n for n in range(3000)}
    documents = {1: {"total": 1, "zone": "a", **extra_fields}, 2: {"zone": "b"}}
    load_evolving(warehouse, files(spark, "statistics", documents), new_columns=1)
    raw_statistics = warehouse.read("raw_statistics")
    assert values(raw_statistics, "anime_id", "total", "zone", "other_fields") == [
        (1, 1, "a", {key: str(value) for key, value in extra_fields.items()}),
        (2, None, "b", {}),
    ]


def test_quarantine_distinguishes_type_errors_from_syntax_errors(spark, warehouse):
    injection_payloads = ['{"title":"a"}],"x":[1', '{"title":"b"}],"closed":true} junk']
    injection_payloads += ['{}]},"lists":{"":[{}']
    documents = {
        1: {"anime_id": "1"},
        2: {"rank": 3.5},
        **dict(enumerate(injection_payloads, 3)),
    }
    load_entity(warehouse, "descriptions", files(spark, "descriptions", documents))
    assert values(warehouse.read("raw_descriptions"), "anime_id") == [(1,)]
    errors = values(warehouse.read("quarantine/descriptions"), "anime_id", "fault")
    assert errors == [(2, "type"), (3, "syntax"), (4, "syntax"), (5, "syntax")]


def test_merge_is_atomic_and_writes_only_changed_rows(spark, warehouse):
    existing_rows = [
        {"anime_id": anime_id, "title": "A", "rank": 1} for anime_id in (1, 2, 3)
    ]
    target = warehouse.table("raw_descriptions")
    target.replace(table(spark, "raw_descriptions", existing_rows))
    documents = {
        1: {"title": "A", "rank": 1},
        2: {"title": "A"},
        3: '{"tit',
        4: {"title": "B"},
    }
    incoming = files(spark, "descriptions", documents)

    with stopped_while_writing("raw_descriptions"):
        incremental.merge_descriptions(warehouse, incoming)
    assert_same_rows(target.read(), table(spark, "raw_descriptions", existing_rows))

    merged = incremental.merge_descriptions(warehouse, incoming)
    assert values(merged, "anime_id", "title", "rank", "change_type") == [
        (1, "A", 1, "unchanged"),
        (2, "A", None, "updated"),
        (3, "A", 1, "kept"),
        (4, "B", None, "inserted"),
    ]
    assert target.commits.latest()["rows"] == 2

    incremental.merge_descriptions(warehouse, incoming)
    assert target.commits.latest()["rows"] == 0
    assert warehouse.commits("description_changes").latest()["unchanged"] == 3


def test_refresh_replaces_all_episodes_of_updated_titles(spark, warehouse):
    existing_rows = [
        {"anime_id": anime_id, "episode_id": episode_id}
        for anime_id in (1, 2, 3)
        for episode_id in (1, 2)
    ]
    staging = build_staging(
        spark, episodes=existing_rows, descriptions=[{"anime_id": 1, "title": "A"}]
    )
    build_table(warehouse, "mart_episodes", staging)
    incoming = files(
        spark,
        "episodes",
        {1: make_episodes_payload(7, 7), 2: make_episodes_payload(), 3: "{"},
    )

    def refresh():
        mart = incremental.refresh_episode_mart(
            warehouse, incoming, staging.descriptions
        )
        return values(mart, "anime_id", "anime_title", "episode_id", "refreshed")

    with stopped_while_writing("mart_episodes"):
        refresh()
    assert (
        values(warehouse.read("mart_episodes"), "episode_id") == [(1,)] * 3 + [(2,)] * 3
    )

    expected = [
        (1, "A", 7, True),
        (1, "A", 7, True),
        (3, None, 1, False),
        (3, None, 2, False),
    ]
    assert refresh() == refresh() == expected
    assert values(warehouse.read("episode_refreshes")) == [(2, 2, 2), (2, 4, 2)]


def test_archive_deduplicates_files_by_path(spark, warehouse):
    unchanged_files = [
        make_landed_file("episodes", 1, ""),
        make_landed_file("statistics", 1, "{Ō"),
    ]
    first_batch = table(
        spark, "landed_files", [*unchanged_files, make_landed_file("episodes", 2, "{}")]
    )
    updated_file = make_landed_file(
        "episodes", 2, make_episodes_payload(1), NOON + timedelta(days=95)
    )
    second_batch = table(spark, "landed_files", [*unchanged_files, updated_file])

    housekeeping.compact_landing_zone(warehouse, first_batch)
    with stopped_while_writing("landed_archive"):
        housekeeping.compact_landing_zone(warehouse, second_batch)
    archive = housekeeping.compact_landing_zone(warehouse, second_batch)
    assert_same_rows(archive.drop("landed_month"), second_batch)
    assert warehouse.commits("landed_archive").latest()["rows"] == 1


def test_file_expires_at_exactly_ninety_days(spark, warehouse):
    cutoff = NOON - timedelta(days=90)
    landed_files = [
        make_landed_file("descriptions", 2, "{}"),
        make_landed_file("descriptions", 1, "{}", cutoff),
        make_landed_file("statistics", 1, "", cutoff + timedelta(microseconds=1)),
    ]
    tracked = table(spark, "tracked_titles", [{"anime_id": 1}] * 2)
    backlog = housekeeping.write_backlog(
        warehouse, tracked, table(spark, "landed_files", landed_files)
    )
    assert values(backlog) == [
        ("characters", 1, "missing", None),
        ("descriptions", 1, "expired", 90),
        ("episodes", 1, "missing", None),
    ]

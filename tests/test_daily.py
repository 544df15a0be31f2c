"""Tests for interrupting, resuming and rerunning the daily job."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from showshelf.jobs import load
from showshelf.jobs.checks import DataQualityError
from showshelf.jobs.daily import LAYERS, DailyRun, UnfinishedInputError
from tests.builders import (
    NOON,
    make_character_entry,
    make_description_payload,
    make_landed_file,
    make_api_response,
    table,
)
from tests.comparison import values
from tests.faults import stopped_while_writing


@pytest.fixture
def daily(spark, warehouse):
    """Factory for runs over three titles: one landed, one new and one with a synthetic truncated file."""
    tracked = [{"anime_id": anime_id, "title": "listed"} for anime_id in (1, 2, 3)]
    old_payload = {"title": "Old"}
    new_payload = make_description_payload(title="New")
    existing_files = [
        make_landed_file("descriptions", 1, old_payload),
        make_landed_file("descriptions", 3, "{"),
    ]
    responses = [
        *(
            make_api_response(anime_id, "descriptions", anime_id, new_payload)
            for anime_id in (1, 2, 3)
        ),
        make_api_response(4, "statistics", 2, {"data": {"total": 50}}),
        make_api_response(
            5,
            "characters",
            1,
            {"data": [make_character_entry(7), make_character_entry(8)]},
        ),
        make_api_response(6, "episodes", 2, {"data": [{"id": 1}]}),
        make_api_response(7, "episodes", 2, {"data": [{"id": 2}]}, page=2),
    ]
    inputs = {
        "tracked_titles": tracked,
        "api_responses": responses,
        "landed_files": existing_files,
    }
    tables = [table(spark, name, records) for name, records in inputs.items()]
    return lambda name, **options: DailyRun(warehouse, *tables, name=name, **options)


def titles(run):
    columns = ("anime_id", "title", "total_users", "total_episodes", "character_rows")
    return values(run.titles(), *columns)


def get_file_mtimes(warehouse):
    files = (path for path in Path(warehouse.root).rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def test_interrupted_run_resumes_and_next_run_uploads_nothing(daily, warehouse):
    with stopped_while_writing("raw_episodes"):
        daily("monday").execute()
    mtimes_before = get_file_mtimes(warehouse)

    resumed_run = daily("monday")
    assert resumed_run.is_finished("raw_characters")
    assert not resumed_run.is_finished("raw_episodes")
    assert not warehouse.table("raw_episodes").exists()
    with pytest.raises(
        UnfinishedInputError, match="int_episode_agg needs raw_episodes"
    ):
        resumed_run.execute(["intermediate"])

    downstream_steps = [
        "int_episode_agg",
        "int_anime_base",
        "mart_anime",
        "mart_episodes",
        "mart_characters",
    ]
    assert resumed_run.execute() == ["raw_episodes", *downstream_steps]
    assert get_file_mtimes(warehouse).items() >= mtimes_before.items()
    assert titles(resumed_run) == [(1, "Old", None, None, 2), (2, "New", 50, 2, 0)]
    assert (
        sum(warehouse.commits(f"checks/{layer}").latest()["rows"] for layer in LAYERS)
        == 123
    )
    assert values(warehouse.read("quarantine/descriptions"), "anime_id") == [(3,)]
    assert values(warehouse.read("ingest/counters"), "uploaded") == [(1,)] * 4

    expected = titles(resumed_run)
    next_run = daily("tuesday")
    assert len(next_run.execute()) == 14
    assert values(warehouse.read("ingest/counters"), "uploaded") == [(0,)] * 4
    assert titles(next_run) == expected


def test_resumed_run_reads_only_its_own_tables(spark, daily, warehouse):
    layers_through_raw = ["title_list", "landing", "raw"]
    with stopped_while_writing("ingest/counters"):
        daily("monday").execute(layers_through_raw)
    other_files = table(
        spark, "landed_files", [make_landed_file("descriptions", 8, {"title": "Other"})]
    )
    replace(daily("tuesday"), earlier_files=other_files).execute(layers_through_raw)

    resumed_run = daily("monday")
    resumed_run.execute()
    assert titles(resumed_run) == [(1, "Old", None, None, 2), (2, "New", 50, 2, 0)]
    assert values(resumed_run.read("ingest/counters"), "uploaded") == [(1,)] * 4


def test_expired_files_are_reingested_once_and_each_document_is_parsed_once(
    daily, monkeypatch
):
    parse_calls, parse_files = [], load.parse_files
    monkeypatch.setattr(
        load, "parse_files", lambda *args: parse_calls.append(1) or parse_files(*args)
    )
    retention = {"retention_days": 90, "now": NOON + timedelta(days=90)}
    first_run = daily("monday", **retention)
    first_run.execute()
    assert len(parse_calls) == 4
    assert values(first_run.titles(), "anime_id", "title") == [
        (1, "New"),
        (2, "New"),
        (3, "New"),
    ]
    assert values(first_run.expiries()) == [(1, 1, 1), (3, 1, 1)]

    second_run = daily("tuesday", **retention)
    second_run.execute(["title_list", "landing"])
    counters = values(second_run.read("ingest/counters"), "uploaded", "expired")
    assert counters == [(0, 0), (0, 0), (0, 0), (0, 2)]


def test_strict_run_stops_at_first_failing_layer_and_revalidates_on_retry(
    daily, warehouse
):
    for _ in range(2):
        with pytest.raises(
            DataQualityError, match="descriptions.content valid_json: 1"
        ):
            daily("monday", strict=True).execute()
    assert not warehouse.table("raw_descriptions").exists()

    failed_run = daily("monday", strict=True)
    repaired_run = replace(
        failed_run, earlier_files=failed_run.earlier_files.filter("anime_id != 3")
    )
    with pytest.raises(DataQualityError) as exc_info:
        repaired_run.execute()
    assert "valid_json" not in str(exc_info.value)


def test_valid_new_catalogue_passes_strict_run_with_keys_per_title(spark, warehouse):
    poster = {"jpg": {"large_image_url": "poster.jpg"}}
    fields = {"title": "A", "status": "Not yet aired", "type": "TV", "popularity": 1}
    bodies = {
        "descriptions": make_description_payload(images=poster, **fields),
        "episodes": {"data": [{"id": 1, "filler": False}]},
    }
    response_rows = [
        make_api_response(0, entity, anime_id, bodies[entity])
        for entity in bodies
        for anime_id in (1, 2)
    ]
    tracked = table(
        spark,
        "tracked_titles",
        [{"anime_id": anime_id, "title": "A"} for anime_id in (1, 2)],
    )
    responses = table(spark, "api_responses", response_rows)
    DailyRun(warehouse, tracked, responses, strict=True, keys_per_title=True).execute()
    assert values(warehouse.read("mart_episodes"), "anime_id", "episode_id") == [
        (1, 1),
        (2, 1),
    ]


def test_rejects_unknown_layer(daily):
    with pytest.raises(ValueError, match="gold"):
        daily("monday").execute(["gold"])

"""Tests for ingesting API responses into the landing zone. The malformed payloads are synthetic."""

from __future__ import annotations

import csv
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

from showshelf.jobs.ingest import COUNTERS, Ingestor
from showshelf.jobs.title_list import build_title_lists
from showshelf.plans import payloads
from showshelf.plans.responses import audit_episode_pagination
from tests.builders import (
    NOON,
    make_character_entry,
    make_description_payload,
    make_landed_file,
    make_api_response,
    table,
)
from tests.comparison import get_physical_plan, values
from tests.faults import stopped_while_writing


def tracked(spark, *anime_ids):
    return table(
        spark, "tracked_titles", [{"anime_id": anime_id} for anime_id in anime_ids]
    )


def landed(warehouse, entity, bodies):
    """Ingest one response body per title, with IDs starting at 1, and return the ingestion details."""
    spark = warehouse.spark
    ingestor = Ingestor(warehouse)
    response_rows = [
        make_api_response(anime_id, entity, anime_id, body)
        for anime_id, body in enumerate(bodies, start=1)
    ]
    titles = tracked(spark, *range(1, len(bodies) + 1))
    return ingestor.details(
        ingestor.land(entity, titles, table(spark, "api_responses", response_rows))
    )


def get_outcome_counts(landing):
    return [landing.outcomes[name] for name in COUNTERS]


def test_descriptions_require_keys_but_allow_null_values(warehouse):
    bodies = [
        make_description_payload(
            type="TV", genres=[{"name": "Drama"}, {"name": "Action"}], themes=[]
        ),
        make_description_payload(studios=None),
        make_description_payload(genres=[{"name": None}]),
        make_description_payload(images={"jpg": {}}),
        make_description_payload(aired=None),
        json.dumps(make_description_payload())[:-1],
    ]
    df = landed(warehouse, "descriptions", bodies)
    assert values(
        df, "anime_id", "outcome", "anime_type", "genres", "themes", "studios"
    ) == [
        (1, "uploaded", "TV", "Drama, Action", "", ""),
        *((anime_id, "failed", None, None, None, None) for anime_id in range(2, 7)),
    ]


def test_duplicate_score_buckets_keep_last_entry(warehouse):
    buckets = [
        {"score": 7, "votes": votes, "percentage": pct}
        for votes, pct in ((1, 5), (None, 6))
    ]
    payloads = [
        {"scores": buckets},
        {"total": 3},
        {"scores": None},
        {"scores": [{"score": 7}]},
    ]
    df = landed(warehouse, "statistics", [{"data": payload} for payload in payloads])
    assert values(
        df, "anime_id", "outcome", "total", "score_7_votes", "score_7_pct"
    ) == [
        (1, "uploaded", None, None, 6.0),
        (2, "uploaded", 3, None, None),
        (3, "failed", None, None, None),
        (4, "failed", None, None, None),
    ]


def test_only_main_characters_are_landed(warehouse):
    character_lists = [
        [
            make_character_entry(9, "Z"),
            {"role": "Supporting"},
            make_character_entry(8, "x", "main"),
            make_character_entry(None),
        ],
        [make_character_entry(7, "Y", "Supporting")],
        [{"role": "Main", "character": {"id": 1}}],
        [{"character": None}],
    ]
    df = landed(
        warehouse,
        "characters",
        [{"data": characters} for characters in character_lists],
    )
    assert values(df, "anime_id", "outcome", "position", "character_id", "name") == [
        (1, "uploaded", 1, 9, "Z"),
        (1, "uploaded", 2, None, None),
        (2, "uploaded", None, None, None),
        (3, "failed", None, None, None),
        (4, "failed", None, None, None),
    ]


def test_episode_pages_are_concatenated_until_first_missing_page(spark, warehouse):
    def make_page(response_id, anime_id, page_number, episode_ids, **fields):
        body = {"data": [{"id": episode_id} for episode_id in episode_ids]}
        return make_api_response(
            response_id, "episodes", anime_id, body, page=page_number, **fields
        )

    response_rows = [
        make_page(1, 1, 2, [30]),
        make_page(2, 1, 1, [99], http_status=429),
        *[make_page(3, 1, 1, [20, 10])] * 2,
        make_page(4, 1, 1, [99]),
        make_page(5, 1, 4, [99]),
        make_page(6, 2, 1, []),
        make_page(7, 3, 1, [99], http_status=None),
        make_page(8, 3, 2, [99]),
    ]
    responses = table(spark, "api_responses", response_rows)
    ingestor = Ingestor(warehouse)
    df = ingestor.details(ingestor.land("episodes", tracked(spark, 1, 2, 3), responses))
    assert values(df, "anime_id", "position", "episode_id") == [
        *[(1, 1, 20), (1, 2, 10), (1, 3, 30)],
        *[(2, None, None), (3, None, None)],
    ]
    assert values(ingestor.failed_ids("episodes")) == [(2, True), (3, False)]
    assert values(audit_episode_pagination(responses)) == [
        (1, 2, 3, "not_requested", False, 1),
        (2, 0, 0, "end", True, 0),
        (3, 0, 0, "no_reply", False, 1),
    ]


def test_landing_is_idempotent_across_interruptions_and_reruns(spark, warehouse):
    existing_files = table(
        spark, "landed_files", [make_landed_file("descriptions", 1, "{cut")]
    )
    response_rows = [
        make_api_response(n, "descriptions", n, make_description_payload(title="Ō"))
        for n in (1, 2, 9)
    ]
    ingestor = Ingestor(warehouse, existing_files)
    responses = table(spark, "api_responses", response_rows)

    def land(run_name):
        return ingestor.land(
            "descriptions", tracked(spark, 1, 2, 2, 3), responses, run_name
        )

    for step in ("landing/descriptions", "ingest/descriptions"):
        with stopped_while_writing(step):
            land("monday")
    resumed_landing = land("monday")
    assert get_outcome_counts(resumed_landing) == [1, 1, 1, 1]
    assert get_outcome_counts(land("tuesday")) == [0, 2, 1, 1]
    assert values(ingestor.zone.files("descriptions"), "anime_id") == [(1,), (2,)]
    stored_bytes = b"".join(
        map(
            Path.read_bytes, Path(resumed_landing.records.folder).glob("records/part-*")
        )
    )
    assert stored_bytes.startswith(
        '{"anime_id":2,"title":"Ō","title_english":null'.encode()
    )


def test_skips_landed_documents_without_reading_and_parses_only_pending_responses(
    spark, warehouse, monkeypatch
):
    parsed_ids = []
    with_document = payloads.with_document

    def spy_with_document(df, *args):
        parsed_ids.extend(values(df, "response_id"))
        return with_document(df, *args)

    response_rows = [
        make_api_response(n, "episodes", n // 10, {"data": [{"id": 1}]})
        for n in (10, 20, 20, 21, 30)
    ]
    ingestor = Ingestor(warehouse)
    responses = table(spark, "api_responses", response_rows)
    ingestor.land("episodes", tracked(spark, 1), responses)
    monkeypatch.setattr(payloads, "with_document", spy_with_document)
    ingestor.land("episodes", tracked(spark, 1, 2), responses)
    assert parsed_ids == [(20,)]
    plan = get_physical_plan(ingestor.zone.ids("episodes"))
    assert "ReadSchema: struct<anime_id:bigint>" in plan
    assert "Scan text" not in plan


def test_expired_titles_are_reingested(spark, warehouse):
    existing_files = table(
        spark, "landed_files", [make_landed_file("statistics", 1, {"total": 1})]
    )
    responses = table(
        spark, "api_responses", [make_api_response(1, "statistics", 1, {"data": {}})]
    )

    def land_and_count_uploads(valid_from):
        ingestor = Ingestor(warehouse, existing_files, valid_from)
        landing = ingestor.land("statistics", tracked(spark, 1), responses)
        assert ingestor.zone.files("statistics").count() == 1
        return landing.outcomes["uploaded"]

    cutoff = NOON + timedelta(seconds=1)
    assert [
        land_and_count_uploads(NOON),
        land_and_count_uploads(cutoff),
        land_and_count_uploads(cutoff),
    ] == [0, 1, 0]
    assert land_and_count_uploads(datetime.now(UTC)) == 1


def test_each_crawl_gets_ordered_csv_and_stop_reason(spark, warehouse):
    def make_page(crawl_id, page_number, anime_ids):
        body = {
            "data": [
                {"id": anime_id, "title": f"p{page_number}, #{anime_id}"}
                for anime_id in anime_ids
            ]
        }
        return make_api_response(
            10 * crawl_id + page_number,
            "",
            0,
            body,
            page=page_number,
            crawl_id=crawl_id,
        )

    pages = [
        make_page(1, 2, [5, 3]),
        make_page(1, 1, [9, 0, None, 5]),
        make_page(1, 3, [7]),
    ]
    pages += [make_page(2, 1, [5]), make_page(2, 2, []), make_page(3, 2, [5])]
    build_title_lists(
        warehouse,
        table(spark, "listing_pages", [make_page(1, 1, [4]), make_page(8, 1, [4])]),
    )
    build_title_lists(warehouse, table(spark, "listing_pages", pages), max_pages=2)

    first_csv, second_csv = sorted(Path(warehouse.path("title_lists")).rglob("*.csv"))
    assert [first_csv.parent.name, second_csv.parent.name] == [
        "crawl_id=1",
        "crawl_id=2",
    ]
    assert list(csv.reader(first_csv.read_text().splitlines())) == [
        ["anime_id", "title", "title_english"],
        ["9", "p1, #9", ""],
        ["5", "p1, #5", ""],
        ["3", "p2, #3", ""],
    ]
    expected_stops = [(1, 3, "page_limit"), (2, 2, "end"), (3, 1, "not_requested")]
    assert values(warehouse.read("crawl_stops")) == expected_stops

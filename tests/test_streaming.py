"""Tests for streaming jobs with out-of-order input, mid-batch failures and restarts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from showshelf.plans.staging import Staging
from showshelf.queries.statements import statement
from showshelf.schemas import ENTITIES
from showshelf.session import ROCKSDB_STATE_SETTINGS
from showshelf.sources.inputs import Inputs
from showshelf.sources.landing import read_document_files
from showshelf.sources.tables import Table
from showshelf.streaming import audience, episodes, files, responses
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    NOON,
    build_arrow_table,
    make_api_response,
    write_input_tables,
)
from tests.comparison import (
    assert_same_rows,
    max_partition_rows,
    get_physical_plan,
    run_sql,
    values,
)
from tests.faults import stopped_while_writing


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory):
    """Return the complete input tables, containing the records from all batches."""
    return Inputs(
        spark,
        write_input_tables(
            tmp_path_factory.mktemp("whole"), generate_edge_case_tables()
        ),
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to an input table and reads it as a stream."""

    def append_records(table_name, records):
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            build_arrow_table(table_name, records),
            source_dir / f"{len([*source_dir.iterdir()])}.parquet",
        )
        return Inputs(spark, tmp_path).stream(table_name)

    return append_records


@pytest.fixture
def feed(deliver, warehouse):
    """Return a helper that runs a job on three batches; the second fails once and is replayed."""

    def run_batches(job, table_name, *static_dfs, failing_table):
        records = generate_edge_case_tables()[table_name]
        for batch_index in range(3):
            stream_df = deliver(table_name, records[batch_index::3])
            if batch_index == 1:
                with stopped_while_writing(failing_table):
                    job(warehouse, stream_df, *static_dfs).awaitTermination()
            job(warehouse, stream_df, *static_dfs).awaitTermination()
        last_commit = warehouse.commits(failing_table).latest()
        job(warehouse, stream_df, *static_dfs).awaitTermination()
        assert warehouse.commits(failing_table).latest() == last_commit

    return run_batches


def run_reference_sql(inputs, query_name):
    return run_sql(inputs.folder, statement(query_name))


def test_episode_summary(feed, warehouse, whole):
    feed(episodes.summarize_episodes, "raw_episodes", failing_table="episode_summary")
    assert_same_rows(
        warehouse.read("episode_summary"), run_reference_sql(whole, "episode_summary")
    )


def test_latest_statistics_with_rocksdb_state_store(feed, warehouse, whole, configure):
    configure(ROCKSDB_STATE_SETTINGS)
    feed(
        audience.track_latest_statistics,
        "statistics_feed",
        failing_table="latest_statistics",
    )
    assert_same_rows(
        warehouse.read("latest_statistics"),
        run_reference_sql(whole, "stream_latest_statistics"),
    )


def test_daily_engagement(feed, warehouse, whole):
    titles_df = Staging(whole.read).descriptions
    feed(
        audience.track_daily_engagement,
        "statistics_feed",
        titles_df,
        failing_table="daily_engagement",
    )
    assert_same_rows(
        warehouse.read("daily_engagement"),
        run_reference_sql(whole, "stream_daily_engagement"),
    )


def test_fetch_health(feed, warehouse, whole):
    feed(responses.monitor_fetches, "api_responses", failing_table="fetch_health")
    assert_same_rows(
        warehouse.read("fetch_health"), run_reference_sql(whole, "stream_fetch_health")
    )


def test_usable_responses(feed, warehouse, whole):
    landed_df = whole.read("landed_files")
    feed(
        responses.keep_usable_responses,
        "api_responses",
        landed_df,
        failing_table="chosen_responses",
    )
    chosen_df = warehouse.read("chosen_responses")
    actual_df = chosen_df.selectExpr(
        "* EXCEPT (body)", "octet_length(body) AS body_bytes"
    )
    assert_same_rows(actual_df, run_reference_sql(whole, "stream_landing"))
    quarantined_ids = values(warehouse.read("quarantine/responses"), "response_id")
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0


@pytest.mark.usefixtures("as_if_large")
def test_responses_for_skewed_title_are_parsed_across_partitions(
    spark, deliver, warehouse, monkeypatch
):
    original_cached = responses.cached
    max_partition_sizes = []

    def measure_and_cache(df):
        max_partition_sizes.append(max_partition_rows(df))
        return original_cached(df)

    monkeypatch.setattr(responses, "cached", measure_and_cache)
    # These responses are synthetic test data.
    skewed_responses = [
        make_api_response(page, "episodes", 1, {"data": []}, page=page)
        for page in range(1000)
    ]
    landed_responses = [
        make_api_response(1000 + page, "episodes", 2, {"data": []}, page=page)
        for page in range(50)
    ]
    landed_df = spark.sql("SELECT 'episodes' AS entity, 2L AS anime_id")
    stream_df = deliver("api_responses", skewed_responses + landed_responses)
    responses.keep_usable_responses(warehouse, stream_df, landed_df).awaitTermination()
    assert values(warehouse.read("chosen_responses"), "response_id") == [
        (n,) for n in range(1000)
    ]
    assert max(max_partition_sizes) < len(skewed_responses) / 2


def test_incremental_file_load_matches_full_load(feed, warehouse, whole):
    feed(files.load_arriving_files, "landed_files", failing_table="raw_episodes")
    for entity in ENTITIES:
        assert_same_rows(
            warehouse.read(f"raw_{entity}"), run_reference_sql(whole, f"load_{entity}")
        )
    malformed_sql = f"""SELECT * EXCLUDE (doc), 'syntax' AS fault
                    FROM ({statement("landed_documents")}) WHERE doc IS NULL"""
    assert_same_rows(
        warehouse.read("quarantine/files"), run_sql(whole.folder, malformed_sql)
    )


def test_batch_replay_after_upsert_is_idempotent(deliver, warehouse, monkeypatch):
    table_cls = type(warehouse.table("episode_summary"))
    original_upsert = table_cls.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped on purpose")

    def append_episode_and_summarize():
        stream_df = deliver("raw_episodes", [{"anime_id": 1}])
        episodes.summarize_episodes(warehouse, stream_df).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(table_cls, "upsert", upsert_then_fail)
        append_episode_and_summarize()
    append_episode_and_summarize()
    assert values(warehouse.read("episode_summary"), "anime_id", "total_episodes") == [
        (1, 2)
    ]


def test_late_poll_rewrites_only_affected_day(deliver, warehouse, whole):
    def make_poll(poll_id, day, total):
        polled_at = NOON.replace(day=day)
        return {
            "poll_id": poll_id,
            "anime_id": 1,
            "polled_at": polled_at,
            "total": total,
        }

    titles_df = Staging(whole.read).descriptions
    for polls in (
        [make_poll(1, 10, 5), make_poll(2, 11, 6)],
        [],
        [make_poll(3, 10, 4), make_poll(1, 10, 5)],
    ):
        stream_df = deliver("statistics_feed", polls)
        audience.track_daily_engagement(
            warehouse, stream_df, titles_df
        ).awaitTermination()
    assert values(warehouse.read("daily_engagement"), "polls", "total_users") == [
        (1, 6),
        (2, 4),
    ]
    assert warehouse.commits("daily_engagement").latest()["rows"] == 1


@pytest.mark.parametrize("stream", ["engagement", "health", "responses"])
def test_small_batch_reads_only_matching_history_rows(
    deliver, warehouse, whole, monkeypatch, stream
):
    job, table_name, *static_dfs = {
        "engagement": (
            audience.track_daily_engagement,
            "statistics_feed",
            Staging(whole.read).descriptions.limit(0),
        ),
        "health": (responses.monitor_fetches, "api_responses"),
        "responses": (
            responses.keep_usable_responses,
            "api_responses",
            whole.read("landed_files"),
        ),
    }[stream]

    def make_event(event_id):
        event_time = NOON.replace(day=1 + event_id % 5)
        response = make_api_response(
            event_id,
            "statistics",
            1000 + event_id % 500,
            {"data": {}},
            fetched_at=event_time,
        )
        return {**response, "poll_id": event_id, "polled_at": event_time}

    def run_batch(event_ids):
        job(
            warehouse, deliver(table_name, map(make_event, event_ids)), *static_dfs
        ).awaitTermination()

    def read_and_count(*args, **kwargs):
        df = original_read(*args, **kwargs)
        plan = get_physical_plan(df)
        scan_count = len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE))
        assert len(re.findall(r"PushedFilters: .*EqualTo", plan)) == scan_count
        rows_read.append(df.count())
        return df

    run_batch(range(1000))
    run_batch(range(1000, 2000))
    rows_read, original_read = [], Table.read
    monkeypatch.setattr(Table, "read", read_and_count)
    run_batch([2000])
    assert rows_read == {"engagement": [1, 1], "health": [], "responses": [1]}[stream]


def test_streams_documents_from_directory(spark, warehouse, tmp_path):
    characters_dir = tmp_path / "zone" / "characters"
    characters_dir.mkdir(parents=True)
    # The second document is intentionally truncated.
    for anime_id, text in ((1, '{"characters": [{}, {}]}'), (2, '{"char')):
        (characters_dir / f"anime_{anime_id}.json").write_text(text)
        stream_df = read_document_files(spark, characters_dir.parent, stream=True)
        files.load_arriving_files(warehouse, stream_df).awaitTermination()
    outcomes = values(
        files.get_file_outcomes(warehouse), "anime_id", "outcome", "rows_loaded"
    )
    assert outcomes == [(1, "loaded", 2), (2, "quarantined", 0)]

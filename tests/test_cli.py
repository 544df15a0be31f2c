"""End-to-end CLI tests, from running the daily job to querying its results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from showshelf import cli
from showshelf.queries.registry import QUERIES
from showshelf.queries.statements import statement
from tests.awkward import generate_edge_case_tables
from tests.builders import make_landed_file, make_api_response, write_input_tables
from tests.comparison import assert_same_rows, run_sql, values


@pytest.fixture
def inputs(spark, tmp_path):
    return write_input_tables(tmp_path / "inputs", generate_edge_case_tables())


@pytest.fixture
def showshelf(spark, monkeypatch):
    """CLI runner that uses the test Spark session and returns the command's exit code."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_daily_workflow_end_to_end(showshelf, inputs, warehouse, tmp_path, capsys):
    warehouse_args = ("--warehouse", warehouse.root)
    input_args = ("--inputs", inputs)
    for command in ("title-lists", "daily", "refresh", "housekeep"):
        assert showshelf(command, *input_args, *warehouse_args) == 0
    vector_args = ("--vectors", f"{inputs}/title_vectors.parquet")
    assert showshelf("recommend", *warehouse_args, *vector_args) == 0
    assert showshelf("update-vectors", *input_args, *warehouse_args) == 0
    assert showshelf("publish", *warehouse_args) == 0
    assert showshelf("snapshot", tmp_path / "copy", *warehouse_args) == 0

    query = "SELECT anime_id, title, total_episodes FROM mart_anime"
    output_path = tmp_path / "answer"
    assert (
        showshelf(
            "sql", query, "--warehouse", tmp_path / "copy", "--output", output_path
        )
        == 0
    )
    expected = run_sql(inputs, f"WITH mart_anime AS ({statement('daily_run')}) {query}")
    assert_same_rows(pq.read_table(output_path), expected)

    fallback_args = ("--warehouse", tmp_path / "gone", "--snapshot", tmp_path / "copy")
    for command, expected_text in (
        (("titles", *fallback_args, "--first-year", 1900), "snapshot"),
        (("similar", 999, *fallback_args, *vector_args), "unknown"),
        (("search", "stop", *warehouse_args), "relevance"),
        (("drift", tmp_path / "copy", *warehouse_args), "change_type"),
    ):
        assert showshelf(*command) == 0
        assert expected_text in capsys.readouterr().out

    assert showshelf("sql", "SELECT is_filler FROM stg_episodes", *warehouse_args) == 0
    assert "true" in capsys.readouterr().out
    assert (
        showshelf("page", max(expected["anime_id"].to_pylist()), *warehouse_args) == 0
    )
    page_output = capsys.readouterr().out
    assert all(
        column in page_output
        for column in ("title_japanese", "score_text", "similar_id")
    )
    assert showshelf("compact", "mart_episodes", *warehouse_args) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_daily_job_runs_from_outputs_of_other_commands(showshelf, warehouse, tmp_path):
    listing = make_api_response(1, "", 0, {"data": [{"id": 1}, {"id": 2}]}, crawl_id=7)
    tables = {
        "listing_pages": [listing],
        "landed_files": [make_landed_file("statistics", 1, {"total": 10})],
        "api_responses": [
            make_api_response(2, "statistics", 2, {"data": {"total": 20}})
        ],
    }
    options = (
        "--inputs",
        write_input_tables(tmp_path / "inputs", tables),
        "--warehouse",
        warehouse.root,
    )
    for command in (
        "title-lists",
        "daily --layers title_list",
        "housekeep",
        "stream responses",
    ):
        assert showshelf(*command.split(), *options) == 0

    title_lists_path = warehouse.path("title_lists")
    options = (
        "--inputs",
        tmp_path / "none",
        "--warehouse",
        warehouse.root,
        "--title-csv",
        title_lists_path,
    )
    layer_args = ("--layers", "title_list", "landing", "raw")
    assert showshelf("daily", *options, "--archived", "--streamed", *layer_args) == 0
    assert values(warehouse.read("raw_statistics"), "anime_id", "total") == [
        (1, 10),
        (2, 20),
    ]


def test_stream_processes_all_available_input(showshelf, inputs, warehouse):
    assert (
        showshelf("stream", "health", "--inputs", inputs, "--warehouse", warehouse.root)
        == 0
    )
    expected = run_sql(inputs, statement("stream_fetch_health"))
    assert_same_rows(warehouse.read("fetch_health"), expected)


@pytest.mark.parametrize("options", [["--strict"], ["--layers", "marts"]])
def test_validation_failure_exits_with_error(showshelf, inputs, warehouse, options):
    assert (
        showshelf("daily", "--inputs", inputs, "--warehouse", warehouse.root, *options)
        == 1
    )


def test_queries_are_listed_and_run_by_name(showshelf, inputs, capsys):
    with pytest.raises(SystemExit):
        showshelf("query", "--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.splitlines())
    assert showshelf("query", "top_posters", "--inputs", inputs) == 0
    assert "poster.jpg" in capsys.readouterr().out

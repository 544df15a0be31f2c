"""Tests for warehouse tables, the title CSV, landing zone documents and shared scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from showshelf.runtime import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    get_shared_folder,
    create_small_dataframe,
)
from showshelf.sources import tables
from showshelf.sources.landing import read_document_files
from showshelf.sources.title_csv import read_title_csv, write_title_csv
from tests.awkward import TITLES
from tests.builders import table
from tests.comparison import get_physical_plan, values

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_small_dataframe(
        spark, rows, "id bigint, name string"
    ).coalesce(1)


def test_failed_write_preserves_existing_rows(warehouse, pairs):
    target_table = warehouse.table("things")
    target_table.replace(pairs((1, "old")))
    with pytest.raises(SPARK_ERRORS):
        target_table.replace(
            warehouse.spark.range(4).selectExpr("id", "string(1 / (id - 3)) AS name")
        )
    assert values(target_table.read()) == [(1, "old")]

    previous_df = target_table.read()
    target_table.replace(pairs((2, "new")))
    assert values(target_table.read()) == [(2, "new")]
    assert values(previous_df) == [(1, "old")]
    assert [Path(folder).name for folder in target_table.superseded()] == [
        "0000000001",
        "0000000002",
    ]


def test_reading_missing_table_raises(warehouse):
    assert not warehouse.table("things").exists()
    with pytest.raises(FileNotFoundError):
        warehouse.read("things")


def test_tagged_append_is_idempotent(warehouse, pairs):
    target_table = warehouse.table("things")
    for tag, row in (("a", (1, "x")), ("b", (2, "y")), ("a", (3, "z"))):
        target_table.append(pairs(row), tag=tag)
    assert values(target_table.read()) == [(1, "x"), (2, "y")]
    with pytest.raises(ValueError):
        target_table.append(pairs(), tag="../elsewhere")


def test_upsert_replaces_all_rows_with_matching_keys(warehouse, pairs):
    target_table = warehouse.table("things")
    target_table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    target_table.upsert(pairs((1, "f"), (None, "g"), (4, "h")), ["id"])
    target_table.append(pairs((1, "i")))
    target_table.upsert(
        pairs((4, "j"), (4, "j")), ["id"], cleared=pairs((4, None), (3, None))
    )
    assert values(target_table.read()) == [
        (1, "f"),
        (1, "i"),
        (2, "c"),
        (4, "j"),
        (4, "j"),
        (None, "g"),
    ]
    with pytest.raises(ValueError):
        target_table.upsert(pairs(), ["name"])


def test_small_writes_are_compacted_without_rewriting_base(
    warehouse, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PARTS", 4)
    target_table = warehouse.table("things")
    base_commit = target_table.replace(pairs(*((i, "old") for i in range(50))))
    target_table.upsert(pairs(), ["id"], cleared=pairs((0, None)))
    target_table.append(pairs((1, "also"), (2, "gone")))
    for version in range(4):
        target_table.upsert(
            pairs((2 + version % 2, str(version))), ["id"], tag=f"batch.{version}"
        )

    expected = [
        (1, "also"),
        (1, "old"),
        (2, "2"),
        (3, "3"),
        *((n, "old") for n in range(4, 50)),
    ]
    assert values(target_table.read()) == expected
    last_batch_commit = target_table.commits.latest()
    assert last_batch_commit["beneath"][1:] == [base_commit.name]

    assert target_table.compact()["beneath"] == []
    assert values(target_table.read()) == expected
    assert base_commit.folder in target_table.superseded()
    assert last_batch_commit.folder not in target_table.superseded()


def test_lookup_prunes_to_single_bucket(spark, warehouse):
    pages = warehouse.title_table("pages")
    pages.replace(
        spark.range(-50, 50).selectExpr("id div 2 AS anime_id", "id"), buckets=5
    )
    result_df = pages.lookup(-7)
    assert values(result_df) == [(-7, -15), (-7, -14)]
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(result_df)
    assert "EqualTo(anime_id,-7)" in get_physical_plan(result_df)
    assert pages.read().count() == 100


def test_title_csv_round_trip(spark, tmp_path):
    names = [name for name in (*TITLES, '"', '""', "\\", '\\"', "\r", ",") if name]
    records = [{"anime_id": 1, "title": name, "title_english": name} for name in names]
    titles_df = table(spark, "tracked_titles", records)
    write_title_csv(titles_df, str(tmp_path / "list"))
    assert values(read_title_csv(spark, tmp_path / "list")) == values(titles_df)


def test_reads_handwritten_csv(spark, tmp_path):
    path = tmp_path / "list.csv"
    path.write_bytes(
        'anime_id,title,title_english\r\n1,"Ōkami, ""II""",\r\n2,B,C\r\n'.encode()
    )
    assert values(read_title_csv(spark, path)) == [
        (1, 'Ōkami, "II"', None),
        (2, "B", "C"),
    ]


@pytest.mark.parametrize(
    "text",
    ["title,anime_id,title_english\n1,2,3\n", "anime_id,title,title_english\nx,A,B\n"],
)
def test_rejects_csv_with_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "list.csv").write_text(text)
    with pytest.raises(SPARK_ERRORS):
        read_title_csv(spark, tmp_path / "list.csv").collect()


def test_read_document_files_returns_one_row_per_file(spark, tmp_path):
    # The truncated document is synthetic test data.
    expected = {
        "descriptions/anime_7.json": '{\n "title": "Ō"\n}',
        "episodes/anime_8.json": '{"ep',
    }
    expected["statistics/anime_6.json"], tmp_path = "", tmp_path / "a zone"
    for path, text in {
        **expected,
        "episodes/notes.json": "{}",
        "other/anime_9.json": "{}",
    }.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(text, encoding="utf-8")
    files_df = read_document_files(spark, tmp_path)
    assert dict(values(files_df, "path", "content")) == expected
    recent_files = values(
        files_df.filter("landed_at > '2020-01-01'"), "entity", "anime_id"
    )
    assert recent_files == [("descriptions", 7), ("episodes", 8), ("statistics", 6)]


def test_scratch_folder_is_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))
    assert spark.conf.get("spark.checkpoint.dir", "") in get_shared_folder(spark)
    assert values(materialize(spark.range(2))) == [(0,), (1,)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [0, 1, 2], lambda divisor: results.append(2 // divisor))
    assert sorted(results) == [1, 2]

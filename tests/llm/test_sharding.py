"""Tests for Hilbert curve indexing, shard balancing and file pruning."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from showshelf.llm import queries
from showshelf.llm.corpus import read_table
from showshelf.llm.sharding import (
    assign_shards,
    prune_files_by_range,
    hilbert_index,
    read_shards,
    write_shards,
)
from tests.comparison import assert_same_rows, values
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

DIMENSIONS = ["source", "lang", "n_chars"]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.indices([1 << bits] * dimensions).reshape(dimensions, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


def test_files_can_be_pruned_by_either_of_two_skewed_dimensions(spark, tmp_path):
    points = spark.range(4096).selectExpr(
        "id AS doc_id", "exp(id % 64) AS x", "id div 64 AS y"
    )
    write_shards(
        assign_shards(points, ["x", "y"], 4, F.lit(1)), ["x", "y"], str(tmp_path), 256
    )
    assert prune_files_by_range(spark, tmp_path, {}).count() == 16
    assert prune_files_by_range(spark, tmp_path, {"x": (1, 100)}).count() == 4
    assert prune_files_by_range(spark, tmp_path, {"y": (20, 30)}).count() == 4
    (file,) = prune_files_by_range(
        spark, tmp_path, {"x": (1, 100), "y": (20, 30)}
    ).collect()
    df = spark.read.parquet(f"{tmp_path}/data/shard={file.shard}/{file.file}")
    assert df.where("x <= 100 AND y BETWEEN 20 AND 30").count() == 5 * 11


@pytest.mark.parametrize("distinct", [1, 2, 5, 16, 100])
def test_values_are_quantised_by_midrank(spark, distinct):
    df = spark.range(distinct).selectExpr("id AS doc_id", "nullif(id * id, 0) AS x")
    assigned = assign_shards(df, ["x"], 3, F.lit(1), bits=4)
    midranks = [(n + 0.5) / distinct for n in range(distinct)]
    assert values(assigned, "doc_id", "curve_index", "shard") == [
        (n, int(16 * midrank), int(3 * midrank)) for n, midrank in enumerate(midranks)
    ]


def test_shards_round_trip_with_edge_case_rows_and_hot_key(
    spark, tmp_path, as_if_large
):
    rows = [(n, "same", "en", "hot") for n in range(10, 200)] + list(
        enumerate(EDGE_CASE_TEXTS)
    )
    rows += [rows[0], (None, "no id", "fr", "it's")]
    docs = with_conflicting_columns(
        documents(spark, rows), "shard", "curve_index", "_weight", "before", "file"
    )
    write_shards(
        assign_shards(docs, DIMENSIONS, 5, F.lit(1)), DIMENSIONS, str(tmp_path), 16
    )
    actual = read_shards(spark, str(tmp_path))
    expected = docs.drop("shard", "curve_index")
    assert_same_rows(actual.select(expected.columns), expected)

    indices_by_shard = defaultdict(list)
    for shard, slot, index in values(actual, "shard", "slot", "curve_index"):
        assert slot == len(indices_by_shard[shard])
        indices_by_shard[shard].append(index)
    curve_indices = [index for shard in range(5) for index in indices_by_shard[shard]]
    assert curve_indices == sorted(curve_indices)
    assert all(
        abs(len(indices) - len(rows) / 5) <= 2 for indices in indices_by_shard.values()
    )


def test_empty_table_produces_empty_shards(spark, tmp_path):
    assigned = assign_shards(documents(spark, []), DIMENSIONS, 8, F.lit(1))
    write_shards(assigned, DIMENSIONS, str(tmp_path))
    assert read_shards(spark, str(tmp_path)).isEmpty()


def test_sample_shards_are_balanced_by_byte_size(spark, sample_dir):
    assignments = (
        queries.hilbert_shards(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    texts = [
        text.encode()
        for _, text, *_ in values(read_table(spark, sample_dir, "documents"))
    ]
    assert assignments["text_crc32"].tolist() == list(map(zlib.crc32, texts))
    assert assignments["size"].tolist() == [len(text) + 1 for text in texts]
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(8))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()

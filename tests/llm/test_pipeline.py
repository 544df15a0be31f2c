"""Tests for each of the five pipeline stages against its own input, and for the end-to-end run."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from showshelf.llm.corpus import SCHEMAS, read_table
from showshelf.llm.personal_data.patterns import find_pattern_spans
from showshelf.runtime import create_small_dataframe, materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def collect_pipeline_outputs(spark, docs, data_dir):
    outputs = {"documents": docs}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        outputs[name] = docs = materialize_as_parquet(stage(spark, docs, data_dir))
    return outputs


@pytest.fixture(scope="module")
def staged(spark, sample_dir):
    outputs = collect_pipeline_outputs(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    return {name: df.toPandas().set_index("doc_id") for name, df in outputs.items()}


def test_quality_stage_drops_low_quality_and_keeps_high_quality_documents(
    spark, sample_dir, staged
):
    labels = read_table(spark, sample_dir, "labels").toPandas()
    retention_rates = (
        labels.doc_id.isin(staged["quality"].index).groupby(labels.quality).mean()
    )
    assert retention_rates[0] < 0.25
    assert retention_rates[1] > 0.98


def test_deduplication_stage_keeps_one_document_per_group(staged):
    before = staged["quality"]
    after = staged["near_duplicates"]
    assert after.text.is_unique
    assert 0.85 * len(before) < len(after) < before.text.nunique()


def test_redaction_stage_removes_pii_and_leaves_other_texts_unchanged(staged):
    before = staged["near_duplicates"].sort_index()
    after = staged["personal_data"].sort_index()
    assert find_pattern_spans(pa.array(before.text))
    assert not find_pattern_spans(pa.array(after.text))
    assert (after.text == before.text)[
        ~before.text.str.contains("[0-9]")
    ].mean() > 0.995
    assert (after.n_chars == after.text.str.len()).all()


def test_mixing_samples_half_the_tokens_and_packing_keeps_all_sampled_documents(staged):
    before, after = (staged[name].n_chars.sum() for name in ("personal_data", "mixing"))
    assert after / before == pytest.approx(0.5, abs=0.08)
    assert list(staged["mixing"].columns) == list(staged["documents"].columns)
    assert set(staged["packing"].index) == set(staged["mixing"].index)
    assert staged["packing"].groupby("sequence_id").length.sum().max() <= 2048


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, sample_dir, name, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (None, "a@b.c", "en", "web"),
        *[(9, generate_text(1, 9000))] * 2,
    ]
    conflicting_columns = (
        "score",
        "_quality",
        "kept",
        "spans",
        "topic",
        "selected",
        "_document",
        "length",
    )
    docs = with_conflicting_columns(documents(spark, rows), *conflicting_columns)
    result = stage(spark, docs, sample_dir).toPandas()
    if name != "packing":
        assert list(result.columns) == docs.columns
        assert (result[list(conflicting_columns)] == "mine").all(axis=None)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        create_small_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

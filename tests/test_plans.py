"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from showshelf.queries.registry import QUERIES
from tests.comparison import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir, as_if_large):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("feature_text", 0),
        ("rating_distribution_shape", 0),
        ("score_votes_long", 0),
        ("title_header", 0),
        ("top_posters", 0),
        ("character_grid", 1),
        ("episode_score_trend", 1),
        ("filler_vs_canon_scores", 1),
        ("top_titles_by_genre_and_type", 1),
        ("engagement_trends", 2),
        ("episode_score_histogram", 3),
        ("title_scorecards", 3),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(plan, name, shuffles):
    physical_plan = plan(name)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", physical_plan, re.MULTILINE)) == shuffles
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", physical_plan
    )


def test_filters_and_projections_are_pushed_down_through_staging(plan):
    physical_plan = plan("filler_vs_canon_scores")
    assert "GreaterThan(score,0.0)" in physical_plan
    assert (
        "ReadSchema: struct<anime_id:bigint,score:double,filler:boolean>"
        in physical_plan
    )


@pytest.mark.parametrize(
    "name", ["title_lookup", "episode_standing", "title_term_weights"]
)
def test_broadcast_is_not_forced_for_unbounded_tables(plan, name):
    assert "BroadcastExchange" not in plan(name)

"""Tests for dashboard filters, search, charts and publishing against hand-computed results."""

from __future__ import annotations

import math

import pytest

from showshelf.jobs.dashboard import PageSources, Publication, publish_dashboard
from showshelf.jobs.synopses import index_synopses, search_synopses
from showshelf.plans import catalogue, episodes, facets, pages, search
from tests.builders import build_staging, table
from tests.comparison import values
from tests.faults import stopped_while_writing

TITLES = [
    {
        "anime_id": 1,
        "genres": "A, B",
        "studios": "X,Y ",
        "anime_type": "TV",
        "popularity": None,
    },
    {
        "anime_id": 2,
        "genres": "B",
        "studios": "Y",
        "anime_type": "Movie",
        "popularity": 2,
    },
    {
        "anime_id": 3,
        "genres": "C, D, E, A",
        "studios": "Z",
        "anime_type": "TV",
        "popularity": 1,
    },
]


@pytest.fixture
def descriptions(spark):
    return build_staging(spark, descriptions=TITLES).descriptions


def build_filter_states(spark, *records):
    states = (
        {"state_id": state_id, **record}
        for state_id, record in enumerate(records, start=1)
    )
    return table(spark, "filter_states", states)


def test_selections_are_ored_within_facet_and_anded_across_facets(spark, descriptions):
    selections = [
        {"genres": [None]},
        {"genres": ["A", "B"]},
        {"genres": ["A", "B"], "studios": ["X"]},
    ]
    matches = facets.filter_titles(
        descriptions, build_filter_states(spark, *selections, {"genres": ["a"]})
    )
    assert values(matches, "state_id", "position", "anime_id") == [
        *[(1, 1, 3), (1, 2, 2), (1, 3, 1)],
        *[(2, 1, 2), (2, 2, 1)],
        (3, 1, 1),
    ]


def test_facet_options_are_filtered_only_by_other_facets(spark, descriptions):
    filter_states = build_filter_states(
        spark, {"genres": ["B", "Unknown"], "anime_types": ["Movie"]}
    )
    options = facets.compute_facet_options(descriptions, filter_states)
    assert values(options, "facet", "position", "value", "is_selected") == [
        ("genre", 1, "B", True),
        ("genre", 2, "Unknown", True),
        ("studio", 1, "Y", False),
        ("type", 1, "Movie", True),
        ("type", 2, "TV", False),
    ]


def test_search_ignores_case_and_has_no_wildcards(spark):
    titles = [
        {"anime_id": 1, "title": "1000", "title_english": "100% ŌKAMI"},
        {"anime_id": 2},
    ]
    queries = [
        {"search_text": text} for text in (" ōkami ", "100", "0%", "1_0", "okami", " ")
    ]
    hits = search.search_titles(
        build_staging(spark, descriptions=titles).descriptions,
        build_filter_states(spark, *queries),
    )
    assert values(hits) == [
        (1, 1, "title_english", 1),
        (2, 1, "title", 1),
        (3, 1, "title_english", 1),
    ]


def test_bm25_ranks_rare_terms_and_short_synopses_first(spark, warehouse):
    synopses = ["Owl, owl; fox", "fox", "a FOX", "...", None]
    titles = [{"anime_id": n, "synopsis": text} for n, text in enumerate(synopses)]
    index_synopses(warehouse, build_staging(spark, descriptions=titles).descriptions)
    hits = search_synopses(
        warehouse, build_filter_states(spark, {"search_text": "fox OWL fox"}, {})
    )
    owl_idf = math.log(1 + 2.5 / 1.5)
    fox_idf = math.log(1 + 0.5 / 3.5)
    assert values(hits) == [
        (1, 0, 2, round(owl_idf * 4.4 / 3.65 + fox_idf * 2.2 / 2.65, 6), 1),
        (1, 1, 1, round(fox_idf * 2.2 / 1.75, 6), 2),
        (1, 2, 1, round(fox_idf, 6), 3),
    ]


def test_null_poster_leaves_gap_in_ranking(spark):
    posters = ["a", None, "", "d"]
    titles = [
        {"anime_id": n, "popularity": n, "image_url": url}
        for n, url in enumerate(posters)
    ]
    descriptions = build_staging(spark, descriptions=titles).descriptions
    assert values(catalogue.top_posters(descriptions, count=3)) == [
        (1, 0, "a"),
        (3, 2, ""),
    ]


def test_histogram_puts_max_score_in_last_bin(spark, descriptions):
    scores = {1: [0.0, None, 7.0, 7.09, 7.1, 8.5], 2: [5.0], 3: [6.0, 6.0]}
    rows = [
        {"anime_id": anime_id, "score": score}
        for anime_id in scores
        for score in scores[anime_id]
    ]
    histogram = pages.build_score_histogram(
        descriptions, build_staging(spark, episodes=rows).episodes
    )
    mean = pytest.approx(7.4225)
    assert values(histogram) == [
        (1, 0, 7.0, 7.1, 2, mean),
        (1, 1, 7.1, 7.2, 1, mean),
        (1, 14, 8.4, 8.5, 1, mean),
        (3, 0, 6.0, 6.0, 2, 6.0),
    ]


def test_filler_runs_end_at_gaps_null_flags_and_canon_episodes(spark):
    flags = [(episode_id, True) for episode_id in (0, 1, 2, 2, 4, 5, 6, 8, 9)]
    flags += [(5, False), (7, None), (9, None)]
    rows = [
        {"anime_id": 1, "episode_id": episode_id, "filler": flag}
        for episode_id, flag in flags
    ]
    runs = episodes.find_filler_runs(build_staging(spark, episodes=rows).episodes).drop(
        "anime_id"
    )
    assert values(runs) == [(1, 1, 2, 2), (2, 4, 4, 1), (3, 6, 6, 1), (4, 8, 9, 2)]


def test_dashboard_is_published_atomically(spark, warehouse):
    def publish(staging):
        return publish_dashboard(warehouse, PageSources.of_staging(staging))

    publish(build_staging(spark, descriptions=[{"anime_id": 9}]))
    updated_staging = build_staging(
        spark,
        descriptions=TITLES,
        statistics=[{"anime_id": 1, "watching": 2500}],
        characters=[
            {"anime_id": anime_id, "name": "Last, First"} for anime_id in [1] * 13 + [8]
        ],
        episodes=[
            {"anime_id": 1, "score": 7.0, "filler": flag}
            for flag in (True, False, None)
        ],
    )
    with stopped_while_writing("timeline"):
        publish(updated_staging)
    assert values(Publication(warehouse).dataset("header"), "anime_id") == [(9,)]

    publication = publish(updated_staging)
    assert values(publication.summary().drop("display_name")) == [
        (1, True, 12, 5, 3, 2, 2),
        (2, False, 0, 0, 0, 0, 0),
        (3, True, 0, 0, 0, 0, 0),
    ]
    page = publication.page(1)
    assert values(page["scorecards"]) == [(1, "7.00", "—", "2K", "3", None, "—")]
    assert values(page["filler"], "label", "episodes") == [("Canon", 2), ("Filler", 1)]
    assert publication.page(8)["characters"].isEmpty()

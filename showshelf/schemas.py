"""Schema definitions for landed documents and input tables."""

from __future__ import annotations

from collections.abc import Mapping

ENTITIES = ("descriptions", "statistics", "characters", "episodes")

# Entities whose documents contain an array named after the entity, with one element per raw row.
LIST_ENTITIES = ("characters", "episodes")

STATUS_COUNT_COLUMNS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")
AUDIENCE_COUNT_COLUMNS = (*STATUS_COUNT_COLUMNS, "total")
RATINGS = range(1, 11)
VOTE_COLUMNS = tuple(f"score_{rating}_votes" for rating in RATINGS)
PCT_COLUMNS = tuple(f"score_{rating}_pct" for rating in RATINGS)

# The columns that follow anime_id in each entity's raw table.
ENTITY_FIELDS = {
    "descriptions": {
        "title": "string",
        "title_english": "string",
        "title_japanese": "string",
        "status": "string",
        "airing": "boolean",
        "score": "double",
        "rank": "bigint",
        "popularity": "bigint",
        "synopsis": "string",
        "year": "bigint",
        "rating": "string",
        "image_url": "string",
        "airing_start": "string",
        "airing_end": "string",
        "studios": "string",
        "genres": "string",
        "themes": "string",
        "anime_type": "string",
        "source": "string",
        "demographics": "string",
    },
    "statistics": {
        **dict.fromkeys(AUDIENCE_COUNT_COLUMNS + VOTE_COLUMNS, "bigint"),
        **dict.fromkeys(PCT_COLUMNS, "double"),
    },
    "characters": {"character_id": "bigint", "name": "string", "image_url": "string"},
    "episodes": {
        "episode_id": "bigint",
        "title": "string",
        "score": "double",
        "filler": "boolean",
    },
}


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in fields.items()
    )


INPUT_SCHEMAS = {
    "listing_pages": (
        "response_id bigint, crawl_id bigint, page int, attempt int, http_status int, "
        "fetched_at timestamp, body string"
    ),
    "tracked_titles": "anime_id bigint, title string, title_english string",
    **dict.fromkeys(
        ("api_responses", "refetch_responses"),
        "response_id bigint, anime_id bigint, entity string, page int, attempt int, "
        "http_status int, fetched_at timestamp, body string",
    ),
    "landed_files": (
        "path string, entity string, anime_id bigint, landed_at timestamp, content string"
    ),
    **{
        f"raw_{entity}": f"anime_id bigint, {to_ddl(fields)}"
        for entity, fields in ENTITY_FIELDS.items()
    },
    "title_vectors": "anime_id bigint, embedding array<float>",
    "vector_updates": (
        "update_id bigint, anime_id bigint, encoded_at timestamp, embedding array<float>"
    ),
    "statistics_feed": (
        "poll_id bigint, anime_id bigint, polled_at timestamp, received_at timestamp, "
        + to_ddl(dict.fromkeys(AUDIENCE_COUNT_COLUMNS, "bigint"))
    ),
    "filter_states": (
        "state_id bigint, genres array<string>, themes array<string>, studios array<string>, "
        "anime_types array<string>, search_text string"
    ),
}

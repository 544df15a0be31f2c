"""Flatten API payloads into landing records.

A payload missing a required key is rejected entirely, but a null value for that key is allowed.
Fields where this distinction matters are parsed as ``variant`` and cast afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.documents import with_document
from showshelf.operators.joins import join_lookup
from showshelf.operators.ranking import first_row_per_group
from showshelf.plans.responses import (
    EPISODE_ENTRY_SCHEMA,
    SUCCESS_CONDITION,
    find_stop_pages,
)
from showshelf.runtime import materialize
from showshelf.schemas import AUDIENCE_COUNT_COLUMNS, ENTITY_FIELDS, RATINGS, to_ddl

_NAME_LIST_FIELDS = ("studios", "genres", "themes", "demographics")

_DESCRIPTION_SCHEMA = """struct<
    title string, title_english string, title_japanese string, status string, airing boolean,
    score double, rank bigint, popularity bigint, synopsis string, year bigint, rating string,
    type string, source string,
    images struct<jpg struct<large_image_url variant>>,
    aired struct<`from` string, `to` string>,
    studios variant, genres variant, themes variant, demographics variant>"""

_STATISTICS_SCHEMA = (
    f"struct<{to_ddl(dict.fromkeys(AUDIENCE_COUNT_COLUMNS, 'bigint'))}, scores variant>"
)
_RATING_TIER_FIELDS = {"score": "bigint", "votes": "bigint", "percentage": "double"}

_CHARACTERS_SCHEMA = """array<struct<
    role variant,
    character struct<id variant, name variant, images struct<jpg struct<image_url variant>>>>>"""


def build_landing_records(
    entity: str, responses: DataFrame, due_titles: DataFrame
) -> DataFrame:
    """Build landing records for the distinct ``due_titles`` with a valid ``entity`` response.

    Responses are selected using metadata columns, so only the selected bodies are parsed, and
    each only once.
    """
    successful = responses.filter(
        f"entity = '{entity}' AND {SUCCESS_CONDITION} AND page >= 1"
    )
    request_keys = ["anime_id", "page"] if entity == "episodes" else ["anime_id"]
    first_ids = successful.groupBy(request_keys).agg(
        F.min("response_id").alias("response_id")
    )
    response_keys = [*request_keys, "response_id"]
    selected = successful.join(
        join_lookup(first_ids, due_titles, ["anime_id"], "left_semi"),
        response_keys,
        "left_semi",
    )
    selected = first_row_per_group(selected, response_keys, ["page"])
    if entity == "episodes":
        return _parse_episode_records(selected)
    parse_records = {
        "descriptions": _parse_description_records,
        "statistics": _parse_statistics_records,
        "characters": _parse_character_records,
    }[entity]
    return parse_records(selected)


def _parse_payloads(replies: DataFrame, data_type: str) -> DataFrame:
    parsed = with_document(replies, "body", f"struct<data {data_type}>")
    return parsed.selectExpr("anime_id", "page", "document.data AS data").filter(
        "data IS NOT NULL"
    )


def _parse_description_records(replies: DataFrame) -> DataFrame:
    name_exprs = {
        column: f"try_cast(data.{column} AS array<struct<name string>>).name"
        for column in _NAME_LIST_FIELDS
    }
    required_key_checks = [
        "data.aired IS NOT NULL",
        "data.images.jpg.large_image_url IS NOT NULL",
        *(
            f"(data.{column} IS NULL OR forall({name_exprs[column]}, name -> name IS NOT NULL))"
            for column in _NAME_LIST_FIELDS
        ),
    ]
    source_exprs = {
        "image_url": "string(data.images.jpg.large_image_url)",
        "airing_start": "data.aired.`from`",
        "airing_end": "data.aired.`to`",
        "anime_type": "data.type",
        **{
            column: f"coalesce(array_join({name_exprs[column]}, ', '), '')"
            for column in _NAME_LIST_FIELDS
        },
    }
    field_exprs = (
        f"{source_exprs.get(name, f'data.{name}')} AS {name}"
        for name in ENTITY_FIELDS["descriptions"]
    )
    valid_payloads = _parse_payloads(replies, _DESCRIPTION_SCHEMA).filter(
        " AND ".join(required_key_checks)
    )
    return valid_payloads.selectExpr("anime_id", *field_exprs)


def _parse_statistics_records(replies: DataFrame) -> DataFrame:
    """Pivot the rating tiers into columns, keeping the last entry for a duplicated tier."""
    variant_tiers_sql = f"try_cast(data.scores AS array<struct<{to_ddl(dict.fromkeys(_RATING_TIER_FIELDS, 'variant'))}>>)"
    typed_tiers_sql = (
        f"try_cast(data.scores AS array<struct<{to_ddl(_RATING_TIER_FIELDS)}>>)"
    )
    has_keys = "tier.score IS NOT NULL AND tier.votes IS NOT NULL AND tier.percentage IS NOT NULL"
    tier_columns = (
        f"get(tiers, int(array_position(tiers.score, {rating})) - 1).{field} "
        f"AS score_{rating}_{suffix}"
        for field, suffix in (("votes", "votes"), ("percentage", "pct"))
        for rating in RATINGS
    )
    return (
        _parse_payloads(replies, _STATISTICS_SCHEMA)
        .filter(
            f"data.scores IS NULL OR forall({variant_tiers_sql}, tier -> {has_keys})"
        )
        .selectExpr("anime_id", "data.*", f"reverse({typed_tiers_sql}) AS tiers")
        .selectExpr("anime_id", *AUDIENCE_COUNT_COLUMNS, *tier_columns)
    )


def _parse_character_records(replies: DataFrame) -> DataFrame:
    main_characters_sql = """transform(
        filter(data, entry -> string(entry.role) = 'Main'),
        entry -> struct(
            entry.character.id AS id,
            entry.character.name AS name,
            entry.character.images.jpg.image_url AS image_url))"""
    has_keys = (
        "lead.id IS NOT NULL AND lead.name IS NOT NULL AND lead.image_url IS NOT NULL"
    )
    return (
        _parse_payloads(replies, _CHARACTERS_SCHEMA)
        .filter("forall(data, entry -> entry.role IS NOT NULL)")
        .selectExpr("anime_id", f"{main_characters_sql} AS leads")
        .filter(f"forall(leads, lead -> {has_keys})")
        .selectExpr(
            "anime_id",
            f"try_cast(leads AS array<struct<{to_ddl(ENTITY_FIELDS['characters'])}>>) AS characters",
        )
    )


def _parse_episode_records(replies: DataFrame) -> DataFrame:
    """Return one record per page from page 1, stopping before the first page that is not full."""
    full_pages = materialize(
        _parse_payloads(replies, f"array<{EPISODE_ENTRY_SCHEMA}>").filter(
            "size(data) > 0"
        )
    )
    contiguous_pages = join_lookup(
        full_pages, find_stop_pages(full_pages), ["anime_id"], "inner"
    ).filter("page < stop_page")
    return contiguous_pages.selectExpr(
        "anime_id",
        "page",
        f"CAST(data AS array<struct<{to_ddl(ENTITY_FIELDS['episodes'])}>>) AS episodes",
    )

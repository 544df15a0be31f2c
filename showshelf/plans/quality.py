"""Data quality checks for every layer. Each ``check_*`` function returns the same report schema:
``table_name``, ``column_name``, ``check_name``, ``failing_rows`` and ``passed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from showshelf.operators.checks import (
    Check,
    accepted_values,
    run_checks,
    non_negative,
    not_null,
    positive,
    unique,
    unique_together,
)
from showshelf.plans.landed import parse_mixed_files
from showshelf.plans.staging import COLUMN_RENAMES, Staging
from showshelf.schemas import AUDIENCE_COUNT_COLUMNS, ENTITY_FIELDS

# Accepted values for media type and airing status.
MEDIA_TYPES = ("TV", "Movie", "OVA", "ONA", "Special", "Music")
STATUSES = ("Finished Airing", "Currently Airing", "Not yet aired")

_TITLE_KEY_CHECKS = not_null("anime_id") + unique("anime_id")
_DESCRIPTION_CHECKS = _TITLE_KEY_CHECKS + not_null(
    "title", "status", "image_url", "anime_type"
)
_STATISTICS_CHECKS = _TITLE_KEY_CHECKS + not_null(*AUDIENCE_COUNT_COLUMNS)
_CHARACTER_CHECKS = not_null("anime_id", "character_id", "name") + unique(
    "character_id"
)
_EPISODE_KEY_CHECKS = not_null("anime_id", "episode_id") + unique("episode_id")
_EPISODE_CHECKS = _EPISODE_KEY_CHECKS + positive("anime_id", "episode_id")
_WIDE_TITLE_CHECKS = (
    _TITLE_KEY_CHECKS + not_null("title") + accepted_values("anime_type", MEDIA_TYPES)
)

TABLE_CHECKS = {
    "dim_anime": _TITLE_KEY_CHECKS + not_null("title"),
    "raw_descriptions": _DESCRIPTION_CHECKS + not_null("popularity"),
    "raw_statistics": _STATISTICS_CHECKS,
    "raw_characters": _CHARACTER_CHECKS,
    "raw_episodes": _EPISODE_CHECKS,
    "stg_descriptions": _DESCRIPTION_CHECKS + not_null("popularity_rank"),
    "stg_statistics": _STATISTICS_CHECKS,
    "stg_characters": _CHARACTER_CHECKS + not_null("image_url"),
    "stg_episodes": _EPISODE_CHECKS + not_null("is_filler"),
    "int_episode_agg": (
        _TITLE_KEY_CHECKS
        + not_null("total_episodes", "scored_episodes", "filler_count", "filler_pct")
        + positive("total_episodes")
        + non_negative("scored_episodes", "filler_count")
    ),
    "int_anime_base": _WIDE_TITLE_CHECKS,
    "mart_anime": _WIDE_TITLE_CHECKS + accepted_values("status", STATUSES),
    "mart_episodes": _EPISODE_KEY_CHECKS + not_null("anime_title", "is_filler"),
    "mart_characters": _CHARACTER_CHECKS + not_null("anime_title", "image_url"),
}


def _build_document_checks(
    entity: str, *required_fields: str, one_per_title: bool = False
) -> list[Check]:
    """Build checks that an entity's files are JSON objects containing the required fields."""
    checks = [
        Check(
            "content", "valid_json", f"count_if(entity = '{entity}' AND NOT is_sound)"
        )
    ]
    checks += [
        Check(
            field,
            "not_null",
            f"count_if({entity} IS NOT NULL AND {entity}.{field} IS NULL)",
        )
        for field in required_fields
    ]
    if one_per_title:
        checks += [
            check._replace(column="anime_id") for check in unique(f"{entity}.anime_id")
        ]
    return checks


_REQUIRED_DESCRIPTION_FIELDS = (
    "anime_id",
    "title",
    "status",
    "image_url",
    "anime_type",
)
_REQUIRED_STATISTICS_FIELDS = ("anime_id", *ENTITY_FIELDS["statistics"])
_NULL_EPISODE_ID_COUNT_SQL = (
    "sum(array_size(filter(episodes.episodes.episode_id, id -> id IS NULL)))"
)

DOCUMENT_CHECKS = {
    "descriptions": _build_document_checks(
        "descriptions", *_REQUIRED_DESCRIPTION_FIELDS, one_per_title=True
    ),
    "statistics": _build_document_checks(
        "statistics", *_REQUIRED_STATISTICS_FIELDS, one_per_title=True
    ),
    "characters": _build_document_checks("characters"),
    "episodes": [
        *_build_document_checks("episodes", "anime_id", "episodes"),
        Check("episodes.episode_id", "not_null", _NULL_EPISODE_ID_COUNT_SQL),
    ],
}


def _scope_check_to_title(check: Check) -> Check:
    if check.name == "unique" and check.column != "anime_id":
        return unique_together("anime_id", check.column)[0]
    return check


def check_table(
    df: DataFrame, *table_names: str, keys_per_title: bool = False
) -> DataFrame:
    """Run the checks declared for ``table_names`` against ``df`` in one scan.

    By default, episode and character ids must be unique across all titles, which fails as soon as
    two titles have an episode 1. With ``keys_per_title`` they need only be unique within a title.
    """
    suites = {name: TABLE_CHECKS[name] for name in table_names}
    if keys_per_title:
        suites = {
            name: list(map(_scope_check_to_title, checks))
            for name, checks in suites.items()
        }
    return run_checks(df, suites)


def check_raw_and_staged(
    staging: Staging, entity: str, keys_per_title: bool = False
) -> DataFrame:
    """Check a raw table and its staged view in one scan; staging only renames checked columns."""
    raw_aliases = (
        f"{COLUMN_RENAMES[name]} AS {name}"
        for name in ENTITY_FIELDS[entity]
        if name in COLUMN_RENAMES
    )
    combined = staging.view(entity).selectExpr("*", *raw_aliases)
    return check_table(
        combined, f"raw_{entity}", f"stg_{entity}", keys_per_title=keys_per_title
    )


def check_documents(files: DataFrame) -> DataFrame:
    """Check the landed files of all entities in one scan, using the entity as ``table_name``."""
    return run_checks(parse_mixed_files(files), DOCUMENT_CHECKS)


def check_parsed(parsed: DataFrame, entity: str) -> DataFrame:
    """Run one entity's ``check_documents`` checks on the output of ``parse_files``."""
    documents = parsed.selectExpr(
        "entity", "document IS NOT NULL AS is_sound", f"document AS {entity}"
    )
    return run_checks(documents, {entity: DOCUMENT_CHECKS[entity]})

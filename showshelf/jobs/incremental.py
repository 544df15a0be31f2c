"""Incrementally update stored tables from newly landed files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from showshelf.jobs.load import screened
from showshelf.operators.joins import join_lookup
from showshelf.plans.landed import to_raw_rows
from showshelf.plans.marts import build_episode_mart
from showshelf.plans.staging import stage
from showshelf.runtime import cached, create_small_dataframe
from showshelf.schemas import ENTITY_FIELDS
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

CHANGE_TYPES = ("inserted", "updated", "unchanged", "kept")


def merge_descriptions(
    warehouse: Warehouse, files: DataFrame, strict: bool = False
) -> DataFrame:
    """Upsert descriptions into ``raw_descriptions`` and return it with each row's ``change_type``.

    A valid file replaces its title's entire row. Table ``description_changes`` records each
    title's change type, and its commit records the count per type.
    """
    target = warehouse.table("raw_descriptions")
    changes = warehouse.table("description_changes")
    struct_sql = f"struct({', '.join(ENTITY_FIELDS['descriptions'])})"
    change_type_sql = """CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted'
                          WHEN new = old THEN 'unchanged' ELSE 'updated' END AS change_type"""
    with screened(warehouse, "descriptions", files, strict) as valid_files:
        incoming = to_raw_rows(valid_files, "descriptions").selectExpr(
            "anime_id", f"{struct_sql} AS new"
        )
        current = target.read().selectExpr("anime_id", f"{struct_sql} AS old")
        joined = incoming.join(current, "anime_id", "full")
        with cached(joined.selectExpr("anime_id", change_type_sql, "new")) as diff:
            changed = diff.filter("change_type IN ('inserted', 'updated')")
            target.upsert(changed.selectExpr("anime_id", "new.*"), ["anime_id"])
            commit = changes.replace(
                diff.drop("new"),
                measures={
                    kind: f"count_if(change_type = '{kind}')" for kind in CHANGE_TYPES
                },
            )
    _log.info(
        "raw_descriptions: %s",
        ", ".join(f"{commit[kind]} {kind}" for kind in CHANGE_TYPES),
    )
    return target.read().join(changes.rows_of(commit), "anime_id")


def refresh_episode_mart(
    warehouse: Warehouse,
    files: DataFrame,
    descriptions: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Replace episodes for titles with a valid file; return the mart with a ``refreshed`` flag.

    All titles are updated in one atomic commit, so readers never see a mix of old and new episodes.
    Counts of titles refreshed, rows removed and rows added are appended to ``episode_refreshes``.
    """
    mart = warehouse.table("mart_episodes")
    previous_rows = mart.read()
    with screened(warehouse, "episodes", files, strict) as valid_files:
        rows = build_episode_mart(
            stage("episodes", to_raw_rows(valid_files, "episodes")), descriptions
        )
        commit = mart.upsert(
            rows, ["anime_id"], cleared=valid_files.select("anime_id").distinct()
        )
    refreshed_ids = mart.keys_of(commit)

    removed_counts = refreshed_ids.join(
        previous_rows.groupBy("anime_id").count(), "anime_id", "left"
    )
    counts = (
        *removed_counts.selectExpr("count(*)", "coalesce(sum(count), 0)").first(),
        commit["rows"],
    )
    schema = "titles_refreshed bigint, rows_removed bigint, rows_added bigint"
    warehouse.table("episode_refreshes").append(
        create_small_dataframe(warehouse.spark, [counts], schema)
    )
    _log.info("mart_episodes: %d titles refreshed, %d rows removed, %d added", *counts)

    flagged = join_lookup(
        mart.read(),
        refreshed_ids.selectExpr("anime_id", "true AS refreshed"),
        ["anime_id"],
    )
    return flagged.fillna({"refreshed": False})

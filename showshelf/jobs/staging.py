"""Offering the staging layer, and the tables around it, to SQL users."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from showshelf.jobs.checks import DataQualityError
from showshelf.jobs.marts import INTERMEDIATE_TABLES, MARTS
from showshelf.plans.staging import Staging, invalid_airing_times, stage
from showshelf.schemas import ENTITIES
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def publish_staging(
    warehouse: Warehouse, staging: Staging, strict: bool = False, run: str | None = None
) -> DataFrame:
    """Register the session's views ``stg_ENTITY`` and return table ``invalid_airing_times``.

    That table lists the times that staging turns into null. With ``strict``, any is an error.
    """
    table = warehouse.table("invalid_airing_times")
    invalid = table.replace(
        invalid_airing_times(staging.raw("descriptions")),
        tag=run,
        measures={"first_id": "min(anime_id)"},
    )
    if invalid["rows"]:
        message = (
            f"{invalid['rows']} invalid airing times, as in title {invalid['first_id']}"
        )
        if strict:
            raise DataQualityError(message)
        _log.warning(message)
    for entity in ENTITIES:
        staging.view(entity).createOrReplaceTempView(f"stg_{entity}")
    return table.rows_of(invalid)


def register_views(warehouse: Warehouse) -> None:
    """Make every layer that a warehouse holds a view of the session."""
    raw = {f"raw_{entity}": entity for entity in ENTITIES}
    for name in ("dim_anime", *raw, *INTERMEDIATE_TABLES, *MARTS):
        if warehouse.table(name).exists():
            rows = warehouse.read(name)
            rows.createOrReplaceTempView(name)
            if name in raw:
                stage(raw[name], rows).createOrReplaceTempView(f"stg_{raw[name]}")

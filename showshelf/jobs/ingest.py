"""Ingest API responses for tracked titles that are not yet in the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showshelf.operators.joins import union_by_name
from showshelf.operators.ranking import add_exclusive_prefix_sum
from showshelf.plans.landed import parse_files, to_raw_rows
from showshelf.plans.payloads import build_landing_records
from showshelf.plans.responses import SUCCESS_CONDITION
from showshelf.runtime import run_concurrently, create_small_dataframe
from showshelf.schemas import ENTITIES, LIST_ENTITIES
from showshelf.sources.commits import Commit
from showshelf.sources.landing import LandingZone
from showshelf.sources.tables import Table
from showshelf.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)

COUNTERS = {
    "uploaded": "count_if(outcome = 'uploaded')",
    "skipped": "count_if(outcome = 'skipped')",
    "failed": "count_if(outcome = 'failed')",
    "unanswered": "count_if(outcome = 'failed' AND NOT answered)",
}


@dataclass(frozen=True)
class LandingResult:
    """The commits from ingesting one entity: its new records and per-title outcomes."""

    entity: str
    records: Commit
    outcomes: Commit


class Ingestor:
    """Writes records to a warehouse's ``landing/`` directory, supplementing ``existing_files``.

    A tracked title is *skipped* if it already has landed data, *uploaded* if it has a usable
    response, and *failed* otherwise. Table ``ingest/ENTITY`` lists the outcomes; failed titles do
    not abort the run. Files landed before ``valid_from`` are expired and do not count as landed.
    New files are timestamped with ``now``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        existing_files: DataFrame | None = None,
        valid_from: datetime | None = None,
        now: datetime | None = None,
    ):
        self.warehouse = warehouse
        root = warehouse.path("landing")
        self.zone = LandingZone(warehouse.spark, root, existing_files, valid_from, now)
        self._counters = COUNTERS | (
            {"expired": "count_if(expired)"} if valid_from else {}
        )

    def outcomes(self, entity: str) -> Table:
        """Return the latest outcomes table: ``anime_id``, ``outcome``, ``answered``, ``expired``."""
        return self.warehouse.table(f"ingest/{entity}")

    def failed_ids(self, entity: str) -> DataFrame:
        """Return the titles that failed in the latest ingestion, and whether the API responded."""
        return (
            self.outcomes(entity)
            .read()
            .filter("outcome = 'failed'")
            .drop("outcome", "expired")
        )

    def land(
        self,
        entity: str,
        tracked: DataFrame,
        responses: DataFrame,
        run: str | None = None,
    ) -> LandingResult:
        """Ingest one entity. Retrying an interrupted ``run`` does only the remaining work."""
        tracked_ids = tracked.select("anime_id")
        existing_ids = self.zone.ids(entity, without_tag=run)
        unexpired_ids = existing_ids.filter("NOT expired").select("anime_id")
        pending_ids = tracked_ids.distinct().join(
            unexpired_ids.distinct(), "anime_id", "left_anti"
        )
        records_commit = self.zone.land(
            entity, build_landing_records(entity, responses, pending_ids), run
        )

        ids_by_flag = {
            "tracked": tracked_ids,
            "skipped": unexpired_ids,
            "expired": existing_ids.filter("expired"),
            "uploaded": self.zone.ids_of([records_commit]),
            "answered": responses.filter(
                f"entity = '{entity}' AND page = 1 AND {SUCCESS_CONDITION}"
            ),
        }
        outcome_sql = (
            "if(skipped, 'skipped', if(uploaded, 'uploaded', 'failed')) AS outcome"
        )
        title_outcomes = (
            union_by_name(
                ids.selectExpr("anime_id", f"'{flag}' AS seen")
                for flag, ids in ids_by_flag.items()
            )
            .groupBy("anime_id")
            .agg(
                *(F.expr(f"bool_or(seen = '{flag}') AS {flag}") for flag in ids_by_flag)
            )
            .filter("tracked")
            .selectExpr("anime_id", outcome_sql, "answered", "expired")
        )
        outcomes_commit = self.outcomes(entity).replace(
            title_outcomes, tag=run, measures=self._counters
        )
        _log.info(
            "%s: %s", entity, {name: outcomes_commit[name] for name in self._counters}
        )
        return LandingResult(entity, records_commit, outcomes_commit)

    def land_all(
        self, tracked: DataFrame, responses: DataFrame, run: str | None = None
    ) -> DataFrame:
        """Ingest the four entities concurrently and return their stored counters."""
        land_entity = partial(self.land, tracked=tracked, responses=responses, run=run)
        run_concurrently(self.warehouse.spark, ENTITIES, land_entity)
        return self.store_counters(ENTITIES, run)

    def store_counters(
        self, entities: Iterable[str], run: str | None = None
    ) -> DataFrame:
        """Store the counters of a run's landings, or of the last, as table ``ingest/counters``."""
        commits = {
            entity: self.outcomes(entity).commits.latest(run) for entity in entities
        }
        counters = create_small_dataframe(
            self.warehouse.spark,
            [
                (entity, *map(commit.facts.get, self._counters))
                for entity, commit in commits.items()
            ],
            "entity string, " + ", ".join(f"{name} bigint" for name in self._counters),
        )
        table = self.warehouse.table("ingest/counters")
        return table.rows_of(table.replace(counters.coalesce(1), tag=run))

    def details(self, result: LandingResult) -> DataFrame:
        """Return each title's outcome with its ingested values, read back from the landing zone.

        Characters and episodes have one row per entry, with its ``position`` in the title's list.
        """
        entity = result.entity
        records = parse_files(self.zone.files_of(entity, [result.records]), entity)
        values = (
            _explode_entries(records, entity)
            if entity in LIST_ENTITIES
            else to_raw_rows(records, entity)
        )
        uploaded = values.selectExpr(
            "anime_id", "'uploaded' AS outcome", "* EXCEPT (anime_id)"
        )
        outcomes = (
            self.outcomes(entity).rows_of(result.outcomes).select("anime_id", "outcome")
        )
        return union_by_name([uploaded, outcomes.filter("outcome != 'uploaded'")])


def _explode_entries(records: DataFrame, entity: str) -> DataFrame:
    """Explode landed lists into one row per entry, numbered across all pages of a title."""
    if entity == "episodes":
        pages = records.selectExpr(
            "anime_id",
            "int(get_json_object(content, '$.page')) AS page",
            "document.episodes",
        )
        with_offsets = add_exclusive_prefix_sum(
            pages, ["anime_id"], "page", "size(episodes)", "earlier"
        )
    else:
        with_offsets = records.selectExpr(
            "anime_id", f"document.{entity}", "0L AS earlier"
        )
    entries = with_offsets.selectExpr(
        "*", f"posexplode_outer({entity}) AS (place, entry)"
    )
    return entries.selectExpr("anime_id", "earlier + place + 1 AS position", "entry.*")
